"""Working sessions of accounts, kept up to date from the event log read as a stream.

Each micro-batch stores the events it brings, once each, through the same
exactly-once markers as the daily counts.  Sessions are formed when they are
read, so an event counts however late it comes, and it may extend a session or
join two.  Copies of an event in different batches are combined by their id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staryard.functions import is_missing
from staryard.operators.sessions import sessions
from staryard.streaming.daily_counts import current_totals

GAP = dt.timedelta(hours=2)
EVENT_KEYS = ["event_id", "login", "created_at"]
EVENT_MEASURES = ["deliveries"]


def delivered_events(batch: DataFrame) -> DataFrame:
    """Events of named accounts with the number of times that the batch holds them."""
    named = batch.select("event_id", F.col("actor.login").alias("login"), "created_at").where(~is_missing("login"))
    return named.groupBy(*EVENT_KEYS).agg(F.count(F.lit(1)).alias("deliveries"))


def read_sessions(spark: SparkSession, sink: str, log_schema: T.StructType, gap: dt.timedelta = GAP) -> DataFrame:
    """Current sessions: one row per account and session with its first and last event's time and its number of events."""
    events = current_totals(spark, sink, EVENT_KEYS, EVENT_MEASURES)
    if events is None:
        events = delivered_events(spark.createDataFrame([], log_schema))
    return sessions(events, "login", "created_at", gap)
