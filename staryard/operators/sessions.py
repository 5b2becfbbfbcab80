"""Grouping each account's events into sessions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _joined(spans: DataFrame, within: list[str], gap: dt.timedelta) -> DataFrame:
    """Spans (``start``, ``end``, ``events``) of each group joined where the next one starts at most ``gap`` after the last end."""
    in_order = Window.partitionBy(*within).orderBy("start", "end")
    apart = F.coalesce(F.col("start") > F.lag("end").over(in_order) + F.lit(gap), F.lit(True))
    numbered = spans.withColumn("_new", apart.cast("int")).withColumn("_session", F.sum("_new").over(in_order))
    return numbered.groupBy(*within, "_session").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("events").alias("events")
    )


def sessions(events: DataFrame, account: str, time: str, gap: dt.timedelta) -> DataFrame:
    """One row per session of an account: ``session_start``, ``session_end`` and number of ``events``.

    An event at most ``gap`` after the one before belongs to the same session.
    Sessions are first formed within each day and then joined across days.  An
    account with very many events is so split over many tasks, and the second
    step sees only a few spans a day.
    """
    moments = events.groupBy(account, time).agg(F.count(F.lit(1)).alias("events"))
    spans = moments.select(account, F.to_date(time).alias("_day"), F.col(time).alias("start"), F.col(time).alias("end"), "events")
    whole = _joined(_joined(spans, [account, "_day"], gap).drop("_session"), [account], gap)
    return whole.select(account, F.col("start").alias("session_start"), F.col("end").alias("session_end"), "events")
