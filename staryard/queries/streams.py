"""Streaming jobs over the logs read as streams of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staryard.sources.fs import new_run_dir
from staryard.sources.tables import DOWNLOAD_LOG, REPO_EVENT_LOG, read_table
from staryard.streaming import contributor_sessions as cs
from staryard.streaming import daily_counts as dc


def stream_download_counts(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Daily download counts kept current from the download log read as a stream."""
    run = run_dir or new_run_dir(spark, "stream_download_counts")
    schema = read_table(spark, tables_dir, DOWNLOAD_LOG).schema
    stream = dc.table_stream(spark, tables_dir, DOWNLOAD_LOG, schema)
    dc.run_stream(stream, dc.partial_download_counts, f"{run}/counts", f"{run}/_checkpoint")
    return dc.read_download_counts(spark, f"{run}/counts", schema)


def stream_repo_activity(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Daily repository activity kept current from the repository event log read as a stream."""
    run = run_dir or new_run_dir(spark, "stream_repo_activity")
    schema = read_table(spark, tables_dir, REPO_EVENT_LOG).schema
    stream = dc.table_stream(spark, tables_dir, REPO_EVENT_LOG, schema)
    dc.run_stream(stream, dc.partial_repo_sums, f"{run}/activity", f"{run}/_checkpoint")
    return dc.read_repo_activity(spark, f"{run}/activity", schema)


def contributor_sessions(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Each account's working sessions, kept current from the repository event log read as a stream."""
    run = run_dir or new_run_dir(spark, "contributor_sessions")
    schema = read_table(spark, tables_dir, REPO_EVENT_LOG).schema
    stream = dc.table_stream(spark, tables_dir, REPO_EVENT_LOG, schema)
    dc.run_stream(stream, cs.delivered_events, f"{run}/events", f"{run}/_checkpoint")
    return cs.read_sessions(spark, f"{run}/events", schema)


CONTRIBUTOR_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) event_id, actor.login AS login, created_at FROM repo_event_log WHERE actor.login <> ''),
s AS (SELECT *, coalesce(created_at > lag(created_at) OVER own + INTERVAL 2 HOUR, true) AS starts FROM e
      WINDOW own AS (PARTITION BY login ORDER BY created_at, event_id)),
n AS (SELECT *, sum(starts::INT) OVER (PARTITION BY login ORDER BY created_at, event_id ROWS UNBOUNDED PRECEDING) AS session FROM s)
SELECT login, min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS events FROM n GROUP BY login, session
"""
