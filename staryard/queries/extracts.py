"""Extract jobs: reduce the raw logs to daily counts and land one file per new day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staryard.config import DEFAULT_RUN, DOWNLOAD_FILE, REPO_ACTIVITY_FILE, RunSettings
from staryard.functions import checked_int, empty_as_null
from staryard.operators import dimensions as dims
from staryard.operators import extract
from staryard.operators import facts
from staryard.plans.refresh import raw_table_root, refresh_warehouse
from staryard.plans.warehouse import Version
from staryard.queries.marts import report_from_tables
from staryard.sources.fs import new_run_dir
from staryard.sources.incremental import read_current
from staryard.sources.landing import days_to_land, export_daily_tsv, read_daily_tsv
from staryard.sources.replaced_days import SET_ASIDE, replace_days
from staryard.sources.tables import (
    DOWNLOAD_EXTRACT,
    DOWNLOAD_LOG,
    RAW_DOWNLOAD_SCHEMA,
    REPO_ACTIVITY_EXTRACT,
    REPO_EVENT_LOG,
    read_table,
    require_days,
    scan_day_range,
)

DOWNLOAD_COLUMNS = ["day_id", "project", "project_version", "python_version", "installer", "number_of_downloads"]
REPO_COLUMNS = ["day_id", "user", "repository", "number_of_forks", "number_of_commits",
                "number_of_closed_pull_requests"]


def _days_of(table: DataFrame) -> set[int]:
    # One small row per day: bounded by the calendar, not by the data volume.
    return {r["day_id"] for r in table.select("day_id").distinct().collect() if r["day_id"] is not None}


def new_days(log: DataFrame, landed: DataFrame, first: dt.date | None = None, last: dt.date | None = None,
             allow_missing: bool = True) -> list[int]:
    """The log's days from ``first`` to ``last`` (by default all of them) that ``landed`` doesn't hold.

    Unless ``allow_missing``, a day without log rows stops the extract if it
    lies after the last landed day and not after ``last``.
    """
    days, held = _days_of(log), _days_of(landed)
    low = int(first.strftime("%Y%m%d")) if first else min(days, default=None)
    high = int(last.strftime("%Y%m%d")) if last else max(days, default=None)
    if low is None or high is None:
        return []
    if not allow_missing:
        start, end = (dt.datetime.strptime(str(d), "%Y%m%d").date() for d in (low, high))
        if held:
            start = max(start, dt.datetime.strptime(str(max(held)), "%Y%m%d").date() + dt.timedelta(days=1))
        require_days(log.sparkSession, log, start, end, allow_missing=False)
    return sorted(d for d in days - held if low <= d <= high)


def new_download_counts(spark: SparkSession, tables_dir: str, days: list[int] | None = None) -> DataFrame:
    """Daily download counts of the given log days, by default those not yet landed.

    The days are a short list that filters the scan, so rows are counted where
    they are read and only counts are shuffled.
    """
    log = read_table(spark, tables_dir, DOWNLOAD_LOG)
    if days is None:
        days = new_days(log, read_table(spark, tables_dir, DOWNLOAD_EXTRACT))
    return extract.daily_download_counts(log.where(F.col("day_id").isin(days))).select(*DOWNLOAD_COLUMNS)


def new_repo_activity(spark: SparkSession, tables_dir: str, days: list[int] | None = None) -> DataFrame:
    """Daily repository activity of the given log days, by default those not yet landed."""
    log = read_table(spark, tables_dir, REPO_EVENT_LOG)
    if days is None:
        days = new_days(log, read_table(spark, tables_dir, REPO_ACTIVITY_EXTRACT), allow_missing=False)
    return extract.daily_repo_activity(log.where(F.col("day_id").isin(days))).select(*REPO_COLUMNS)


# Daily counts of a log as DuckDB SQL, over every log day.
DAILY_DOWNLOAD_COUNTS_SQL = """
SELECT day_id, file.project AS project, file.version AS project_version,
       nullif(regexp_extract(details.python, '^[^.]+[.][^.]+'), '') AS python_version,
       details.installer.name AS installer, count(*) AS number_of_downloads
FROM download_log WHERE details.installer.name <> 'bandersnatch'
GROUP BY ALL
"""
DAILY_REPO_ACTIVITY_SQL = """
WITH e AS (
  SELECT day_id, type, replace(repo.url, 'https://api.codehub.example/repos/', '') AS path,
         CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.action') END AS action,
         CASE WHEN json_valid(payload) THEN TRY_CAST(json_extract_string(payload, '$.distinct_size') AS BIGINT) END
           AS size
  FROM repo_event_log WHERE type IN ('ForkEvent', 'PushEvent', 'PullRequestEvent')),
g AS (
  SELECT day_id, split_part(path, '/', 1) AS "user",
         CASE WHEN strpos(path, '/') > 0 THEN split_part(path, '/', 2) END AS repository,
         CAST(sum(CASE WHEN type = 'ForkEvent' THEN 1 END) AS BIGINT) AS number_of_forks,
         CAST(sum(CASE WHEN type = 'PushEvent' AND size > 0 THEN size END) AS BIGINT) AS number_of_commits,
         CAST(sum(CASE WHEN type = 'PullRequestEvent' AND action = 'closed' THEN 1 END) AS BIGINT)
           AS number_of_closed_pull_requests
  FROM e GROUP BY 1, 2, 3)
SELECT * FROM g
WHERE (number_of_forks > 0 OR number_of_commits > 0 OR number_of_closed_pull_requests > 0)
  AND repository IS NOT NULL AND repository <> ''
"""
EXTRACT_DOWNLOAD_COUNTS_SQL = f"""
SELECT * FROM ({DAILY_DOWNLOAD_COUNTS_SQL}) WHERE day_id NOT IN (SELECT day_id FROM download_extract)
"""
EXTRACT_REPO_ACTIVITY_SQL = f"""
SELECT * FROM ({DAILY_REPO_ACTIVITY_SQL}) WHERE day_id NOT IN (SELECT day_id FROM repo_activity_extract)
"""
# A landed table after the days 2024-02-27 to 2024-02-29 were recounted from the log.
BACKFILL_DOWNLOAD_DAYS_SQL = f"""
WITH recounted AS (SELECT DISTINCT day_id FROM download_log WHERE day_id BETWEEN 20240227 AND 20240229)
SELECT * FROM download_extract WHERE day_id NOT IN (SELECT day_id FROM recounted)
UNION ALL
SELECT * REPLACE (CAST(number_of_downloads AS INT) AS number_of_downloads) FROM ({DAILY_DOWNLOAD_COUNTS_SQL})
WHERE day_id IN (SELECT day_id FROM recounted) AND project IS NOT NULL AND project_version IS NOT NULL
"""
REPORT_FROM_LOGS_SQL = f"""
WITH d AS (SELECT day_id, project, sum(number_of_downloads) AS downloads
           FROM ({DAILY_DOWNLOAD_COUNTS_SQL}) WHERE project IS NOT NULL GROUP BY 1, 2),
     a AS (SELECT day_id, repository, sum(number_of_forks) AS forks, sum(number_of_commits) AS commits,
                  sum(number_of_closed_pull_requests) AS closed FROM ({DAILY_REPO_ACTIVITY_SQL}) GROUP BY 1, 2)
SELECT CAST(strptime(CAST(d.day_id AS VARCHAR), '%Y%m%d') AS DATE) AS _date, d.project AS project_name,
       CAST(d.downloads AS INT) AS number_of_downloads, CAST(a.forks AS INT) AS number_of_forks,
       CAST(a.commits AS INT) AS number_of_commits, CAST(a.closed AS INT) AS number_of_closed_pull_requests
FROM d LEFT JOIN a ON a.day_id = d.day_id AND a.repository = d.project
WHERE d.project = 'quillpath' AND d.day_id BETWEEN 20240101 AND 20240311
ORDER BY d.day_id DESC LIMIT 10
"""


def extract_download_counts(spark: SparkSession, tables_dir: str, landing_root: str | None = None,
                            first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Land the daily download counts of every new log day (of the range, if given); returns the landed rows.

    One gzip TSV with a header per day at ``YYYY/MM/DD/pypi/downloads-v2.csv.gz``.
    Days whose file exists are left out before the log is scanned, so a rerun
    reads and writes nothing new.
    """
    root = landing_root or new_run_dir(spark, "landing")
    log, landed = (read_table(spark, tables_dir, t) for t in (DOWNLOAD_LOG, DOWNLOAD_EXTRACT))
    days = days_to_land(spark, root, DOWNLOAD_FILE, new_days(log, landed, first, last))
    counts = new_download_counts(spark, tables_dir, days)
    export_daily_tsv(spark, counts, root, DOWNLOAD_FILE, days=days)
    return landed_download_rows(spark, root)


def landed_download_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of every landed download file, typed as the daily counts."""
    from pyspark.sql import types as T

    schema = T.StructType([
        T.StructField("day_id", T.IntegerType()), T.StructField("project", T.StringType()),
        T.StructField("project_version", T.StringType()), T.StructField("python_version", T.StringType()),
        T.StructField("installer", T.StringType()), T.StructField("number_of_downloads", T.LongType()),
    ])
    return read_daily_tsv(spark, f"{root}/*/*/*/{DOWNLOAD_FILE}", schema).select(*DOWNLOAD_COLUMNS)


def extract_repo_activity(spark: SparkSession, tables_dir: str, landing_root: str | None = None,
                          first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Land the daily repository activity of every new log day (of the range, if given); returns the landed rows.

    A day without any event after the last landed day stops the extract.

    One gzip TSV with a header per day at ``YYYY/MM/DD/github/repo-activity-v1.csv.gz``.
    """
    root = landing_root or new_run_dir(spark, "landing")
    log, landed = (read_table(spark, tables_dir, t) for t in (REPO_EVENT_LOG, REPO_ACTIVITY_EXTRACT))
    days = days_to_land(spark, root, REPO_ACTIVITY_FILE, new_days(log, landed, first, last, allow_missing=False))
    activity = new_repo_activity(spark, tables_dir, days)
    export_daily_tsv(spark, activity, root, REPO_ACTIVITY_FILE, days=days)
    return landed_repo_rows(spark, root)


def landed_repo_rows(spark: SparkSession, root: str) -> DataFrame:
    from pyspark.sql import types as T

    schema = T.StructType([
        T.StructField("day_id", T.IntegerType()), T.StructField("user", T.StringType()),
        T.StructField("repository", T.StringType()), T.StructField("number_of_forks", T.LongType()),
        T.StructField("number_of_commits", T.LongType()),
        T.StructField("number_of_closed_pull_requests", T.LongType()),
    ])
    return read_daily_tsv(spark, f"{root}/*/*/*/{REPO_ACTIVITY_FILE}", schema).select(*REPO_COLUMNS)


def refresh_from_logs(spark: SparkSession, tables_dir: str, landing_root: str, warehouse_root: str,
                      settings: RunSettings = DEFAULT_RUN) -> Version:
    """Daily run from both logs: land every new calendar day, load it, rebuild and audit the marts, publish one version.

    Rows without a project, version or repository name are set aside by the
    load.  A rerun extracts and loads nothing, and publishes the same rows.
    """
    for extract_days in (extract_download_counts, extract_repo_activity):
        extract_days(spark, tables_dir, landing_root, settings.first_day, settings.last_day)
    return refresh_warehouse(spark, landing_root, warehouse_root, settings, set_aside_unnamed=True)


def backfill_download_days(spark: SparkSession, log: DataFrame, warehouse_root: str, first: dt.date,
                           last: dt.date) -> DataFrame:
    """Recount the log's days from ``first`` to ``last`` and replace them in the loaded raw download table.

    Returns the table afterwards.  A day that the log lacks keeps its rows.
    Counts without a project or version are set aside; empty text is a name of
    its own here.  Readers see each day either before or after its replacement,
    and a failed run changes nothing.
    """
    scanned = scan_day_range(log, first, last)
    days = sorted(_days_of(scanned))
    root = raw_table_root(warehouse_root, "download_counts")
    if days:
        counts = extract.daily_download_counts(scanned)
        unnamed = F.col("project").isNull() | F.col("project_version").isNull()
        replace_days(spark, root, days, counts.select(
            *DOWNLOAD_COLUMNS[:-1], checked_int("number_of_downloads", "number_of_downloads").alias("number_of_downloads"),
            unnamed.cast("int").alias(SET_ASIDE)))
    return read_current(spark, root, RAW_DOWNLOAD_SCHEMA)


def report_from_logs(spark: SparkSession, tables_dir: str, project: str = "quillpath", n: int = 10,
                     settings: RunSettings = DEFAULT_RUN) -> DataFrame:
    """The flagship report straight from both logs, in one run without landing files.

    Daily counts are made from every log day, empty installer or owner read
    as NULL (as after a file round trip), then merged per day and project.
    Both scans are filtered by the project's name first.
    """
    log = read_table(spark, tables_dir, DOWNLOAD_LOG).where(F.col("file.project") == project)
    events = read_table(spark, tables_dir, REPO_EVENT_LOG).where(F.col("repo.url").contains(f"/{project}"))
    downloads = extract.daily_download_counts(log).select(
        "day_id", "project", "project_version",
        empty_as_null("python_version").alias("python_version"),
        empty_as_null("installer").alias("installer"),
        checked_int("number_of_downloads", "number_of_downloads").alias("number_of_downloads"),
    )
    activity = extract.daily_repo_activity(events).select(
        "day_id", empty_as_null("user").alias("user"), F.col("repository").alias("repo"),
        *[checked_int(m, m).alias(m) for m in facts.ACTIVITY],
    )
    projects = dims.dim_project(downloads)
    merged = facts.fact_project_activity(downloads, activity, projects)
    calendar = dims.dim_day(spark, settings.first_day, settings.last_day)
    return report_from_tables(merged, calendar, projects, project, n)
