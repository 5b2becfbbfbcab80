"""Jobs over the raw event logs (``download_log`` and ``repo_event_log``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staryard.config import MIRROR_INSTALLERS, REPO_URL_PREFIX, UNKNOWN_INSTALLER
from staryard.functions import minor_version, path_part, repo_path
from staryard.operators import extract
from staryard.operators.analytics import top_k
from staryard.sources.tables import DOWNLOAD_LOG, REPO_EVENT_LOG, missing_days, read_table, scan_day_range

# Shard days the log jobs are asked for.
LOG_FIRST_DAY = dt.date(2024, 2, 27)
LOG_LAST_DAY = dt.date(2024, 3, 12)

# Groups of tasks whose frequent-items sketches are merged before the last merge.
SKETCH_GROUPS = 512


def flatten_download_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every download log row with its nested fields lifted to named columns."""
    return extract.flatten_download_log(read_table(spark, tables_dir, DOWNLOAD_LOG))


FLATTEN_DOWNLOAD_LOG_SQL = """
SELECT day_id, "timestamp", country_code, file.project AS project, file.version AS project_version,
       file.filename AS filename, file.type AS file_type, details.installer.name AS installer,
       details.installer.version AS installer_version, details.python AS python, details.system.name AS system
FROM download_log
"""


def dropped_download_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log day: all rows, mirror syncs, rows without installer, and rows the extract keeps."""
    log = read_table(spark, tables_dir, DOWNLOAD_LOG)
    name = F.col("details.installer.name")
    counts = log.groupBy("day_id").agg(
        F.count(F.lit(1)).alias("log_rows"),
        F.count_if(name.isin(*MIRROR_INSTALLERS)).alias("mirror_rows"),
        F.count_if(name.isNull()).alias("no_installer_rows"),
    )
    return counts.withColumn("kept_rows", F.col("log_rows") - F.col("mirror_rows") - F.col("no_installer_rows"))


DROPPED_DOWNLOAD_ROWS_SQL = """
SELECT day_id, count(*) AS log_rows,
       count(*) FILTER (WHERE details.installer.name = 'bandersnatch') AS mirror_rows,
       count(*) FILTER (WHERE details.installer.name IS NULL) AS no_installer_rows,
       count(*) FILTER (WHERE details.installer.name IS NOT NULL AND details.installer.name <> 'bandersnatch')
         AS kept_rows
FROM download_log GROUP BY day_id
"""


def python_minor_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each client Python version text (NULL included) with its minor version and row count."""
    log = read_table(spark, tables_dir, DOWNLOAD_LOG)
    counts = log.groupBy(F.col("details.python").alias("python")).agg(F.count(F.lit(1)).alias("log_rows"))
    return counts.select("python", minor_version("python").alias("minor_version"), "log_rows")


PYTHON_MINOR_VERSIONS_SQL = """
SELECT details.python AS python, regexp_extract(details.python, '^[^.]+[.][^.]+') AS m, count(*) AS log_rows
FROM download_log GROUP BY 1
"""
PYTHON_MINOR_VERSIONS_SQL = f"""
SELECT python, nullif(m, '') AS minor_version, log_rows FROM ({PYTHON_MINOR_VERSIONS_SQL})
"""


def repo_url_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct repository API URL split into path, owner and repository, with its events."""
    log = read_table(spark, tables_dir, REPO_EVENT_LOG)
    urls = log.where(F.col("repo.url").isNotNull()).groupBy(F.col("repo.url").alias("url")).agg(
        F.count(F.lit(1)).alias("events")
    )
    path = repo_path("url")
    return urls.select(
        "url", path.alias("path"), path_part(path, 0).alias("owner"), path_part(path, 1).alias("repository"), "events"
    )


REPO_URL_PARTS_SQL = f"""
SELECT url, path, split_part(path, '/', 1) AS owner,
       CASE WHEN strpos(path, '/') > 0 THEN split_part(path, '/', 2) END AS repository, events
FROM (SELECT repo.url AS url, replace(repo.url, '{REPO_URL_PREFIX}', '') AS path, count(*) AS events
      FROM repo_event_log WHERE repo.url IS NOT NULL GROUP BY 1, 2)
"""


def repo_event_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per kept repository event: owner, repository and fork, commit and closed-PR measures."""
    log = read_table(spark, tables_dir, REPO_EVENT_LOG)
    return extract.event_measures(extract.filter_event_types(log)).select(
        "event_id", "day_id", "type", "owner", "repository",
        F.col("forks").cast("int").alias("forks"), F.col("commits").cast("bigint").alias("commits"),
        F.col("closed").cast("int").alias("closed"),
    )


# Per kept event, as DuckDB SQL: JSON read only when the payload parses.
REPO_EVENT_MEASURES_SQL = f"""
WITH e AS (
  SELECT event_id, day_id, type, replace(repo.url, '{REPO_URL_PREFIX}', '') AS path,
         CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.action') END AS action,
         CASE WHEN json_valid(payload) THEN TRY_CAST(json_extract_string(payload, '$.distinct_size') AS BIGINT) END
           AS size
  FROM repo_event_log WHERE type IN ('ForkEvent', 'PushEvent', 'PullRequestEvent'))
SELECT event_id, day_id, type, split_part(path, '/', 1) AS owner,
       CASE WHEN strpos(path, '/') > 0 THEN split_part(path, '/', 2) END AS repository,
       CASE WHEN type = 'ForkEvent' THEN 1 END AS forks,
       CASE WHEN type = 'PushEvent' AND size > 0 THEN size END AS commits,
       CASE WHEN type = 'PullRequestEvent' AND action = 'closed' THEN 1 END AS closed
FROM e
"""


def missing_log_days(spark: SparkSession, tables_dir: str, first: dt.date = LOG_FIRST_DAY,
                     last: dt.date = LOG_LAST_DAY) -> DataFrame:
    """Days of the requested range with no rows in a log: ('downloads' | 'repo_events', day_id)."""
    downloads = missing_days(spark, read_table(spark, tables_dir, DOWNLOAD_LOG), first, last)
    events = missing_days(spark, read_table(spark, tables_dir, REPO_EVENT_LOG), first, last)
    return downloads.select(F.lit("downloads").alias("log"), "day_id").unionByName(
        events.select(F.lit("repo_events").alias("log"), "day_id")
    )


MISSING_LOG_DAYS_SQL = """
WITH days AS (SELECT CAST(strftime(d, '%Y%m%d') AS INT) AS day_id
              FROM range(DATE '2024-02-27', DATE '2024-03-13', INTERVAL 1 DAY) t(d))
SELECT 'downloads' AS log, day_id FROM days WHERE day_id NOT IN (SELECT day_id FROM download_log WHERE day_id IS NOT NULL)
UNION ALL
SELECT 'repo_events', day_id FROM days WHERE day_id NOT IN (SELECT day_id FROM repo_event_log WHERE day_id IS NOT NULL)
"""


def download_log_day_range(spark: SparkSession, tables_dir: str, first: dt.date = dt.date(2024, 3, 1),
                           last: dt.date = dt.date(2024, 3, 7)) -> DataFrame:
    """Download log rows whose shard day lies in the range, all columns unchanged."""
    return scan_day_range(read_table(spark, tables_dir, DOWNLOAD_LOG), first, last)


DOWNLOAD_LOG_DAY_RANGE_SQL = """
SELECT * FROM download_log WHERE day_id BETWEEN 20240301 AND 20240307
"""


def approx_distinct_projects_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct projects per log day (HyperLogLog++, 1% relative standard deviation)."""
    log = read_table(spark, tables_dir, DOWNLOAD_LOG)
    return (
        log.where(F.col("file.project").isNotNull())
        .groupBy("day_id")
        .agg(F.approx_count_distinct("file.project", 0.01).cast("double").alias("distinct_projects"))
    )


def approx_top_projects(spark: SparkSession, tables_dir: str, k: int = 20, tracked: int = 4096) -> DataFrame:
    """Most downloaded projects of the kept log rows, estimated in one pass by a frequent-items sketch.

    Each task builds a bounded sketch of at most ``tracked`` items.  Sketches
    are merged within ``SKETCH_GROUPS`` groups of tasks first, so the last task
    merges that many at most, however large the log.  With ``tracked`` items
    the count error stays below about 3.5 / tracked of all rows, well inside
    half a percent, and every project above 2% of the rows is kept.
    """
    log = read_table(spark, tables_dir, DOWNLOAD_LOG)
    kept = log.select(F.col("file.project").alias("project"), F.col("details.installer.name").alias("installer"))
    kept = extract.exclude_mirrors(kept).where(F.col("project").isNotNull())
    grouped = kept.withColumn("part", F.spark_partition_id() % SKETCH_GROUPS).groupBy("part")
    sketches = grouped.agg(F.expr(f"approx_top_k_accumulate(project, {tracked})").alias("sketch"))
    merged = sketches.agg(F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch"))
    items = merged.select(F.expr(f"inline(approx_top_k_estimate(sketch, {k}))"))
    ranked = items.select(F.col("item").alias("project"), F.col("count").cast("bigint").alias("est_downloads"))
    return top_k(ranked, k, [F.col("est_downloads").desc(), F.col("project").asc()]).select(
        "rank", "project", "est_downloads"
    )


def installer_version_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per installer, the share of its kept downloads made with each installer version (NULL: none sent)."""
    installer, version = F.col("details.installer.name"), F.col("details.installer.version")
    kept = extract.exclude_mirrors(
        read_table(spark, tables_dir, DOWNLOAD_LOG).select(
            installer.alias("installer"), F.when(version != "", version).alias("installer_version")
        )
    )
    named = kept.withColumn("installer", F.when(F.col("installer") == "", UNKNOWN_INSTALLER).otherwise(F.col("installer")))
    counts = named.groupBy("installer", "installer_version").agg(F.count(F.lit(1)).alias("downloads"))
    return counts.withColumn("share", F.col("downloads") / F.sum("downloads").over(Window.partitionBy("installer")))


INSTALLER_VERSION_SHARE_SQL = """
WITH k AS (SELECT CASE WHEN details.installer.name = '' THEN 'Unknown installer' ELSE details.installer.name END AS installer,
                  nullif(details.installer.version, '') AS installer_version
           FROM download_log WHERE details.installer.name <> 'bandersnatch')
SELECT installer, installer_version, count(*) AS downloads,
       count(*) / sum(count(*)) OVER (PARTITION BY installer) AS share
FROM k GROUP BY 1, 2
"""
