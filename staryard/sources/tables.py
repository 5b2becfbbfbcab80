"""Reading the warehouse's input tables and scanning day-sharded logs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staryard.functions import day_key

DOWNLOAD_LOG = "download_log"
REPO_EVENT_LOG = "repo_event_log"
DOWNLOAD_EXTRACT = "download_extract"
REPO_ACTIVITY_EXTRACT = "repo_activity_extract"
COUNTRY_NAMES = "country_names"

# Raw download table: one landed extract row, no key.
RAW_DOWNLOAD_SCHEMA = T.StructType(
    [
        T.StructField("day_id", T.IntegerType()),
        T.StructField("project", T.StringType()),
        T.StructField("project_version", T.StringType()),
        T.StructField("python_version", T.StringType()),
        T.StructField("installer", T.StringType()),
        T.StructField("number_of_downloads", T.IntegerType()),
    ]
)

# Raw repository activity table; files name the third column ``repository``.
RAW_REPO_ACTIVITY_SCHEMA = T.StructType(
    [
        T.StructField("day_id", T.IntegerType()),
        T.StructField("user", T.StringType()),
        T.StructField("repo", T.StringType()),
        T.StructField("number_of_forks", T.IntegerType()),
        T.StructField("number_of_commits", T.IntegerType()),
        T.StructField("number_of_closed_pull_requests", T.IntegerType()),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet input table of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_raw_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed download rows as the raw download table."""
    return read_table(spark, tables_dir, DOWNLOAD_EXTRACT).select(
        *[F.col(f.name).cast(f.dataType) for f in RAW_DOWNLOAD_SCHEMA.fields]
    )


def read_raw_repo_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed repository activity rows as the raw activity table (``repository`` -> ``repo``)."""
    df = read_table(spark, tables_dir, REPO_ACTIVITY_EXTRACT)
    cols = ["day_id", "user", "repository", "number_of_forks", "number_of_commits", "number_of_closed_pull_requests"]
    return df.select(
        *[F.col(c).cast(f.dataType).alias(f.name) for c, f in zip(cols, RAW_REPO_ACTIVITY_SCHEMA.fields)]
    )


def day_range_ids(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """Every day from ``first`` to ``last`` inclusive as ``day_id`` and ``_date``; empty if reversed."""
    days = max((last - first).days + 1, 0)
    return (
        spark.range(days)
        .select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("_date"))
        .select(day_key("_date").alias("day_id"), "_date")
    )


def scan_day_range(log: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Rows of a day-sharded log whose shard ``day_id`` lies in ``[first, last]``.

    The predicate is on the shard column only, so it is pushed into the Parquet
    scan (row-group statistics, or partition pruning when the log is stored by
    day) and the event timestamp plays no part: late rows stay on their shard.
    """
    lo = int(first.strftime("%Y%m%d"))
    hi = int(last.strftime("%Y%m%d"))
    return log.where(F.col("day_id").between(lo, hi))


def missing_days(spark: SparkSession, log: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Days of ``[first, last]`` for which the log holds no row (``day_id``)."""
    present = scan_day_range(log, first, last).select("day_id").distinct()
    return day_range_ids(spark, first, last).select("day_id").join(present, "day_id", "left_anti")


def require_days(spark: SparkSession, log: DataFrame, first: dt.date, last: dt.date, allow_missing: bool) -> DataFrame:
    """The day range of a log, failing when a day is missing unless ``allow_missing``.

    The check reads only the ``day_id`` column of the range and returns at most
    one row to the driver.
    """
    scanned = scan_day_range(log, first, last)
    if not allow_missing:
        gap = missing_days(spark, log, first, last).orderBy("day_id").first()
        if gap is not None:
            raise ValueError(f"log has no rows for day {gap['day_id']}")
    return scanned
