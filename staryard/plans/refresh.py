"""Daily entry point: load new landed files, rebuild every mart, audit, publish one version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staryard.config import DEFAULT_RUN, DOWNLOAD_FILE, REPO_ACTIVITY_FILE, RunSettings
from staryard.functions import empty_as_null
from staryard.plans import warehouse as wh
from staryard.sources.incremental import read_current, reload_on_change
from staryard.sources.tables import RAW_DOWNLOAD_SCHEMA, RAW_REPO_ACTIVITY_SCHEMA

# Feed files, columns and required names of both raw tables.
FEEDS = {
    "download_counts": (DOWNLOAD_FILE, RAW_DOWNLOAD_SCHEMA, ["project", "project_version"]),
    "repo_activity": (REPO_ACTIVITY_FILE, RAW_REPO_ACTIVITY_SCHEMA, ["repo"]),
}


def raw_table_root(warehouse_root: str, table: str) -> str:
    return f"{warehouse_root.rstrip('/')}/raw/{table}"


def load_raw_tables(spark: SparkSession, landing_root: str, warehouse_root: str,
                    max_files_per_trigger: int | None = None, set_aside_unnamed: bool = False) -> None:
    """Append the rows of newly landed files of both feeds to their raw tables (two concurrent streams)."""

    def load(table: str) -> None:
        file, schema, names = FEEDS[table]
        reload_on_change(spark, f"{landing_root.rstrip('/')}/*/*/*/{file}", schema, raw_table_root(warehouse_root, table),
                         max_files_per_trigger=max_files_per_trigger, required=names if set_aside_unnamed else None)

    wh.run_concurrently(*(lambda table=table: load(table) for table in FEEDS))


def read_raw(spark: SparkSession, warehouse_root: str, table: str, set_aside: bool = False) -> DataFrame:
    """A loaded raw table (or the rows its load set aside), with empty text read as NULL."""
    rows = read_current(spark, raw_table_root(warehouse_root, table), FEEDS[table][1], set_aside)
    return rows.select(*[empty_as_null(c).alias(c) if kind == "string" else c for c, kind in rows.dtypes])


def refresh_warehouse(spark: SparkSession, landing_root: str, warehouse_root: str,
                      settings: RunSettings = DEFAULT_RUN, set_aside_unnamed: bool = False) -> wh.Version:
    """Load new files, rebuild calendar, dimensions, facts and data sets, audit, publish.

    All marts go under one new version whose marker is written last; a failed
    audit raises and leaves the previous version published.  A run that stops
    part-way leaves an unmarked version readers never see, and the file
    stream's checkpoint makes the rerun load each file exactly once.

    A row without a project, version or repository name fails the audit.  With
    ``set_aside_unnamed`` such rows are kept apart when they are loaded and
    don't stop the run.  Changing this setting loads every landed file anew.
    """
    load_raw_tables(spark, landing_root, warehouse_root, set_aside_unnamed=set_aside_unnamed)
    raw, activity = (read_raw(spark, warehouse_root, table) for table in FEEDS)
    return wh.build_and_publish(spark, f"{warehouse_root.rstrip('/')}/marts", raw, activity, settings)
