"""Reduce the nested event logs to daily counts.

Both reductions are a filter and projection (pushed into the Parquet scan,
nested fields pruned) followed by one hash aggregation with a map-side partial
step, so a hot project or repository is combined inside each task before the
shuffle and never lands in one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staryard.config import ACTIVITY_EVENT_TYPES, MIRROR_INSTALLERS
from staryard.functions import json_integer, json_text, minor_version, path_part, repo_path

# Nested fields of the download log lifted to flat columns.
DOWNLOAD_LOG_FIELDS = {
    "day_id": "day_id",
    "timestamp": "timestamp",
    "country_code": "country_code",
    "project": "file.project",
    "project_version": "file.version",
    "filename": "file.filename",
    "file_type": "file.type",
    "installer": "details.installer.name",
    "installer_version": "details.installer.version",
    "python": "details.python",
    "system": "details.system.name",
}

DOWNLOAD_GROUP = ["day_id", "project", "project_version", "python_version", "installer"]
REPO_GROUP = ["day_id", "user", "repository"]
MEASURES = ["number_of_forks", "number_of_commits", "number_of_closed_pull_requests"]


def project_nested(df: DataFrame, paths: dict[str, str]) -> DataFrame:
    """Select nested fields as named flat columns; a NULL record gives NULL fields."""
    return df.select(*[F.col(path).alias(name) for name, path in paths.items()])


def flatten_download_log(log: DataFrame) -> DataFrame:
    """Every download log row with its nested fields as flat columns, unchanged."""
    return project_nested(log, DOWNLOAD_LOG_FIELDS)


def exclude_mirrors(df: DataFrame, installer: str = "installer", names=MIRROR_INSTALLERS) -> DataFrame:
    """Drop mirror syncs and rows without an installer name.

    A plain inequality is used on purpose: it is unknown for NULL, so downloads
    whose installer (or installer record) is NULL are dropped too.  An empty
    name is kept.
    """
    return df.where(~F.col(installer).isin(*names))


def download_rows(log: DataFrame, *more: str) -> DataFrame:
    """The kept download log rows as flat group columns, and ``more`` of the log's own (nested fields pruned at the scan)."""
    rows = log.select(
        "day_id",
        F.col("file.project").alias("project"),
        F.col("file.version").alias("project_version"),
        minor_version("details.python").alias("python_version"),
        F.col("details.installer.name").alias("installer"),
        *more,
    )
    return exclude_mirrors(rows)


def count_downloads(rows: DataFrame) -> DataFrame:
    """Count kept rows per day, project, version, Python minor version and installer."""
    return rows.groupBy(*DOWNLOAD_GROUP).agg(F.count(F.lit(1)).alias("number_of_downloads"))


def daily_download_counts(log: DataFrame) -> DataFrame:
    """Downloads per shard day, project, version, Python minor version and installer.

    Rows are counted with repeats; the shard ``day_id`` decides the day, never
    the timestamp.  NULL project or version forms its own group.
    """
    return count_downloads(download_rows(log))


def filter_event_types(df: DataFrame, types=ACTIVITY_EVENT_TYPES) -> DataFrame:
    """Keep only the event types that carry activity measures."""
    return df.where(F.col("type").isin(*types))


def event_measures(df: DataFrame) -> DataFrame:
    """Per repository event: owner, repository and its fork, commit and closed-PR measures.

    A fork counts 1; a push counts its ``distinct_size`` (a quoted number counts)
    when above 0; a pull-request event counts 1 when its action is ``closed``.
    Any other case is NULL, not 0, so a day without such events sums to NULL.
    A fork counts whatever its payload; an unreadable (cut-off) or NULL payload counts nothing else.
    """
    path = repo_path("repo.url")
    size = json_integer("payload", "$.distinct_size")
    action = json_text("payload", "$.action")
    return df.select(
        "event_id",
        "day_id",
        "type",
        path_part(path, 0).alias("owner"),
        path_part(path, 1).alias("repository"),
        F.when(F.col("type") == "ForkEvent", F.lit(1)).alias("forks"),
        F.when((F.col("type") == "PushEvent") & (size > 0), size).alias("commits"),
        F.when((F.col("type") == "PullRequestEvent") & (action == "closed"), F.lit(1)).alias("closed"),
    )


def keep_active_groups(df: DataFrame) -> DataFrame:
    """Keep aggregated rows with a positive measure and a non-empty repository name."""
    positive = (
        (F.col("number_of_forks") > 0)
        | (F.col("number_of_commits") > 0)
        | (F.col("number_of_closed_pull_requests") > 0)
    )
    return df.where(positive & F.col("repository").isNotNull() & (F.col("repository") != ""))


def sum_activity(measures: DataFrame) -> DataFrame:
    """Sum event measures per day, owner and repository, keeping active named groups."""
    daily = (
        measures.withColumnRenamed("owner", "user")
        .groupBy(*REPO_GROUP)
        .agg(
            F.sum("forks").alias("number_of_forks"),
            F.sum("commits").alias("number_of_commits"),
            F.sum("closed").alias("number_of_closed_pull_requests"),
        )
    )
    return keep_active_groups(daily)


def daily_repo_activity(log: DataFrame) -> DataFrame:
    """Forks, commits and closed pull requests per shard day, owner and repository.

    ``user`` is created as a column before grouping, so Spark never reads it as
    the session user.  Repeated events count each time.
    """
    return sum_activity(event_measures(filter_event_types(log)))
