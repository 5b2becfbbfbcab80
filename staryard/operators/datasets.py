"""Flat data sets with business labels, and their attribute tables.

A data set is a fact joined to its dimensions with readable column labels,
stored as compressed columns for browsing.  Labels may hold spaces and ``#``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staryard.operators.facts import snowflake_join, star_join

# Column name -> stored label of the three data sets.
DOWNLOAD_LABELS = {
    "download_date": "Download date",
    "project_id": "Project ID",
    "project": "Project",
    "project_version": "Project version",
    "installer": "Installer",
    "python_version": "Python version",
    "number_of_downloads": "# Downloads",
}
REPO_LABELS = {
    "activity_date": "Date",
    "repo_id": "Repo ID",
    "user_name": "User",
    "repo_name": "Repo",
    "number_of_forks": "# Forks",
    "number_of_commits": "# Commits",
    "number_of_closed_pull_requests": "# Closed pull requests",
}
PROJECT_LABELS = {
    "activity_date": "Date",
    "project_id": "Project ID",
    "project": "Project",
    "number_of_downloads": "# Downloads",
    "number_of_forks": "# Forks",
    "number_of_commits": "# Commits",
    "number_of_closed_pull_requests": "# Closed pull requests",
}

# Text columns offered as filters in each attribute table.
DOWNLOAD_ATTRIBUTES = ["Project ID", "Project", "Project version", "Installer", "Python version"]
REPO_ATTRIBUTES = ["User", "Repo"]
PROJECT_ATTRIBUTES = ["Project ID", "Project"]


def label_columns(df: DataFrame, labels: dict[str, str]) -> DataFrame:
    """Select columns under their business labels."""
    return df.select(*[F.col(c).alias(label) for c, label in labels.items()])


def unlabel_columns(df: DataFrame, labels: dict[str, str]) -> DataFrame:
    """Read a labelled data set back under its column names."""
    return df.select(*[F.col(f"`{label}`").alias(c) for c, label in labels.items()])


def slice_equal(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` (one member, one day or one chunk)."""
    return df.where(F.col(column) == F.lit(value))


def download_counts_data_set(fact: DataFrame, calendar: DataFrame, versions: DataFrame, projects: DataFrame,
                             installers: DataFrame, pythons: DataFrame) -> DataFrame:
    """Flat download table: one row per fact row whose day is in the calendar.

    The version-to-project hierarchy is resolved among the dimensions first,
    so the fact meets one combined version table and is shuffled once; the
    calendar and the smallint dimensions are broadcast (bounded sizes).
    """
    days = F.broadcast(calendar.select("day_id", "_date"))
    with_days = star_join(fact, [(days, "day_fk", "day_id")])
    with_versions = snowflake_join(
        with_days, "project_version_fk",
        [(versions, "project_version_id", "project_fk"), (projects, "project_id", None)],
    )
    out = star_join(with_versions, [
        (F.broadcast(installers), "installer_fk", "installer_id"),
        (F.broadcast(pythons), "python_version_fk", "python_version_id"),
    ])
    return out.select(
        F.col("_date").alias("download_date"),
        F.col("project_fk").cast("string").alias("project_id"),
        F.col("project_name").alias("project"),
        F.col("project_version_name").alias("project_version"),
        F.col("installer_name").alias("installer"),
        F.col("python_version_name").alias("python_version"),
        "number_of_downloads",
    )


def repo_activity_data_set(fact: DataFrame, calendar: DataFrame, repos: DataFrame) -> DataFrame:
    """Flat repository activity table: one row per fact row whose day is in the calendar."""
    days = F.broadcast(calendar.select("day_id", "_date"))
    out = star_join(fact, [(days, "day_fk", "day_id"), (repos, "repo_fk", "repo_id")])
    return out.select(
        F.col("_date").alias("activity_date"),
        F.col("repo_fk").cast("string").alias("repo_id"),
        "user_name",
        "repo_name",
        "number_of_forks",
        "number_of_commits",
        "number_of_closed_pull_requests",
    )


def project_activity_data_set(fact: DataFrame, calendar: DataFrame, projects: DataFrame) -> DataFrame:
    """Flat merged table: one row per merged fact row whose day is in the calendar."""
    days = F.broadcast(calendar.select("day_id", "_date"))
    out = star_join(fact, [(days, "day_fk", "day_id"), (projects, "project_fk", "project_id")])
    return out.select(
        F.col("_date").alias("activity_date"),
        F.col("project_fk").cast("string").alias("project_id"),
        F.col("project_name").alias("project"),
        "number_of_downloads",
        "number_of_forks",
        "number_of_commits",
        "number_of_closed_pull_requests",
    )


def attribute_values(data_set: DataFrame, attributes: list[str]) -> DataFrame:
    """Attribute table: each listed text column's non-NULL values with their row counts.

    The columns are unpivoted to (attribute, value) pairs and counted with one
    aggregation, which combines values inside each task before the shuffle.
    """
    cols = [F.col(f"`{a}`").cast("string").alias(a) for a in attributes]
    long = data_set.select(*cols).unpivot([], attributes, "attribute", "value")
    return (
        long.where(F.col("value").isNotNull())
        .groupBy("attribute", "value")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
