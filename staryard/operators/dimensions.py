"""Dimensions of the two star schemas and the calendar.

Each dimension is the distinct natural keys of a raw table with a surrogate id
assigned by :mod:`staryard.operators.keys`.  Text order is binary (UTF-8
bytes, case-sensitive), so ``Zeta`` precedes ``alpha`` and ``0.10`` precedes
``0.2``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staryard.config import UNKNOWN_INSTALLER, UNKNOWN_OWNER, UNKNOWN_PYTHON_VERSION
from staryard.functions import checked_short, empty_as_null, label_or_unknown
from staryard.operators.keys import sequence_keys
from staryard.sources.tables import day_range_ids


def dim_day(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """Calendar: one row per day from ``first`` through ``last`` (``day_id``, ``_date``)."""
    return day_range_ids(spark, first, last)


def distinct_members(df: DataFrame, columns: list[str], drop_null: bool = True) -> DataFrame:
    """Distinct values of ``columns``, optionally without rows holding a NULL."""
    out = df.select(*columns)
    if drop_null:
        out = out.dropna(subset=columns)
    return out.distinct()


def distinct_project_versions(raw: DataFrame) -> DataFrame:
    """Distinct (project, version) pairs over all history.

    One ``distinct``: Spark removes repeats inside each task first and then
    once more after the shuffle, so every pair crosses the network at most
    once per task.
    """
    return distinct_members(raw, ["project", "project_version"])


def numbered_project_versions(raw: DataFrame) -> DataFrame:
    """Distinct (project, version) pairs numbered by project, then version (``project_version_id``)."""
    return sequence_keys(distinct_project_versions(raw), ["project", "project_version"], "project_version_id")


def attach_projects(versions: DataFrame, projects: DataFrame) -> DataFrame:
    """Add each numbered version's ``project_id`` from the project dimension."""
    parents = projects.select(F.col("project_name").alias("project"), "project_id")
    return versions.join(parents, "project")


def project_versions(raw: DataFrame, projects: DataFrame) -> DataFrame:
    """Distinct (project, version) pairs with both keys.

    Columns: ``project``, ``project_version``, ``project_version_id`` (pairs
    numbered by project then version) and ``project_id`` (the project's id in
    ``projects``, the project dimension).
    """
    return attach_projects(numbered_project_versions(raw), projects)


def dim_project(raw: DataFrame) -> DataFrame:
    """Project dimension: ``project_id`` 1..n over distinct project names."""
    names = distinct_members(raw, ["project"])
    return sequence_keys(names, ["project"], "project_id").select("project_id", F.col("project").alias("project_name"))


def dim_project_version(keyed_versions: DataFrame) -> DataFrame:
    """Project-version dimension with its parent project key."""
    return keyed_versions.select(
        "project_version_id",
        F.col("project_version").alias("project_version_name"),
        F.col("project_id").alias("project_fk"),
    )


def add_unknown_member(dim: DataFrame, id_col: str, name_col: str, label: str) -> DataFrame:
    """Append the member with id -1 that stands for a NULL or unmatched name."""
    spark = dim.sparkSession
    unknown = spark.createDataFrame([(-1, label)], dim.select(id_col, name_col).schema)
    return dim.unionByName(unknown)


def _small_dimension(raw: DataFrame, column: str, id_col: str, name_col: str, label: str) -> DataFrame:
    names = distinct_members(raw.select(empty_as_null(column).alias(column)), [column])
    # A real name equal to the unknown label would give two rows for one name.
    guarded = names.select(
        F.when(F.col(column) == label, F.raise_error(F.lit(f"a real {column} is named '{label}'")))
        .otherwise(F.col(column))
        .alias(column)
    )
    keyed = sequence_keys(guarded, [column], id_col).select(
        checked_short(id_col, id_col).alias(id_col), F.col(column).alias(name_col)
    )
    return add_unknown_member(keyed, id_col, name_col, label)


def dim_installer(raw: DataFrame) -> DataFrame:
    """Installer dimension: ids 1..n in name order plus -1 ``Unknown installer``."""
    return _small_dimension(raw, "installer", "installer_id", "installer_name", UNKNOWN_INSTALLER)


def dim_python_version(raw: DataFrame) -> DataFrame:
    """Python-version dimension: ids 1..n in text order plus -1 ``Unknown python version``."""
    return _small_dimension(
        raw, "python_version", "python_version_id", "python_version_name", UNKNOWN_PYTHON_VERSION
    )


def fill_unknown(df: DataFrame, column: str, label: str) -> DataFrame:
    """Replace a NULL or empty ``column`` with ``label``; rows are not re-aggregated."""
    return df.withColumn(column, label_or_unknown(column, label))


def with_owner(raw_activity: DataFrame) -> DataFrame:
    """Raw activity with ``user`` replaced by its owner label (``Unknown`` for NULL or '')."""
    return fill_unknown(raw_activity, "user", UNKNOWN_OWNER)


def dim_repo(raw_activity: DataFrame) -> DataFrame:
    """Repository dimension: one id per distinct (repository, owner), ordered by name then owner."""
    pairs = distinct_members(with_owner(raw_activity), ["repo", "user"])
    return sequence_keys(pairs, ["repo", "user"], "repo_id").select(
        "repo_id", F.col("repo").alias("repo_name"), F.col("user").alias("user_name")
    )
