"""Facts: raw rows with names swapped for surrogate keys, and the merged project fact.

Joins are written fact-first.  Only dimensions with a proven size bound are
broadcast: the calendar (one row per day) and the installer and Python-version
dimensions (smallint ids, so at most 32,767 rows, enforced when they are
built).  Project, version and repository dimensions grow with the data, so
their joins are left to the planner and adaptive execution, which broadcasts
them only when their measured size is below the threshold and otherwise
shuffles both sides, splitting skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staryard.functions import checked_int, checked_short, day_chunk, empty_as_null
from staryard.operators.dimensions import with_owner

ACTIVITY = ["number_of_forks", "number_of_commits", "number_of_closed_pull_requests"]


def require_key(c: Column | str, what: str) -> Column:
    """The key, failing the job when it is NULL (a lookup found no parent)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isNotNull(), c).otherwise(F.raise_error(F.lit(f"missing {what} key")))


def lookup_key(df: DataFrame, dim: DataFrame, on: list[str], key: str) -> DataFrame:
    """Swap a natural key for its surrogate; a miss fails the job instead of dropping the row."""
    return df.join(dim, on, "left").withColumn(key, require_key(key, key))


def lookup_key_or_unknown(df: DataFrame, dim: DataFrame, name: str, id_col: str, name_col: str) -> DataFrame:
    """Look up a nullable name in a small dimension; NULL, empty or a miss gives -1.

    The dimension holds at most 32,767 rows (smallint ids), so it is broadcast.
    """
    small = F.broadcast(dim.select(F.col(name_col).alias("_name"), F.col(id_col).alias("_id")))
    joined = df.withColumn("_name", empty_as_null(name)).join(small, "_name", "left")
    return joined.withColumn(id_col, checked_short(F.coalesce(F.col("_id"), F.lit(-1)), id_col)).drop("_name", "_id")


def fact_download_counts(raw: DataFrame, keyed_versions: DataFrame, installers: DataFrame, pythons: DataFrame) -> DataFrame:
    """Every raw download row with its keys: row count and totals are kept."""
    versions = keyed_versions.select("project", "project_version", "project_version_id")
    with_version = lookup_key(raw, versions, ["project", "project_version"], "project_version_id")
    with_installer = lookup_key_or_unknown(with_version, installers, "installer", "installer_id", "installer_name")
    with_python = lookup_key_or_unknown(
        with_installer, pythons, "python_version", "python_version_id", "python_version_name"
    )
    return with_python.select(
        F.col("day_id").alias("day_fk"),
        F.col("project_version_id").alias("project_version_fk"),
        F.col("installer_id").alias("installer_fk"),
        F.col("python_version_id").alias("python_version_fk"),
        "number_of_downloads",
        day_chunk("day_id").alias("_day_chunk"),
    )


def fact_repo_activity(raw_activity: DataFrame, repos: DataFrame) -> DataFrame:
    """Every raw activity row with owner and repository swapped for ``repo_fk``; NULLs kept."""
    keyed = lookup_key(
        with_owner(raw_activity),
        repos.select(F.col("repo_name").alias("repo"), F.col("user_name").alias("user"), "repo_id"),
        ["repo", "user"],
        "repo_id",
    )
    return keyed.select(
        F.col("day_id").alias("day_fk"),
        F.col("repo_id").alias("repo_fk"),
        *ACTIVITY,
        day_chunk("day_id").alias("_day_chunk"),
    )


def match_by_name(repos: DataFrame, projects: DataFrame) -> DataFrame:
    """``repos`` with the ``project_id`` of the exact same name, without those that have none; the owner is ignored.

    Matching is case-sensitive with no trimming, so many owners' repositories
    can map to one project and a name differing only in case maps to none.
    """
    return repos.join(projects.select(F.col("project_name").alias("repo_name"), "project_id"), "repo_name")


def _activity_sums(df: DataFrame) -> list[Column]:
    # sum() over only NULLs is NULL, so a measure with no value stays NULL.
    return [checked_int(F.sum(m), m).alias(m) for m in ACTIVITY]


def project_repo_totals(raw_activity: DataFrame, projects: DataFrame) -> DataFrame:
    """Activity per day and project, summed over all same-named repositories.

    Activity is first reduced per day and repository name (a hot repository
    collapses to one row per day inside each task), then matched to project
    names, so the join sees one row per day and name.
    """
    per_name = raw_activity.groupBy("day_id", "repo").agg(*[F.sum(m).alias(m) for m in ACTIVITY])
    named = per_name.join(projects.select(F.col("project_name").alias("repo"), "project_id"), "repo")
    return named.groupBy("day_id", "project_id").agg(*_activity_sums(named))


def project_download_totals(raw: DataFrame, projects: DataFrame) -> DataFrame:
    """Downloads per day and project over all versions, installers and Python versions."""
    per_name = raw.groupBy("day_id", "project").agg(F.sum("number_of_downloads").alias("_downloads"))
    return per_name.join(projects.select(F.col("project_name").alias("project"), "project_id"), "project").select(
        "day_id", "project_id", "project", checked_int("_downloads", "number_of_downloads").alias("number_of_downloads")
    )


def merge_by_name(raw: DataFrame, raw_activity: DataFrame) -> DataFrame:
    """The merged fact's rows under project names, without any keys: (day_id, project, downloads and activity)."""
    downloads = raw.groupBy("day_id", "project").agg(F.sum("number_of_downloads").alias("number_of_downloads"))
    per_name = raw_activity.groupBy("day_id", F.col("repo").alias("project"))
    return downloads.join(per_name.agg(*[F.sum(m).alias(m) for m in ACTIVITY]), ["day_id", "project"], "left")


def remap_fact(fact: DataFrame, mapping: DataFrame, key: str) -> DataFrame:
    """Keep the fact rows whose ``key`` has a mapping and attach the mapped keys."""
    return fact.join(mapping, key)


def star_join(fact: DataFrame, dims: list[tuple[DataFrame, str, str]]) -> DataFrame:
    """Inner-join a fact to its direct dimensions, given as (dimension, fact key, dimension key)."""
    out = fact
    for dim, fk, pk in dims:
        out = out.join(dim.withColumnRenamed(pk, fk), fk)
    return out


def snowflake_join(fact: DataFrame, fk: str, chain: list[tuple[DataFrame, str, str]]) -> DataFrame:
    """Follow a dimension hierarchy from a fact (for example version, then project).

    ``chain`` lists (dimension, its key, its key into the next level); the
    last level's link is ignored.  The levels are joined among themselves
    first, so the fact, by far the largest side, is shuffled once.
    """
    first, first_pk, link = chain[0]
    levels = first.withColumnRenamed(first_pk, fk)
    for dim, pk, next_link in chain[1:]:
        levels = levels.join(dim.withColumnRenamed(pk, link), link)
        link = next_link
    return fact.join(levels, fk)


def drill_across(downloads: DataFrame, activity: DataFrame) -> DataFrame:
    """Join the two day-and-project facts; downloads drive, activity-only days are dropped."""
    return downloads.join(activity, ["day_id", "project_id"], "left")


def fact_project_activity(raw: DataFrame, raw_activity: DataFrame, projects: DataFrame) -> DataFrame:
    """Merged fact at day and project grain: downloads plus same-named repository activity.

    Both sides are aggregated to the day-and-project grain before they meet,
    which both keeps the join small and is what makes the sums right.
    """
    merged = drill_across(project_download_totals(raw, projects), project_repo_totals(raw_activity, projects))
    return merged.select(
        F.col("day_id").alias("day_fk"),
        F.col("project_id").alias("project_fk"),
        "number_of_downloads",
        *ACTIVITY,
        day_chunk("day_id").alias("_day_chunk"),
    )
