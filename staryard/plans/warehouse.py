"""Build the three marts, audit them and publish them together as one version.

Layout of a version folder (all Parquet):

* ``day``                                          calendar
* ``project``, ``project_version``, ``installer``, ``python_version``, ``repo``
                                                   dimensions, stored in id order
* ``download_counts``, ``repo_activity``, ``project_activity``
                                                   facts, partitioned by ``day_fk``
* ``python_repo_activity``                         repository activity per day and project
* ``*_data_set``                                   flat labelled data sets (zstd)
* ``*_attributes``                                 attribute tables of the data sets

Dimensions are written once and read back by every consumer, so each key
assignment runs once per build.  The merged mart reads the stored download
and repository marts of the same version.

A version can extend a published one (see :func:`extend_and_publish`).  Its folder
then holds only new dimension members and the rows of new days; the calendar
and the attribute tables are written anew.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staryard.config import DEFAULT_RUN, RunSettings
from staryard.functions import checked_cast, checked_int, day_chunk
from staryard.operators import datasets as ds
from staryard.operators import dimensions as dims
from staryard.operators import facts
from staryard.operators import quality as q
from staryard.sources import publish
from staryard.sources.storage import write_columnar, write_partitioned, write_sorted

DOWNLOAD_TABLES = ["day", "project", "project_version", "installer", "python_version", "download_counts",
                   "download_counts_data_set", "download_counts_attributes"]
REPO_TABLES = ["day", "repo", "repo_activity", "repo_activity_data_set", "repo_activity_attributes"]
PROJECT_TABLES = ["python_repo_activity", "project_activity", "project_activity_data_set",
                  "project_activity_attributes"]

PARTITIONED = {"download_counts", "repo_activity", "project_activity"}

# Dimensions whose key assignment already leaves them in id order.
IN_ID_ORDER = {"project", "repo"}

# Required columns of the raw tables (the load's not-null rules).
RAW_DOWNLOAD_REQUIRED = ["day_id", "project", "project_version", "number_of_downloads"]
RAW_ACTIVITY_REQUIRED = ["day_id", "repo"]


@dataclass
class Version:
    """Reads the tables of one stored warehouse version."""

    spark: SparkSession
    path: str
    _tables: dict = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        """A stored table; the file listing is done once per table and version."""
        if name not in self._tables:
            df = publish.read_published(self.spark, self.path, name)
            if name in PARTITIONED:
                # Partition columns come back last; restore the stored column order.
                cols = [c for c in df.columns if c != "day_fk"]
                df = df.select("day_fk", *cols)
            self._tables[name] = df
        return self._tables[name]

    def part(self, name: str) -> DataFrame:
        """The rows of a table that are stored with this version itself, not with one it extends."""
        rows = self.spark.read.schema(self.table(name).schema).parquet(f"{self.path}/{name}")
        return rows.select(self.table(name).columns)


def run_concurrently(*steps: Callable[[], None]) -> None:
    """Run independent write steps as concurrent Spark jobs and wait for all of them.

    Each step submits its own jobs from its own thread, so the scheduler can
    run the stages of independent tables side by side; the first failure is
    raised once every step has finished.
    """
    if not steps:
        return
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
    for f in futures:
        f.result()


def store_table(name: str, df: DataFrame, path: str) -> None:
    """Store one warehouse table under a version: facts by day, data sets as zstd columns, dimensions in id order."""
    target = f"{path}/{name}"
    if name in PARTITIONED:
        write_partitioned(df, target, "day_fk", order=("project_fk",) if name == "project_activity" else ())
    elif name.endswith("_data_set"):
        write_columnar(df, target)
    elif name.endswith("_attributes"):
        write_columnar(df, target)
    else:
        key = {"day": "day_id"}.get(name, f"{name}_id")
        if name in IN_ID_ORDER:
            df.write.parquet(target)
        elif key in df.columns:
            write_sorted(df, target, [key])
        else:
            df.write.parquet(target)


def new_members(number: Callable[[DataFrame], DataFrame], rows: DataFrame, known: DataFrame | None, id_col: str,
                names: dict[str, str]) -> DataFrame:
    """Numbered members of ``rows``; with a ``known`` dimension only those it lacks, with ids after its last one.

    ``names`` gives the dimension's column for each of the rows' columns.
    """
    if known is None:
        return number(rows)
    held = known.select(*[F.col(column).alias(name) for name, column in names.items()])
    last = max(known.agg(F.max(id_col)).first()[0] or 0, 0)
    added = number(rows.join(held, list(names), "left_anti")).where(F.col(id_col) > 0)
    kind = known.schema[id_col].dataType.simpleString()
    return added.withColumn(id_col, checked_cast(F.col(id_col) + F.lit(last), kind, id_col))


def named_versions(v: Version) -> DataFrame:
    """Project versions under their names: (project, project_version, project_version_id)."""
    projects = v.table("project").select(F.col("project_id").alias("project_fk"), F.col("project_name").alias("project"))
    return v.table("project_version").join(projects, "project_fk").select(
        "project", F.col("project_version_name").alias("project_version"), "project_version_id")


def store_attributes(spark: SparkSession, path: str, data_set: str, attributes: list[str], old: Version | None) -> None:
    """Attribute table of a stored data set; the counts of an extended version are carried on."""
    name = data_set.replace("_data_set", "_attributes")
    counts = ds.attribute_values(Version(spark, path).part(data_set), attributes)
    if old is not None:
        both = old.table(name).unionByName(counts)
        counts = both.groupBy("attribute", "value").agg(F.sum("row_count").alias("row_count"))
    store_table(name, counts, path)


# ---------------------------------------------------------------- download mart

def write_download_mart(spark: SparkSession, raw: DataFrame, settings: RunSettings, path: str,
                        with_calendar: bool = True, old: Version | None = None) -> None:
    """Write the download dimensions, fact and flat data set (and the calendar if asked) under ``path``.

    With ``old``, ``raw`` holds only new days, and only members that ``old`` lacks are added.
    """
    v = Version(spark, path)
    if with_calendar:
        store_table("day", dims.dim_day(spark, settings.first_day, settings.last_day), path)

    numbered = {}

    def number_versions() -> None:
        # Version ids need no project ids, so both keys are assigned side by side.
        numbered["versions"] = new_members(
            dims.numbered_project_versions, raw, old and named_versions(old), "project_version_id",
            {"project": "project", "project_version": "project_version"})

    def store_dimension(name: str, number: Callable[[DataFrame], DataFrame]) -> None:
        store_table(name, new_members(number, raw, old and old.table(name), f"{name}_id", {name: f"{name}_name"}), path)

    run_concurrently(
        lambda: store_dimension("project", dims.dim_project),
        number_versions,
        lambda: store_dimension("installer", dims.dim_installer),
        lambda: store_dimension("python_version", dims.dim_python_version),
    )
    keyed = dims.attach_projects(numbered["versions"], v.table("project"))
    store_table("project_version", dims.dim_project_version(keyed), path)
    fact = facts.fact_download_counts(raw, named_versions(v), v.table("installer"), v.table("python_version"))
    store_table("download_counts", fact, path)
    data_set = ds.download_counts_data_set(
        v.part("download_counts"), v.table("day"), v.table("project_version"), v.table("project"),
        v.table("installer"), v.table("python_version"),
    )
    store_table("download_counts_data_set", ds.label_columns(data_set, ds.DOWNLOAD_LABELS), path)


# ------------------------------------------------------------------ repo mart

def write_repo_mart(spark: SparkSession, raw_activity: DataFrame, settings: RunSettings, path: str,
                    with_calendar: bool = True, old: Version | None = None) -> None:
    """Write the repository dimension, fact and flat data set (and the calendar if asked) under ``path``; ``old`` as above."""
    v = Version(spark, path)
    if with_calendar:
        store_table("day", dims.dim_day(spark, settings.first_day, settings.last_day), path)
    repos = new_members(dims.dim_repo, dims.with_owner(raw_activity), old and old.table("repo"), "repo_id",
                        {"repo": "repo_name", "user": "user_name"})
    store_table("repo", repos, path)
    store_table("repo_activity", facts.fact_repo_activity(raw_activity, v.table("repo")), path)
    data_set = ds.repo_activity_data_set(v.part("repo_activity"), v.table("day"), v.table("repo"))
    store_table("repo_activity_data_set", ds.label_columns(data_set, ds.REPO_LABELS), path)


# ----------------------------------------------------------- merged project mart

def project_downloads_from_fact(fact: DataFrame, versions: DataFrame) -> DataFrame:
    """Downloads per day and project from the download fact.

    The fact is first reduced per day and version (map-side partial sums), then
    mapped to projects, so the version join sees one row per day and version.
    """
    per_version = fact.groupBy("day_fk", "project_version_fk").agg(F.sum("number_of_downloads").alias("_d"))
    mapped = per_version.join(
        versions.select(F.col("project_version_id").alias("project_version_fk"), "project_fk"), "project_version_fk"
    )
    return mapped.groupBy("day_fk", "project_fk").agg(checked_int(F.sum("_d"), "number_of_downloads")
                                                      .alias("number_of_downloads"))


def project_activity_from_fact(fact: DataFrame, repos: DataFrame, projects: DataFrame) -> DataFrame:
    """Repository activity per day and project over all same-named repositories, from the repo fact."""
    per_repo = fact.groupBy("day_fk", "repo_fk").agg(*[F.sum(m).alias(m) for m in facts.ACTIVITY])
    mapping = facts.match_by_name(repos, projects).select(
        F.col("repo_id").alias("repo_fk"), F.col("project_id").alias("project_fk")
    )
    named = facts.remap_fact(per_repo, mapping, "repo_fk")
    return named.groupBy("day_fk", "project_fk").agg(
        *[checked_int(F.sum(m), m).alias(m) for m in facts.ACTIVITY]
    )


def write_project_mart(spark: SparkSession, path: str, old: Version | None = None) -> None:
    """Merge the stored download and repository marts of ``path`` per day and project; with ``old``, only new days."""
    v = Version(spark, path)
    activity = project_activity_from_fact(v.part("repo_activity"), v.table("repo"), v.table("project"))
    downloads = project_downloads_from_fact(v.part("download_counts"), v.table("project_version"))
    merged = facts.drill_across(
        downloads.withColumnsRenamed({"day_fk": "day_id", "project_fk": "project_id"}),
        activity.withColumnsRenamed({"day_fk": "day_id", "project_fk": "project_id"}),
    ).select(F.col("day_id").alias("day_fk"), F.col("project_id").alias("project_fk"), "number_of_downloads",
             *facts.ACTIVITY, day_chunk("day_id").alias("_day_chunk"))
    run_concurrently(
        lambda: store_table("python_repo_activity", activity.select(
            F.col("day_fk").alias("day_id"), F.col("project_fk").alias("project_id"), *facts.ACTIVITY), path),
        lambda: store_table("project_activity", merged, path),
    )
    data_set = ds.project_activity_data_set(v.part("project_activity"), v.table("day"), v.table("project"))
    store_table("project_activity_data_set", ds.label_columns(data_set, ds.PROJECT_LABELS), path)
    store_attributes(spark, path, "project_activity_data_set", ds.PROJECT_ATTRIBUTES, old)


# ---------------------------------------------------------------------- audit

def not_null_checks(raw: DataFrame | None, raw_activity: DataFrame | None,
                    download_name: str = "download_extract", activity_name: str = "repo_activity_extract",
                    activity_repo_label: str = "repository") -> DataFrame | None:
    """NULL counts of the raw tables' required columns (table_name, column_name, null_rows)."""
    parts = []
    if raw is not None:
        parts.append(q.check_not_null(raw, download_name, RAW_DOWNLOAD_REQUIRED))
    if raw_activity is not None:
        renamed = raw_activity.withColumnRenamed("repo", activity_repo_label)
        parts.append(q.check_not_null(renamed, activity_name, ["day_id", activity_repo_label]))
    return q.union_all(parts) if parts else None


def not_null_report(raw: DataFrame | None, raw_activity: DataFrame | None) -> DataFrame:
    """The same counts in the form of an audit: (check, target, violations)."""
    found = not_null_checks(raw, raw_activity, "raw_downloads", "raw_repo_activity", "repo")
    target = F.concat_ws(".", "table_name", "column_name")
    return found.select(F.lit("not_null").alias("check"), target.alias("target"), F.col("null_rows").alias("violations"))


def primary_key_checks(v: Version, tables: set[str]) -> list[tuple[str, DataFrame]]:
    out = []
    for name in ["project", "project_version", "installer", "python_version", "repo"]:
        if name in tables:
            out.append((name, q.check_primary_key(v.table(name), f"{name}_id", name)))
    return out


def unique_checks(v: Version, tables: set[str]) -> list[tuple[str, DataFrame]]:
    specs = [
        ("project", ["project_name"], "project.project_name"),
        ("project_version", ["project_fk", "project_version_name"], "project_version.project_fk|project_version_name"),
        ("installer", ["installer_name"], "installer.installer_name"),
        ("python_version", ["python_version_name"], "python_version.python_version_name"),
        ("python_repo_activity", ["day_id", "project_id"], "python_repo_activity.day_id|project_id"),
        ("project_activity", ["day_fk", "project_fk"], "project_activity.day_fk|project_fk"),
    ]
    return [(name, q.check_unique(v.table(t), cols, name)) for t, cols, name in specs if t in tables]


def foreign_key_checks(v: Version, tables: set[str]) -> list[tuple[str, DataFrame]]:
    specs = [
        ("download_counts", "day_fk", "day", "day_id"),
        ("download_counts", "project_version_fk", "project_version", "project_version_id"),
        ("download_counts", "installer_fk", "installer", "installer_id"),
        ("download_counts", "python_version_fk", "python_version", "python_version_id"),
        ("project_version", "project_fk", "project", "project_id"),
        ("repo_activity", "day_fk", "day", "day_id"),
        ("repo_activity", "repo_fk", "repo", "repo_id"),
        ("project_activity", "day_fk", "day", "day_id"),
        ("project_activity", "project_fk", "project", "project_id"),
    ]
    out = []
    for child, fk, parent, pk in specs:
        if child in tables and parent in tables:
            name = f"{child}.{fk}->{parent}"
            out.append((name, q.check_foreign_key(v.table(child), fk, v.table(parent), pk, name)))
    return out


def audit_report(spark: SparkSession, path: str, tables: list[str], raw: DataFrame | None = None,
                 raw_activity: DataFrame | None = None, raw_names: tuple[str, str] = ("raw_downloads",
                                                                                      "raw_repo_activity")) -> DataFrame:
    """One violation count per check and target over a stored version: (check, target, violations).

    Every check is a small aggregation of its own; they run as concurrent
    Spark jobs and each returns one number, so the report holds one row per
    check and target (a fixed, small count) whatever the data size.
    """
    v = Version(spark, path)
    present = set(tables)
    counts: list[tuple[str, str, Callable[[], int]]] = []
    if raw is not None or raw_activity is not None:
        nn = not_null_checks(raw, raw_activity, raw_names[0], raw_names[1], "repo")
        names = [(raw_names[0], c) for c in RAW_DOWNLOAD_REQUIRED] if raw is not None else []
        names += [(raw_names[1], c) for c in RAW_ACTIVITY_REQUIRED] if raw_activity is not None else []
        null_rows = {}

        def null_counts() -> None:
            for r in nn.collect():
                null_rows[(r["table_name"], r["column_name"])] = r["null_rows"]

        counts.append(("", "", null_counts))
    else:
        names, null_rows = [], {}

    def total(report: DataFrame) -> Callable[[], int]:
        return lambda: report.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]

    checks = [("primary_key", n, r) for n, r in primary_key_checks(v, present)]
    checks += [("unique", n, r) for n, r in unique_checks(v, present)]
    checks += [("foreign_key", n, r) for n, r in foreign_key_checks(v, present)]
    results: dict[tuple[str, str], int] = {}

    def run(item) -> None:
        check, target, fn = item
        value = fn()
        if check:
            results[(check, target)] = int(value)

    items = counts + [(c, t, total(r)) for c, t, r in checks]
    with ThreadPoolExecutor(max_workers=min(8, len(items))) as pool:
        list(pool.map(run, items))
    rows = [("not_null", f"{t}.{c}", int(null_rows[(t, c)])) for t, c in names]
    rows += [(c, t, results[(c, t)]) for c, t, _ in checks]
    return spark.createDataFrame(rows, "check string, target string, violations bigint")


# -------------------------------------------------------------------- publish

def write_all(spark: SparkSession, raw: DataFrame | None, raw_activity: DataFrame | None,
              settings: RunSettings, path: str, old: Version | None = None) -> None:
    """Write every mart the raw tables allow under ``path``.

    The calendar goes first; the download and repository marts are
    independent and are written concurrently; the merged mart reads both.
    """
    store_table("day", dims.dim_day(spark, settings.first_day, settings.last_day), path)
    steps = []
    if raw is not None:
        steps.append(lambda: write_download_mart(spark, raw, settings, path, with_calendar=False, old=old))
    if raw_activity is not None:
        steps.append(lambda: write_repo_mart(spark, raw_activity, settings, path, with_calendar=False, old=old))
    run_concurrently(*steps)
    # Attribute tables read only their data set, so they run beside the merge.
    finals = []
    if raw is not None:
        finals.append(lambda: store_attributes(spark, path, "download_counts_data_set", ds.DOWNLOAD_ATTRIBUTES, old))
    if raw_activity is not None:
        finals.append(lambda: store_attributes(spark, path, "repo_activity_data_set", ds.REPO_ATTRIBUTES, old))
    if raw is not None and raw_activity is not None:
        finals.append(lambda: write_project_mart(spark, path, old))
    run_concurrently(*finals)


def build_and_publish(spark: SparkSession, root: str, raw: DataFrame | None, raw_activity: DataFrame | None,
                      settings: RunSettings = DEFAULT_RUN) -> Version:
    """Build whichever marts the raw tables allow, audit them, and publish them as one version.

    With both raw tables, all three marts are built and published together.
    Required columns of the raw tables are checked first, since no mart can be
    built from rows without them.
    """
    tables: list[str] = []
    if raw is not None:
        tables += DOWNLOAD_TABLES
    if raw_activity is not None:
        tables += [t for t in REPO_TABLES if t not in tables]
    if raw is not None and raw_activity is not None:
        tables += PROJECT_TABLES

    def write_tables(path: str) -> None:
        write_all(spark, raw, raw_activity, settings, path)

    def audit(path: str) -> DataFrame:
        return audit_report(spark, path, tables)

    if raw is not None or raw_activity is not None:
        publish.require_clean(not_null_report(raw, raw_activity))

    return Version(spark, publish.publish_snapshot(spark, root, write_tables, audit))


def extend_and_publish(spark: SparkSession, root: str, raw: DataFrame, raw_activity: DataFrame,
                       settings: RunSettings = DEFAULT_RUN) -> Version:
    """Add the days after the last published one to the warehouse under ``root``, as a new version.

    Existing ids stay as they are and new members get the next ones.  Nothing
    that is already published is written again: the new version refers to it.
    Keys are audited over old and new rows.  Without new days, the published
    version is returned.  Rows that arrive late for a published day need a full
    build, which also joins the parts that many extensions leave.
    """
    old = current(spark, root)
    last = max(old.table(t).agg(F.max("day_fk")).first()[0] or 0 for t in ("download_counts", "repo_activity"))
    new_rows = [df.where(F.col("day_id") > last) for df in (raw, raw_activity)]
    if all(df.isEmpty() for df in new_rows):
        return old
    tables = [*DOWNLOAD_TABLES, *(t for t in REPO_TABLES if t != "day"), *PROJECT_TABLES]
    publish.require_clean(not_null_report(*new_rows))

    def write_tables(path: str) -> None:
        publish.build_on(spark, path, old.path, [t for t in tables if t != "day" and not t.endswith("_attributes")])
        write_all(spark, *new_rows, settings, path, old)

    return Version(spark, publish.publish_snapshot(spark, root, write_tables, lambda path: audit_report(spark, path, tables)))


def current(spark: SparkSession, root: str) -> Version:
    """The newest published version under ``root``; fails when none is published."""
    path = publish.published_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no published warehouse version under {root}")
    return Version(spark, path)
