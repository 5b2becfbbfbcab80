"""Jobs that build, audit and read the stored warehouse.

Each job writes under a fresh folder of the shared work root (taken from the
session's ``spark.checkpoint.dir``) and returns what it stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staryard.config import DEFAULT_RUN, RunSettings
from staryard.operators import datasets as ds
from staryard.operators.analytics import latest_rows
from staryard.operators import dimensions as dims
from staryard.operators import quality as q
from staryard.plans import country_mart
from staryard.plans import warehouse as wh
from staryard.sources import fs, publish
from staryard.sources.fs import new_run_dir
from staryard.sources.tables import COUNTRY_NAMES, DOWNLOAD_LOG, read_raw_downloads, read_raw_repo_activity, read_table


def _build(spark: SparkSession, tables_dir: str, downloads: bool, repos: bool, name: str,
           settings: RunSettings = DEFAULT_RUN) -> wh.Version:
    raw = read_raw_downloads(spark, tables_dir) if downloads else None
    act = read_raw_repo_activity(spark, tables_dir) if repos else None
    return wh.build_and_publish(spark, new_run_dir(spark, name), raw, act, settings)


def _store_only(spark: SparkSession, name: str, table: str, df: DataFrame) -> wh.Version:
    path = new_run_dir(spark, name)
    wh.store_table(table, df, path)
    return wh.Version(spark, path)


# --------------------------------------------------------------- dimensions

def dim_day(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT_RUN) -> DataFrame:
    """Calendar from the first processing day through the day before the run."""
    return dims.dim_day(spark, settings.first_day, settings.last_day)


DIM_DAY_SQL = """
SELECT CAST(strftime(d, '%Y%m%d') AS INT) AS day_id, CAST(d AS DATE) AS _date
FROM range(DATE '2024-01-01', DATE '2024-03-12', INTERVAL 1 DAY) t(d)
"""


def dim_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Project dimension, stored in id order."""
    raw = read_raw_downloads(spark, tables_dir)
    return _store_only(spark, "dim_project", "project", dims.dim_project(raw)).table("project")


DIM_PROJECT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY project) AS INT) AS project_id, project AS project_name
FROM (SELECT DISTINCT project FROM download_extract WHERE project IS NOT NULL)
"""


def dim_project_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Project-version dimension with its parent key, stored in id order."""
    raw = read_raw_downloads(spark, tables_dir)
    path = new_run_dir(spark, "dim_project_version")
    wh.store_table("project", dims.dim_project(raw), path)
    v = wh.Version(spark, path)
    wh.store_table("project_version", dims.dim_project_version(dims.project_versions(raw, v.table("project"))), path)
    return v.table("project_version")


DIM_PROJECT_VERSION_SQL = """
SELECT CAST(row_number() OVER (ORDER BY project, project_version) AS INT) AS project_version_id,
       project_version AS project_version_name,
       CAST(dense_rank() OVER (ORDER BY project) AS INT) AS project_fk
FROM (SELECT DISTINCT project, project_version FROM download_extract
      WHERE project IS NOT NULL AND project_version IS NOT NULL)
"""


def dim_installer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Installer dimension with the unknown member -1."""
    raw = read_raw_downloads(spark, tables_dir)
    return _store_only(spark, "dim_installer", "installer", dims.dim_installer(raw)).table("installer")


def dim_python_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Python-version dimension with the unknown member -1."""
    raw = read_raw_downloads(spark, tables_dir)
    return _store_only(spark, "dim_python_version", "python_version", dims.dim_python_version(raw)).table(
        "python_version")


_SMALL_DIM_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n) AS SMALLINT) AS {id}, n AS {name}
FROM (SELECT DISTINCT nullif({col}, '') AS n FROM download_extract WHERE nullif({col}, '') IS NOT NULL)
UNION ALL SELECT CAST(-1 AS SMALLINT), '{label}'
"""
DIM_INSTALLER_SQL = _SMALL_DIM_SQL.format(id="installer_id", name="installer_name", col="installer",
                                          label="Unknown installer")
DIM_PYTHON_VERSION_SQL = _SMALL_DIM_SQL.format(id="python_version_id", name="python_version_name",
                                               col="python_version", label="Unknown python version")


def dim_repo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repository dimension: one id per distinct (repository, owner)."""
    act = read_raw_repo_activity(spark, tables_dir)
    return _store_only(spark, "dim_repo", "repo", dims.dim_repo(act)).table("repo")


# -------------------------------------------------------------------- facts

def fact_download_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Download fact, stored partitioned by day with its day chunk."""
    return _build(spark, tables_dir, True, False, "download_mart").table("download_counts")


FACT_DOWNLOAD_COUNTS_SQL = f"""
WITH v AS ({DIM_PROJECT_VERSION_SQL.replace('project_version AS project_version_name', 'project, project_version')}),
     i AS ({DIM_INSTALLER_SQL}), p AS ({DIM_PYTHON_VERSION_SQL})
SELECT d.day_id AS day_fk, v.project_version_id AS project_version_fk,
       coalesce(i.installer_id, CAST(-1 AS SMALLINT)) AS installer_fk,
       coalesce(p.python_version_id, CAST(-1 AS SMALLINT)) AS python_version_fk,
       d.number_of_downloads, CAST(d.day_id % 11 AS SMALLINT) AS _day_chunk
FROM download_extract d
JOIN v ON v.project = d.project AND v.project_version = d.project_version
LEFT JOIN i ON i.installer_name = nullif(d.installer, '')
LEFT JOIN p ON p.python_version_name = nullif(d.python_version, '')
"""


def fact_repo_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repository activity fact, stored partitioned by day with its day chunk."""
    return _build(spark, tables_dir, False, True, "repo_mart").table("repo_activity")


# ---------------------------------------------------------------- data sets

def build_download_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build, audit and publish the download star schema; returns its flat data set."""
    return ds.unlabel_columns(_build(spark, tables_dir, True, False, "download_mart")
                              .table("download_counts_data_set"), ds.DOWNLOAD_LABELS)


def build_country_download_mart(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Build, audit and publish daily downloads per project and country from the download log; returns the flat data set."""
    log, names = (read_table(spark, tables_dir, t) for t in (DOWNLOAD_LOG, COUNTRY_NAMES))
    version = country_mart.build_country_mart(spark, log, names, root or new_run_dir(spark, "country_mart"))
    return ds.unlabel_columns(publish.read_published(spark, version, "country_downloads_data_set"), country_mart.LABELS)


BUILD_COUNTRY_DOWNLOAD_MART_SQL = """
WITH c AS (SELECT DISTINCT country_code, country_name FROM country_names WHERE country_name <> '')
SELECT l.day_id, l.file.project AS project, c.country_code, coalesce(c.country_name, 'Unknown country') AS country,
       count(*) AS number_of_downloads
FROM download_log l LEFT JOIN c ON c.country_code = l.country_code
WHERE l.details.installer.name <> 'bandersnatch' AND l.file.project IS NOT NULL GROUP BY ALL
"""


def download_counts_data_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat download data set of a freshly built download mart."""
    return build_download_mart(spark, tables_dir)


DOWNLOAD_COUNTS_DATA_SET_SQL = """
SELECT CAST(strptime(CAST(day_id AS VARCHAR), '%Y%m%d') AS DATE) AS download_date,
       CAST(dense_rank() OVER (ORDER BY project) AS VARCHAR) AS project_id, project, project_version,
       coalesce(nullif(installer, ''), 'Unknown installer') AS installer,
       coalesce(nullif(python_version, ''), 'Unknown python version') AS python_version, number_of_downloads
FROM download_extract WHERE day_id BETWEEN 20240101 AND 20240311
"""


def build_repo_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build, audit and publish the repository star schema; returns its flat data set."""
    return ds.unlabel_columns(_build(spark, tables_dir, False, True, "repo_mart")
                              .table("repo_activity_data_set"), ds.REPO_LABELS)


def repo_activity_data_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat repository activity data set of a freshly built repository mart."""
    return build_repo_mart(spark, tables_dir)


def build_project_activity_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build all marts, merge them per project and day, audit, publish; returns the merged data set."""
    return ds.unlabel_columns(_build(spark, tables_dir, True, True, "warehouse")
                              .table("project_activity_data_set"), ds.PROJECT_LABELS)


def project_activity_data_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat merged project activity data set of a freshly built warehouse."""
    return build_project_activity_mart(spark, tables_dir)


PROJECT_ACTIVITY_DATA_SET_SQL = """
WITH m AS (
  SELECT d.day_id, d.project, d.downloads, a.forks, a.commits, a.closed
  FROM (SELECT day_id, project, sum(number_of_downloads) AS downloads FROM download_extract GROUP BY 1, 2) d
  LEFT JOIN (SELECT day_id, repository, sum(number_of_forks) AS forks, sum(number_of_commits) AS commits,
                    sum(number_of_closed_pull_requests) AS closed FROM repo_activity_extract GROUP BY 1, 2) a
    ON a.day_id = d.day_id AND a.repository = d.project),
p AS (SELECT project, row_number() OVER (ORDER BY project) AS project_id
      FROM (SELECT DISTINCT project FROM download_extract))
SELECT CAST(strptime(CAST(m.day_id AS VARCHAR), '%Y%m%d') AS DATE) AS activity_date,
       CAST(p.project_id AS VARCHAR) AS project_id, m.project,
       CAST(m.downloads AS INT) AS number_of_downloads, CAST(m.forks AS INT) AS number_of_forks,
       CAST(m.commits AS INT) AS number_of_commits, CAST(m.closed AS INT) AS number_of_closed_pull_requests
FROM m JOIN p USING (project) WHERE m.day_id BETWEEN 20240101 AND 20240311
"""


# ---------------------------------------------------------- attribute tables

def download_attribute_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attribute table of the download data set."""
    return _build(spark, tables_dir, True, False, "download_mart").table("download_counts_attributes")


DOWNLOAD_ATTRIBUTE_VALUES_SQL = f"""
WITH d AS ({DOWNLOAD_COUNTS_DATA_SET_SQL})
SELECT attribute, value, count(*) AS row_count FROM (
  SELECT 'Project ID' AS attribute, project_id AS value FROM d UNION ALL
  SELECT 'Project', project FROM d UNION ALL
  SELECT 'Project version', project_version FROM d UNION ALL
  SELECT 'Installer', installer FROM d UNION ALL
  SELECT 'Python version', python_version FROM d)
WHERE value IS NOT NULL GROUP BY 1, 2
"""


def repo_attribute_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attribute table of the repository activity data set (User and Repo)."""
    return _build(spark, tables_dir, False, True, "repo_mart").table("repo_activity_attributes")


REPO_ATTRIBUTE_VALUES_SQL = """
WITH d AS (SELECT coalesce(nullif("user", ''), 'Unknown') AS user_name, repository AS repo_name
           FROM repo_activity_extract WHERE day_id BETWEEN 20240101 AND 20240311)
SELECT attribute, value, count(*) AS row_count FROM (
  SELECT 'User' AS attribute, user_name AS value FROM d UNION ALL SELECT 'Repo', repo_name FROM d)
WHERE value IS NOT NULL GROUP BY 1, 2
"""


def project_attribute_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attribute table of the merged project activity data set."""
    return _build(spark, tables_dir, True, True, "warehouse").table("project_activity_attributes")


PROJECT_ATTRIBUTE_VALUES_SQL = f"""
WITH d AS ({PROJECT_ACTIVITY_DATA_SET_SQL})
SELECT attribute, value, count(*) AS row_count FROM (
  SELECT 'Project ID' AS attribute, project_id AS value FROM d UNION ALL SELECT 'Project', project FROM d)
WHERE value IS NOT NULL GROUP BY 1, 2
"""


# ------------------------------------------------------------------ reading

# Default columns of each registered data set: all but its id column.
DATA_SETS = {
    "download_counts": ("download_counts_data_set", ds.DOWNLOAD_LABELS, "project_id"),
    "repo_activity": ("repo_activity_data_set", ds.REPO_LABELS, "repo_id"),
    "project_activity": ("project_activity_data_set", ds.PROJECT_LABELS, "project_id"),
}


def select_data_set(version: wh.Version, data_set: str, columns: list[str] | None = None) -> DataFrame:
    """Open a registered data set of a published version with its default columns."""
    table, labels, id_col = DATA_SETS[data_set]
    df = ds.unlabel_columns(version.table(table), labels)
    return df.select(*(columns or [c for c in labels if c != id_col]))


def browse_project_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published project activity data set with its default columns."""
    root = new_run_dir(spark, "warehouse")
    wh.build_and_publish(spark, root, read_raw_downloads(spark, tables_dir), read_raw_repo_activity(spark, tables_dir))
    return select_data_set(wh.current(spark, root), "project_activity")


def browse_download_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published download data set with its default columns."""
    root = new_run_dir(spark, "warehouse")
    wh.build_and_publish(spark, root, read_raw_downloads(spark, tables_dir), None)
    return select_data_set(wh.current(spark, root), "download_counts")


def browse_repo_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published repository activity data set with its default columns."""
    root = new_run_dir(spark, "warehouse")
    wh.build_and_publish(spark, root, None, read_raw_repo_activity(spark, tables_dir))
    return select_data_set(wh.current(spark, root), "repo_activity")


BROWSE_PROJECT_ACTIVITY_SQL = f"""
SELECT activity_date, project, number_of_downloads, number_of_forks, number_of_commits,
       number_of_closed_pull_requests FROM ({PROJECT_ACTIVITY_DATA_SET_SQL})
"""


def project_activity_report(spark: SparkSession, tables_dir: str, project: str = "quillpath", n: int = 10,
                            root: str | None = None) -> DataFrame:
    """Flagship report: a project's latest ``n`` days of downloads and repository activity.

    Reads one published version for every table it joins.  Without ``root``
    the warehouse is first built and published under a fresh folder.
    """
    if root is None:
        root = new_run_dir(spark, "warehouse")
        wh.build_and_publish(spark, root, read_raw_downloads(spark, tables_dir),
                             read_raw_repo_activity(spark, tables_dir))
    version = wh.current(spark, root)
    fact, projects = version.table("project_activity"), version.table("project")
    found = ds.slice_equal(projects, "project_name", project).select("project_id").first()
    if found:  # filters the scan; without such a project, the join leaves nothing
        fact = fact.where(F.col("project_fk") == found["project_id"])
    return report_from_tables(fact, version.table("day"), projects, project, n)


def report_from_tables(fact: DataFrame, calendar: DataFrame, projects: DataFrame, project: str, n: int) -> DataFrame:
    """The latest ``n`` calendar days of one project from the merged fact.

    The project filter is applied to the project dimension first, so the fact
    join keeps one project's rows; the final sort is a top-n.
    """
    one = ds.slice_equal(projects, "project_name", project).select(
        F.col("project_id").alias("project_fk"), "project_name")
    rows = fact.join(F.broadcast(one), "project_fk").join(
        F.broadcast(calendar.select(F.col("day_id").alias("day_fk"), "_date")), "day_fk")
    return latest_rows(rows, "_date", n).select(
        "_date", "project_name", "number_of_downloads", "number_of_forks", "number_of_commits",
        "number_of_closed_pull_requests",
    )


PROJECT_ACTIVITY_REPORT_SQL = f"""
SELECT activity_date AS _date, project AS project_name, number_of_downloads, number_of_forks, number_of_commits,
       number_of_closed_pull_requests
FROM ({PROJECT_ACTIVITY_DATA_SET_SQL}) WHERE project = 'quillpath' ORDER BY activity_date DESC LIMIT 10
"""


# ------------------------------------------------------------------- audits

def raw_null_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts of the raw tables' required columns."""
    return wh.not_null_checks(read_raw_downloads(spark, tables_dir), read_raw_repo_activity(spark, tables_dir))


RAW_NULL_VIOLATIONS_SQL = """
SELECT 'download_extract' AS table_name, c AS column_name, n AS null_rows FROM (
  SELECT count(*) FILTER (WHERE day_id IS NULL) AS day_id, count(*) FILTER (WHERE project IS NULL) AS project,
         count(*) FILTER (WHERE project_version IS NULL) AS project_version,
         count(*) FILTER (WHERE number_of_downloads IS NULL) AS number_of_downloads FROM download_extract)
UNPIVOT (n FOR c IN (day_id, project, project_version, number_of_downloads))
UNION ALL
SELECT 'repo_activity_extract', c, n FROM (
  SELECT count(*) FILTER (WHERE day_id IS NULL) AS day_id, count(*) FILTER (WHERE repository IS NULL) AS repository
  FROM repo_activity_extract)
UNPIVOT (n FOR c IN (day_id, repository))
"""


def _write_warehouse(spark: SparkSession, tables_dir: str, name: str,
                     settings: RunSettings = DEFAULT_RUN) -> tuple[wh.Version, DataFrame, DataFrame]:
    raw = read_raw_downloads(spark, tables_dir)
    act = read_raw_repo_activity(spark, tables_dir)
    path = publish.new_version(spark, new_run_dir(spark, name))
    wh.write_all(spark, raw, act, settings, path)
    return wh.Version(spark, path), raw, act


ALL_TABLES = wh.DOWNLOAD_TABLES + [t for t in wh.REPO_TABLES if t != "day"] + wh.PROJECT_TABLES


def dimension_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL or repeated surrogate ids in the five dimensions."""
    raw = read_raw_downloads(spark, tables_dir)
    act = read_raw_repo_activity(spark, tables_dir)
    path = new_run_dir(spark, "dimensions")
    v = wh.Version(spark, path)
    wh.store_table("project", dims.dim_project(raw), path)
    wh.store_table("project_version", dims.dim_project_version(dims.project_versions(raw, v.table("project"))), path)
    wh.store_table("installer", dims.dim_installer(raw), path)
    wh.store_table("python_version", dims.dim_python_version(raw), path)
    wh.store_table("repo", dims.dim_repo(act), path)
    present = {"project", "project_version", "installer", "python_version", "repo"}
    return q.union_all([report for _, report in wh.primary_key_checks(v, present)])


def natural_key_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated natural keys and grains in the dimensions and merged facts."""
    v, _, _ = _write_warehouse(spark, tables_dir, "warehouse")
    return q.union_all([report for _, report in wh.unique_checks(v, set(ALL_TABLES))])


def orphan_fact_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact and dimension references that point to no parent row."""
    v, _, _ = _write_warehouse(spark, tables_dir, "warehouse")
    return q.union_all([report for _, report in wh.foreign_key_checks(v, set(ALL_TABLES))])


def audit_warehouse(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Every integrity check over a built warehouse, one violation count per check and target.

    The report is stored beside the version.  Any violation stops the run
    with :class:`AuditFailed` and leaves the previous version published.
    """
    raw, act = read_raw_downloads(spark, tables_dir), read_raw_repo_activity(spark, tables_dir)

    def audit(path: str) -> DataFrame:
        report = wh.audit_report(spark, path, ALL_TABLES, raw, act, ("download_extract", "repo_activity_extract"))
        report.select("check", "target", "violations").write.parquet(f"{path}/audit")
        return publish.read_published(spark, path, "audit")

    version = publish.publish_snapshot(
        spark, root or new_run_dir(spark, "warehouse"), lambda path: wh.write_all(spark, raw, act, DEFAULT_RUN, path), audit)
    return publish.read_published(spark, version, "audit")


def reconcile_download_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw day: download totals of the raw table, fact, flat data set and merged fact.

    Activity never changes the merged fact's downloads, so only the download mart is built.
    """
    raw = read_raw_downloads(spark, tables_dir)
    path = publish.new_version(spark, new_run_dir(spark, "download_totals"))
    wh.write_download_mart(spark, raw, DEFAULT_RUN, path)
    v = wh.Version(spark, path)
    merged = wh.project_downloads_from_fact(v.table("download_counts"), v.table("project_version"))
    raw_t = raw.groupBy("day_id").agg(F.sum("number_of_downloads").alias("raw_downloads"))
    fact_t = v.table("download_counts").groupBy(F.col("day_fk").alias("day_id")).agg(
        F.sum("number_of_downloads").alias("fact_downloads"))
    data_set = ds.unlabel_columns(v.table("download_counts_data_set"), ds.DOWNLOAD_LABELS)
    set_t = data_set.groupBy(
        (F.year("download_date") * 10000 + F.month("download_date") * 100 + F.dayofmonth("download_date"))
        .cast("int").alias("day_id")).agg(F.sum("number_of_downloads").alias("data_set_downloads"))
    merged_t = merged.groupBy(F.col("day_fk").alias("day_id")).agg(
        F.sum("number_of_downloads").alias("merged_downloads"))
    out = raw_t.join(fact_t, "day_id", "left").join(set_t, "day_id", "left").join(merged_t, "day_id", "left")
    return out.select(
        "day_id", "raw_downloads",
        F.coalesce("fact_downloads", F.lit(0)).cast("bigint").alias("fact_downloads"),
        F.coalesce("data_set_downloads", F.lit(0)).cast("bigint").alias("data_set_downloads"),
        F.coalesce("merged_downloads", F.lit(0)).cast("bigint").alias("merged_downloads"),
    )


RECONCILE_DOWNLOAD_TOTALS_SQL = """
SELECT day_id, CAST(sum(number_of_downloads) AS BIGINT) AS raw_downloads,
       CAST(sum(number_of_downloads) AS BIGINT) AS fact_downloads,
       CAST(CASE WHEN day_id BETWEEN 20240101 AND 20240311 THEN sum(number_of_downloads) ELSE 0 END AS BIGINT)
         AS data_set_downloads,
       CAST(sum(number_of_downloads) AS BIGINT) AS merged_downloads
FROM download_extract GROUP BY day_id
"""


def publish_warehouse_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build all marts aside, audit them, publish them as one version; lists its tables and rows."""
    root = new_run_dir(spark, "warehouse")
    wh.build_and_publish(spark, root, read_raw_downloads(spark, tables_dir), read_raw_repo_activity(spark, tables_dir))
    v = wh.current(spark, root)
    counts = [v.table(t).select(F.lit(v.path).alias("version"), F.lit(t).alias("table_name"))
              .groupBy("version", "table_name").agg(F.count(F.lit(1)).alias("rows")) for t in ALL_TABLES]
    return q.union_all(counts)
