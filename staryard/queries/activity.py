"""Reports over repository activity and its match to projects.

The merge matches repositories to projects on the exact, case-sensitive
name with any owner.  Every report reduces both sides to one row per name
(and day where needed) before they meet, so a hot repository or project is
combined inside each task and the joins see distinct keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staryard.functions import owner_or_unknown, week_start
from staryard.operators import dimensions as dims
from staryard.operators import facts
from staryard.operators.analytics import top_k
from staryard.sources.fs import new_run_dir
from staryard.sources.storage import write_partitioned
from staryard.sources.tables import read_raw_downloads, read_raw_repo_activity

ACTIVITY = facts.ACTIVITY


def _project_names(raw: DataFrame) -> DataFrame:
    return raw.select("project").where(F.col("project").isNotNull()).distinct()


def top_repos_by_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten (owner, repository) pairs with the most commits; ties by repository then owner."""
    act = read_raw_repo_activity(spark, tables_dir)
    per_repo = act.groupBy(owner_or_unknown("user").alias("owner"), F.col("repo").alias("repository")).agg(
        F.sum("number_of_commits").alias("commits")
    )
    best = top_k(per_repo.where(F.col("commits") > 0), 10,
                 [F.col("commits").desc(), F.col("repository").asc(), F.col("owner").asc()])
    return best.select("rank", "owner", "repository", "commits")


TOP_REPOS_BY_COMMITS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY commits DESC, repository, owner) AS INT) AS rank, owner, repository, commits
FROM (SELECT coalesce(nullif("user", ''), 'Unknown') AS owner, repository,
             CAST(sum(number_of_commits) AS BIGINT) AS commits
      FROM repo_activity_extract GROUP BY 1, 2)
WHERE commits > 0 ORDER BY commits DESC, repository, owner LIMIT 10
"""


def daily_activity_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: total downloads and total forks, commits and closed pull requests."""
    downloads = read_raw_downloads(spark, tables_dir).groupBy("day_id").agg(
        F.sum("number_of_downloads").alias("downloads")
    )
    act = read_raw_repo_activity(spark, tables_dir).groupBy("day_id").agg(
        F.sum("number_of_forks").alias("forks"),
        F.sum("number_of_commits").alias("commits"),
        F.sum("number_of_closed_pull_requests").alias("closed_pull_requests"),
    )
    return downloads.join(act, "day_id", "full").select(
        "day_id", "downloads", "forks", "commits", "closed_pull_requests"
    )


DAILY_ACTIVITY_TOTALS_SQL = """
SELECT coalesce(d.day_id, a.day_id) AS day_id, d.downloads, a.forks, a.commits, a.closed_pull_requests
FROM (SELECT day_id, CAST(sum(number_of_downloads) AS BIGINT) AS downloads FROM download_extract GROUP BY day_id) d
FULL JOIN (SELECT day_id, CAST(sum(number_of_forks) AS BIGINT) AS forks,
                  CAST(sum(number_of_commits) AS BIGINT) AS commits,
                  CAST(sum(number_of_closed_pull_requests) AS BIGINT) AS closed_pull_requests
           FROM repo_activity_extract GROUP BY day_id) a ON d.day_id = a.day_id
"""

# Merged project-day rows as DuckDB SQL: downloads drive, same-named activity of any owner.
MERGED_PROJECT_DAYS_SQL = """
SELECT d.day_id, d.project, d.downloads, a.forks, a.commits, a.closed
FROM (SELECT day_id, project, sum(number_of_downloads) AS downloads FROM download_extract GROUP BY 1, 2) d
LEFT JOIN (SELECT day_id, repository, sum(number_of_forks) AS forks, sum(number_of_commits) AS commits,
                  sum(number_of_closed_pull_requests) AS closed
           FROM repo_activity_extract GROUP BY 1, 2) a
  ON a.day_id = d.day_id AND a.repository = d.project
"""


def weekly_project_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged project activity rolled up per ISO week (starting Monday) and project."""
    daily = facts.merge_by_name(read_raw_downloads(spark, tables_dir), read_raw_repo_activity(spark, tables_dir))
    week = week_start(F.to_date(F.col("day_id").cast("string"), "yyyyMMdd")).alias("week_start")
    return daily.groupBy(week, "project").agg(
        F.sum("number_of_downloads").alias("downloads"),
        F.sum("number_of_forks").alias("forks"),
        F.sum("number_of_commits").alias("commits"),
        F.sum("number_of_closed_pull_requests").alias("closed_pull_requests"),
    )


WEEKLY_PROJECT_ACTIVITY_SQL = f"""
WITH m AS ({MERGED_PROJECT_DAYS_SQL})
SELECT CAST(date_trunc('week', strptime(CAST(day_id AS VARCHAR), '%Y%m%d')) AS DATE) AS week_start, project,
       CAST(sum(downloads) AS BIGINT) AS downloads, CAST(sum(forks) AS BIGINT) AS forks,
       CAST(sum(commits) AS BIGINT) AS commits, CAST(sum(closed) AS BIGINT) AS closed_pull_requests
FROM m GROUP BY 1, 2
"""


def projects_without_repo_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Downloaded projects whose name no repository carries exactly, with their downloads."""
    raw = read_raw_downloads(spark, tables_dir)
    names = read_raw_repo_activity(spark, tables_dir).select(F.col("repo").alias("project")).distinct()
    totals = raw.groupBy("project").agg(F.sum("number_of_downloads").alias("downloads"))
    return totals.join(names, "project", "left_anti")


PROJECTS_WITHOUT_REPO_ACTIVITY_SQL = """
SELECT project, CAST(sum(number_of_downloads) AS BIGINT) AS downloads FROM download_extract
WHERE project NOT IN (SELECT repository FROM repo_activity_extract WHERE repository IS NOT NULL)
GROUP BY project
"""


def ambiguous_repo_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projects whose name is carried by repositories of two or more owners."""
    raw = read_raw_downloads(spark, tables_dir)
    act = read_raw_repo_activity(spark, tables_dir)
    per_owner = act.groupBy(F.col("repo").alias("project"), owner_or_unknown("user").alias("owner")).agg(
        F.count(F.lit(1)).alias("n")
    )
    per_name = per_owner.groupBy("project").agg(
        F.count(F.lit(1)).alias("owners"), F.sum("n").alias("repo_rows")
    )
    return per_name.where(F.col("owners") >= 2).join(_project_names(raw), "project", "left_semi")


AMBIGUOUS_REPO_MATCHES_SQL = """
SELECT repository AS project, count(DISTINCT coalesce(nullif("user", ''), 'Unknown')) AS owners,
       count(*) AS repo_rows
FROM repo_activity_extract
WHERE repository IN (SELECT project FROM download_extract)
GROUP BY repository HAVING count(DISTINCT coalesce(nullif("user", ''), 'Unknown')) >= 2
"""


def case_only_repo_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repository names equal to a project only after lower-casing both, with their rows."""
    raw = read_raw_downloads(spark, tables_dir)
    repos = read_raw_repo_activity(spark, tables_dir).groupBy(F.col("repo").alias("repository")).agg(
        F.count(F.lit(1)).alias("repo_rows")
    )
    projects = _project_names(raw)
    joined = repos.withColumn("_k", F.lower("repository")).join(
        projects.withColumn("_k", F.lower("project")), "_k"
    )
    return joined.where(F.col("repository") != F.col("project")).select("repository", "project", "repo_rows")


CASE_ONLY_REPO_MATCHES_SQL = """
SELECT r.repository, p.project, r.repo_rows
FROM (SELECT repository, count(*) AS repo_rows FROM repo_activity_extract GROUP BY repository) r
JOIN (SELECT DISTINCT project FROM download_extract) p
  ON lower(r.repository) = lower(p.project) AND r.repository <> p.project
"""


def activity_lost_without_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per project, same-named repository activity on days without downloads of it."""
    raw = read_raw_downloads(spark, tables_dir)
    act = read_raw_repo_activity(spark, tables_dir)
    per_day = act.groupBy("day_id", F.col("repo").alias("project")).agg(*[F.sum(m).alias(m) for m in ACTIVITY])
    matched = per_day.join(_project_names(raw), "project", "left_semi")
    download_days = raw.select("day_id", "project").distinct()
    lost = matched.join(download_days, ["day_id", "project"], "left_anti")
    return lost.groupBy("project").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("number_of_forks").alias("forks"),
        F.sum("number_of_commits").alias("commits"),
        F.sum("number_of_closed_pull_requests").alias("closed_pull_requests"),
    )


ACTIVITY_LOST_WITHOUT_DOWNLOADS_SQL = """
SELECT a.repository AS project, count(DISTINCT a.day_id) AS days, CAST(sum(number_of_forks) AS BIGINT) AS forks,
       CAST(sum(number_of_commits) AS BIGINT) AS commits,
       CAST(sum(number_of_closed_pull_requests) AS BIGINT) AS closed_pull_requests
FROM repo_activity_extract a
WHERE a.repository IN (SELECT project FROM download_extract)
  AND NOT EXISTS (SELECT 1 FROM download_extract d WHERE d.project = a.repository AND d.day_id = a.day_id)
GROUP BY a.repository
"""


def project_repo_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each (repository, owner) key mapped to the project of the exact same name."""
    raw = read_raw_downloads(spark, tables_dir)
    repos = dims.distinct_members(dims.with_owner(read_raw_repo_activity(spark, tables_dir)), ["repo", "user"])
    keys = repos.select(F.col("repo").alias("repo_name"), F.col("user").alias("user_name"))
    return facts.match_by_name(keys, dims.dim_project(raw))


# Project ids as DuckDB SQL: distinct names numbered in byte order.
PROJECT_IDS_SQL = """
SELECT project AS project_name, CAST(row_number() OVER (ORDER BY project) AS INT) AS project_id
FROM (SELECT DISTINCT project FROM download_extract WHERE project IS NOT NULL)
"""

PROJECT_REPO_MAP_SQL = f"""
SELECT DISTINCT r.repository AS repo_name, coalesce(nullif(r."user", ''), 'Unknown') AS user_name, p.project_id
FROM repo_activity_extract r JOIN ({PROJECT_IDS_SQL}) p ON p.project_name = r.repository
"""


def project_repo_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repository activity per day and project over all same-named repositories, downloads aside."""
    raw = read_raw_downloads(spark, tables_dir)
    totals = facts.project_repo_totals(read_raw_repo_activity(spark, tables_dir), dims.dim_project(raw))
    return totals.select("day_id", "project_id", *ACTIVITY)


PROJECT_REPO_ACTIVITY_SQL = f"""
SELECT r.day_id, p.project_id, CAST(sum(number_of_forks) AS INT) AS number_of_forks,
       CAST(sum(number_of_commits) AS INT) AS number_of_commits,
       CAST(sum(number_of_closed_pull_requests) AS INT) AS number_of_closed_pull_requests
FROM repo_activity_extract r JOIN ({PROJECT_IDS_SQL}) p ON p.project_name = r.repository
GROUP BY 1, 2
"""


def project_daily_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total downloads per day and project over all versions, installers and Python versions."""
    raw = read_raw_downloads(spark, tables_dir)
    return facts.project_download_totals(raw, dims.dim_project(raw))


PROJECT_DAILY_DOWNLOADS_SQL = f"""
SELECT d.day_id, p.project_id, d.project, CAST(sum(d.number_of_downloads) AS INT) AS number_of_downloads
FROM download_extract d JOIN ({PROJECT_IDS_SQL}) p ON p.project_name = d.project
GROUP BY 1, 2, 3
"""


def fact_project_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged fact at day and project grain, computed from both extract tables and stored partitioned by day."""
    raw = read_raw_downloads(spark, tables_dir)
    fact = facts.fact_project_activity(raw, read_raw_repo_activity(spark, tables_dir), dims.dim_project(raw))
    path = new_run_dir(spark, "fact_project_activity")
    write_partitioned(fact, path, "day_fk")
    return spark.read.schema(fact.schema).parquet(path).select(fact.columns)


FACT_PROJECT_ACTIVITY_SQL = f"""
WITH m AS ({MERGED_PROJECT_DAYS_SQL})
SELECT m.day_id AS day_fk, p.project_id AS project_fk, CAST(m.downloads AS INT) AS number_of_downloads,
       CAST(m.forks AS INT) AS number_of_forks, CAST(m.commits AS INT) AS number_of_commits,
       CAST(m.closed AS INT) AS number_of_closed_pull_requests, CAST(m.day_id % 11 AS SMALLINT) AS _day_chunk
FROM m JOIN ({PROJECT_IDS_SQL}) p ON p.project_name = m.project
"""


def repo_activity_by_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and owner: active repositories and forks, commits and closed pull requests over all of them.

    Owner is ``user``, or ``Unknown`` when NULL or empty.  Rows are first
    reduced per day, owner and repository, so a busy owner is combined inside
    each task before the shuffle.
    """
    act = read_raw_repo_activity(spark, tables_dir)
    per_repo = act.groupBy("day_id", owner_or_unknown("user").alias("owner"), "repo").agg(
        *[F.sum(m).alias(m) for m in ACTIVITY]
    )
    return per_repo.groupBy("day_id", "owner").agg(
        F.count("repo").alias("repositories"),
        F.sum("number_of_forks").alias("forks"),
        F.sum("number_of_commits").alias("commits"),
        F.sum("number_of_closed_pull_requests").alias("closed_pull_requests"),
    )


REPO_ACTIVITY_BY_OWNER_SQL = """
SELECT day_id, coalesce(nullif("user", ''), 'Unknown') AS owner, count(DISTINCT repository) AS repositories,
       CAST(sum(number_of_forks) AS BIGINT) AS forks, CAST(sum(number_of_commits) AS BIGINT) AS commits,
       CAST(sum(number_of_closed_pull_requests) AS BIGINT) AS closed_pull_requests
FROM repo_activity_extract GROUP BY 1, 2
"""


def download_activity_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per project, how closely daily downloads move with forks, commits and closed pull requests of its repositories.

    A day without activity counts as 0, days without downloads are left out.  A
    correlation is NULL if one of both series never changes.  Tasks combine
    partial moments, so no project's days have to meet in one place as rows.
    """
    days = facts.merge_by_name(read_raw_downloads(spark, tables_dir), read_raw_repo_activity(spark, tables_dir))
    downloads = F.col("number_of_downloads")

    def correlation(measure: str, name: str) -> Column:
        value = F.coalesce(measure, F.lit(0))
        varies = (F.min(downloads) < F.max(downloads)) & (F.min(value) < F.max(value))
        found = F.try_divide(F.covar_pop(downloads, value), F.stddev_pop(downloads) * F.stddev_pop(value))
        found = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), found))
        return F.when(varies, F.round(found, 6)).alias(name)

    names = ["forks_corr", "commits_corr", "closed_corr"]
    return days.groupBy("project").agg(F.count(F.lit(1)).alias("days"), *map(correlation, ACTIVITY, names))


DOWNLOAD_ACTIVITY_CORRELATION_SQL = f"""
WITH m AS (SELECT project, CAST(downloads AS DOUBLE) AS d, CAST(coalesce(forks, 0) AS DOUBLE) AS f,
                  CAST(coalesce(commits, 0) AS DOUBLE) AS c, CAST(coalesce(closed, 0) AS DOUBLE) AS p
           FROM ({MERGED_PROJECT_DAYS_SQL}))
SELECT project, count(*) AS days,
       CASE WHEN min(d) < max(d) AND min(f) < max(f) THEN round(corr(d, f), 6) END AS forks_corr,
       CASE WHEN min(d) < max(d) AND min(c) < max(c) THEN round(corr(d, c), 6) END AS commits_corr,
       CASE WHEN min(d) < max(d) AND min(p) < max(p) THEN round(corr(d, p), 6) END AS closed_corr
FROM m GROUP BY project
"""
