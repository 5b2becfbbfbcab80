"""Reports over the people and forks behind repositories, from the repository event log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staryard.functions import day_date, is_missing, json_integer, json_text, path_part, repo_path, week_start
from staryard.operators.components import connected_components
from staryard.operators.extract import filter_event_types
from staryard.sources.tables import REPO_EVENT_LOG, read_table

# Up to 2**14 contributors a repository and week are counted exactly, more of them to about 1%.
SKETCH_SIZE = 14


def _owner_and_name(path: Column) -> list[Column]:
    return [path_part(path, 0).alias("owner"), path_part(path, 1).alias("repository")]


def repo_bus_factor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per repository, the fewest contributors who together pushed at least half of its commits.

    Contributors with equally many commits are counted together before they are
    ranked.  A repository so has far fewer rows to rank than contributors: at
    most about the square root of twice its commits.
    """
    size = json_integer("payload", "$.distinct_size")
    pushes = read_table(spark, tables_dir, REPO_EVENT_LOG).where((F.col("type") == "PushEvent") & (size > 0)).select(
        "event_id", *_owner_and_name(repo_path("repo.url")), F.col("actor.login").alias("login"), size.alias("size"))
    once = pushes.where(~is_missing("repository", "login")).dropDuplicates(["event_id"])
    repo = ["owner", "repository"]
    people = once.groupBy(*repo, "login").agg(F.sum("size").alias("each"))
    ranks = people.groupBy(*repo, "each").agg(F.count(F.lit(1)).alias("people"))
    whole = Window.partitionBy(*repo)
    down = whole.orderBy(F.desc("each"))
    share = F.col("each") * F.col("people")
    ranked = ranks.select(
        *repo, "each", F.sum(share).over(whole).alias("commits"), F.sum("people").over(whole).alias("contributors"),
        (F.sum(share).over(down) - share).alias("_above"), share.alias("_share"),
        (F.sum("people").over(down) - F.col("people")).alias("_people_above"))
    missing = F.col("commits") - 2 * F.col("_above")  # twice the commits still needed to reach half
    return ranked.where((missing > 0) & (missing <= 2 * F.col("_share"))).select(
        *repo, "commits", "contributors", (F.col("_people_above") + F.ceil(missing / (2 * F.col("each")))).alias("bus_factor"))


REPO_BUS_FACTOR_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) replace(repo.url, 'https://api.codehub.example/repos/', '') AS path,
                  actor.login AS login,
                  CASE WHEN json_valid(payload) THEN TRY_CAST(json_extract_string(payload, '$.distinct_size') AS BIGINT) END AS size
           FROM repo_event_log WHERE type = 'PushEvent'),
p AS (SELECT split_part(path, '/', 1) AS owner, split_part(path, '/', 2) AS repository, login, sum(size) AS each
      FROM e WHERE size > 0 AND login <> '' AND strpos(path, '/') > 0 AND split_part(path, '/', 2) <> '' GROUP BY ALL),
r AS (SELECT *, sum(each) OVER (PARTITION BY owner, repository) AS commits,
             sum(each) OVER (PARTITION BY owner, repository ORDER BY each DESC, login ROWS UNBOUNDED PRECEDING) AS reached,
             row_number() OVER (PARTITION BY owner, repository ORDER BY each DESC, login) AS place FROM p)
SELECT owner, repository, CAST(max(commits) AS BIGINT) AS commits, count(*) AS contributors,
       min(place) FILTER (2 * reached >= commits) AS bus_factor
FROM r GROUP BY 1, 2
"""


def returning_contributors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per repository and week, how many people contribute and how many of them also did the week before.

    Each repository and week is reduced to a sketch of its contributors inside
    the tasks that read them.  Sketches of neighbouring weeks are intersected.
    """
    events = filter_event_types(read_table(spark, tables_dir, REPO_EVENT_LOG)).select(
        *_owner_and_name(repo_path("repo.url")), F.col("actor.login").alias("login"),
        week_start(day_date("day_id")).alias("week_start"))
    weekly = events.where(~is_missing("repository", "login")).groupBy("owner", "repository", "week_start").agg(
        F.theta_sketch_agg("login", SKETCH_SIZE).alias("people"))
    by_week = Window.partitionBy("owner", "repository").orderBy("week_start")
    follows = F.lag("week_start").over(by_week) == F.date_sub("week_start", 7)
    both = F.theta_intersection("people", F.when(follows, F.lag("people").over(by_week)))
    return weekly.select(
        "owner", "repository", "week_start", F.theta_sketch_estimate("people").alias("contributors"),
        F.coalesce(F.theta_sketch_estimate(both), F.lit(0)).cast("long").alias("returning"))


# The exact counts, which the sketches also give while a repository has few contributors.
RETURNING_CONTRIBUTORS_SQL = """
WITH e AS (SELECT DISTINCT replace(repo.url, 'https://api.codehub.example/repos/', '') AS path, actor.login AS login,
                  CAST(date_trunc('week', strptime(CAST(day_id AS VARCHAR), '%Y%m%d')) AS DATE) AS week_start
           FROM repo_event_log WHERE type IN ('ForkEvent', 'PushEvent', 'PullRequestEvent') AND actor.login <> ''),
p AS (SELECT DISTINCT split_part(path, '/', 1) AS owner, split_part(path, '/', 2) AS repository, login, week_start
      FROM e WHERE strpos(path, '/') > 0 AND split_part(path, '/', 2) <> '')
SELECT n.owner, n.repository, n.week_start, count(*) AS contributors, count(b.login) AS returning
FROM p n LEFT JOIN p b ON b.owner = n.owner AND b.repository = n.repository AND b.login = n.login
                      AND b.week_start = n.week_start - INTERVAL 7 DAY
GROUP BY ALL
"""


def fork_networks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every forked or forking repository with its network: all repositories that chains of forks connect."""
    forks = read_table(spark, tables_dir, REPO_EVENT_LOG).where(F.col("type") == "ForkEvent")
    paths = {"a": repo_path("repo.url"), "b": json_text("payload", "$.forkee.full_name")}
    parts = forks.select(*[path_part(path, i).alias(f"{end}{i}") for end, path in paths.items() for i in (0, 1)])
    named = parts.where(~is_missing("a0", "a1", "b0", "b1"))
    links = named.select(*[F.concat_ws("/", f"{end}0", f"{end}1").alias(end) for end in paths]).distinct()
    repos = links.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    networks = repos.join(connected_components(links), "id", "left").select(
        F.col("id").alias("repository"), F.coalesce("component", "id").alias("network"))
    sizes = networks.groupBy("network").agg(F.count(F.lit(1)).alias("network_size"))
    return networks.join(sizes, "network").select("repository", "network", "network_size")


# Follows every chain of forks, so it suits small tables only.
FORK_NETWORKS_SQL = """
WITH RECURSIVE e AS (
  SELECT replace(repo.url, 'https://api.codehub.example/repos/', '') AS a,
         CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.forkee.full_name') END AS b
  FROM repo_event_log WHERE type = 'ForkEvent'),
l AS (SELECT split_part(a, '/', 1) || '/' || split_part(a, '/', 2) AS a, split_part(b, '/', 1) || '/' || split_part(b, '/', 2) AS b
      FROM e WHERE split_part(a, '/', 1) <> '' AND split_part(a, '/', 2) <> '' AND split_part(b, '/', 1) <> '' AND split_part(b, '/', 2) <> ''),
both_ways AS (SELECT a, b FROM l UNION SELECT b, a FROM l),
reach AS (SELECT a AS repository, a AS other FROM both_ways
          UNION SELECT r.repository, w.b FROM reach r JOIN both_ways w ON w.a = r.other)
SELECT repository, min(other) AS network, count(*) AS network_size FROM reach GROUP BY repository
"""
