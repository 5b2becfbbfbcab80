"""Reports over the landed download rows (``download_extract``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staryard.config import UNKNOWN_INSTALLER, UNKNOWN_PYTHON_VERSION
from staryard.functions import day_date, day_key, label_or_unknown
from staryard.operators.analytics import share_of_total, top_k, top_k_per_group
from staryard.sources.tables import read_raw_downloads


def top_projects_by_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten projects with the most downloads over the landed period, ties by name."""
    raw = read_raw_downloads(spark, tables_dir)
    totals = raw.groupBy("project").agg(F.sum("number_of_downloads").alias("downloads"))
    best = top_k(totals, 10, [F.col("downloads").desc(), F.col("project").asc()])
    return best.select("rank", "project", "downloads")


TOP_PROJECTS_BY_DOWNLOADS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY downloads DESC, project) AS INT) AS rank, project, downloads
FROM (SELECT project, CAST(sum(number_of_downloads) AS BIGINT) AS downloads FROM download_extract GROUP BY project)
ORDER BY downloads DESC, project LIMIT 10
"""


def project_download_rank_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the ten most downloaded projects with their rank."""
    raw = read_raw_downloads(spark, tables_dir)
    daily = raw.groupBy("day_id", "project").agg(F.sum("number_of_downloads").alias("downloads"))
    best = top_k_per_group(daily, ["day_id"], 10, [F.col("downloads").desc(), F.col("project").asc()])
    return best.select("day_id", "rank", "project", "downloads")


PROJECT_DOWNLOAD_RANK_BY_DAY_SQL = """
SELECT day_id, rank, project, downloads FROM (
  SELECT day_id, project, downloads,
         CAST(row_number() OVER (PARTITION BY day_id ORDER BY downloads DESC, project) AS INT) AS rank
  FROM (SELECT day_id, project, CAST(sum(number_of_downloads) AS BIGINT) AS downloads
        FROM download_extract GROUP BY day_id, project))
WHERE rank <= 10
"""


def _daily_share(spark: SparkSession, tables_dir: str, column: str, label: str) -> DataFrame:
    raw = read_raw_downloads(spark, tables_dir)
    daily = raw.groupBy("day_id", label_or_unknown(column, label).alias(column)).agg(
        F.sum("number_of_downloads").alias("downloads")
    )
    return share_of_total(daily, ["day_id"], "downloads").select("day_id", column, "downloads", "share")


def installer_share_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily downloads per installer and its share of the day's downloads."""
    return _daily_share(spark, tables_dir, "installer", UNKNOWN_INSTALLER)


def python_version_share_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily downloads per Python minor version and its share of the day's downloads."""
    return _daily_share(spark, tables_dir, "python_version", UNKNOWN_PYTHON_VERSION)


_SHARE_SQL = """
SELECT day_id, {col}, downloads, downloads / sum(downloads) OVER (PARTITION BY day_id) AS share
FROM (SELECT day_id, coalesce(nullif({col}, ''), '{label}') AS {col},
             CAST(sum(number_of_downloads) AS BIGINT) AS downloads
      FROM download_extract GROUP BY 1, 2)
"""
INSTALLER_SHARE_BY_DAY_SQL = _SHARE_SQL.format(col="installer", label=UNKNOWN_INSTALLER)
PYTHON_VERSION_SHARE_BY_DAY_SQL = _SHARE_SQL.format(col="python_version", label=UNKNOWN_PYTHON_VERSION)


def version_download_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Downloads per project version over the period, with its first and last day."""
    raw = read_raw_downloads(spark, tables_dir)
    return raw.groupBy("project", "project_version").agg(
        F.sum("number_of_downloads").alias("downloads"),
        F.min("day_id").alias("first_day"),
        F.max("day_id").alias("last_day"),
    )


VERSION_DOWNLOAD_TOTALS_SQL = """
SELECT project, project_version, CAST(sum(number_of_downloads) AS BIGINT) AS downloads,
       min(day_id) AS first_day, max(day_id) AS last_day
FROM download_extract GROUP BY project, project_version
"""


def versions_per_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct versions and total downloads per project.

    Reduced per (project, version) first, then per project: two plain
    aggregations instead of a distinct-count that would expand every row.
    """
    raw = read_raw_downloads(spark, tables_dir)
    per_version = raw.groupBy("project", "project_version").agg(F.sum("number_of_downloads").alias("d"))
    return per_version.groupBy("project").agg(
        F.count("project_version").alias("versions"), F.sum("d").alias("downloads")
    )


VERSIONS_PER_PROJECT_SQL = """
SELECT project, count(DISTINCT project_version) AS versions, CAST(sum(number_of_downloads) AS BIGINT) AS downloads
FROM download_extract GROUP BY project
"""


def new_projects_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of projects seen for the first time on each day."""
    raw = read_raw_downloads(spark, tables_dir)
    first = raw.groupBy("project").agg(F.min("day_id").alias("day_id"))
    return first.groupBy("day_id").agg(F.count(F.lit(1)).alias("new_projects"))


NEW_PROJECTS_PER_DAY_SQL = """
SELECT day_id, count(*) AS new_projects
FROM (SELECT project, min(day_id) AS day_id FROM download_extract GROUP BY project) GROUP BY day_id
"""


def repeated_extract_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw download rows (all six columns) delivered more than once, with their copies."""
    raw = read_raw_downloads(spark, tables_dir)
    counted = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") > 1)


REPEATED_EXTRACT_ROWS_SQL = """
SELECT day_id, project, project_version, python_version, installer, number_of_downloads, count(*) AS copies
FROM download_extract GROUP BY ALL HAVING count(*) > 1
"""


def project_download_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly downloads per project against the previous calendar week, to spot rising projects.

    Weeks start on Monday.  The previous week is matched by date (an
    equi-join on the week seven days earlier), so a week without downloads is
    a gap, not a neighbour: ``previous_downloads`` and ``growth`` are NULL
    when the project had no download in the week before.
    """
    from staryard.functions import day_date, week_start

    raw = read_raw_downloads(spark, tables_dir)
    weekly = raw.groupBy(week_start(day_date("day_id")).alias("week_start"), "project").agg(
        F.sum("number_of_downloads").alias("downloads")
    )
    previous = weekly.select(
        F.date_add("week_start", 7).alias("week_start"), "project", F.col("downloads").alias("previous_downloads")
    )
    joined = weekly.join(previous, ["week_start", "project"], "left")
    return joined.select(
        "week_start", "project", "downloads", "previous_downloads",
        (F.col("downloads") / F.col("previous_downloads") - 1).cast("double").alias("growth"),
    )


PROJECT_DOWNLOAD_GROWTH_SQL = """
WITH w AS (
  SELECT CAST(date_trunc('week', strptime(CAST(day_id AS VARCHAR), '%Y%m%d')) AS DATE) AS week_start, project,
         CAST(sum(number_of_downloads) AS BIGINT) AS downloads
  FROM download_extract GROUP BY 1, 2)
SELECT w.week_start, w.project, w.downloads, p.downloads AS previous_downloads,
       w.downloads / p.downloads - 1 AS growth
FROM w LEFT JOIN w p ON p.project = w.project AND p.week_start = w.week_start - INTERVAL 7 DAY
"""


def version_adoption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each project version's daily share of its project's downloads, by days since the version first appeared."""
    daily = (
        read_raw_downloads(spark, tables_dir)
        .groupBy("project", "project_version", "day_id")
        .agg(F.sum("number_of_downloads").alias("downloads"))
    )
    date = lambda day: F.to_date(day.cast("string"), "yyyyMMdd")
    first = F.min("day_id").over(Window.partitionBy("project", "project_version"))
    of_project = F.sum("downloads").over(Window.partitionBy("project", "day_id"))
    return daily.select(
        "project", "project_version", "day_id",
        F.date_diff(date(F.col("day_id")), date(first)).alias("days_since_first"),
        "downloads",
        F.when(of_project != 0, F.col("downloads") / of_project).alias("share"),
    )


VERSION_ADOPTION_SQL = """
WITH d AS (SELECT project, project_version, day_id, CAST(sum(number_of_downloads) AS BIGINT) AS downloads,
                  CAST(strptime(CAST(day_id AS VARCHAR), '%Y%m%d') AS DATE) AS day
           FROM download_extract GROUP BY ALL)
SELECT project, project_version, day_id,
       CAST(day - min(day) OVER (PARTITION BY project, project_version) AS INT) AS days_since_first, downloads,
       downloads / nullif(sum(downloads) OVER (PARTITION BY project, day_id), 0) AS share
FROM d
"""


def download_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Download totals for every combination of project, installer and Python version and all their subtotals.

    NULL in a column means all of its values together.  Rows are combined per
    full combination first, so only those few are repeated for the subtotals.
    """
    columns = ["project", "installer", "python_version"]
    labelled = read_raw_downloads(spark, tables_dir).groupBy(
        "project",
        label_or_unknown("installer", UNKNOWN_INSTALLER).alias("installer"),
        label_or_unknown("python_version", UNKNOWN_PYTHON_VERSION).alias("python_version"),
    )
    finest = labelled.agg(F.sum("number_of_downloads").alias("finest"))
    return finest.cube(*columns).agg(F.sum("finest").alias("downloads"))


DOWNLOAD_CUBE_SQL = f"""
SELECT project, installer, python_version, CAST(sum(number_of_downloads) AS BIGINT) AS downloads
FROM (SELECT project, coalesce(nullif(installer, ''), '{UNKNOWN_INSTALLER}') AS installer,
             coalesce(nullif(python_version, ''), '{UNKNOWN_PYTHON_VERSION}') AS python_version, number_of_downloads
      FROM download_extract)
GROUP BY CUBE (project, installer, python_version)
"""


def download_peaks(spark: SparkSession, tables_dir: str, days_before: int = 7, least: int = 100, times: int = 5) -> DataFrame:
    """Days on which a project has at least ``times`` its usual downloads, the median of the landed days before.

    Days without downloads count as 0 but are never stored: the window holds
    the downloads of the few days before, and whatever is missing is 0.
    """
    daily = read_raw_downloads(spark, tables_dir).groupBy("day_id", "project").agg(F.sum("number_of_downloads").alias("downloads"))
    landed = daily.select("day_id").distinct().withColumn("place", F.row_number().over(Window.orderBy("day_id")))
    placed = daily.join(F.broadcast(landed), "day_id")  # one row for each landed day
    own = Window.partitionBy("project").orderBy("place")
    before = F.sort_array(F.collect_list("downloads").over(own.rangeBetween(-days_before, -1)))
    middle = F.size("before") - (days_before + 1) // 2  # the missing days' zeros come first
    usual = F.when(middle >= 0, F.get("before", middle)).otherwise(0)
    known = placed.withColumn("before", before).withColumn("first", F.min("place").over(Window.partitionBy("project")))
    return known.where(F.col("place") - F.col("first") >= days_before).withColumn("usual", usual).where(
        (F.col("downloads") >= least) & (F.col("downloads") >= times * F.col("usual"))
    ).select("project", "day_id", "downloads", "usual")


DOWNLOAD_PEAKS_SQL = """
WITH days AS (SELECT day_id, row_number() OVER (ORDER BY day_id) AS place FROM (SELECT DISTINCT day_id FROM download_extract)),
names AS (SELECT DISTINCT project FROM download_extract),
daily AS (SELECT n.project, d.day_id, d.place, coalesce(sum(x.number_of_downloads), 0) AS downloads
          FROM names n CROSS JOIN days d LEFT JOIN download_extract x ON x.project = n.project AND x.day_id = d.day_id
          GROUP BY ALL),
known AS (SELECT *, median(downloads) OVER (PARTITION BY project ORDER BY place ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS usual,
                 min(place) FILTER (downloads > 0) OVER (PARTITION BY project) AS first_place FROM daily)
SELECT project, day_id, CAST(downloads AS BIGINT) AS downloads, CAST(usual AS BIGINT) AS usual FROM known
WHERE place - first_place >= 7 AND downloads >= 100 AND downloads >= 5 * usual
"""


def daily_download_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the number of projects and the downloads that half, 90% and 99% of them don't exceed.

    Each task sums up its projects' downloads in a small summary of the day,
    and summaries are merged.  The rank of a value is off by 0.1% at most.
    """
    daily = read_raw_downloads(spark, tables_dir).groupBy("day_id", "project").agg(F.sum("number_of_downloads").alias("downloads"))
    found = daily.groupBy("day_id").agg(
        F.count(F.lit(1)).alias("projects"), F.percentile_approx("downloads", [0.5, 0.9, 0.99], 1000).alias("p"))
    return found.select("day_id", "projects", *[F.col("p")[i].alias(name) for i, name in enumerate(["p50", "p90", "p99"])])


def _name_keys(name: Column) -> Column:
    """Hashes of a name and of every text left when one of its characters is removed."""
    shorter = F.transform(F.sequence(F.lit(1), F.length(name)), lambda i: F.concat(
        F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))
    return F.transform(F.array_distinct(F.concat(F.array(name), F.when(F.length(name) > 0, shorter).otherwise(F.array()))), lambda text: F.xxhash64(text))


def _one_slip(a: Column, b: Column) -> Column:
    """Whether two names are equal or differ by one character added, left out or replaced, or by two neighbours swapped."""
    swapped = F.exists(F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1))), lambda i: F.concat(
        F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)),
        F.substring(a, i + 2, F.length(a))) == b)
    edits = F.levenshtein(a, b)
    return (edits <= 1) | ((edits == 2) & (F.length(a) == F.length(b)) & swapped)


def lookalike_projects(spark: SparkSession, tables_dir: str, times: int = 10) -> DataFrame:
    """Pairs of projects whose names are one slip apart, the first with more than ``times`` the downloads of the second.

    Two such names have a text in common that is left of each when at most one
    character is removed.  They meet under its hash; nothing else is compared.
    """
    totals = read_raw_downloads(spark, tables_dir).groupBy("project").agg(F.sum("number_of_downloads").alias("downloads"))
    lower = F.translate("project", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    named = totals.withColumn("name", F.regexp_replace(lower, "[-_.]+", "-"))
    keyed = named.withColumn("key", F.explode(_name_keys(F.col("name"))))
    other = keyed.select("key", F.col("project").alias("lookalike"), F.col("downloads").alias("lookalike_downloads"), F.col("name").alias("other_name"))
    popular = keyed.join(other, "key").where(F.col("downloads") > times * F.col("lookalike_downloads"))
    pairs = popular.where(_one_slip(F.col("name"), F.col("other_name")))
    return pairs.select("project", "lookalike", "downloads", "lookalike_downloads").distinct()


LOOKALIKE_PROJECTS_SQL = """
WITH p AS (SELECT project, CAST(sum(number_of_downloads) AS BIGINT) AS downloads,
                  regexp_replace(translate(project, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[-_.]+', '-', 'g') AS name
           FROM download_extract GROUP BY project)
SELECT a.project, b.project AS lookalike, a.downloads, b.downloads AS lookalike_downloads
FROM p a JOIN p b ON a.project <> b.project AND a.downloads > 10 * b.downloads
WHERE damerau_levenshtein(a.name, b.name) <= 1
"""


def download_forecast(spark: SparkSession, tables_dir: str, last_known: dt.date = dt.date(2024, 2, 22), days: int = 7,
                      weeks: int = 4) -> DataFrame:
    """Expected daily downloads of every project for the ``days`` after the last known one.

    The forecast lies halfway between two medians over the last ``weeks`` weeks:
    that of the same weekday and that of all days.  Single busy days so hardly
    count.  Days without a row count as 0 and are never stored.
    """
    known = read_raw_downloads(spark, tables_dir).where(F.col("day_id") <= int(last_known.strftime("%Y%m%d")))
    daily = known.groupBy("project", "day_id").agg(F.sum("number_of_downloads").cast("double").alias("downloads"))
    age = F.datediff(F.lit(last_known), day_date("day_id"))
    recent = F.when(age < 7 * weeks, F.struct(age.alias("age"), "downloads"))
    series = daily.groupBy("project").agg(F.collect_list(recent).alias("recent"))  # at most 7 * weeks entries

    def median(values: Column, n: int) -> Column:
        """Median of ``n`` numbers of which only those above 0 are given."""
        full = F.sort_array(F.concat(values, F.array_repeat(F.lit(0.0), F.lit(n) - F.size(values))))
        return (F.get(full, F.lit((n - 1) // 2)) + F.get(full, F.lit(n // 2))) / 2

    ahead = series.withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(days))))
    same_day = F.transform(F.filter("recent", lambda r: (r["age"] + F.col("ahead")) % 7 == 0), lambda r: r["downloads"])
    every_day = F.transform("recent", lambda r: r["downloads"])
    forecast = (median(same_day, weeks) + median(every_day, 7 * weeks)) / 2
    return ahead.select("project", day_key(F.date_add(F.lit(last_known), F.col("ahead"))).alias("day_id"), forecast.alias("forecast"))
