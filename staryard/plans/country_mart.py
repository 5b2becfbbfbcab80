"""Download mart with a country dimension, built straight from the download log.

Tables of a version: ``country`` and ``project`` (dimensions), ``country_downloads``
(fact at day, project and country grain, partitioned by ``day_fk``),
``country_downloads_data_set`` (flat) and ``country_downloads_attributes``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staryard.config import UNKNOWN_COUNTRY
from staryard.functions import checked_short, is_missing
from staryard.operators import quality as q
from staryard.operators.datasets import attribute_values, label_columns
from staryard.operators.dimensions import dim_project
from staryard.operators.extract import download_rows
from staryard.operators.facts import lookup_key
from staryard.operators.keys import sequence_keys
from staryard.sources import publish
from staryard.sources.storage import write_columnar, write_partitioned

LABELS = {
    "day_id": "Day",
    "project": "Project",
    "country_code": "Country code",
    "country": "Country",
    "number_of_downloads": "# Downloads",
}


def dim_country(names: DataFrame) -> DataFrame:
    """Countries with a name: ids 1..n in code order, plus -1 for all others.  The ids are small integers."""
    named = names.where(~is_missing("country_name")).dropDuplicates(["country_code"])
    keyed = sequence_keys(named.select("country_code", "country_name"), ["country_code"], "country_id")
    known = keyed.select(checked_short("country_id").alias("country_id"), "country_code", "country_name")
    unknown = names.sparkSession.createDataFrame([(-1, None, UNKNOWN_COUNTRY)], known.schema)
    return known.unionByName(unknown)


def fact_country_downloads(counts: DataFrame, projects: DataFrame, countries: DataFrame) -> DataFrame:
    """Downloads per day, project and country from counts per country code; unmatched codes share the unknown member."""
    codes = F.broadcast(countries.where("country_id > 0").select("country_code", "country_id"))  # at most 32,767 rows
    placed = counts.join(codes, "country_code", "left").withColumn("country_fk", F.coalesce("country_id", F.lit(-1).cast("smallint")))
    keyed = lookup_key(placed, projects.withColumnRenamed("project_name", "project"), ["project"], "project_id")
    return keyed.groupBy(F.col("day_id").alias("day_fk"), F.col("project_id").alias("project_fk"), "country_fk").agg(
        F.sum("number_of_downloads").alias("number_of_downloads")
    )


def build_country_mart(spark: SparkSession, log: DataFrame, country_names: DataFrame, root: str) -> str:
    """Write all tables of the mart, audit their keys and publish them as one version; returns the version's path."""

    def read(path: str, *tables: str) -> list[DataFrame]:
        return [publish.read_published(spark, path, t) for t in tables]

    def write_tables(path: str) -> None:
        kept = download_rows(log, "country_code").where(F.col("project").isNotNull())
        kept.groupBy("day_id", "project", "country_code").agg(F.count(F.lit(1)).alias("number_of_downloads")).write.parquet(f"{path}/counts")
        (counts,) = read(path, "counts")
        dim_country(country_names).write.parquet(f"{path}/country")
        dim_project(counts).write.parquet(f"{path}/project")
        countries, projects = read(path, "country", "project")
        write_partitioned(fact_country_downloads(counts, projects, countries), f"{path}/country_downloads", "day_fk")
        (fact,) = read(path, "country_downloads")
        flat = fact.join(F.broadcast(countries.withColumnRenamed("country_id", "country_fk")), "country_fk").join(
            projects.withColumnRenamed("project_id", "project_fk"), "project_fk"
        )
        names = {"day_fk": "day_id", "project_name": "project", "country_name": "country"}
        write_columnar(label_columns(flat.withColumnsRenamed(names), LABELS), f"{path}/country_downloads_data_set")
        (data_set,) = read(path, "country_downloads_data_set")
        write_columnar(attribute_values(data_set, ["Project", "Country code", "Country"]), f"{path}/country_downloads_attributes")

    def audit(path: str) -> DataFrame:
        counts, countries, projects, fact = read(path, "counts", "country", "project", "country_downloads")
        checks = {
            ("primary_key", "country"): q.check_primary_key(countries, "country_id", "country"),
            ("primary_key", "project"): q.check_primary_key(projects, "project_id", "project"),
            ("unique", "country.country_code"): q.check_unique(countries, ["country_code"], "country"),
            ("unique", "project.project_name"): q.check_unique(projects, ["project_name"], "project"),
            ("unique", "country_downloads"): q.check_unique(fact, ["day_fk", "project_fk", "country_fk"], "country_downloads"),
            ("foreign_key", "country_downloads.country_fk"): q.check_foreign_key(fact, "country_fk", countries, "country_id", "country"),
            ("foreign_key", "country_downloads.project_fk"): q.check_foreign_key(fact, "project_fk", projects, "project_id", "project"),
        }
        total = lambda table: table.agg(F.coalesce(F.sum("number_of_downloads"), F.lit(0)).alias("n"))
        lost = total(counts).crossJoin(total(fact).withColumnRenamed("n", "m")).select(F.abs(F.col("n") - F.col("m")).alias("rows"))
        checks["total", "country_downloads.number_of_downloads"] = lost  # one row each
        return q.union_all([
            found.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("violations")).select(
                F.lit(check).alias("check"), F.lit(target).alias("target"), "violations")
            for (check, target), found in checks.items()
        ])

    return publish.publish_snapshot(spark, root, write_tables, audit)
