"""Integrity checks that stand in for database constraints.

Each check is a query that returns the violations, empty when the table is
sound, so that publishing can be gated on them.  All are single aggregations
or anti-joins; none collects a table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """NULL counts of the required columns, one row per column, zeros included."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], columns, "column_name", "null_rows").select(
        F.lit(table).alias("table_name"), "column_name", F.col("null_rows").cast("bigint").alias("null_rows")
    )


def check_primary_key(df: DataFrame, key: str, name: str) -> DataFrame:
    """Ids that are NULL or held by more than one row: (dimension, id, rows)."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    bad = counts.where(F.col(key).isNull() | (F.col("rows") > 1))
    return bad.select(F.lit(name).alias("dimension"), F.col(key).cast("string").alias("id"), "rows")


def check_unique(df: DataFrame, columns: list[str], name: str) -> DataFrame:
    """Repeated values of a natural key; a key with a NULL part never collides."""
    counts = df.dropna(subset=columns).groupBy(*columns).agg(F.count(F.lit(1)).alias("rows"))
    key = F.concat_ws("|", *[F.col(c).cast("string") for c in columns])
    return counts.where(F.col("rows") > 1).select(F.lit(name).alias("check"), key.alias("key_value"), "rows")


def check_foreign_key(child: DataFrame, fk: str, parent: DataFrame, pk: str, name: str) -> DataFrame:
    """Non-NULL child keys with no parent row: (reference, key, rows).

    The child is reduced to its distinct keys with counts before the anti-join.
    """
    keys = child.where(F.col(fk).isNotNull()).groupBy(fk).agg(F.count(F.lit(1)).alias("rows"))
    parents = parent.select(F.col(pk).alias(fk)).distinct()
    orphans = keys.join(parents, fk, "left_anti")
    return orphans.select(F.lit(name).alias("reference"), F.col(fk).cast("string").alias("key"), "rows")


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
