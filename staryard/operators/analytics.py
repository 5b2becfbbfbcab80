"""Reporting operators: top-k, top-k per group and shares of a total."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with ``rank`` 1..k.

    ``orderBy().limit()`` is planned as a per-partition top-k merged in one
    step (TakeOrderedAndProject), so no task sorts more than ``k`` rows per
    input partition; the rank window then runs over at most ``k`` rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def latest_rows(df: DataFrame, by: str, n: int) -> DataFrame:
    """The ``n`` rows with the largest ``by`` (planned as a per-partition top-n)."""
    return df.orderBy(F.col(by).desc()).limit(n)


def top_k_per_group(df: DataFrame, group: list[str], k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group by ``order`` with ``rank`` 1..k.

    A ``row_number() <= k`` filter lets the optimizer insert a partial group
    limit before the shuffle, so each task sends at most ``k`` rows per group
    and a large group never reaches one task whole.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w).cast("int"))
    return ranked.where(F.col(rank_col) <= k)


def share_of_total(df: DataFrame, group: list[str], value: str, share_col: str = "share") -> DataFrame:
    """Add ``value`` divided by its group's total (shares of a group add up to 1)."""
    totals = df.groupBy(*group).agg(F.sum(value).alias("_total"))
    return df.join(totals, group).withColumn(share_col, (F.col(value) / F.col("_total")).cast("double")).drop("_total")
