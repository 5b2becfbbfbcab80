"""Writing warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_partitioned(
    df: DataFrame, path: str, by: str, mode: str = "errorifexists", order: tuple[str, ...] = ()
) -> None:
    """Store a table as Parquet partitioned by ``by`` (days for raw tables and facts).

    The rebalance hint lets adaptive execution size the write tasks by the
    partition column and split a skewed day over several files, instead of
    one task per day or one file per day per task.  Within each file, rows are
    sorted by ``order``, so that readers filtering by it skip most row groups.
    """
    df.hint("rebalance", by).sortWithinPartitions(by, *order).write.mode(mode).partitionBy(by).parquet(path)


def write_columnar(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store a flat data set as zstd-compressed Parquet columns (labels with spaces survive)."""
    df.write.mode(mode).option("compression", "zstd").parquet(path)


def sort_table(df: DataFrame, keys: list[str]) -> DataFrame:
    """A table in key order (a distributed range sort)."""
    return df.orderBy(*keys)


def write_sorted(df: DataFrame, path: str, keys: list[str], mode: str = "errorifexists") -> None:
    """Store a dimension in key order, so Parquet min/max statistics skip by id."""
    sort_table(df, keys).write.mode(mode).parquet(path)
