"""Replacing whole days of a stored table while others read it.

The new rows of some days are written to a folder of their own beside the
table, together with the list of those days.  Only then does an empty file
appear whose name points at the folder.  Readers look at these names once: for
each day they take the newest replacement, or the table's own rows if there is
none.  They see a day either before or after its replacement, never half of it.
A run that fails leaves no name behind, so the table stays as it was.  Nothing
is deleted or rewritten, and days that weren't replaced aren't touched.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staryard.sources import fs

SET_ASIDE = "set_aside"
_DAYS = "days.txt"


def _root(table_root: str) -> str:
    return f"{table_root.rstrip('/')}/_replaced"


def _committed(spark: SparkSession, table_root: str) -> list[str]:
    """Names of the committed replacements, oldest first: a running number, then the folder's name."""
    return sorted(path.rsplit("/", 1)[1] for path in fs.list_files(spark, f"{_root(table_root)}/_committed"))


def replace_days(spark: SparkSession, table_root: str, days: list[int], rows: DataFrame) -> None:
    """Let ``rows`` take the place of all rows that the table holds on ``days``.

    ``rows`` has the table's columns and ``set_aside``, which is 1 for rows kept
    apart from the table.  A day without rows becomes empty.  Rows of other days
    fail the job.
    """
    run = f"run-{uuid.uuid4().hex[:12]}"
    folder = f"{_root(table_root)}/{run}"
    outside = F.raise_error(F.concat(F.lit("row of a day that isn't replaced: "), F.col("day_id").cast("string")))
    checked = rows.withColumn("day_id", F.when(F.col("day_id").isin(days), F.col("day_id")).otherwise(outside.cast("int")))
    checked.hint("rebalance", "day_id").write.partitionBy(SET_ASIDE, "day_id").parquet(f"{folder}/rows")
    fs.write_text(spark, f"{folder}/{_DAYS}", "\n".join(map(str, days)))
    last = max((int(name.split("-", 1)[0]) for name in _committed(spark, table_root)), default=0)
    fs.write_text(spark, f"{_root(table_root)}/_committed/{last + 1:08d}-{run}", "")


def replaced_by(spark: SparkSession, table_root: str) -> dict[int, str]:
    """For each replaced day, the folder of its newest replacement."""
    newest = {}
    for name in _committed(spark, table_root):
        folder = f"{_root(table_root)}/{name.split('-', 1)[1]}"
        newest |= {int(day): folder for day in fs.read_text(spark, f"{folder}/{_DAYS}").split()}
    return newest


def with_replaced_days(spark: SparkSession, table_root: str, table: DataFrame, set_aside: bool = False) -> DataFrame:
    """``table`` with the newest rows of each replaced day; one more scan for each replacement that still counts."""
    newest = replaced_by(spark, table_root)
    if not newest:
        return table
    out = table.where(~F.col("day_id").isin(list(newest)))
    schema = f"{', '.join(f'`{c}` {t}' for c, t in table.dtypes)}, {SET_ASIDE} int"
    for folder in sorted(set(newest.values())):
        days = [day for day, f in newest.items() if f == folder]
        rows = spark.read.schema(schema).parquet(f"{folder}/rows")
        kept = rows.where(F.col("day_id").isin(days) & (F.col(SET_ASIDE) == int(set_aside)))
        out = out.unionByName(kept.select(table.columns))
    return out
