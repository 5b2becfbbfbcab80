"""Surrogate keys that number rows 1..n in sort order without a global window.

A window ordered over the whole table runs in one task.  Instead the distinct
keys are range-partitioned on the sort columns, so partition ``i`` holds only
keys below those of partition ``i + 1``, and that assignment is materialised
with a reliable checkpoint (range bounds come from sampling and must not
change if a stage is recomputed).  Each partition is then sorted locally and
its rows numbered in place: ``monotonically_increasing_id`` is the partition
index in the upper bits and the row's position in the partition in the lower
33 bits.  A row's id is its position plus the number of rows in all earlier
partitions.  The table of partition sizes has one row per partition, a bound
fixed by the partition count, so it is broadcast.  No shuffle follows the
range partitioning, ids equal ``rank`` over the global order whatever the
partition count, and the output stays in id order partition by partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staryard.sources.fs import work_root

_PART = "_key_part"
_POS = "_key_pos"
_OFFSET = "_key_offset"
_ROW_BITS = 33


def sequence_keys(
    keys: DataFrame, order: list[str], id_col: str, partitions: int | None = None, id_type: str = "int"
) -> DataFrame:
    """Number the distinct rows of ``keys`` 1..n by ``order`` (binary text order).

    ``keys`` must hold distinct rows with non-NULL ``order`` columns.  The
    result is range-partitioned and sorted by ``order`` (so also by id).
    Without ``partitions`` the range count follows the shuffle setting and
    adaptive execution may merge neighbouring small ranges, which keeps them
    in order, so a ten-name dimension does not become thousands of files.
    """
    spark = keys.sparkSession
    work_root(spark)  # make sure a checkpoint folder is set
    if partitions:
        ranged = keys.repartitionByRange(partitions, *order)
    else:
        ranged = keys.repartitionByRange(*order)
    ranged = ranged.checkpoint(eager=True)
    placed = ranged.sortWithinPartitions(*order).withColumn("_mono", F.monotonically_increasing_id()).select(
        "*",
        F.shiftright("_mono", _ROW_BITS).cast("int").alias(_PART),
        (F.col("_mono") - F.shiftleft(F.shiftright("_mono", _ROW_BITS), _ROW_BITS)).alias(_POS),
    ).drop("_mono")
    sizes = ranged.groupBy(F.spark_partition_id().alias(_PART)).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PART, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias(_OFFSET))
    numbered = placed.join(F.broadcast(offsets), _PART).withColumn(
        id_col, (F.col(_OFFSET) + F.col(_POS) + 1).cast(id_type)
    )
    return numbered.drop(_PART, _POS, _OFFSET)


def dense_rank_keys(df: DataFrame, order: list[str], id_col: str) -> DataFrame:
    """``dense_rank`` of ``order`` over all rows of ``df``: distinct values numbered, joined back."""
    numbered = sequence_keys(df.select(*order).distinct(), order, id_col)
    return df.join(numbered, order)


def rank_keys(df: DataFrame, order: list[str], id_col: str) -> DataFrame:
    """``rank`` of ``order`` over distinct input rows: ids 1..n with no gaps."""
    return sequence_keys(df.distinct(), order, id_col)


def not_null(*cols: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond
