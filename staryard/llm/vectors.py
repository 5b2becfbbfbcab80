"""Vector columns: which rows can be used, whole-number values, and searching an index block by block."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_QUERIES = 16_384
MOST_TASKS = 10_000
LARGEST = float(1 << 62)


def usable(vector: str | Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    col = F.col(vector) if isinstance(vector, str) else vector
    return col.isNotNull() & ~F.exists(col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))


def floors(vector: str, scale: int) -> Column:
    """Each component times ``scale``, rounded down to a 64-bit integer; one that doesn't fit fails the job."""
    too_large = F.raise_error(F.lit("a vector component is too large for a 64-bit integer")).cast("long")
    return F.transform(vector, lambda x: F.when(F.abs(x * scale) > LARGEST, too_large).otherwise(F.floor(x * scale).cast("long")))


def matrix(column: pa.ChunkedArray | pa.Array, dims: int, dtype: type) -> np.ndarray:
    """A list column whose lists all have ``dims`` entries as an array (rows, dims)."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    flat = np.concatenate([np.zeros(0, dtype), *(c.flatten().to_numpy(zero_copy_only=False) for c in chunks)])
    return flat.astype(dtype, copy=False).reshape(len(column), dims)


def every(n: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))


def search_blocks(
    index: DataFrame, blocks: int, queries: DataFrame, search: Callable[[tuple, pa.Table, pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Calls ``search`` once for each index block and slice of the queries, with both as tables.

    ``index`` has one row for each ``dims`` and ``block`` (0 to ``blocks`` - 1),
    ``queries`` has ``dims`` and ``id``.  A task holds one block and about
    ``SLICE_QUERIES`` queries at a time.  Few blocks meet more and smaller
    slices, so that all cores take part.
    """
    cores = index.sparkSession.sparkContext.defaultParallelism
    slices = max(1, -(-queries.count() // SLICE_QUERIES), -(-2 * cores // blocks))
    cell = ["dims", "block", "slice"]
    tasks = min(2 * blocks * slices, MOST_TASKS)
    left = index.withColumn("slice", every(slices)).repartition(tasks, *cell)
    right = queries.withColumn("slice", F.pmod(F.xxhash64("id"), F.lit(slices)).cast("int")).withColumn("block", every(blocks))
    both = left.groupBy(*cell).cogroup(right.repartition(tasks, *cell).groupBy(*cell))
    return both.applyInArrow(search, schema)
