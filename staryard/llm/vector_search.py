"""Exact top-k search by inner product over a bit-sliced index.

Vectors are quantised to integers and dealt into blocks.  For each attribute of
a block, the index holds one bitmap per binary digit: bit r of slice b tells
digit b of row r's value.  A query's scores for all rows of a block are then
added up with bitmap arithmetic, which gives slices of the scores.  The best
rows are chosen from the most significant slice downward; rows that still tie
at the boundary are settled by id, and each winner's score is read back exactly.

Each index block meets the queries in slices, so neither side has to fit into one
task.  Each meeting sends on at most k rows per query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staryard.llm.corpus import stored
from staryard.llm.vectors import floors, matrix, search_blocks, usable
from staryard.sources.tables import read_table

SCALE = 64
NEIGHBOURS = 20
QUERY_EVERY = 20
INDEX_ROWS = 32_768


def quantised(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``id``, ``dims`` and integer ``values`` (floor of ``scale`` times each component) of the usable vectors."""
    return (
        vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
        .where(usable("v") & F.col("id").isNotNull())
        .select("id", F.size("v").alias("dims"), floors("v", scale).alias("values"))
    )


def bit_slices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lowest value of each attribute, and its slices above that: array (attributes, digits, words of 64 rows)."""
    rows, dims = values.shape
    low = values.min(axis=0)
    above = (values - low).astype(np.uint64)
    digits = max(1, int(above.max(initial=0)).bit_length())
    words = -(-rows // 64)
    slices = np.zeros((dims, digits, words * 8), dtype=np.uint8)
    for b in range(digits):
        bits = np.packbits(((above >> np.uint64(b)) & np.uint64(1)).astype(np.uint8).T, axis=1, bitorder="little")
        slices[:, b, : bits.shape[1]] = bits
    return low, slices.view(np.uint64)


def add_bitmaps(by_weight: list[list[np.ndarray]]) -> list[np.ndarray]:
    """Binary digits, lowest first, of the sum of bitmaps that each count 2**weight.

    Three bitmaps of one weight become one of that weight and a carry of the next.
    Without any bitmap there are no digits.
    """
    digits = []
    weight = 0
    while weight < len(by_weight):
        parts = by_weight[weight]
        if not parts:
            digits.append(None)
            weight += 1
            continue
        maps = np.concatenate(parts)
        while len(maps) > 1:
            if weight + 1 == len(by_weight):
                by_weight.append([])
            n = len(maps) // 3
            if n:
                a, b, c = maps[:n], maps[n : 2 * n], maps[2 * n : 3 * n]
                either = a ^ b
                by_weight[weight + 1].append((a & b) | (either & c))
                maps = np.concatenate([either ^ c, maps[3 * n :]])
            else:
                by_weight[weight + 1].append((maps[:1] & maps[1:]))
                maps = maps[:1] ^ maps[1:]
        digits.append(maps[0])
        weight += 1
    filled = [d for d in digits if d is not None]
    return [np.zeros_like(filled[0]) if d is None else d for d in digits] if filled else []


def score_slices(query: np.ndarray, low: np.ndarray, slices: np.ndarray) -> tuple[int, list[np.ndarray]]:
    """A constant and score slices whose sum is each row's inner product with ``query``.

    A negative weight counts the complement of its attribute instead, so only additions are needed.
    """
    digits = slices.shape[1]
    size = np.abs(query)
    base = int(np.dot(query, low)) - int(size[query < 0].sum()) * ((1 << digits) - 1)
    flipped = np.where(query < 0, np.uint64(0xFFFFFFFFFFFFFFFF), np.uint64(0))
    width = int(size.max(initial=0)).bit_length()
    by_weight: list[list[np.ndarray]] = [[] for _ in range(digits + width)]
    for c in range(width):
        chosen = np.flatnonzero((size >> c) & 1)
        if len(chosen):
            maps = slices[chosen] ^ flipped[chosen, None, None]
            for b in range(digits):
                by_weight[b + c].append(maps[:, b])
    return base, add_bitmaps(by_weight)


def count_bits(bitmap: np.ndarray) -> int:
    return int(np.bitwise_count(bitmap).sum())


def set_bits(bitmap: np.ndarray) -> np.ndarray:
    words = np.flatnonzero(bitmap)
    bits = np.unpackbits(bitmap[words].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    word, bit = np.nonzero(bits)
    return words[word] * 64 + bit


def best_rows(digits: list[np.ndarray], allowed: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores among ``allowed`` rows; ties go to the smaller position."""
    sure, tied = np.zeros_like(allowed), allowed
    for digit in reversed(digits):
        high = tied & digit
        reached = sure | high
        n = count_bits(reached)
        if n > k:
            tied = high
        else:
            sure, tied = reached, tied & ~digit
            if n == k:
                return set_bits(sure)
    first = set_bits(sure)
    return np.concatenate([first, set_bits(tied)[: k - len(first)]])


def scores_at(rows: np.ndarray, base: int, digits: list[np.ndarray]) -> np.ndarray:
    total = np.full(len(rows), base, dtype=np.int64)
    for i, digit in enumerate(digits):
        total += ((digit[rows >> 6] >> (rows & 63).astype(np.uint64)) & np.uint64(1)).astype(np.int64) << i
    return total


def _index_block(key: tuple, table: pa.Table) -> pa.Table:
    """One index row: ids in ascending order and the slices of their vectors."""
    dims = key[0].as_py()
    table = table.sort_by("id")
    low, slices = bit_slices(matrix(table["values"], dims, np.int64))
    return pa.table(
        {
            "dims": pa.array([dims], pa.int32()),
            "block": pa.array([key[1].as_py()], pa.int32()),
            "ids": [table["id"].to_numpy().astype(np.int64).tobytes()],
            "low": [low.tobytes()],
            "slices": [slices.tobytes()],
        }
    )


def build_index(vectors: DataFrame, blocks: int) -> DataFrame:
    """The bit-sliced index: one row for each block of about ``INDEX_ROWS`` vectors of equal length."""
    dealt = vectors.withColumn("block", F.pmod(F.monotonically_increasing_id(), F.lit(blocks)).cast("int"))
    return dealt.groupBy("dims", "block").applyInArrow(
        _index_block, "dims int, block int, ids binary, low binary, slices binary"
    )


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = NEIGHBOURS,
    scale: int = SCALE,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """For each query row, the ``k`` other rows with the highest inner product of quantised vectors.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go
    to the smaller id.  Empty vectors score 0 with each other.  Vectors that are NULL or hold a NULL or non-finite
    component take no part, nor do rows without an id; vectors are compared
    only with others of their length.  Rows with the query's own id are left
    out.  A query row that is repeated counts once.  A component that is too large
    for a 64-bit integer fails the job.  Other columns are ignored.
    """
    rows = stored(quantised(vectors, id_col, vector_col, scale), "quantised-vectors")
    asked = quantised(queries, id_col, vector_col, scale).dropDuplicates(["id"])
    blocks = max(1, -(-rows.count() // INDEX_ROWS))
    index = stored(build_index(rows, blocks), "vector-index")

    def search(key: tuple, index_rows: pa.Table, query_rows: pa.Table) -> pa.Table:
        found = [[np.zeros(0, np.int64)] * 3]
        if len(index_rows) and len(query_rows):
            ids, low, slices = (np.frombuffer(index_rows[n][0].as_py(), t) for n, t in (("ids", np.int64), ("low", np.int64), ("slices", np.uint64)))
            words = -(-len(ids) // 64)
            slices = slices.reshape(len(low), len(slices) // (len(low) * words) if len(low) else 1, words)
            present = np.packbits(np.ones(len(ids), np.uint8), bitorder="little")
            everyone = np.zeros(words * 8, np.uint8)
            everyone[: len(present)] = present
            everyone = everyone.view(np.uint64)
            for query_id, query in zip(query_rows["id"].to_pylist(), matrix(query_rows["values"], len(low), np.int64), strict=True):
                base, digits = score_slices(query, low, slices)
                allowed = everyone.copy()
                for own in range(*np.searchsorted(ids, [query_id, query_id + 1])):
                    allowed[own >> 6] &= ~np.uint64(1 << (own & 63))
                best = best_rows(digits, allowed, k)
                found.append([np.full(len(best), query_id), ids[best], scores_at(best, base, digits)])
        return pa.table({n: np.concatenate(c) for n, c in zip(("query_id", "vec_id", "score"), zip(*found, strict=True), strict=True)})

    found = search_blocks(index, blocks, asked, search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest neighbours of every twentieth embedding among all others."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
