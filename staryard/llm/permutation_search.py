"""Approximate nearest neighbours by inner product, with a permutation index.

A small sample of the vectors serves as pivots.  Each vector is represented by
its nearest pivots, in order of nearness; vectors that lie close together see
the pivots in a similar order.  The index posts every vector in the inverted
file of each of its pivots, with the pivot's place in the vector's order.

A query reads the inverted files of its own pivots and adds up how well the
places agree.  With pivots beyond the posted ones counted as last, this sum
ranks vectors exactly as Spearman's footrule distance between the two orders
does.  The best fifth is then ranked by the inner product of the original
vectors.

Equal vectors are indexed once, with as many of their smallest ids as a result
can hold, so a vector that fills a large share of the table costs no more than
any other one.  The same holds for equal queries.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staryard.llm.corpus import stored
from staryard.llm.vectors import matrix, search_blocks, usable
from staryard.sources.tables import read_table

NEIGHBOURS = 20
QUERY_EVERY = 20
PIVOTS = 256  # vectors sampled as pivots
POSTED = 64  # nearest pivots that a vector is posted under
RERANKED = 0.2  # share of each block whose inner products are computed
LEAST_RERANKED = 256
INDEX_ROWS = 16_384


def distinct_vectors(rows: DataFrame, most_ids: int) -> DataFrame:
    """Each different vector ``v`` of ``rows`` (``id``, ``v``) with its smallest ids."""
    few = rows.withColumn("place", F.dense_rank().over(Window.partitionBy("v").orderBy("id"))).where(F.col("place") <= most_ids)
    return few.groupBy("v").agg(F.sort_array(F.collect_set("id")).alias("ids"))


def pivot_orders(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """For each vector the numbers of its nearest pivots, nearest first."""
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :POSTED]


def inverted_files(orders: np.ndarray, pivots: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectors and places posted under each pivot one after another, and where each pivot's part begins."""
    posts = np.argsort(orders, axis=None, kind="stable")
    starts = np.append(0, np.cumsum(np.bincount(orders.ravel(), minlength=pivots)))
    return (posts // orders.shape[1]).astype(np.int32), (posts % orders.shape[1]).astype(np.int32), starts


def agreement(order: np.ndarray, files: tuple[np.ndarray, np.ndarray, np.ndarray], vectors: int) -> np.ndarray:
    """How well each vector's order of pivots agrees with a query's; the highest sum means the lowest footrule distance.

    A pivot that both orders hold brings the distance down by twice the places
    between the later of its two places and the end.
    """
    posted, places, starts = files
    spans = [slice(starts[p], starts[p + 1]) for p in order]
    own = np.repeat(np.arange(len(order)), [s.stop - s.start for s in spans])
    theirs = np.concatenate([places[s] for s in spans])
    return np.bincount(
        np.concatenate([posted[s] for s in spans]), weights=len(order) - np.maximum(own, theirs), minlength=vectors
    )


def best_ids(scores: np.ndarray, rows: np.ndarray, ids: list[np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best of the ids that ``rows`` hold, and their scores; ties go to the smaller id."""
    if len(rows) > k:
        good = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
        scores, rows = scores[good], rows[good]
    held = [ids[r] for r in rows]
    each, every_id = np.repeat(scores, [len(i) for i in held]), np.concatenate(held)
    best = np.lexsort([every_id, -each])[:k]
    return every_id[best], each[best]


def nearest_by_pivots(
    vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """For each query row, ``k`` other rows with (nearly always) the highest inner products, nearest first.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the exact
    inner product in double precision; ties go to the smaller id.  With fewer
    than ``k`` other rows all are returned.  Vectors that are NULL, empty, zero
    or hold a NULL or non-finite component take no part, nor do rows without an
    id.  Repeated rows count once.  An id stands for one vector, and all vectors
    must have the same length.  Other columns are ignored.
    """

    def rows_of(table: DataFrame) -> DataFrame:
        rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
        return rows.where(usable("v") & F.exists("v", lambda x: x != 0) & F.col("id").isNotNull())

    indexed = stored(distinct_vectors(rows_of(vectors), k + 1), "distinct-vectors")
    asked = stored(rows_of(queries), "search-queries")
    different = asked.groupBy("v").agg(F.min("id").alias("id"))
    lengths = [r[0] for r in indexed.select(F.size("v")).union(asked.select(F.size("v"))).distinct().limit(2).collect()]
    if len(lengths) > 1:
        raise ValueError("vectors of different lengths can't be compared")
    dims = lengths[0] if lengths else 0

    blocks = max(1, -(-indexed.count() // INDEX_ROWS))
    sample = indexed.orderBy(F.xxhash64("v"), "v").limit(PIVOTS).select("v").collect()
    pivots = vectors.sparkSession.sparkContext.broadcast(np.array([r["v"] for r in sample]).reshape(len(sample), dims))

    def post(key: tuple, table: pa.Table) -> pa.Table:
        values = matrix(table["v"], dims, np.float64)
        posted, places, starts = inverted_files(pivot_orders(values, pivots.value), len(pivots.value))
        parts = {"vectors": values, "posted": posted, "places": places, "starts": starts}
        place = {"dims": pa.array([dims], pa.int32()), "block": pa.array([key[0].as_py()], pa.int32())}
        return pa.table(place | {"ids": [table["ids"].to_pylist()]} | {n: [a.tobytes()] for n, a in parts.items()})

    files = "vectors binary, posted binary, places binary, starts binary"
    index = stored(
        indexed.withColumn("block", F.pmod(F.xxhash64("v"), F.lit(blocks)).cast("int"))
        .groupBy("block")
        .applyInArrow(post, f"dims int, block int, ids array<array<long>>, {files}"),
        "permutation-index",
    )

    def search(key: tuple, index_rows: pa.Table, query_rows: pa.Table) -> pa.Table:
        query_ids, found_ids, scores = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
        if len(index_rows) and len(query_rows):
            block = {n: index_rows[n][0].as_py() for n in index_rows.column_names}
            values = np.frombuffer(block["vectors"]).reshape(-1, dims)
            ids = [np.array(i) for i in block["ids"]]
            posts = np.frombuffer(block["posted"], np.int32), np.frombuffer(block["places"], np.int32), np.frombuffer(block["starts"], np.int64)
            asked_vectors = matrix(query_rows["v"], dims, np.float64)
            orders = pivot_orders(asked_vectors, pivots.value)
            most = max(int(len(values) * RERANKED), LEAST_RERANKED, k + 1)
            for query_id, query, order in zip(query_rows["id"].to_pylist(), asked_vectors, orders, strict=True):
                near = np.arange(len(values))
                if len(values) > most:
                    near = np.argpartition(-agreement(order, posts, len(values)), most)[:most]
                best, score = best_ids(np.einsum("ij,j->i", values[near], query), near, ids, k + 1)
                query_ids.append(np.full(len(best), query_id))
                found_ids.append(best)
                scores.append(score)
        return pa.table({"query": np.concatenate(query_ids), "vec_id": np.concatenate(found_ids), "score": np.concatenate(scores)})

    order = [F.desc("score"), "vec_id"]
    found = search_blocks(index, blocks, different.withColumn("dims", F.size("v")), search, "query long, vec_id long, score double")
    best = found.withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("place") <= k + 1)
    members = asked.select(F.col("id").alias("query_id"), "v").distinct().join(different.withColumnRenamed("id", "query"), "v")
    return (
        members.drop("v")
        .join(best, "query")
        .where(F.col("vec_id") != F.col("query_id"))
        .withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order)))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def near_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest neighbours of every twentieth embedding among all others, found through the permutation index."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_by_pivots(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
