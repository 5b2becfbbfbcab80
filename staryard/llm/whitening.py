"""Whitening embeddings: decorrelated components of unit variance, by distributed block matrices.

Vectors are rounded to whole numbers first, so sums over the table are exact.
The mean and covariance are taken over the different vectors, each counted
once.  These are numbered, centred and dealt into the blocks of a distributed
matrix.  The product of its transpose with itself is the scatter matrix, whose
size depends on the vectors' length alone; its eigenvectors are computed
locally.  A second product with the whitening matrix projects all rows.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staryard.llm.corpus import stored
from staryard.llm.vectors import floors, usable
from staryard.operators.keys import sequence_keys
from staryard.sources.tables import read_table

SCALE = 256
COMPONENTS = 4
BLOCK_ENTRIES = 1 << 18  # 2 MB of numbers in one block


def block_matrix(rows: DataFrame, n: int, dims: int) -> BlockMatrix:
    """``rows`` (``index`` from 0, ``vector``) as a matrix of blocks that are as wide as a vector."""
    whole = MLUtils.convertVectorColumnsFromML(rows.select("index", "vector"), "vector")
    return IndexedRowMatrix(whole, n, dims).toBlockMatrix(max(1, BLOCK_ENTRIES // dims), dims)


def scatter(matrix: BlockMatrix, tasks: int) -> np.ndarray:
    """The product of a matrix's transpose with the matrix, its rows split over ``tasks`` partial products."""
    left, right = (m._java_matrix_wrapper for m in (matrix.transpose(), matrix))
    # Only the JVM method takes the number of splits; without them one task would multiply all blocks.
    product = BlockMatrix(left.call("multiply", right._java_model, tasks), matrix.colsPerBlock, matrix.colsPerBlock)
    return product.toLocalMatrix().toArray()


def projected(matrix: BlockMatrix, weights: np.ndarray) -> DataFrame:
    """``index`` and ``whitened`` (an array) of each row multiplied by ``weights``."""
    context = SparkSession.active().sparkContext
    dense = Matrices.dense(*weights.shape, weights.ravel(order="F").tolist())
    product = matrix.multiply(BlockMatrix(context.parallelize([((0, 0), dense)], 1), *weights.shape))
    found = callMLlibFunc("getIndexedRows", product.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    return found.select("index", vector_to_array("vector").alias("whitened"))


def identity_error(whitened: DataFrame, n: int, components: int) -> float:
    """Largest absolute difference between the covariance of ``whitened`` and the identity matrix."""
    value = [F.col("whitened")[i] for i in range(components)]
    pairs = list(combinations_with_replacement(range(components), 2))
    sums = whitened.agg(*(F.sum(v) for v in value), *(F.sum(value[i] * value[j]) for i, j in pairs)).first()
    means, products = sums[:components], sums[components:]
    return max(abs(p / n - means[i] * means[j] / n**2 - (i == j)) for (i, j), p in zip(pairs, products, strict=True))


def whiten(
    vectors: DataFrame, components: int = COMPONENTS, scale: int = SCALE, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """One row per usable row of ``vectors`` and component: its ``whitened`` value on that component.

    Components are numbered by falling variance.  More columns: ``n``, the
    number of different vectors; ``deviation``, the exact sum over dimensions of
    (n * value - sum of all values)**2; ``explained``, the component's share of
    the total variance; and ``identity_error``, how far the whitened values'
    covariance is from the identity at most.

    Vectors that are NULL, empty or hold a NULL or non-finite component are left
    out.  Repeated rows each give their rows, and a NULL id is kept.  A
    component without any variance can't be scaled: its ``whitened`` is NULL.
    All vectors must have the same length; other columns are ignored.
    """
    rows = stored(
        vectors.where(usable(vector_col) & (F.size(vector_col) > 0)).select(
            F.col(id_col).alias("_id"), floors(F.col(vector_col).cast("array<double>"), scale).alias("x")
        ),
        "whole-vectors",
    )
    different = stored(sequence_keys(rows.select("x").distinct(), ["x"], "number", id_type="long"), "numbered-vectors")
    totals = different.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("total"), F.count("col").alias("n"))
    found = totals.orderBy("pos").collect()  # one row for each dimension
    if len({r["n"] for r in found}) > 1:
        raise ValueError("vectors of different lengths can't be whitened together")
    n, dims = (found[0]["n"], len(found)) if found else (0, 0)

    def apart(x: Column, total: Column) -> Column:
        return x * F.lit(n).cast("long") - total

    sums = F.array(*(F.lit(r["total"]).cast("long") for r in found)).cast("array<long>")
    centred = different.withColumn("apart", F.zip_with("x", sums, apart)).select(
        (F.col("number") - 1).alias("index"),
        "x",
        F.aggregate("apart", F.lit(0).cast("long"), lambda total, d: total + d * d).alias("deviation"),
        array_to_vector(F.transform("apart", lambda d: d / F.lit(float(max(n, 1))))).alias("vector"),
    )
    kept = min(components, dims)
    shares, error = [], None
    fitted = centred.select("x", "deviation", F.array().cast("array<double>").alias("whitened"))
    if n:
        matrix = block_matrix(centred, n, dims)
        tasks = max(vectors.sparkSession.sparkContext.defaultParallelism, n * dims // BLOCK_ENTRIES // 8)
        variances, directions = np.linalg.eigh(scatter(matrix, tasks) / n)
        variances, directions = variances[::-1].clip(0), directions[:, ::-1]
        shares = (variances[:kept] / (variances.sum() or 1)).tolist()
        varied = int((variances[:kept] > variances[0] * dims * np.finfo(float).eps).sum())
        if varied:
            whitened = stored(projected(matrix, directions[:, :varied] / np.sqrt(variances[:varied])), "whitened-vectors")
            error = identity_error(whitened, n, varied)
            fitted = centred.join(whitened, "index").select("x", "deviation", "whitened")

    share = F.array(*map(F.lit, shares)).cast("array<double>")
    return (
        rows.join(fitted, "x")
        .withColumn("component", F.explode(F.sequence(F.lit(1), F.lit(max(kept, 1)))))
        .select(
            F.col("_id").alias(id_col),
            "component",
            F.lit(n).cast("long").alias("n"),
            "deviation",
            F.get("whitened", F.col("component") - 1).alias("whitened"),
            F.get(share, F.col("component") - 1).alias("explained"),
            F.lit(error).cast("double").alias("identity_error"),
        )
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four strongest whitened components of every embedding."""
    return whiten(read_table(spark, tables_dir, "embeddings"))
