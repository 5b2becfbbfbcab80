"""Connected components of a graph given as pairs of ids, without collecting it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staryard.sources.fs import work_root


def _distinct(pairs: DataFrame) -> DataFrame:
    return pairs.where(F.col("a") != F.col("b")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Every neighbour above a node is tied to the smallest id around that node."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return _distinct(both.where(F.col("b") > F.col("a")).join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Every neighbour below a node, and the node itself, is tied to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    lower = down.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _distinct(lower.unionByName(least.select("a", F.col("m").alias("b"))))


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest id; text by its bytes) for every node of ``links`` (``a``, ``b``) but the smallest ids themselves.

    Alternates two steps that pull each node's neighbours towards the smallest
    id around it until nothing changes.  The number of rounds grows with the
    logarithm of the longest chain; each round is checkpointed to shared storage.
    """
    work_root(links.sparkSession)  # make sure a checkpoint folder is set
    edges, before = _distinct(links.select("a", "b")).checkpoint(), None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = now
        edges = _small_star(_large_star(edges)).checkpoint()
