"""Removing lines that recur across documents, such as licence lines, menus and footers.

Each document's lines are normalised, hashed and exploded.  The documents that
hold a hash are summed up before the shuffle, so a line found everywhere sends
one row from each task; only hashes that recur are joined back.  A document is put together
again from the runs of lines between the dropped positions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staryard.llm.corpus import SPACES, documents, stored, text_or_empty

MIN_KEY_CHARS = 10
MIN_DOCUMENTS = 2


def line_key(line: Column) -> Column:
    """A line without surrounding ASCII space, A-Z in lower case."""
    return F.btrim(F.translate(line, string.ascii_uppercase, string.ascii_lowercase), F.lit(SPACES))


def _lines(docs: DataFrame) -> DataFrame:
    """Per line long enough to count: its document, its position and two hashes of its key (128 bits)."""
    key = line_key(F.col("line"))
    return (
        docs.select("_id", "_mark", F.posexplode(F.split("_text", "\n", -1)).alias("position", "line"))
        .select("_id", "_mark", "position", key.alias("key"))
        .where(F.char_length("key") >= MIN_KEY_CHARS)
        .select("_id", "_mark", "position", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
    )


def without_positions(lines: Column, dropped: Column) -> Column:
    """``lines`` less the ascending 0-based positions ``dropped``, in time proportional to the lines."""
    ends = F.concat(F.array(F.lit(-1)), dropped, F.array(F.size(lines)))
    runs = F.transform(
        F.sequence(F.lit(1), F.size(ends) - 1),
        lambda i: F.slice(lines, F.get(ends, i - 1) + 2, F.get(ends, i) - F.get(ends, i - 1) - 1),
    )
    return F.flatten(runs)


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """One row per input row: id, ``n_lines``, ``n_dropped`` and the ``text`` that is left.

    A line whose key has at least ten characters and is found in at least
    ``min_documents`` documents stays only in the document with the smallest
    id that holds it (there, every occurrence stays).  A NULL or empty text is
    one empty line.  Rows that share an id count as one document.  Rows with a
    NULL id keep all lines.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("_id"), text_or_empty(text_col).alias("_text")).withColumn(
        "_mark", F.xxhash64("_text")
    )
    lines = stored(_lines(rows.where(F.col("_id").isNotNull())), "line-keys")
    holders = lines.groupBy("h1", "h2").agg(
        F.min("_id").alias("first"), F.max("_id").alias("last"), F.count(F.lit(1)).alias("rows")
    )
    repeated = holders.where((F.col("first") < F.col("last")) & (F.col("rows") >= min_documents))
    if min_documents > 2:
        candidates = lines.join(repeated.select("h1", "h2", "first"), ["h1", "h2"]).select("h1", "h2", "first", "_id")
        repeated = (
            candidates.distinct().groupBy("h1", "h2", "first").count().where(F.col("count") >= min_documents)
        )
    drops = (
        lines.join(repeated.select("h1", "h2", "first"), ["h1", "h2"])
        .where(F.col("_id") > F.col("first"))
        .groupBy("_id", "_mark")
        .agg(F.array_sort(F.collect_set("position")).alias("_dropped"))
    )
    split = F.split("_text", "\n", -1)
    return (
        rows.join(drops, ["_id", "_mark"], "left")
        .select(
            F.col("_id").alias(id_col),
            F.size(split).cast("long").alias("n_lines"),
            F.coalesce(F.size("_dropped"), F.lit(0)).cast("long").alias("n_dropped"),
            F.when(F.col("_dropped").isNull(), F.col("_text"))
            .otherwise(F.array_join(without_positions(split, F.col("_dropped")), "\n"))
            .alias("text"),
        )
    )


def document_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines dropped from each document because another document already has them, with a digest of what stays."""
    left = drop_repeated_lines(documents(spark, tables_dir))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
