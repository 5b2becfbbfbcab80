"""Exact deduplication by sorting texts until equal ones are neighbours.

Rows are range-partitioned by content and sorted within each partition,
spilling to disk as needed.  Equal texts then stand next to each other, and the
window over each run compares neighbours in full, so no fingerprint decides
what is equal.  Spark samples the splitters and sends them to its driver; to
keep them short, they are a text's first 64 characters and a fingerprint, which
also parts texts that begin alike.

A text with very many copies would put its whole run into one task.  Such
texts are found first from counts of 64-bit fingerprints, which combine before
the shuffle.  Their rows skip the sort: they are grouped by full text, where
each task sends one row per text, and the few group totals are joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staryard.llm.corpus import documents, stored, text_or_empty

LONGEST_RUN = 10_000
SPLITTER_CHARS = 64


def equal_text_groups(rows: DataFrame, longest_run: int = LONGEST_RUN) -> DataFrame:
    """``rows`` (``id``, ``text`` without NULLs, and any others) with their group's ``keep_id`` and ``group_size``.

    ``keep_id`` is the group's largest id, NULL only if all its ids are.  Rows
    whose text has more than ``longest_run`` copies are resolved without sorting.
    """
    marked = rows.withColumn("mark", F.xxhash64("text"))
    counts = marked.groupBy("mark").agg(F.count(F.lit(1)).alias("copies"))
    # Stored, so that the planner knows how few they are and joins them without shuffling the texts.
    crowded = stored(counts.where(F.col("copies") > longest_run).select("mark", F.lit(True).alias("crowded")), "crowded-texts")
    flagged = marked.join(crowded, "mark", "left").withColumn("head", F.substring("text", 1, SPLITTER_CHARS))

    run = Window.partitionBy("head", "mark", "text")
    lined_up = (
        flagged.where(F.col("crowded").isNull())
        .repartitionByRange("head", "mark")
        .withColumn("keep_id", F.max("id").over(run))
        .withColumn("group_size", F.count(F.lit(1)).over(run))
    )
    many = flagged.where(F.col("crowded"))
    totals = many.groupBy("text").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return lined_up.unionByName(many.join(totals, "text")).drop("crowded", "head", "mark")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One row per input row: id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Equal texts form a group, of which the row with the largest id is kept.  A
    NULL text equals an empty one.  Rows that repeat the largest id are all
    marked kept.  Other columns are ignored; an empty table gives an empty result.
    """
    groups = equal_text_groups(docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")), **options)
    return groups.select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.sha2("text", 256).alias("text_sha256"),
    )


def without_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with all its columns, less every row whose text is also found under a larger id."""
    rest = [docs[c].alias(f"c{i}") for i, c in enumerate(docs.columns) if c not in (id_col, text_col)]
    rows = docs.select(
        docs[id_col].alias("id"), text_or_empty(docs[text_col]).alias("text"), docs[text_col].isNull().alias("absent"), *rest
    )
    back = {id_col: F.col("id"), text_col: F.when(~F.col("absent"), F.col("text"))}
    kept = equal_text_groups(rows).where(F.col("id").eqNullSafe(F.col("keep_id")))
    return kept.select(*[back.get(c, F.col(f"c{i}")).alias(c) for i, c in enumerate(docs.columns)])


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat another one's text exactly, and which copy stays."""
    return exact_duplicates(documents(spark, tables_dir))
