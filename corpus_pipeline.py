"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns a table that is
written before the next one reads it.  All but the last return the columns of
``documents``.

    spark-submit corpus_pipeline.py /path/to/tables /path/to/sequences
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from staryard.llm.corpus import documents, stored, text_or_empty
from staryard.llm.exact_duplicates import without_duplicates
from staryard.llm.packing import pack_documents
from staryard.llm.quality_model import THRESHOLD, fit_quality_model, quality_score
from staryard.llm.shingle_join import without_near_duplicates
from staryard.llm.source_mix import mixed_documents
from staryard.llm.token_counts import default_tokenizer
from staryard.sources.tables import read_table


# Texts handed to a Python worker at once.  Spark's default of 10,000 takes much memory on both sides.
TEXTS_AT_ONCE = 2_000

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_little_memory(stage: Stage) -> Stage:
    """The stage, with the session set to hand at most ``TEXTS_AT_ONCE`` rows to a Python worker at once."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_AT_ONCE)
        return stage(spark, docs, tables_dir)

    return run_stage


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that the quality classifier scores below its threshold; a NULL text is scored as an empty one."""
    model = fit_quality_model(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(quality_score(model)(text_or_empty("text")) >= THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each text; NULL and empty texts are equal."""
    return without_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group that shares at least 80% of its five-word shingles; NULL texts share none."""
    return without_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats or leaves out documents until each source has its share of the mix; a NULL text has no words to count."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences; a NULL text is an end-of-document token alone."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality classifier", in_little_memory(keep_good_documents)),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", in_little_memory(drop_near_copies)),
    ("mixing sources to target weights", mix),
    ("packing", in_little_memory(pack)),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the whole table of documents."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    session = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    run(session, sys.argv[1]).write.parquet(sys.argv[2])
