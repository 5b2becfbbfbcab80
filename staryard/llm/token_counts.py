"""Counting the tokens of whole texts with a shortcut for strings that are one token.

Most frequent words are single vocabulary entries.  Before the job starts,
each vocabulary string is encoded alone; those that come back as their own
token are *proven whole*.  Tasks split a text into pieces, count one token for
each piece proven whole, and merge only the rest.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staryard.llm.byte_bpe import encoder, read_tokenizer
from staryard.llm.corpus import documents, text_or_empty

TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def token_counter(spark: SparkSession, tokenizer_path: str) -> Callable[[Column], Column]:
    """A column function giving the number of tokens of a text column without NULLs."""
    content = read_tokenizer(tokenizer_path)
    shared = spark.sparkContext.broadcast((content, encoder(content).prove_whole()))

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        text_of_file, whole = shared.value
        bpe = encoder(text_of_file)
        if not bpe.whole:
            bpe.use_whole(whole)
        for texts in batches:
            yield pd.Series([bpe.count(t) for t in texts], dtype="int64")

    return tokens


def count_tokens(
    docs: DataFrame, tokenizer_path: str, limit: int = CONTEXT_TOKENS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per input row: id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    A NULL text counts as empty: 0 bytes and 0 tokens.  Repeated rows are each
    counted, a NULL id is kept, other columns are ignored, and an empty table
    gives an empty result.  There is no shuffle.
    """
    tokens = token_counter(docs.sparkSession, tokenizer_path)
    text = text_or_empty(text_col)
    return docs.select(
        F.col(id_col), F.octet_length(text).cast("long").alias("n_bytes"), tokens(text).alias("n_tokens")
    ).withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, for budgeting a training run."""
    return count_tokens(documents(spark, tables_dir), default_tokenizer())
