"""Importance resampling: drawing the documents that look most like a target set.

Every text is turned into hashed features: all runs of one to three words, each
falling into one of a fixed number of buckets.  Comparing how often a bucket
occurs in the corpus and in the target gives the bucket's gain, a logarithm of
their ratio.  A document's weight is the sum of its features' gains; the gains
are one short array, so tasks score whole batches of texts against it.

Adding random noise to the weights and taking the highest sums draws documents
without replacement, with odds in proportion to their importance.  The lowest
sum that is still drawn is found by bisection: each job counts exactly how many
stored scores lie beyond a few cut points.  Only the drawn rows are then sorted.

Bucket numbers are CRC-32 sums.  The sum of a run of words is put together from
the sums of its words, which takes a few array operations for a whole batch.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staryard.llm.corpus import documents, stored, text_or_empty
from staryard.llm.word_hashes import chunks
from staryard.operators.keys import sequence_keys
from staryard.sources.tables import read_table

BUCKETS = 10_000
LEAST_WORDS = 20
PERCENT = 5
SEED = 42
CUTS = 15  # cut points counted by one job, which narrows the range to a sixteenth

# Lower-cased text: ASCII digits and letters, and everything beyond ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
SPACE = np.uint32(zlib.crc32(b" "))


def shift_tables(powers: int = 40) -> np.ndarray:
    """What 2**p more bytes do to a CRC-32 sum, for each p: one table for each byte of the sum."""
    bits = np.array([zlib.crc32(b"\0", 1 << i) ^ zlib.crc32(b"\0") for i in range(32)], dtype=np.uint32)
    tables = np.zeros((powers, 4, 256), dtype=np.uint32)
    for p in range(powers):
        for i in range(32):
            tables[p, i // 8, np.arange(256) >> i % 8 & 1 == 1] ^= bits[i]
        bits = shifted_once(tables[p], bits)
    return tables


def shifted_once(table: np.ndarray, sums: np.ndarray) -> np.ndarray:
    return table[0][sums & 255] ^ table[1][sums >> 8 & 255] ^ table[2][sums >> 16 & 255] ^ table[3][sums >> 24]


SHIFTS = shift_tables()


def joined_sums(left: np.ndarray, right: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """CRC-32 sums of byte strings put together from the sums of both parts and the right parts' sizes."""
    out = left.copy()
    for p in range(int(sizes.max(initial=0)).bit_length()):
        on = np.flatnonzero(sizes >> p & 1)
        out[on] = shifted_once(SHIFTS[p], out[on])
    return out ^ right


def feature_buckets(texts: list[bytes], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """For each word the buckets of the one to three words from it on, and where each text's words begin (one more entry: the end).

    A run that would reach into the next text has the bucket number ``buckets``.
    """
    words = [WORD.findall(t.lower()) for t in texts]
    starts = np.cumsum([0, *map(len, words)])
    n = int(starts[-1])
    one = np.fromiter(map(zlib.crc32, chain.from_iterable(words)), np.uint32, n)
    sizes = np.fromiter(map(len, chain.from_iterable(words)), np.int64, n)
    left = np.repeat(starts[1:], np.diff(starts)) - np.arange(n)  # words up to the text's end
    found = np.full((3, n), buckets, dtype=np.int64)
    found[0] = one % np.uint32(buckets)
    spaced = joined_sums(np.full(n, SPACE), one, sizes)
    sums = one
    for more in (1, 2):
        sums = joined_sums(sums[:-1], spaced[more:], sizes[more:] + 1)
        found[more, : len(sums)] = np.where(left[: len(sums)] > more, sums % np.uint32(buckets), buckets)
    return found, starts


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many features of a table with one text column fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets + 1, dtype=np.int64)
        for batch in batches:
            whole = batch.column(0).cast(pa.binary()).to_pylist()
            for first, end in chunks(whole):
                total += np.bincount(feature_buckets(whole[first:end], buckets)[0].ravel(), minlength=buckets + 1)
        seen = np.flatnonzero(total[:buckets])
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["bucket", "n"])

    counts = np.zeros(buckets, dtype=np.int64)
    for row in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm by which each bucket is more frequent in the target, with one more feature in each bucket."""
    corpus_size, target_size = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array(
        [
            math.floor(1000 * math.log((t + 1) * corpus_size / ((s + 1) * target_size)))
            for s, t in zip(corpus.tolist(), target.tolist(), strict=True)
        ],
        dtype=np.int64,
    )


def document_weights(rows: DataFrame, gains: np.ndarray) -> DataFrame:
    """``id``, ``n_words``, ``n_features`` and ``weight`` (sum of its features' gains) of each row (``id``, ``text``)."""
    shared = rows.sparkSession.sparkContext.broadcast(np.append(gains, 0))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = shared.value
        for batch in batches:
            whole = batch.column(1).cast(pa.binary()).to_pylist()
            n_words, weights = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for first, end in chunks(whole):
                found, starts = feature_buckets(whole[first:end], len(gain) - 1)
                sums = np.append(0, np.cumsum(gain[found].sum(axis=0)))
                n_words.append(np.diff(starts))
                weights.append(np.diff(sums[starts]))
            words = np.concatenate(n_words)
            features = words + np.maximum(words - 1, 0) + np.maximum(words - 2, 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(words), pa.array(features), pa.array(np.concatenate(weights))],
                names=["id", "n_words", "n_features", "weight"],
            )

    return rows.mapInArrow(weigh, "id long, n_words long, n_features long, weight long")


def noise(id_col: str, seed: int) -> Column:
    """Thousandths of a standard Gumbel value fixed by the seed and the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")), 256)
    drawn = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296)))


def first_rows(rows: DataFrame, k: int, order: list[str]) -> Column:
    """A condition that exactly the first ``k`` of the stored ``rows`` meet, in ascending order of whole-number columns.

    The last column of ``order`` must differ between all rows.  Each column's
    cut-off value is found by bisection with exact counts; the next column is
    only looked at among rows that tie.
    """
    taken, tied = F.lit(False), F.lit(True)
    for name in order:
        if not k:
            break
        value, among = F.col(name), rows.where(tied)
        low, high, total = among.agg(F.min(name), F.max(name), F.count(name)).first()
        if total <= k:
            return taken | tied
        below = 0
        while low < high:  # the cut-off is the highest value with at most k rows below it
            cuts = sorted({low + -(-(high - low) * i // (CUTS + 1)) for i in range(1, CUTS + 2)})
            counts = among.agg(*(F.count_if(value < c) for c in cuts)).first()
            for cut, n in zip(cuts, counts, strict=True):
                if n > k:
                    high = cut - 1
                    break
                low, below = cut, n
        taken, tied, k = taken | (tied & (value < low)), tied & (value == low), k - below
    return taken


def importance_ranks(
    docs: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    least_words: int = LEAST_WORDS,
    buckets: int = BUCKETS,
    seed: int = SEED,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per row of ``docs``: id, ``n_features``, ``weight``, ``score`` and ``rank`` (NULL unless drawn).

    Drawn are the ``percent`` of the documents with at least ``least_words``
    words that have the highest scores; ties go to the smaller id.  ``target``
    is any table with the same text column.  A NULL or empty text has no
    features and weight 0.  A row with a NULL id is scored by its weight alone:
    its score and rank are NULL and it doesn't count towards the percentage.
    Repeated rows are documents of their own.  Ids are whole numbers; other
    columns are ignored.  The same seed draws the same documents.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text_or_empty(text_col).alias("text"))
    gains = bucket_gains(bucket_counts(rows.select("text"), buckets), bucket_counts(target.select(text_or_empty(text_col)), buckets))
    scored = stored(
        document_weights(rows, gains)
        .withColumn("score", F.col("weight") + noise("id", seed))
        .withColumn("from_top", -F.col("score"))
        .withColumn("row", F.monotonically_increasing_id()),
        "importance-scores",
    )
    eligible = F.col("score").isNotNull() & (F.col("n_words") >= least_words)
    candidates = scored.where(eligible)
    order = ["from_top", "id", "row"]
    drawn = eligible & first_rows(candidates, candidates.count() * percent // 100, order)
    ranked = sequence_keys(scored.where(drawn), order, "rank", id_type="long")
    rest = scored.where(~F.coalesce(drawn, F.lit(False))).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank")


def resample(docs: DataFrame, target: DataFrame, **settings) -> DataFrame:
    """The drawn documents with all their columns; settings as in ``importance_ranks``."""
    id_col = settings.get("id_col", "doc_id")
    drawn = importance_ranks(docs, target, **settings).where(F.col("rank").isNotNull())
    return docs.join(drawn.select(id_col), id_col, "left_semi").select(docs.columns)


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's importance for the benchmark texts, and the five percent drawn by it."""
    return importance_ranks(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
