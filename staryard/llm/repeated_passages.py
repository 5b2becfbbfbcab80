"""Removing passages that an earlier document already has, by suffix trees of the corpus cut at a fixed depth.

A passage repeats when a window of 13 consecutive words also occurs in a
document with a smaller id.  In a suffix tree over words, such windows are the
inner nodes 13 words deep; nothing below that depth matters.  The tree is never
built as a whole:

1. **Suffixes that can't repeat are left out.**  Every window has a rarest
   four-word sequence, its *anchor*; equal windows have equal anchors, and
   neighbouring windows mostly share one.  An anchor that occurs once ends the
   matter for all its windows.  Where the whole stretch of text around an anchor
   is also found in a smaller document, its windows are settled at once.
2. **The other suffixes are divided by prefix.**  Prefixes are counted, and those
   that begin more suffixes than a task should hold are made longer until each
   group is small enough, or all its suffixes are equal.
3. **Each group is one subtree.**  Sorting its suffixes lists the subtree's leaves
   in order, and the words that neighbours share give its inner nodes.  Below a
   node 13 words deep, all documents but the smallest lose the window.

Within each batch of input, only the smallest document with a given stretch or
window is sent on; the others are settled there.  A passage found everywhere
therefore sends one row per batch, not one per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staryard.llm.corpus import documents, stored, text_or_empty
from staryard.llm.shingle_join import cells, few_or_all, shingle_load, text_bytes
from staryard.llm.word_hashes import chunks, mix, sequence_hashes, word_hashes

WINDOW = 13
ANCHOR = 4
PREFIXES = (4, 7, 10, WINDOW)  # words of a prefix, from the shortest on
GROUP_SUFFIXES = 1 << 17  # suffixes that may share a prefix, about 10 MB
HELD_STRETCHES = 1 << 20  # stretches of one anchor that a task holds, about 40 MB

COVERED, OPEN = 0, 1
SUFFIX_FIELDS = ("anchor", "stretch", "id", "at", "count", "state")
SUFFIXES = "anchor long, stretch long, id long, at long, count long, state long"


def _batch(columns: list[np.ndarray], names: tuple[str, ...]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(c.view(np.int64) if c.dtype == np.uint64 else c.astype(np.int64)) for c in columns], names=list(names)
    )


def _joined(parts: list[list[np.ndarray]], width: int) -> list[np.ndarray]:
    return [np.concatenate(c) for c in zip(*parts, strict=True)] if parts else [np.zeros(0, np.int64)] * width


def first_holder(*keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each row, the smallest id among the rows with equal keys."""
    if not len(ids):
        return ids
    order = np.lexsort(keys)
    new = np.zeros(len(ids), dtype=bool)
    new[0] = True
    for key in keys:
        new[1:] |= key[order][1:] != key[order][:-1]
    starts = np.flatnonzero(new)
    least = np.empty_like(ids)
    least[order] = np.repeat(np.minimum.reduceat(ids[order], starts), np.diff(np.append(starts, len(ids))))
    return least


def anchored_windows(texts: list[bytes], load: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Per window: its text's number, its position there, its hash, its anchor's hash and the anchor's position."""
    for first, end in chunks(texts):
        words, starts = word_hashes(texts[first:end])
        windows, grams = sequence_hashes(words, WINDOW), sequence_hashes(words, ANCHOR)
        if not len(windows):
            continue
        rank = (np.minimum(load[cells(grams)], (1 << 24) - 1).astype(np.uint64) << np.uint64(40)) | (mix(grams) >> np.uint64(24))
        least, step = rank[: len(windows)].copy(), np.zeros(len(windows), dtype=np.int64)
        for k in range(1, WINDOW - ANCHOR + 1):
            other = rank[k : k + len(windows)]
            better = other < least
            least[better] = other[better]
            step[better] = k
        at = np.arange(len(windows))
        text = np.searchsorted(starts, at, side="right") - 1
        inside = at + WINDOW <= starts[text + 1]
        at, text = at[inside], text[inside]
        anchor = at + step[inside]
        yield text + first, at - starts[text], windows[at], grams[anchor], anchor - starts[text]


def _spans(ids: np.ndarray, at: np.ndarray, count: np.ndarray) -> list[np.ndarray]:
    """Runs of covered windows, with those that adjoin in the same document joined."""
    order = np.lexsort((at, ids))
    ids, at, count = ids[order], at[order], count[order]
    new = np.ones(len(ids), dtype=bool)
    new[1:] = (ids[1:] != ids[:-1]) | (at[1:] != at[:-1] + count[:-1])
    starts = np.flatnonzero(new)
    return [ids[starts], at[starts], np.add.reduceat(count, starts) if len(starts) else count]


def _suffixes(load):
    """Map step: the stretches of text around each anchor, settled within the batch where possible."""

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch.column(0).to_numpy(zero_copy_only=False)
            parts = []
            for text, at, window, gram, anchor in anchored_windows(text_bytes(batch), load.value):
                if not len(at):
                    continue
                new = np.ones(len(at), dtype=bool)
                new[1:] = (text[1:] != text[:-1]) | (anchor[1:] != anchor[:-1])
                low = np.flatnonzero(new)
                count = np.diff(np.append(low, len(at)))
                # A stretch is shorter than two windows, so its first and last window and its length tell it.
                stretch = mix(window[low] + mix(window[low + count - 1] + count.astype(np.uint64)))
                parts.append([gram[low], stretch, doc_ids[text[low]], at[low], count])
            gram, stretch, ids, at, count = _joined(parts, 5)
            done = first_holder(gram, stretch, ids=ids) < ids
            spans = _spans(ids[done], at[done], count[done])
            spread = mix(spans[0].astype(np.uint64))  # settled rows only pass through, to any group
            yield _batch([spread, spread, *spans, np.full(len(spread), COVERED)], SUFFIX_FIELDS)
            kept = ~done
            yield _batch([gram[kept], stretch[kept], ids[kept], at[kept], count[kept], np.full(kept.sum(), OPEN)], SUFFIX_FIELDS)

    return suffixes


def _settle_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group step over rows sorted by anchor, stretch and id.

    Stretches that a smaller document holds are covered; the rest stay open if
    their anchor recurs.  Of an anchor with very many stretches, all stay open.
    """
    names = ("id", "at", "count", "state")

    def settle(rows: list[np.ndarray], recurs: bool) -> pa.RecordBatch:
        gram, stretch, ids, at, count = rows
        first = first_holder(gram, stretch, ids=ids)
        done = first < ids
        spans = _spans(ids[done], at[done], count[done])
        others = recurs | (first_holder(gram, ids=ids) < first) | (-first_holder(gram, ids=-first) > first)
        left = ~done & others
        open_rows = [ids[left], at[left], count[left]]
        state = np.repeat([COVERED, OPEN], [len(spans[0]), left.sum()])
        return _batch([*(np.concatenate(c) for c in zip(spans, open_rows, strict=True)), state], names)

    held = [np.zeros(0, np.int64)] * 5
    for batch in batches:
        columns = [c.to_numpy() for c in batch.columns]
        covered = columns[5] == COVERED
        yield _batch([c[covered] for c in columns[2:]], names)
        held = [np.concatenate([h, c[~covered]]) for h, c in zip(held, columns[:5], strict=True)]
        whole = np.searchsorted(held[0], held[0][-1]) if len(held[0]) else 0
        yield settle([h[:whole] for h in held], False)
        held = [h[whole:] for h in held]  # the last anchor may go on
        if len(held[0]) > HELD_STRETCHES:
            yield settle(held, True)
            last = np.searchsorted(held[1], held[1][-1])
            held = [h[last : last + 1] for h in held]  # stands for the last stretch, which may go on too
    yield settle(held, False)


def _covered_places(spans: list | None, size: int, reach: int) -> np.ndarray:
    """Which of ``size`` places lie in spans that each go on for ``reach`` more places."""
    edge = np.zeros(size + 1, dtype=np.int32)
    for s in spans or ():
        if s["at"] + s["count"] + reach > size:
            raise ValueError("rows that share an id hold different texts")
        edge[s["at"]] += 1
        edge[s["at"] + s["count"] + reach] -= 1
    return np.cumsum(edge[:-1]) > 0


def _open_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map step over (id, text, open stretches): the suffixes that begin there, settled within the batch where possible.

    ``words`` holds 4 bytes for each of a suffix's first 13 words and 8 bytes
    for all of them together; it is NULL where the window is already covered.
    """
    for batch in batches:
        doc_ids = batch.column(0).fill_null(0).to_numpy(zero_copy_only=False)  # such rows have no open stretches
        wanted = batch.column(2).to_pylist()
        texts = text_bytes(batch)
        parts = []
        for first, end in chunks(texts):
            words, starts = word_hashes(texts[first:end])
            no_window = np.zeros(WINDOW - 1, dtype=bool)  # a text's last words begin none
            marked = [
                np.append(_covered_places(wanted[first + i], max(n - WINDOW + 1, 0), 0), no_window[:n])
                for i, n in enumerate(np.diff(starts).tolist())
            ]
            at = np.flatnonzero(np.concatenate(marked))
            text = np.searchsorted(starts, at, side="right") - 1
            leading = (words[at[:, None] + np.arange(WINDOW)] >> np.uint64(32)).astype(np.uint32)
            parts.append([sequence_hashes(words, WINDOW)[at], leading, doc_ids[first + text], at - starts[text]])
        if not parts:
            continue
        window, leading, ids, at = (np.concatenate(c) for c in zip(*parts, strict=True))
        done = first_holder(window, ids=ids) < ids
        keys = np.concatenate([leading, window.view(np.uint32).reshape(-1, 2)], axis=1)
        size = keys.shape[1] * 4
        words = pa.FixedSizeBinaryArray.from_buffers(pa.binary(size), len(keys), [None, pa.py_buffer(np.ascontiguousarray(keys))])
        spans = _spans(ids[done], at[done], np.ones(done.sum(), np.int64))
        names = ["id", "at", "count", "words"]
        yield pa.RecordBatch.from_arrays([*map(pa.array, spans), pa.nulls(len(spans[0]), pa.binary())], names=names)
        left = pa.array(~done)
        open_rows = [pa.array(ids[~done]), pa.array(at[~done]), pa.array(np.ones((~done).sum(), np.int64))]
        yield pa.RecordBatch.from_arrays([*open_rows, words.filter(left).cast(pa.binary())], names=names)


def with_prefixes(suffixes: DataFrame) -> DataFrame:
    """``suffixes`` (stored) with ``prefix``, a hash of as many of their first words as it takes to keep groups small."""
    prefix = [F.xxhash64(F.substring("words", 1, 4 * n)) for n in PREFIXES]
    rows = suffixes.withColumn("prefix", prefix[0])
    for longer in prefix[1:]:
        large = rows.groupBy("prefix").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > GROUP_SUFFIXES).select("prefix")
        large = few_or_all(large.withColumn("large", F.lit(True)), "large-prefixes")
        if large.isEmpty():
            break
        rows = rows.join(large, "prefix", "left").withColumn("prefix", F.when(F.col("large"), longer).otherwise(F.col("prefix"))).drop("large")
    return rows


def _walk_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group step over suffixes sorted by prefix, words and id: windows below a node that a smaller document also reaches."""
    last_words, last_first = None, 0
    for batch in batches:
        if not len(batch):
            continue
        ids, at = (batch.column(i).to_numpy() for i in range(2))
        words = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint32).reshape(len(ids), -1)
        new_node = np.ones(len(ids), dtype=bool)  # fewer than 13 words shared with the leaf before
        new_node[1:] = (words[1:] != words[:-1]).any(axis=1)
        starts = np.flatnonzero(new_node)
        first = ids[starts]
        if last_words is not None and (words[0] == last_words).all():
            first[0] = last_first  # the node goes on from the last batch
        last_words, last_first = words[-1].copy(), first[-1]
        done = np.repeat(first, np.diff(np.append(starts, len(ids)))) < ids
        yield _batch(_spans(ids[done], at[done], np.ones(done.sum(), np.int64)), ("id", "at", "count"))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per (id, text, covered spans): number of words, number removed, and the words left."""
    for batch in batches:
        total, removed, left = [], [], []
        for text, spans in zip(text_bytes(batch), batch.column(2).to_pylist(), strict=True):
            words = text.split()
            gone = _covered_places(spans, len(words), WINDOW - 1)
            total.append(len(words))
            removed.append(int(gone.sum()))
            left.append(b" ".join(w for w, g in zip(words, gone.tolist(), strict=True) if not g) if removed[-1] else b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(left, pa.binary()).cast(pa.string())],
            names=["id", "n_words", "n_removed", "text"],
        )


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, ``n_words``, ``n_removed`` and ``text``, the words left joined by single spaces.

    Words are separated by ASCII space characters and compared unchanged.  A
    word goes if any window of 13 words over it also occurs in a document with
    a smaller id; windows are judged on the input, so what one document loses
    still counts for others.  A NULL text has no words.  Rows that share an id
    are one document and must hold the same text; the job fails where they don't fit.  A row with a NULL id loses
    nothing.  Ids are integers; other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text_or_empty(text_col).alias("text"))
    known = rows.where(F.col("id").isNotNull())
    load = spark.sparkContext.broadcast(shingle_load(known, ANCHOR, lower=False))  # 8 MB, whatever the corpus
    spans = F.collect_list(F.struct("at", "count")).alias("spans")

    stretches = known.mapInArrow(_suffixes(load), SUFFIXES).repartition("anchor").sortWithinPartitions("anchor", "stretch", "id")
    settled = stored(stretches.mapInArrow(_settle_stretches, "id long, at long, count long, state long"), "passage-stretches")
    unsure = settled.where(F.col("state") == OPEN).groupBy("id").agg(spans)
    # An outer join, like the last one, so that both use the same shuffle of the texts.
    suffixes = stored(
        rows.join(unsure, "id", "left").select("id", "text", "spans").mapInArrow(_open_suffixes, "id long, at long, count long, words binary"),
        "open-suffixes",
    )
    subtrees = (
        with_prefixes(suffixes.where(F.col("words").isNotNull()).drop("count"))
        .repartition("prefix")
        .sortWithinPartitions("prefix", "words", "id")
        .select("id", "at", "words")
    )
    covered = (
        settled.where(F.col("state") == COVERED)
        .select("id", "at", "count")
        .unionByName(suffixes.where(F.col("words").isNull()).drop("words"))
        .unionByName(subtrees.mapInArrow(_walk_subtrees, "id long, at long, count long"))
    )
    return (
        rows.join(covered.groupBy("id").agg(spans), "id", "left")
        .select("id", "text", "spans")
        .mapInArrow(_remove, "id long, n_words long, n_removed long, text string")
        .withColumnRenamed("id", id_col)
    )


def document_passage_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words removed from each document because an earlier one has the same passage, with a digest of what stays."""
    left = remove_repeated_passages(documents(spark, tables_dir))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
