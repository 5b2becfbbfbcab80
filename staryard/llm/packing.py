"""Packing documents into fixed-length token sequences, by the sum-of-squares rule.

Each task packs its own documents as they stream by.  A document's full
windows are cut off first.  The rest goes into the partly filled window, or a
new one, that leaves the smallest sum over all fill levels of the squared number
of windows at that level; this keeps many different gaps open and so fills most
windows to the brim.  Only the level counts are searched, not the windows.

When a task's input ends, the windows still open are emptied and their pieces
laid end to end, cut wherever a window is full.  What is left after that is cut
into sequences whose lengths are powers of two, which need no padding.  Until then
a task holds the tokens of its open windows, at most those of its own input.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staryard.llm.byte_bpe import encoder, shared_tokenizer
from staryard.llm.corpus import documents, small_batches, text_or_empty
from staryard.llm.token_counts import CONTEXT_TOKENS, default_tokenizer

END_OF_DOCUMENT = 0

FIELDS = ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
SCHEMA = ", ".join(f"{f} long" for f in FIELDS)


class Packer:
    """Places token arrays into windows of ``size`` tokens; ``rows`` collects finished pieces."""

    def __init__(self, size: int, first_sequence: int = 0):
        self.size, self.sequence = size, first_sequence
        self.levels = np.zeros(size + 1, dtype=np.int64)
        self.open: dict[int, list[list[tuple]]] = {}
        self.rows: list[tuple] = []

    def add(self, doc, ids: np.ndarray) -> None:
        total, start = len(ids), 0
        while total - start >= self.size:
            self.close([(doc, start, ids[start : start + self.size], total)])
            start += self.size
        if start < total:
            self.place((doc, start, ids[start:].copy(), total))

    def best_level(self, length: int) -> int:
        """The fill level (0: a new window) from which adding ``length`` gives the least sum of squares."""
        n = self.levels
        room = self.size - length
        levels = np.flatnonzero(n[1 : room + 1]) + 1
        after = n[levels + length]
        # A window leaves its level and joins another one; a full window leaves for good.
        change = 1 - 2 * n[levels] + np.where(levels + length < self.size, 2 * after + 1, 0)
        best, least = 0, 2 * n[length] + 1
        if len(levels):
            i = len(change) - 1 - int(np.argmin(change[::-1]))  # of equals, the fullest
            if change[i] <= least:
                best = int(levels[i])
        return best

    def place(self, piece: tuple) -> None:
        length = len(piece[2])
        level = self.best_level(length)
        window = self.open[level].pop() if level else []
        self.levels[level] -= level > 0
        window.append(piece)
        if level + length == self.size:
            self.close(window)
        else:
            self.open.setdefault(level + length, []).append(window)
            self.levels[level + length] += 1

    def close(self, window: list[tuple]) -> None:
        offset = 0
        for doc, start, ids, total in window:
            self.rows.append((doc, start, len(ids), zlib.crc32(ids.tobytes()), total, self.sequence, offset))
            offset += len(ids)
        self.sequence += 1

    def finish(self) -> None:
        """Empties the open windows and fills new ones by cutting; what is left fills sequences of a power of two."""
        pieces = [p for level in sorted(self.open, reverse=True) for window in self.open.pop(level) for p in window]
        self.levels[:] = 0
        left = sum(len(p[2]) for p in pieces)
        window, room = [], self._next_size(left)
        for doc, start, ids, total in pieces:
            while len(ids):
                part = ids[:room]
                window.append((doc, start, part, total))
                start, ids, room, left = start + len(part), ids[len(part) :], room - len(part), left - len(part)
                if not room:
                    self.close(window)
                    window, room = [], self._next_size(left)

    def _next_size(self, left: int) -> int:
        return self.size if left >= self.size else 1 << max(left.bit_length() - 1, 0)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, size: int = CONTEXT_TOKENS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pieces of documents and the sequence and offset each one lies at.

    Per piece: id, ``start`` (tokens of its document before it), ``length``,
    ``ids_crc32`` (of its ids as little-endian 32-bit integers), ``doc_tokens``,
    ``sequence_id`` and ``offset``.  Every document ends with token 0, so a NULL
    or empty text is that token alone.  Repeated rows are packed each time, and
    a NULL id is kept.  Other columns are ignored.

    There is no shuffle.  Sequence ids hold the task's partition number, so a
    task that is run again packs the same way as long as its input is read from
    stored files.
    """
    shared = shared_tokenizer(docs.sparkSession, tokenizer_path)
    rows = docs.select(F.col(id_col).alias("_id"), text_or_empty(text_col).alias("_text"))
    id_type = rows.schema["_id"].dataType

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(shared.value)
        packer = Packer(size, TaskContext.get().partitionId() << 40)
        arrow_id = None

        def finished() -> pa.RecordBatch:
            columns = list(zip(*packer.rows, strict=True)) or [()] * 7
            packer.rows = []
            arrays = [pa.array(columns[0], arrow_id), *(pa.array(c, pa.int64()) for c in columns[1:])]
            return pa.RecordBatch.from_arrays(arrays, names=["_id", *FIELDS])

        for batch in small_batches(batches):
            arrow_id = batch.schema.field(0).type
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = bpe.ids(text.as_py())
                ids.append(END_OF_DOCUMENT)
                packer.add(doc, np.array(ids, dtype="<u4"))
            yield finished()
        if arrow_id is not None:
            packer.finish()
            yield finished()

    schema = f"_id {id_type.simpleString()}, {SCHEMA}"
    return rows.mapInArrow(pack, schema).withColumnRenamed("_id", id_col)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences of 1024 tokens."""
    return pack_documents(documents(spark, tables_dir), default_tokenizer())
