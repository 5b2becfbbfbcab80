"""Hashes of words and word sequences for whole batches of texts at once, in NumPy.

The texts of a batch are joined into one byte array.  A word's hash is a
polynomial over its bytes, taken from running sums, so the cost is a few array
operations per byte and no Python work per word.  Hashes have 64 bits and are
the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

CHUNK_BYTES = 1 << 18  # hashing takes some 35 bytes of memory for each
_ODD = np.uint64(0x9E3779B97F4A7C15)
_M1, _M2 = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)
_SHIFT = np.uint64(33)


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit value (a bijection)."""
    h = (h ^ (h >> _SHIFT)) * _M1
    h = (h ^ (h >> _SHIFT)) * _M2
    return h ^ (h >> _SHIFT)


IS_WORD = np.ones(256, dtype=bool)
IS_WORD[[9, 10, 11, 12, 13, 32]] = False
BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
LOWER_VALUE = BYTE_VALUE.copy()
LOWER_VALUE[ord("A") : ord("Z") + 1] = BYTE_VALUE[ord("a") : ord("z") + 1]


class Powers:
    """Powers of an odd base modulo 2**64 and their inverses, grown as needed."""

    def __init__(self):
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            n = max(n, CHUNK_BYTES + 1)
            inverse = np.uint64(pow(int(_ODD), -1, 1 << 64))
            self.up, self.down = (
                np.concatenate([[np.uint64(1)], np.cumprod(np.full(n, base, dtype=np.uint64))]) for base in (_ODD, inverse)
            )
        return self.up, self.down


POWERS = Powers()


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of ``values[start:end]`` for each span."""
    up, down = POWERS.get(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def chunks(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``CHUNK_BYTES`` together (one text at least)."""
    first = size = 0
    for i, t in enumerate(texts):
        if size and size + len(t) > CHUNK_BYTES:
            yield first, i
            first, size = i, 0
        size += len(t) + 1
    if first < len(texts):
        yield first, len(texts)


def word_hashes(texts: list[bytes], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts``, and where each text's words begin (one more entry: the end).

    Words are separated by ASCII space characters; with ``lower``, A-Z count as a-z.
    """
    data = np.frombuffer(b" ".join([b"", *texts, b""]), dtype=np.uint8)
    word = IS_WORD[data]
    edges = np.flatnonzero(word[1:] != word[:-1]) + 1
    starts, ends = edges[0::2], edges[1::2]
    hashes = span_hashes((LOWER_VALUE if lower else BYTE_VALUE)[data], starts, ends)
    text_starts = np.cumsum([1, *(len(t) + 1 for t in texts)])
    return hashes, np.searchsorted(starts, text_starts)


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each position on; empty if there are fewer."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    starts = np.arange(n)
    return span_hashes(words, starts, starts + length)
