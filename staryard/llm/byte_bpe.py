"""Byte-level BPE token ids, equal to those of the ``tokenizers`` library but several times faster.

A tokenizer file is read on Spark's driver and broadcast: its size is that of
one vocabulary, whatever the data.  Texts are split by the pattern that
byte-level tokenizers share, and every piece is merged by token rank.  A text
that holds an added token such as ``<|endoftext|>`` goes through the
``tokenizers`` library itself, which decides what such strings mean.  So does a
text with a very long run of white space, which the splitting pattern can't take.
"""

from __future__ import annotations

import json
import re
from functools import cached_property, lru_cache

import regex
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# How byte-level BPE splits a text before merging.
PIECE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
PIECES = regex.compile(PIECE_PATTERN)

LONG_SPACE = 1 << 16  # the pattern fails on runs of a few hundred thousand characters
LONG_SPACES = re.compile(r"\s{%d}" % LONG_SPACE)  # regex would write the count out, in 16 MB

MEMO_ENTRIES = 400_000
MEMO_PIECE_CHARS = 64


def byte_of_char() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary, mapped back to the byte."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def token_bytes(model: dict) -> dict[bytes, int]:
    """The vocabulary's tokens as bytes, checked to be ranked in the order of the merges that form them."""
    to_byte = byte_of_char()
    ids = {t: i for t, i in model["vocab"].items() if all(c in to_byte for c in t)}
    merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
    order = [ids[t] for t in merged]
    if order != sorted(order):
        raise ValueError("token ids don't follow the order of the merges")
    return {bytes(to_byte[c] for c in t): i for t, i in ids.items()}


class ByteBpe:
    """Encodes whole texts; built once per process from a tokenizer file's content."""

    def __init__(self, content: str):
        self.content = content
        spec = json.loads(content)
        pre = spec.get("pre_tokenizer") or {}
        if spec["model"]["type"] != "BPE" or pre.get("type") != "ByteLevel" or pre.get("add_prefix_space") or spec.get("normalizer"):
            raise ValueError("not a plain byte-level BPE tokenizer")
        self.added = [t["content"] for t in spec["added_tokens"]]
        added = set(self.added)
        self.ranks = {b: i for b, i in token_bytes(spec["model"]).items() if b.decode("utf-8", "replace") not in added}
        self.merger = tiktoken.Encoding(
            "byte-bpe", pat_str=PIECE_PATTERN, mergeable_ranks=self.ranks, special_tokens={}
        )
        self.whole: frozenset[str] = frozenset()
        self.memo: dict[str, int] = {}

    @cached_property
    def library(self) -> Tokenizer:
        """The library's own tokenizer, loaded when a text first needs it: it takes more memory than all the rest."""
        return Tokenizer.from_str(self.content)

    def needs_library(self, text: str) -> bool:
        return any(t in text for t in self.added) or (len(text) >= LONG_SPACE and LONG_SPACES.search(text) is not None)

    def ids(self, text: str) -> list[int]:
        if self.needs_library(text):
            return self.library.encode(text, add_special_tokens=False).ids
        return self.merger.encode_ordinary(text)

    def prove_whole(self) -> list[str]:
        """Vocabulary strings that form one piece and encode alone as exactly their own token."""
        found = []
        for raw, token in self.ranks.items():
            try:
                text = raw.decode("utf-8")
            except UnicodeDecodeError:
                continue
            if PIECES.fullmatch(text) and PIECES.match(text).end() == len(text):
                found.append((text, token))
        encoded = self.library.encode_batch_fast([t for t, _ in found], add_special_tokens=False)
        return [t for (t, token), e in zip(found, encoded, strict=True) if e.ids == [token]]

    def use_whole(self, whole: list[str]) -> None:
        self.whole = frozenset(whole)
        self.memo = dict.fromkeys(whole, 1)

    def count(self, text: str) -> int:
        """Number of tokens: one for each piece proven whole, merging only the others (remembered while short)."""
        if self.needs_library(text):
            return len(self.library.encode(text, add_special_tokens=False).ids)
        pieces = PIECES.findall(text)
        memo = self.memo
        try:
            return sum(map(memo.__getitem__, pieces))
        except KeyError:
            pass
        total = 0
        for piece in pieces:
            n = memo.get(piece)
            if n is None:
                n = len(self.merger.encode_ordinary(piece))
                if len(piece) <= MEMO_PIECE_CHARS:
                    if len(memo) >= MEMO_ENTRIES:
                        self.use_whole(list(self.whole))
                        memo = self.memo
                    memo[piece] = n
            total += n
        return total


@lru_cache(maxsize=2)
def encoder(content: str) -> ByteBpe:
    return ByteBpe(content)


def read_tokenizer(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def shared_tokenizer(spark: SparkSession, path: str):
    """Broadcast of a tokenizer file's content."""
    return spark.sparkContext.broadcast(read_tokenizer(path))
