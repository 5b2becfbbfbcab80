"""Token counts against the tokenizer library, and packed sequences read back."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from staryard.llm.byte_bpe import LONG_SPACE, ByteBpe, read_tokenizer
from staryard.llm.packing import Packer, pack_documents
from staryard.llm.token_counts import count_tokens, default_tokenizer
from tests.llm.rows import SCHEMA, by_id, odd_documents, texts_of, with_extra_columns


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def tables(spark, sf001):
    yield odd_documents(spark)
    yield spark.read.parquet(f"{sf001}/documents.parquet")


def test_counts_equal_the_library(spark, sf001, library):
    for docs in tables(spark, sf001):
        got = by_id(count_tokens(docs, default_tokenizer()))
        for i, text in texts_of(docs).items():
            n = len(library.encode(text, add_special_tokens=False).ids)
            assert (got[i]["n_bytes"], got[i]["n_tokens"], got[i]["over_limit"]) == (len(text.encode()), n, n > 1024)


def test_sequences_hold_every_token_once(spark, sf001, library):
    for docs in tables(spark, sf001):
        rows = pack_documents(docs.repartition(3), default_tokenizer()).collect()
        pieces, sequences = defaultdict(list), defaultdict(list)
        for r in rows:
            pieces[r["doc_id"]].append(r)
            sequences[r["sequence_id"]].append(r)
        for i, text in texts_of(docs).items():
            ids = np.array([*library.encode(text, add_special_tokens=False).ids, 0], dtype="<u4")
            at = 0
            for r in sorted(pieces.pop(i), key=lambda r: r["start"]):
                assert (r["start"], r["doc_tokens"]) == (at, len(ids))
                assert r["ids_crc32"] == zlib.crc32(ids[at : at + r["length"]].tobytes())
                at += r["length"]
            assert at == len(ids)
        assert not pieces
        padding = tokens = 0
        for rows_of in sequences.values():
            at = 0
            for r in sorted(rows_of, key=lambda r: r["offset"]):
                assert r["offset"] == at and r["length"] > 0
                at += r["length"]
            assert at <= 1024
            padding += 1024 - at if at & (at - 1) else 0
            tokens += at
        assert padding < 0.02 * tokens


@pytest.mark.parametrize("run", [" ", "\n", " \n", "a "])
def test_very_long_runs_of_white_space(spark, library, run):
    text = "start" + run * (2_000_000 // len(run)) + "end"
    docs = spark.createDataFrame([(1, text, None, None, None), (2, "short", None, None, None)], SCHEMA)
    ids = np.array([*library.encode(text, add_special_tokens=False).ids, 0], dtype="<u4")
    assert by_id(count_tokens(docs, default_tokenizer()))[1]["n_tokens"] == len(ids) - 1
    pieces = pack_documents(docs, default_tokenizer()).where("doc_id = 1").orderBy("start").collect()
    assert sum(r["length"] for r in pieces) == len(ids)
    assert all(r["ids_crc32"] == zlib.crc32(ids[r["start"] : r["start"] + r["length"]].tobytes()) for r in pieces)


def test_documents_go_to_the_level_with_the_least_sum_of_squares():
    packer = Packer(10)
    rng = np.random.default_rng(1)
    for _ in range(300):
        length = int(rng.integers(1, 10))
        costs = {}
        for level in [0, *np.flatnonzero(packer.levels)]:
            if level + length <= 10:
                after = packer.levels.copy()
                after[level] -= level > 0
                after[level + length] += level + length < 10
                costs[int(level)] = int((after**2).sum())
        assert costs[packer.best_level(length)] == min(costs.values())
        packer.add(0, np.zeros(length, dtype="<u4"))


def test_empty_tables_and_repeated_rows(spark):
    empty = with_extra_columns(spark.createDataFrame([], SCHEMA))
    repeated = spark.createDataFrame([(None, None, None, None, None), (3, "a b", None, None, 1), (3, "a b", None, None, 1)], SCHEMA)
    for operator in (count_tokens, pack_documents):
        assert operator(empty, default_tokenizer()).count() == 0
    assert count_tokens(repeated, default_tokenizer()).count() == 3
    assert pack_documents(repeated, default_tokenizer()).where("start = 0").count() == 3


def test_small_batches_keep_all_rows_in_order():
    import pyarrow as pa

    from staryard.llm.corpus import small_batches

    batches = [pa.RecordBatch.from_pydict({"id": list(range(a, b))}) for a, b in ((0, 7), (7, 7), (7, 10))]
    parts = [b.column(0).to_pylist() for b in small_batches(iter(batches), 3)]
    assert parts == [[0, 1, 2], [3, 4, 5], [6], [7, 8, 9]]


def test_the_library_is_loaded_only_for_texts_that_need_it(library):
    bpe = ByteBpe(read_tokenizer(default_tokenizer()))
    for text in ("Plain words, 12 of them.", "a" + " " * (LONG_SPACE - 1) + "b"):
        assert bpe.ids(text) == library.encode(text, add_special_tokens=False).ids
    assert "library" not in vars(bpe)
    for text in (f"a{bpe.added[0]}b", "a" + " " * LONG_SPACE + "b"):
        assert bpe.ids(text) == library.encode(text, add_special_tokens=False).ids
        assert "library" in vars(bpe)
        del bpe.library
