"""Exact copies, repeated lines and repeated passages against brute force."""

import hashlib
import string
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from staryard.llm import repeated_passages
from staryard.llm.exact_duplicates import exact_duplicates, without_duplicates
from staryard.llm.repeated_lines import drop_repeated_lines
from staryard.llm.repeated_passages import WINDOW, remove_repeated_passages, with_prefixes
from tests.llm.rows import SCHEMA, WORD, by_id, odd_documents, texts_of, with_extra_columns

SPACES = " \t\n\x0b\x0c\r"


@pytest.fixture(scope="module")
def docs(spark):
    return odd_documents(spark).cache()


@pytest.mark.parametrize("longest_run", [2, 10_000])
def test_equal_texts_keep_the_largest_id(docs, longest_run):
    groups = defaultdict(list)
    for i, t in texts_of(docs).items():
        groups[t].append(i)
    got = by_id(exact_duplicates(docs, longest_run=longest_run))
    assert len(got) == sum(map(len, groups.values()))
    for text, ids in groups.items():
        for i in ids:
            row = got[i]
            assert (row["keep_id"], row["group_size"], row["kept"]) == (max(ids), len(ids), i == max(ids))
            assert row["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_without_duplicates_keeps_columns_and_nulls(docs):
    left = without_duplicates(docs)
    assert left.columns == docs.columns
    texts = [r["text"] for r in left.collect()]
    assert len(texts) == len({t or "" for t in texts}) == len(set(texts_of(docs).values()))


def test_lines_stay_in_the_first_document_only(docs):
    texts = texts_of(docs)
    lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    key = lambda line: line.strip(SPACES).translate(lower)
    holders = defaultdict(set)
    for i, t in texts.items():
        for line in t.split("\n"):
            holders[key(line)].add(i)
    got = by_id(drop_repeated_lines(docs))
    assert sum(r["n_dropped"] for r in got.values()) > 0
    for i, t in texts.items():
        lines = t.split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or i == min(holders[key(x)])]
        assert (got[i]["n_lines"], got[i]["n_dropped"], got[i]["text"]) == (len(lines), len(lines) - len(kept), "\n".join(kept))


def test_lines_can_need_more_documents(spark):
    rows = [(i, "shared by all of them\n" + ("shared by just two" if i < 2 else "nothing"), "en", "a", 0) for i in range(3)]
    got = by_id(drop_repeated_lines(spark.createDataFrame(rows, SCHEMA), min_documents=3))
    assert [got[i]["text"] for i in range(3)] == [rows[0][1], "shared by just two", "nothing"]


def expected_passages(texts):
    first = {}
    for i in sorted(texts):
        words = WORD.findall(texts[i])
        for at in range(len(words) - WINDOW + 1):
            first.setdefault(tuple(words[at : at + WINDOW]), i)
    for i, text in texts.items():
        words = WORD.findall(text)
        gone = set()
        for at in range(len(words) - WINDOW + 1):
            if first[tuple(words[at : at + WINDOW])] < i:
                gone.update(range(at, at + WINDOW))
        yield i, len(words), len(gone), " ".join(w for n, w in enumerate(words) if n not in gone)


@pytest.mark.parametrize("group", [repeated_passages.GROUP_SUFFIXES, 3])
def test_passages_of_earlier_documents_go(docs, monkeypatch, group):
    monkeypatch.setattr(repeated_passages, "GROUP_SUFFIXES", group)
    got = by_id(remove_repeated_passages(docs))
    expected = list(expected_passages(texts_of(docs)))
    assert sum(e[2] for e in expected) > 0
    assert expected == [(i, got[i]["n_words"], got[i]["n_removed"], got[i]["text"]) for i, *_ in expected]


def test_prefixes_of_large_groups_become_longer(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "GROUP_SUFFIXES", 4)
    words = lambda *tail: np.array([1] * (13 - len(tail)) + list(tail) + [0, 0], np.uint32).tobytes()
    suffixes = [words(i) for i in range(3)] + [words(7, i, i) for i in range(3)] + [words()] * 6 + [bytes([i]) * 60 for i in range(3)]
    rows = with_prefixes(spark.createDataFrame(list(enumerate(map(bytearray, suffixes))), "id long, words binary")).collect()
    groups = defaultdict(set)
    for r in rows:
        groups[r["prefix"]].add(bytes(r["words"]))
    sizes = {p: sum(r["prefix"] == p for r in rows) for p in groups}
    assert len(rows) == len(suffixes) and all(n <= 4 or len(groups[p]) == 1 for p, n in sizes.items())
    assert len({p for p, own in groups.items() if words() in own}) == 1  # equal suffixes stay together


def test_anchors_with_very_many_stretches(spark, monkeypatch):
    """Stretches are settled in the test's own process, a few rows at a time."""
    monkeypatch.setattr(repeated_passages, "HELD_STRETCHES", 3)
    rng = np.random.default_rng(3)
    rows = sorted({(int(a), int(b), int(i)) for a, b, i in rng.integers(0, [3, 6, 40], (150, 3))})
    table = [(*r, at, 1, repeated_passages.OPEN) for at, r in enumerate(rows)]
    batches = [repeated_passages._batch([*np.array(table[i : i + 4]).T], repeated_passages.SUFFIX_FIELDS) for i in range(0, len(table), 4)]
    found = [r for b in repeated_passages._settle_stretches(iter(batches)) for r in b.to_pylist()]
    covered = {at for r in found if r["state"] == repeated_passages.COVERED for at in range(r["at"], r["at"] + r["count"])}
    least = {}
    for a, b, i in rows:
        least.setdefault((a, b), i)
    assert covered == {at for at, (a, b, i) in enumerate(rows) if least[a, b] < i}
    assert {r["at"] for r in found if r["state"] == repeated_passages.OPEN} == {at for at, (a, b, i) in enumerate(rows) if least[a, b] == i}


def test_rows_that_share_an_id_must_share_the_text(spark):
    long = " ".join(f"w{i}" for i in range(50))
    docs = spark.createDataFrame([(1, long, None, None, None), (2, long, None, None, None), (2, "short", None, None, None)], SCHEMA)
    with pytest.raises(Exception, match="different texts"):
        remove_repeated_passages(docs).collect()


def test_periodic_and_nested_passages(spark):
    texts = ["a b " * 40, "b a " * 9, "x " + "a b " * 8 + "y", "a " * 30, "a " * 13, "q " + "a " * 12 + "r", "a b " * 40]
    docs = spark.createDataFrame([(i, t, "en", "a", 0) for i, t in enumerate(texts)], SCHEMA).repartition(5)
    got = by_id(remove_repeated_passages(docs))
    for i, n, removed, left in expected_passages(dict(enumerate(texts))):
        assert (got[i]["n_words"], got[i]["n_removed"], got[i]["text"]) == (n, removed, left)


def test_real_documents_lose_their_repeated_passages(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    got = by_id(remove_repeated_passages(docs))
    for i, n, removed, left in expected_passages(texts_of(docs)):
        assert (got[i]["n_words"], got[i]["n_removed"], got[i]["text"]) == (n, removed, left)


@pytest.mark.parametrize("operator", [exact_duplicates, without_duplicates, drop_repeated_lines, remove_repeated_passages])
def test_empty_tables_and_missing_ids(spark, operator):
    empty = with_extra_columns(spark.createDataFrame([], SCHEMA))
    assert operator(empty).count() == 0
    text = "a line that is long enough to count " * 4
    rows = [(None, text, None, None, None), (None, text, None, None, None), (7, text, None, None, None), (7, text, None, None, None)]
    repeated = with_extra_columns(spark.createDataFrame(rows, SCHEMA))
    result = operator(repeated)
    assert result.where(F.col("doc_id") == 7).count() == 2
    if operator is not without_duplicates:
        assert result.count() == 4
