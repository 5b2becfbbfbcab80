"""The near-duplicate join and connected components against brute force."""

import random
import string
import tracemalloc

import pytest

from staryard.llm import shingle_join
from staryard.llm.shingle_join import near_duplicates, without_near_duplicates
from staryard.operators.components import connected_components
from tests.llm.rows import SCHEMA, WORD, by_id, odd_documents, texts_of, with_extra_columns

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force(texts, width, percent):
    sets = {}
    for i, t in texts.items():
        words = WORD.findall(t.translate(LOWER))
        sets[i] = {tuple(words[a : a + width]) for a in range(max(1, len(words) - width + 1))} if words else set()
    component = {i: i for i in sets}

    def root(i):
        while component[i] != i:
            i = component[i]
        return i

    ids = sorted(sets)
    for x, a in enumerate(ids):
        for b in ids[x + 1 :]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((root(a), root(b)))
                component[high] = low
    return {i: (len(sets[i]), root(i)) for i in sets}


def result(df):
    return {i: (r["n_shingles"], r["component_id"]) for i, r in by_id(df).items()}


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80), (1, 60)])
@pytest.mark.parametrize("broadcast_ids", [0, 2_000_000])
def test_matches_brute_force(spark, monkeypatch, width, percent, broadcast_ids):
    monkeypatch.setattr(shingle_join, "BROADCAST_IDS", broadcast_ids)
    docs = odd_documents(spark)
    expected = brute_force(texts_of(docs), width, percent)
    assert len({c for _, c in expected.values()}) < len(expected)
    assert result(near_duplicates(docs, width, percent)) == expected


def test_sets_of_every_size_around_the_boundary(spark):
    rng = random.Random(5)
    texts = []
    for size in range(1, 45):
        words = [f"v{size}_{k}" for k in range(size)]
        texts.append(" ".join(words))
        for change in range(1, 5):
            other = words[change - 1 :] + [f"new{size}_{change}_{k}" for k in range(rng.randrange(2))]
            texts.append(" ".join(other))
    docs = spark.createDataFrame([(i, t, "en", "a", 0) for i, t in enumerate(texts)], SCHEMA)
    for percent in (80, 90):
        assert result(near_duplicates(docs, 1, percent)) == brute_force(dict(enumerate(texts)), 1, percent)


def test_long_lists_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK", 4)
    monkeypatch.setattr(shingle_join, "GROUP_SHINGLES", 300)
    docs = odd_documents(spark, copies=25, seed=9)
    assert result(near_duplicates(docs, 3, 80)) == brute_force(texts_of(docs), 3, 80)


@pytest.mark.parametrize("percent", [80, 90])
def test_pairs_passed_on_grow_with_a_group_of_similar_texts(spark, monkeypatch, percent):
    """Made-up texts of which each shares most words with all others, close to the threshold."""
    passed = []
    original = shingle_join._unsettled_pairs
    monkeypatch.setattr(shingle_join, "_unsettled_pairs", lambda *a: passed.append(original(*a)) or passed[-1])
    counts = []
    for copies in (100, 200, 400):
        rng = random.Random(copies)
        base = [f"b{k}" for k in range(100)]
        changes = {80: (9, 13), 90: (4, 7)}[percent]
        texts = []
        for i in range(copies):
            words = list(base)
            for k in rng.sample(range(100), rng.randint(*changes)):
                words[k] = f"c{i}_{k}"
            texts.append(" ".join(words))
        docs = spark.createDataFrame([(i, t, "en", "a", 0) for i, t in enumerate(texts)], SCHEMA)
        assert result(near_duplicates(docs, 1, percent)) == brute_force(dict(enumerate(texts)), 1, percent)
        counts.append(passed[-1].count())
    assert counts[-1] and all(found <= 2 * copies for found, copies in zip(counts, (100, 200, 400), strict=True))


def test_real_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    assert result(near_duplicates(docs, 3, 90)) == brute_force(texts_of(docs), 3, 90)


def test_one_document_of_each_group_stays(spark):
    docs = odd_documents(spark)
    left = without_near_duplicates(docs)
    assert left.columns == docs.columns
    groups = brute_force(texts_of(docs), 5, 80)
    assert {r["doc_id"] for r in left.collect()} == {i for i, (_, c) in groups.items() if i == c}


def test_empty_table_and_missing_ids(spark):
    assert near_duplicates(with_extra_columns(spark.createDataFrame([], SCHEMA))).count() == 0
    rows = [(None, "a b c d e f", None, None, None)] + [(i, "a b c d e f", None, None, None) for i in (4, 4, 9)]
    got = near_duplicates(with_extra_columns(spark.createDataFrame(rows, SCHEMA))).collect()
    assert sorted((r["doc_id"] or -1, r["component_id"]) for r in got if r["doc_id"]) == [(4, 4), (4, 4), (9, 4)]
    assert [r["component_id"] for r in got if r["doc_id"] is None] == [None]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 101), (101, 100), (5, 5)], "a long, b long")
    got = {r["id"]: r["component"] for r in connected_components(links).collect()}
    assert got == {i: 1 for i in range(2, 61)} | {101: 100}


def test_shingle_sets_are_made_for_few_texts_at_once():
    import pyarrow as pa

    from staryard.llm.corpus import BATCH_ROWS
    from staryard.llm.shingle_join import _full_sets

    texts = [f"made up text number {i}" for i in range(3 * BATCH_ROWS + 1)]
    batch = pa.RecordBatch.from_pydict({"id": list(range(len(texts))), "text": texts})
    out = list(_full_sets(3)(iter([batch])))
    assert max(map(len, out)) <= BATCH_ROWS
    assert [i for b in out for i in b.column(0).to_pylist()] == list(range(len(texts)))


def test_hashing_takes_little_memory_however_many_texts_come_at_once():
    texts = [b"some words of a text %d " % i * 100 for i in range(2_000)]
    for _ in shingle_join.shingles(texts[:200], 5):  # fills tables that are kept
        pass
    tracemalloc.start()
    try:
        assert sum(len(s) > 0 for s in shingle_join.shingles(texts, 5)) == len(texts)
        assert tracemalloc.get_traced_memory()[1] < 24e6
    finally:
        tracemalloc.stop()
