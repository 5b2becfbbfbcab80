"""Source mixing: targets against a plain calculation, and takes near their targets."""

from collections import defaultdict

import pytest

from staryard.llm.source_mix import mix_sources, mixed_documents
from tests.llm.rows import SCHEMA, WORD, by_id, odd_documents, texts_of, with_extra_columns


def expected_targets(sizes, weights=(5, 2, 1), share=1.5, most=2):
    """Weighted shares; targets above the most that a source can give are cut and the rest is shared again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, target = share * sum(sizes.values()), set(names), {}
    while open_:
        total = sum(weight[s] for s in open_)
        over = {s for s in open_ if left * weight[s] / total > most * sizes[s]}
        if not over:
            return target | {s: left * weight[s] / total for s in open_}
        target |= {s: most * sizes[s] for s in over}
        left -= sum(most * sizes[s] for s in over)
        open_ -= over
    return target


@pytest.mark.parametrize("table", ["odd rows", "documents"])
def test_takes_are_near_targets(spark, sf001, table):
    docs = odd_documents(spark) if table == "odd rows" else spark.read.parquet(f"{sf001}/documents.parquet")
    texts = texts_of(docs)
    source = {r["doc_id"]: r["source"] for r in docs.select("doc_id", "source").collect()}
    sizes, largest = defaultdict(int), defaultdict(int)
    for i, t in texts.items():
        n = len(WORD.findall(t))
        sizes[source[i]] += n
        largest[source[i]] = max(largest[source[i]], n)
    target = expected_targets(sizes)
    got = by_id(mix_sources(docs))
    assert set(got) == set(texts)
    taken = defaultdict(int)
    for i, r in got.items():
        assert r["size"] == len(WORD.findall(texts[i])) and 0 <= r["copies"] <= 2
        assert r["source_size"] == sizes[source[i]]
        assert r["target"] == pytest.approx(target[source[i]])
        taken[source[i]] += r["size"] * r["copies"]
    for s in sizes:
        assert abs(taken[s] - target[s]) <= largest[s]
    assert by_id(mix_sources(docs.repartition(7))) == got


@pytest.mark.parametrize("share", [0.4, 1.2, 1.8])
def test_documents_are_taken_as_often_as_expected(spark, share):
    """Many sources that hold the same sizes stand for many draws of one source."""
    sizes, draws = [1, 2, 3, 5, 8, 8, 13, 21, 34, 55, 89, 144, 3, 3, 20, 20, 20, 60, 60, 100], 600
    rows = [(1000 * s + i, "w " * n, None, f"s{s:03}", None) for s in range(draws) for i, n in enumerate(sizes)]
    got = mix_sources(spark.createDataFrame(rows, SCHEMA), weights=(1.0,), share=share).collect()
    copies, expected = defaultdict(int), {}
    for r in got:
        copies[r["size"]] += r["copies"] / draws / sizes.count(r["size"])
        expected[r["size"]] = r["expected"]
    assert sum(n * expected[n] for n in sizes) == pytest.approx(share * sum(sizes))
    assert expected[144] > 1.3 * expected[8] or expected[144] == 2
    assert all(abs(copies[n] - expected[n]) < 0.15 for n in sizes)


def test_mixed_documents_repeat_rows(spark):
    docs = odd_documents(spark)
    copies = {i: r["copies"] for i, r in by_id(mix_sources(docs)).items() if r["copies"]}
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert {r["doc_id"]: r["count"] for r in mixed.groupBy("doc_id").count().collect()} == copies


def test_mixed_documents_keep_rows_without_id_or_source(spark):
    rows = [(None, "a b", None, None, None), (1, "c d", None, "s", None), (1, "c d e", None, "t", None), (2, None, None, "t", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    copies = {(r["doc_id"], r["source"]): r["copies"] for r in mix_sources(docs).collect() if r["copies"]}
    mixed = mixed_documents(docs).groupBy("doc_id", "source").count().collect()
    assert (None, None) in copies
    assert {(r["doc_id"], r["source"]): r["count"] for r in mixed} == copies


def test_empty_table_and_sources_without_words(spark):
    assert mix_sources(with_extra_columns(spark.createDataFrame([], SCHEMA))).count() == 0
    rows = [(1, None, None, "a", None), (2, "", None, None, None), (3, "x y", None, "b", None), (3, "x y", None, "b", None)]
    got = mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == 4 and all(r["target"] <= 2 * r["source_size"] for r in got)
