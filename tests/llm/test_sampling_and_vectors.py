"""Importance resampling, permutation search and whitening against plain Python versions."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from staryard.llm import importance_sampling, permutation_search
from staryard.llm.importance_sampling import first_rows, importance_ranks, joined_sums, resample
from staryard.llm.permutation_search import near_embeddings, nearest_by_pivots
from staryard.llm.whitening import whiten
from tests.llm.rows import by_id, odd_documents, with_extra_columns

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = WORDS.findall(text)
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]


def expected_ranks(docs, target):
    found = {i: features(t) for i, t in docs}
    ours, theirs = Counter(b for _, f in found.values() for b in f), Counter(b for t in target for b in features(t)[1])
    gain = lambda b: math.floor(
        1000 * math.log((theirs[b] + 1) * (ours.total() + 10_000) / ((ours[b] + 1) * (theirs.total() + 10_000)))
    )
    rows = {}
    for i, (_, buckets) in found.items():
        weight = sum(map(gain, buckets))
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    able = sorted((i for i in rows if found[i][0] >= 20), key=lambda i: (-rows[i][2], i))
    for rank, i in enumerate(able[: 5 * len(able) // 100], 1):
        rows[i][3] = rank
    return rows


def test_importance_matches_plain_version(spark):
    docs = odd_documents(spark)
    target = spark.createDataFrame([("w1 w2 w3 w4",), ("The Über w5 w1 w2",), (None,), ("",)], "text string")
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    got = {i: [r["n_features"], r["weight"], r["score"], r["rank"]] for i, r in by_id(importance_ranks(docs, target)).items()}
    assert got == expected_ranks(rows, [r["text"] for r in target.collect()])
    drawn = {i for i, r in got.items() if r[3]}
    chosen = resample(docs, target)
    assert {r["doc_id"] for r in chosen.collect()} == drawn and chosen.columns == docs.columns


def test_importance_of_empty_tables_ties_and_null_ids(spark):
    text = " ".join(f"w{i}" for i in range(25))
    docs = spark.createDataFrame([(7, text)] * 60 + [(None, text)] * 5, "doc_id long, text string")
    got = importance_ranks(docs, docs.limit(0)).collect()
    assert sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3]
    assert len(got) == 65 and all(r["score"] is None and r["rank"] is None for r in got if r["doc_id"] is None)
    assert importance_ranks(docs.limit(0), docs).count() == 0


@pytest.mark.parametrize("k", [0, 1, 17, 250, 499, 500, 900])
def test_cut_off_takes_exactly_the_first_rows(spark, k):
    rng = np.random.default_rng(k)
    rows = [(int(a), int(b), i) for i, (a, b) in enumerate(zip(rng.integers(-(10**12), 10**12, 500) // 10**11, rng.integers(0, 5, 500), strict=True))]
    df = spark.createDataFrame(rows, "a long, b long, c long")
    assert sorted(map(tuple, df.where(first_rows(df, k, ["a", "b", "c"])).collect())) == sorted(rows)[:k]


def test_sums_of_joined_byte_strings():
    rng = np.random.default_rng(1)
    parts = [rng.bytes(int(n)) for n in [0, 1, 2, 3, 17, 255, 256, 70_000]]
    sums, sizes = np.array([zlib.crc32(p) for p in parts], np.uint32), np.array([len(p) for p in parts])
    for head in parts:
        got = joined_sums(np.full(len(parts), zlib.crc32(head), np.uint32), sums, sizes)
        assert got.tolist() == [zlib.crc32(head + p) for p in parts]


def neighbours(rows, queries, k=20):
    use = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    return {q: sorted((-float(use[q] @ v), i) for i, v in use.items() if i != q)[:k] for q in queries if q in use}


def search_table(spark, rows):
    return with_extra_columns(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))


@pytest.mark.parametrize("block", [16_384, 70])
def test_permutation_search_of_few_vectors_is_exact(spark, monkeypatch, block):
    monkeypatch.setattr(permutation_search, "INDEX_ROWS", block)
    rng = np.random.default_rng(5)
    rows = [(i, (rng.integers(-8, 8, 6) / 4).tolist()) for i in range(200)]
    rows += [(1000 + i, rows[3][1]) for i in range(90)] + rows[:10]  # a very common vector, and repeated rows
    rows += [(2000, None), (2020, [1.0, None] + [0.0] * 4), (2040, [float("nan")] * 6), (2060, [0.0] * 6), (None, [1.0] * 6)]
    df = search_table(spark, rows)
    got = {}
    for r in sorted(nearest_by_pivots(df, df.where("vec_id % 20 = 0")).collect()):
        got.setdefault(r["query_id"], []).append((-r["score"], r["vec_id"]))
        assert r["rank"] == len(got[r["query_id"]])
    assert got == neighbours([r for r in rows if r[0] is not None], [i for i, _ in rows if i is not None and i % 20 == 0])
    assert nearest_by_pivots(df.limit(0), df.limit(0)).count() == 0
    with pytest.raises(ValueError):
        nearest_by_pivots(search_table(spark, [(1, [1.0]), (2, [1.0, 2.0])]), df)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recall_of_permutation_search(spark, data_root, scale):
    rows = [(r["vec_id"], r["embedding"]) for r in spark.read.parquet(f"{data_root}/{scale}/embeddings.parquet").collect()]
    true = neighbours(rows, [i for i, _ in rows if i % 20 == 0])
    found = {(r["query_id"], r["vec_id"]) for r in near_embeddings(spark, f"{data_root}/{scale}").collect()}
    assert len(found) == 20 * len(true)
    assert np.mean([(q, i) in found for q, best in true.items() for _, i in best]) >= 0.9


def test_whitening_matches_numpy(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(0, 1, (300, 6)) @ rng.normal(0, 0.3, (6, 6)) + 0.5
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900 + i, vectors[0].tolist()) for i in range(200)]
    odd = [(1, None), (2, []), (3, [1.0, None] + [0.0] * 4), (4, [float("inf")] * 6)]
    got = whiten(search_table(spark, [*rows, *odd, (None, vectors[1].tolist())])).collect()
    x = {i: np.floor(256 * np.array(v, np.float32).astype(float)).astype(int) for i, v in rows}
    fit = np.unique(list(x.values()), axis=0)
    n, total = len(fit), fit.sum(axis=0)
    centred = fit - total / n
    e, directions = np.linalg.eigh(centred.T @ centred / n)
    assert len(got) == 4 * (len(rows) + 1)
    signs = {}
    for r in got:
        c = r["component"]
        own = x[1 if r["vec_id"] is None else r["vec_id"]]
        assert r["n"] == n and r["deviation"] == int(((n * own - total) ** 2).sum())
        assert r["explained"] == pytest.approx(e[-c] / e.sum(), rel=1e-9) and r["identity_error"] < 1e-9
        value = (own - total / n) @ directions[:, -c] / math.sqrt(e[-c])
        sign = signs.setdefault(c, 1 if value * r["whitened"] > 0 else -1)
        assert r["whitened"] == pytest.approx(sign * value, abs=1e-8)


def test_whitening_without_variance_or_rows(spark):
    df = search_table(spark, [(1, [1.0, 2.0, 3.0]), (2, [1.0, 2.0, 3.0])])
    assert [(r["n"], r["deviation"], r["whitened"]) for r in whiten(df).collect()] == [(1, 0, None)] * 6
    line = search_table(spark, [(i, [float(i), 0.0]) for i in range(5)])
    got = whiten(line).collect()
    assert len(got) == 10 and all((r["whitened"] is None) == (r["component"] == 2) for r in got)
    assert whiten(df.limit(0)).count() == 0
    with pytest.raises(Exception, match="too large"):
        whiten(search_table(spark, [(1, [1e30, 0.0])])).collect()


def test_importance_on_given_tables(spark, sf001):
    got = importance_sampling.documents_like_benchmark(spark, sf001).collect()
    docs, target = (spark.read.parquet(f"{sf001}/{table}.parquet") for table in ("documents", "benchmark"))
    texts = [(r["doc_id"], r["text"]) for r in docs.collect()]
    assert {r["doc_id"]: [*r[1:]] for r in got} == expected_ranks(texts, [r["text"] for r in target.collect()])
