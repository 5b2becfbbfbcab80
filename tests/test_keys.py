"""Surrogate keys equal the global rank and do not depend on partitioning."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from staryard.operators.keys import sequence_keys


def _names(n):
    rng = random.Random(7)
    alphabet = "abcXYZ019._-éß"
    out = {"".join(rng.choice(alphabet) for _ in range(rng.randint(1, 8))) for _ in range(n)}
    return sorted(out | {"Zeta", "alpha", "0.10", "0.2", "Alpha"})


def test_ids_equal_global_rank_at_any_partition_count(spark):
    names = spark.createDataFrame([(n,) for n in _names(3000)], "name string")
    expected = names.withColumn("id", F.row_number().over(Window.orderBy("name")))
    want = {tuple(r) for r in expected.collect()}
    for parts in (1, 7, 16):
        got = {tuple(r) for r in sequence_keys(names, ["name"], "id", partitions=parts).collect()}
        assert got == want


def test_binary_order(spark):
    names = spark.createDataFrame([("alpha",), ("Zeta",), ("0.2",), ("0.10",)], "name string")
    got = dict(tuple(r) for r in sequence_keys(names, ["name"], "id", partitions=3).collect())
    assert got == {"0.10": 1, "0.2": 2, "Zeta": 3, "alpha": 4}


def test_two_column_order(spark):
    pairs = spark.createDataFrame([("b", "1"), ("a", "2"), ("a", "10"), ("B", "9")], "p string, v string")
    got = {tuple(r) for r in sequence_keys(pairs, ["p", "v"], "id", partitions=2).collect()}
    assert got == {("B", "9", 1), ("a", "10", 2), ("a", "2", 3), ("b", "1", 4)}


def test_rank_and_dense_rank_keys(spark):
    from staryard.operators.keys import dense_rank_keys, rank_keys

    rows = spark.createDataFrame([("b", "1"), ("a", "2"), ("a", "1"), ("b", "1")], "p string, v string")
    ranked = {tuple(r) for r in rank_keys(rows, ["p", "v"], "id").collect()}
    assert ranked == {("a", "1", 1), ("a", "2", 2), ("b", "1", 3)}
    dense = sorted(tuple(r) for r in dense_rank_keys(rows, ["p"], "pid").collect())
    assert dense == [("a", "1", 1), ("a", "2", 1), ("b", "1", 2), ("b", "1", 2)]


def test_ids_follow_utf8_byte_order_on_random_names(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=8, deadline=None)
    @given(st.lists(st.text(min_size=1, max_size=6), min_size=1, max_size=60, unique=True),
           st.integers(min_value=1, max_value=9))
    def check(names, parts):
        df = spark.createDataFrame([(n,) for n in names], "name string")
        got = {r["name"]: r["id"] for r in sequence_keys(df, ["name"], "id", partitions=parts).collect()}
        want = {n: i + 1 for i, n in enumerate(sorted(names, key=lambda s: s.encode("utf-8")))}
        assert got == want

    check()
