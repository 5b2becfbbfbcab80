"""Column functions on edge values."""

import datetime as dt

import pytest

from staryard.functions import (
    checked_cast,
    day_chunk,
    day_date,
    day_key,
    json_integer,
    minor_version,
    path_part,
    repo_path,
    week_start,
)
from staryard.config import REPO_URL_PREFIX


def _one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], f"v {ddl}").select(expr("v").alias("r")).first()["r"]


@pytest.mark.parametrize("text,minor", [
    ("3.12.1", "3.12"), ("3.13.0rc1", "3.13"), ("3", None), ("3.14rc1", "3.14rc1"), ("pypy3.10", "pypy3.10"),
    ("3.11", "3.11"), (None, None), ("", None), ("3.", None), (".5", None),
])
def test_minor_version(spark, text, minor):
    assert _one(spark, minor_version, text, "string") == minor


@pytest.mark.parametrize("path,owner,repo", [
    ("u1/alpha", "u1", "alpha"), ("/alpha", "", "alpha"), ("u1/", "u1", ""), ("noslash", "noslash", None),
    ("a/b/c", "a", "b"), ("", "", None),
])
def test_path_parts(spark, path, owner, repo):
    url = REPO_URL_PREFIX + path
    assert _one(spark, lambda c: path_part(repo_path(c), 0), url, "string") == owner
    assert _one(spark, lambda c: path_part(repo_path(c), 1), url, "string") == repo


@pytest.mark.parametrize("payload,size", [
    ('{"distinct_size":3}', 3), ('{"distinct_size":"12"}', 12), ('{"distinct_size":"x"}', None),
    ('{"distinct_size":3', None), (None, None), ("{}", None),
])
def test_json_integer(spark, payload, size):
    assert _one(spark, lambda c: json_integer(c, "$.distinct_size"), payload, "string") == size


def test_days(spark):
    assert _one(spark, day_key, dt.date(2024, 2, 29), "date") == 20240229
    assert _one(spark, day_date, 20240229, "int") == dt.date(2024, 2, 29)
    assert _one(spark, week_start, dt.date(2024, 3, 3), "date") == dt.date(2024, 2, 26)
    assert _one(spark, week_start, dt.date(2024, 2, 26), "date") == dt.date(2024, 2, 26)
    chunk = _one(spark, day_chunk, 20240229, "int")
    assert 0 <= chunk < 11 and chunk == _one(spark, day_chunk, 20240229, "int")


def test_checked_cast_fails_on_overflow(spark):
    assert _one(spark, lambda c: checked_cast(c, "int"), 2147483647, "bigint") == 2147483647
    with pytest.raises(Exception, match="int range"):
        _one(spark, lambda c: checked_cast(c, "int"), 2147483648, "bigint")
    with pytest.raises(Exception, match="smallint range"):
        _one(spark, lambda c: checked_cast(c, "smallint"), 40000, "bigint")
