"""Integrity checks find injected faults; a failed audit keeps the previous version."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from staryard.config import RunSettings
from staryard.operators import dimensions as dims
from staryard.operators import quality as q
from staryard.plans import warehouse as wh
from staryard.sources.publish import AuditFailed, published_version
from staryard.sources.tables import RAW_DOWNLOAD_SCHEMA, RAW_REPO_ACTIVITY_SCHEMA

SETTINGS = RunSettings(first_day=dt.date(2024, 1, 1), run_day=dt.date(2024, 1, 3))
DOWNLOADS = [
    (20240101, "alpha", "0.1", "3.12", "pip", 4),
    (20240102, "alpha", "0.2", None, None, 2),
    (20240101, "beta", "1.0", "3.11", "uv", 1),
]
ACTIVITY = [(20240101, "u1", "alpha", 1, 2, None), (20240102, None, "alpha", None, 5, 1)]


def _raw(spark, rows=DOWNLOADS):
    return spark.createDataFrame(rows, RAW_DOWNLOAD_SCHEMA)


def _act(spark, rows=ACTIVITY):
    return spark.createDataFrame(rows, RAW_REPO_ACTIVITY_SCHEMA)


def test_not_null_counts_each_required_column(spark):
    raw = _raw(spark, DOWNLOADS + [(20240101, None, "0.1", None, "pip", 1)])
    out = {r["column_name"]: r["null_rows"] for r in q.check_not_null(raw, "t", ["project", "day_id"]).collect()}
    assert out == {"project": 1, "day_id": 0}


def test_primary_key_finds_repeated_and_null_ids(spark):
    dim = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (2, "d")], "id int, name string")
    out = sorted(((r["id"], r["rows"]) for r in q.check_primary_key(dim, "id", "d").collect()), key=repr)
    assert out == [("1", 2), (None, 1)]


def test_unique_ignores_keys_with_null_parts(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "a")], "k int, v string")
    out = [(r["key_value"], r["rows"]) for r in q.check_unique(df, ["k", "v"], "c").collect()]
    assert out == [("1|a", 2)]


def test_real_unknown_installer_fails_the_build(spark):
    raw = _raw(spark, DOWNLOADS + [(20240101, "alpha", "0.1", None, "Unknown installer", 1)])
    with pytest.raises(Exception, match="Unknown installer"):
        dims.dim_installer(raw).collect()


def test_missing_version_key_fails_the_fact(spark, scratch):
    from staryard.operators import facts

    raw = _raw(spark)
    projects = dims.dim_project(raw)
    keyed = dims.project_versions(raw.where("project_version = '0.1'"), projects)
    with pytest.raises(Exception, match="missing project_version_id key"):
        facts.fact_download_counts(raw, keyed, dims.dim_installer(raw), dims.dim_python_version(raw)).collect()


def test_overflowing_sum_fails(spark):
    from staryard.operators import facts

    raw = _raw(spark, [(20240101, "alpha", "0.1", None, "pip", 2147483647), (20240101, "alpha", "0.2", None, "pip", 1)])
    with pytest.raises(Exception, match="int range"):
        facts.project_download_totals(raw, dims.dim_project(raw)).collect()


def test_fact_after_calendar_end_blocks_publication(spark, scratch):
    first = wh.build_and_publish(spark, scratch, _raw(spark), _act(spark), SETTINGS)
    assert published_version(spark, scratch) == first.path
    late = _raw(spark, DOWNLOADS + [(20240105, "alpha", "0.1", "3.12", "pip", 1)])
    with pytest.raises(AuditFailed, match="download_counts.day_fk->day"):
        wh.build_and_publish(spark, scratch, late, _act(spark), SETTINGS)
    assert published_version(spark, scratch) == first.path
    assert wh.current(spark, scratch).table("project_activity").agg(F.sum("number_of_downloads")).first()[0] == 7


def test_clean_audit_reports_every_check_with_zero(spark, scratch):
    v = wh.build_and_publish(spark, scratch, _raw(spark), _act(spark), SETTINGS)
    tables = wh.DOWNLOAD_TABLES + ["repo", "repo_activity", "repo_activity_data_set", "repo_activity_attributes"] \
        + wh.PROJECT_TABLES
    report = wh.audit_report(spark, v.path, tables, _raw(spark), _act(spark)).collect()
    assert len(report) == 26
    assert {r["violations"] for r in report} == {0}


def test_versions_are_reserved_once(spark, scratch):
    from staryard.sources.publish import new_version

    first = new_version(spark, scratch)
    second = new_version(spark, scratch)
    assert first != second and first.endswith("v00000001") and second.endswith("v00000002")
