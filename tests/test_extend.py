"""Extending a published warehouse by new days, and the country mart's publication."""

import os

import pytest
from pyspark.sql import functions as F

from staryard.plans import warehouse as wh
from staryard.queries import marts
from staryard.sources import publish
from staryard.sources.tables import RAW_DOWNLOAD_SCHEMA, RAW_REPO_ACTIVITY_SCHEMA, read_table

OLD = [(20240101, "beta", "1", "3.12", "pip", 5), (20240102, "zeta", "2", None, None, 1)]
NEW = [(20240103, "alpha", "1", "3.13", "uv", 7), (20240103, "beta", "1", "3.12", "", 2), (20240104, "beta", "1.1", None, "pip", 3)]
OLD_ACTIVITY = [(20240101, "u", "beta", 1, None, None)]
NEW_ACTIVITY = [(20240103, None, "alpha", None, 4, None), (20240103, "u", "beta", 2, None, None)]


def _files(root):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(root) for f in names}


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_new_days_are_added_and_ids_stay(spark, scratch):
    raw = lambda rows: spark.createDataFrame(rows, RAW_DOWNLOAD_SCHEMA)
    activity = lambda rows: spark.createDataFrame(rows, RAW_REPO_ACTIVITY_SCHEMA)
    first = wh.build_and_publish(spark, scratch, raw(OLD), activity(OLD_ACTIVITY))
    before = _files(scratch)
    both = raw(OLD + NEW), activity(OLD_ACTIVITY + NEW_ACTIVITY)
    second = wh.extend_and_publish(spark, scratch, *both)
    assert {f: t for f, t in _files(scratch).items() if f in before} == before
    assert dict(_rows(second.table("project"))) == {1: "beta", 2: "zeta", 3: "alpha"}
    assert dict(_rows(second.table("installer"))) == {-1: "Unknown installer", 1: "pip", 2: "uv"}
    assert _rows(second.part("download_counts").select("day_fk").distinct()) == [(20240103,), (20240104,)]
    assert wh.extend_and_publish(spark, scratch, *both).path == second.path

    whole = wh.build_and_publish(spark, f"{scratch}/whole", *both)
    for table in ("download_counts_data_set", "repo_activity_data_set", "project_activity_data_set"):
        ids = [c for c in ("Project ID", "Repo ID") if c in whole.table(table).columns]
        assert _rows(second.table(table).drop(*ids)) == _rows(whole.table(table).drop(*ids))
    for table in ("download_counts_attributes", "repo_activity_attributes", "project_activity_attributes"):
        named = F.col("attribute") != "Project ID"
        assert _rows(second.table(table).where(named)) == _rows(whole.table(table).where(named))
    assert _rows(first.table("project")) == [(1, "beta"), (2, "zeta")]

    # A made-up fault: the next day lies after the calendar's end.
    late = raw([*OLD, *NEW, (20300101, "late", "1", None, None, 1)]), both[1]
    with pytest.raises(publish.AuditFailed, match="download_counts.day_fk->day"):
        wh.extend_and_publish(spark, scratch, *late)
    assert wh.current(spark, scratch).path == second.path


def test_a_version_can_be_extended_again(spark, scratch):
    rows = OLD + NEW
    activity = spark.createDataFrame(OLD_ACTIVITY + NEW_ACTIVITY, RAW_REPO_ACTIVITY_SCHEMA)
    upto = lambda day: [df.where(F.col("day_id") <= day) for df in (spark.createDataFrame(rows, RAW_DOWNLOAD_SCHEMA), activity)]
    wh.build_and_publish(spark, scratch, *upto(20240102))
    for day in (20240103, 20240104):  # no activity is landed on the last day
        version = wh.extend_and_publish(spark, scratch, *upto(day))
    assert version.table("project_activity").agg(F.sum("number_of_downloads")).first()[0] == sum(r[5] for r in rows)
    assert len(publish.table_parts(spark, version.path, "project_activity")) == 3


def test_country_mart_keeps_every_download_and_names_unknown_countries(spark, odd, scratch):
    got = marts.build_country_download_mart(spark, odd, scratch)
    log = read_table(spark, odd, "download_log").where("details.installer.name <> 'bandersnatch' and file.project is not null")
    assert got.agg(F.sum("number_of_downloads")).first()[0] == log.count()
    assert {r["country"] for r in got.where("country_code is null").select("country").distinct().collect()} == {"Unknown country"}
    version = publish.published_version(spark, scratch)
    assert publish.read_published(spark, version, "country").where("country_id = -1").count() == 1
    assert all("/day_fk=" in f for f in publish.read_published(spark, version, "country_downloads").inputFiles())
