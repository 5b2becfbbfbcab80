"""Hand-computed results on small logs built by the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from staryard.config import RunSettings
from staryard.functions import empty_as_null
from staryard.operators import extract
from staryard.plans import warehouse as wh
from staryard.sources.tables import RAW_DOWNLOAD_SCHEMA, RAW_REPO_ACTIVITY_SCHEMA
from tests.builders import EDGE_DOWNLOADS, EDGE_EVENTS, download_log, repo_log

SETTINGS = RunSettings(first_day=dt.date(2024, 1, 1), run_day=dt.date(2024, 1, 4))


def _raw_tables(spark):
    counts = extract.daily_download_counts(download_log(spark, EDGE_DOWNLOADS))
    activity = extract.daily_repo_activity(repo_log(spark, EDGE_EVENTS))
    raw = counts.select(
        "day_id", "project", "project_version", empty_as_null("python_version").alias("python_version"),
        empty_as_null("installer").alias("installer"), F.col("number_of_downloads").cast("int"),
    )
    act = activity.select(
        "day_id", empty_as_null("user").alias("user"), F.col("repository").alias("repo"),
        *[F.col(m).cast("int") for m in extract.MEASURES],
    )
    return raw.select(*RAW_DOWNLOAD_SCHEMA.fieldNames()), act.select(*RAW_REPO_ACTIVITY_SCHEMA.fieldNames())


def test_daily_download_counts(spark):
    out = extract.daily_download_counts(download_log(spark, EDGE_DOWNLOADS))
    rows = {tuple(r) for r in out.collect()}
    assert rows == {
        (20240101, "alpha", "0.2", "3.6", "pip", 2),
        (20240101, "alpha", "0.10", None, "Browser", 1),
        (20240102, "alpha", "0.2", None, "", 1),
        (20240101, "beta", "0.2", "3.7rc1", "pip", 1),
    }


def test_daily_repo_activity(spark):
    out = extract.daily_repo_activity(repo_log(spark, EDGE_EVENTS))
    rows = {tuple(r) for r in out.collect()}
    assert rows == {
        (20240101, "u1", "alpha", 1, 3, 1),
        (20240101, "u2", "alpha", None, 2, None),
        (20240101, "u1", "Alpha", 1, None, None),
        (20240102, "", "alpha", 1, None, None),
        (20240103, "u1", "alpha", 1, None, None),
    }


def test_unreadable_payload_counts_only_forks(spark):
    # Made-up events: a cut-off payload, a NULL payload and a quoted size.
    events = [
        (20240101, "PushEvent", "u1/a", '{"distinct_size":5'),
        (20240101, "ForkEvent", "u1/a", None),
        (20240101, "PushEvent", "u1/a", '{"distinct_size":"4"}'),
        (20240101, "PullRequestEvent", "u1/a", '{"action":"closed"'),
    ]
    out = extract.event_measures(repo_log(spark, events)).select("forks", "commits", "closed").collect()
    assert [tuple(r) for r in out] == [(None, None, None), (1, None, None), (None, 4, None), (None, None, None)]


@pytest.fixture(scope="module")
def edge_warehouse(spark):
    import tempfile

    raw, act = _raw_tables(spark)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return wh.build_and_publish(spark, root, raw, act, SETTINGS)


def test_dimensions(edge_warehouse):
    v = edge_warehouse
    assert sorted(tuple(r) for r in v.table("project").collect()) == [(1, "alpha"), (2, "beta")]
    assert sorted(tuple(r) for r in v.table("project_version").collect()) == [
        (1, "0.10", 1), (2, "0.2", 1), (3, "0.2", 2)]
    assert sorted(tuple(r) for r in v.table("installer").collect()) == [
        (-1, "Unknown installer"), (1, "Browser"), (2, "pip")]
    assert sorted(tuple(r) for r in v.table("python_version").collect()) == [
        (-1, "Unknown python version"), (1, "3.6"), (2, "3.7rc1")]
    assert sorted(tuple(r) for r in v.table("repo").collect()) == [
        (1, "Alpha", "u1"), (2, "alpha", "Unknown"), (3, "alpha", "u1"), (4, "alpha", "u2")]


def test_merged_fact(edge_warehouse):
    v = edge_warehouse
    rows = v.table("project_activity").join(
        v.table("project").withColumnRenamed("project_id", "project_fk"), "project_fk"
    ).select("day_fk", "project_name", "number_of_downloads", "number_of_forks", "number_of_commits",
             "number_of_closed_pull_requests").collect()
    assert sorted(tuple(r) for r in rows) == [
        (20240101, "alpha", 3, 1, 5, 1),
        (20240101, "beta", 1, None, None, None),
        (20240102, "alpha", 1, 1, None, None),
    ]


def test_empty_installer_and_python_get_unknown_keys(edge_warehouse):
    fact = edge_warehouse.table("download_counts").where("day_fk = 20240102").collect()
    assert [(r["installer_fk"], r["python_version_fk"]) for r in fact] == [(-1, -1)]


def test_golden_sample(spark, scratch):
    # Six owners' activity on one repository and day; the merge adds them all up.
    act_rows = [
        (20180410, "a", "flask", 1, None, None),
        (20180410, "b", "flask", None, 1, None),
        (20180410, "c", "flask", None, 1, None),
        (20180410, "d", "flask", None, 10, None),
        (20180410, "e", "flask", None, 49, None),
        (20180410, "f", "flask", 10, 6, 3),
    ]
    raw = spark.createDataFrame([(20180410, "flask", "1.0", "3.6", "pip", 45104)], RAW_DOWNLOAD_SCHEMA)
    act = spark.createDataFrame(act_rows, RAW_REPO_ACTIVITY_SCHEMA)
    settings = RunSettings(first_day=dt.date(2018, 4, 1), run_day=dt.date(2018, 4, 11))
    v = wh.build_and_publish(spark, scratch, raw, act, settings)
    row = v.table("project_activity").collect()[0]
    assert (row["number_of_downloads"], row["number_of_forks"], row["number_of_commits"],
            row["number_of_closed_pull_requests"]) == (45104, 11, 67, 3)


def test_download_totals_agree_across_layers(edge_warehouse):
    v = edge_warehouse
    fact = v.table("download_counts").agg(F.sum("number_of_downloads")).first()[0]
    data_set = v.table("download_counts_data_set").agg(F.sum("`# Downloads`")).first()[0]
    merged = v.table("project_activity").agg(F.sum("number_of_downloads")).first()[0]
    assert fact == data_set == merged == 5
