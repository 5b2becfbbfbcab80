"""Contributor reports, sessions from a stream, correlations, subtotals, percentiles and peaks on made-up rows."""

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from staryard.queries import activity, contributors, downloads, streams
from staryard.sources.tables import RAW_DOWNLOAD_SCHEMA, read_table
from staryard.streaming import contributor_sessions as cs
from staryard.streaming import daily_counts as dc

EVENTS = ("event_id long, day_id int, type string, actor struct<login:string>, repo struct<name:string,url:string>, "
          "payload string, created_at timestamp")
ACTIVITY = "day_id int, user string, repository string, number_of_forks int, number_of_commits int, number_of_closed_pull_requests int"
START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def _event(i, login, repo="o/r", kind="PushEvent", payload='{"distinct_size": 1}', day=20240301, minutes=0):
    url = f"https://api.codehub.example/repos/{repo}"
    return i, day, kind, (login,), (repo, url), payload, START + dt.timedelta(minutes=minutes)


def _store(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("commits,factor", [([5], 1), ([1, 1], 1), ([1, 1, 1], 2), ([3, 3, 3, 3, 3], 3), ([10, 4, 3, 3], 1),
                                            ([9, 4, 4, 3], 2), ([1] * 9 + [2], 5), ([7, 2, 2, 2, 2], 2)])
def test_bus_factor_with_ties_and_copied_events(spark, scratch, commits, factor):
    rows = [_event(i, f"u{i}", payload='{"distinct_size": "%d"}' % n) for i, n in enumerate(commits)]
    odd = [_event(90, ""), _event(91, "x", payload='{"distinct_size": 0}'), _event(92, "x", payload='{"distinct_'), _event(93, "x", repo="o/")]
    got = contributors.repo_bus_factor(spark, _store(spark, scratch, "repo_event_log", rows + rows[:3] + odd, EVENTS)).collect()
    assert [tuple(r) for r in got] == [("o", "r", sum(commits), len(commits), factor)]


def test_returning_contributors_of_a_busy_repository(spark, scratch):
    """More people than a sketch counts exactly: both counts stay within 5% of all people of the two weeks."""
    repo = F.struct(F.lit("o/r").alias("name"), F.lit("https://api.codehub.example/repos/o/r").alias("url")).alias("repo")
    frames = []
    for day, first, n in ((20240304, 0, 60_000), (20240311, 40_000, 50_000)):
        frames.append(spark.range(n).select(
            F.col("id").alias("event_id"), F.lit(day).alias("day_id"), F.lit("PushEvent").alias("type"),
            F.struct(F.concat(F.lit("u"), F.col("id") + first).alias("login")).alias("actor"), repo))
    frames[0].unionByName(frames[1]).write.parquet(f"{scratch}/repo_event_log.parquet")
    got = {r["week_start"].day: r for r in contributors.returning_contributors(spark, scratch).collect()}
    everyone = 90_000
    assert abs(got[4]["contributors"] - 60_000) <= 0.05 * 60_000 and got[4]["returning"] == 0
    assert abs(got[11]["contributors"] - 50_000) <= 0.05 * everyone and abs(got[11]["returning"] - 20_000) <= 0.05 * everyone


def test_late_and_copied_events_after_a_restart(spark, scratch):
    rows = [_event(1, "a", minutes=0), _event(2, "a", minutes=240), _event(3, "a", minutes=360), _event(4, "b", minutes=5)]
    late = [_event(5, "a", minutes=120), _event(2, "a", minutes=240), _event(6, "b", minutes=126), _event(7, None)]
    schema = spark.createDataFrame([], EVENTS).schema

    def run():
        stream = dc.log_stream(spark, f"{scratch}/log", "*.parquet", schema, max_files_per_trigger=1)
        dc.run_stream(stream, cs.delivered_events, f"{scratch}/events", f"{scratch}/checkpoint")
        found = cs.read_sessions(spark, f"{scratch}/events", schema).collect()
        seconds = lambda t: int((t.astimezone(dt.timezone.utc) - START).total_seconds() // 60)
        return sorted((r["login"], seconds(r["session_start"]), seconds(r["session_end"]), r["events"]) for r in found)

    assert cs.read_sessions(spark, f"{scratch}/events", schema).count() == 0
    spark.createDataFrame(rows, EVENTS).coalesce(1).write.mode("append").parquet(f"{scratch}/log")
    assert run() == [("a", 0, 0, 1), ("a", 240, 360, 2), ("b", 5, 5, 1)]
    spark.createDataFrame(late, EVENTS).coalesce(1).write.mode("append").parquet(f"{scratch}/log")
    joined = [("a", 0, 360, 4), ("b", 5, 5, 1), ("b", 126, 126, 1)]  # exactly two hours still join, a minute more doesn't
    assert run() == joined
    dc.compact(spark, f"{scratch}/events", cs.EVENT_KEYS, cs.EVENT_MEASURES)
    assert run() == joined


def test_correlation_of_constant_and_opposite_series(spark, scratch):
    days = [20240101, 20240102, 20240103]
    raw = [(d, p, "1", None, None, n) for p, counts in {"up": [1, 2, 3], "flat": [4, 4, 4]}.items() for d, n in zip(days, counts, strict=True)]
    _store(spark, scratch, "download_extract", [*raw, (20240101, "once", "1", None, None, 9)], RAW_DOWNLOAD_SCHEMA)
    acts = [(20240101, "u", "up", 3, 5, None), (20240102, "u", "up", 2, 5, None), (20240103, "v", "up", 1, 5, None), (20240103, "v", "flat", 7, 1, 1)]
    _store(spark, scratch, "repo_activity_extract", acts, ACTIVITY)
    got = {r["project"]: tuple(r)[1:] for r in activity.download_activity_correlation(spark, scratch).collect()}
    assert got == {"up": (3, -1.0, None, None), "flat": (3, None, None, None), "once": (1, None, None, None)}


def test_subtotals_add_up(spark, odd):
    cube = [r.asDict() for r in downloads.download_cube(spark, odd).collect()]
    names = ["project", "installer", "python_version"]
    assert len({tuple(r[n] for n in names) for r in cube}) == len(cube)
    totals = {tuple(r[n] for n in names): r["downloads"] for r in cube}
    for split in range(3):
        sums = {}
        for key, n in totals.items():
            if key[split] is not None:
                whole = key[:split] + (None,) + key[split + 1 :]
                sums[whole] = sums.get(whole, 0) + n
        assert sums == {key: n for key, n in totals.items() if key[split] is None}


def test_percentiles_lie_within_half_a_percent(spark, odd, scratch):
    rng = random.Random(4)
    rows = [(20240101, f"p{i}", "1", None, None, int(rng.paretovariate(0.4) % 10**6) + 1) for i in range(30_000)]
    _store(spark, scratch, "download_extract", rows + [(20240102, "one", "1", None, None, 3), (20240102, "one", "2", None, None, 4)], RAW_DOWNLOAD_SCHEMA)
    for folder in (scratch, odd):
        totals = {}
        for r in read_table(spark, folder, "download_extract").groupBy("day_id", "project").agg(F.sum("number_of_downloads").alias("n")).collect():
            totals.setdefault(r["day_id"], []).append(r["n"])
        for r in downloads.daily_download_percentiles(spark, folder).collect():
            values = totals.pop(r["day_id"])
            assert r["projects"] == len(values) and r["p50"] <= r["p90"] <= r["p99"]
            for p in (50, 90, 99):
                value = r[f"p{p}"]
                assert value in values
                assert 100 * sum(v < value for v in values) <= (p + 0.5) * len(values)
                assert 100 * sum(v <= value for v in values) >= (p - 0.5) * len(values)
        assert not totals


def test_planted_peaks_are_found(spark, scratch):
    days = range(20240101, 20240113)
    rows = [(d, "steady", "1", None, None, 100) for d in days] + [(20240110, "steady", "1", None, None, 400)]
    rows += [(20240101, "rare", "1", None, None, 1), (20240109, "rare", "1", None, None, 100), (20240110, "rare", "1", None, None, 99)]
    rows += [(20240103, "new", "1", None, None, 1), (20240109, "new", "1", None, None, 5000), (20240110, "new", "1", None, None, 5000)]
    got = downloads.download_peaks(spark, _store(spark, scratch, "download_extract", rows, RAW_DOWNLOAD_SCHEMA)).collect()
    assert sorted(map(tuple, got)) == [("new", 20240110, 5000, 0), ("rare", 20240109, 100, 0), ("steady", 20240110, 500, 100)]


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_forecast_beats_last_weeks_downloads(spark, data_root, scratch, table):
    raw = read_table(spark, f"{data_root}/{table}", "download_extract")
    totals = {(r["project"], r["day_id"]): r["n"] for r in raw.groupBy("project", "day_id").agg(F.sum("number_of_downloads").alias("n")).collect()}
    got = {(r["project"], r["day_id"]): r["forecast"] for r in downloads.download_forecast(spark, f"{data_root}/{table}").collect()}
    assert set(got) == {(p, d) for p in {p for p, d in totals if d <= 20240222} for d in range(20240223, 20240230)}
    error = sum(abs(f - totals.get(key, 0)) for key, f in got.items())
    assert min(got.values()) >= 0 and error <= sum(abs(totals.get((p, d - 7), 0) - totals.get((p, d), 0)) for p, d in got)
    raw.where("day_id <= 20240222").write.parquet(f"{scratch}/download_extract.parquet")
    assert {(r["project"], r["day_id"]): r["forecast"] for r in downloads.download_forecast(spark, scratch).collect()} == got


@pytest.mark.parametrize("one,two,alike", [
    ("requests", "request", True), ("requests", "reqeusts", True), ("requests", "requestz", True), ("re-quests", "RE_.Quests", True),
    ("requests", "requ-ests", True), ("requests", "reqsuets", False), ("requests", "requestzz", False), ("ab", "ba", True), ("a", "b", True),
    ("a", "", True), ("abc", "bca", False), ("é😀x", "😀éx", True), ("abcd", "badc", False)])
def test_names_one_slip_apart(spark, scratch, one, two, alike):
    rows = [(20240101, one, "1", None, None, 111), (20240101, two, "1", None, None, 11)]
    got = downloads.lookalike_projects(spark, _store(spark, scratch, "download_extract", rows, RAW_DOWNLOAD_SCHEMA)).collect()
    assert list(map(tuple, got)) == ([(one, two, 111, 11)] if alike else [])


def test_busy_accounts_and_repositories_are_reduced_before_they_are_ranked(spark, sf001):
    plan_of = lambda df: df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(login#\d+, _day#\d+", plan_of(streams.contributor_sessions(spark, sf001)))
    assert re.search(r"HashAggregate\(keys=\[owner#\d+, repository#\d+, each#", plan_of(contributors.repo_bus_factor(spark, sf001)))
