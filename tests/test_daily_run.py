"""The daily run from the logs, rows set aside by the load, and replaced days."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from staryard.__main__ import main
from staryard.config import DOWNLOAD_FILE, RunSettings
from staryard.plans.refresh import FEEDS, raw_table_root, read_raw, refresh_warehouse
from staryard.queries import extracts
from staryard.sources import fs, replaced_days
from staryard.sources.incremental import load_new_files, read_current, read_raw_table, reload_on_change
from staryard.sources.landing import export_daily_tsv, read_daily_tsv
from staryard.sources.publish import AuditFailed, published_version
from staryard.sources.tables import RAW_DOWNLOAD_SCHEMA, read_table

SETTINGS = RunSettings(first_day=dt.date(2024, 3, 1), run_day=dt.date(2024, 3, 6))
ACTIVITY = "day_id int, user string, repository string, number_of_forks int, number_of_commits int, number_of_closed_pull_requests int"


def _tables(spark, source, folder, landed_days, log_days=range(20240301, 20240309)):
    """Both logs cut to some days, and extracts that hold one made-up row for each landed day."""
    for log in ("download_log", "repo_event_log"):
        read_table(spark, source, log).where(F.col("day_id").isin(*log_days)).write.parquet(f"{folder}/{log}.parquet")
    downloads = [(d, "alpha", "1", None, "pip", 2) for d in landed_days]
    spark.createDataFrame(downloads, RAW_DOWNLOAD_SCHEMA).write.parquet(f"{folder}/download_extract.parquet")
    spark.createDataFrame([(d, "u", "alpha", 1, None, None) for d in landed_days], ACTIVITY).write.parquet(
        f"{folder}/repo_activity_extract.parquet")
    return folder


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_run_from_logs_stays_in_the_calendar_and_is_repeatable(spark, odd, scratch):
    tables = _tables(spark, odd, scratch, [20240301, 20240302])
    run = [f"{scratch}/landing", f"{scratch}/warehouse", SETTINGS]
    first = extracts.refresh_from_logs(spark, tables, *run)
    landed = {r[0] for r in read_raw(spark, run[1], "download_counts").select("day_id").distinct().collect()}
    assert landed == {20240303, 20240304, 20240305}  # neither landed days again nor days after the calendar's end
    before = [read_raw(spark, run[1], t).count() for t in FEEDS]
    again = extracts.refresh_from_logs(spark, tables, *run)
    assert [read_raw(spark, run[1], t).count() for t in FEEDS] == before
    rows = [_sorted(v.table("project_activity_data_set")) for v in (first, again)]
    assert rows[0] == rows[1] and rows[0]


@pytest.mark.parametrize("missing,stops", [(20240302, False), (20240304, True), (20240305, True), (20240307, False)])
def test_only_event_days_missing_after_the_last_landed_one_stop_the_run(spark, sf001, scratch, missing, stops):
    tables = _tables(spark, sf001, scratch, [20240301, 20240303], [d for d in range(20240301, 20240309) if d != missing])
    log, landed = read_table(spark, tables, "repo_event_log"), read_table(spark, tables, "repo_activity_extract")
    choose = lambda: extracts.new_days(log, landed, SETTINGS.first_day, SETTINGS.last_day, allow_missing=False)
    if stops:
        with pytest.raises(ValueError, match=str(missing)):
            choose()
    else:
        assert choose() == sorted({20240302, 20240304, 20240305} - {missing})


def _land(spark, root, rows):
    export_daily_tsv(spark, spark.createDataFrame(rows, RAW_DOWNLOAD_SCHEMA), root, DOWNLOAD_FILE)


def test_rows_without_a_name_are_stored_apart_once(spark, scratch):
    landing, table, marks = (f"{scratch}/{d}" for d in ("landing", "table", "marks"))
    rows = [(20240101, "a", "1", None, None, 1), (20240101, None, "1", None, None, 2), (20240102, "b", "", None, None, 3)]
    load = lambda: load_new_files(spark, f"{landing}/*/*/*/{DOWNLOAD_FILE}", RAW_DOWNLOAD_SCHEMA, table, marks,
                                  max_files_per_trigger=1, required=["project", "project_version"])
    _land(spark, landing, rows[:2])
    load()
    _land(spark, landing, rows[2:])
    for _ in range(2):
        load()
        assert _sorted(read_raw_table(spark, table, RAW_DOWNLOAD_SCHEMA)) == rows[:1]
        assert _sorted(read_raw_table(spark, table, RAW_DOWNLOAD_SCHEMA, set_aside=True)) == rows[1:]


def test_an_unnamed_row_stops_a_refresh_unless_set_aside(spark, scratch):
    landing, warehouse = f"{scratch}/landing", f"{scratch}/warehouse"
    _land(spark, landing, [(20240301, "alpha", "1.0", None, "pip", 5), (20240301, "", "1.0", None, "pip", 7)])
    activity = spark.createDataFrame([(20240301, "u", "alpha", 1, None, None)], ACTIVITY)
    export_daily_tsv(spark, activity, landing, FEEDS["repo_activity"][0])
    with pytest.raises(AuditFailed, match="raw_downloads.project=1"):
        refresh_warehouse(spark, landing, warehouse, SETTINGS)
    assert published_version(spark, f"{warehouse}/marts") is None
    version = refresh_warehouse(spark, landing, warehouse, SETTINGS, set_aside_unnamed=True)
    assert version.table("project_activity").agg(F.sum("number_of_downloads")).first()[0] == 5
    assert [r["number_of_downloads"] for r in read_raw(spark, warehouse, "download_counts", set_aside=True).collect()] == [7]


def test_every_text_survives_a_landed_file(spark, scratch):
    names = ["", None, "\0", "\0\0", "\0a", "a\0", " ", "\t", "\n", "\r\n", '"', '""', "\\", "NULL", "#", "﻿x"]
    rows = spark.createDataFrame([(20240101, n, i) for i, n in enumerate(names)], "day_id int, project string, n int")
    export_daily_tsv(spark, rows, scratch, "feed/counts.csv.gz")
    back = read_daily_tsv(spark, f"{scratch}/*/*/*/feed/counts.csv.gz", rows.schema).collect()
    assert {r["n"]: r["project"] for r in back} == dict(enumerate(names))


@pytest.fixture()
def loaded(spark, odd, scratch):
    """The download extract loaded as a raw table of a warehouse."""
    rows = read_table(spark, odd, "download_extract")
    export_daily_tsv(spark, rows, f"{scratch}/landing", DOWNLOAD_FILE)
    reload_on_change(spark, f"{scratch}/landing/*/*/*/{DOWNLOAD_FILE}", RAW_DOWNLOAD_SCHEMA, raw_table_root(scratch, "download_counts"))
    return scratch


def test_backfill_replaces_the_days_of_the_log_only(spark, odd, loaded):
    log = read_table(spark, odd, "download_log").where("day_id <> 20240228")
    first, last = dt.date(2024, 2, 27), dt.date(2024, 2, 29)
    before = read_table(spark, odd, "download_extract")
    want = extracts.extract.daily_download_counts(log.where("day_id in (20240227, 20240229)"))
    kept = before.where("day_id not in (20240227, 20240229)").unionByName(want.where("project is not null and project_version is not null"))
    for _ in range(2):
        assert _sorted(extracts.backfill_download_days(spark, log, loaded, first, last)) == _sorted(kept.select(before.columns))
    aside = read_current(spark, raw_table_root(loaded, "download_counts"), RAW_DOWNLOAD_SCHEMA, set_aside=True)
    assert aside.count() == want.where("project is null or project_version is null").count()


def test_a_failed_or_unfinished_replacement_changes_nothing(spark, loaded, monkeypatch):
    root = raw_table_root(loaded, "download_counts")
    table = read_current(spark, root, RAW_DOWNLOAD_SCHEMA)
    before = _sorted(table)
    new = lambda day: spark.createDataFrame([(day, "new", "1", None, None, 1, 0)], "day_id int, project string, project_version string, "
                                            "python_version string, installer string, number_of_downloads int, set_aside int")
    with pytest.raises(Exception, match="isn't replaced"):
        replaced_days.replace_days(spark, root, [20240227], new(20240101))
    with monkeypatch.context() as broken:  # stops after the rows are written, before the day list
        broken.setattr(fs, "write_text", lambda *args: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            replaced_days.replace_days(spark, root, [20240227], new(20240227))
    assert _sorted(read_current(spark, root, RAW_DOWNLOAD_SCHEMA)) == before
    replaced_days.replace_days(spark, root, [20240227, 20240228], new(20240227))
    assert _sorted(table) == before  # a reader that began earlier keeps its rows
    now = read_current(spark, root, RAW_DOWNLOAD_SCHEMA)
    assert _sorted(now.where("day_id in (20240227, 20240228)")) == [(20240227, "new", "1", None, None, 1)]


def test_backfill_from_the_command_line(spark, odd, loaded):
    main(["backfill", odd, loaded, "--first-day", "2024-02-29", "--last-day", "2024-02-29"])
    assert list(replaced_days.replaced_by(spark, raw_table_root(loaded, "download_counts"))) == [20240229]
