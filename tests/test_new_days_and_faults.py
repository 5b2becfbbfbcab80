"""Choosing log days to extract, streams over stored folders, line breaks in files, and audits of faulty tables."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from staryard.__main__ import main
from staryard.queries import activity, extracts, marts, streams
from staryard.sources import fs, publish
from staryard.sources.landing import export_daily_tsv, read_daily_tsv
from staryard.sources.tables import read_table
from staryard.streaming import daily_counts as dc

LANDED = "day_id int, project string, project_version string, python_version string, installer string, number_of_downloads int"


def _log_of_days(spark, source, folder, days):
    """A download log stored as a folder, with the rows of one day repeated on each of ``days``."""
    log = read_table(spark, source, "download_log")
    day = log.agg(F.min("day_id")).first()[0]
    log = log.where(F.col("day_id") == day).withColumn("day_id", F.explode(F.array(*map(F.lit, days)))).select(log.columns)
    log.repartition(3).write.parquet(f"{folder}/download_log.parquet")
    spark.createDataFrame([(days[0], "a", "1", None, None, 1)], LANDED).write.parquet(f"{folder}/download_extract.parquet")


def test_every_unlanded_day_is_extracted(spark, sf001, scratch):
    days = [int((dt.date(2019, 12, 20) + dt.timedelta(days=i)).strftime("%Y%m%d")) for i in range(19)]
    _log_of_days(spark, sf001, scratch, days)
    landing = f"{scratch}/landing"
    landed = extracts.extract_download_counts(spark, scratch, landing)
    assert {r["day_id"] for r in landed.select("day_id").distinct().collect()} == set(days[1:])
    assert extracts.new_days(read_table(spark, scratch, "download_log"), landed, last=dt.date(2019, 12, 20)) == [days[0]]


def test_nothing_new_gives_an_empty_table(spark, sf001, scratch):
    _log_of_days(spark, sf001, scratch, [20200101])
    landed = extracts.extract_download_counts(spark, scratch, f"{scratch}/landing")
    assert landed.columns == extracts.DOWNLOAD_COLUMNS and landed.count() == 0


def test_a_missing_event_day_stops_the_extract(spark, sf001, scratch):
    log = read_table(spark, sf001, "repo_event_log")
    log.where("day_id <> 20240305").write.parquet(f"{scratch}/repo_event_log.parquet")
    read_table(spark, sf001, "repo_activity_extract").write.parquet(f"{scratch}/repo_activity_extract.parquet")
    with pytest.raises(ValueError, match="20240305"):
        extracts.extract_repo_activity(spark, scratch)


def test_raw_log_rows_are_not_shuffled(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = extracts.new_download_counts(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_streams_read_folders_and_old_files(spark, sf001, scratch):
    _log_of_days(spark, sf001, scratch, [20240101, 20240102])
    parts = [f"{scratch}/download_log.parquet/{f}" for f in os.listdir(f"{scratch}/download_log.parquet") if f.endswith(".parquet")]
    os.utime(parts[0], (1_000_000_000, 1_000_000_000))
    want = extracts.extract.daily_download_counts(read_table(spark, scratch, "download_log"))
    got = streams.stream_download_counts(spark, scratch).select(want.columns)
    assert want.count() > 0 and got.exceptAll(want).count() == want.exceptAll(got).count() == 0


def test_an_interrupted_compaction_is_ignored(spark, sf001, scratch):
    schema = read_table(spark, sf001, "download_log").schema
    streams.stream_download_counts(spark, sf001, scratch)
    sink = f"{scratch}/counts"
    want = dc.read_download_counts(spark, sink, schema).count()
    fs.mkdirs(spark, f"{sink}/_snapshots/run-unfinished")
    assert dc.latest_snapshot(spark, sink) is None
    assert dc.compact(spark, sink, dc.DOWNLOAD_KEYS, dc.DOWNLOAD_MEASURES) == 0
    assert dc.read_download_counts(spark, sink, schema).count() == want


def test_line_breaks_survive_a_landed_file(spark, scratch):
    names = ["a\nb", "c\rd", 'quote " here', ""]
    rows = spark.createDataFrame([(20240101, n) for n in names], "day_id int, project string")
    export_daily_tsv(spark, rows, scratch, "feed/counts.csv.gz")
    back = read_daily_tsv(spark, f"{scratch}/*/*/*/feed/counts.csv.gz", rows.schema).collect()
    assert sorted(r["project"] for r in back) == sorted(names)
    assert {r["_path_day"] for r in back} == {20240101}


def test_merged_fact_is_stored_by_day(spark, sf001):
    fact = activity.fact_project_activity(spark, sf001)
    assert all("/day_fk=" in path for path in fact.inputFiles())


def test_a_fault_stops_the_audit_and_keeps_the_published_version(spark, sf001, scratch):
    root = f"{scratch}/warehouse"
    assert marts.audit_warehouse(spark, sf001, root).where("violations <> 0").count() == 0
    before = publish.published_version(spark, root)
    # A made-up fault: one landed day lies after the calendar's end.
    tables = f"{scratch}/tables"
    late = spark.createDataFrame([(20300101, "late", "1", None, None, 1)], LANDED)
    read_table(spark, sf001, "download_extract").unionByName(late).write.parquet(f"{tables}/download_extract.parquet")
    read_table(spark, sf001, "repo_activity_extract").write.parquet(f"{tables}/repo_activity_extract.parquet")
    with pytest.raises(publish.AuditFailed):
        marts.audit_warehouse(spark, tables, root)
    assert publish.published_version(spark, root) == before


def test_extract_and_refresh_from_the_command_line(spark, sf001, scratch):
    main(["extract", sf001, f"{scratch}/landing"])
    main(["refresh", f"{scratch}/landing", f"{scratch}/warehouse", "--first-day", "2024-01-01", "--run-day", "2024-03-13"])
    assert publish.published_version(spark, f"{scratch}/warehouse/marts")


def test_browsed_data_sets_have_their_default_columns(spark, odd):
    assert marts.browse_download_counts(spark, odd).columns == [
        "download_date", "project", "project_version", "installer", "python_version", "number_of_downloads"]
    assert marts.browse_repo_activity(spark, odd).columns == [
        "activity_date", "user_name", "repo_name", "number_of_forks", "number_of_commits", "number_of_closed_pull_requests"]
