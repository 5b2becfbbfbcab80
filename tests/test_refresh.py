"""The daily refresh over landed files, and extract reruns."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from staryard.config import DOWNLOAD_FILE, REPO_ACTIVITY_FILE, RunSettings
from staryard.plans.refresh import refresh_warehouse
from staryard.plans.warehouse import current
from staryard.queries import extracts
from staryard.sources.landing import export_daily_tsv
from staryard.sources.publish import AuditFailed
from staryard.sources.tables import RAW_DOWNLOAD_SCHEMA

SETTINGS = RunSettings(first_day=dt.date(2024, 1, 1), run_day=dt.date(2024, 1, 4))
REPO_HEADER = ["day_id", "user", "repository", "number_of_forks", "number_of_commits",
               "number_of_closed_pull_requests"]


def _land(spark, root, downloads, activity):
    export_daily_tsv(spark, spark.createDataFrame(downloads, RAW_DOWNLOAD_SCHEMA), root, DOWNLOAD_FILE)
    act = spark.createDataFrame(activity, "day_id int, user string, repository string, number_of_forks int, "
                                          "number_of_commits int, number_of_closed_pull_requests int")
    export_daily_tsv(spark, act, root, REPO_ACTIVITY_FILE, header=REPO_HEADER)


def _rows(version):
    table = version.table("project_activity_data_set")
    return sorted((tuple(r) for r in table.collect()), key=repr)


def test_refresh_is_repeatable_and_picks_up_new_days(spark, scratch):
    landing, warehouse = f"{scratch}/landing", f"{scratch}/warehouse"
    _land(spark, landing,
          [(20240101, "alpha", "1.0", "3.12", "pip", 5), (20240102, "alpha", "1.0", None, "", 2)],
          [(20240101, "u1", "alpha", 1, 3, None), (20240102, "", "alpha", None, 4, 1)])
    first = refresh_warehouse(spark, landing, warehouse, SETTINGS)
    again = refresh_warehouse(spark, landing, warehouse, SETTINGS)
    assert first.path != again.path and _rows(first) == _rows(again)
    assert [(r[2], r[3], r[4], r[5], r[6]) for r in _rows(first)] == [("alpha", 5, 1, 3, None), ("alpha", 2, None, 4, 1)]
    _land(spark, landing, [(20240103, "alpha", "1.1", "3.12", "pip", 7)], [])
    third = refresh_warehouse(spark, landing, warehouse, SETTINGS)
    assert third.table("project_activity").agg(F.sum("number_of_downloads")).first()[0] == 14
    assert current(spark, f"{warehouse}/marts").path == third.path


def test_failed_audit_keeps_previous_version(spark, scratch):
    landing, warehouse = f"{scratch}/landing", f"{scratch}/warehouse"
    _land(spark, landing, [(20240101, "alpha", "1.0", "3.12", "pip", 5)], [(20240101, "u1", "alpha", 1, 3, None)])
    good = refresh_warehouse(spark, landing, warehouse, SETTINGS)
    # A day after the calendar end: its fact rows have no calendar parent.
    _land(spark, landing, [(20240105, "alpha", "1.0", "3.12", "pip", 1)], [])
    with pytest.raises(AuditFailed):
        refresh_warehouse(spark, landing, warehouse, SETTINGS)
    assert current(spark, f"{warehouse}/marts").path == good.path


def test_extract_rerun_writes_nothing_new(spark, sf001, scratch):
    first = extracts.extract_download_counts(spark, sf001, landing_root=scratch)
    files = sorted(os.path.join(d, f) for d, _, fs in os.walk(scratch) for f in fs if f.endswith(".csv.gz"))
    stamps = [os.path.getmtime(f) for f in files]
    again = extracts.extract_download_counts(spark, sf001, landing_root=scratch)
    assert first.count() == again.count() > 0
    files_again = sorted(os.path.join(d, f) for d, _, fs in os.walk(scratch) for f in fs if f.endswith(".csv.gz"))
    assert files_again == files and [os.path.getmtime(f) for f in files_again] == stamps
