"""Day-range scans of sharded logs and missing days."""

import datetime as dt

import pytest

from staryard.sources.tables import missing_days, require_days, scan_day_range
from tests.builders import repo_log

EVENTS = [
    (20240101, "ForkEvent", "u1/a", "{}"),
    (20240103, "ForkEvent", "u1/a", "{}"),
    (20240105, "ForkEvent", "u1/a", "{}"),
]
FIRST, LAST = dt.date(2024, 1, 1), dt.date(2024, 1, 3)


def test_scan_keeps_only_shards_in_range(spark):
    log = repo_log(spark, EVENTS)
    assert sorted(r["day_id"] for r in scan_day_range(log, FIRST, LAST).collect()) == [20240101, 20240103]


def test_missing_days_listed(spark):
    log = repo_log(spark, EVENTS)
    assert [r["day_id"] for r in missing_days(spark, log, FIRST, LAST).collect()] == [20240102]


def test_missing_day_is_tolerated_only_when_allowed(spark):
    log = repo_log(spark, EVENTS)
    assert require_days(spark, log, FIRST, LAST, allow_missing=True).count() == 2
    with pytest.raises(ValueError, match="20240102"):
        require_days(spark, log, FIRST, LAST, allow_missing=False)


def test_reversed_range_is_empty(spark):
    log = repo_log(spark, EVENTS)
    assert missing_days(spark, log, LAST, FIRST).count() == 0
    assert scan_day_range(log, LAST, FIRST).count() == 0
