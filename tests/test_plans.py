"""Plan shapes: no Python row evaluation, no Cartesian products, no unbounded single-task window."""

import re

import pytest

from staryard.queries import activity, downloads, extracts, logs, marts

QUERIES = [
    downloads.top_projects_by_downloads, downloads.project_download_rank_by_day, downloads.installer_share_by_day,
    downloads.version_download_totals, downloads.versions_per_project, downloads.new_projects_per_day,
    downloads.repeated_extract_rows, downloads.project_download_growth, activity.top_repos_by_commits,
    activity.daily_activity_totals, activity.weekly_project_activity, activity.projects_without_repo_activity,
    activity.ambiguous_repo_matches, activity.case_only_repo_matches, activity.activity_lost_without_downloads,
    activity.project_repo_map, activity.project_repo_activity, activity.project_daily_downloads,
    activity.fact_project_activity, activity.repo_activity_by_owner, logs.flatten_download_log,
    logs.dropped_download_rows, logs.python_minor_versions, logs.repo_url_parts, logs.repo_event_measures,
    logs.missing_log_days, logs.download_log_day_range, logs.approx_distinct_projects_per_day,
    logs.approx_top_projects, extracts.report_from_logs,
]

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_plan_shape(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    for node in FORBIDDEN:
        assert node not in plan, node
    # Data gathered into a single partition must already be bounded: a top-k,
    # a limit, one partial-aggregate row per task, or the table of partition
    # sizes behind surrogate keys (grouped by partition id, shown as
    # ``_nondeterministic``).
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            child = lines[i + 1]
            bounded = ("TakeOrderedAndProject" in child or "Limit" in child or "_key_part" in child
                       or "keys=[_nondeterministic" in child
                       or re.search(r"HashAggregate\(keys=\[\]", child) or "ObjectHashAggregate(keys=[]" in child)
            assert bounded, child


def test_top_k_per_day_limits_before_the_shuffle(spark, sf001):
    plan = _plan(downloads.project_download_rank_by_day(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_top_projects_sketches_merge_in_two_steps(spark, sf001):
    plan = _plan(logs.approx_top_projects(spark, sf001))
    assert "approx_top_k_combine" in plan and "hashpartitioning(part" in plan


def test_project_report_filters_the_scan_of_the_fact(spark, sf001):
    plan = _plan(marts.project_activity_report(spark, sf001))
    assert "EqualTo(project_fk," in plan


def test_day_range_is_pushed_into_the_scan(spark, sf001):
    plan = _plan(logs.download_log_day_range(spark, sf001))
    assert "GreaterThanOrEqual(day_id,20240301)" in plan and "LessThanOrEqual(day_id,20240307)" in plan


def test_extract_reads_only_the_nested_fields_it_uses(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = _plan(extracts.new_download_counts(spark, sf001))
    assert "file:struct<project:string,version:string>" in plan
    assert "filename" not in plan and "system" not in plan


def test_hot_version_key_is_split_by_skew_join(spark):
    from pyspark.sql import functions as F

    from staryard.operators import facts

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    saved = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        # Half of the fact rows carry one project and version.
        rows = spark.range(60000).select(
            F.when(F.col("id") % 2 == 0, F.lit("hot"))
            .otherwise(F.concat(F.lit("p"), (F.col("id") % 500).cast("string"))).alias("project"),
            F.lit("1.0").alias("project_version"),
        )
        dim = rows.distinct().withColumn("project_version_id", F.monotonically_increasing_id())
        out = facts.lookup_key(rows, dim, ["project", "project_version"], "project_version_id")
        assert len(out.collect()) == 60000
        assert "SortMergeJoin(skew=true)" in out._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
