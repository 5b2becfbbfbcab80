"""Every query with reference SQL gives the same rows as DuckDB over the same tables."""

import pytest

from staryard.queries import activity, contributors, downloads, extracts, logs, marts, streams
from tests.oracle import diff

CASES = [
    (downloads.top_projects_by_downloads, downloads.TOP_PROJECTS_BY_DOWNLOADS_SQL),
    (downloads.project_download_rank_by_day, downloads.PROJECT_DOWNLOAD_RANK_BY_DAY_SQL),
    (downloads.installer_share_by_day, downloads.INSTALLER_SHARE_BY_DAY_SQL),
    (downloads.python_version_share_by_day, downloads.PYTHON_VERSION_SHARE_BY_DAY_SQL),
    (downloads.version_download_totals, downloads.VERSION_DOWNLOAD_TOTALS_SQL),
    (downloads.versions_per_project, downloads.VERSIONS_PER_PROJECT_SQL),
    (downloads.new_projects_per_day, downloads.NEW_PROJECTS_PER_DAY_SQL),
    (downloads.repeated_extract_rows, downloads.REPEATED_EXTRACT_ROWS_SQL),
    (downloads.project_download_growth, downloads.PROJECT_DOWNLOAD_GROWTH_SQL),
    (activity.repo_activity_by_owner, activity.REPO_ACTIVITY_BY_OWNER_SQL),
    (activity.top_repos_by_commits, activity.TOP_REPOS_BY_COMMITS_SQL),
    (activity.daily_activity_totals, activity.DAILY_ACTIVITY_TOTALS_SQL),
    (activity.weekly_project_activity, activity.WEEKLY_PROJECT_ACTIVITY_SQL),
    (activity.projects_without_repo_activity, activity.PROJECTS_WITHOUT_REPO_ACTIVITY_SQL),
    (activity.ambiguous_repo_matches, activity.AMBIGUOUS_REPO_MATCHES_SQL),
    (activity.case_only_repo_matches, activity.CASE_ONLY_REPO_MATCHES_SQL),
    (activity.activity_lost_without_downloads, activity.ACTIVITY_LOST_WITHOUT_DOWNLOADS_SQL),
    (activity.project_repo_map, activity.PROJECT_REPO_MAP_SQL),
    (activity.project_repo_activity, activity.PROJECT_REPO_ACTIVITY_SQL),
    (activity.project_daily_downloads, activity.PROJECT_DAILY_DOWNLOADS_SQL),
    (activity.fact_project_activity, activity.FACT_PROJECT_ACTIVITY_SQL),
    (logs.flatten_download_log, logs.FLATTEN_DOWNLOAD_LOG_SQL),
    (logs.dropped_download_rows, logs.DROPPED_DOWNLOAD_ROWS_SQL),
    (logs.python_minor_versions, logs.PYTHON_MINOR_VERSIONS_SQL),
    (logs.repo_url_parts, logs.REPO_URL_PARTS_SQL),
    (logs.repo_event_measures, logs.REPO_EVENT_MEASURES_SQL),
    (logs.installer_version_share, logs.INSTALLER_VERSION_SHARE_SQL),
    (downloads.version_adoption, downloads.VERSION_ADOPTION_SQL),
    (logs.missing_log_days, logs.MISSING_LOG_DAYS_SQL),
    (logs.download_log_day_range, logs.DOWNLOAD_LOG_DAY_RANGE_SQL),
    (contributors.repo_bus_factor, contributors.REPO_BUS_FACTOR_SQL),
    (contributors.returning_contributors, contributors.RETURNING_CONTRIBUTORS_SQL),
    (contributors.fork_networks, contributors.FORK_NETWORKS_SQL),
    (activity.download_activity_correlation, activity.DOWNLOAD_ACTIVITY_CORRELATION_SQL),
    (marts.build_country_download_mart, marts.BUILD_COUNTRY_DOWNLOAD_MART_SQL),
    (downloads.lookalike_projects, downloads.LOOKALIKE_PROJECTS_SQL),
    (downloads.download_cube, downloads.DOWNLOAD_CUBE_SQL),
    (downloads.download_peaks, downloads.DOWNLOAD_PEAKS_SQL),
    (streams.contributor_sessions, streams.CONTRIBUTOR_SESSIONS_SQL),
    (marts.dim_day, marts.DIM_DAY_SQL),
    (marts.dim_project, marts.DIM_PROJECT_SQL),
    (marts.dim_project_version, marts.DIM_PROJECT_VERSION_SQL),
    (marts.dim_installer, marts.DIM_INSTALLER_SQL),
    (marts.dim_python_version, marts.DIM_PYTHON_VERSION_SQL),
    (marts.raw_null_violations, marts.RAW_NULL_VIOLATIONS_SQL),
    (extracts.extract_download_counts, extracts.EXTRACT_DOWNLOAD_COUNTS_SQL),
    (extracts.extract_repo_activity, extracts.EXTRACT_REPO_ACTIVITY_SQL),
    (extracts.report_from_logs, extracts.REPORT_FROM_LOGS_SQL),
    (streams.stream_download_counts, extracts.DAILY_DOWNLOAD_COUNTS_SQL),
    (streams.stream_repo_activity, extracts.DAILY_REPO_ACTIVITY_SQL),
]

# Queries that build and store the whole warehouse: checked once each.
MART_CASES = [
    (marts.fact_download_counts, marts.FACT_DOWNLOAD_COUNTS_SQL),
    (marts.build_download_mart, marts.DOWNLOAD_COUNTS_DATA_SET_SQL),
    (marts.build_project_activity_mart, marts.PROJECT_ACTIVITY_DATA_SET_SQL),
    (marts.download_attribute_values, marts.DOWNLOAD_ATTRIBUTE_VALUES_SQL),
    (marts.repo_attribute_values, marts.REPO_ATTRIBUTE_VALUES_SQL),
    (marts.project_attribute_values, marts.PROJECT_ATTRIBUTE_VALUES_SQL),
    (marts.browse_project_activity, marts.BROWSE_PROJECT_ACTIVITY_SQL),
    (marts.project_activity_report, marts.PROJECT_ACTIVITY_REPORT_SQL),
    (marts.reconcile_download_totals, marts.RECONCILE_DOWNLOAD_TOTALS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql_on_odd_rows(spark, odd, query, sql):
    assert diff(query(spark, odd), odd, sql) is None


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql_at_sf0001(spark, sf001, query, sql):
    assert diff(query(spark, sf001), sf001, sql) is None


@pytest.mark.parametrize("query,sql", MART_CASES, ids=[q.__name__ for q, _ in MART_CASES])
def test_mart_query_matches_sql(spark, odd, query, sql):
    assert diff(query(spark, odd), odd, sql) is None
