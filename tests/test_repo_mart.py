"""Repository mart: ids are open in order, so rows are compared without them."""

from pyspark.sql import functions as F

from staryard.queries import marts
from tests.oracle import diff

REPO_DATA_SET_SQL = """
SELECT CAST(strptime(CAST(day_id AS VARCHAR), '%Y%m%d') AS DATE) AS activity_date,
       coalesce(nullif("user", ''), 'Unknown') AS user_name, repository AS repo_name,
       number_of_forks, number_of_commits, number_of_closed_pull_requests
FROM repo_activity_extract WHERE day_id BETWEEN 20240101 AND 20240311
"""

REPO_DIM_SQL = """
SELECT DISTINCT repository AS repo_name, coalesce(nullif("user", ''), 'Unknown') AS user_name
FROM repo_activity_extract
"""


def test_repo_data_set_rows(spark, odd):
    out = marts.build_repo_mart(spark, odd)
    assert diff(out.drop("repo_id"), odd, REPO_DATA_SET_SQL) is None
    # One id per (repository, owner), the same on every row of the pair.
    per_pair = out.groupBy("repo_name", "user_name").agg(F.countDistinct("repo_id").alias("n"))
    assert per_pair.where("n != 1").count() == 0


def test_repo_dimension_ids(spark, odd):
    dim = marts.dim_repo(spark, odd)
    assert diff(dim.select("repo_name", "user_name"), odd, REPO_DIM_SQL) is None
    n = dim.count()
    assert sorted(r["repo_id"] for r in dim.collect()) == list(range(1, n + 1))


def test_repo_fact_keeps_rows_and_sums(spark, odd):
    from staryard.sources.tables import read_table

    fact = marts.fact_repo_activity(spark, odd)
    raw = read_table(spark, odd, "repo_activity_extract")
    sums = [F.sum(c) for c in ["number_of_forks", "number_of_commits", "number_of_closed_pull_requests"]]
    assert fact.count() == raw.count()
    assert tuple(fact.agg(*sums).first()) == tuple(raw.agg(*sums).first())
