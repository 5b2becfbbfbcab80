"""Streaming counts survive restarts; sketches stay inside their error bounds."""

import os

from pyspark.sql import functions as F

from staryard.operators import extract
from staryard.queries import logs
from staryard.sources.tables import read_table
from staryard.streaming import daily_counts as dc


def _split_log(spark, src, folder, parts):
    log = read_table(spark, src, "download_log")
    for i in range(parts):
        log.where(F.pmod(F.hash("timestamp", "day_id"), F.lit(parts)) == i).coalesce(1).write.parquet(
            f"{folder}/tmp{i}")
        (f,) = [n for n in os.listdir(f"{folder}/tmp{i}") if n.endswith(".parquet")]
        os.rename(f"{folder}/tmp{i}/{f}", f"{folder}/part{i}.parquet")
    return log


def test_stream_restarts_without_double_counting(spark, sf001, scratch):
    src = f"{scratch}/src"
    os.makedirs(src)
    log = _split_log(spark, sf001, src, 3)
    want = sorted((tuple(r) for r in extract.daily_download_counts(log).collect()), key=repr)
    schema = log.schema
    sink, cp = f"{scratch}/sink", f"{scratch}/cp"
    dc.run_stream(dc.log_stream(spark, src, "part0.parquet", schema), dc.partial_download_counts, sink, cp)
    # A folder left by a run that stopped before committing its batch is never read.
    spark.createDataFrame([(20240301, "ghost", "1", None, "pip", 1000)],
                          "day_id int, project string, project_version string, python_version string, "
                          "installer string, number_of_downloads bigint").write.parquet(f"{sink}/batch=1/run=stopped")
    # Replay the last batch as after a crash between the sink write and the commit.
    last = max(int(n) for n in os.listdir(f"{cp}/commits") if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(f"{cp}/commits/{name}"):
            os.remove(f"{cp}/commits/{name}")
    stream = dc.log_stream(spark, src, "part*.parquet", schema, max_files_per_trigger=1)
    dc.run_stream(stream, dc.partial_download_counts, sink, cp)
    got = sorted((tuple(r) for r in dc.read_download_counts(spark, sink, schema).collect()), key=repr)
    assert got == want


def test_approx_distinct_within_five_percent(spark, sf01):
    est = {r["day_id"]: r["distinct_projects"] for r in logs.approx_distinct_projects_per_day(spark, sf01).collect()}
    log = read_table(spark, sf01, "download_log").where(F.col("file.project").isNotNull())
    exact = {r["day_id"]: r["n"] for r in log.groupBy("day_id").agg(F.countDistinct("file.project").alias("n"))
             .collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_approx_top_projects_bounds(spark, sf01):
    out = logs.approx_top_projects(spark, sf01).collect()
    log = read_table(spark, sf01, "download_log")
    kept = extract.exclude_mirrors(
        log.select(F.col("file.project").alias("project"), F.col("details.installer.name").alias("installer"))
    ).where(F.col("project").isNotNull())
    exact = {r["project"]: r["count"] for r in kept.groupBy("project").count().collect()}
    n = sum(exact.values())
    assert len(out) <= 20
    assert [r["rank"] for r in out] == list(range(1, len(out) + 1))
    est = {r["project"]: r["est_downloads"] for r in out}
    assert all(abs(est[p] - exact[p]) <= 0.005 * n for p in est)
    assert {p for p, c in exact.items() if c >= 0.02 * n} <= est.keys()


def test_compaction_keeps_totals(spark, sf001, scratch):
    src = f"{scratch}/src"
    os.makedirs(src)
    log = _split_log(spark, sf001, src, 3)
    want = sorted((tuple(r) for r in extract.daily_download_counts(log).collect()), key=repr)
    sink, cp = f"{scratch}/sink", f"{scratch}/cp"
    schema = log.schema
    dc.run_stream(dc.log_stream(spark, src, "part0.parquet", schema), dc.partial_download_counts, sink, cp)
    first = dc.compact(spark, sink, dc.DOWNLOAD_KEYS, dc.DOWNLOAD_MEASURES)
    assert first == 0
    stream = dc.log_stream(spark, src, "part*.parquet", schema, max_files_per_trigger=1)
    dc.run_stream(stream, dc.partial_download_counts, sink, cp)
    got = sorted((tuple(r) for r in dc.read_download_counts(spark, sink, schema).collect()), key=repr)
    assert got == want
    assert dc.compact(spark, sink, dc.DOWNLOAD_KEYS, dc.DOWNLOAD_MEASURES) == 2
    got = sorted((tuple(r) for r in dc.read_download_counts(spark, sink, schema).collect()), key=repr)
    assert got == want
