"""Landed daily files and incremental loads."""

import glob
import gzip
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from staryard.operators import dimensions as dims
from staryard.plans.warehouse import store_table
from staryard.sources.incremental import load_new_files, read_current, read_raw_table, reload_on_change
from staryard.sources.landing import export_daily_tsv, landed_file, read_daily_tsv
from staryard.sources.storage import write_columnar
from staryard.sources.tables import RAW_DOWNLOAD_SCHEMA, read_raw_downloads

FILE = "pypi/downloads-v2.csv.gz"

ROWS = [
    (20240101, "alpha", "0.2", None, "pip", 3),
    (20240101, "alpha", "0.2", "", "", 1),
    (20240101, 'quo"te', "  padded  ", "3.12", "a\tb", 2),
    (20240102, "beta", "1.0", "3.11", None, 7),
]


def _df(spark, rows=ROWS):
    return spark.createDataFrame(rows, RAW_DOWNLOAD_SCHEMA)


def test_round_trip_keeps_null_empty_quotes_and_spaces(spark, scratch):
    written = export_daily_tsv(spark, _df(spark), scratch, FILE)
    assert written == [20240101, 20240102]
    assert os.path.exists(landed_file(scratch, 20240101, FILE).replace("file:", ""))
    back = read_daily_tsv(spark, f"{scratch}/*/*/*/{FILE}", RAW_DOWNLOAD_SCHEMA)
    assert sorted((tuple(r)[:6] for r in back.collect()), key=repr) == sorted(ROWS, key=repr)
    assert {r["_path_day"] == r["day_id"] for r in back.collect()} == {True}


def test_export_skips_days_already_landed(spark, scratch):
    export_daily_tsv(spark, _df(spark), scratch, FILE)
    assert export_daily_tsv(spark, _df(spark), scratch, FILE) == []


def _load(spark, run, **kw):
    load_new_files(spark, f"{run}/landing/*/*/*/{FILE}", RAW_DOWNLOAD_SCHEMA, f"{run}/raw", f"{run}/cp", **kw)
    return read_raw_table(spark, f"{run}/raw", RAW_DOWNLOAD_SCHEMA)


def test_load_rerun_adds_nothing_and_late_old_file_loads(spark, scratch):
    export_daily_tsv(spark, _df(spark), f"{scratch}/landing", FILE)
    assert _load(spark, scratch).count() == 4
    assert _load(spark, scratch).count() == 4
    late = [(20231231, "gamma", "0.1", None, "pip", 5)]
    export_daily_tsv(spark, _df(spark, late), f"{scratch}/landing", FILE)
    path = landed_file(f"{scratch}/landing", 20231231, FILE)
    os.utime(path, (0, 0))
    table = _load(spark, scratch)
    assert table.count() == 5
    # Empty fields read back as NULL, quoted empty text as ''.
    assert table.where("day_id = 20240101 AND installer = ''").count() == 1
    assert table.where("day_id = 20240101 AND installer IS NULL").count() == 0


def test_loading_in_batches_equals_loading_at_once(spark, scratch):
    export_daily_tsv(spark, _df(spark), f"{scratch}/a/landing", FILE)
    export_daily_tsv(spark, _df(spark), f"{scratch}/b/landing", FILE)
    once = sorted((tuple(r) for r in _load(spark, f"{scratch}/a").collect()), key=repr)
    batched = sorted((tuple(r) for r in _load(spark, f"{scratch}/b", max_files_per_trigger=1).collect()), key=repr)
    assert once == batched


def test_short_row_fails_the_load(spark, scratch):
    folder = f"{scratch}/landing/2024/01/05/pypi"
    os.makedirs(folder)
    # A made-up file whose second row lacks a field.
    text = "day_id\tproject\tproject_version\tpython_version\tinstaller\tnumber_of_downloads\n"
    text += "20240105\ta\t1\t3.12\tpip\t1\n20240105\ta\t1\t3.12\t1\n"
    with gzip.open(f"{folder}/downloads-v2.csv.gz", "wt") as f:
        f.write(text)
    with pytest.raises(Exception):
        _load(spark, scratch)


def test_changed_definition_reloads_every_file_once(spark, scratch):
    export_daily_tsv(spark, _df(spark), f"{scratch}/landing", FILE)
    glob = f"{scratch}/landing/*/*/*/{FILE}"
    first = reload_on_change(spark, glob, RAW_DOWNLOAD_SCHEMA, f"{scratch}/raw")
    again = reload_on_change(spark, glob, RAW_DOWNLOAD_SCHEMA, f"{scratch}/raw")
    assert first == again
    assert read_current(spark, f"{scratch}/raw", RAW_DOWNLOAD_SCHEMA).count() == 4
    changed = reload_on_change(spark, glob, RAW_DOWNLOAD_SCHEMA, f"{scratch}/raw", options={"encoding": "UTF-8"})
    assert changed != first
    assert read_current(spark, f"{scratch}/raw", RAW_DOWNLOAD_SCHEMA).count() == 4


def test_changed_schema_reloads(spark, scratch):
    export_daily_tsv(spark, _df(spark), f"{scratch}/landing", FILE)
    glob = f"{scratch}/landing/*/*/*/{FILE}"
    reload_on_change(spark, glob, RAW_DOWNLOAD_SCHEMA, f"{scratch}/raw")
    wider = T.StructType(RAW_DOWNLOAD_SCHEMA.fields[:-1] + [T.StructField("number_of_downloads", T.LongType())])
    reload_on_change(spark, glob, wider, f"{scratch}/raw")
    table = read_current(spark, f"{scratch}/raw", wider)
    assert table.count() == 4
    assert dict(table.dtypes)["number_of_downloads"] == "bigint"


def test_path_day_layouts(spark):
    from pyspark.sql import functions as F

    from staryard.sources.landing import path_day

    paths = ["file:/x/2024/03/01/pypi/downloads-v2.csv.gz", "s3a://b/feed/dt=20240302/part-0.csv.gz",
             "file:/x/other/file.csv.gz"]
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    assert [r["d"] for r in df.select(path_day(F.col("p")).alias("d")).collect()] == [20240301, 20240302, None]


def test_data_sets_are_compressed_and_dimensions_lie_in_id_order(spark, sf001, scratch):
    raw = read_raw_downloads(spark, sf001)
    write_columnar(raw, f"{scratch}/data_set")
    files = glob.glob(f"{scratch}/data_set/*.parquet")
    columns = [pq.ParquetFile(f).metadata.row_group(0).column(0) for f in files if pq.ParquetFile(f).metadata.num_row_groups]
    assert columns and {c.compression for c in columns} == {"ZSTD"}
    versions = dims.dim_project_version(dims.project_versions(raw, dims.dim_project(raw)))
    for name, dim in {"project": dims.dim_project(raw), "project_version": versions}.items():
        store_table(name, dim, scratch)
        parts = [pq.read_table(f)[f"{name}_id"].to_pylist() for f in sorted(glob.glob(f"{scratch}/{name}/*.parquet"))]
        ids = [i for part in parts for i in part]
        assert ids == sorted(ids) == list(range(1, len(ids) + 1))


def test_day_folder_is_told_without_parsing_the_path(spark):
    from pyspark.sql import functions as F

    from staryard.sources.landing import in_day_folder, path_day

    rows = [("file:/a/2024/03/01/pypi/x.gz", 20240301), ("file:/a/2024/03/01/pypi/x.gz", 20240302),
            ("file:/a/2024/03/01/x.gz", 20240301), ("file:/a/2024/03/01/b/pypi/x.gz", 20240301),
            ("file:/a/dt=20240302/x.gz", 20240302), ("file:/a/2024/03/01/pypi/x.gz", None), ("x.gz", 7)]
    df = spark.createDataFrame(rows, "p string, d int")
    found = [tuple(r) for r in df.select(in_day_folder(F.col("p"), F.col("d")), path_day(F.col("p")) == F.col("d")).collect()]
    assert [r[0] for r in found] == [True] + [False] * 6
    assert found[0][1]  # where the folder fits, the parsed day does too
    assert found[4][1]  # the other layout is left to parsing


def test_load_parses_no_path_of_a_row_in_its_day_folder(spark, scratch, monkeypatch):
    from pyspark.sql import functions as F

    from staryard.sources import incremental

    export_daily_tsv(spark, _df(spark), scratch, FILE)
    parsed = F.raise_error(F.lit("path parsed")).cast("int")
    monkeypatch.setattr(incremental, "path_day", lambda path: parsed)
    load_new_files(spark, f"{scratch}/*/*/*/{FILE}", RAW_DOWNLOAD_SCHEMA, f"{scratch}/raw", f"{scratch}/_checkpoint")
    assert read_raw_table(spark, f"{scratch}/raw", RAW_DOWNLOAD_SCHEMA).count() == len(ROWS)
