"""Daily counts maintained from a log read as a stream.

Each micro-batch is reduced to partial daily counts (one row per group of
the batch) and written to a fresh folder ``<sink>/batch=<id>/run=<uuid>``;
a create-only marker ``<sink>/_committed/batch=<id>`` then names the folder
that holds the batch.  A batch replayed after a stop finds
its marker and writes nothing, and a folder left by a run that stopped
before its marker is never read, so the result is exactly once without
deleting anything and without keeping every group in streaming state.
Reading the counts sums the partials per group, which is associative, so any
order and any batch sizes give the same totals.  The shard ``day_id`` decides
the day, so late rows are never dropped by a watermark.

:func:`compact` folds the partials of every committed batch up to a given id
into one snapshot, which counts once a create-only marker
``<sink>/_snapshots/upto=<id>`` names its folder; reads then take the newest
snapshot plus only the batches after it, so the work of a read stays
proportional to the data, not to the number of batches run so far.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staryard.operators import extract
from staryard.sources import fs
from staryard.sources.incremental import MAX_FILE_AGE
from staryard.sources.tables import table_path

DOWNLOAD_KEYS = extract.DOWNLOAD_GROUP
REPO_KEYS = extract.REPO_GROUP


def _committed_root(sink: str) -> str:
    return f"{sink.rstrip('/')}/_committed"


def _marked_ids(spark: SparkSession, folder: str) -> list[int]:
    """Ids of the markers ``<name>=<id>`` in a folder."""
    return sorted(int(path.rsplit("=", 1)[1]) for path in fs.list_files(spark, folder))


def committed_batches(spark: SparkSession, sink: str) -> list[int]:
    return _marked_ids(spark, _committed_root(sink))


def _partial_writer(sink: str, reduce: Callable[[DataFrame], DataFrame]):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        marker = f"{_committed_root(sink)}/batch={batch_id}"
        if fs.exists(spark, marker):
            return  # a replay of a batch whose partials are already committed
        run = f"batch={batch_id}/run={uuid.uuid4().hex[:12]}"
        reduce(batch).write.parquet(f"{sink.rstrip('/')}/{run}")
        fs.write_text(spark, marker, run)

    return write


def run_stream(stream: DataFrame, reduce: Callable[[DataFrame], DataFrame], sink: str, checkpoint: str) -> None:
    """Process everything available in ``stream`` into partial counts under ``sink``, then stop."""
    query = (
        stream.writeStream.foreachBatch(_partial_writer(sink, reduce))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def log_stream(spark: SparkSession, folder: str, file_glob: str, schema: T.StructType,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet log folder read as a stream of its files matching ``file_glob``."""
    return _file_stream(spark, schema, max_files_per_trigger).option("pathGlobFilter", file_glob).parquet(folder)


def table_stream(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """A Parquet table read as a stream, be it stored as one file or as a folder of files."""
    path = table_path(tables_dir, name)
    if fs.is_dir(spark, path):
        return _file_stream(spark, schema).parquet(path)
    return log_stream(spark, tables_dir, f"{name}.parquet", schema)


def _file_stream(spark: SparkSession, schema: T.StructType, max_files_per_trigger: int | None = None):
    # A late file with an old modification time must be read too.
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader


def partial_download_counts(batch: DataFrame) -> DataFrame:
    return extract.daily_download_counts(batch)


def partial_repo_sums(batch: DataFrame) -> DataFrame:
    """Per batch: sums per day, owner and repository before the positive-measure filter.

    The filter needs final totals, so it is applied when the partials are read.
    """
    measures = extract.event_measures(extract.filter_event_types(batch)).withColumnRenamed("owner", "user")
    return measures.groupBy(*REPO_KEYS).agg(
        F.sum("forks").alias("number_of_forks"),
        F.sum("commits").alias("number_of_commits"),
        F.sum("closed").alias("number_of_closed_pull_requests"),
    )


DOWNLOAD_MEASURES = ["number_of_downloads"]
REPO_MEASURES = extract.MEASURES


def _snapshot_root(sink: str) -> str:
    return f"{sink.rstrip('/')}/_snapshots"


def latest_snapshot(spark: SparkSession, sink: str) -> int | None:
    """Id of the last batch folded into the newest snapshot, or None."""
    return max(_marked_ids(spark, _snapshot_root(sink)), default=None)


def _batch_partials(spark: SparkSession, sink: str, after: int | None, upto: int | None,
                    keys: list[str], measures: list[str]) -> DataFrame | None:
    folders = [f"{sink.rstrip('/')}/" + fs.read_text(spark, f"{_committed_root(sink)}/batch={b}")
               for b in committed_batches(spark, sink) if (after is None or b > after) and (upto is None or b <= upto)]
    if not folders:
        return None
    return spark.read.parquet(*folders).select(*keys, *measures)


def _partials(spark: SparkSession, sink: str, keys: list[str], measures: list[str],
              upto_batch: int | None = None) -> DataFrame | None:
    """The newest snapshot plus the partials of the committed batches after it (up to ``upto_batch``)."""
    upto = latest_snapshot(spark, sink)
    newer = _batch_partials(spark, sink, upto, upto_batch, keys, measures)
    parts = [] if newer is None else [newer]
    if upto is not None:
        folder = fs.read_text(spark, f"{_snapshot_root(sink)}/upto={upto}")
        parts.append(spark.read.parquet(f"{_snapshot_root(sink)}/{folder}").select(*keys, *measures))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _summed(parts: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    return parts.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])


def compact(spark: SparkSession, sink: str, keys: list[str], measures: list[str]) -> int | None:
    """Fold every committed batch into a new snapshot; returns its last batch id.

    Batches already folded stay on disk but are no longer read.
    """
    batches = committed_batches(spark, sink)
    if not batches:
        return None
    upto = max(batches)
    folded_upto = latest_snapshot(spark, sink)
    if folded_upto == upto:
        return upto
    folder = f"run-{uuid.uuid4().hex[:12]}"
    _summed(_partials(spark, sink, keys, measures, upto), keys, measures).write.parquet(f"{_snapshot_root(sink)}/{folder}")
    fs.write_text(spark, f"{_snapshot_root(sink)}/upto={upto}", folder)
    return upto


def current_totals(spark: SparkSession, sink: str, keys: list[str], measures: list[str]) -> DataFrame | None:
    """Snapshot and later committed partials summed per group; None before the first batch."""
    parts = _partials(spark, sink, keys, measures)
    return None if parts is None else _summed(parts, keys, measures)


def read_download_counts(spark: SparkSession, sink: str, log_schema: T.StructType) -> DataFrame:
    """Current daily download counts: snapshot and later committed partials summed per group."""
    parts = _partials(spark, sink, DOWNLOAD_KEYS, DOWNLOAD_MEASURES)
    if parts is None:
        return partial_download_counts(spark.createDataFrame([], log_schema))
    return _summed(parts, DOWNLOAD_KEYS, DOWNLOAD_MEASURES)


def read_repo_activity(spark: SparkSession, sink: str, log_schema: T.StructType) -> DataFrame:
    """Current daily repository activity: partials summed, then only active, named groups kept."""
    parts = _partials(spark, sink, REPO_KEYS, REPO_MEASURES)
    if parts is None:
        parts = partial_repo_sums(spark.createDataFrame([], log_schema))
    return extract.keep_active_groups(_summed(parts, REPO_KEYS, REPO_MEASURES))
