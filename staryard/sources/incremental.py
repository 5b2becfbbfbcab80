"""Incremental loading of landed files into partitioned raw tables.

A file stream over the landing folder appends each new file's rows exactly
once to a Parquet table partitioned by day; the stream's checkpoint remembers
the files already read, so a rerun adds nothing and a restart after a stop
neither loses nor repeats a file.  The Parquet sink commits each batch in its
own log, and readers of the table only see committed files.

The table's location and checkpoint are keyed by a hash of the feed's schema
and read options.  When that definition changes, the next run starts a new
location and checkpoint, reads every landed file once under the new
definition, and only then points readers at it.

Rows without a required name can be set aside: the stream writes them into
folders of their own, committed together with the other rows of the batch, and
readers of the table don't see them.  Days that were replaced after loading are
read from their replacement (see ``replaced_days``).
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staryard.functions import is_missing
from staryard.sources import fs
from staryard.sources.landing import in_day_folder, path_day, restore_text, tsv_read_options
from staryard.sources.replaced_days import SET_ASIDE, with_replaced_days

# Files older than this, relative to the newest file seen, would be skipped by
# the file stream; a late file with an old modification time must still load.
MAX_FILE_AGE = "36500d"


def definition_hash(schema: T.StructType, options: dict[str, str]) -> str:
    text = json.dumps({"schema": schema.jsonValue(), "options": sorted(options.items())}, sort_keys=True)
    return hashlib.sha256(text.encode("utf-8")).hexdigest()[:16]


def _with_checked_day(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Rows keyed by their file's day; a row whose ``day_id`` differs from it fails the load.

    The path is parsed only for rows that the plain comparison of folders doesn't settle.
    """
    path, day = F.col("_metadata.file_path"), F.col("day_id")
    checked = F.when(in_day_folder(path, day), day).when(path_day(path) == day, day).otherwise(
        F.raise_error(F.concat(F.lit("row day differs from its file's day: "), path))
    )
    out = restore_text(df.withColumn("_checked_day", checked), schema)
    return out.select(*[c for c in schema.fieldNames() if c != "day_id"], F.col("_checked_day").alias("day_id"))


def load_new_files(
    spark: SparkSession,
    landing_glob: str,
    schema: T.StructType,
    table_path: str,
    checkpoint: str,
    options: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
    required: list[str] | None = None,
) -> None:
    """Append the rows of landed files not loaded before to ``table_path`` (partitioned by day).

    Runs the stream until every available file is processed, then stops.  With
    ``required``, rows in which one of these columns is NULL or empty are set aside.
    """
    opts = {**tsv_read_options(), **(options or {}), "maxFileAge": MAX_FILE_AGE}
    if max_files_per_trigger:
        opts["maxFilesPerTrigger"] = str(max_files_per_trigger)
    stream = spark.readStream.schema(schema).options(**opts).csv(landing_glob)
    rows, folders = _with_checked_day(stream, schema), ["day_id"]
    if required:
        rows, folders = rows.withColumn(SET_ASIDE, is_missing(*required).cast("int")), [SET_ASIDE, "day_id"]
    query = (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy(*folders)
        .trigger(availableNow=True)
        .start(table_path)
    )
    query.awaitTermination()


def read_raw_table(spark: SparkSession, table_path: str, schema: T.StructType, set_aside: bool = False) -> DataFrame:
    """A loaded raw table in its schema's column order (only committed files are read), or the rows set aside by its load."""
    stored = spark.read.parquet(table_path)
    if SET_ASIDE in stored.columns:
        stored = stored.where(F.col(SET_ASIDE) == int(set_aside))
    elif set_aside:
        stored = stored.limit(0)
    return stored.select(*schema.fieldNames())


def _current_file(table_root: str) -> str:
    return f"{table_root.rstrip('/')}/_current"


def current_definition(spark: SparkSession, table_root: str) -> str | None:
    """Hash of the definition readers use, or None before the first complete load."""
    names = [n.split("/")[-1] for n in fs.list_files(spark, _current_file(table_root))]
    if not names:
        return None
    return fs.read_text(spark, f"{_current_file(table_root)}/{max(names)}").strip()


def reload_on_change(
    spark: SparkSession,
    landing_glob: str,
    schema: T.StructType,
    table_root: str,
    options: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
    required: list[str] | None = None,
) -> str:
    """Load new files under the current definition; a changed definition reloads every file once.

    Returns the location readers should use.  Readers switch to a new
    definition's table only after all of its files are loaded.
    """
    opts = options or {}
    digest = definition_hash(schema, {**tsv_read_options(), **opts, **({SET_ASIDE: ",".join(required)} if required else {})})
    table_path = f"{table_root.rstrip('/')}/def-{digest}"
    checkpoint = f"{table_root.rstrip('/')}/_checkpoints/def-{digest}"
    load_new_files(spark, landing_glob, schema, table_path, checkpoint, opts, max_files_per_trigger, required)
    if current_definition(spark, table_root) != digest:
        existing = fs.list_files(spark, _current_file(table_root))
        seq = len(existing) + 1
        fs.write_text(spark, f"{_current_file(table_root)}/{seq:08d}", digest)
    return table_path


def read_current(spark: SparkSession, table_root: str, schema: T.StructType, set_aside: bool = False) -> DataFrame:
    """The raw table under the definition readers currently use, with replaced days; or the rows set aside from it."""
    digest = current_definition(spark, table_root)
    if digest is None:
        raise FileNotFoundError(f"no loaded table under {table_root}")
    loaded = read_raw_table(spark, f"{table_root.rstrip('/')}/def-{digest}", schema, set_aside)
    return with_replaced_days(spark, table_root, loaded, set_aside)
