"""Landed daily files: one gzip tab-separated file with a header per feed and day.

Files live at ``<root>/YYYY/MM/DD/<feed file>``.  Spark writes them through
its CSV writer (one task per new day, since each day is one file) into a
staging folder, and each finished file is then moved to its day's path.  Days
whose file already exists are skipped, so a rerun writes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staryard.sources import fs

# CSV settings shared by writer and reader: tab-separated, double quotes
# escaped by doubling, spaces kept.
TSV_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Marker the reader gives a quoted empty field, so it can be told from a bare
# empty field (NULL); it is turned back into '' right after parsing.  A text that
# begins with this character is written with one more in front.
_QUOTED_EMPTY = "\u0000"


def day_folder(day_id: int) -> str:
    s = f"{day_id:08d}"
    return f"{s[0:4]}/{s[4:6]}/{s[6:8]}"


def landed_file(root: str, day_id: int, file_name: str) -> str:
    return f"{root.rstrip('/')}/{day_folder(day_id)}/{file_name}"


def days_to_land(spark: SparkSession, root: str, file_name: str, days: list[int]) -> list[int]:
    """The days of ``days`` whose landed file does not exist yet (one metadata check per day)."""
    return sorted(d for d in days if not fs.exists(spark, landed_file(root, d, file_name)))


def export_daily_tsv(
    spark: SparkSession,
    df: DataFrame,
    root: str,
    file_name: str,
    header: list[str] | None = None,
    empty_as_blank: bool = False,
    days: list[int] | None = None,
) -> list[int]:
    """Land the rows of each new day as ``root/YYYY/MM/DD/file_name``; returns the days written.

    ``days`` lists the candidate days when the caller knows them (so the rows
    are computed once, by the write); otherwise they are read from ``df``
    (one small row per day).  Days whose file exists are skipped, and a day
    without rows gets no file.  ``header`` renames the columns in the header
    line (columns bind by position when read back).  NULL is written as an
    empty field and empty text as ``""``, unless ``empty_as_blank`` writes
    both as an empty field.
    """
    if days is None:
        days = [r["day_id"] for r in df.select("day_id").distinct().collect()]
    new_days = days_to_land(spark, root, file_name, days)
    if not new_days:
        return []
    out = df.where(F.col("day_id").isin(new_days)).select(
        *[
            F.when(F.col(name).startswith(_QUOTED_EMPTY), F.concat(F.lit(_QUOTED_EMPTY), name)).otherwise(F.col(name)).alias(name)
            if kind == "string"
            else name
            for name, kind in df.dtypes
        ]
    )
    if header:
        out = out.toDF(*header)
        day_col = header[0]
    else:
        day_col = "day_id"
    staging = f"{root.rstrip('/')}/_staging-{uuid.uuid4().hex[:12]}"
    writer = (
        out.withColumn("_day", F.col(day_col))
        .repartition("_day")
        .write.partitionBy("_day")
        .options(**TSV_OPTIONS)
        .option("compression", "gzip")
    )
    if empty_as_blank:
        writer = writer.option("emptyValue", "")
    writer.csv(staging)
    written = []
    for day in new_days:
        parts = fs.list_files(spark, f"{staging}/_day={day}", ".csv.gz")
        if not parts:
            continue
        if len(parts) != 1:
            raise RuntimeError(f"expected one file for day {day}, found {len(parts)}")
        target = landed_file(root, day, file_name)
        try:
            fs.rename(spark, parts[0], target)
        except Exception:
            if fs.exists(spark, target):
                continue  # another run landed this day first
            raise
        written.append(day)
    return written


def path_day(path: Column) -> Column:
    """``yyyyMMdd`` of a landed file's path (absolute URI accepted).

    Two layouts are read: ``YYYY/MM/DD/<feed>/<file>`` and a ``dt=yyyyMMdd``
    folder anywhere above the file.  Anything else gives NULL.
    """
    dated = r"(\d{4})/(\d{2})/(\d{2})/[^/]+/[^/]+$"
    from_folders = F.concat(
        F.regexp_extract(path, dated, 1), F.regexp_extract(path, dated, 2), F.regexp_extract(path, dated, 3)
    )
    from_dt = F.regexp_extract(path, r"/dt=(\d{8})/", 1)
    found = F.when(from_folders != "", from_folders).when(from_dt != "", from_dt)
    return found.try_cast("int")


def in_day_folder(path: Column, day: Column) -> Column:
    """Whether a landed file lies at ``YYYY/MM/DD/<feed>/<file>`` of this ``yyyyMMdd``; false for any other layout.

    It needs no pattern matching, so it is cheap enough for every row of a file.
    """
    text = day.cast("string")
    folder = F.concat(F.substring(text, 1, 4), F.lit("/"), F.substring(text, 5, 2), F.lit("/"), F.substring(text, 7, 2), F.lit("/"))
    return F.coalesce((F.length(text) == 8) & F.startswith(F.substring_index(path, "/", -5), folder), F.lit(False))


def day_from_path(df: DataFrame, column: str = "_path_day") -> DataFrame:
    """Add each row's day taken from its landed file's ``YYYY/MM/DD/`` path."""
    return df.withColumn(column, path_day(F.col("_metadata.file_path")))


def restore_text(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Turn the reader's quoted-empty marker back into '', and drop the extra character before texts that begin with it."""

    def restored(name: str) -> Column:
        col = F.col(name)
        return F.when(col.startswith(_QUOTED_EMPTY), F.substring(col, 2, 2**31 - 1)).otherwise(col).alias(name)

    return df.select(
        *[restored(f.name) if isinstance(f.dataType, T.StringType) else f.name for f in schema.fields],
        *[c for c in df.columns if c not in schema.fieldNames()],
    )


def tsv_read_options() -> dict[str, str]:
    """Reader options: fixed schema bound by position, header skipped, short rows fail, quoted text may hold line breaks."""
    return {**TSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST", "enforceSchema": "true", "emptyValue": _QUOTED_EMPTY}


def read_daily_tsv(spark: SparkSession, glob: str, schema: T.StructType) -> DataFrame:
    """Typed batch read of landed files with each row's day taken from its path (``_path_day``); empty if no file matches."""
    if not fs.any_match(spark, glob):
        return spark.createDataFrame([], T.StructType([*schema.fields, T.StructField("_path_day", T.IntegerType())]))
    raw = spark.read.schema(schema).options(**tsv_read_options()).csv(glob)
    return restore_text(day_from_path(raw), schema)
