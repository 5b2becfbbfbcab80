"""File-system helpers on the cluster's Hadoop file system.

Only metadata operations (exists, rename, mkdirs, listing of a few paths) run
on the Spark driver; data always moves through Spark jobs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def any_match(spark: SparkSession, glob: str) -> bool:
    """Whether at least one file or folder matches a glob pattern."""
    fs, p = _fs_and_path(spark, glob)
    return len(fs.globStatus(p) or []) > 0


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs_and_path(spark, path)
    fs.mkdirs(p)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move one file, creating the target's parent folder; fails if the target exists."""
    fs, s = _fs_and_path(spark, src)
    _, d = _fs_and_path(spark, dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def list_files(spark: SparkSession, folder: str, suffix: str = "") -> list[str]:
    """Plain files directly inside ``folder`` whose name ends with ``suffix``."""
    fs, p = _fs_and_path(spark, folder)
    if not fs.exists(p):
        return []
    return [
        st.getPath().toString()
        for st in fs.listStatus(p)
        if st.isFile() and st.getPath().getName().endswith(suffix)
    ]


def list_dirs(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folders directly inside ``folder``."""
    fs, p = _fs_and_path(spark, folder)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file (a marker); fails if it already exists."""
    fs, p = _fs_and_path(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs_and_path(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables a job writes, taken from ``spark.checkpoint.dir``.

    On a cluster this setting names storage all executors share, and a job
    fails rather than write to a machine-local folder.  Only a local session
    with the setting unset gets a local folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current is None:
        conf = spark.conf.get("spark.checkpoint.dir", None)
        if conf:
            sc.setCheckpointDir(conf)
        elif sc.master.startswith("local"):
            import tempfile

            sc.setCheckpointDir(tempfile.mkdtemp(prefix="staryard-"))
        else:
            raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
        current = sc.getCheckpointDir()
    return current


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared work root for one run of one job."""
    return f"{work_root(spark).rstrip('/')}/staryard/{name}-{uuid.uuid4().hex[:12]}"
