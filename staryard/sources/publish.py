"""Versioned publishing of warehouse tables.

All tables of a run are written under a new version folder, audited there,
and only then marked published by creating the version's marker file, the
last step of the run.  Readers resolve the newest marked version once and
read every table from it, so they see either the old warehouse or the new
one, never a mix, and a failed audit leaves the previous version in place.

A version can build on an earlier one: a file written into its folder at the
start lists the folders that hold each table's earlier rows.  Reading such a
table gives those rows and the version's own.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from staryard.sources import fs

MARKER = "_PUBLISHED"
RESERVED = "_RESERVED"
PARTS = "_PARTS"
_PREFIX = "v"


class AuditFailed(RuntimeError):
    """Raised when integrity checks find violations; nothing is published."""


def _version_name(seq: int) -> str:
    return f"{_PREFIX}{seq:08d}"


def _seqs(spark: SparkSession, root: str) -> list[int]:
    out = []
    for name in fs.list_dirs(spark, root):
        if name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit():
            out.append(int(name[len(_PREFIX):]))
    return sorted(out)


def new_version(spark: SparkSession, root: str, attempts: int = 20) -> str:
    """Reserve the next version folder under ``root`` and return its path.

    The reservation is a file created only if absent, so two runs starting at
    once never share a version: the loser moves on to the next number.
    """
    seqs = _seqs(spark, root)
    seq = (seqs[-1] if seqs else 0) + 1
    for _ in range(attempts):
        path = f"{root.rstrip('/')}/{_version_name(seq)}"
        try:
            fs.write_text(spark, f"{path}/{RESERVED}", path)
            return path
        except Exception:
            seq += 1
    raise RuntimeError(f"could not reserve a version under {root}")


def published_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest version whose marker exists, or None."""
    for seq in reversed(_seqs(spark, root)):
        path = f"{root.rstrip('/')}/{_version_name(seq)}"
        if fs.exists(spark, f"{path}/{MARKER}"):
            return path
    return None


def table_parts(spark: SparkSession, version: str, table: str) -> list[str]:
    """The folders that hold a version's table, the version's own last."""
    own = f"{version.rstrip('/')}/{table}"
    listed = f"{version.rstrip('/')}/{PARTS}"
    earlier = json.loads(fs.read_text(spark, listed)) if fs.exists(spark, listed) else {}
    return [*earlier.get(table, []), own]


def build_on(spark: SparkSession, version: str, earlier: str, tables: list[str]) -> None:
    """Let ``version`` begin with the rows that another version holds of ``tables``."""
    fs.write_text(spark, f"{version.rstrip('/')}/{PARTS}", json.dumps({t: table_parts(spark, earlier, t) for t in tables}))


def read_published(spark: SparkSession, version: str, table: str) -> DataFrame:
    """One table of a resolved version."""
    first, *more = table_parts(spark, version, table)
    out = spark.read.parquet(first)
    for part in more:
        out = out.unionByName(spark.read.schema(out.schema).parquet(part))
    return out


def require_clean(report: DataFrame) -> None:
    """Raise :class:`AuditFailed` if a report (``check``, ``target``, ``violations``) counts any violation."""
    failed = report.where("violations > 0").limit(20).collect()
    if failed:
        detail = ", ".join(f"{r['check']} {r['target']}={r['violations']}" for r in failed)
        raise AuditFailed(f"audit found violations, version not published: {detail}")


def publish_snapshot(
    spark: SparkSession,
    root: str,
    write_tables: Callable[[str], None],
    audit: Callable[[str], DataFrame],
) -> str:
    """Write tables aside, audit them, and publish the version only if clean.

    ``write_tables(version_path)`` stores every table of the run under the
    version.  ``audit(version_path)`` returns the audit over the stored tables
    with a ``violations`` column.  The marker is created last; on violations
    :class:`AuditFailed` is raised and the marker is never written.
    """
    version = new_version(spark, root)
    write_tables(version)
    require_clean(audit(version))
    fs.write_text(spark, f"{version}/{MARKER}", version)
    return version
