"""Compare a Spark query's rows with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

DOMAIN_TABLES = ["download_log", "repo_event_log", "download_extract", "repo_activity_extract", "country_names"]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in DOMAIN_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def diff(spark_df, tables_dir: str, sql: str, limit: int = 5) -> str | None:
    """None when both give the same multiset of rows over the same column names, else a description."""
    cols, expected = duckdb_rows(tables_dir, sql)
    if list(cols) != list(spark_df.columns):
        return f"columns differ: spark {spark_df.columns} vs sql {list(cols)}"
    got = normalise(spark_df.collect())
    want = normalise(expected)
    if got == want:
        return None
    extra = list((got - want).elements())[:limit]
    missing = list((want - got).elements())[:limit]
    return f"rows differ: {sum(got.values())} vs {sum(want.values())}; extra {extra}; missing {missing}"
