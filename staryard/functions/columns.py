"""Scalar column functions.

Each function returns a ``Column`` built only from Spark built-ins, so the
expressions stay inside whole-stage code generation and need no Python worker.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from staryard.config import DAY_CHUNKS, REPO_URL_PREFIX, UNKNOWN_OWNER

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1
SHORT_MIN = -(2**15)
SHORT_MAX = 2**15 - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def minor_version(c: Column | str) -> Column:
    """The leading ``X.Y`` of a version text, where X and Y are non-empty and dot-free.

    ``3.12.1`` gives ``3.12``, ``3.14rc1`` stays ``3.14rc1``, ``pypy3.10`` stays,
    and ``3`` or NULL give NULL (never the empty string).  A match is never
    empty, so an empty extract means no match.  (``regexp_extract`` and
    ``when`` rather than ``regexp_substr`` or ``nullif`` keep nested-field
    pruning at the Parquet scan.)
    """
    found = F.regexp_extract(_col(c), r"^[^.]+[.][^.]+", 0)
    return F.when(found != "", found)


def repo_path(c: Column | str, prefix: str = REPO_URL_PREFIX) -> Column:
    """Repository API URL with every occurrence of the API prefix removed."""
    return F.replace(_col(c), F.lit(prefix), F.lit(""))


def path_part(c: Column | str, index: int) -> Column:
    """Part ``index`` of a ``owner/name`` path split on ``/``.

    Part 0 is the owner (the whole path without a slash), part 1 the repository
    (NULL when the path has no slash).  Empty parts stay ``''``.
    """
    return F.get(F.split(_col(c), "/", -1), index)


def json_text(c: Column | str, path: str) -> Column:
    """A JSON field as text; malformed or cut-off JSON gives NULL."""
    return F.get_json_object(_col(c), path)


def json_integer(c: Column | str, path: str) -> Column:
    """A JSON field as a 64-bit integer; a quoted number counts, anything else is NULL."""
    return F.get_json_object(_col(c), path).try_cast("bigint")


# Value range of each narrowing cast.
_RANGES = {"int": (INT_MIN, INT_MAX), "smallint": (SHORT_MIN, SHORT_MAX)}


def checked_cast(c: Column | str, to: str, what: str = "value") -> Column:
    """Cast to ``int`` or ``smallint``, failing the job on overflow whatever the ANSI setting.

    Other target types (such as ``string`` for ids shown as text) cast plainly.
    """
    c = _col(c)
    if to not in _RANGES:
        return c.cast(to)
    lo, hi = _RANGES[to]
    return F.when(c.isNull() | c.between(lo, hi), c.cast(to)).otherwise(
        F.raise_error(F.concat(F.lit(f"{what} exceeds the {to} range: "), c.cast("string")))
    )


def checked_int(c: Column | str, what: str = "value") -> Column:
    """Narrow to int, failing the job on overflow."""
    return checked_cast(c, "int", what)


def checked_short(c: Column | str, what: str = "key") -> Column:
    """Narrow to smallint, failing the job on overflow."""
    return checked_cast(c, "smallint", what)


def day_key(c: Column | str) -> Column:
    """A date (or UTC timestamp) as the integer ``yyyyMMdd``."""
    c = _col(c)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def day_date(c: Column | str) -> Column:
    """The integer ``yyyyMMdd`` as a date."""
    return F.to_date(_col(c).cast("string"), "yyyyMMdd")


def day_chunk(c: Column | str, chunks: int = DAY_CHUNKS) -> Column:
    """Chunk number 0..chunks-1 of a ``day_id``; equal days share a chunk."""
    return F.pmod(_col(c), F.lit(chunks)).cast("smallint")


def week_start(c: Column | str) -> Column:
    """The Monday of the ISO week holding a date."""
    c = _col(c)
    return F.date_sub(c, F.weekday(c))


def empty_as_null(c: Column | str) -> Column:
    """Empty text becomes NULL (how the daily files carry an unknown value)."""
    c = _col(c)
    return F.when(c != "", c)


def is_missing(*columns: str) -> Column:
    """Whether any of the text columns is NULL or empty."""
    return reduce(or_, (F.coalesce(F.col(c) == "", F.lit(True)) for c in columns))


def label_or_unknown(c: Column | str, label: str) -> Column:
    """The text, or ``label`` when it is NULL or empty."""
    return F.coalesce(empty_as_null(c), F.lit(label))


def owner_or_unknown(c: Column | str) -> Column:
    """Repository owner, or ``Unknown`` when NULL or empty."""
    return label_or_unknown(c, UNKNOWN_OWNER)
