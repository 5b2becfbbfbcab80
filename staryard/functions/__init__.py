"""Column expressions used across the warehouse (all JVM-side built-ins)."""

from staryard.functions.columns import (
    checked_cast,
    checked_int,
    checked_short,
    day_chunk,
    day_date,
    day_key,
    empty_as_null,
    is_missing,
    json_integer,
    json_text,
    label_or_unknown,
    minor_version,
    owner_or_unknown,
    path_part,
    repo_path,
    week_start,
)

__all__ = [
    "checked_cast",
    "checked_int",
    "checked_short",
    "day_chunk",
    "day_date",
    "day_key",
    "empty_as_null",
    "is_missing",
    "json_integer",
    "json_text",
    "label_or_unknown",
    "minor_version",
    "owner_or_unknown",
    "path_part",
    "repo_path",
    "week_start",
]
