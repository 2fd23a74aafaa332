"""Object-key and manifest rules as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MIB = 1048576


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_hidden_key(key: str | Column = "key") -> Column:
    """True when any '/'-separated segment starts with '.' or '_'."""
    return _c(key).rlike(r"(^|/)[._]")


def size_mb(size: str | Column = "size") -> Column:
    """Bytes as MiB rounded to one decimal, ties to even (262144 bytes -> 0.2)."""
    return F.bround(_c(size).cast("double") / F.lit(float(MIB)), 1)


def top_prefix(key: str | Column = "key") -> Column:
    """The key up to its first '/', or the whole key when it has none."""
    return F.split(_c(key), "/", 2).getItem(0)


# Reasons a landing request is rejected, in the order they are tested.
REJECT_REASONS = [
    "null_url",
    "empty_key",
    "padded_key",
    "absolute_key",
    "parent_segment",
    "hidden_key",
    "conflicting_url",
]


def key_reason(url: str | Column = "url", key: str | Column = "key") -> Column:
    """First per-row reason to reject a request, ignoring URL conflicts; null if none."""
    k = _c(key)
    segments = F.split(k, "/")
    return (
        F.when(_c(url).isNull(), F.lit("null_url"))
        .when(k == "", F.lit("empty_key"))
        .when(k != F.regexp_replace(k, r"^\s+|\s+$", ""), F.lit("padded_key"))
        .when(k.startswith("/"), F.lit("absolute_key"))
        .when(F.array_contains(segments, ".."), F.lit("parent_segment"))
        .when(is_hidden_key(k), F.lit("hidden_key"))
    )
