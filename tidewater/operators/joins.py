"""Join helpers whose broadcast decisions rest on a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension is broadcast only while it has at most this many rows.
BROADCAST_MAX_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when its row count is within ``max_rows``.

    The count is one small job over the dimension. Above the bound the frame
    is returned unmarked, so the planner falls back to a shuffled join
    (sort-merge, with adaptive skew handling) instead of shipping an
    unbounded table to every executor.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df
