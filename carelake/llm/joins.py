"""Joins that keep the larger side in place while the other is small enough to copy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 500_000
BROADCAST_VALUES = 8_000_000


def small_side(rows: DataFrame, max_rows: int = BROADCAST_ROWS, values: Column | None = None) -> DataFrame:
    """``rows`` marked for broadcast if they are at most ``max_rows``; else unchanged, for a shuffled join.

    Counts ``rows``, so they should be stored or cheap to compute, and narrow.
    For rows that hold arrays ``values`` gives the length of these, whose sum
    is bounded too.
    """
    if rows.limit(max_rows + 1).count() > max_rows:
        return rows
    if values is not None and (rows.agg(F.sum(values)).first()[0] or 0) > BROADCAST_VALUES:
        return rows
    return F.broadcast(rows)
