"""Selecting deliveries (batches) of a feed by their arrival time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def wall_clock(time: dt.datetime) -> Column:
    """A time without zone as a literal, the same in every session time zone."""
    return F.lit(time.isoformat(sep=" ")).cast("timestamp_ntz")


def latest_batch(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` equals the greatest ``col`` of the whole table.

    This is the newest delivery of the table, not the newest row per key: a
    key absent from that delivery is absent from the result.  The maximum
    is a scalar subquery, so the plan stays lazy.
    """
    newest = df.select(F.max(col)).scalar()
    return df.filter(F.col(col) == newest)


def batches_since(df: DataFrame, col: str, since: dt.datetime | None) -> DataFrame:
    """Rows whose ``col`` is strictly greater than ``since``; every row when ``since`` is None."""
    if since is None:
        return df
    return df.filter(F.col(col) > wall_clock(since))
