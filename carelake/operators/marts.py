"""Helpers for joined detail tables and KPI summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rounded_avg(c: str | Column, scale: int = 2) -> Column:
    """Mean ignoring NULLs, rounded half-up to ``scale`` places; NULL when no value."""
    return F.round(F.avg(c), scale)


def rounded_money_avg(c: str | Column) -> Column:
    """Mean of amounts with two places, none negative, rounded half-up to cents from the exact sum.

    The mean of decimals is rounded to more places first, which can lift one
    just below half a cent.
    """
    cents = (F.sum(c) * 100).cast("bigint")
    amounts = F.count(c)
    return F.when(amounts > 0, F.floor(F.call_function("div", 2 * cents + amounts, 2 * amounts)) / 100)


def count_equal(c: str | Column, value: object) -> Column:
    """Number of rows whose ``c`` equals ``value``."""
    col = F.col(c) if isinstance(c, str) else c
    return F.count_if(col == F.lit(value))


def top_n(df: DataFrame, n: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based position in ``rank_col``.

    ``orderBy().limit()`` becomes a partial top-n per partition followed by
    a merge of at most ``n`` rows per partition, so nothing but the winners
    is shuffled; the numbering then runs over those ``n`` rows only.
    """
    winners = df.orderBy(*order).limit(n)
    return winners.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
