"""Keeping one row per key, and exact duplicate removal.

All operators here are aggregations with a map-side partial step
(``max`` / ``min`` over a struct), so a key holding a large share of the
rows is reduced on the map side before the shuffle instead of being sorted
inside one task, as a ``row_number`` window would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

_ROW = "_row"


def _others(df: DataFrame, exclude: Sequence[str]) -> list[str]:
    skip = set(exclude)
    return [c for c in df.columns if c not in skip]


def _unpack(grouped: DataFrame, keys: Sequence[str], columns: Sequence[str], field: str = _ROW) -> DataFrame:
    return grouped.select(*[F.col(f"{field}.{c}").alias(c) if c not in keys else F.col(c) for c in columns])


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``.

    Ties on ``order_col`` are broken by the remaining columns, so the choice
    is deterministic.  Rows with NULL ``order_col`` lose to any non-NULL one.
    """
    rest = _others(df, [*keys, order_col])
    grouped = df.groupBy(*keys).agg(F.max(F.struct(F.col(order_col), *[F.col(c) for c in rest])).alias(_ROW))
    return _unpack(grouped, keys, df.columns)


def earliest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """One row per key: the row with the least non-NULL ``order_col``."""
    rest = _others(df, [*keys, order_col])
    ordered = F.struct(F.col(order_col).isNull().alias("_null"), F.col(order_col), *[F.col(c) for c in rest])
    grouped = df.groupBy(*keys).agg(F.min(ordered).alias(_ROW))
    return _unpack(grouped, keys, df.columns)


def one_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key, chosen deterministically among the key's rows.

    Identical rows collapse to themselves; when a key's rows differ, the
    greatest row in column order wins, so the same input always gives the
    same choice and every value comes unchanged from one input row.
    """
    rest = _others(df, keys)
    if not rest:
        return df.select(*keys).distinct()
    grouped = df.groupBy(*keys).agg(F.max(F.struct(*[F.col(c) for c in rest])).alias(_ROW))
    return _unpack(grouped, keys, df.columns)


def more_than_one(keys: Sequence[str], what: str, data_type: DataType) -> Column:
    """Fails the query where it is evaluated, naming the key that has two different rows."""
    message = F.concat(F.lit(f"more than one distinct row for one {what}: "), F.to_json(F.struct(*keys)))
    return F.raise_error(message).cast(data_type)


def unique_per_key(df: DataFrame, keys: Sequence[str], what: str = "key") -> DataFrame:
    """Collapse identical rows and fail the query if a key still has two different rows.

    The check is lazy: it is part of the plan (``raise_error``) and fires when
    the result is computed, without a separate job.
    """
    rest = _others(df, keys)
    if not rest:
        return df.select(*keys).distinct()
    row = F.struct(*[F.col(c) for c in rest])
    grouped = df.groupBy(*keys).agg(F.min(row).alias("_lo"), F.max(row).alias(_ROW))
    fails = more_than_one(keys, what, grouped.schema[_ROW].dataType)
    checked = grouped.withColumn(_ROW, F.when(F.col("_lo").eqNullSafe(F.col(_ROW)), F.col(_ROW)).otherwise(fails))
    return _unpack(checked, keys, df.columns)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once; NULL equals NULL."""
    return df.distinct()


def struct_of(df: DataFrame, exclude: Sequence[str] = ()) -> Column:
    """A struct of every column except ``exclude``, for whole-row comparison."""
    return F.struct(*[F.col(c) for c in _others(df, exclude)])
