"""Data-quality profiles: row counts, NULL counts and repeated keys.

Profiles never block a load; they are returned as DataFrames so that a job
can log, store or assert on them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_profile(df: DataFrame) -> DataFrame:
    """One row holding, under each column's own name, the number of NULLs in it.

    Empty text is not NULL.  An empty input gives zeros.
    """
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])


def duplicate_key_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row, ``repeated_keys``: key values occurring on more than one row (NULL is a value)."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(F.count_if(F.col("_n") > 1).alias("repeated_keys"))


def column_profile(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Long-form profile: one row per column of ``df``.

    Columns: table_name, column_name, row_count, null_count, repeated_ids,
    where repeated_ids counts values of ``key`` that occur on more than one
    row and is the same on every row.  Computed as two stacked
    aggregations (per key, then overall), each with a partial map-side step.
    """
    cols = df.columns
    per_key = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(cols)],
    )
    totals = per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count_if(F.col("_n") > 1).alias("repeated_ids"),
        *[F.coalesce(F.sum(f"_null_{i}"), F.lit(0)).cast("bigint").alias(f"_null_{i}") for i in range(len(cols))],
    )
    per_column = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_null_{i}").alias("null_count")) for i, c in enumerate(cols)])
    ).alias("_c")
    return totals.select(F.lit(table_name).alias("table_name"), "row_count", "repeated_ids", per_column).select(
        "table_name",
        F.col("_c.column_name").alias("column_name"),
        "row_count",
        F.col("_c.null_count").alias("null_count"),
        "repeated_ids",
    )
