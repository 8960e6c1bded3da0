"""Approximate per-group aggregates for very large claim volumes.

Sketch-based aggregates keep a fixed-size buffer per group, so their cost
does not grow with the number of distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_by(df: DataFrame, by: Sequence[str], col: str, rsd: float = 0.01, name: str = "approx_distinct") -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL ``col`` per group (relative std. error ``rsd``)."""
    return df.groupBy(*by).agg(F.approx_count_distinct(col, rsd).cast("bigint").alias(name))


def approx_quantiles_by(
    df: DataFrame, by: Sequence[str], col: str, probabilities: Sequence[float], accuracy: int = 10000, names: Sequence[str] | None = None
) -> DataFrame:
    """Greenwald-Khanna quantile estimates of ``col`` per group, one column per probability.

    The rank error is at most ``1 / accuracy`` of the group's row count.
    """
    names = list(names or [f"q{int(p * 100)}" for p in probabilities])
    q = F.percentile_approx(F.col(col).cast("double"), list(probabilities), accuracy)
    grouped = df.groupBy(*by).agg(F.count(col).alias("_n"), q.alias("_q"))
    return grouped.select(*by, "_n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def frequent_values(df: DataFrame, col: str, min_share: float, name: str = "rows") -> DataFrame:
    """Values of ``col`` holding at least ``min_share`` of the non-NULL rows, with their counts.

    The per-value counts are an aggregation with a map-side partial step,
    so each task ships one counter per value it saw; the total is a scalar
    subquery over the same counts.  Counts are exact, which is within any
    error bound an approximate heavy-hitter summary would allow.
    """
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(name))
    total = counts.select(F.sum(name)).scalar()
    return counts.filter(F.col(name) >= F.lit(min_share) * total).withColumn("share", F.col(name) / total)
