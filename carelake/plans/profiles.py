"""Profiles of the claim feed for any period, from summaries stored per delivery.

A summary holds exact counts, a sketch of the distinct patients and one of the
claimed amounts.  Sketches of deliveries merge into those of a month, a quarter
or the whole feed, so no claim row is read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions import parse_amount
from carelake.sources.lake import Lake
from carelake.sources.tables import read_source

SUMMARIES = "claim_delivery_summaries"
DISTINCT_SIZE = 14  # 2**14 registers: a standard error of 0.8 %
QUANTILE_SIZE = 1_000  # positions within about 0.3 % of the number of values


def summarize_deliveries(claims: DataFrame) -> DataFrame:
    """One summary per delivery (``arrived_at``)."""
    return claims.groupBy("arrived_at").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("patient_id").isNull()).alias("null_patients"),
        F.hll_sketch_agg("patient_id", DISTINCT_SIZE).alias("patients"),
        F.kll_sketch_agg_double(parse_amount("claim_amount").cast("double"), QUANTILE_SIZE).alias("amounts"),
    )


def refresh_summaries(lake: Lake, claims: DataFrame) -> DataFrame:
    """Summarise the deliveries that have no stored summary yet; returns all summaries."""
    known = lake.read_if_exists("gold", SUMMARIES)
    new = claims if known is None else claims.join(known.select("arrived_at"), "arrived_at", "left_anti")
    if known is None or not new.isEmpty():
        summaries = summarize_deliveries(new)
        lake.overwrite(summaries if known is None else known.unionByName(summaries), "gold", SUMMARIES)
    return lake.read("gold", SUMMARIES)


def profile_by_period(summaries: DataFrame) -> DataFrame:
    """Deliveries, rows, patients (estimated) and amounts (approximate quantiles) per month, quarter and overall."""
    periods = [F.struct(F.lit(unit).alias("period"), F.trunc("arrived_at", unit).alias("since")) for unit in ("month", "quarter")]
    periods.append(F.struct(F.lit("all").alias("period"), F.lit(None).cast("date").alias("since")))
    merged = summaries.select("*", F.inline(F.array(*periods))).groupBy("period", "since").agg(
        F.to_date(F.min("arrived_at")).alias("first_day"),
        F.count(F.lit(1)).alias("deliveries"),
        F.sum("row_count").alias("row_count"),
        F.sum("null_patients").alias("null_patients"),
        F.hll_sketch_estimate(F.hll_union_agg("patients")).alias("patients"),
        F.kll_merge_agg_double("amounts").alias("amounts"),
    )
    has_amounts = F.kll_sketch_get_n_double("amounts") > 0
    quantiles = [F.when(has_amounts, F.kll_sketch_get_quantile_double("amounts", F.lit(q))).alias(name) for name, q in (("p50", 0.5), ("p99", 0.99))]
    start = F.coalesce("since", "first_day").alias("period_start")
    return merged.select("period", start, "deliveries", "row_count", "null_patients", "patients", *quantiles)


def claim_profile_by_period_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_by_period(refresh_summaries(Lake.in_scratch(spark, "profiles"), read_source(spark, data_dir, "claim_feed")))
