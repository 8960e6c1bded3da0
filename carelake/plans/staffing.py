"""The hospital staffing mart, kept up to date from the changes of each provider delivery.

Providers, their years of experience and departments are counted per pair of
hospital and specialty id.  A delivery adds its providers' new rows to these
counts and takes away their old ones, so no other provider is counted again.
The mart follows from the counts, whose number depends on hospitals and
specialties but not on providers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators.batches import wall_clock
from carelake.plans import silver
from carelake.plans.gold import HOSPITAL_GROUP
from carelake.sources.lake import Lake
from carelake.sources.tables import read_source

DELIVERY = "arrived_at"
PLACE = ("hospital_id", "specialty_id")
COUNTS = ("providers", "with_years", "years")
HISTORY, STATE, PROVIDERS = "hospital_summary_history", "hospital_staffing_counts", "hospital_staffing_providers"


def _signed_counts(providers: DataFrame, sign: int) -> DataFrame:
    years = F.col("years_experience").cast("bigint")
    return providers.select(
        *PLACE,
        F.lit(sign).cast("bigint").alias("providers"),
        F.when(years.isNotNull(), sign).otherwise(0).cast("bigint").alias("with_years"),
        (sign * F.coalesce(years, F.lit(0))).cast("bigint").alias("years"),
    )


def changed_counts(counts: DataFrame | None, before: DataFrame | None, delivered: DataFrame) -> DataFrame:
    """``counts`` after the ``delivered`` provider rows replaced those of the same providers in ``before``."""
    parts = _signed_counts(delivered, 1)
    if before is not None:
        replaced = before.join(delivered.select(silver.PROVIDER_KEY), silver.PROVIDER_KEY, "left_semi")
        parts = parts.union(_signed_counts(replaced, -1))
    if counts is not None:
        parts = parts.union(counts.select(*PLACE, *COUNTS))
    return parts.groupBy(*PLACE).agg(*[F.sum(c).alias(c) for c in COUNTS]).filter("providers > 0")


def summary_from_counts(counts: DataFrame, hospitals: DataFrame, specialties: DataFrame) -> DataFrame:
    """The hospital summary: groups and columns as ``gold.hospital_summary`` makes them from provider rows."""
    named = counts.alias("c").join(hospitals.alias("h"), F.col("c.hospital_id") == F.col("h.hospital_id"), "left")
    joined = named.join(specialties.alias("s"), F.col("c.specialty_id") == F.col("s.specialty_id"), "left")
    return joined.groupBy(*[F.col(f"h.{c}").alias(c) for c in HOSPITAL_GROUP]).agg(
        F.sum("c.providers").alias("total_providers"),
        F.round(F.try_divide(F.sum("c.years").cast("double"), F.sum("c.with_years")), 2).alias("avg_years_experience"),
        F.count_distinct("c.specialty_id").alias("total_departments"),
    )


def refresh_hospital_history(lake: Lake, bronze: DataFrame, hospitals: DataFrame, specialties: DataFrame) -> DataFrame:
    """The mart's state after every provider delivery (``arrived_at``), each delivery merged as one run.

    Deliveries merged before are skipped.  If one lands late, the states after
    it no longer hold and all are made anew.  Providers, counts and history of
    a run are stored as one step.
    """
    history = lake.read_if_exists("gold", HISTORY)
    landed = [r[0] for r in bronze.select(DELIVERY).distinct().orderBy(DELIVERY).collect()]
    merged = {r[0] for r in history.select(DELIVERY).distinct().collect()} if history is not None else set()
    pending = [d for d in landed if d not in merged]
    fresh = not merged or (pending and pending[0] < max(merged))
    for arrived in landed if fresh else pending:
        before, counts, history = (None if fresh else lake.read_if_exists("gold", t) for t in (PROVIDERS, STATE, HISTORY))
        delivery = bronze.filter(F.col(DELIVERY) == wall_clock(arrived)).drop("ingestion_time")
        counts = changed_counts(counts, before, silver.current_providers(delivery))
        summary = summary_from_counts(counts, hospitals, specialties).select(wall_clock(arrived).alias(DELIVERY), "*")
        lake.overwrite_together(
            "gold",
            {
                PROVIDERS: silver.current_providers(delivery, before),
                STATE: counts,
                HISTORY: summary if history is None else history.unionByName(summary),
            },
        )
        fresh = False
    return lake.read("gold", HISTORY)


def hospital_summary_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staffing of every hospital after each provider delivery, to show trends."""
    masters = (silver.silver_hospital_rows(spark, data_dir), silver.silver_specialty_rows(spark, data_dir))
    return refresh_hospital_history(Lake.in_scratch(spark, "staffing"), read_source(spark, data_dir, "provider_feed"), *masters)
