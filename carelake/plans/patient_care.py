"""Episodes of care, from claims and patient history that are stored side by side.

Claims are summed by patient, day, hospital and provider and stored in hash
buckets of the patient, as is the patient history.  Reports on patients then
read both without a shuffle, however many there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.operators.asof import match_version_in_force
from carelake.plans import claims, silver
from carelake.sources.lake import Lake
from carelake.sources.tables import read_source

EPISODE_GAP_DAYS = 30


def store_patient_days(lake: Lake, valid: DataFrame, buckets: int | None = None) -> DataFrame:
    """Store what each patient was billed per day, hospital and provider, clustered by patient; returns the table.

    Claims without a patient or date are left out.  A patient with very many
    claims has no more rows than days with a provider.
    """
    dated = valid.filter("patient_id IS NOT NULL AND claim_date IS NOT NULL")
    days = dated.groupBy("patient_id", "claim_date", "hospital_id", "provider_id").agg(
        F.count(F.lit(1)).alias("claims"), F.sum("claim_amount").alias("billed"), F.sum("approved_amount").alias("approved")
    )
    return lake.overwrite_clustered(days, "silver", "patient_days", "patient_id", buckets)


def store_plan_history(lake: Lake, history: DataFrame, buckets: int | None = None) -> DataFrame:
    """Store which plan each patient held from when to when, clustered by patient; returns the table."""
    plans = history.filter("patient_id IS NOT NULL").select("patient_id", "insurance_plan_id", "start_date", "end_date")
    return lake.overwrite_clustered(plans, "silver", "patient_plans", "patient_id", buckets)


def care_episodes(days: DataFrame, gap_days: int = EPISODE_GAP_DAYS) -> DataFrame:
    """One row per episode: claims of a patient with no more than ``gap_days`` from one date of service to the next.

    ``days`` are rows of :func:`store_patient_days`.  Hospitals and providers
    are gathered in sets, which an episode's distinct ones bound.
    """
    by_date = Window.partitionBy("patient_id").orderBy("claim_date")
    opens = F.coalesce(F.date_diff("claim_date", F.lag("claim_date").over(by_date)) > gap_days, F.lit(True))
    numbered = days.withColumn("opens", opens.cast("int")).withColumn("episode", F.sum("opens").over(by_date).cast("int"))
    total = lambda name: F.sum(name).cast("decimal(22,2)").alias(name)
    return numbered.groupBy("patient_id", "episode").agg(
        F.min("claim_date").alias("start_date"),
        F.max("claim_date").alias("end_date"),
        F.sum("claims").alias("claims"),
        F.size(F.collect_set("hospital_id")).cast("long").alias("hospitals"),
        F.size(F.collect_set("provider_id")).cast("long").alias("providers"),
        total("billed"),
        total("approved"),
    )


def episode_costs_by_plan(episodes: DataFrame, plans: DataFrame) -> DataFrame:
    """Episodes, their mean length in days and money per plan that the patient held when the episode began."""
    joined = match_version_in_force(episodes.withColumnRenamed("start_date", "began"), plans, "patient_id", "began")
    return joined.groupBy("v.insurance_plan_id").agg(
        F.count(F.lit(1)).alias("episodes"),
        F.avg(F.date_diff("f.end_date", "f.began") + 1).alias("avg_days"),
        F.sum("f.billed").cast("decimal(22,2)").alias("billed"),
        F.sum("f.approved").cast("decimal(22,2)").alias("approved"),
    )


def _patient_days(spark: SparkSession, data_dir: str, lake: Lake) -> DataFrame:
    feed = read_source(spark, data_dir, "claim_feed")
    return store_patient_days(lake, claims.current_valid_claims(feed, ("patient_id", "claim_date", "hospital_id", "provider_id")))


def patient_care_episodes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every patient's episodes of care, to compare their length, cost and hospitals."""
    return care_episodes(_patient_days(spark, data_dir, Lake.in_scratch(spark, "care")))


def episode_costs_by_plan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What episodes of care cost under each insurance plan, for premium reviews."""
    lake = Lake.in_scratch(spark, "care")
    plans = store_plan_history(lake, silver.patient_history_job(spark, data_dir, columns=()))
    return episode_costs_by_plan(care_episodes(_patient_days(spark, data_dir, lake)), plans)


# Reference SQL over the raw tables.
PATIENT_CARE_EPISODES_SQL = f"""
WITH valid AS (
    SELECT * FROM ({claims.CURRENT_VALID_CLAIMS_SQL}) WHERE patient_id IS NOT NULL AND claim_date IS NOT NULL
), days AS (
    SELECT DISTINCT patient_id, CAST(claim_date AS DATE) AS day FROM valid
), marked AS (
    SELECT *, CASE WHEN day - lag(day) OVER (PARTITION BY patient_id ORDER BY day) <= {EPISODE_GAP_DAYS} THEN 0 ELSE 1 END AS opens FROM days
), numbered AS (
    SELECT patient_id, day, sum(opens) OVER (PARTITION BY patient_id ORDER BY day) AS episode FROM marked
)
SELECT v.patient_id, episode, min(day), max(day), count(*), count(DISTINCT hospital_id), count(DISTINCT provider_id), sum(amt), sum(appr)
FROM valid v JOIN numbered n ON v.patient_id = n.patient_id AND CAST(v.claim_date AS DATE) = n.day
GROUP BY v.patient_id, episode
"""
