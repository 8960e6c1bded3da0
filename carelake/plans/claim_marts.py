"""Claims combined with patient and provider history: star schema, research extract and hospital capacity."""

from __future__ import annotations

import os
import secrets
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.dates import age_years, month_start
from carelake.operators.asof import join_version_in_force
from carelake.plans import claims, gold, silver
from carelake.sources.lake import Lake, stored
from carelake.sources.tables import read_source

PSEUDONYM_SECRET_VARIABLE = "CARELAKE_PSEUDONYM_SECRET"
TOP_AGE = 90  # ages above 89 are reported as this one, since few people share them


class StarSchema(NamedTuple):
    """A claim fact table and the dimensions whose surrogate keys it holds."""

    facts: DataFrame
    patients: DataFrame
    providers: DataFrame


def with_surrogate_key(versions: DataFrame, name: str) -> DataFrame:
    """``versions`` with a unique number each, stored so that the numbers stay the same from here on."""
    return stored(versions.withColumn(name, F.monotonically_increasing_id()), name)


def with_version_key(facts: DataFrame, versions: DataFrame, entity: str) -> DataFrame:
    """``facts`` with ``<entity>_key`` and ``<entity>_version`` of the version in force on the date of service.

    Both are NULL for a fact without such a version.
    """
    key = f"{entity}_key"
    narrow = versions.select(f"{entity}_id", "start_date", "end_date", key, F.col("arrived_at").alias(f"{entity}_version"))
    return join_version_in_force(facts, narrow, f"{entity}_id", "claim_date").select("f.*", f"v.{key}", f"v.{entity}_version")


def claims_star_schema(valid: DataFrame, patients: DataFrame, providers: DataFrame) -> StarSchema:
    """Current valid claims that point to the patient and provider versions in force on their date of service.

    Surrogate keys belong to one build: the three tables are to be replaced together.
    """
    patients = with_surrogate_key(patients, "patient_key")
    providers = with_surrogate_key(providers, "provider_key")
    facts = with_version_key(with_version_key(valid, patients, "patient"), providers, "provider").select(
        "claim_id", "claim_date",
        "patient_id", "patient_key", "patient_version",
        "provider_id", "provider_key", "provider_version",
        "hospital_id", "claim_amount", "approved_amount", "patient_share", "claim_status",
    )
    return StarSchema(facts, patients, providers)


def pseudonym(identifier: Column, secret: str) -> Column:
    """A keyed hash of an id: equal for equal ids, NULL for NULL, and not to be guessed without ``secret``.

    The secret is part of the query plan, so event logs need the same protection.
    """
    inner = F.sha2(F.concat(F.lit(f"{secret}:inner:"), identifier.cast("string")), 256)
    return F.sha2(F.concat(F.lit(f"{secret}:outer:"), inner), 256)


def deidentified_claims(valid: DataFrame, patients: DataFrame, secret: str) -> DataFrame:
    """Claims for research: pseudonymous patients, ages up to 90 and years instead of dates.

    Gender and age come from the patient's active version; an age is that on
    the date of service.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    people = stored(gold.active_versions(patients).select("patient_id", "gender", "dob"), "research-patients")
    age = age_years(F.col("p.dob"), F.col("c.claim_date"))
    return valid.alias("c").join(people.alias("p"), F.col("c.patient_id") == F.col("p.patient_id"), "left").select(
        pseudonym(F.col("c.patient_id"), secret).alias("patient_key"),
        "p.gender",
        F.when(F.col("p.dob") <= F.col("c.claim_date"), F.least(age, F.lit(TOP_AGE))).cast("int").alias("age"),
        F.year("c.claim_date").alias("service_year"),
        "c.diagnosis_code", "c.claim_amount", "c.approved_amount", "c.claim_status",
    )


def hospital_capacity_by_month(valid: DataFrame, providers: DataFrame) -> DataFrame:
    """Providers employed at month end, their departments, and claims, per hospital and month with claims.

    Provider versions are counted by hospital, specialty and first and last
    month before they are spread over the months they cover, so the rows
    to spread do not grow with the number of providers.
    """
    load = stored(
        valid.filter(F.col("claim_date").isNotNull())
        .groupBy(month_start("claim_date").alias("month"), "hospital_id")
        .agg(F.count(F.lit(1)).alias("claims"), F.sum("claim_amount").alias("billed")),
        "monthly-claims",
    )
    months = load.select("month").distinct()
    # A version that ends in a month does not cover that month's last day.
    last = F.coalesce(F.add_months(month_start("end_date"), -1), load.select(F.max("month")).scalar())
    terms = providers.groupBy("hospital_id", "specialty_id", month_start("start_date").alias("first"), last.alias("last")).agg(
        F.count(F.lit(1)).alias("providers")
    )
    employed = (
        terms.filter(F.col("first") <= F.col("last"))
        .withColumn("month", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))))
        .join(months, "month", "left_semi")
        .groupBy("month", "hospital_id")
        .agg(F.sum("providers").alias("providers"), F.count_distinct("specialty_id").alias("departments"))
    )
    both = employed.unionByName(load, allowMissingColumns=True).groupBy("month", "hospital_id")
    total = lambda name: F.coalesce(F.sum(name), F.lit(0))
    return both.agg(
        total("providers").alias("providers"),
        total("departments").alias("departments"),
        total("claims").alias("claims"),
        total("billed").cast("decimal(22,2)").alias("billed"),
    ).withColumn("claims_per_provider", F.try_divide(F.col("claims").cast("double"), F.col("providers")))


# Jobs over a data folder -------------------------------------------------------------------------


def _valid_claims(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return claims.current_valid_claims(read_source(spark, data_dir, "claim_feed"), columns)


def _provider_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.provider_history(read_source(spark, data_dir, "provider_feed"))


def claims_star_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and register the claim facts and their patient and provider dimensions; returns the facts."""
    valid = _valid_claims(spark, data_dir, "patient_id", "provider_id", "hospital_id", "claim_date")
    star = claims_star_schema(valid, silver.patient_history_job(spark, data_dir), _provider_history(spark, data_dir))
    lake = Lake.in_scratch(spark, "star")
    lake.overwrite_together("gold", {"dim_patients": star.patients, "dim_providers": star.providers, "fact_claims": star.facts})
    return lake.read("gold", "fact_claims")


def deidentified_claims_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Research extract of the claims, with pseudonyms by the secret that CARELAKE_PSEUDONYM_SECRET holds.

    Without one a new secret is drawn, and pseudonyms cannot be linked to those of another run.
    """
    secret = os.environ.get(PSEUDONYM_SECRET_VARIABLE) or secrets.token_hex(32)
    valid = _valid_claims(spark, data_dir, "patient_id", "claim_date", "diagnosis_code")
    return deidentified_claims(valid, silver.patient_history_job(spark, data_dir, columns=("gender", "dob")), secret)


def hospital_capacity_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff against workload, to see which hospitals carry more claims per provider than others."""
    return hospital_capacity_by_month(_valid_claims(spark, data_dir, "hospital_id", "claim_date"), _provider_history(spark, data_dir))


# Reference SQL (DuckDB, raw tables as views under their own names) ---------------------------------

HOSPITAL_CAPACITY_BY_MONTH_SQL = f"""
WITH valid AS ({claims.CURRENT_VALID_CLAIMS_SQL}),
runs AS (SELECT DISTINCT provider_id, hospital_id, specialty_id, CAST(arrived_at AS DATE) AS day, arrived_at FROM provider_feed),
changes AS (
    SELECT * FROM runs
    WINDOW w AS (PARTITION BY provider_id ORDER BY arrived_at)
    QUALIFY row_number() OVER w = 1 OR hospital_id IS DISTINCT FROM lag(hospital_id) OVER w OR specialty_id IS DISTINCT FROM lag(specialty_id) OVER w
),
versions AS (SELECT *, lead(day) OVER (PARTITION BY provider_id ORDER BY arrived_at) AS until FROM changes),
load AS (
    SELECT CAST(date_trunc('month', claim_date) AS DATE) AS month, hospital_id, count(*) AS claims, sum(amt) AS billed
    FROM valid WHERE claim_date IS NOT NULL GROUP BY ALL
),
staff AS (
    SELECT month, hospital_id, count(*) AS providers, count(DISTINCT specialty_id) AS departments
    FROM versions JOIN (SELECT DISTINCT month FROM load) ON day <= last_day(month) AND (until IS NULL OR until > last_day(month))
    GROUP BY ALL
)
SELECT coalesce(l.month, s.month) AS month, coalesce(l.hospital_id, s.hospital_id) AS hospital_id, coalesce(providers, 0) AS providers,
       coalesce(departments, 0) AS departments, coalesce(claims, 0) AS claims, coalesce(billed, 0) AS billed,
       CASE WHEN providers > 0 THEN coalesce(claims, 0) / providers END AS claims_per_provider
FROM load l FULL JOIN staff s ON l.month = s.month AND l.hospital_id IS NOT DISTINCT FROM s.hospital_id
"""

# Over the views silver_patients and silver_provider_history besides the raw tables; surrogate keys are left out.
CLAIMS_STAR_SCHEMA_SQL = f"""
WITH valid AS ({claims.CURRENT_VALID_CLAIMS_SQL})
SELECT claim_id, claim_date, c.patient_id, p.arrived_at AS patient_version, c.provider_id, d.arrived_at AS provider_version,
       c.hospital_id, amt, appr, amt - appr AS patient_share, status
FROM valid c
LEFT JOIN silver_patients p ON p.patient_id = c.patient_id AND p.start_date <= claim_date AND (p.end_date IS NULL OR p.end_date > claim_date)
LEFT JOIN silver_provider_history d ON d.provider_id = c.provider_id AND d.start_date <= claim_date AND (d.end_date IS NULL OR d.end_date > claim_date)
"""

DEIDENTIFIED_CLAIMS_SQL = f"""
WITH valid AS ({claims.CURRENT_VALID_CLAIMS_SQL})
SELECT p.gender, CASE WHEN dob <= claim_date THEN least(CAST(floor((claim_date - dob) / 365.25) AS INTEGER), 90) END AS age,
       year(claim_date) AS service_year, diagnosis_code, amt, appr, status
FROM valid c LEFT JOIN (FROM silver_patients WHERE is_active = 'Y') p ON p.patient_id = c.patient_id
"""
