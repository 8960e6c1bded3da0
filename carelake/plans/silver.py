"""Silver layer: cleaned masters, the patient history (Type 2) and current providers (Type 1).

Patients: each delivery is one run dated by its arrival day.  Rows are
cleaned, then a version closes when the patient's phone or insurance plan
changes; changes to other columns are not tracked and the row is dropped.
Providers: each provider keeps the cleaned row of its latest delivery.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.functions import age_years, full_name, normalize_email, proper_case, standardize_gender
from carelake.operators.scd import IGNORED, NEW, OUTCOME, REOPENED, SEED, scd1_merge, scd2_merge, scd2_timeline
from carelake.sources.tables import read_source

PATIENT_KEY = "patient_id"
PROVIDER_KEY = "provider_id"
DELIVERY = "arrived_at"
# Columns whose change opens a new patient version.
PATIENT_TRACKED = ("phone", "insurance_plan_id")

PATIENT_VERSION_COLUMNS = (
    "patient_id",
    "first_name",
    "last_name",
    "gender",
    "dob",
    "phone",
    "email",
    "address",
    "insurance_plan_id",
    "registration_date",
    "source_file",
    "arrived_at",
    "age",
    "full_name",
    "load_at",
    "start_date",
    "end_date",
    "is_active",
)
PROVIDER_COLUMNS = (
    "provider_id",
    "first_name",
    "last_name",
    "gender",
    "email",
    "qualification",
    "years_experience",
    "hospital_id",
    "specialty_id",
    "source_file",
    "arrived_at",
    "load_time",
    "full_name",
)


def _stamp(now: dt.datetime | None) -> Column:
    return F.current_timestamp() if now is None else F.lit(now).cast("timestamp")


def clean_hospitals(df: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Proper-case hospital name, city, state and type; stamp ``load_time``."""
    return df.withColumns({c: proper_case(c) for c in ("hospital_name", "city", "state", "hospital_type")}).withColumn(
        "load_time", _stamp(now)
    )


def clean_specialties(df: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Proper-case the specialty name; stamp ``load_time``."""
    return df.withColumn("specialty_name", proper_case("specialty_name")).withColumn("load_time", _stamp(now))


def clean_insurance_plans(df: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Proper-case the insurer name; plan name and policy text stay raw; stamp ``load_time``."""
    return df.withColumn("insurance_provider", proper_case("insurance_provider")).withColumn("load_time", _stamp(now))


def prepare_patient_rows(feed: DataFrame) -> DataFrame:
    """Cleaned candidate versions of delivered patient rows.

    The run date D is the arrival day.  ``full_name`` joins the *raw*
    names; e-mail, names and gender are cleaned afterwards.  Age is whole
    365.25-day years at D.
    """
    run_day = F.to_date(F.col(DELIVERY))
    return feed.select(
        "patient_id",
        proper_case("first_name").alias("first_name"),
        proper_case("last_name").alias("last_name"),
        standardize_gender("gender").alias("gender"),
        "dob",
        "phone",
        normalize_email("email").alias("email"),
        "address",
        "insurance_plan_id",
        "registration_date",
        "source_file",
        DELIVERY,
        age_years("dob", run_day).alias("age"),
        full_name("first_name", "last_name").alias("full_name"),
        F.col(DELIVERY).alias("load_at"),
        run_day.alias("start_date"),
    )


def patient_history(
    feed: DataFrame,
    current: DataFrame | None = None,
    null_safe: bool = False,
    with_outcome: bool = False,
    columns: tuple[str, ...] | None = None,
) -> DataFrame:
    """The patient dimension after merging every delivery in ``feed`` into ``current``, in arrival order.

    ``current=None`` starts from an empty dimension.  With
    ``with_outcome=True`` the result is the merge timeline instead: every
    active version and delivered row with its outcome.  ``columns`` limits
    the versions to those columns (plus the key, tracked and date columns),
    so a report that needs a few of them reads only those from the feed.
    """
    rows = prepare_patient_rows(feed)
    wanted = list(PATIENT_VERSION_COLUMNS)
    if columns is not None:
        needed = {PATIENT_KEY, DELIVERY, "start_date", "end_date", "is_active", *PATIENT_TRACKED, *columns}
        wanted = [c for c in PATIENT_VERSION_COLUMNS if c in needed]
        rows = rows.select(*[c for c in rows.columns if c in needed])
        if current is not None:
            current = current.select(*wanted)
    if with_outcome:
        return scd2_timeline(current, rows, [PATIENT_KEY], PATIENT_TRACKED, DELIVERY, null_safe=null_safe)
    return scd2_merge(current, rows, [PATIENT_KEY], PATIENT_TRACKED, DELIVERY, null_safe=null_safe).select(*wanted)


def patient_change_feed(feed: DataFrame, current: DataFrame | None = None, null_safe: bool = False) -> DataFrame:
    """Per delivery: rows received, distinct patients, and how each patient's row changed the dimension.

    ``new_patients`` had no version before the run, ``reopened`` closed
    their active version and opened a new one (so ``closed`` equals it) and
    ``ignored`` kept their active version.
    """
    received = feed.groupBy(DELIVERY).agg(F.count(F.lit(1)).alias("received"))
    timeline = patient_history(feed, current, null_safe=null_safe, with_outcome=True).filter(F.col(OUTCOME) != SEED)
    outcomes = timeline.groupBy(DELIVERY).agg(
        F.count(F.lit(1)).alias("patients"),
        F.count_if(F.col(OUTCOME) == NEW).alias("new_patients"),
        F.count_if(F.col(OUTCOME) == REOPENED).alias("closed"),
        F.count_if(F.col(OUTCOME) == REOPENED).alias("reopened"),
        F.count_if(F.col(OUTCOME) == IGNORED).alias("ignored"),
    )
    return received.join(outcomes, DELIVERY, "left").select(
        DELIVERY, "received", "patients", "new_patients", "closed", "reopened", "ignored"
    )


def prepare_provider_rows(feed: DataFrame) -> DataFrame:
    """Cleaned provider rows; ``full_name`` joins the *cleaned* names; ``load_time`` is the arrival time."""
    cleaned = feed.withColumns(
        {
            "first_name": proper_case("first_name"),
            "last_name": proper_case("last_name"),
            "email": normalize_email("email"),
            "gender": standardize_gender("gender"),
        }
    )
    return cleaned.withColumn("load_time", F.col(DELIVERY)).withColumn("full_name", full_name("first_name", "last_name")).select(
        *PROVIDER_COLUMNS
    )


def current_providers(feed: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Type 1 provider table after merging every delivery in ``feed`` into ``current``."""
    return scd1_merge(current, prepare_provider_rows(feed), [PROVIDER_KEY], DELIVERY).select(*PROVIDER_COLUMNS)


def provider_history(feed: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """The provider dimension with history after merging every delivery in ``feed`` into ``current``.

    A move to another hospital or specialty, to or from NULL included, closes
    the active version and opens a new one; other changes do not.
    """
    rows = prepare_provider_rows(feed).withColumn("start_date", F.to_date(F.col(DELIVERY)))
    merged = scd2_merge(current, rows, [PROVIDER_KEY], ("hospital_id", "specialty_id"), DELIVERY, null_safe=True)
    return merged.select(*PROVIDER_COLUMNS, "start_date", "end_date", "is_active")


def patient_version_audit(history: DataFrame) -> DataFrame:
    """Each patient version with the one it closed, and phone and plan before and after."""
    versions = Window.partitionBy(PATIENT_KEY).orderBy(DELIVERY)
    return history.select(
        DELIVERY,
        PATIENT_KEY,
        F.lag(DELIVERY).over(versions).alias("closed_version"),
        F.lag("phone").over(versions).alias("phone_before"),
        F.col("phone").alias("phone_after"),
        F.lag("insurance_plan_id").over(versions).alias("insurance_plan_id_before"),
        F.col("insurance_plan_id").alias("insurance_plan_id_after"),
    )


def provider_change_audit(feed: DataFrame) -> DataFrame:
    """Per delivery: providers inserted, updated (any cleaned value changed) or left unchanged.

    A provider's table row before a delivery is its row from its previous
    delivery, so one window over each provider's deliveries (at most one
    row per delivery) yields the whole audit in one pass.
    """
    from carelake.operators.dedup import unique_per_key

    received = feed.groupBy(DELIVERY).agg(F.count(F.lit(1)).alias("received"))
    rows = unique_per_key(prepare_provider_rows(feed), [PROVIDER_KEY, DELIVERY], what="provider and delivery")
    compared = [c for c in PROVIDER_COLUMNS if c not in (PROVIDER_KEY, "source_file", DELIVERY, "load_time")]
    value = F.struct(*[F.col(c) for c in compared])
    w = Window.partitionBy(PROVIDER_KEY).orderBy(DELIVERY)
    with_prev = rows.select(DELIVERY, value.alias("_v"), F.lag(value).over(w).alias("_prev"), F.row_number().over(w).alias("_n"))
    outcome = (
        with_prev.groupBy(DELIVERY)
        .agg(
            F.count(F.lit(1)).alias("providers"),
            F.count_if(F.col("_n") == 1).alias("inserted"),
            F.count_if((F.col("_n") > 1) & ~F.col("_v").eqNullSafe(F.col("_prev"))).alias("updated"),
            F.count_if((F.col("_n") > 1) & F.col("_v").eqNullSafe(F.col("_prev"))).alias("unchanged"),
        )
    )
    return received.join(outcome, DELIVERY, "left").select(DELIVERY, "received", "providers", "inserted", "updated", "unchanged")


# Jobs over a data folder -------------------------------------------------------------------------


def silver_hospital_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_hospitals(read_source(spark, data_dir, "master_hospital"))


def silver_specialty_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_specialties(read_source(spark, data_dir, "master_specialty"))


def silver_insurance_plan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_insurance_plans(read_source(spark, data_dir, "master_insurance_plan"))


def patient_history_job(spark: SparkSession, data_dir: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Every patient version after one run per delivery of the patient feed."""
    return patient_history(read_source(spark, data_dir, "patient_feed"), columns=columns)


def patient_version_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each run changed in the patient history, to audit phone and plan changes."""
    return patient_version_audit(patient_history_job(spark, data_dir, columns=()))


def patient_history_null_safe_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``patient_history_job``, but a change to or from NULL also opens a version."""
    return patient_history(read_source(spark, data_dir, "patient_feed"), null_safe=True)


def newest_delivery_patients_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A single run over the newest patient delivery against an empty dimension."""
    from carelake.operators.batches import latest_batch

    return patient_history(latest_batch(read_source(spark, data_dir, "patient_feed"), DELIVERY))


def current_providers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The provider table after one Type 1 run per delivery of the provider feed."""
    return current_providers(read_source(spark, data_dir, "provider_feed"))


def patient_change_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return patient_change_feed(read_source(spark, data_dir, "patient_feed"))


def provider_change_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return provider_change_audit(read_source(spark, data_dir, "provider_feed"))


# Reference SQL (DuckDB, the raw feeds and silver_patients as views) ---------------------------------

PATIENT_CHANGE_FEED_SQL = """
WITH opened AS (
    SELECT arrived_at, count_if(nth = 1) AS new_patients, count_if(nth > 1) AS reopened
    FROM (SELECT arrived_at, row_number() OVER (PARTITION BY patient_id ORDER BY arrived_at) AS nth FROM silver_patients) GROUP BY arrived_at
), received AS (
    SELECT arrived_at, count(*) AS received, count(DISTINCT patient_id) AS patients FROM patient_feed GROUP BY arrived_at
)
SELECT arrived_at, received, patients, coalesce(new_patients, 0), coalesce(reopened, 0) AS closed, coalesce(reopened, 0) AS reopened,
       patients - coalesce(new_patients + reopened, 0) AS ignored
FROM received LEFT JOIN opened USING (arrived_at)
"""

PATIENT_VERSION_AUDIT_SQL = """
SELECT b.arrived_at, b.patient_id, a.arrived_at AS closed_version, a.phone, b.phone, a.insurance_plan_id, b.insurance_plan_id
FROM silver_patients b LEFT JOIN silver_patients a ON a.patient_id = b.patient_id AND a.arrived_at =
    (SELECT max(arrived_at) FROM silver_patients c WHERE c.patient_id = b.patient_id AND c.arrived_at < b.arrived_at)
"""
