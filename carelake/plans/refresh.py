"""Stored silver tables, refreshed incrementally from bronze.

Each dimension keeps a delivery log beside it, so a run knows exactly which
deliveries it has merged.  It merges all others as one step, however many there
are, and a rerun with nothing new changes nothing.  Deliveries may land in any
order: the table is always that of all landed deliveries merged by arrival time.

Of a history, a run looks up the patients or providers it has rows for and stores
what changed.  A late delivery can change what later ones did, so the patients or
providers in it have their history rebuilt from bronze; all others keep theirs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators.batches import wall_clock
from carelake.operators.dedup import distinct_rows
from carelake.operators.scd import scd1_merge
from carelake.plans import claims as claim_plans
from carelake.plans import silver
from carelake.sources.buckets import BucketedTable
from carelake.sources.lake import Lake, stored
from carelake.sources.tables import read_source

DELIVERY = "arrived_at"
MASTER_CLEANERS = {
    "master_hospital": silver.clean_hospitals,
    "master_specialty": silver.clean_specialties,
    "master_insurance_plan": silver.clean_insurance_plans,
}


def _delivery_log(pending: DataFrame) -> DataFrame:
    """One row per merged delivery: its arrival time and rows received."""
    return pending.groupBy(DELIVERY).agg(F.count(F.lit(1)).alias("received"))


def _not_merged(bronze: DataFrame, log: DataFrame | None) -> DataFrame:
    rows = bronze.drop("ingestion_time")
    return rows if log is None else rows.join(log.select(DELIVERY), DELIVERY, "left_anti").select(*rows.columns)


def _merge_pending(lake: Lake, bronze: DataFrame, table: str, merge: Callable[[DataFrame, DataFrame | None], DataFrame]) -> DataFrame:
    """Store ``merge(pending deliveries, current table)`` and the longer delivery log as one step; returns the table."""
    log_table = f"{table}_deliveries"
    done = lake.read_if_exists("silver", log_table)
    pending = _not_merged(bronze, done)
    current = lake.read_if_exists("silver", table)
    if current is None or not pending.isEmpty():
        received = _delivery_log(pending)
        log = received if done is None else done.unionByName(received)
        lake.overwrite_together("silver", {table: merge(pending, current), log_table: log})
    return lake.read("silver", table)


def _merge_history(
    lake: Lake, bronze: DataFrame, table: str, key: str, history: Callable[[DataFrame, DataFrame | None], DataFrame], recorded: bool = False
) -> DataFrame:
    """Merge the deliveries of ``bronze`` not merged yet into the stored Type 2 history ``table``; returns it.

    ``history(rows, current)`` merges rows in arrival order.  With
    ``recorded`` the table also shows what was known after earlier runs.
    The log names the deliveries of a run before and after it changes the
    table.  If a run died in between, the next one merges them again, as late
    ones; what the dead run had recorded counts from that run on.
    """
    store = BucketedTable(lake, "silver", table, key, recorded)
    log_table = f"{table}_deliveries"
    log = lake.read_if_exists("silver", log_table) if store.exists else None
    newest, last_run = log.agg(F.max(DELIVERY), F.max("run")).first() if log is not None else (None, None)
    pending = _not_merged(bronze, None if log is None else log.filter("merged"))
    oldest = pending.agg(F.min(DELIVERY)).first()[0]
    if oldest is None and store.exists:
        return store.read()
    if newest is not None:
        pending = stored(pending, "pending")

    run = (last_run or 0) + 1
    received = stored(_delivery_log(pending).withColumns({"run": F.lit(run), "merged": F.lit(False)}), "deliveries")
    started = received if log is None else log.unionByName(received)
    lake.overwrite(started, "silver", log_table)

    before = stored(store.versions_of(pending.select(key)), "before") if newest is not None else None
    if newest is not None and oldest < newest:
        late = stored(pending.filter(F.col(DELIVERY) < wall_clock(newest)).select(key).dropna().distinct(), "late-keys")
        replayed = history(bronze.drop("ingestion_time").join(late, key, "left_semi"), None)
        versions = history(pending.join(late, key, "left_anti"), before.join(late, key, "left_anti")).unionByName(replayed)
    else:
        versions = history(pending, before)
    store.replace(versions, before, run)
    lake.overwrite(started.withColumn("merged", F.col("merged") | (F.col("run") == run)), "silver", log_table)
    return store.read()


def refresh_patients(lake: Lake, bronze: DataFrame, table: str = "patients", null_safe: bool = False) -> DataFrame:
    """Merge every patient delivery not merged yet into silver ``table`` (Type 2)."""
    return _merge_history(lake, bronze, table, silver.PATIENT_KEY, lambda new, current: silver.patient_history(new, current, null_safe=null_safe))


def refresh_recorded_patients(lake: Lake, bronze: DataFrame, table: str = "patients_recorded") -> DataFrame:
    """As ``refresh_patients``, keeping what was known after each run beside what is known now."""
    return _merge_history(lake, bronze, table, silver.PATIENT_KEY, silver.patient_history, recorded=True)


def refresh_providers(lake: Lake, bronze: DataFrame, table: str = "providers") -> DataFrame:
    """Merge every provider delivery not merged yet into silver ``table`` (Type 1)."""
    return _merge_pending(lake, bronze, table, silver.current_providers)


def refresh_provider_history(lake: Lake, bronze: DataFrame, table: str = "provider_history") -> DataFrame:
    """Merge every provider delivery not merged yet into silver ``table`` (Type 2 on hospital and specialty)."""
    return _merge_history(lake, bronze, table, silver.PROVIDER_KEY, silver.provider_history)


def refresh_claims_current(lake: Lake, bronze: DataFrame, table: str = "claims_current") -> DataFrame:
    """Merge every claim delivery not merged yet into silver ``table``: one current row per claim (Type 1)."""

    def merge(new: DataFrame, current: DataFrame | None) -> DataFrame:
        return scd1_merge(current, new, [claim_plans.CLAIM_KEY], DELIVERY).select(*claim_plans.CLAIM_COLUMNS)

    return _merge_pending(lake, bronze, table, merge)


def refresh_master(lake: Lake, bronze_table: str, now: dt.datetime | None = None) -> DataFrame:
    """Replace the silver copy of a master with its cleaned bronze rows."""
    cleaned = MASTER_CLEANERS[bronze_table](lake.read("bronze", bronze_table), now)
    lake.overwrite(cleaned, "silver", bronze_table)
    return lake.read("silver", bronze_table)


def refresh_claims(lake: Lake, bronze: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Replace silver claims (valid distinct rows) and the claim quarantine, together.

    Rows are stored once checked, so that neither table parses and checks them again.
    """
    checked = stored(claim_plans.validate_claims(distinct_rows(bronze.drop("ingestion_time"))), "claims")
    valid, rejected = claim_plans.curate_validated(checked, now)
    lake.overwrite_together("silver", {"claims": valid, "claims_quarantine": rejected})
    return lake.read("silver", "claims")


# Jobs over a data folder -------------------------------------------------------------------------


def _stored(spark: SparkSession, data_dir: str, source: str, refresh) -> DataFrame:
    lake = Lake.in_scratch(spark, "silver")
    return refresh(lake, read_source(spark, data_dir, source))


def silver_patients_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, data_dir, "patient_feed", refresh_patients)


def silver_patients_null_safe_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, data_dir, "patient_feed", lambda lake, feed: refresh_patients(lake, feed, null_safe=True))


def silver_providers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, data_dir, "provider_feed", refresh_providers)


def provider_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each provider by hospital and specialty, for staffing at any point in time."""
    return _stored(spark, data_dir, "provider_feed", refresh_provider_history)


def claims_current_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, data_dir, "claim_feed", refresh_claims_current)


def silver_claims_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, data_dir, "claim_feed", refresh_claims)


def _silver_master(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    lake = Lake.in_scratch(spark, "silver")
    lake.overwrite(read_source(spark, data_dir, table), "bronze", table)
    return refresh_master(lake, table)


def silver_hospital_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _silver_master(spark, data_dir, "master_hospital")


def silver_specialty_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _silver_master(spark, data_dir, "master_specialty")


def silver_insurance_plan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _silver_master(spark, data_dir, "master_insurance_plan")


def patient_history_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the patient history built one delivery per run with one rebuilt in a single pass.

    The incremental side runs the stored silver job once per delivery, in
    arrival order; the rebuild merges every delivery into an empty
    dimension in a fresh session.  Returns one row per version found in
    either, with a flag per side (true when an equal version is there).
    """
    feed = read_source(spark, data_dir, "patient_feed")
    lake = Lake.in_scratch(spark, "replay")
    deliveries = [r[0] for r in feed.select(DELIVERY).distinct().orderBy(DELIVERY).collect()]
    for arrived in deliveries:
        refresh_patients(lake, feed.filter(F.col(DELIVERY) <= wall_clock(arrived)))
    incremental = lake.read("silver", "patients")

    fresh = spark.newSession()
    rebuilt_lake = Lake.in_scratch(fresh, "rebuild")
    rebuilt_lake.overwrite(silver.patient_history(read_source(fresh, data_dir, "patient_feed")), "silver", "patients")
    rebuilt = spark.table(rebuilt_lake.name("silver", "patients"))

    cols = incremental.columns
    left = incremental.select(F.struct(*cols).alias("_v"), F.lit(True).alias("in_incremental"))
    right = rebuilt.select(F.struct(*cols).alias("_v"), F.lit(True).alias("in_rebuild"))
    both = left.join(right, left["_v"].eqNullSafe(right["_v"]), "full")
    version = F.coalesce(left["_v"], right["_v"])
    return both.select(
        version["patient_id"].alias("patient_id"),
        version[DELIVERY].alias(DELIVERY),
        F.coalesce(F.col("in_incremental"), F.lit(False)).alias("in_incremental"),
        F.coalesce(F.col("in_rebuild"), F.lit(False)).alias("in_rebuild"),
    )
