"""The end-to-end refresh: bronze, silver and gold in order.

Bronze lands the three master snapshots and appends newly landed feed
files; silver cleans the masters, merges pending patient and provider
deliveries and curates claims; gold recomputes the four marts.  A failing
step raises and stops the run; tables written before it keep their
previous version readable.  Rerunning with no new input leaves every
table's rows unchanged apart from load and ingestion times.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from carelake.plans import gold, refresh
from carelake.plans.bronze import MASTER_KEYS, land_snapshot
from carelake.sources.feeds import FEED_SCHEMAS
from carelake.sources.lake import Lake
from carelake.sources.snapshots import read_snapshot
from carelake.streaming.ingest import ingest_feed
from carelake.streaming.source import FILES_PER_BATCH

# Stored tables in run order: (reported name, layer, table in the lake).
STORED_TABLES = (
    ("bronze_hospital", "bronze", "master_hospital"),
    ("bronze_specialty", "bronze", "master_specialty"),
    ("bronze_insurance_plan", "bronze", "master_insurance_plan"),
    ("bronze_patients", "bronze", "patient_feed"),
    ("bronze_providers", "bronze", "provider_feed"),
    ("bronze_claims", "bronze", "claim_feed"),
    ("silver_hospital", "silver", "master_hospital"),
    ("silver_specialty", "silver", "master_specialty"),
    ("silver_insurance_plan", "silver", "master_insurance_plan"),
    ("silver_patients", "silver", "patients"),
    ("silver_providers", "silver", "providers"),
    ("silver_claims", "silver", "claims"),
    ("patient_analytics", "gold", "patient_analytics"),
    ("provider_analytics", "gold", "provider_analytics"),
    ("hospital_summary", "gold", "hospital_summary"),
    ("insurance_summary", "gold", "insurance_summary"),
)


@dataclass
class PipelineSources:
    """Where the raw inputs land: one snapshot path per master, one folder of delivery files per feed."""

    snapshots: dict[str, str]
    feeds: dict[str, str]
    snapshot_format: str = "csv"
    feed_format: str = "csv"
    feed_files_per_batch: dict[str, int] = field(default_factory=dict)


def run_pipeline(spark: SparkSession, lake: Lake, sources: PipelineSources, now: dt.datetime | None = None) -> DataFrame:
    """Run every layer in order and return one row per stored table: table_name, layer, row_count."""
    for table, key in MASTER_KEYS.items():
        land_snapshot(lake, read_snapshot(spark, sources.snapshots[table], sources.snapshot_format), table, key)
    for table, landing in sources.feeds.items():
        ingest_feed(
            spark,
            landing,
            lake,
            table,
            f"{lake.root}/_checkpoints/bronze_{table}",
            FEED_SCHEMAS[table],
            sources.feed_format,
            sources.feed_files_per_batch.get(table, FILES_PER_BATCH),
        )

    for table in MASTER_KEYS:
        refresh.refresh_master(lake, table, now)
    patients = refresh.refresh_patients(lake, lake.read("bronze", "patient_feed"))
    providers = refresh.refresh_providers(lake, lake.read("bronze", "provider_feed"))
    refresh.refresh_claims(lake, lake.read("bronze", "claim_feed"), now)

    hospitals = lake.read("silver", "master_hospital")
    specialties = lake.read("silver", "master_specialty")
    plans = lake.read("silver", "master_insurance_plan")
    lake.overwrite(gold.patient_analytics(patients, plans), "gold", "patient_analytics")
    lake.overwrite(gold.provider_analytics(providers, hospitals, specialties), "gold", "provider_analytics")
    lake.overwrite(gold.hospital_summary(providers, hospitals, specialties), "gold", "hospital_summary")
    lake.overwrite(gold.insurance_summary(patients, plans), "gold", "insurance_summary")
    return table_report(lake)


def table_report(lake: Lake) -> DataFrame:
    """Row count of every stored table, named as its job."""
    counts = lake.row_counts([(layer, table) for _, layer, table in STORED_TABLES])
    names = {(layer, table): name for name, layer, table in STORED_TABLES}
    rows = [(names[(r.layer, r.table_name)], r.layer, r.row_count) for r in counts.collect()]
    return lake.spark.createDataFrame(rows, "table_name string, layer string, row_count bigint")
