"""Streaming maintenance of the silver dimensions, one delivery per micro-batch.

Each micro-batch is merged into the stored table exactly as one silver run:
Type 1 for providers, Type 2 for patients, where only changed versions are
written.  Replaying a micro-batch after a failure re-merges the same delivery, which changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from carelake.plans import silver
from carelake.sources.buckets import BucketedTable
from carelake.sources.lake import Lake, stored
from carelake.streaming.source import checked_batch, read_feed_stream, run_available


def providers_upsert_stream(
    spark: SparkSession, landing: str, checkpoint: str, lake: Lake, schema: StructType | str, fmt: str = "parquet", table: str = "providers"
) -> None:
    """Merge each provider delivery into silver ``table`` (Type 1)."""
    stream = read_feed_stream(spark, landing, schema, fmt, files_per_batch=1)

    def merge(batch: DataFrame, batch_id: int) -> None:
        current = lake.read_if_exists("silver", table)
        lake.overwrite(silver.current_providers(checked_batch(spark, batch, schema, fmt), current), "silver", table)

    run_available(stream.writeStream.foreachBatch(merge), checkpoint)


def patients_scd2_stream(
    spark: SparkSession,
    landing: str,
    checkpoint: str,
    lake: Lake,
    schema: StructType | str,
    fmt: str = "parquet",
    table: str = "patients",
    null_safe: bool = False,
) -> None:
    """Merge each patient delivery into silver ``table`` (Type 2 on phone and plan)."""
    stream = read_feed_stream(spark, landing, schema, fmt, files_per_batch=1)

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = checked_batch(spark, batch, schema, fmt)
        store = BucketedTable(lake, "silver", table, silver.PATIENT_KEY)
        before = stored(store.versions_of(rows.select(silver.PATIENT_KEY)), "before") if store.exists else None
        store.replace(silver.patient_history(rows, before, null_safe=null_safe), before, batch_id + 1)

    run_available(stream.writeStream.foreachBatch(merge), checkpoint)
