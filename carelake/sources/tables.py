"""Reading the raw tables a pipeline starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw inputs: three master snapshots and three incremental feeds.
MASTER_TABLES = ("master_hospital", "master_specialty", "master_insurance_plan")
FEED_TABLES = ("patient_feed", "provider_feed", "claim_feed")


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The raw table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
