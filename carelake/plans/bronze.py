"""Bronze layer: land master snapshots as delivered, after profiling them.

Nothing is cleaned, cast or filtered.  The profile (row count, NULLs per
column, repeated ids) is logged and returned but never blocks the load;
the load replaces the table, so running it twice never doubles rows.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Row, SparkSession

from carelake.operators.profile import column_profile
from carelake.sources.lake import Lake
from carelake.sources.tables import read_source

log = logging.getLogger(__name__)

# Master snapshots and the id column profiled for repeats.
MASTER_KEYS = {"master_hospital": "hospital_id", "master_specialty": "specialty_id", "master_insurance_plan": "insurance_plan_id"}


def land_snapshot(lake: Lake, snapshot: DataFrame, table: str, key: str) -> list[Row]:
    """Profile ``snapshot`` on ``key``, then replace bronze ``table`` with it; returns the profile rows."""
    profile = column_profile(snapshot, table, key).collect()
    for row in profile:
        log.info("profile %s.%s rows=%d nulls=%d repeated_ids=%d", table, row.column_name, row.row_count, row.null_count, row.repeated_ids)
    lake.overwrite(snapshot, "bronze", table)
    return profile


def _land(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    lake = Lake.in_scratch(spark, "bronze")
    land_snapshot(lake, read_source(spark, data_dir, table), table, MASTER_KEYS[table])
    return lake.read("bronze", table)


def bronze_hospital_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _land(spark, data_dir, "master_hospital")


def bronze_specialty_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _land(spark, data_dir, "master_specialty")


def bronze_insurance_plan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _land(spark, data_dir, "master_insurance_plan")
