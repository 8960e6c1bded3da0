"""Bronze ingestion: append newly landed feed files to a bronze table.

Each run stamps one ``ingestion_time`` on every row it appends, so rows
can be traced to the run that loaded them.  Micro-batches are written to
their own folder, overwritten if a micro-batch is replayed after a
failure, so a restart never duplicates rows; the bronze table reads all
micro-batch folders.

Malformed records of CSV files go to the table ``<table>_quarantine`` beside the
bronze table, with their file and text; the good ones around them load.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carelake.sources.lake import Lake, path_exists, run_timestamp
from carelake.streaming.source import BAD_LINE, FILE_COL, FILES_PER_BATCH, checked_batch, read_feed_stream, run_available

log = logging.getLogger(__name__)

BATCH_OPTIONS = {"recursiveFileLookup": "true"}


def bronze_data_dir(lake: Lake, table: str) -> str:
    return f"{lake.path('bronze', table)}/data"


def quarantine_of(table: str) -> str:
    return f"{table}_quarantine"


def ingest_feed(
    spark: SparkSession,
    landing: str,
    lake: Lake,
    table: str,
    checkpoint: str,
    schema: StructType | str,
    fmt: str = "parquet",
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame | None:
    """Append every file landed since the last run to bronze ``table`` and register it.

    Returns the bronze table, or None while nothing has ever been loaded.
    Of CSV files, ``read_quarantine`` returns the malformed records.
    """
    run_time = run_timestamp()
    data_dir = bronze_data_dir(lake, table)
    is_csv = fmt == "csv"
    stream = read_feed_stream(spark, landing, schema, fmt, files_per_batch, keep_malformed=is_csv)

    def write(rows: DataFrame, folder: str, batch_id: int) -> None:
        stamped = rows.withColumn("ingestion_time", F.lit(run_time).cast("timestamp"))
        stamped.write.mode("overwrite").parquet(f"{folder}/batch-{batch_id:010d}")

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        if not is_csv:
            write(checked_batch(spark, batch, schema, fmt), data_dir, batch_id)
            return
        records = batch.persist(StorageLevel.DISK_ONLY)
        write(records.filter(F.col(BAD_LINE).isNotNull()), bronze_data_dir(lake, quarantine_of(table)), batch_id)
        write(records.filter(F.col(BAD_LINE).isNull()).drop(BAD_LINE, FILE_COL), data_dir, batch_id)
        records.unpersist()

    run_available(stream.writeStream.foreachBatch(append_batch), checkpoint)
    if not path_exists(spark, data_dir):
        return None
    for name in (table, quarantine_of(table)) if is_csv else (table,):
        if not lake.exists("bronze", name):
            lake.register("bronze", name, bronze_data_dir(lake, name), options=BATCH_OPTIONS)
        else:
            spark.catalog.refreshTable(lake.name("bronze", name))
    bronze = lake.read("bronze", table)
    log.info("bronze %s total_records=%d", table, bronze.count())
    return bronze


def delivery_load_report(bronze: DataFrame) -> DataFrame:
    """Per delivery in a bronze table: rows and the number of runs that loaded them."""
    return bronze.groupBy("arrived_at").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("ingestion_time").alias("runs")
    )


def read_quarantine(lake: Lake, table: str) -> DataFrame:
    """Malformed records of bronze ``table``: what could be read of their columns, the text, its file and the load time."""
    return lake.read("bronze", quarantine_of(table))


def all_records(lake: Lake, table: str, key: str) -> DataFrame:
    """Every landed record once: good ones as loaded, malformed ones with ``key`` and text alone."""
    good = lake.read("bronze", table).drop("ingestion_time")
    bad = read_quarantine(lake, table)
    empty = [F.col(c) if c == key else F.lit(None).cast(good.schema[c].dataType).alias(c) for c in good.columns]
    return good.select("*", F.lit(False).alias("is_malformed"), F.lit(None).cast("string").alias(BAD_LINE)).unionByName(
        bad.select(*empty, F.lit(True).alias("is_malformed"), BAD_LINE)
    )
