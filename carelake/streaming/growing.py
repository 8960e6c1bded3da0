"""Feeds whose files gain columns or wider types over time.

The stream here is one of file names: each micro-batch reads the schemas of its
files first and their rows afterwards, so no restart is needed when a feed
changes.  The table ``<table>_schemas`` logs every version of the schema.  A file
with columns that cannot be taken over is refused as a whole and listed in
``<table>_refused``; the feed goes on.
"""

from __future__ import annotations

import json
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from carelake.sources.feeds import as_struct
from carelake.sources.lake import Lake, path_exists, run_timestamp
from carelake.streaming.ingest import BATCH_OPTIONS, bronze_data_dir
from carelake.streaming.source import run_available

log = logging.getLogger(__name__)

FILES_PER_BATCH = 100  # the driver reads the footer of each
LANDED_FILES = "path string, modificationTime timestamp, length bigint, content binary"
WIDENING = (("tinyint", "smallint", "int", "bigint"), ("float", "double"))  # each type holds every value of those before it
REFUSED = "file string, column_name string, expected string, found string"


def wider_type(a: DataType, b: DataType) -> DataType | None:
    """The one of two types that holds all values of both; None if neither does."""
    if a == b:
        return a
    for order in WIDENING:
        if a.simpleString() in order and b.simpleString() in order:
            return max(a, b, key=lambda t: order.index(t.simpleString()))
    return None


def grown_schema(schema: StructType, found: StructType) -> tuple[StructType, list[tuple[str, str, str]]]:
    """``schema`` with the new columns and wider types of ``found``, and the columns that do not fit: (name, expected, found)."""
    fields, misfits = {f.name: f.dataType for f in schema}, []
    for field in found:
        held = fields.get(field.name, field.dataType)
        wider = wider_type(held, field.dataType)
        if wider is None:
            misfits.append((field.name, held.simpleString(), field.dataType.simpleString()))
        else:
            fields[field.name] = wider
    return StructType([StructField(name, kind) for name, kind in fields.items()]), misfits


class SchemaLog:
    """The versions of a feed's schema, numbered from 1."""

    def __init__(self, lake: Lake, table: str):
        self.lake, self.table = lake, f"{table}_schemas"
        stored = lake.read_if_exists("bronze", self.table)
        rows = stored.orderBy("version").collect() if stored is not None else []
        self.versions = [StructType.fromJson(json.loads(r.schema)) for r in rows]

    def version_of(self, found: StructType) -> tuple[int, list[tuple[str, str, str]]]:
        """The first version that holds a file's columns, made if there is none; 0 and the misfits if the file does not fit."""
        for number, schema in enumerate(self.versions, 1):
            if grown_schema(schema, found) == (schema, []):
                return number, []
        grown, misfits = grown_schema(self.versions[-1] if self.versions else StructType(), found)
        if misfits:
            return 0, misfits
        self.versions.append(grown)
        return len(self.versions), []

    def store(self) -> None:
        rows = [(number, schema.json()) for number, schema in enumerate(self.versions, 1)]
        self.lake.overwrite(self.lake.spark.createDataFrame(rows, "version int, schema string"), "bronze", self.table)


def ingest_growing_feed(
    spark: SparkSession, landing: str, lake: Lake, table: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame | None:
    """Append every Parquet file landed since the last run to bronze ``table``, whose schema grows with the feed.

    Adds ``schema_version``, the first version that holds all columns of the
    row's file, and ``ingestion_time``.  Columns that a file lacks are null.
    A repeated micro-batch overwrites its own folder.  Returns the table, or
    None while nothing has been loaded.
    """
    run_time = F.lit(run_timestamp()).cast("timestamp")
    schemas = SchemaLog(lake, table)
    data_dir, refused_dir = bronze_data_dir(lake, table), bronze_data_dir(lake, f"{table}_refused")

    def append_files(batch: DataFrame, batch_id: int) -> None:
        files: dict[int, list[str]] = {}
        refused, known = [], len(schemas.versions)
        for row in sorted(batch.collect(), key=lambda r: (r.modificationTime, r.path)):
            version, misfits = schemas.version_of(spark.read.parquet(row.path).schema)
            if misfits:
                log.warning("refused %s: %s", row.path, misfits)
                refused += [(row.path, *misfit) for misfit in misfits]
            else:
                files.setdefault(version, []).append(row.path)
        if len(schemas.versions) > known:
            schemas.store()
        name = f"batch-{batch_id:010d}"
        if refused:
            spark.createDataFrame(refused, REFUSED).withColumn("ingestion_time", run_time).write.mode("overwrite").parquet(f"{refused_dir}/{name}")
        if files:
            parts = [
                spark.read.schema(schemas.versions[version - 1]).parquet(*paths).withColumn("schema_version", F.lit(version))
                for version, paths in files.items()
            ]
            rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
            rows.withColumn("ingestion_time", run_time).write.mode("overwrite").parquet(f"{data_dir}/{name}")

    stream = spark.readStream.format("binaryFile").schema(LANDED_FILES).option("maxFileAge", "36500d").option("maxFilesPerTrigger", files_per_batch)
    run_available(stream.load(landing).select("path", "modificationTime").writeStream.foreachBatch(append_files), checkpoint)
    for name, folder, schema in (
        (table, data_dir, StructType([*(schemas.versions[-1] if schemas.versions else []), *as_struct("schema_version int, ingestion_time timestamp")])),
        (f"{table}_refused", refused_dir, as_struct(f"{REFUSED}, ingestion_time timestamp")),
    ):
        if path_exists(spark, folder):
            _declare(lake, name, folder, schema)
    return lake.read("bronze", table) if path_exists(spark, data_dir) else None


def _declare(lake: Lake, table: str, folder: str, schema: StructType) -> None:
    """Register the files in ``folder`` under a schema that some of them may be older than."""
    spark, name = lake.spark, lake.name("bronze", table)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {lake.database('bronze')}")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=folder, source="parquet", schema=schema, **BATCH_OPTIONS)
