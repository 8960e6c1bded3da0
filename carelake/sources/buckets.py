"""Histories stored as changes: a refresh adds what changed, and never writes again what it finds.

A version is identified by its key and the time it arrived.  Each run appends a
row for every version that it opens, closes or drops; the table under the
history's own name is a view that shows the newest row of each version.

The changes lie in hash buckets of the key, one partition folder of plain Parquet
files each, and are registered as a bucketed table.  Spark can thus look up the
versions of some keys, and put the history together, without moving stored rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.sources.lake import Lake, list_dirs

BUCKETS = 32  # for a new table; one task reads a bucket: take enough for it to hold some hundred MB
BUCKET = "_bucket"
FOLDER = "changes-"
KNOWN = "_known"  # false in the row that drops a version
RECORDED = ["recorded_from", "recorded_to"]


class BucketedTable:
    """The history ``<layer>.<table>`` of ``lake`` by ``key``; an existing one keeps its number of buckets.

    With ``recorded`` it also shows what earlier runs knew: ``recorded_from`` is the first
    run that knew a version as it stands, ``recorded_to`` the first that no longer did.
    """

    def __init__(self, lake: Lake, layer: str, table: str, key: str, recorded: bool = False, version: str = "arrived_at", buckets: int = BUCKETS):
        self.lake, self.layer, self.table, self.key, self.recorded, self.version = lake, layer, table, key, recorded, version
        made = [name for name in list_dirs(lake.spark, lake.path(layer, table)) if name.startswith(FOLDER)]
        self.exists = bool(made)
        self.buckets = int(made[0].removeprefix(FOLDER)) if made else buckets
        self.path = f"{lake.path(layer, table)}/{FOLDER}{self.buckets}"
        self.changes = lake.name(layer, f"{table}_changes")

    def _register(self) -> None:
        """Make the changes and the view over them known to a catalog that lacks them."""
        spark, name = self.lake.spark, self.lake.name(self.layer, self.table)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.lake.database(self.layer)}")
        if not spark.catalog.tableExists(self.changes):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(self.path).schema.fields)
            spark.sql(
                f"CREATE TABLE {self.changes} ({columns}) USING parquet PARTITIONED BY ({BUCKET}) "
                f"CLUSTERED BY ({self.key}) INTO {self.buckets} BUCKETS LOCATION '{self.path}'"
            )
            spark.sql(f"ALTER TABLE {self.changes} RECOVER PARTITIONS")
        if not spark.catalog.tableExists(name):
            spark.sql(f"CREATE VIEW {name} AS {self._versions(self.changes, self.recorded)}")

    def _versions(self, changes: str, recorded: bool) -> str:
        """SQL for the versions that the rows of ``changes`` add up to.  Versions without a key are never changed."""
        stored = [c for c in self.lake.spark.table(self.changes).columns if c not in (BUCKET, KNOWN, RECORDED[0])]
        columns = ", ".join(f"`{c}`" for c in [*stored, *(RECORDED if recorded else [])])
        following = f"lead(recorded_from) OVER (PARTITION BY {self.key}, {self.version} ORDER BY recorded_from)"
        rows = f"SELECT *, CASE WHEN {self.key} IS NOT NULL THEN {following} END AS recorded_to FROM {changes}"
        return f"SELECT {columns} FROM ({rows}) WHERE {KNOWN}" + ("" if recorded else " AND recorded_to IS NULL")

    def read(self) -> DataFrame:
        self._register()
        return self.lake.read(self.layer, self.table)

    def versions_of(self, keys: DataFrame) -> DataFrame:
        """The versions known now of ``keys``, a table of that one column.

        Give ``keys`` as they are read: had they been made distinct, Spark would shuffle the changes to match them.
        """
        self._register()
        spark = self.lake.spark
        # Each task holds the wanted keys of its bucket and reads past the changes, which need not be sorted.
        changes = spark.table(self.changes).join(keys.hint("shuffle_hash"), self.key, "left_semi")
        return spark.sql(self._versions("{changes}", recorded=False), changes=changes)

    def replace(self, versions: DataFrame, before: DataFrame | None, run: int) -> None:
        """Let ``versions`` take the place of ``before``, all that was known of their keys; stores the differences.

        If a run dies here, each key is either changed or as it was.
        """
        rows = versions.withColumn(KNOWN, F.lit(True)) if before is None else self._differences(versions, before)
        bucket: Column = F.pmod(F.hash(self.key), F.lit(self.buckets))
        rows = rows.withColumns({RECORDED[0]: F.lit(run), BUCKET: bucket}).repartition(self.buckets, self.key)
        self.lake.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.lake.database(self.layer)}")
        if self.exists:
            self._register()
        writer = rows.write.mode("append").partitionBy(BUCKET).bucketBy(self.buckets, self.key)
        writer.option("path", self.path).saveAsTable(self.changes, format="parquet")
        self.exists = True
        self._register()

    def _differences(self, versions: DataFrame, before: DataFrame) -> DataFrame:
        """New and changed versions, and those no longer there with ``_known`` false; NULL equals NULL."""
        values, has_key = F.struct(*versions.columns), F.col(self.key).isNotNull()
        nothing = F.lit(None).cast(versions.select(values).schema[0].dataType)
        now = versions.filter(has_key).select(self.key, self.version, values.alias("now"), nothing.alias("was"))
        was = before.filter(has_key).select(self.key, self.version, nothing.alias("now"), values.alias("was"))
        both = now.unionByName(was).groupBy(self.key, self.version).agg(F.first("now", True).alias("now"), F.first("was", True).alias("was"))
        changed = both.filter(~F.col("now").eqNullSafe(F.col("was")))
        keyed = changed.select(F.coalesce("now", "was").alias("row"), F.col("now").isNotNull().alias(KNOWN)).select("row.*", KNOWN)
        return keyed.unionByName(versions.filter(~has_key).withColumn(KNOWN, F.lit(True)))
