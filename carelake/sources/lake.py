"""A layered table store on plain Parquet and Spark's catalog.

Each table lives under ``<root>/<layer>/<name>/``.  An overwrite writes a
new version directory and only then points the catalog name at it, so a
failed write leaves the previous contents readable, and a job may read a
table and replace it in one plan.  Old version directories are kept.

Scratch space (stream checkpoints, work tables, checkpointed lineage) goes
under the folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

LAYERS = ("bronze", "silver", "gold")


def scratch_dir(spark: SparkSession) -> str:
    """The shared scratch folder named by ``spark.checkpoint.dir``.

    Also makes it the SparkContext checkpoint directory when none is set.  A
    local session without the setting gets a fresh temporary folder; on a
    cluster the setting is required, since a machine-local folder would not
    be visible to every executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="carelake-")
        spark.conf.set("spark.checkpoint.dir", root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing folder under the scratch folder."""
    return f"{scratch_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once under the shared scratch folder and read back, which cuts its lineage."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


class Lake:
    """Bronze, silver and gold tables under one root, registered as ``<prefix>_<layer>.<name>``."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = "carelake"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix

    @classmethod
    def in_scratch(cls, spark: SparkSession, purpose: str = "lake") -> "Lake":
        """A new, empty lake in the shared scratch folder with its own catalog prefix."""
        tag = uuid.uuid4().hex[:10]
        prefix = "".join(ch if ch.isalnum() else "_" for ch in purpose)
        return cls(spark, f"{scratch_dir(spark)}/{purpose}-{tag}", prefix=f"{prefix}_{tag}")

    def database(self, layer: str) -> str:
        return f"{self.prefix}_{layer}"

    def name(self, layer: str, table: str) -> str:
        return f"{self.database(layer)}.{table}"

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def exists(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(layer, table))

    def read(self, layer: str, table: str) -> DataFrame:
        return self.spark.table(self.name(layer, table))

    def read_if_exists(self, layer: str, table: str) -> DataFrame | None:
        self.attach(layer, table)
        return self.read(layer, table) if self.exists(layer, table) else None

    def overwrite(self, df: DataFrame, layer: str, table: str) -> str:
        """Replace a table's rows with ``df``: write a new version, then repoint the name."""
        return self.overwrite_together(layer, {table: df})[table]

    def overwrite_together(self, layer: str, tables: dict[str, DataFrame]) -> dict[str, str]:
        """Replace several tables of one layer as one step; returns where their new versions lie.

        All versions share a name, and a commit file of that name is written
        once every table is complete.  Versions without it are never read, so
        a run that dies in between leaves all tables as they were.  Columns
        that differ from those of the stored table are rejected before writing.
        """
        for table, df in tables.items():
            stored_table = self.read_if_exists(layer, table)
            if stored_table is not None and df.dtypes != stored_table.dtypes:
                raise ValueError(f"{self.name(layer, table)} has columns {stored_table.dtypes}, not {df.dtypes}")
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        version = f"v{stamp}-{uuid.uuid4().hex[:8]}"
        locations = {table: f"{self.path(layer, table)}/{version}" for table in tables}
        for table, df in tables.items():
            df.write.mode("errorifexists").parquet(locations[table])
        fs, commit = _fs(self.spark, self._commit_path(layer, version))
        fs.create(commit).close()
        for table, location in locations.items():
            self.register(layer, table, location)
        return locations

    def overwrite_clustered(self, df: DataFrame, layer: str, table: str, key: str, buckets: int | None = None) -> DataFrame:
        """Replace a table's rows by ``df`` in hash buckets of ``key``, each sorted by it; returns the table.

        Spark reads such a table as if it were shuffled and sorted already, so
        joins and groupings on ``key`` need no exchange between tables of equally
        many ``buckets`` (default: the session's shuffle partitions).  A bucket is
        read by one task: take enough of them, and aggregate ``df`` first where a
        few keys hold many rows.  Only the catalog knows the buckets, so the table
        is found by its name, not by :meth:`attach`.
        """
        spark, name = self.spark, self.name(layer, table)
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        version = f"clustered-{uuid.uuid4().hex[:12]}"
        written = f"{name}_{version[-12:]}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database(layer)}")
        rows = df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
        rows.option("path", f"{self.path(layer, table)}/{version}").saveAsTable(written, format="parquet")
        spark.sql(f"DROP TABLE IF EXISTS {name}")  # the catalog entry only: files of earlier versions stay
        spark.sql(f"ALTER TABLE {written} RENAME TO {name}")
        return spark.table(name)

    def _commit_path(self, layer: str, version: str) -> str:
        return f"{self.root}/{layer}/_commits/{version}"

    def register(self, layer: str, table: str, location: str, options: dict[str, str] | None = None) -> None:
        """Point ``<prefix>_<layer>.<table>`` at ``location`` (an existing Parquet folder)."""
        spark = self.spark
        name = self.name(layer, table)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database(layer)}")
        opts = ""
        if options:
            opts = "OPTIONS (" + ", ".join(f"'{k}' '{v}'" for k, v in options.items()) + ")"
        if spark.catalog.tableExists(name):
            new_schema = spark.read.options(**(options or {})).parquet(location).schema
            if new_schema == spark.table(name).schema:
                spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
                spark.catalog.refreshTable(name)
                return
            spark.sql(f"DROP TABLE {name}")
        spark.sql(f"CREATE TABLE {name} USING parquet {opts} LOCATION '{location}'")

    def attach(self, layer: str, table: str) -> bool:
        """Register the newest complete version of a table stored by an earlier session.

        Must run before a job decides between a first load and a merge, or
        a new session would take the first-load path and lose history.
        """
        if self.exists(layer, table):
            return True
        versions = [v for v in list_dirs(self.spark, self.path(layer, table)) if v.startswith("v")]
        for version in reversed(versions):
            if path_exists(self.spark, self._commit_path(layer, version)):
                self.register(layer, table, f"{self.path(layer, table)}/{version}")
                return True
        return False

    def sql(self, query: str, **frames: DataFrame) -> DataFrame:
        """Run Spark SQL over DataFrames exposed as temporary views under the given names."""
        for view, df in frames.items():
            df.createOrReplaceTempView(view)
        return self.spark.sql(query)

    def row_counts(self, tables: list[tuple[str, str]]) -> DataFrame:
        """One row per (layer, table): table_name, layer, row_count."""
        parts = [
            self.read(layer, table).groupBy().count().selectExpr(f"'{table}' AS table_name", f"'{layer}' AS layer", "count AS row_count")
            for layer, table in tables
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def run_timestamp() -> dt.datetime:
    """The wall-clock time stamped on rows written by one run."""
    return dt.datetime.fromtimestamp(time.time())
