"""Reading full snapshot files (CSV or Parquet)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from carelake.sources.feeds import CSV_OPTIONS


def read_snapshot(spark: SparkSession, path: str, fmt: str = "csv", schema: StructType | str | None = None) -> DataFrame:
    """Read a headed CSV (types inferred unless ``schema`` is given) or a Parquet snapshot."""
    if fmt == "parquet":
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(path)
    reader = spark.read.options(**CSV_OPTIONS)
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema).option("enforceSchema", False).option("mode", "FAILFAST")
    return reader.csv(path)
