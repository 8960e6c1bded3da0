"""Keys that tell the rows of a table apart even where their ids repeat or are null."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.sources.lake import stored

ROW_KEY = "__row_key"


def with_row_keys(rows: DataFrame) -> DataFrame:
    """``rows`` with a unique ``ROW_KEY``; stored, so that every later read sees the same keys."""
    return stored(rows.withColumn(ROW_KEY, F.monotonically_increasing_id()), "keyed-rows")
