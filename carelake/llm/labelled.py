"""Labelled documents for fitting classifiers, and the fold that is held out of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.sources.lake import stored

FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """Whether an id belongs to the fold that classifiers never learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def training_texts(docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int) -> DataFrame:
    """(text, label) of at most ``max_rows`` labelled documents outside the held-out fold.

    The rows are the first by the hash of their id, so the choice is the same
    on every run.  Null labels and labels other than 0 and 1 are left out.
    ``max_rows`` also bounds the ids that are broadcast to find the texts.
    Where ids repeat and more texts than that are found, those with the least
    hash of id and text stay.
    """
    chosen = (
        labels.select(F.col("doc_id").alias("labelled_id"), F.col(label_col).cast("int").alias("label"))
        .filter(F.col("label").isin(0, 1) & F.col("labelled_id").isNotNull() & ~held_out(F.col("labelled_id")))
        .orderBy(F.xxhash64("labelled_id"), "labelled_id", "label")
        .limit(max_rows)
    )
    texts = docs.select(F.col("doc_id").alias("labelled_id"), F.coalesce("text", F.lit("")).alias("text"))
    found = texts.join(F.broadcast(chosen), "labelled_id").select("text", "label", F.xxhash64("labelled_id", "text").alias("place"))
    rows = stored(found.withColumn("row", F.monotonically_increasing_id()), "labelled")
    if rows.count() > max_rows:
        last = rows.select("place", "row").orderBy("place", "row").limit(max_rows).agg(F.max(F.struct("place", "row"))).first()[0]
        rows = rows.filter((F.col("place") < last.place) | ((F.col("place") == last.place) & (F.col("row") <= last.row)))
    return rows.select("text", "label")
