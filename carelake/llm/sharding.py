"""Stable assignment of records to weighted shards by rendezvous hashing.

Every shard draws a score from the hash of the record's key and its own
number, and the highest score wins.  The choice depends on nothing but the key
and the shards, so adding a shard moves only the records that the new shard
wins, and changing a weight moves only records to or from that shard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.sources.lake import stored
from carelake.sources.tables import read_source

SHARDS = 40
ROWS_PER_RANK_BLOCK = 50_000
RECORD_OVERHEAD = 16  # bytes a stored record takes besides its text


def _draw(key: Column, shard: int, weight: float) -> Column:
    """The shard's score for a key: -weight / ln(u), u uniform in (0, 1), which wins in proportion to weight."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(2.0**53)
    return F.struct((F.lit(-float(weight)) / F.ln(uniform)).alias("score"), F.lit(shard).alias("shard"))


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Number of the shard, from 0, that wins ``key``; all null keys go to one shard."""
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    return F.array_max(F.array(*(_draw(key, i, w) for i, w in enumerate(weights))))["shard"]


def assign_shards(
    docs: DataFrame,
    weights: Sequence[float] = (1.0,) * SHARDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Shard and place of every document, and its shard once another of weight 1 is added.

    Returns doc_id, size (bytes of text plus record overhead), text_crc32,
    law (``key``: the id decides), shard, slot (from 0 without gaps in each
    shard) and grown_shard.  A null text has no bytes and the checksum of
    empty text.  Repeated ids share a shard and have a slot each.

    Each shard is cut into blocks by the hash of id and text, as many as keep
    a block small, even if very many rows share an id or have none; rows are
    numbered inside their block and start after the rows of the blocks before it.
    """
    key = F.col(id_col)
    text = F.coalesce(F.col(text_col), F.lit(""))
    records = stored(
        docs.select(
            key.alias("doc_id"),
            (F.octet_length(text) + F.lit(RECORD_OVERHEAD)).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            rendezvous_shard(key, weights).alias("shard"),
            rendezvous_shard(key, (*weights, 1.0)).alias("grown_shard"),
        ),
        "records",
    )
    blocks = max(16, records.count() // (len(weights) * ROWS_PER_RANK_BLOCK))
    placed = records.withColumn("block", F.pmod(F.xxhash64(F.lit("slot"), "doc_id", "text_crc32"), F.lit(blocks)))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("shard", "block")
        .count()
        .select("shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    )
    inside = Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32", "size")
    return (
        placed.withColumn("place", F.row_number().over(inside) - 1)
        .join(offsets, ["shard", "block"])
        .select(
            "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
            (F.col("offset") + F.col("place")).alias("slot"), "grown_shard",
        )
    )


def sharding_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, for writing a corpus that training jobs read in parallel."""
    return assign_shards(read_source(spark, data_dir, "documents"))
