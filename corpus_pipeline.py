"""From raw documents to the shards of a training corpus.

Each stage takes the documents that the stage before it kept, as stored, and
returns those it keeps with their columns unchanged; the last one returns each
document's shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.decontamination import without_benchmark_passages
from carelake.llm.mixing import sample_mixture
from carelake.llm.quality import KEEP_SCORE, quality_score, train
from carelake.llm.sharding import assign_shards
from carelake.llm.simhash_dedup import without_near_duplicates
from carelake.sources.lake import stored
from carelake.sources.tables import read_source


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; it learns from the labelled raw documents."""
    model = train(read_source(spark, sf_dir, "documents"), read_source(spark, sf_dir, "labels"))
    return docs.filter(quality_score(spark, F.col("text"), model) >= KEEP_SCORE)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of every group of near-duplicates."""
    return without_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_benchmark_passages(docs, read_source(spark, sf_dir, "benchmark"))


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that large sources, languages and topics weigh less."""
    return sample_mixture(docs)


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shard and slot of every remaining document."""
    return assign_shards(docs)


STAGES = [
    ("quality classifier", keep_good_text),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", balance_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``, storing what each one keeps."""
    docs = read_source(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
