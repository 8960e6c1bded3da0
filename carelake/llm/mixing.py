"""Sampling documents so that sources, languages and topics reach target shares of the tokens.

Tokens are summed by source, language and topic.  Iterative proportional
fitting scales these cells to each set of target shares in turn until all hold
at once.  A document is then kept with the probability of its cell, the largest
of which is 1: the sample is as large as the targets allow without repeats.
Cells that hold next to nothing of the sample have no say in its size; they are
kept whole and may miss their share.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm.joins import small_side
from carelake.llm.rows import ROW_KEY
from carelake.sources.lake import stored
from carelake.sources.tables import read_source

MARGINS = ("source", "lang", "topic")
TEMPER = 0.9
TOLERANCE = 1e-4
SWEEPS_PER_STEP = 3
MAX_STEPS = 20
NEGLIGIBLE = 1e-3  # share of the sample that may miss its targets so that the rest need not shrink

# Topics by words that give them away, first match first; other texts are "general".
TOPICS = (
    ("licensing", ("license", "licence", "copyright")),
    ("software", ("password", "token", "http", "function")),
    ("contact", ("@", "phone")),
)


def topic_of(text: Column) -> Column:
    """Topic of a text by the words it holds, whatever their case."""
    lowered = F.lower(text)
    matches = [F.when(F.greatest(*(F.contains(lowered, F.lit(word)) for word in words), F.lit(False)), name) for name, words in TOPICS]
    return F.coalesce(*matches, F.lit("general"))


def token_weight(text: Column) -> Column:
    """Words of a text by its spaces and line breaks, and one for its end."""
    return (F.length(text) - F.length(F.translate(text, " \n", "")) + 1).cast("double")


def _cell(table: str = "") -> tuple[Column, ...]:
    """Source, language and topic of a document of ``table`` (an alias with its dot)."""
    text = F.coalesce(f"{table}text", F.lit(""))
    return F.coalesce(f"{table}source", F.lit("")), F.coalesce(f"{table}lang", F.lit("")), topic_of(text)


def tempered_targets(cells: DataFrame, margin: str, temper: float = TEMPER) -> DataFrame:
    """Shares of a margin's values in proportion to their tokens to the power ``temper``, which lifts small ones."""
    sizes = cells.groupBy(margin).agg(F.pow(F.sum("tokens"), F.lit(temper)).alias("size"))
    return sizes.select(margin, (F.col("size") / F.sum("size").over(Window.partitionBy())).alias("share"))


def margin_gaps(fitted: DataFrame, targets: Iterable[str]) -> DataFrame:
    """How far the weights of :func:`rake` are from each target: margin, value, share, reached and gap, relative to the share.

    Shares are of all weight.  Targets for values that no cell has are not listed.
    """
    listed = F.array(*(F.struct(F.lit(m).alias("margin"), F.col(m).cast("string").alias("value"), F.col(f"{m}_share").alias("share")) for m in targets))
    sums = fitted.select("weight", F.inline(listed)).groupBy("margin", "value").agg(F.first("share").alias("share"), F.sum("weight").alias("reached"))
    return sums.withColumn("gap", F.abs(F.col("reached") - F.col("share")) / F.greatest("share", F.lit(1e-12)))


def rake(cells: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """``cells`` with a ``weight`` whose shares meet the targets of every margin.

    ``targets`` gives (value, share) for each margin column; values without a
    target get weight 0.  Fitting stops when no margin is off by more than
    ``TOLERANCE`` of its share, or after ``MAX_STEPS`` steps where targets
    contradict each other.  Then a warning is given, and :func:`margin_gaps`
    tells by how much each value misses its share.
    """
    for margin, shares in targets.items():
        cells = cells.join(shares.select(margin, F.col("share").alias(f"{margin}_share")), margin, "left").fillna(0.0, [f"{margin}_share"])
    fitted = stored(cells.withColumn("weight", F.col("tokens")), "raking")
    for _ in range(MAX_STEPS):
        for _ in range(SWEEPS_PER_STEP):
            for margin in targets:
                total = F.sum("weight").over(Window.partitionBy(margin))
                fitted = fitted.withColumn("weight", F.when(total > 0, F.col("weight") * F.col(f"{margin}_share") / total).otherwise(0.0))
        fitted = stored(fitted, "raking")
        if margin_gaps(fitted, targets).filter(F.col("gap") > TOLERANCE).isEmpty():
            return fitted
    warnings.warn("the targets contradict each other; margin_gaps() of the fitted cells tells which are missed", stacklevel=2)
    return fitted


def sampling_rates(docs: DataFrame, targets: dict[str, DataFrame] | None = None) -> DataFrame:
    """Probability of keeping a document, per (source, lang, topic).

    Without ``targets`` each margin aims at its tempered shares.  A null
    source or language counts as the empty name.  ``wanted`` is the rate that
    meets the targets: above 1 the cell would have to be repeated and falls
    short.  Such cells together aim at ``NEGLIGIBLE`` of the sample at most.
    """
    text = F.coalesce("text", F.lit(""))
    named = [column.alias(name) for name, column in zip(MARGINS, _cell())]
    cells = stored(docs.select(*named, token_weight(text).alias("tokens")).groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")), "cells")
    fitted = rake(cells, targets or {margin: tempered_targets(cells, margin) for margin in MARGINS})
    rates = fitted.select(*MARGINS, "weight", (F.col("weight") / F.col("tokens")).alias("rate"))
    from_top = F.sum("weight").over(Window.orderBy(F.desc("rate")))
    share = from_top / F.sum("weight").over(Window.partitionBy())
    top = rates.select("rate", share.alias("share")).filter(F.col("share") > NEGLIGIBLE).agg(F.max("rate")).first()[0] or 1.0
    wanted = F.col("rate") / top
    return rates.select(*MARGINS, F.least(wanted, F.lit(1.0)).alias("probability"), wanted.alias("wanted"))


def _with_rates(docs: DataFrame, targets: dict[str, DataFrame] | None) -> DataFrame:
    """``docs`` with the rate of their cell, a key of the row and, where its id repeats, that id again."""
    rates = small_side(stored(sampling_rates(docs, targets), "rates")).alias("rates")
    same_cell = [column == F.col(f"rates.{name}") for name, column in zip(MARGINS, _cell("docs."))]
    repeated = stored(docs.groupBy(F.col("doc_id").alias("id")).count().filter("count > 1 and id is not null").select("id"), "repeated-ids")
    keyed = docs.withColumn(ROW_KEY, F.monotonically_increasing_id()).alias("docs")
    return keyed.join(rates, same_cell).join(small_side(repeated).alias("repeated"), F.col("docs.doc_id") == F.col("repeated.id"), "left")


def _drawn(seed: int) -> Column:
    """Whether a document is kept: its place in (0, 1) lies below its probability.

    The place follows from the id alone, so that it stays when other documents
    come or go; only rows whose id is null or repeats add their key.
    """
    own = F.when(F.col("docs.doc_id").isNull() | F.col("repeated.id").isNotNull(), F.col(f"docs.{ROW_KEY}"))
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("docs.doc_id"), own), 11) / F.lit(2.0**53)
    return place < F.col("rates.probability")


def mixture(docs: DataFrame, targets: dict[str, DataFrame] | None = None, seed: int = 0) -> DataFrame:
    """The draw of every document: doc_id, source, lang, topic, tokens, probability and selected.

    One row per input row, each with a draw of its own.  ``tokens`` counts words and one for the end of the text.
    """
    source, lang, topic = _cell("docs.")
    return _with_rates(docs, targets).select(
        "docs.doc_id", source.alias("source"), lang.alias("lang"), topic.alias("topic"),
        token_weight(F.coalesce("docs.text", F.lit(""))).cast("long").alias("tokens"),
        "rates.probability", _drawn(seed).alias("selected"),
    )


def sample_mixture(docs: DataFrame, targets: dict[str, DataFrame] | None = None, seed: int = 0) -> DataFrame:
    """The documents that :func:`mixture` selects, with all their columns."""
    return _with_rates(docs, targets).filter(_drawn(seed)).select(*(F.col(f"docs.`{name}`") for name in docs.columns))


def mixing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw of every document, to balance a corpus that few sources and languages dominate."""
    return mixture(read_source(spark, data_dir, "documents"))
