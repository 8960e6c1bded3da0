"""Linking records of two tables that share no key, by learned match probabilities.

Pairs that share a blocking key are compared field by field.  How much each
kind of agreement counts follows from two rates: how often it occurs between
the records of one person, and how often between any two records.  The second
is counted from the data.  The first is learned without labels by expectation
maximisation over the few distinct comparison patterns, not over pairs.

Every join here has a side with a row or more for each record, which looks small
as a compressed file.  The hint MERGE keeps such sides off the driver, where a
broadcast would gather them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.sources.lake import stored

DIFFERENT, NEAR, SAME = 0, 1, 2  # NEAR: one letter inserted, deleted or replaced
MERGE = "merge"
RANDOM_PARTNERS = 20  # records compared by chance with each left record, to see how often unrelated values are near
ROUNDS = 50


@dataclass(frozen=True)
class Weights:
    """Log odds: of a match before any comparison, and added by each outcome of each field."""

    prior: float
    by_outcome: dict[str, dict[int, float]]


def with_typos(value: Column) -> Column:
    """``value`` and what is left of it without any one letter; values one edit apart share an element."""
    without = F.transform(F.sequence(F.lit(1), F.char_length(value)), lambda i: F.concat(F.substring(value, F.lit(1), i - 1), F.substring(value, i + 1, F.char_length(value))))
    return F.array_distinct(F.concat(F.array(value), F.when(F.char_length(value) > 1, without).otherwise(F.array(value))))


def _keys(records: DataFrame, record_id: str, blocks: Sequence[tuple[str, str]]) -> DataFrame:
    """(record_id, key): for each block (exact field, tolerant field), one key per variant; none where a field is null."""

    def variants(number: int, exact: str, tolerant: str) -> Column:
        hashed = F.transform(with_typos(F.col(tolerant)), lambda v: F.xxhash64(F.lit(number), F.col(exact), v))
        return F.when(F.col(exact).isNotNull() & F.col(tolerant).isNotNull(), hashed).otherwise(F.array().cast("array<bigint>"))

    keys = [variants(number, *block) for number, block in enumerate(blocks)]
    return records.select(record_id, F.explode(F.array_distinct(F.concat(*keys))).alias("_key"))


def _outcomes(pairs: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Each field of ``pairs`` (columns l and r) as DIFFERENT, NEAR or SAME; null if a side has no value."""
    compared = []
    for field in fields:
        left, right = F.col(f"l.{field}").cast("string"), F.col(f"r.{field}").cast("string")
        near = F.levenshtein(left, right, 1) == 1
        compared.append(F.when(left == right, SAME).when(near, NEAR).when(left.isNotNull() & right.isNotNull(), DIFFERENT).alias(field))
    return pairs.select("left_id", "right_id", *compared)


def _joined(pairs: DataFrame, left: DataFrame, right: DataFrame) -> DataFrame:
    ls = left.select("left_id", F.struct(*left.columns).alias("l"))
    rs = right.select("right_id", F.struct(*right.columns).alias("r"))
    return pairs.join(ls.hint(MERGE), "left_id").join(rs.hint(MERGE), "right_id")


def _chance_rates(left: DataFrame, right: DataFrame, fields: Sequence[str], sizes: tuple[int, int]) -> dict[str, dict[int, float]]:
    """How often any two records agree in each field: exactly from counts of values, nearly from random pairs."""
    places = F.lit(max(sizes[1], 1))
    partners = F.transform(F.sequence(F.lit(1), F.lit(RANDOM_PARTNERS)), lambda i: F.pmod(F.xxhash64("left_id", i), places))
    placed = right.select("right_id", F.pmod(F.xxhash64("right_id"), places).alias("_at"))
    chance = left.select("left_id", F.explode(partners).alias("_at")).join(placed.hint(MERGE), "_at")
    sampled = _outcomes(_joined(chance.select("left_id", "right_id"), left, right), fields)
    seen = sampled.agg(*[F.count_if(F.col(f) == NEAR).alias(f) for f in fields], *[F.count(f).alias(f"{f}_all") for f in fields]).first()
    rates = {}
    for field in fields:
        ls, rs = (t.filter(F.col(field).isNotNull()).groupBy(F.col(field).alias("v")).agg(F.count(F.lit(1)).cast("double").alias(n)) for t, n in ((left, "a"), (right, "b")))
        both = ls.join(rs.hint(MERGE), "v", "full").agg(F.sum(F.col("a") * F.col("b")), F.sum("a") * F.sum("b")).first()
        same = ((both[0] or 0) + 0.5) / ((both[1] or 0) + 1)
        near = (seen[field] + 0.5) / (seen[f"{field}_all"] + 1)
        rates[field] = {SAME: same, NEAR: near, DIFFERENT: max(1 - same - near, 1e-6)}
    return rates


def learn_weights(patterns: list[tuple[dict[str, int | None], int]], chance: dict[str, dict[int, float]], all_pairs: float) -> Weights:
    """Expectation maximisation over comparison patterns and their numbers of pairs."""
    matched = {f: {SAME: 0.9, NEAR: 0.05, DIFFERENT: 0.05} for f in chance}
    share = min(0.5, sum(n for _, n in patterns) / 2 / max(all_pairs, 1.0)) or 0.5
    for _ in range(ROUNDS):
        expected = {f: {SAME: 0.5, NEAR: 0.5, DIFFERENT: 0.5} for f in chance}
        total = 0.0
        for outcome, pairs in patterns:
            odds = share / (1 - share)
            for field, level in outcome.items():
                if level is not None:
                    odds *= matched[field][level] / chance[field][level]
            belief = pairs * odds / (1 + odds)
            total += belief
            for field, level in outcome.items():
                if level is not None:
                    expected[field][level] += belief
        matched = {f: {level: n / sum(levels.values()) for level, n in levels.items()} for f, levels in expected.items()}
        share = min(max(total, 0.5) / max(all_pairs, 1.0), 0.5)
    by_outcome = {f: {level: math.log(matched[f][level] / chance[f][level]) for level in levels} for f, levels in matched.items()}
    return Weights(math.log(share / (1 - share)), by_outcome)


def link_records(
    left: DataFrame, right: DataFrame, left_id: str, right_id: str, fields: Sequence[str], blocks: Sequence[tuple[str, str]], least: float = 0.5
) -> DataFrame:
    """(left_id, linked_id, probability) for every left record: its likeliest right record, null if below ``least``.

    ``fields`` are compared; a missing value counts neither for nor against a
    match.  Each of ``blocks`` names two fields: pairs are compared if the
    first is equal and the second equal or one letter apart in some block.
    Equally likely records give way to the one with the least id.  Ids are
    taken to be unique.
    """
    left = stored(left.select(F.col(left_id).alias("left_id"), *fields), "left-records")
    right = stored(right.select(F.col(right_id).alias("right_id"), *fields), "right-records")
    sizes = left.count(), right.count()
    candidates = _keys(left, "left_id", blocks).join(_keys(right, "right_id", blocks).hint(MERGE), "_key").select("left_id", "right_id").distinct()
    compared = stored(_outcomes(_joined(candidates, left, right), fields), "compared")
    patterns = [({f: r[f] for f in fields}, r["n"]) for r in compared.groupBy(*fields).agg(F.count(F.lit(1)).alias("n")).collect()]
    weights = learn_weights(patterns, _chance_rates(left, right, fields, sizes), float(sizes[0]) * sizes[1])

    odds = F.lit(weights.prior)
    for field, by_outcome in weights.by_outcome.items():
        added = F.lit(0.0)
        for level, weight in by_outcome.items():
            added = F.when(F.col(field) == level, weight).otherwise(added)
        odds = odds + added
    scored = compared.select("left_id", (1 / (1 + F.exp(-odds))).alias("p"), "right_id").filter(F.col("p") >= least)
    best = scored.groupBy("left_id").agg(F.min(F.struct((-F.col("p")).alias("p"), "right_id")).alias("best"))
    return left.select("left_id").join(best.hint(MERGE), "left_id", "left").select(
        F.col("left_id").alias(left_id), F.col("best.right_id").alias("linked_id"), (-F.col("best.p")).alias("probability")
    )
