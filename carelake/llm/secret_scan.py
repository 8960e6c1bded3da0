"""Secrets in texts: known formats, and strings that pass for random.

Three patterns find assignments of passwords and keys, cloud access keys and
long hexadecimal strings.  Other long strings that mix letters and digits are
put to a battery of randomness tests over the alphabet their encoding implies:
an even use of the alphabet, the number of runs above and below its middle, and
the correlation of neighbours.  Random keys pass; names, paths and slugs fail.
Whether a string fails is decided at a false-discovery rate within its class of
length, so that the many tests on a large corpus reject few real keys.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.sources.lake import stored
from carelake.sources.tables import read_source

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
RANDOM = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}"
KINDS = ("assign", "access", "hex", "random")  # in the order that breaks ties of spans
MIN_VALUE_CHARS = 6

# Encodings by the characters they use, narrowest first, each with its alphabet in code order.
ENCODINGS = (
    ("^[0-9a-f]+$", "0123456789abcdef"),
    ("^[0-9A-F]+$", "0123456789ABCDEF"),
    ("^[A-Z2-7]+$", "234567ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    ("^[0-9A-Za-z]+$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"),
    ("", "+-/0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ_abcdefghijklmnopqrstuvwxyz"),
)
BINS = 5
LENGTH_CLASSES = (28, 40, 64)  # a string's class is the number of these it reaches
FALSE_DISCOVERY_RATE = 0.05
EVIDENCE_STEPS = 10  # steps of -log10(p) in which p-values are counted
MAX_EVIDENCE = 30


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """``combine`` over every prefix of an array of integers.

    An append copies the array it extends, so prefixes are built within blocks
    of about the square root of the array's length, then over the blocks.
    """

    def prefixes(part: Column) -> Column:
        after = lambda done, v: F.coalesce(combine(F.get(done, F.size(done) - 1), v), v)
        return F.aggregate(part, F.array().cast("array<int>"), lambda done, v: F.array_append(done, after(done, v)))

    def joined(parts: Column) -> Column:
        totals = F.concat(F.array(F.lit(None).cast("int")), prefixes(F.transform(parts, lambda p: F.get(p, F.size(p) - 1))))
        shifted = lambda part, before: F.transform(part, lambda v: F.coalesce(combine(before, v), v))
        return F.flatten(F.zip_with(parts, F.slice(totals, F.lit(1), F.size(parts)), shifted))

    def blocks(all_values: Column) -> Column:
        width = F.greatest(F.ceil(F.sqrt(F.size(all_values))).cast("int"), F.lit(1))
        last = F.greatest(F.ceil(F.size(all_values) / width).cast("int") - 1, F.lit(0))
        cut = lambda size: F.transform(F.sequence(F.lit(0), last), lambda i: prefixes(F.slice(all_values, i * size + 1, size)))
        return _with(_with(width, cut), joined)

    return _with(values, blocks)


def _spans(text: Column, pattern: str, kind: str) -> Column:
    """Leftmost non-overlapping matches as (start, rank, kind, end, found), in code points.

    Splitting a text at a pattern leaves what lies between its matches, so
    the lengths of both add up to the positions.
    """
    entry = "array<struct<start:int,rank:int,kind:string,end:int,found:string>>"

    def placed(found: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
        ends = _running(F.zip_with(gaps, found, lambda gap, match: F.length(gap) + F.length(match)), lambda a, b: a + b)
        span = lambda match, end: F.struct(end - F.length(match), F.lit(KINDS.index(kind)), F.lit(kind), end, match)
        return F.zip_with(found, ends, span).cast(entry)

    return F.when(text.rlike(pattern), _with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)).otherwise(F.array().cast(entry))


def _apart(strings: Column, known: Column) -> Column:
    """The spans among ``strings`` that overlap none of ``known``.

    In order of their starts, a string is free if no known span before it
    reaches beyond its start and the next one begins at its end or later.
    """
    entry = "array<struct<start:int,is_string:boolean,end:int,span:struct<start:int,rank:int,kind:string,end:int,found:string>>>"
    listed = lambda spans, is_string: F.transform(
        spans, lambda s: F.struct(s["start"], F.lit(is_string), s["end"], s if is_string else F.lit(None))
    ).cast(entry)

    def free(events: Column) -> Column:
        reached = _running(F.transform(events, lambda e: F.when(e["is_string"], 0).otherwise(e["end"])), F.greatest)
        begins = F.transform(F.reverse(events), lambda e: F.when(e["is_string"], 2**31 - 1).otherwise(e["start"]))
        around = F.arrays_zip(events.alias("event"), reached.alias("reached"), F.reverse(_running(begins, F.least)).alias("next"))
        is_free = lambda a: a["event"]["is_string"] & (a["reached"] <= a["event"]["start"]) & (a["next"] >= a["event"]["end"])
        return F.transform(F.filter(around, is_free), lambda a: a["event"]["span"])

    return F.when((F.size(strings) == 0) | (F.size(known) == 0), strings).otherwise(_with(F.array_sort(F.concat(listed(strings, True), listed(known, False))), free))


def _two_sided(z: Column) -> Column:
    """Chance of a normal deviate at least as far from zero, by a rational approximation good to 1e-7."""

    def tail(x: Column) -> Column:
        series = lambda t: t * (0.254829592 + t * (-0.284496736 + t * (1.421413741 + t * (-1.453152027 + t * 1.061405429))))
        return F.least(F.lit(1.0), F.greatest(_with(1 / (1 + 0.3275911 * x), series) * F.exp(-x * x), F.lit(1e-30)))

    return _with(F.abs(z) / math.sqrt(2), tail)


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, v: total + v)


def _neighbours(values: Column, compare: Callable[[Column, Column], Column]) -> Column:
    return F.zip_with(F.slice(values, F.lit(2), F.size(values)), F.slice(values, F.lit(1), F.size(values) - 1), compare)


def _uniformity(codes: Column, letters: Column) -> Column:
    """Chi-squared test, with four degrees of freedom, of how often each fifth of the alphabet is used."""

    def deviation(low: int) -> Column:
        start, end = F.ceil(letters * low / BINS), F.ceil(letters * (low + 1) / BINS)
        expected = F.size(codes) * (end - start) / letters
        seen = F.size(F.filter(codes, lambda c: (c >= start) & (c < end)))
        return _with(expected, lambda e: F.pow(seen - e, F.lit(2.0)) / e)

    half = sum((deviation(b) for b in range(BINS)), F.lit(0.0)) / 2
    return _with(half, lambda h: F.greatest(F.exp(-h) * (1 + h), F.lit(1e-30)))


def _runs(codes: Column, letters: Column) -> Column:
    """Test of the number of runs of codes in the upper or the lower half of the alphabet."""
    n = F.size(codes)
    turns = F.size(F.filter(_neighbours(codes, lambda a, b: (a >= letters / 2) != (b >= letters / 2)), lambda turn: turn))

    def chance(mean: Column) -> Column:
        spread = F.sqrt(F.greatest((mean - 1) * (mean - 2) / (n - 1), F.lit(1e-9)))
        return _two_sided((turns + 1 - mean) / spread)

    above = F.size(F.filter(codes, lambda c: c >= letters / 2))
    return _with(_with(above, lambda a: 2 * a * (n - a) / n + 1), chance)


def _serial(codes: Column) -> Column:
    """Test of the correlation of each code with the next."""

    def chance(apart: Column) -> Column:
        spread = F.greatest(_sum(F.transform(apart, lambda d: d * d)), F.lit(1e-9))
        return _two_sided(_sum(_neighbours(apart, lambda a, b: a * b)) / spread * F.sqrt(F.size(apart)))

    mean = _sum(F.transform(codes, lambda c: c.cast("double"))) / F.size(codes)
    return _with(_with(mean, lambda m: F.transform(codes, lambda c: c - m)), chance)


def randomness(string: Column) -> Column:
    """p-value of a string against the hypothesis that it is random in the encoding its characters imply.

    Fisher's method combines the three tests: minus twice the sum of the
    logarithms is chi-squared with six degrees of freedom.
    """
    alphabet = F.coalesce(*(F.when(string.rlike(pattern), F.lit(letters)) for pattern, letters in ENCODINGS))

    def combined(half: Column) -> Column:
        return F.exp(-half) * (1 + half + half * half / 2)

    def test(encoded: Column) -> Column:
        codes, letters = encoded["codes"], encoded["letters"]
        return _with(-(F.ln(_uniformity(codes, letters)) + F.ln(_runs(codes, letters)) + F.ln(_serial(codes))), combined)

    def encode(letters: Column) -> Column:
        codes = F.transform(F.split(string, ""), lambda c: F.instr(letters, c) - 1)
        return _with(F.struct(codes.alias("codes"), F.length(letters).alias("letters")), test)

    return _with(alphabet, encode)


def _length_class(length: Column) -> Column:
    return sum(((length >= bound).cast("int") for bound in LENGTH_CLASSES), F.lit(0))


def _evidence(p: Column) -> Column:
    """-log10(p) in whole steps, rounded down."""
    return F.floor(F.least(-F.log10(F.greatest(p, F.lit(1e-300))), F.lit(float(MAX_EVIDENCE))) * EVIDENCE_STEPS).cast("int")


def rejection_levels(tested: DataFrame, rate: float = FALSE_DISCOVERY_RATE) -> dict[int, int]:
    """Least evidence at which strings of each length class count as not random.

    The Benjamini-Hochberg rule over counts of (length_class, evidence): the
    largest p-value that is at most ``rate`` times the share of strings with
    no larger one.  Counts have a fixed number of steps, whatever the corpus.
    """
    by_class = Window.partitionBy("length_class")
    counts = tested.groupBy("length_class", "evidence").count()
    ranked = counts.select(
        "length_class",
        "evidence",
        (F.sum("count").over(by_class.orderBy(F.col("evidence").desc())) / F.sum("count").over(by_class)).alias("share"),
    )
    largest_p = F.pow(F.lit(10.0), -F.col("evidence") / F.lit(float(EVIDENCE_STEPS)))
    levels = ranked.filter(largest_p <= rate * F.col("share")).groupBy("length_class").agg(F.min("evidence").alias("level"))
    return {r.length_class: r.level for r in levels.collect()}


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of likely secrets of every document: (doc_id, known, random).

    Both are arrays of (start, rank, kind, end), counted in code points with
    the end exclusive and sorted by start.  ``known`` holds the matches of the
    three formats; ``random`` holds strings outside them that pass for random.
    One row per input row; a null text counts as empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    known = F.concat(
        F.filter(_spans(text, ASSIGN, "assign"), lambda s: F.length(F.regexp_extract(s["found"], ASSIGN, 2)) >= MIN_VALUE_CHARS),
        _spans(text, ACCESS, "access"),
        _spans(text, HEX, "hex"),
    )
    bare = lambda spans: F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["rank"].alias("rank"), s["kind"].alias("kind"), s["end"].alias("end")))
    scanned = docs.select(F.col(id_col).alias("doc_id"), F.array_sort(bare(known)).alias("known"), _spans(text, RANDOM, "random").alias("strings"))
    tested = F.transform(
        _apart(F.col("strings"), F.col("known")),
        lambda s: F.struct(
            F.struct(s["start"].alias("start"), s["rank"].alias("rank"), s["kind"].alias("kind"), s["end"].alias("end")).alias("span"),
            _length_class(F.length(s["found"])).alias("length_class"),
            _evidence(randomness(s["found"])).alias("evidence"),
        ),
    )
    found = stored(scanned.select("doc_id", "known", tested.alias("tested")), "secrets")
    levels = rejection_levels(found.select(F.explode("tested").alias("t")).select("t.length_class", "t.evidence"))
    passes = lambda t: ~F.coalesce(
        *(F.when(t["length_class"] == c, t["evidence"] >= level) for c, level in levels.items()), F.lit(False)
    )
    return found.select("doc_id", "known", F.transform(F.filter("tested", passes), lambda t: t["span"]).alias("random"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets per document: counts by format, a digest of those spans, and all spans as text."""
    found = find_secrets(read_source(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(_listed(F.col("known")).cast("binary"), 256).alias("base_sha256"),
        _listed(F.array_sort(F.concat("known", "random"))).alias("spans"),
    )
