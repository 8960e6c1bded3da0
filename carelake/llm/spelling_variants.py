"""Groups of spelling variants: words one letter apart, led to their common form.

Comparing every word with every other is out of the question, so letters are
first hashed to a few symbols.  Words one edit apart then have reduced words
that are equal or one edit apart too, and the reduced vocabulary is small enough
to write out the full one-edit neighbourhood of each of its entries.  Joining
these neighbourhoods with the reduced vocabulary finds every candidate pair;
the words themselves decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.sources.lake import stored
from carelake.sources.tables import read_source

LETTERS = "A-Za-zÀ-ÿ"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = "0123"
MIN_LENGTH = 7
MIN_COUNT = 2
DOMINANCE = 10  # how many times as frequent as a word its form has to be
SLIP_RATE = 31  # one run in so many loses a letter


def with_slips(run: Column, doc_id: Column, rate: int = SLIP_RATE) -> Column:
    """``run`` without one letter if the checksum of document and run is a multiple of ``rate``.

    Simulates typing errors at a known rate, the same ones in every run.
    """
    checksum = F.crc32(F.concat(F.coalesce(doc_id.cast("string"), F.lit("")), F.lit(":"), run).cast("binary"))
    at = (checksum % F.char_length(run)).cast("int")
    return F.when(checksum % rate == 0, F.concat(F.substring(run, F.lit(1), at), F.substring(run, at + 2, F.char_length(run)))).otherwise(run)


def count_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", slip_rate: int | None = None) -> DataFrame:
    """(word, n) for every word of at least ``MIN_LENGTH`` letters that occurs ``MIN_COUNT`` times or more.

    Words are maximal runs of Latin letters with only A-Z lower-cased.  Null
    texts have none.  ``slip_rate`` adds simulated slips before counting.
    """
    runs = F.regexp_extract_all(F.col(text_col), F.lit(f"([{LETTERS}]{{{MIN_LENGTH},}})"), F.lit(1))
    words = docs.select(F.col(id_col).alias("id"), F.explode(runs).alias("run"))
    word = F.translate("run", CAPITALS, CAPITALS.lower())
    if slip_rate:
        word = with_slips(word, F.col("id"), slip_rate)
    counted = words.select(word.alias("word")).filter(F.char_length("word") >= MIN_LENGTH).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counted.filter(F.col("n") >= MIN_COUNT)


def reduced(word: Column, symbols: str = SYMBOLS) -> Column:
    """``word`` with each letter hashed to one of ``symbols``."""
    letters = [chr(c) for c in (*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100))]
    return F.translate(word, "".join(letters), "".join(symbols[ord(c) % len(symbols)] for c in letters))


def neighbourhood(words: DataFrame, word_col: str, symbols: str = SYMBOLS) -> DataFrame:
    """Every row of ``words`` with each string at most one edit away, as ``neighbour``, each string once.

    Edits beside an equal symbol give the same string; only the first of them is made.
    """
    word = F.col(word_col)
    placed = words.withColumn("_at", F.explode(F.sequence(F.lit(0), F.char_length(word))))
    at = F.col("_at")
    parts = placed.withColumns(
        {
            "_head": F.substring(word, F.lit(1), at),
            "_before": F.when(at > 0, F.substring(word, at, F.lit(1))).otherwise(""),
            "_here": F.substring(word, at + 1, F.lit(1)),
            "_tail": F.substring(word, at + 2, F.char_length(word)),
        }
    )
    head, before, here, tail = (F.col(c) for c in ("_head", "_before", "_here", "_tail"))
    edits = [F.when(at == 0, word), F.when((here != "") & (here != before), F.concat(head, tail))]
    for symbol in symbols:
        edits.append(F.when((here != "") & (here != symbol), F.concat(head, F.lit(symbol), tail)))
        edits.append(F.when(before != symbol, F.concat(head, F.lit(symbol), here, tail)))
    return parts.select(*words.columns, F.explode(F.array(*edits)).alias("neighbour")).filter(F.col("neighbour").isNotNull())


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, n, other, other_n) for every ordered pair of words exactly one edit apart.

    Classes of words that share a reduced word are matched first, by hash, so
    that long lists of neighbours hold two numbers a row.  Adaptive execution
    can split a class with very many words, since no class is ever gathered.
    """
    classed = vocabulary.withColumn("_reduced", reduced(F.col("word"))).withColumn("_class", F.xxhash64("_reduced"))
    classes = classed.select("_reduced", "_class").distinct()
    around = neighbourhood(classes, "_reduced").select("_class", F.xxhash64("neighbour").alias("_near"))
    pairs = around.join(classes.select(F.col("_class").alias("_near")), "_near")
    others = classed.select(F.col("_class").alias("_near"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    candidates = classed.select("_class", "word", "n").join(pairs, "_class")
    return candidates.join(others, (candidates["_near"] == others["_near"]) & (F.levenshtein("word", "other", 1) == 1)).select(
        "word", "n", "other", "other_n"
    )


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where following ``forms`` (word, form) from each of its words ends.

    Every round doubles the number of steps taken.  A form is always more
    frequent than its word, so there are no circles.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        step = stored(roots.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")), "roots")
        roots = step.select("word", "root")
        if step.filter("_moved").isEmpty():
            return roots


def group_variants(vocabulary: DataFrame) -> DataFrame:
    """The form and root of every word of ``vocabulary`` (word, n), whose words are distinct.

    A word's form is its most frequent near word, the first in code-point
    order among equals, if that is at least ``DOMINANCE`` times as frequent
    as the word; else null.  ``root`` is the last word reached by following
    forms, or the word itself.  ``n_near`` counts the near words and
    ``form_n`` is how often the form occurs.
    """
    vocabulary = stored(vocabulary.select("word", "n"), "vocabulary")
    best = F.min(F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("word")))
    near = near_words(vocabulary).groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    form_n = -F.col("best.n")
    is_form = form_n >= DOMINANCE * F.col("n")
    near = stored(near.select("word", "n_near", F.when(is_form, F.col("best.word")).alias("form"), F.when(is_form, form_n).alias("form_n")), "near-words")
    roots = last_forms(near.filter(F.col("form").isNotNull()))
    return vocabulary.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"
    )


def spelling_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents, with simulated slips that a clean-up should undo."""
    return group_variants(count_words(read_source(spark, data_dir, "documents"), slip_rate=SLIP_RATE))
