"""Benchmark passages in training documents, found through SimHash windows.

A benchmark item is compared with windows of its own size.  Each window and
each item has a 64-bit SimHash over hashed word shingles, cut into four blocks of
16 bits.  Fingerprints at most 15 bits apart differ by three bits or fewer in
one block at least.  The index lists every value so near to an item's, so a join
on (size, block, value) meets all of them.  Pairs within that radius are then
compared by their shingles, each weighted by how often it occurs.

A window that reaches the similarity asked for shares most of its shingles with
the item.  So it is enough to look up every few shingles of a document among
those of the benchmark, as far apart as still leaves one hit in any such window,
and to lay windows where a hit puts them.  Nearly all positions of a clean
corpus need no fingerprint.

Items shorter than a shingle are looked up as they are, at every position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.joins import small_side
from carelake.llm.rows import ROW_KEY, with_row_keys
from carelake.sources.lake import stored
from carelake.sources.tables import read_source

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BLOCKS, BLOCK_BITS = 4, 16
BLOCK_RADIUS = 3  # bits
RADIUS = BLOCKS * (BLOCK_RADIUS + 1) - 1
NEAR_BLOCKS = [mask for mask in range(1 << BLOCK_BITS) if mask.bit_count() <= BLOCK_RADIUS]


def _words(text: Column) -> Column:
    """Runs of letters and digits in lower case."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def shingle_hashes(text: Column, step: int = 1, size: int = SHINGLE_WORDS) -> Column:
    """Hashes of every ``step``-th shingle of ``size`` words of a text, in order.

    A text with fewer words than a shingle is one shingle, a text without words has none.
    """

    def hashes(ws: Column) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.size(ws) - (size - 1), F.lit(1)), F.lit(step))
        return F.when(F.size(ws) > 0, F.transform(places, lambda i: F.xxhash64(F.slice(ws, i, size))))

    return F.coalesce(F.transform(F.array(_words(text)), hashes)[0], F.array().cast("array<bigint>"))


def windows_at(text: Column, places: Column) -> Column:
    """The windows of a text that start at ``places`` and span n shingles each; the text is hashed once for all."""

    def cut(hashes: Column) -> Column:
        window = lambda p: F.slice(hashes, p["start"] + 1, p["n"]).alias("window")
        return F.transform(places, lambda p: F.struct(p["start"].alias("start"), p["n"].alias("n"), window(p)))

    return F.transform(F.array(shingle_hashes(text)), cut)[0]


def lookup_step(sizes: list[int], similarity: float) -> int:
    """How far apart shingles may be looked up without missing an item of one of ``sizes``.

    A window as similar as asked for has at most n (1 - s) / (1 + s) shingles
    that the item lacks and is at least s n long, so it must span more
    lookups than that.
    """
    step = SHINGLE_WORDS + 1
    while step > 1 and any(int(n * similarity) // step <= n * (1 - similarity) / (1 + similarity) for n in sizes):
        step -= 1
    return step


def simhash(hashes: Column) -> Column:
    """The bits set in more than half of the hashes, as an array of blocks of bits."""

    def block(b: Column) -> Column:
        bits = F.sequence(F.lit(0), F.lit(BLOCK_BITS - 1))

        def bit(i: Column) -> Column:
            ones = F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, b * BLOCK_BITS + i).cast("int"))
            return F.when(ones * 2 > F.size(hashes), F.pow(F.lit(2), i).cast("int")).otherwise(F.lit(0))

        return F.aggregate(F.transform(bits, bit), F.lit(0), lambda a, v: a + v)

    return F.transform(F.sequence(F.lit(0), F.lit(BLOCKS - 1)), block)


def bit_distance(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, v: n + v)


def weighted_similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity of two arrays of shingles, each shingle weighted by its number of occurrences."""
    count = lambda values, wanted: F.size(F.filter(values, lambda v: v == wanted))
    shared = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, h: n + F.least(count(a, h), count(b, h)))
    return shared / (F.size(a) + F.size(b) - shared)


def short_items_within(texts: DataFrame, benchmark: DataFrame) -> DataFrame | None:
    """Where ``texts`` hold items of two words up to less than a shingle, as :func:`matching_windows`; None without such items."""
    words = F.size(_words(F.col("text")))
    short = stored(benchmark.select("item_id", words.alias("words"), "text").filter(F.col("words").between(2, SHINGLE_WORDS - 1)), "short-items")
    found = None
    for (size,) in short.select("words").distinct().collect():  # three sizes at most
        wanted = short.filter(F.col("words") == size).select("item_id", shingle_hashes(F.col("text"), 1, size)[0].alias("hash"))
        places = texts.select(ROW_KEY, F.posexplode(shingle_hashes(F.col("text"), 1, size)).alias("start", "hash"))
        hits = places.join(small_side(wanted), "hash").select(ROW_KEY, "item_id", F.lit(1.0).alias("similarity"), "start", F.lit(1).alias("n"))
        found = hits if found is None else found.union(hits)
    return found


def matching_windows(texts: DataFrame, benchmark: DataFrame, similarity: float) -> DataFrame:
    """Windows of ``texts`` (``ROW_KEY``, text) at least as similar to a benchmark item: ``ROW_KEY``, item_id, similarity, start, n."""
    items = stored(
        benchmark.select("item_id", shingle_hashes(F.col("text")).alias("item"))
        .filter(F.size("item") > 0)
        .select("item_id", "item", F.size("item").alias("n"), simhash(F.col("item")).alias("item_print")),
        "items",
    )
    anchors = items.select("n", F.posexplode("item").alias("offset", "hash")).distinct()
    step = lookup_step([r.n for r in anchors.select("n").distinct().collect()], similarity)
    windows = stored(
        texts.select(ROW_KEY, F.posexplode(shingle_hashes(F.col("text"), step)).alias("at", "hash"))
        .join(small_side(stored(anchors, "anchors")), "hash")
        .select(ROW_KEY, F.greatest(F.col("at") * step - F.col("offset"), F.lit(0)).alias("start"), "n")
        .distinct(),
        "windows",
    )
    places = stored(windows.groupBy(ROW_KEY).agg(F.collect_set(F.struct("start", "n")).alias("places")), "places")
    cut = stored(
        texts.join(small_side(places, values=F.size("places")), ROW_KEY)
        .select(ROW_KEY, F.inline(windows_at(F.col("text"), F.col("places"))))
        .filter(F.size("window") > 0)
        .withColumn("print", simhash(F.col("window"))),
        "prints",
    )
    blocks = items.select("item_id", "n", F.posexplode("item_print").alias("block", "value"))
    index = stored(blocks.withColumn("mask", F.explode(F.lit(NEAR_BLOCKS))).select("item_id", "n", "block", F.expr("value ^ mask").alias("bits")), "blocks")
    near = F.transform(F.zip_with("print", "item_print", lambda a, b: a.bitwiseXOR(b)), lambda x: F.bit_count(x) <= BLOCK_RADIUS)
    found = (
        cut.select("*", F.posexplode("print").alias("block", "bits"))
        .join(small_side(index), ["n", "block", "bits"])
        .drop("n")
        .join(small_side(items, values=F.col("n")), "item_id")
        .filter(bit_distance(F.col("print"), F.col("item_print")) <= RADIUS)
        .filter(F.col("block") == F.array_position(near, True) - 1)  # a pair counts in the first block that it shares
        .withColumn("similarity", weighted_similarity(F.col("window"), F.col("item")))
        .filter(F.col("similarity") >= similarity)
        .select(ROW_KEY, "item_id", "similarity", "start", "n")
    )
    short = short_items_within(texts, benchmark)
    return found if short is None else found.union(short)


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    similarity: float = SIMILARITY,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Benchmark items that a document holds: doc_id, item_id, similarity, first_shingle, n_shingles.

    One row per document and item, for the most similar window (the first of
    equals), from ``similarity`` up.  Texts that are null or hold no word
    match nothing; an item of one word matches only a text that is that word.  Rows that repeat an id are searched each and reported
    together; rows with a null id are left out.
    """
    texts = with_row_keys(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).filter("doc_id is not null"))
    found = stored(matching_windows(texts.select(ROW_KEY, "text"), benchmark, similarity), "matches")
    near = texts.select(ROW_KEY, "doc_id").join(small_side(found), ROW_KEY)
    best = F.max(F.struct("similarity", (-F.col("start")).alias("before"), "n")).alias("best")
    return near.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", "best.similarity", (-F.col("best.before")).alias("first_shingle"), F.col("best.n").alias("n_shingles")
    )


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows that hold a benchmark item, whatever their id; all columns stay."""
    rows = with_row_keys(docs)
    found = stored(matching_windows(rows.select(ROW_KEY, "text"), benchmark, SIMILARITY).select(ROW_KEY).distinct(), "contaminated")
    return rows.join(small_side(found), ROW_KEY, "left_anti").select(*docs.columns)


def decontamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, so that its scores stay meaningful."""
    return find_benchmark_passages(read_source(spark, data_dir, "documents"), read_source(spark, data_dir, "benchmark"))
