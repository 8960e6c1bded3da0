"""SimHash near-duplicates of texts, linked through Golay-code fuzzy hashing.

A text's 64-bit fingerprint takes the majority of each bit over the hashes of
its word shingles.  To find the fingerprints within three bits of each other
without comparing all pairs, a fingerprint is cut into segments of 23, 23 and
18 bits.  Three differing bits leave at least two segments with at most one
differing bit each.  The binary Golay code assigns every 23-bit segment to one
codeword; the codewords of a segment and of its one-bit neighbours are one or
six, and among the latter's is always that of any segment one bit away.  Each
pair of segments is a join key, one side spreading over the neighbours of the
first segment and the other side over those of the second.  The join therefore
misses no pair within three bits; the exact bit distance is checked after it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from carelake.llm.joins import small_side
from carelake.llm.rows import ROW_KEY, with_row_keys
from carelake.llm.workers import send_library
from carelake.operators.components import component_labels
from carelake.sources.lake import stored
from carelake.sources.tables import read_source

HASH_SEED = 42
MAX_DISTANCE = 3  # what the segments and keys below guarantee
SEGMENTS = ((0, 23), (23, 23), (46, 18))  # first bit, bits
GOLAY_POLYNOMIAL = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1


def simhash(text: str, shingle_words: int) -> int:
    """Signed 64-bit fingerprint of a text; zero if it has no word.

    A-Z are lower-cased and words are runs of characters other than ASCII
    white space.  A text with fewer words than a shingle is one shingle.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    first, last = (ends - lengths).tolist(), ends[min(shingle_words, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], HASH_SEED) for a, b in zip(first, last)), np.uint64, len(last))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 4096):
        octets = hashes[at : at + 4096].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """:func:`simhash` of a text column as a long; null counts as empty."""
    send_library()

    @F.pandas_udf(LongType())
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return hashed(F.coalesce(text, F.lit("")))


@lru_cache(maxsize=1)
def _golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainder of each 12-bit word shifted by 11 places, and the error pattern of each remainder."""
    remainders = np.zeros(4096, np.int64)
    for word in range(4096):
        rest = word << 11
        for bit in range(22, 10, -1):
            if rest >> bit & 1:
                rest ^= GOLAY_POLYNOMIAL << (bit - 11)
        remainders[word] = rest
    errors = np.zeros(2048, np.int64)
    for weight in (1, 2, 3):
        for bits in combinations(range(23), weight):
            pattern = sum(1 << b for b in bits)
            errors[remainders[pattern >> 11] ^ (pattern & 2047)] = pattern
    return remainders, errors


def golay_index(words: np.ndarray) -> np.ndarray:
    """12-bit index of the codeword within three bits of each 23-bit word (there is exactly one)."""
    remainders, errors = _golay_tables()
    return (words ^ errors[remainders[words >> 11] ^ (words & 2047)]) >> 11


def fuzzy_keys(fingerprints: np.ndarray, side: int) -> tuple[np.ndarray, np.ndarray]:
    """Join keys of fingerprints and the position of the fingerprint each belongs to.

    ``side`` 0 spreads over the neighbours of a pair's first segment, 1 over
    those of its second.
    """
    own, near = [], []
    for start, bits in SEGMENTS:
        words = (fingerprints.view(np.uint64) >> np.uint64(start)).astype(np.int64) & ((1 << bits) - 1)
        flips = np.array([0, *(1 << b for b in range(bits))], np.int64)
        own.append(golay_index(words))
        near.append(np.sort(golay_index(words[:, None] ^ flips), axis=1))
    keys, rows = [], []
    for pair, segments in enumerate(combinations(range(len(SEGMENTS)), 2)):
        wide = near[segments[side]]
        row, column = np.nonzero(np.diff(wide, axis=1, prepend=-1))
        parts = [wide[row, column], own[segments[1 - side]][row]]
        keys.append(pair << 24 | parts[side] << 12 | parts[1 - side])
        rows.append(row)
    return np.concatenate(keys), np.concatenate(rows)


def _keyed(prints: DataFrame, side: int) -> DataFrame:
    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            keys, rows = fuzzy_keys(values, side)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(values[rows])], names=["key", "fingerprint"])

    return prints.select("fingerprint").mapInArrow(expand, "key long, fingerprint long")


def close_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """All pairs (a, b), a < b, of distinct ``fingerprint`` values at most ``max_distance`` bits apart."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the keys guarantee distances from 0 to {MAX_DISTANCE}")
    send_library()
    a = _keyed(prints, 0).withColumnRenamed("fingerprint", "a")
    b = _keyed(prints, 1).withColumnRenamed("fingerprint", "b")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    return a.join(b, "key").filter((F.col("a") < F.col("b")) & near).select("a", "b").distinct()


def fingerprint_groups(hashed: DataFrame, first: Column, max_distance: int) -> DataFrame:
    """Least value of ``first`` in the group of every fingerprint of ``hashed``: fingerprint, first."""
    prints = stored(hashed.groupBy("fingerprint").agg(F.min(first).alias("first")), "prints")
    labels = component_labels(close_fingerprints(prints, max_distance), "a", "b")
    labelled = prints.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    least = labelled.groupBy("component").agg(F.min("first").alias("least"))
    return stored(labelled.join(least, "component").select("fingerprint", F.col("least").alias("first")), "groups")


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document.

    Returns one row per input row: doc_id, fingerprint (16 hex digits) and
    component_id, the least id that is reachable over fingerprints at most
    ``max_distance`` bits apart.  A null text counts as empty; texts without
    words share the fingerprint zero.  Rows with a null id keep their
    fingerprint and get the group of the others that have it, or null.
    """
    hashed = stored(
        docs.select(F.col(id_col).alias("doc_id"), fingerprint(F.col(text_col), shingle_words).alias("fingerprint")),
        "fingerprints",
    )
    groups = fingerprint_groups(hashed, F.col("doc_id"), max_distance).withColumnRenamed("first", "component_id")
    return hashed.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one row of every group, that with the least ``doc_id``; all columns stay.

    A null id comes after all others.  Rows are told apart even where they
    share an id: of those in one group one stays, those of other groups are
    not touched.
    """
    rows = with_row_keys(docs)
    hashed = stored(rows.select("doc_id", ROW_KEY, fingerprint(F.col("text"), shingle_words).alias("fingerprint")), "fingerprints")
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW_KEY)
    groups = fingerprint_groups(hashed, first, max_distance)
    dropped = hashed.join(groups, "fingerprint").filter(F.col(ROW_KEY) != F.col(f"first.{ROW_KEY}")).select(hashed[ROW_KEY])
    return rows.join(small_side(stored(dropped, "duplicates")), ROW_KEY, "left_anti").select(*docs.columns)


def simhash_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose wording is nearly the same, to keep one of each."""
    return simhash_groups(read_source(spark, data_dir, "documents"))
