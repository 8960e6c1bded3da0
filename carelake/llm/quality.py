"""Text quality by a vote of the nearest labelled texts in a latent space.

A text is described by its words, hashed to a fixed number of terms, by how its
characters follow one another (letters, capitals, digits, space, punctuation)
and by how often words repeat.  Words tell articles from advertising; the other
terms tell prose from shouting, a table torn apart or a stuck key, in any
language.  A truncated singular value decomposition of labelled texts gives the
latent-semantic space.  Their vectors, whose number is bounded, go to every executor,
which compares each document with all of them by cosine, block by block.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

from carelake.llm.labelled import held_out, training_texts
from carelake.llm.workers import send_library
from carelake.sources.tables import read_source

MAX_TRAINING_ROWS = 6_000
LATENT_TERMS = 64
ITERATIONS = 4  # of the decomposition
NEIGHBOURS = 25
BLOCK_ROWS = 512
KEEP_SCORE = 0.3

#: Kind of each byte of UTF-8 text: 0 other mark, 1 a-z, 2 A-Z, 3 digit, 4 space, 5 line break, 6 mark of a sentence, 7 beyond ASCII.
KINDS = np.zeros(256, np.int64)
for _kind, _bytes in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\r\n\t", b".,;:'-"), 1):
    KINDS[list(_bytes)] = _kind
KINDS[128:] = 7
PATTERNS = 8**3
WORDS = 2**11
TERMS = PATTERNS + 2 + WORDS


@lru_cache(maxsize=200_000)
def word_term(word: bytes) -> int:
    """The term of a word; case and the marks around it do not matter."""
    return crc32(word.lower().strip(b".,;:!?'\"()[]-")) % WORDS


def describe(text: str) -> np.ndarray:
    """Square roots of the shares of three-byte patterns, of words that repeat one of the two before, and of hashed words."""
    terms = np.zeros(TERMS, np.float32)
    data = text.encode("utf-8", "surrogatepass")
    if len(data) >= 3:
        kinds = KINDS[np.frombuffer(data, np.uint8)]
        patterns = kinds[:-2] * 64 + kinds[1:-1] * 8 + kinds[2:]
        terms[:PATTERNS] = np.bincount(patterns, minlength=PATTERNS) / len(patterns)
    words = data.split()
    if len(words) > 2:
        terms[PATTERNS] = sum(map(bytes.__eq__, words, words[1:])) / len(words)
        terms[PATTERNS + 1] = sum(map(bytes.__eq__, words, words[2:])) / len(words)
    if words:
        terms[-WORDS:] = np.bincount(np.fromiter(map(word_term, words), np.int64, len(words)), minlength=WORDS) / len(words)
    return np.sqrt(terms)


class NeighbourModel(NamedTuple):
    """Labelled texts as unit vectors of the latent space, and the way into it."""

    centre: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def project(self, terms: np.ndarray) -> np.ndarray:
        latent = (terms - self.centre) @ self.directions
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-12)

    def score(self, terms: np.ndarray) -> np.ndarray:
        """Similarity-weighted share of label 1 among the nearest labelled texts of each row."""
        if not len(self.labels):
            return np.full(len(terms), 0.5)
        near = min(NEIGHBOURS, len(self.labels))
        scores = np.empty(len(terms))
        for at in range(0, len(terms), BLOCK_ROWS):
            cosines = self.project(terms[at : at + BLOCK_ROWS]) @ self.vectors.T
            nearest = np.argpartition(-cosines, near - 1, axis=1)[:, :near]
            weights = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 1e-6)
            scores[at : at + BLOCK_ROWS] = (weights * self.labels[nearest]).sum(axis=1) / weights.sum(axis=1)
        return np.clip(scores, 0, 1)


def leading_directions(centred: np.ndarray, count: int) -> np.ndarray:
    """The right singular vectors of the largest singular values, by subspace iteration."""
    start = np.random.default_rng(0).standard_normal((centred.shape[1], min(count, *centred.shape)))
    basis = np.linalg.qr(start)[0].astype(np.float32)
    for _ in range(ITERATIONS):
        basis = np.linalg.qr(centred.T @ (centred @ basis))[0]
    return basis @ np.linalg.svd(centred @ basis, full_matrices=False)[2].T


def fit(terms: np.ndarray, labels: np.ndarray) -> NeighbourModel:
    """The latent space of labelled texts and their place in it."""
    terms = terms.reshape(-1, TERMS)
    centre = terms.mean(axis=0) if len(terms) else np.zeros(TERMS, np.float32)
    directions = leading_directions(terms - centre, LATENT_TERMS) if len(terms) else np.zeros((TERMS, 1), np.float32)
    model = NeighbourModel(centre, directions.astype(np.float32), np.empty((0, 1)), labels.astype(np.float32))
    return model._replace(vectors=model.project(terms)) if len(terms) else model


def _terms(text: str) -> Column:
    """The terms of a text in half precision, as bytes: thousands of numbers a row would burden the driver as objects."""
    send_library()

    @F.pandas_udf(BinaryType())
    def described(texts: pd.Series) -> pd.Series:
        return pd.Series([describe(t).astype(np.float16).tobytes() for t in texts], dtype=object)

    return described(text)


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> NeighbourModel:
    """A model from at most ``max_rows`` labelled rows outside the held-out fold; the driver sees their terms only."""
    rows = training_texts(docs, labels, "quality", max_rows).select(_terms("text").alias("terms"), "label").collect()
    terms = np.frombuffer(b"".join(r.terms for r in rows), np.float16).astype(np.float32)
    return fit(terms, np.array([r.label for r in rows], np.float32))


def quality_score(spark: SparkSession, text: Column, model: NeighbourModel) -> Column:
    """Score from 0 to 1 of a text column, higher for better text; null counts as empty."""
    send_library()
    shared = spark.sparkContext.broadcast(tuple(model))

    @F.pandas_udf(DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        terms = np.stack([describe(t) for t in texts]) if len(texts) else np.empty((0, TERMS))
        return pd.Series(NeighbourModel(*shared.value).score(terms), dtype="float64")

    return score(F.coalesce(text, F.lit("")))


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = KEEP_SCORE) -> DataFrame:
    """One row per document: doc_id, held_out, score and predicted (1 from ``threshold`` up).

    Only whole texts enter a score.  Without any labelled row every score is 0.5.
    """
    scored = docs.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        quality_score(docs.sparkSession, F.col("text"), train(docs, labels)).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, to leave out text that is not worth training on."""
    return score_quality(read_source(spark, data_dir, "documents"), read_source(spark, data_dir, "labels"))
