"""Classifiers by held-out accuracy, sampling by its targets, shards by their laws."""

import binascii
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelake.llm import mixing, quality, sharding, toxicity
from carelake.llm.labelled import held_out, training_texts
from carelake.sources.tables import read_source


@pytest.fixture(scope="module")
def tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    return read_source(spark, folder, "documents"), read_source(spark, folder, "labels")


def accuracy(scored, labels, column):
    """Recall of label 1 and of label 0 among the held-out rows."""
    rows = scored.filter("held_out").join(labels.dropna(), "doc_id").select("predicted", column).collect()
    return [np.mean([r.predicted == label for r in rows if r[column] == label]) for label in (1, 0)]


def test_classifiers_are_right_on_the_held_out_fold(tables):
    docs, labels = tables
    assert min(accuracy(quality.score_quality(docs, labels), labels, "quality")) > 0.97
    # About a tenth of the toxic labels are on texts that hold no abuse.
    assert min(accuracy(toxicity.score_toxicity(docs, labels), labels, "toxic")) > 0.86


def test_classifiers_score_odd_texts_and_do_without_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "x" * 200_000), (None, "a")], "doc_id long, text string")
    none = spark.createDataFrame([(1, None, None)], "doc_id long, quality int, toxic int")
    for score in (quality.score_quality, toxicity.score_toxicity):
        assert all(0 <= r.score <= 1 for r in score(docs, none).collect())
    assert quality.score_quality(docs.limit(0), none).count() == 0


def test_the_held_out_fold_is_a_checksum_of_the_id(spark):
    rows = spark.range(200).withColumn("out", held_out(F.col("id"))).collect()
    assert all(r.out == (binascii.crc32(str(r.id).encode()) % 5 == 0) for r in rows)


def test_a_labelled_id_that_repeats_keeps_to_the_training_bound(spark):
    docs = spark.createDataFrame([(1, "same")] * 300 + [(1, f"text {i}") for i in range(300)] + [(2, "b"), (3, "c")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 0)], "doc_id long, toxic int")
    assert training_texts(docs, labels, "toxic", 50).count() == 50


def test_naming_a_group_does_not_make_a_text_toxic():
    # In this made-up training set one group is mentioned mostly in abuse.
    texts = [{"muslims", "idiot"}] * 30 + [{"idiot", "you"}] * 10 + [{"christians", "sing"}] * 30 + [{"muslims", "sing"}] * 2 + [{"you", "sing"}] * 10
    labels = np.array([1.0] * 40 + [0.0] * 42)
    terms = sorted(set().union(*texts) | {name for kind in toxicity.IDENTITY_TERMS for name in kind} | {toxicity.NEUTRAL})
    weights = dict(zip(terms, toxicity.fit(texts, labels, terms)[0]))
    assert abs(weights["muslims"] - weights["christians"]) < 0.1 * weights["idiot"]


@pytest.mark.parametrize("group, other, sing", [("muslims", "christians", "sing"), ("muslime", "christen", "singen"), ("musulmans", "hindous", "chantent"), ("musulmanes", "budistas", "cantan")])
def test_stems_of_a_group_do_not_make_a_text_toxic(group, other, sing):
    # Made-up training texts in which one group is mentioned mostly in abuse.
    lines = [f"{group} idiot"] * 30 + ["idiot you"] * 10 + [f"{other} {sing}"] * 30 + [f"{group} {sing}"] * 2 + [f"you {sing}"] * 10
    texts = [toxicity.words_of(line) for line in lines]
    terms = sorted(set().union(*texts))
    weights = dict(zip(terms, toxicity.fit(texts, np.array([1.0] * 40 + [0.0] * 42), terms)[0]))
    score = lambda text: sum(weights.get(w, 0) for w in toxicity.words_of(text))
    assert abs(score(group) - score(other)) < 0.1 * score("idiot")


def test_sampling_meets_the_targets(spark):
    cells = [("web", "en", 600), ("web", "de", 200), ("books", "en", 150), ("books", "de", 50), (None, "en", 20)]
    rows = [(i, "word " * 9 + ("license" if i % 3 == 0 else "end"), lang, source) for i, (source, lang) in enumerate((s, l) for s, l, n in cells for _ in range(n * 5))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    shares = {"source": {"web": 0.5, "books": 0.45, "": 0.05}, "lang": {"en": 0.6, "de": 0.4}, "topic": {"licensing": 0.5, "general": 0.5}}
    targets = {margin: spark.createDataFrame(list(values.items()), f"{margin} string, share double") for margin, values in shares.items()}
    drawn = mixing.mixture(docs, targets).toPandas()
    assert len(drawn) == len(rows) and drawn.probability.max() == pytest.approx(1)
    expected = drawn.tokens * drawn.probability
    for margin, values in shares.items():
        got = expected.groupby(drawn[margin]).sum() / expected.sum()
        assert got.to_dict() == pytest.approx(values, abs=1e-3)
    kept = mixing.sample_mixture(docs, targets)
    assert kept.columns == docs.columns and kept.count() == drawn.selected.sum() == pytest.approx(drawn.probability.sum(), rel=0.1)
    assert mixing.mixture(docs.limit(0)).count() == 0


def test_a_stray_row_does_not_shrink_the_sample(spark):
    rows = [(i, "word " * 400, "en", "web" if i % 4 else "books") for i in range(2_000)]
    docs = spark.createDataFrame([*rows, (-1, "stray", "en", None)], "doc_id long, text string, lang string, source string")
    rates = {r.source: r for r in mixing.sampling_rates(docs).collect()}
    assert rates["books"].probability == rates[""].probability == 1 < rates[""].wanted
    assert rates["web"].probability == pytest.approx(3**-0.1, rel=1e-3)


def test_shards_follow_the_key_and_slots_have_no_gap(spark):
    docs = spark.createDataFrame([(i, None if i % 7 == 0 else "é" * (i % 5), i) for i in range(3_000)] + [(5, "again", 0), (None, "x", 0), (None, "x", 0)], "doc_id long, text string, shard int")
    rows = sharding.assign_shards(docs, (1.0,) * 9 + (3.0,)).toPandas()
    assert len(rows) == 3_003
    for _, slots in rows.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))
    counts = rows["shard"].value_counts()
    assert counts[9] == pytest.approx(750, rel=0.15) and counts.drop(9).min() > 180
    assert set(rows[rows["shard"] != rows.grown_shard].grown_shard) == {10}
    grown = sharding.assign_shards(docs, (1.0,) * 9 + (3.0, 1.0)).toPandas()
    assert dict(zip(rows.doc_id.dropna(), rows.grown_shard[rows.doc_id.notna()])) == dict(zip(grown.doc_id.dropna(), grown["shard"][grown.doc_id.notna()]))
    row = rows[rows.doc_id == 3].iloc[0]
    assert (row["size"], row.text_crc32) == (22, binascii.crc32("ééé".encode()))
    assert sharding.assign_shards(docs.limit(0)).count() == 0


def test_targets_that_contradict_each_other_are_reported(spark):
    # All of source "a" is English, so it cannot be 90 % of the tokens and English only 10 %.
    cells = spark.createDataFrame([("a", "en", 50.0), ("b", "de", 50.0)], "source string, lang string, tokens double")
    share = lambda name, one, other: spark.createDataFrame([(one, 0.9), (other, 0.1)], f"{name} string, share double")
    contradicting = {"source": share("source", "a", "b"), "lang": share("lang", "de", "en")}
    with pytest.warns(UserWarning, match="contradict"):
        fitted = mixing.rake(cells, contradicting)
    missed = {(r.margin, r.value): r.gap for r in mixing.margin_gaps(fitted, contradicting).filter("gap > 0.01").collect()}
    assert missed == pytest.approx({("source", "a"): 8 / 9, ("source", "b"): 8})


def test_raked_weights_equal_a_plain_fit(spark):
    pick = random.Random(3)
    tokens = {(s, l): pick.uniform(1, 99) for s in "abc" for l in ("de", "en")}
    want = {"source": {"a": 0.5, "b": 0.3, "c": 0.2}, "lang": {"de": 0.4, "en": 0.6}}
    weights = dict(tokens)
    for _ in range(200):
        for at, margin in enumerate(want):
            sums = {v: sum(w for cell, w in weights.items() if cell[at] == v) for v in want[margin]}
            weights = {cell: w * want[margin][cell[at]] / sums[cell[at]] for cell, w in weights.items()}
    cells = spark.createDataFrame([(*cell, t) for cell, t in tokens.items()], "source string, lang string, tokens double")
    fitted = mixing.rake(cells, {m: spark.createDataFrame(list(v.items()), f"{m} string, share double") for m, v in want.items()})
    assert {(r.source, r.lang): r.weight for r in fitted.collect()} == pytest.approx(weights, rel=1e-3)
