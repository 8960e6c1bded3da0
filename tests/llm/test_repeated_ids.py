"""Stages decide on rows, also where ids repeat or are null."""

import pytest

from carelake.llm import decontamination, mixing, simhash_dedup

SCHEMA = "doc_id long, text string, lang string, source string"


def test_one_row_of_every_group_stays(spark):
    a, b, c = (" ".join(f"{letter}{i}" for i in range(40)) for letter in "abc")
    rows = [(5, a), (5, b), (3, b), (3, b), (None, b), (None, c), (None, c)]
    docs = spark.createDataFrame([(*row, "en", "web") for row in rows], SCHEMA)
    kept = simhash_dedup.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(5, a), (3, b), (None, c)} and kept.count() == 3


def test_only_rows_with_a_passage_are_dropped(spark):
    item = " ".join(f"q{i}" for i in range(20))
    docs = spark.createDataFrame([(1, item, "en", "web"), (1, "clean", "en", "web"), (None, f"x {item}", "en", "web"), (None, "clean", "en", "web")], SCHEMA)
    kept = decontamination.without_benchmark_passages(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, "clean"), (1, "clean")]


def test_rows_without_an_id_of_their_own_are_drawn_one_by_one(spark):
    rows = [(None if i % 2 else 7, "some words", "en", "web") for i in range(4_000)] + [(i, "some words", "en", "books") for i in range(100, 300)]
    drawn = mixing.mixture(spark.createDataFrame(rows, SCHEMA)).filter("source = 'web'").toPandas()
    assert len(drawn) == 4_000 and drawn.probability.max() < 0.8
    for part in (drawn[drawn.doc_id.isna()], drawn[drawn.doc_id.notna()]):
        assert part.selected.mean() == pytest.approx(part.probability.mean(), abs=0.05)
