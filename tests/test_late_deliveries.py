"""Deliveries that land in any order, and which files a refresh of a stored history rewrites."""

import os
import random

import pytest
from pyspark.sql import functions as F

from carelake.operators.batches import wall_clock
from carelake.plans import refresh, silver
from carelake.sources.buckets import BucketedTable
from carelake.sources.lake import Lake
from carelake.sources.tables import read_source
from tests.conftest import data_dir


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def landed(feed, deliveries):
    return feed.filter(F.col("arrived_at").isin(*map(wall_clock, deliveries)))


def deliveries_of(feed):
    return [r[0] for r in feed.select("arrived_at").distinct().orderBy("arrived_at").collect()]


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("table", ["providers", "provider_history"])
def test_any_landing_order_gives_the_table_of_a_rebuild(spark, table, seed):
    merge = {"providers": refresh.refresh_providers, "provider_history": refresh.refresh_provider_history}[table]
    rebuild = {"providers": silver.current_providers, "provider_history": silver.provider_history}[table]
    feed = read_source(spark, data_dir("sf0.001"), "provider_feed")
    order = deliveries_of(feed)
    random.Random(seed).shuffle(order)
    lake = Lake.in_scratch(spark, "shuffled")
    for last in (1, 4, 5, 9, len(order)):
        known = landed(feed, order[:last])
        assert rows(merge(lake, known)) == rows(rebuild(known))


def test_recorded_history_tells_what_was_known_after_each_run(spark):
    feed = read_source(spark, data_dir("odd"), "patient_feed")
    order = deliveries_of(feed)[:7]
    order = [order[i] for i in (0, 2, 3, 1, 6, 5, 4)]
    lake = Lake.in_scratch(spark, "recorded")
    known = []
    for run in range(1, len(order) + 1):
        refresh.refresh_recorded_patients(lake, landed(feed, order[:run]))
        known.append(rows(silver.patient_history(landed(feed, order[:run]))))
    table = refresh.refresh_recorded_patients(lake, landed(feed, order))
    for run, expected in enumerate(known, 1):
        then = table.filter((F.col("recorded_from") <= run) & (F.col("recorded_to").isNull() | (F.col("recorded_to") > run)))
        assert rows(then.drop("recorded_from", "recorded_to")) == expected


def test_a_refresh_leaves_the_files_of_other_buckets_alone(spark):
    feed = read_source(spark, data_dir("sf0.001"), "patient_feed")
    first, second = deliveries_of(feed)[:2]
    lake = Lake.in_scratch(spark, "buckets")
    refresh.refresh_patients(lake, landed(feed, [first]))
    store = BucketedTable(lake, "silver", "patients", "patient_id")

    def files():
        found = {}
        for folder, _, names in os.walk(store.path.removeprefix("file:")):
            found[os.path.basename(folder)] = {n for n in names if n.endswith(".parquet")}
        return {k: v for k, v in found.items() if v}

    one_patient = landed(feed, [second]).filter(F.col("patient_id") == landed(feed, [second]).select(F.min("patient_id")).scalar())
    before = files()
    refresh.refresh_patients(lake, landed(feed, [first]).unionByName(one_patient))
    after = files()
    assert len(before) == len(after) > 20
    assert before == after  # the delivered row changes nothing
    # A new phone number, made up for the test, in the third delivery.
    third = one_patient.withColumns({"phone": F.lit("changed"), "arrived_at": F.col("arrived_at") + F.expr("INTERVAL 1 DAY")})
    refresh.refresh_patients(lake, landed(feed, [first]).unionByName(one_patient).unionByName(third))
    added = {bucket: names - after[bucket] for bucket, names in files().items() if names != after[bucket]}
    assert [len(names) for names in added.values()] == [1]
    assert all(names >= after[bucket] for bucket, names in files().items())
    [written] = [f"{store.path}/{bucket}/{name}" for bucket, names in added.items() for name in names]
    assert sorted(r.is_active for r in spark.read.parquet(written).collect()) == ["N", "Y"]


def test_a_run_that_died_is_made_good_from_bronze(spark, monkeypatch):
    feed = read_source(spark, data_dir("sf0.001"), "provider_feed")
    order = deliveries_of(feed)
    lake = Lake.in_scratch(spark, "died")
    refresh.refresh_provider_history(lake, landed(feed, order[:3]))
    with monkeypatch.context() as broken:
        broken.setattr(BucketedTable, "replace", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh.refresh_provider_history(lake, landed(feed, order[:5]))
    assert rows(refresh.refresh_provider_history(lake, landed(feed, order[:5]))) == rows(silver.provider_history(landed(feed, order[:5])))
