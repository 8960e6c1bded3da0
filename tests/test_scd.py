"""Type 1 and Type 2 merges: worked cases, and the patient history against a row-by-row reference."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carelake.operators.scd import scd1_merge, scd2_merge
from carelake.plans import silver
from tests.conftest import data_dir

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
T1, T2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
VERSION = "k int, phone string, plan int, addr string, start_date date, arrived_at timestamp_ntz, end_date date, is_active string"
INCOMING = "k int, phone string, plan int, addr string, start_date date, arrived_at timestamp_ntz"


def worked_case(spark):
    before = [(1, "111", 1, "a"), (2, "222", 1, "a"), (3, "333", 1, "a"), (4, "444", 1, "a"), (5, None, 1, "a"), (6, "666", 1, "a"), (7, None, 1, "a"), (8, "888", 1, "a")]
    incoming = [(1, "111", 1, "a"), (2, "229", 1, "a"), (3, "333", 2, "a"), (4, "444", 1, "b"), (5, "555", 1, "a"), (6, None, 1, "a"), (7, "777", 2, "a"), (9, "999", 1, "a")]
    target = spark.createDataFrame([(k, p, q, a, D1, T1, None, "Y") for k, p, q, a in before], VERSION)
    source = spark.createDataFrame([(k, p, q, a, D2, T2) for k, p, q, a in incoming], INCOMING)
    return target, source


def test_type2_default_ignores_changes_to_or_from_null(spark):
    target, source = worked_case(spark)
    rows = scd2_merge(target, source, ["k"], ["phone", "plan"], "arrived_at").collect()
    assert len(rows) == 12 and sum(r.is_active == "Y" for r in rows) == 9
    by_key = {}
    for r in rows:
        by_key.setdefault(r.k, []).append(r)
    assert [r.is_active for r in by_key[5]] == ["Y"] and by_key[5][0].phone is None
    assert [r.addr for r in by_key[4]] == ["a"]
    closed = sorted(r.k for r in rows if r.is_active == "N")
    assert closed == [2, 3, 7]
    assert all(r.end_date == D2 for r in rows if r.is_active == "N")


def test_type2_null_safe_closes_on_null_changes(spark):
    target, source = worked_case(spark)
    rows = scd2_merge(target, source, ["k"], ["phone", "plan"], "arrived_at", null_safe=True).collect()
    assert len(rows) == 14 and sum(r.is_active == "Y" for r in rows) == 9
    assert sorted(r.k for r in rows if r.is_active == "N") == [2, 3, 5, 6, 7]


def test_type2_rerun_of_same_delivery_changes_nothing(spark):
    target, source = worked_case(spark)
    once = scd2_merge(target, source, ["k"], ["phone", "plan"], "arrived_at")
    twice = scd2_merge(once, source, ["k"], ["phone", "plan"], "arrived_at")
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


def test_type2_two_different_rows_of_one_key_in_one_delivery_fail(spark):
    source = spark.createDataFrame([(1, "1", 1, "a", D2, T2), (1, "2", 1, "a", D2, T2)], INCOMING)
    with pytest.raises(Exception, match="more than one distinct row"):
        scd2_merge(None, source, ["k"], ["phone", "plan"], "arrived_at").collect()


def test_type2_shuffles_rows_once_and_drops_repeated_ones(spark):
    source = spark.range(1000).selectExpr("id * 7 AS k", "'1' AS phone", "1 AS plan", "'a' AS addr", "date'2024-02-01' AS start_date", "timestamp_ntz'2024-02-01' AS arrived_at")
    merged = scd2_merge(None, source, ["k"], ["phone", "plan"], "arrived_at")
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    merged = scd2_merge(None, source.unionAll(source).coalesce(1), ["k"], ["phone", "plan"], "arrived_at")
    assert merged.count() == merged.select("k").distinct().count() == 1000
    assert scd2_merge(merged, source.unionAll(source).repartition(3), ["k"], ["phone", "plan"], "arrived_at").count() == 1000


def test_type1_cases(spark):
    schema = "k int, v string"
    t = spark.createDataFrame([(1, "a"), (2, "b")], schema)
    s = spark.createDataFrame([(2, "c"), (3, "d")], schema)
    assert sorted(map(tuple, scd1_merge(t, s, ["k"]).collect())) == [(1, "a"), (2, "c"), (3, "d")]
    t = spark.createDataFrame([(1, "a")], schema)
    s = spark.createDataFrame([(1, None)], schema)
    assert [tuple(r) for r in scd1_merge(t, s, ["k"]).collect()] == [(1, None)]
    nulls = spark.createDataFrame([(None, "a")], schema)
    assert len(scd1_merge(nulls, nulls, ["k"]).collect()) == 2
    s = spark.createDataFrame([(1, "b"), (1, "c")], schema)
    with pytest.raises(Exception, match="more than one distinct row"):
        scd1_merge(t, s, ["k"]).collect()


def reference_history(rows, null_safe):
    """Row-by-row Type 2 replay in plain Python: one run per delivery, in arrival order."""
    deliveries = {}
    for r in rows:
        deliveries.setdefault(r["arrived_at"], {})[r["patient_id"]] = r
    active, versions = {}, []
    for arrived in sorted(deliveries):
        day = arrived.date()
        for pid, r in deliveries[arrived].items():
            cur = active.get(pid)
            if cur is not None:
                if null_safe:
                    changed = cur["phone"] != r["phone"] or cur["insurance_plan_id"] != r["insurance_plan_id"]
                else:
                    changed = any(cur[c] is not None and r[c] is not None and cur[c] != r[c] for c in ("phone", "insurance_plan_id"))
                if not changed:
                    continue
                cur["end_date"], cur["is_active"] = day, "N"
            version = dict(r, start_date=day, end_date=None, is_active="Y")
            versions.append(version)
            active[pid] = version
    return {(v["patient_id"], v["arrived_at"]): (v["phone"], v["insurance_plan_id"], v["start_date"], v["end_date"], v["is_active"]) for v in versions}


@pytest.mark.parametrize("null_safe", [False, True])
def test_patient_history_matches_row_by_row_replay(spark, null_safe):
    feed = spark.read.parquet(f"{data_dir('odd')}/patient_feed.parquet")
    rows = [r.asDict() for r in feed.select("patient_id", "phone", "insurance_plan_id", "arrived_at").collect()]
    expected = reference_history(rows, null_safe)
    got_rows = silver.patient_history(feed, null_safe=null_safe).collect()
    got = {(r.patient_id, r.arrived_at): (r.phone, r.insurance_plan_id, r.start_date, r.end_date, r.is_active) for r in got_rows}
    assert len(got_rows) == len(got)
    assert got == expected


def test_catch_up_over_many_deliveries_equals_one_run_per_delivery(spark):
    feed = spark.read.parquet(f"{data_dir('odd')}/patient_feed.parquet")
    deliveries = [r[0] for r in feed.select("arrived_at").distinct().orderBy("arrived_at").collect()]
    cut = deliveries[len(deliveries) // 2]
    step = silver.patient_history(feed.filter(F.col("arrived_at") < cut)).checkpoint()
    step = silver.patient_history(feed.filter(F.col("arrived_at") >= cut), step)
    whole = silver.patient_history(feed)
    assert sorted(map(tuple, step.collect()), key=repr) == sorted(map(tuple, whole.collect()), key=repr)


def test_every_patient_has_one_active_version_and_versions_abut(spark):
    feed = spark.read.parquet(f"{data_dir('odd')}/patient_feed.parquet")
    rows = silver.patient_history(feed, null_safe=True).collect()
    per = {}
    for r in rows:
        per.setdefault(r.patient_id, []).append(r)
    for versions in per.values():
        versions.sort(key=lambda r: (r.start_date, r.arrived_at))
        assert sum(v.is_active == "Y" for v in versions) == 1
        for a, b in zip(versions, versions[1:]):
            assert a.end_date == b.start_date


def test_type2_rows_without_a_key_are_each_inserted(spark):
    day = "start_date date, at timestamp_ntz"
    rows = spark.createDataFrame(
        [(None, "a", dt.date(2024, 1, 1), dt.datetime(2024, 1, 1)), (None, "b", dt.date(2024, 1, 1), dt.datetime(2024, 1, 1)), (1, "c", dt.date(2024, 1, 1), dt.datetime(2024, 1, 1))],
        f"id int, phone string, {day}",
    )
    merged = scd2_merge(None, rows, ["id"], ("phone",), "at")
    again = scd2_merge(merged, rows, ["id"], ("phone",), "at")
    assert sorted(r.phone for r in merged.collect()) == ["a", "b", "c"]
    assert sorted(r.phone for r in again.collect()) == ["a", "a", "b", "b", "c"]
    assert all(r.is_active == "Y" and r.end_date is None for r in again.collect())
