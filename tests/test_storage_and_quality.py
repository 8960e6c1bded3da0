"""Table store behaviour, profiles, clusters and delivery profiles on small hand-made inputs."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from carelake.operators.components import connected_components
from carelake.operators.profile import column_profile, duplicate_key_count, null_profile
from carelake.sources.lake import Lake, scratch_dir


def test_overwrite_twice_keeps_one_copy_and_failed_write_keeps_old_rows(spark):
    lake = Lake.in_scratch(spark, "t")
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "k int, v string")
    lake.overwrite(df, "bronze", "x")
    lake.overwrite(lake.read("bronze", "x"), "bronze", "x")
    assert sorted(map(tuple, lake.read("bronze", "x").collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
    failing = df.withColumn("v", F.raise_error(F.lit("boom")).cast("string"))
    with pytest.raises(Exception):
        lake.overwrite(failing, "bronze", "x")
    assert lake.read("bronze", "x").count() == 3


def test_a_new_session_attaches_the_newest_version(spark):
    lake = Lake.in_scratch(spark, "t")
    lake.overwrite(spark.createDataFrame([(1,)], "k int"), "silver", "y")
    lake.overwrite(spark.createDataFrame([(2,)], "k int"), "silver", "y")
    other = Lake(spark, lake.root, prefix=f"other_{uuid.uuid4().hex[:6]}")
    assert other.read_if_exists("silver", "y").collect()[0].k == 2


def test_profiles(spark):
    df = spark.createDataFrame([(1, None), (1, ""), (2, "x"), (None, "y"), (None, None)], "id int, s string")
    assert tuple(null_profile(df).collect()[0]) == (2, 2)
    assert duplicate_key_count(df, ["id"]).collect()[0][0] == 2
    rows = {r.column_name: tuple(r) for r in column_profile(df, "t", "id").collect()}
    assert rows == {"id": ("t", "id", 5, 2, 2), "s": ("t", "s", 5, 2, 2)}
    empty = spark.createDataFrame([], "id int, s string")
    assert tuple(null_profile(empty).collect()[0]) == (0, 0)


def brute_force_components(links):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_value = {}
    for node, value in links:
        find(node)
        by_value.setdefault(value, []).append(node)
    for nodes in by_value.values():
        for n in nodes[1:]:
            a, b = find(nodes[0]), find(n)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_connected_components_follow_chains(spark):
    links = [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (3, "c"), (4, "c"), (10, "z"), (11, "y"), (12, "y"), (5, "d"), (6, "e")]
    got = {r[0]: r[1] for r in connected_components(spark.createDataFrame(links, "n bigint, v string"), "n", "v").collect()}
    assert got == brute_force_components(links)


def test_scratch_dir_comes_from_the_session(spark):
    assert scratch_dir(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")


def test_sql_over_named_frames_and_sensitive_columns(spark):
    from carelake.plans.gold import drop_sensitive

    lake = Lake.in_scratch(spark, "t")
    df = spark.createDataFrame([(1, "a@x", "street", "Ann")], "id int, email string, address string, name string")
    assert lake.sql("SELECT count(*) AS n FROM people", people=df).collect()[0].n == 1
    assert drop_sensitive(df).columns == ["id", "name"]


def test_patient_mart_reads_no_contact_columns(spark):
    from carelake.plans import gold, silver
    from tests.conftest import data_dir

    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        patients = silver.patient_history_job(spark, data_dir("sf0.001"), columns=gold.MART_PATIENT_COLUMNS)
        plans = silver.silver_insurance_plan_rows(spark, data_dir("sf0.001"))
        gold.patient_analytics(patients, plans).explain()
    scans = [line for line in out.getvalue().splitlines() if "ReadSchema" in line and "patient_id" in line]
    assert scans and all("email" not in s and "address" not in s for s in scans)


def test_a_write_that_dies_between_tables_changes_none(spark):
    lake = Lake.in_scratch(spark, "crash")
    one = spark.createDataFrame([(1,)], "id int")
    lake.overwrite_together("silver", {"history": one, "log": one})
    broken = one.select(F.raise_error(F.lit("stop")).cast("int").alias("id"))
    with pytest.raises(Exception):
        lake.overwrite_together("silver", {"history": one.union(one), "log": broken})
    later = Lake(spark, lake.root, prefix=f"{lake.prefix}_later")
    assert later.read_if_exists("silver", "history").count() == 1
    assert later.read_if_exists("silver", "log").count() == 1


def test_changed_columns_are_rejected_before_writing(spark):
    lake = Lake.in_scratch(spark, "columns")
    lake.overwrite(spark.createDataFrame([(1,)], "id int"), "silver", "t")
    with pytest.raises(ValueError):
        lake.overwrite(spark.createDataFrame([("a",)], "id string"), "silver", "t")
    assert lake.read("silver", "t").dtypes == [("id", "int")]


def test_marks_mean_the_same_in_every_session_time_zone(spark):
    from carelake.operators.batches import batches_since

    mark = dt.datetime(2024, 5, 1, 3, 0)
    rows = spark.sql("SELECT * FROM VALUES (timestamp_ntz'2024-05-01 03:00:00'), (timestamp_ntz'2024-05-01 03:00:01') AS t(at)")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", other)
            assert batches_since(rows, "at", mark).count() == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_refresh_in_a_new_process_merges_nothing_twice(spark):
    from carelake.plans import refresh
    from carelake.sources.tables import read_source
    from tests.conftest import data_dir

    feed = read_source(spark, data_dir("sf0.001"), "provider_feed")
    first_half = feed.filter("arrived_at < timestamp_ntz'2024-07-01'")
    lake = Lake.in_scratch(spark, "rerun")
    for table, merge in (("providers", refresh.refresh_providers), ("provider_history", refresh.refresh_provider_history)):
        merge(lake, first_half)
        whole = sorted(map(tuple, merge(lake, feed).collect()), key=repr)
        later = Lake(spark, lake.root, prefix=f"{lake.prefix}_{table}")
        assert sorted(map(tuple, merge(later, feed).collect()), key=repr) == whole
        at_once = merge(Lake.in_scratch(spark, "once"), feed)
        assert sorted(map(tuple, at_once.collect()), key=repr) == whole


def test_rule_checks_compile_and_name_failed_rules_in_order(spark):
    from carelake.operators.validate import validate

    rows = spark.createDataFrame([(1, 1), (0, 1), (0, 0), (None, 1)], "a int, b int")
    checked = validate(rows, {"a_set": F.col("a") > 0, "b_set": F.col("b") > 0})
    assert [(r.failed_rules, r.is_valid) for r in checked.collect()] == [([], True), (["a_set"], False), (["a_set", "b_set"], False), (["a_set"], False)]
    assert "lambda" not in checked._jdf.queryExecution().executedPlan().toString()


def test_claim_refresh_parses_amounts_once(spark, monkeypatch):
    from carelake.plans import refresh
    from carelake.sources.tables import read_source
    from tests.conftest import data_dir

    lake, written = Lake.in_scratch(spark, "claims-once"), {}
    store = lake.overwrite_together
    monkeypatch.setattr(lake, "overwrite_together", lambda layer, tables: written.update(tables) or store(layer, tables))
    refresh.refresh_claims(lake, read_source(spark, data_dir("sf0.001"), "claim_feed"))
    assert sorted(written) == ["claims", "claims_quarantine"]
    assert all("[0-9]{1,10}" not in table._jdf.queryExecution().optimizedPlan().toString() for table in written.values())
