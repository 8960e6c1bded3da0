"""Episodes of care over clustered tables, and reviews of claims money."""

import datetime as dt
from decimal import Decimal

import pytest

from carelake.operators.asof import match_version_in_force
from carelake.plans import claim_reviews, patient_care, silver
from carelake.sources.lake import Lake
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import data_dir

FOLDERS = pytest.mark.parametrize("folder", ["sf0.01", "odd"])
DAY = dt.date(2024, 3, 1)


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@FOLDERS
def test_episodes_match_reference_sql(spark, folder):
    where = data_dir(folder)
    assert_same_rows(patient_care.patient_care_episodes_job(spark, where).collect(), duckdb_rows(where, patient_care.PATIENT_CARE_EPISODES_SQL))


@FOLDERS
def test_reserves_match_reference_sql(spark, folder):
    where = data_dir(folder)
    rows = claim_reviews.claims_reserve_estimate_job(spark, where).collect()
    assert_same_rows(rows, duckdb_rows(where, claim_reviews.CLAIMS_RESERVE_ESTIMATE_SQL), 4)


@FOLDERS
def test_billing_outliers_match_reference_sql(spark, folder):
    where = data_dir(folder)
    providers = silver.current_providers_job(spark, where).select("provider_id", "specialty_id").toArrow()
    rows = claim_reviews.provider_billing_outliers_job(spark, where).collect()
    assert_same_rows(rows, duckdb_rows(where, claim_reviews.PROVIDER_BILLING_OUTLIERS_SQL, providers=providers), 6)


@pytest.fixture
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_clustered_tables_join_and_group_without_a_shuffle(spark, no_broadcast):
    # Patient 1 moves from plan 10 to 20 on day 40; the second episode of three begins after that.
    lake = Lake.in_scratch(spark, "care")
    at = lambda n: DAY + dt.timedelta(days=n)
    claims = [(1, at(0), 5, 7), (1, at(30), 6, 7), (1, at(30), 5, None), (1, at(61), 5, 7), (1, at(92), 5, 7), (2, at(0), 5, 7), (None, at(0), 5, 7), (1, None, 5, 7)]
    valid = spark.createDataFrame(
        [(*c, Decimal("10.00"), Decimal("4.00")) for c in claims],
        "patient_id long, claim_date date, hospital_id int, provider_id long, claim_amount decimal(12,2), approved_amount decimal(12,2)",
    )
    history = spark.createDataFrame([(1, 10, at(-9), at(40)), (1, 20, at(40), None)], "patient_id long, insurance_plan_id int, start_date date, end_date date")
    days, plans = patient_care.store_patient_days(lake, valid, 4), patient_care.store_plan_history(lake, history, 4)
    episodes = patient_care.care_episodes(days)
    joined = match_version_in_force(days, plans, "patient_id", "claim_date")
    by_episode = match_version_in_force(episodes.withColumnRenamed("start_date", "began"), plans, "patient_id", "began")
    for df in (episodes, joined, by_episode):
        assert "Exchange" not in plan_of(df)
    found = {(r.patient_id, r.episode): (r.start_date, r.end_date, r.claims, r.hospitals, r.providers) for r in episodes.collect()}
    assert found == {
        (1, 1): (at(0), at(30), 3, 2, 1), (1, 2): (at(61), at(61), 1, 1, 1), (1, 3): (at(92), at(92), 1, 1, 1), (2, 1): (at(0), at(0), 1, 1, 1),
    }
    costs = {r.insurance_plan_id: (r.episodes, r.avg_days, r.billed) for r in patient_care.episode_costs_by_plan(episodes, plans).collect()}
    assert costs == {10: (1, 31.0, Decimal("30.00")), 20: (2, 1.0, Decimal("20.00")), None: (1, 1.0, Decimal("10.00"))}


def test_a_clustered_table_can_be_replaced_from_itself(spark):
    lake = Lake.in_scratch(spark, "care")
    table = lake.overwrite_clustered(spark.range(20), "silver", "numbers", "id", 4)
    table = lake.overwrite_clustered(table.filter("id < 5"), "silver", "numbers", "id", 4)
    assert sorted(r.id for r in table.collect()) == [0, 1, 2, 3, 4]
    assert lake.read("silver", "numbers").count() == 5
