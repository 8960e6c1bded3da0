"""Declared types, rules between columns and mergeable profiles on small inputs."""

import datetime as dt
import json
import math
from collections import Counter, defaultdict

import pytest

from carelake.operators.conform import conform
from carelake.operators.marts import rounded_money_avg
from carelake.plans import profiles
from carelake.sources.lake import Lake
from tests.conftest import data_dir


def test_text_becomes_its_type_or_null(spark):
    # Values made up for the test.
    cases = {
        "int": [("12", 12), ("-7", -7), ("12.5", None), (" 12", None), ("99999999999", None), ("", None), (None, None)],
        "date": [("2024-02-29", dt.date(2024, 2, 29)), ("2024-02-30", None), ("2024-2-1", None), ("2024", None)],
        "timestamp_ntz": [("2024-01-01 03:00:00.5", dt.datetime(2024, 1, 1, 3, 0, 0, 500000)), ("2024-01-01", None), ("n/a", None)],
        "double": [("1.5", 1.5), ("x", None)],
        "string": [(" a ", " a "), (None, None)],
    }
    for kind, values in cases.items():
        rows = conform(spark.createDataFrame([(v,) for v, _ in values], "v string"), f"v {kind}").collect()
        assert [tuple(r) for r in rows] == [(want, ["v"] if want is None and v is not None else []) for v, want in values]


def plain_rules(columns, rows):
    rows, found = set(rows), {}
    for i, x in enumerate(columns):
        for j, y in enumerate(columns):
            if i == j:
                continue
            values = defaultdict(Counter)
            for row in rows:
                if row[i] is not None:
                    values[row[i]][row[j]] += 1
            groups = [c for c in values.values() if sum(c.values()) > 1]
            support = sum(sum(c.values()) for c in groups)
            exceptions = support - sum(max(c.values()) for c in groups)
            if support and exceptions <= 0.05 * support:
                found[x, y] = (support, exceptions)
    return found


def test_profiles_merge_without_reading_old_rows_again(spark):
    claims = spark.read.parquet(f"{data_dir('odd')}/claim_feed.parquet")
    lake = Lake.in_scratch(spark, "profiles")
    profiles.refresh_summaries(lake, claims.filter("arrived_at < timestamp_ntz'2024-05-10'"))
    # Old rows are gone by now; the stored summaries stand for them.
    summaries = profiles.refresh_summaries(lake, claims.filter("arrived_at >= timestamp_ntz'2024-05-10'"))
    got = {(r.period, r.period_start): r for r in profiles.profile_by_period(summaries).collect()}

    amounts = claims.select("arrived_at", "patient_id", profiles.parse_amount("claim_amount").cast("double").alias("amount")).collect()
    groups = defaultdict(list)
    for r in amounts:
        day = r.arrived_at.date()
        groups["month", day.replace(day=1)].append(r)
        groups["quarter", day.replace(month=(day.month - 1) // 3 * 3 + 1, day=1)].append(r)
    groups["all", min(a.arrived_at for a in amounts).date()] = amounts
    assert set(got) == set(groups)
    for key, rows in groups.items():
        r = got[key]
        assert (r.deliveries, r.row_count, r.null_patients) == (len({a.arrived_at for a in rows}), len(rows), sum(a.patient_id is None for a in rows))
        patients = len({a.patient_id for a in rows} - {None})
        assert abs(r.patients - patients) <= 0.05 * patients
        ordered = sorted(a.amount for a in rows if a.amount is not None)
        for q, value in ((0.5, r.p50), (0.99, r.p99)):
            places = [i for i, a in enumerate(ordered, 1) if a == value]
            assert min(abs(i - math.ceil(q * len(ordered))) for i in places) <= max(1, 0.01 * len(ordered))


def test_money_means_round_from_the_exact_sum(spark):
    cases = {"just below half a cent": (20_001, 10_000, 0.0), "half a cent": (2, 1, 0.01), "cents": (1, 5, 0.05)}
    for name, (amounts, cents, mean) in cases.items():
        rows = spark.range(amounts).selectExpr(f"CAST(IF(id = 0, {cents} / 100, 0) AS DECIMAL(12,2)) AS v")
        assert rows.agg(rounded_money_avg("v")).first()[0] == mean, name
    assert spark.sql("SELECT CAST(NULL AS DECIMAL(12,2)) AS v").agg(rounded_money_avg("v")).first()[0] is None
