"""Reports whose rows are worked out by hand from a few made-up claims and deliveries."""

import datetime as dt
from decimal import Decimal

import pytest

from carelake.plans import claims, silver
from tests.conftest import data_dir

CLAIM_SCHEMA = (
    "claim_id long, patient_id long, provider_id long, hospital_id int, claim_date date, submitted_at timestamp_ntz, diagnosis_code string, "
    "claim_amount string, approved_amount string, claim_status string, source_file string, arrived_at timestamp_ntz"
)
MAY_2, MAY_9, MAY_20 = (dt.datetime(2024, 5, d, 3) for d in (2, 9, 20))
SERVICE = dt.date(2024, 4, 30)


def claim(number, amount, status, arrived, patient=7, provider=3, approved="1.00", hospital=101):
    return (number, patient, provider, hospital, SERVICE, dt.datetime(2024, 5, 1, 12), "X", amount, approved, status, "f", arrived)


@pytest.fixture(scope="module")
def feed(spark):
    return spark.createDataFrame(
        [
            claim(1, "10.00", "pending", MAY_2),
            claim(1, "10.00", " APPROVED", MAY_9),
            claim(1, "10.00", "rejected", MAY_20),
            claim(2, "30.00", "Approved", MAY_2),
            claim(2, "30.00", "Approved", MAY_2),
            claim(3, "5.00", "n/a", MAY_2, patient=None),
            claim(4, "N/A", "Approved", MAY_2),
            claim(5, "8.00", "Pending", MAY_2, provider=None, hospital=None),
        ],
        CLAIM_SCHEMA,
    )


def test_services_billed_twice_count_different_current_valid_claims(feed):
    rows = claims.suspected_double_billing(claims.current_valid_claims(feed)).collect()
    assert [tuple(r) for r in rows] == [(7, 3, SERVICE, 2, [1, 2], Decimal("40.00"), Decimal("10.00"))]


def test_decisions_count_from_the_first_and_show_reversals(feed):
    (row,) = claims.claim_decision_turnaround(feed).collect()
    # Claim 1 was decided after 8 days and reversed; claims 2 and 4 after 1 day.
    assert (row.month, row.claims, row.decided, row.undecided, row.reversed) == (dt.date(2024, 5, 1), 5, 3, 2, 1)
    assert row.avg_days == pytest.approx(10 / 3)


def test_monthly_load_keeps_unknown_providers_and_adds_up_to_hospital_kpis(feed):
    valid = claims.current_valid_claims(feed)
    load = {(r.provider_id, r.hospital_id): (r.claims, r.billed) for r in claims.claims_by_provider_hospital_month(valid).collect()}
    assert load == {(3, 101): (3, Decimal("45.00")), (None, None): (1, Decimal("8.00"))}
    assert {r.hospital_id: r.claims for r in claims.hospital_claim_kpis(valid).collect()} == {101: 3, None: 1}


def test_a_report_reads_only_the_claim_columns_it_needs(spark, capsys):
    claims.hospital_claim_kpis_job(spark, data_dir("sf0.001")).explain()
    scans = [line for line in capsys.readouterr().out.splitlines() if "ReadSchema" in line]
    assert scans and all("diagnosis_code" not in s and "patient_id" not in s for s in scans)


def test_version_audit_names_every_closed_version_once(spark):
    history = silver.patient_history_job(spark, data_dir("sf0.001"))
    audit = silver.patient_version_audit(history).collect()
    versions = history.collect()
    assert sorted((r.patient_id, r.arrived_at) for r in audit) == sorted((r.patient_id, r.arrived_at) for r in versions)
    closed = sorted((r.patient_id, r.closed_version) for r in audit if r.closed_version)
    assert closed == sorted((r.patient_id, r.arrived_at) for r in versions if r.is_active == "N")
    phones = {(r.patient_id, r.arrived_at): r.phone for r in versions}
    assert all(r.phone_before == phones[r.patient_id, r.closed_version] for r in audit if r.closed_version)


def test_provider_history_follows_moves_and_agrees_with_current_providers(spark):
    history = silver.provider_history(spark.read.parquet(f"{data_dir('sf0.001')}/provider_feed.parquet")).collect()
    active = {r.provider_id: (r.hospital_id, r.specialty_id) for r in history if r.is_active == "Y"}
    current = silver.current_providers_job(spark, data_dir("sf0.001")).collect()
    assert active == {r.provider_id: (r.hospital_id, r.specialty_id) for r in current}
    by_provider = {}
    for row in sorted(history, key=lambda r: r.arrived_at):
        by_provider.setdefault(row.provider_id, []).append(row)
    for versions in by_provider.values():
        for before, after in zip(versions, versions[1:]):
            assert before.end_date == after.start_date
            assert (before.hospital_id, before.specialty_id) != (after.hospital_id, after.specialty_id)
