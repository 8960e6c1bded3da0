"""Reports over the silver tables, compared with reference SQL run by DuckDB over the same silver rows.

The silver tables have tests of their own.
"""

import pytest
from pyspark.sql import functions as F

from carelake.plans import claim_marts, claims, gold, refresh, silver
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import data_dir

CASES = [
    (gold.patient_analytics_job, gold.PATIENT_ANALYTICS_SQL),
    (gold.patient_analytics_current_job, gold.PATIENT_ANALYTICS_CURRENT_SQL),
    (gold.provider_analytics_job, gold.PROVIDER_ANALYTICS_SQL),
    (gold.insurance_summary_job, gold.INSURANCE_SUMMARY_SQL),
    (gold.insurance_summary_current_job, gold.INSURANCE_SUMMARY_CURRENT_SQL),
    (gold.insurance_summary_by_plan_id_job, gold.INSURANCE_SUMMARY_BY_PLAN_ID_SQL),
    (gold.top_staffed_hospitals_job, gold.TOP_STAFFED_HOSPITALS_SQL),
    (gold.patient_age_bands_job, gold.PATIENT_AGE_BANDS_SQL),
    (gold.patient_active_snapshot_job, gold.PATIENT_ACTIVE_SNAPSHOT_SQL),
    (gold.patient_as_of_date_job, gold.PATIENT_AS_OF_DATE_SQL),
    (gold.patient_history_lengths_job, gold.PATIENT_HISTORY_LENGTHS_SQL),
    (gold.patient_plan_transitions_job, gold.PATIENT_PLAN_TRANSITIONS_SQL),
    (silver.patient_change_feed_job, silver.PATIENT_CHANGE_FEED_SQL),
    (silver.patient_version_audit_job, silver.PATIENT_VERSION_AUDIT_SQL),
    (refresh.claims_current_state_job, claims.CLAIMS_CURRENT_STATE_SQL),
    (claims.claims_by_provider_hospital_month_job, claims.CLAIMS_BY_PROVIDER_HOSPITAL_MONTH_SQL),
    (claims.suspected_double_billing_job, claims.SUSPECTED_DOUBLE_BILLING_SQL),
    (claims.claims_enriched_job, claims.CLAIMS_ENRICHED_SQL),
    (claims.claims_with_patient_version_job, claims.CLAIMS_WITH_PATIENT_VERSION_SQL),
    (claims.insurance_plan_claim_kpis_job, claims.INSURANCE_PLAN_CLAIM_KPIS_SQL),
    (claims.patient_share_by_insurer_job, claims.PATIENT_SHARE_BY_INSURER_SQL),
    (claim_marts.hospital_capacity_by_month_job, claim_marts.HOSPITAL_CAPACITY_BY_MONTH_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(spark, request):
    """A data folder and its silver tables in Arrow form."""
    where = data_dir(request.param)
    tables = {
        "silver_patients": silver.patient_history_job(spark, where),
        "silver_providers": silver.current_providers_job(spark, where),
        "silver_provider_history": refresh.provider_history_job(spark, where),
        "silver_hospital": silver.silver_hospital_rows(spark, where),
        "silver_specialty": silver.silver_specialty_rows(spark, where),
        "silver_insurance_plan": silver.silver_insurance_plan_rows(spark, where),
    }
    return where, {name: rows.toArrow() for name, rows in tables.items()}


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference_sql(spark, folder, job, sql):
    where, tables = folder
    assert_same_rows(job(spark, where).collect(), duckdb_rows(where, sql, **tables))


def test_star_schema_keys_lead_to_the_version_in_force(spark, folder):
    where, tables = folder
    star = claim_marts.claims_star_schema_job(spark, where)
    assert_same_rows(star.drop("patient_key", "provider_key").collect(), duckdb_rows(where, claim_marts.CLAIMS_STAR_SCHEMA_SQL, **tables))
    for entity in ("patient", "provider"):
        # One key per version and one version per key; the dimensions hold every version once.
        pairs = star.filter(f"{entity}_version IS NOT NULL").select(f"{entity}_key", f"{entity}_id", f"{entity}_version").distinct()
        n = pairs.count()
        assert 0 < n == pairs.select(f"{entity}_key").distinct().count() == pairs.select(f"{entity}_id", f"{entity}_version").distinct().count()
        assert star.filter(f"({entity}_key IS NULL) <> ({entity}_version IS NULL)").isEmpty()


def test_research_extract_hides_ids_and_follows_the_secret(spark, folder):
    where, tables = folder
    valid = claims.current_valid_claims(spark.read.parquet(f"{where}/claim_feed.parquet"))
    patients = silver.patient_history_job(spark, where)
    extract = claim_marts.deidentified_claims(valid, patients, "made-up secret of this test")
    assert_same_rows(extract.drop("patient_key").collect(), duckdb_rows(where, claim_marts.DEIDENTIFIED_CLAIMS_SQL, **tables))
    keys = lambda secret: {r[0]: r[1] for r in valid.select("patient_id", claim_marts.pseudonym(F.col("patient_id"), secret)).distinct().collect()}
    first, again, other = keys("a"), keys("a"), keys("b")
    assert first == again and len(set(first.values())) == len(first)
    assert all(first[p] != other[p] for p in first if p is not None) and first.get(None) is None
    with pytest.raises(ValueError):
        claim_marts.deidentified_claims(valid, patients, "")
