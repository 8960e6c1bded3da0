"""Claims: amount parsing, validation, current state and KPI reports.

A claim can arrive several times: repeated lines, and re-adjudications in
later files with a new status and approved amount.  The *current* row of a
claim is its row from its latest delivery; reports count current claims
that pass the validation rules.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions import parse_amount, standardize_claim_status
from carelake.functions.dates import month_start
from carelake.operators import approx
from carelake.operators.asof import join_version_in_force
from carelake.operators.dedup import distinct_rows, earliest_per_key, latest_per_key, struct_of
from carelake.operators.marts import count_equal, rounded_money_avg, top_n
from carelake.operators.validate import split_valid, validate
from carelake.plans import silver
from carelake.sources.lake import Lake, stored
from carelake.sources.tables import read_source

CLAIM_KEY = "claim_id"
DELIVERY = "arrived_at"

CLAIM_COLUMNS = (
    "claim_id",
    "patient_id",
    "provider_id",
    "hospital_id",
    "claim_date",
    "submitted_at",
    "diagnosis_code",
    "claim_amount",
    "approved_amount",
    "claim_status",
    "source_file",
    "arrived_at",
)


# What choosing, validating and curating a claim row takes, whatever a report shows.
ASSESSED_COLUMNS = (CLAIM_KEY, DELIVERY, "claim_amount", "approved_amount", "claim_status")


def claim_rules() -> dict[str, Column]:
    """Validation rules on parsed amounts, in reporting order; a NULL amount fails."""
    amount, approved = F.col("claim_amount"), F.col("approved_amount")
    return {
        "amount_positive": amount > 0,
        "approved_in_range": (approved >= 0) & (approved <= amount),
    }


def conform_amounts(claims: DataFrame) -> DataFrame:
    """Parse ``claim_amount`` and ``approved_amount`` text into decimal(12,2); bad text gives NULL."""
    return claims.withColumns({"claim_amount": parse_amount("claim_amount"), "approved_amount": parse_amount("approved_amount")})


def validate_claims(claims: DataFrame) -> DataFrame:
    """Every claim row with parsed amounts, ``failed_rules`` and ``is_valid``."""
    return validate(conform_amounts(claims), claim_rules())


def curate_claims(claims: DataFrame, now: dt.datetime | None = None, distinct: bool = True) -> tuple[DataFrame, DataFrame]:
    """(valid, quarantine) claim rows; identical rows count once.

    ``distinct=False`` skips the duplicate-row removal for input that is
    already one row per claim.

    Valid rows get a standard status, ``patient_share`` (claimed minus
    approved) and ``load_time``; quarantined rows keep the parsed amounts
    and name the rules they failed.
    """
    return curate_validated(validate_claims(distinct_rows(claims) if distinct else claims), now)


def curate_validated(checked: DataFrame, now: dt.datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """As ``curate_claims``, of rows that ``validate_claims`` has checked."""
    stamp = F.current_timestamp() if now is None else F.lit(now).cast("timestamp")
    valid, rejected = split_valid(checked)
    curated = valid.select(
        *[c for c in CLAIM_COLUMNS if c in valid.columns and c not in ("claim_status", "source_file", DELIVERY)],
        standardize_claim_status("claim_status").alias("claim_status"),
        (F.col("claim_amount") - F.col("approved_amount")).alias("patient_share"),
        *[c for c in ("source_file", DELIVERY) if c in valid.columns],
        stamp.alias("load_time"),
    )
    return curated, rejected.withColumn("load_time", stamp)


def current_claims(claims: DataFrame) -> DataFrame:
    """One row per claim: its row from its latest delivery (Type 1 on ``claim_id``)."""
    return latest_per_key(claims, [CLAIM_KEY], DELIVERY)


def current_valid_claims(claims: DataFrame, columns: Sequence[str] = CLAIM_COLUMNS) -> DataFrame:
    """Current claims whose current row passes the rules, curated as in ``curate_claims``.

    A claim whose latest row is invalid is left out even if an earlier row
    was valid, because validation runs after the current row is chosen.
    """
    needed = {*columns, *ASSESSED_COLUMNS}
    rows = claims.select(*[c for c in CLAIM_COLUMNS if c in needed])
    valid, _ = curate_claims(current_claims(rows), distinct=False)
    return valid


def _money(df: DataFrame) -> list[Column]:
    return [F.sum("claim_amount").alias("billed"), F.sum("approved_amount").alias("approved")]


def hospital_claim_kpis(valid: DataFrame) -> DataFrame:
    """Claims, billed and approved money, patient share and approval rate per hospital."""
    kpis = valid.groupBy("hospital_id").agg(
        F.count(F.lit(1)).alias("claims"), *_money(valid), count_equal("claim_status", "Approved").alias("_approved_n")
    )
    return kpis.select(
        "hospital_id",
        "claims",
        "billed",
        "approved",
        (F.col("billed") - F.col("approved")).alias("patient_share"),
        F.round(F.col("_approved_n") / F.col("claims"), 4).alias("approval_rate"),
    )


def monthly_claim_trend(valid: DataFrame) -> DataFrame:
    """Claims, money and status counts per month of service."""
    return valid.groupBy(month_start("claim_date").alias("month")).agg(
        F.count(F.lit(1)).alias("claims"),
        *_money(valid),
        count_equal("claim_status", "Approved").alias("approved_claims"),
        count_equal("claim_status", "Pending").alias("pending_claims"),
        count_equal("claim_status", "Rejected").alias("rejected_claims"),
        count_equal("claim_status", "Unknown").alias("unknown_claims"),
    )


def provider_claim_load(valid: DataFrame) -> DataFrame:
    """Claims, billed money, hospitals served and share of all claims per provider."""
    load = valid.groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("claims"), F.sum("claim_amount").alias("billed"), F.count_distinct("hospital_id").alias("hospitals")
    )
    total = load.select(F.sum("claims")).scalar()
    return load.withColumn("share", F.col("claims") / total)


def claims_by_provider_hospital_month(valid: DataFrame) -> DataFrame:
    """Claims and money per provider, hospital and month of service; NULL is a value of its own."""
    return valid.groupBy("provider_id", "hospital_id", month_start("claim_date").alias("month")).agg(
        F.count(F.lit(1)).alias("claims"), *_money(valid)
    )


def suspected_double_billing(valid: DataFrame) -> DataFrame:
    """Different claims of one provider for one patient on one day, with the money beyond the largest claim."""
    service = ["patient_id", "provider_id", "claim_date"]
    together = valid.dropna(subset=service).groupBy(*service).agg(
        F.count(F.lit(1)).alias("claims"),
        F.array_sort(F.collect_list(CLAIM_KEY)).alias("claim_ids"),
        F.sum("claim_amount").alias("billed"),
        (F.sum("claim_amount") - F.max("claim_amount")).alias("at_risk"),
    )
    return together.filter("claims > 1")


def claim_decision_turnaround(claims: DataFrame) -> DataFrame:
    """Per month of submission: claims decided, mean days to the first decision, and decisions later reversed."""
    status = standardize_claim_status("claim_status")
    decision = F.when(status.isin("Approved", "Rejected"), F.struct(F.col(DELIVERY).alias("at"), status.alias("status")))
    per_claim = claims.groupBy(CLAIM_KEY).agg(
        F.min(F.struct(DELIVERY, "submitted_at"))["submitted_at"].alias("submitted"),
        F.min(decision).alias("first"),
        F.max(decision).alias("last"),
    )
    return per_claim.groupBy(month_start("submitted").alias("month")).agg(
        F.count(F.lit(1)).alias("claims"),
        F.count("first").alias("decided"),
        F.count_if(F.col("first").isNull()).alias("undecided"),
        F.avg(F.date_diff(F.to_date("first.at"), F.to_date("submitted"))).alias("avg_days"),
        F.count_if(F.col("first.status") != F.col("last.status")).alias("reversed"),
    )


def patient_claim_totals(valid: DataFrame) -> DataFrame:
    """Claims, money and first / last date of service per patient."""
    totals = valid.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("claims"),
        *_money(valid),
        F.min("claim_date").alias("first_claim_date"),
        F.max("claim_date").alias("last_claim_date"),
    )
    return totals.select(
        "patient_id",
        "claims",
        "billed",
        "approved",
        (F.col("billed") - F.col("approved")).alias("patient_share"),
        "first_claim_date",
        "last_claim_date",
    )


def top_hospitals_by_billed(valid: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` hospitals with the most billed money (NULL hospital left out)."""
    per_hospital = (
        valid.filter(F.col("hospital_id").isNotNull())
        .groupBy("hospital_id")
        .agg(F.sum("claim_amount").alias("billed"), F.count(F.lit(1)).alias("claims"))
    )
    return top_n(per_hospital, n, [F.desc("billed"), F.asc("hospital_id")]).select("rank", "hospital_id", "billed", "claims")


def claims_enriched(valid: DataFrame, providers: DataFrame, hospitals: DataFrame, specialties: DataFrame) -> DataFrame:
    """Each current valid claim with provider, hospital and department names."""
    joined = (
        valid.alias("c")
        .join(providers.alias("p"), F.col("c.provider_id") == F.col("p.provider_id"), "left")
        .join(hospitals.alias("h"), F.col("c.hospital_id") == F.col("h.hospital_id"), "left")
        .join(specialties.alias("s"), F.col("p.specialty_id") == F.col("s.specialty_id"), "left")
    )
    return joined.select(
        F.col("c.claim_id").alias("claim_id"),
        F.col("c.claim_date").alias("claim_date"),
        F.col("c.claim_amount").alias("claim_amount"),
        F.col("c.approved_amount").alias("approved_amount"),
        F.col("c.patient_share").alias("patient_share"),
        F.col("c.claim_status").alias("claim_status"),
        F.col("p.full_name").alias("provider_name"),
        F.col("h.hospital_name").alias("hospital_name"),
        F.col("s.specialty_name").alias("department"),
    )


def with_patient_version(claims: DataFrame, patients: DataFrame) -> DataFrame:
    """Claims with the patient version in force on their date of service.

    Adds ``insurance_plan_id``, ``gender`` and ``version_start`` from the
    matching version, NULL when none matches.
    """
    versions = patients.select("patient_id", "insurance_plan_id", "gender", "start_date", "end_date")
    joined = join_version_in_force(claims, versions, "patient_id", "claim_date")
    return joined.select(
        "f.*",
        F.col("v.insurance_plan_id").alias("insurance_plan_id"),
        F.col("v.gender").alias("gender"),
        F.col("v.start_date").alias("version_start"),
    )


def insurance_plan_claim_kpis(valid: DataFrame, patients: DataFrame) -> DataFrame:
    """Claims, patients and money per plan held on the date of service."""
    matched = with_patient_version(valid.drop("insurance_plan_id", "gender"), patients)
    return matched.groupBy("insurance_plan_id").agg(
        F.count(F.lit(1)).alias("claims"), F.count_distinct("patient_id").alias("patients"), *_money(matched)
    )


def patient_share_by_insurer(valid: DataFrame, patients: DataFrame, plans: DataFrame) -> DataFrame:
    """Out-of-pocket money per insurer of the plan held on the date of service."""
    matched = with_patient_version(valid, patients)
    joined = matched.alias("c").join(plans.alias("i"), F.col("c.insurance_plan_id") == F.col("i.insurance_plan_id"), "left")
    return joined.groupBy(F.col("i.insurance_provider").alias("insurance_provider")).agg(
        F.count(F.lit(1)).alias("claims"),
        F.sum(F.col("c.patient_share")).alias("patient_share"),
        rounded_money_avg(F.col("c.patient_share")).alias("avg_patient_share"),
    )


def duplicate_claim_report(claims: DataFrame) -> DataFrame:
    """Claims on two or more rows: rows, deliveries, repeated lines and first / last arrival.

    Distinct whole rows are counted from a per-(claim, row) aggregation, so
    the claim-level step sees each distinct row once.
    """
    whole = struct_of(claims)
    per_row = claims.groupBy(CLAIM_KEY, whole.alias("_row")).agg(F.count(F.lit(1)).alias("_n"))
    per_claim = per_row.groupBy(CLAIM_KEY).agg(
        F.sum("_n").alias("row_count"),
        F.count_distinct(F.col(f"_row.{DELIVERY}")).alias("deliveries"),
        F.count(F.lit(1)).alias("_distinct"),
        F.min(F.col(f"_row.{DELIVERY}")).alias("first_arrival"),
        F.max(F.col(f"_row.{DELIVERY}")).alias("last_arrival"),
    )
    return per_claim.filter(F.col("row_count") > 1).select(
        CLAIM_KEY,
        F.col("row_count").cast("bigint").alias("row_count"),
        "deliveries",
        (F.col("row_count") - F.col("_distinct")).cast("bigint").alias("repeated_lines"),
        "first_arrival",
        "last_arrival",
    )


def late_arriving_claims(claims: DataFrame, min_days: int = 2) -> DataFrame:
    """Claims whose first delivery landed ``min_days`` or more calendar days after submission."""
    first = earliest_per_key(claims.select(CLAIM_KEY, DELIVERY, "submitted_at"), [CLAIM_KEY], DELIVERY)
    delay = F.datediff(F.to_date(DELIVERY), F.to_date("submitted_at"))
    return first.select(CLAIM_KEY, "submitted_at", F.col(DELIVERY).alias("first_arrival"), delay.alias("delay_days")).filter(
        F.col("delay_days") >= min_days
    )


def claim_status_values(claims: DataFrame) -> DataFrame:
    """Each distinct raw status (NULL included) with its standard status and row count."""
    counts = claims.groupBy(F.col("claim_status").alias("raw_status")).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.select("raw_status", standardize_claim_status("raw_status").alias("status"), "row_count")


# Jobs over a data folder -------------------------------------------------------------------------


def _claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "claim_feed")


def _valid(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Current valid claims with ``columns`` besides the assessed ones (default: all), which alone are read."""
    return current_valid_claims(_claims(spark, data_dir), columns or CLAIM_COLUMNS)


def conform_claim_amounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform_amounts(_claims(spark, data_dir)).select(CLAIM_KEY, DELIVERY, "claim_amount", "approved_amount")


def validate_claims_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid and rejected claim rows as two tables and return both."""
    checked = stored(validate_claims(_claims(spark, data_dir)).select(CLAIM_KEY, DELIVERY, "failed_rules", "is_valid"), "validated")
    lake = Lake.in_scratch(spark, "claims")
    lake.overwrite_together(
        "silver", {"claims_validated": checked.filter("is_valid"), "claims_quarantine": checked.filter("NOT is_valid")}
    )
    return lake.read("silver", "claims_validated").unionByName(lake.read("silver", "claims_quarantine"))


def distinct_claim_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_rows(_claims(spark, data_dir))


def claims_current_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_claims(_claims(spark, data_dir))


def claim_status_standardize_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return claim_status_values(_claims(spark, data_dir))


def duplicate_claim_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_claim_report(_claims(spark, data_dir))


def late_arriving_claims_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_arriving_claims(_claims(spark, data_dir))


def hospital_claim_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hospital_claim_kpis(_valid(spark, data_dir, "hospital_id"))


def monthly_claim_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_claim_trend(_valid(spark, data_dir, "claim_date"))


def provider_claim_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return provider_claim_load(_valid(spark, data_dir, "provider_id", "hospital_id"))


def patient_claim_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return patient_claim_totals(_valid(spark, data_dir, "patient_id", "claim_date"))


def top_hospitals_by_billed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_hospitals_by_billed(_valid(spark, data_dir, "hospital_id"))


def claims_by_provider_hospital_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return claims_by_provider_hospital_month(_valid(spark, data_dir, "provider_id", "hospital_id", "claim_date"))


def suspected_double_billing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return suspected_double_billing(_valid(spark, data_dir, "patient_id", "provider_id", "claim_date"))


def claim_decision_turnaround_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return claim_decision_turnaround(_claims(spark, data_dir))


def claims_enriched_job(spark: SparkSession, data_dir: str) -> DataFrame:
    hospitals = silver.clean_hospitals(read_source(spark, data_dir, "master_hospital"))
    specialties = silver.clean_specialties(read_source(spark, data_dir, "master_specialty"))
    providers = silver.current_providers_job(spark, data_dir)
    return claims_enriched(_valid(spark, data_dir), providers, hospitals, specialties)


def claims_with_patient_version_job(spark: SparkSession, data_dir: str) -> DataFrame:
    current = current_claims(_claims(spark, data_dir)).select(CLAIM_KEY, "patient_id", "claim_date", "claim_amount")
    return with_patient_version(current, silver.patient_history_job(spark, data_dir, columns=("gender",)))


def insurance_plan_claim_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return insurance_plan_claim_kpis(_valid(spark, data_dir, "patient_id", "claim_date"), silver.patient_history_job(spark, data_dir, columns=("gender",)))


def patient_share_by_insurer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    plans = silver.clean_insurance_plans(read_source(spark, data_dir, "master_insurance_plan"))
    return patient_share_by_insurer(_valid(spark, data_dir, "patient_id", "claim_date"), silver.patient_history_job(spark, data_dir, columns=("gender",)), plans)


def approx_distinct_patients_by_hospital_job(spark: SparkSession, data_dir: str) -> DataFrame:
    claims = _claims(spark, data_dir).filter(F.col("hospital_id").isNotNull())
    return approx.approx_distinct_by(claims, ["hospital_id"], "patient_id", rsd=0.01, name="approx_patients")


def claim_amount_quantiles_by_hospital_job(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = _valid(spark, data_dir, "hospital_id").filter(F.col("hospital_id").isNotNull())
    q = approx.approx_quantiles_by(valid, ["hospital_id"], "claim_amount", [0.5, 0.9, 0.99], names=["p50", "p90", "p99"])
    return q.select("hospital_id", F.col("_n").alias("claims"), "p50", "p90", "p99")


# Share of all claim rows from which a provider counts as heavy.
HEAVY_PROVIDER_SHARE = 0.01


def approx_heavy_providers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    heavy = approx.frequent_values(_claims(spark, data_dir), "provider_id", HEAVY_PROVIDER_SHARE, name="est_rows")
    return heavy.select("provider_id", "est_rows", "share")


# Reference SQL (DuckDB, raw tables as views under their own names) ---------------------------------

# Current valid claims: latest row per claim, amounts parsed, rules applied, status mapped.
CURRENT_VALID_CLAIMS_SQL = r"""
WITH cur AS (
    SELECT * FROM claim_feed
    QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY arrived_at DESC) = 1
), parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(trim(claim_amount, ' '), '-?[0-9]{1,10}(\.[0-9]{1,2})?')
             THEN CAST(trim(claim_amount, ' ') AS DECIMAL(12,2)) END AS amt,
        CASE WHEN regexp_full_match(trim(approved_amount, ' '), '-?[0-9]{1,10}(\.[0-9]{1,2})?')
             THEN CAST(trim(approved_amount, ' ') AS DECIMAL(12,2)) END AS appr,
        CASE lower(trim(claim_status, ' ')) WHEN 'approved' THEN 'Approved' WHEN 'pending' THEN 'Pending'
             WHEN 'rejected' THEN 'Rejected' ELSE 'Unknown' END AS status
    FROM cur
)
SELECT * FROM parsed WHERE amt > 0 AND appr >= 0 AND appr <= amt
"""

HOSPITAL_CLAIM_KPIS_SQL = f"""
WITH valid AS ({CURRENT_VALID_CLAIMS_SQL})
SELECT hospital_id, count(*) AS claims, sum(amt) AS billed, sum(appr) AS approved,
       sum(amt) - sum(appr) AS patient_share, round(count_if(status = 'Approved') / count(*), 4) AS approval_rate
FROM valid GROUP BY hospital_id
"""

MONTHLY_CLAIM_TREND_SQL = f"""
WITH valid AS ({CURRENT_VALID_CLAIMS_SQL})
SELECT CAST(date_trunc('month', claim_date) AS DATE) AS month, count(*) AS claims, sum(amt) AS billed, sum(appr) AS approved,
       count_if(status = 'Approved') AS approved_claims, count_if(status = 'Pending') AS pending_claims,
       count_if(status = 'Rejected') AS rejected_claims, count_if(status = 'Unknown') AS unknown_claims
FROM valid GROUP BY 1
"""

PATIENT_CLAIM_TOTALS_SQL = f"""
WITH valid AS ({CURRENT_VALID_CLAIMS_SQL})
SELECT patient_id, count(*) AS claims, sum(amt) AS billed, sum(appr) AS approved, sum(amt) - sum(appr) AS patient_share,
       min(claim_date) AS first_claim_date, max(claim_date) AS last_claim_date
FROM valid GROUP BY patient_id
"""

PROVIDER_CLAIM_LOAD_SQL = f"""
WITH valid AS ({CURRENT_VALID_CLAIMS_SQL})
SELECT provider_id, count(*) AS claims, sum(amt) AS billed, count(DISTINCT hospital_id) AS hospitals,
       count(*) / (SELECT count(*) FROM valid) AS share
FROM valid GROUP BY provider_id
"""

TOP_HOSPITALS_BY_BILLED_SQL = f"""
WITH valid AS ({CURRENT_VALID_CLAIMS_SQL}),
per AS (SELECT hospital_id, sum(amt) AS billed, count(*) AS claims FROM valid WHERE hospital_id IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY billed DESC, hospital_id) AS INTEGER) AS rank, hospital_id, billed, claims
FROM per ORDER BY rank LIMIT 10
"""

CLAIM_STATUS_STANDARDIZE_SQL = """
SELECT claim_status AS raw_status,
       CASE lower(trim(claim_status, ' ')) WHEN 'approved' THEN 'Approved' WHEN 'pending' THEN 'Pending'
            WHEN 'rejected' THEN 'Rejected' ELSE 'Unknown' END AS status,
       count(*) AS row_count
FROM claim_feed GROUP BY claim_status
"""

CONFORM_CLAIM_AMOUNTS_SQL = r"""
SELECT claim_id, arrived_at,
    CASE WHEN regexp_full_match(trim(claim_amount, ' '), '-?[0-9]{1,10}(\.[0-9]{1,2})?')
         THEN CAST(trim(claim_amount, ' ') AS DECIMAL(12,2)) END AS claim_amount,
    CASE WHEN regexp_full_match(trim(approved_amount, ' '), '-?[0-9]{1,10}(\.[0-9]{1,2})?')
         THEN CAST(trim(approved_amount, ' ') AS DECIMAL(12,2)) END AS approved_amount
FROM claim_feed
"""

VALIDATE_CLAIMS_SQL = f"""
WITH p AS ({CONFORM_CLAIM_AMOUNTS_SQL}),
r AS (
    SELECT claim_id, arrived_at,
        coalesce(claim_amount > 0, false) AS ok1,
        coalesce(approved_amount >= 0 AND approved_amount <= claim_amount, false) AS ok2
    FROM p
)
SELECT claim_id, arrived_at,
    list_filter([CASE WHEN NOT ok1 THEN 'amount_positive' END, CASE WHEN NOT ok2 THEN 'approved_in_range' END],
                lambda name: name IS NOT NULL) AS failed_rules,
    ok1 AND ok2 AS is_valid
FROM r
"""

DISTINCT_CLAIM_ROWS_SQL = "SELECT DISTINCT * FROM claim_feed"

DUPLICATE_CLAIM_REPORT_SQL = """
WITH d AS (SELECT claim_id, count(*) AS n FROM (SELECT DISTINCT * FROM claim_feed) GROUP BY claim_id)
SELECT c.claim_id, count(*) AS row_count, count(DISTINCT c.arrived_at) AS deliveries,
       count(*) - any_value(d.n) AS repeated_lines, min(c.arrived_at) AS first_arrival, max(c.arrived_at) AS last_arrival
FROM claim_feed c JOIN d USING (claim_id)
GROUP BY c.claim_id HAVING count(*) > 1
"""

LATE_ARRIVING_CLAIMS_SQL = """
WITH first AS (
    SELECT claim_id, submitted_at, arrived_at FROM claim_feed
    QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY arrived_at, submitted_at) = 1
)
SELECT claim_id, submitted_at, arrived_at AS first_arrival,
       CAST(CAST(arrived_at AS DATE) - CAST(submitted_at AS DATE) AS INTEGER) AS delay_days
FROM first WHERE CAST(arrived_at AS DATE) - CAST(submitted_at AS DATE) >= 2
"""

CLAIMS_CURRENT_STATE_SQL = "SELECT DISTINCT * FROM claim_feed SEMI JOIN (SELECT claim_id, max(arrived_at) AS arrived_at FROM claim_feed GROUP BY claim_id) USING (claim_id, arrived_at)"

CLAIMS_BY_PROVIDER_HOSPITAL_MONTH_SQL = f"""
WITH valid AS ({CURRENT_VALID_CLAIMS_SQL})
SELECT provider_id, hospital_id, CAST(date_trunc('month', claim_date) AS DATE) AS month, count(*) AS claims, sum(amt) AS billed, sum(appr) AS approved
FROM valid GROUP BY ALL
"""

SUSPECTED_DOUBLE_BILLING_SQL = f"""
WITH valid AS ({CURRENT_VALID_CLAIMS_SQL})
SELECT patient_id, provider_id, claim_date, count(*) AS claims, list(claim_id ORDER BY claim_id) AS claim_ids, sum(amt) AS billed,
       sum(amt) - max(amt) AS at_risk
FROM valid WHERE patient_id IS NOT NULL AND provider_id IS NOT NULL AND claim_date IS NOT NULL
GROUP BY patient_id, provider_id, claim_date HAVING count(*) > 1
"""

# Over the silver tables as views besides the raw tables.
CLAIMS_ENRICHED_SQL = f"""
WITH valid AS ({CURRENT_VALID_CLAIMS_SQL})
SELECT claim_id, claim_date, amt, appr, amt - appr AS patient_share, status, full_name, hospital_name, specialty_name
FROM valid c LEFT JOIN silver_providers p ON p.provider_id = c.provider_id
LEFT JOIN silver_hospital h ON h.hospital_id = c.hospital_id LEFT JOIN silver_specialty s ON s.specialty_id = p.specialty_id
"""

_IN_FORCE_SQL = "p.patient_id = c.patient_id AND p.start_date <= claim_date AND (p.end_date IS NULL OR p.end_date > claim_date)"

CLAIMS_WITH_PATIENT_VERSION_SQL = f"""
SELECT claim_id, c.patient_id, claim_date, claim_amount, insurance_plan_id, gender, start_date
FROM ({CLAIMS_CURRENT_STATE_SQL}) c LEFT JOIN silver_patients p ON {_IN_FORCE_SQL}
"""

INSURANCE_PLAN_CLAIM_KPIS_SQL = f"""
WITH valid AS ({CURRENT_VALID_CLAIMS_SQL})
SELECT insurance_plan_id, count(*) AS claims, count(DISTINCT c.patient_id) AS patients, sum(amt) AS billed, sum(appr) AS approved
FROM valid c LEFT JOIN silver_patients p ON {_IN_FORCE_SQL} GROUP BY insurance_plan_id
"""

PATIENT_SHARE_BY_INSURER_SQL = f"""
WITH valid AS ({CURRENT_VALID_CLAIMS_SQL})
SELECT insurance_provider, count(*) AS claims, sum(amt - appr) AS patient_share,
       CAST((200 * sum(CAST(100 * (amt - appr) AS BIGINT)) // 100 + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS avg_patient_share
FROM valid c LEFT JOIN silver_patients p ON {_IN_FORCE_SQL} LEFT JOIN silver_insurance_plan USING (insurance_plan_id)
GROUP BY insurance_provider
"""
