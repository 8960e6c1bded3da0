"""Gold layer: patient and provider detail marts and staffing / insurance KPIs.

Marts are recomputed in full from the silver tables.  Dimension lookups are
left joins, so a fact with a NULL or unknown id keeps its row with NULL
lookup columns, and an id repeated in a master table multiplies rows: the
masters are used as delivered.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators.marts import count_equal, rounded_avg, top_n
from carelake.plans import silver
from carelake.sources.lake import Lake
from carelake.sources.tables import read_source

HOSPITAL_GROUP = ("hospital_id", "hospital_name", "city", "state", "hospital_type", "bed_capacity", "established_year")


def active_versions(patients: DataFrame) -> DataFrame:
    """The current version of every patient."""
    return patients.filter(F.col("is_active") == "Y")


# Contact columns removed from patient detail marts.
SENSITIVE_COLUMNS = ("email", "address")


def drop_sensitive(df: DataFrame, columns: tuple[str, ...] = SENSITIVE_COLUMNS) -> DataFrame:
    """Remove contact columns; identifying columns such as name and birth date remain."""
    return df.drop(*columns)


def patient_analytics(patients: DataFrame, plans: DataFrame, current_only: bool = False) -> DataFrame:
    """One row per patient version (or current version) with its insurance plan.

    E-mail, address and phone are not carried; name, birth date and id are,
    so the result is not de-identified.
    """
    p = active_versions(patients) if current_only else patients
    joined = p.alias("p").join(plans.alias("i"), F.col("p.insurance_plan_id") == F.col("i.insurance_plan_id"), "left")
    return joined.select(
        F.col("p.patient_id").alias("patient_id"),
        F.col("p.full_name").alias("patient_name"),
        F.col("p.gender").alias("gender"),
        F.col("p.dob").alias("date_of_birth"),
        F.col("p.age").alias("age"),
        F.col("i.insurance_provider").alias("insurance_provider"),
        F.col("i.plan_name").alias("insurance_plan"),
        F.col("p.registration_date").alias("registration_date"),
    )


def _providers_with_masters(providers: DataFrame, hospitals: DataFrame, specialties: DataFrame) -> DataFrame:
    return (
        providers.alias("p")
        .join(hospitals.alias("h"), F.col("p.hospital_id") == F.col("h.hospital_id"), "left")
        .join(specialties.alias("s"), F.col("p.specialty_id") == F.col("s.specialty_id"), "left")
    )


def provider_analytics(providers: DataFrame, hospitals: DataFrame, specialties: DataFrame) -> DataFrame:
    """Each current provider with its hospital and department."""
    return _providers_with_masters(providers, hospitals, specialties).select(
        F.col("p.provider_id").alias("provider_id"),
        F.col("p.full_name").alias("provider_name"),
        F.col("p.gender").alias("gender"),
        F.col("p.qualification").alias("qualification"),
        F.col("p.years_experience").alias("years_experience"),
        F.col("h.hospital_name").alias("hospital_name"),
        F.col("h.city").alias("city"),
        F.col("h.state").alias("state"),
        F.col("s.specialty_name").alias("department"),
        F.col("s.consultation_fee").alias("consultation_fee"),
    )


def by_staffing(summary: DataFrame) -> DataFrame:
    """Hospital groups with the most providers first, then by the group columns."""
    return summary.orderBy(F.desc("total_providers"), *[F.asc_nulls_last(c) for c in HOSPITAL_GROUP])


def hospital_summary(providers: DataFrame, hospitals: DataFrame, specialties: DataFrame) -> DataFrame:
    """Providers, mean experience and departments per hospital.

    Groups are the hospital-side columns: providers whose hospital is NULL
    or unknown form one all-NULL group, and hospitals without providers are
    absent.  Departments count distinct provider specialty ids, unknown ones
    included.  Sorted by providers, most first, then the group columns.
    """
    joined = _providers_with_masters(providers, hospitals, specialties)
    summary = joined.groupBy(*[F.col(f"h.{c}").alias(c) for c in HOSPITAL_GROUP]).agg(
        F.count(F.col("p.provider_id")).alias("total_providers"),
        rounded_avg(F.col("p.years_experience")).alias("avg_years_experience"),
        F.count_distinct(F.col("p.specialty_id")).alias("total_departments"),
    )
    return by_staffing(summary)


def insurance_summary(patients: DataFrame, plans: DataFrame, current_only: bool = False) -> DataFrame:
    """Patient versions (or current patients), mean age and gender split per insurer and plan name.

    Groups are names, not plan ids: same-named plans merge and plan names
    differing in case or padding stay apart; unmatched patients form one
    NULL group.  ``Unknown`` gender counts in neither gender column.
    """
    p = active_versions(patients) if current_only else patients
    joined = p.alias("p").join(plans.alias("i"), F.col("p.insurance_plan_id") == F.col("i.insurance_plan_id"), "left")
    return joined.groupBy(F.col("i.insurance_provider").alias("insurance_provider"), F.col("i.plan_name").alias("plan_name")).agg(
        F.count(F.col("p.patient_id")).alias("total_patients"),
        rounded_avg(F.col("p.age")).alias("avg_age"),
        count_equal(F.col("p.gender"), "Male").alias("male_patients"),
        count_equal(F.col("p.gender"), "Female").alias("female_patients"),
    )


def insurance_summary_by_plan_id(patients: DataFrame) -> DataFrame:
    """Patient KPIs per insurance plan id, without joining the plan master."""
    return patients.groupBy("insurance_plan_id").agg(
        F.count("patient_id").alias("total_patients"),
        rounded_avg("age").alias("avg_age"),
        count_equal("gender", "Male").alias("male_patients"),
        count_equal("gender", "Female").alias("female_patients"),
    )


def top_staffed_hospitals(summary: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` hospital groups with the most providers."""
    order = [F.desc("total_providers"), F.asc_nulls_last("hospital_id"), F.asc_nulls_last("hospital_name")]
    return top_n(summary, n, order).select(
        "rank", "hospital_id", "hospital_name", "total_providers", "avg_years_experience", "total_departments"
    )


def hospital_specialty_staffing(providers: DataFrame) -> DataFrame:
    """Current providers and mean experience per (hospital id, specialty id) pair; NULL is a value."""
    return providers.groupBy("hospital_id", "specialty_id").agg(
        F.count(F.lit(1)).alias("providers"), rounded_avg("years_experience").alias("avg_years_experience")
    )


# Age bands of current patients: lower bound (inclusive) and label.
AGE_BANDS = ((65, "65+"), (50, "50-64"), (35, "35-49"), (18, "18-34"), (0, "0-17"))


def age_band(age: str = "age"):
    band = F.when(F.col(age).isNull(), "unknown")
    for lower, label in AGE_BANDS:
        band = band.when(F.col(age) >= lower, label)
    return band.otherwise("invalid")


def patient_age_bands(patients: DataFrame) -> DataFrame:
    """Current patients per insurance plan id and age band (age as of the version's start)."""
    return (
        active_versions(patients)
        .groupBy("insurance_plan_id", age_band().alias("age_band"))
        .agg(F.count(F.lit(1)).alias("patients"))
    )


def patients_as_of(patients: DataFrame, day: dt.date) -> DataFrame:
    """Each patient's version valid on ``day``: start <= day < end (open end = still valid)."""
    d = F.lit(day)
    return patients.filter((F.col("start_date") <= d) & (F.col("end_date").isNull() | (F.col("end_date") > d)))


def patient_history_lengths(patients: DataFrame) -> DataFrame:
    """How many patients have exactly n versions, for each n."""
    per_patient = patients.groupBy("patient_id").agg(F.count(F.lit(1)).alias("versions"))
    return per_patient.groupBy("versions").agg(F.count(F.lit(1)).alias("patients"))


def patient_plan_transitions(patients: DataFrame) -> DataFrame:
    """Moves between insurance plans across consecutive versions of each patient.

    Consecutive versions are found with ``lag`` over each patient's
    versions (partitioned by patient, so no other shuffle is needed); NULL
    is a plan of its own.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("patient_id").orderBy("start_date", "arrived_at")
    pairs = patients.select(
        "patient_id",
        F.lag("insurance_plan_id").over(w).alias("from_plan"),
        F.col("insurance_plan_id").alias("to_plan"),
        (F.row_number().over(w) > 1).alias("_has_prev"),
    )
    moves = pairs.filter(F.col("_has_prev") & ~F.col("from_plan").eqNullSafe(F.col("to_plan")))
    return moves.groupBy("from_plan", "to_plan").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("patient_id").alias("patients")
    )


# Jobs over a data folder -------------------------------------------------------------------------


def _silver_inputs(spark: SparkSession, data_dir: str):
    hospitals = silver.clean_hospitals(read_source(spark, data_dir, "master_hospital"))
    specialties = silver.clean_specialties(read_source(spark, data_dir, "master_specialty"))
    plans = silver.clean_insurance_plans(read_source(spark, data_dir, "master_insurance_plan"))
    return hospitals, specialties, plans


# Patient columns the marts read; the history is built from these alone.
MART_PATIENT_COLUMNS = ("full_name", "gender", "dob", "age", "registration_date")


def _mart_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.patient_history_job(spark, data_dir, columns=MART_PATIENT_COLUMNS)


def _stored_mart(spark: SparkSession, rows: DataFrame, table: str) -> DataFrame:
    """``rows`` written as gold ``table`` of a new lake, registered by name and read back."""
    lake = Lake.in_scratch(spark, "gold")
    lake.overwrite(rows, "gold", table)
    return lake.read("gold", table)


def patient_analytics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, plans = _silver_inputs(spark, data_dir)
    return _stored_mart(spark, patient_analytics(_mart_patients(spark, data_dir), plans), "patient_analytics")


def patient_analytics_current_job(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, plans = _silver_inputs(spark, data_dir)
    return _stored_mart(spark, patient_analytics(_mart_patients(spark, data_dir), plans, current_only=True), "patient_analytics_current")


def provider_analytics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    hospitals, specialties, _ = _silver_inputs(spark, data_dir)
    return _stored_mart(spark, provider_analytics(silver.current_providers_job(spark, data_dir), hospitals, specialties), "provider_analytics")


def hospital_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    hospitals, specialties, _ = _silver_inputs(spark, data_dir)
    summary = hospital_summary(silver.current_providers_job(spark, data_dir), hospitals, specialties)
    return by_staffing(_stored_mart(spark, summary, "hospital_summary"))


def insurance_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, plans = _silver_inputs(spark, data_dir)
    return _stored_mart(spark, insurance_summary(_mart_patients(spark, data_dir), plans), "insurance_summary")


def insurance_summary_current_job(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, plans = _silver_inputs(spark, data_dir)
    return _stored_mart(spark, insurance_summary(_mart_patients(spark, data_dir), plans, current_only=True), "insurance_summary_current")


def insurance_summary_by_plan_id_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return insurance_summary_by_plan_id(_mart_patients(spark, data_dir))


def top_staffed_hospitals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_staffed_hospitals(hospital_summary_job(spark, data_dir))


def hospital_specialty_staffing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hospital_specialty_staffing(silver.current_providers_job(spark, data_dir))


def patient_age_bands_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return patient_age_bands(_mart_patients(spark, data_dir))


def patient_active_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return active_versions(silver.patient_history_job(spark, data_dir))


# Day whose patient state patient_as_of_date_job reports.
AS_OF_DAY = dt.date(2024, 7, 1)


def patient_as_of_date_job(spark: SparkSession, data_dir: str, day: dt.date = AS_OF_DAY) -> DataFrame:
    return patients_as_of(silver.patient_history_job(spark, data_dir), day)


def patient_history_lengths_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return patient_history_lengths(silver.patient_history_job(spark, data_dir, columns=()))


def patient_plan_transitions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return patient_plan_transitions(silver.patient_history_job(spark, data_dir, columns=()))


# Reference SQL (DuckDB, raw tables as views under their own names) ---------------------------------


def _proper_case_sql(c: str) -> str:
    return f"array_to_string(list_transform(string_split(trim({c}, ' '), ' '), lambda w: concat(upper(w[1]), lower(w[2:]))), ' ')"


def _rounded_avg_sql(c: str) -> str:
    # Half-up rounding to 2 places of a mean of non-negative integers, computed exactly.
    n = f"count({c})"
    return f"CASE WHEN {n} = 0 THEN NULL ELSE ((200 * sum({c}) + {n}) // (2 * {n}))::DOUBLE / 100 END"


CURRENT_PROVIDERS_SQL = "SELECT * FROM provider_feed QUALIFY row_number() OVER (PARTITION BY provider_id ORDER BY arrived_at DESC) = 1"

HOSPITAL_SUMMARY_SQL = f"""
WITH p AS ({CURRENT_PROVIDERS_SQL}),
h AS (
    SELECT hospital_id, {_proper_case_sql("hospital_name")} AS hospital_name, {_proper_case_sql("city")} AS city,
           {_proper_case_sql("state")} AS state, {_proper_case_sql("hospital_type")} AS hospital_type, bed_capacity, established_year
    FROM master_hospital
),
j AS (
    SELECT p.provider_id, p.years_experience, p.specialty_id, h.hospital_id, h.hospital_name, h.city, h.state, h.hospital_type,
           h.bed_capacity, h.established_year
    FROM p LEFT JOIN h ON p.hospital_id = h.hospital_id LEFT JOIN master_specialty s ON p.specialty_id = s.specialty_id
)
SELECT hospital_id, hospital_name, city, state, hospital_type, bed_capacity, established_year,
       count(provider_id) AS total_providers, {_rounded_avg_sql("years_experience")} AS avg_years_experience,
       count(DISTINCT specialty_id) AS total_departments
FROM j GROUP BY ALL
"""

HOSPITAL_SPECIALTY_STAFFING_SQL = f"""
WITH p AS ({CURRENT_PROVIDERS_SQL})
SELECT hospital_id, specialty_id, count(*) AS providers, {_rounded_avg_sql("years_experience")} AS avg_years_experience
FROM p GROUP BY ALL
"""

# Over the silver tables as views (silver_patients, silver_providers and the cleaned masters) ---------

PATIENT_ANALYTICS_SQL = """
SELECT patient_id, full_name, gender, dob, age, insurance_provider, plan_name, registration_date
FROM silver_patients LEFT JOIN silver_insurance_plan USING (insurance_plan_id)
"""

PATIENT_ANALYTICS_CURRENT_SQL = f"{PATIENT_ANALYTICS_SQL} WHERE is_active = 'Y'"

PROVIDER_ANALYTICS_SQL = """
SELECT provider_id, full_name, gender, qualification, years_experience, hospital_name, city, state, specialty_name, consultation_fee
FROM silver_providers LEFT JOIN silver_hospital USING (hospital_id) LEFT JOIN silver_specialty USING (specialty_id)
"""

_PATIENT_KPIS_SQL = f"""count(patient_id) AS total_patients, {_rounded_avg_sql("age")} AS avg_age,
       count_if(gender = 'Male') AS male_patients, count_if(gender = 'Female') AS female_patients"""

INSURANCE_SUMMARY_SQL = f"""
SELECT insurance_provider, plan_name, {_PATIENT_KPIS_SQL}
FROM silver_patients LEFT JOIN silver_insurance_plan USING (insurance_plan_id) GROUP BY insurance_provider, plan_name
"""

INSURANCE_SUMMARY_CURRENT_SQL = f"""
SELECT insurance_provider, plan_name, {_PATIENT_KPIS_SQL}
FROM silver_patients LEFT JOIN silver_insurance_plan USING (insurance_plan_id) WHERE is_active = 'Y' GROUP BY insurance_provider, plan_name
"""

INSURANCE_SUMMARY_BY_PLAN_ID_SQL = f"SELECT insurance_plan_id, {_PATIENT_KPIS_SQL} FROM silver_patients GROUP BY insurance_plan_id"

TOP_STAFFED_HOSPITALS_SQL = f"""
WITH summary AS ({HOSPITAL_SUMMARY_SQL})
SELECT row_number() OVER (ORDER BY total_providers DESC, hospital_id NULLS LAST, hospital_name NULLS LAST) AS rank,
       hospital_id, hospital_name, total_providers, avg_years_experience, total_departments
FROM summary ORDER BY rank LIMIT 10
"""

PATIENT_AGE_BANDS_SQL = """
SELECT insurance_plan_id,
       CASE WHEN age IS NULL THEN 'unknown' WHEN age < 0 THEN 'invalid' WHEN age < 18 THEN '0-17' WHEN age < 35 THEN '18-34'
            WHEN age < 50 THEN '35-49' WHEN age < 65 THEN '50-64' ELSE '65+' END AS age_band,
       count(*) AS patients
FROM silver_patients WHERE is_active = 'Y' GROUP BY ALL
"""

PATIENT_ACTIVE_SNAPSHOT_SQL = "SELECT * FROM silver_patients WHERE end_date IS NULL"

PATIENT_AS_OF_DATE_SQL = f"""
SELECT * FROM silver_patients WHERE start_date <= DATE '{AS_OF_DAY}' AND coalesce(end_date > DATE '{AS_OF_DAY}', true)
"""

PATIENT_HISTORY_LENGTHS_SQL = """
SELECT versions, count(*) AS patients FROM (SELECT count(*) AS versions FROM silver_patients GROUP BY patient_id) GROUP BY versions
"""

PATIENT_PLAN_TRANSITIONS_SQL = """
SELECT a.insurance_plan_id AS from_plan, b.insurance_plan_id AS to_plan, count(*) AS transitions, count(DISTINCT patient_id) AS patients
FROM silver_patients a JOIN silver_patients b USING (patient_id)
WHERE b.arrived_at = (SELECT min(arrived_at) FROM silver_patients c WHERE c.patient_id = a.patient_id AND c.arrived_at > a.arrived_at)
  AND a.insurance_plan_id IS DISTINCT FROM b.insurance_plan_id
GROUP BY from_plan, to_plan
"""
