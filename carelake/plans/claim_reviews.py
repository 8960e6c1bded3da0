"""Claims money under review: what is still to be reported, and providers who bill unlike their peers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.dates import month_start
from carelake.operators.batches import wall_clock
from carelake.plans import claims, silver
from carelake.sources.lake import stored
from carelake.sources.tables import read_source

CLOSING_DATE = dt.date(2024, 10, 1)
FIRST_SERVICE_DATE = dt.date(2024, 1, 1)
NORMAL_DEVIATION = 0.6745  # median absolute deviation of a standard normal variable
OUTLIER_SCORE = 3.5


def reserve_estimate(feed: DataFrame, closing: dt.date = CLOSING_DATE, first_service: dt.date = FIRST_SERVICE_DATE) -> DataFrame:
    """Billed money still to be reported at ``closing`` per month of service, by the chain-ladder method.

    Months from service to the first report of a claim are its lag.  Older
    months of service show by what factor reported money grows from one lag to
    the next; each month is carried forward by the factors it has yet to see.
    ``closing`` is the first day of a month; only rows that had arrived by then
    enter the estimate.  ``actual`` is what all of ``feed`` holds.
    """
    months = (closing.year - first_service.year) * 12 + closing.month - first_service.month
    service = (F.col("claim_date") >= F.lit(first_service)) & (F.col("claim_date") < F.lit(closing))
    origin = month_start("claim_date").alias("origin")
    known = feed.filter(F.col("arrived_at") < wall_clock(dt.datetime.combine(closing, dt.time())))
    first_report = known.groupBy("claim_id").agg(F.min("arrived_at").alias("reported_at"))
    dated = claims.current_valid_claims(known, ("claim_id", "claim_date")).filter(service).join(first_report, "claim_id")
    lag = F.greatest(F.months_between(month_start("reported_at"), month_start("claim_date")).cast("int"), F.lit(0))
    by_lag = [F.coalesce(F.sum(F.when(lag <= j, F.col("claim_amount"))), F.lit(0)).cast("decimal(22,2)").alias(f"by_{j}") for j in range(months)]
    triangle = stored(dated.groupBy(origin).agg(F.count(F.lit(1)).alias("claims"), *by_lag), "triangle")

    age = F.months_between(F.lit(closing), "origin").cast("int") - 1  # the greatest lag a month of service can have shown
    grown = [(F.sum(F.when(age > j, F.col(f"by_{j + 1}"))), F.sum(F.when(age > j, F.col(f"by_{j}")))) for j in range(months - 1)]
    factors = triangle.agg(*(F.coalesce(F.when(old != 0, new.cast("double") / old.cast("double")), F.lit(1.0)).alias(f"factor_{j}") for j, (new, old) in enumerate(grown)))
    reported = F.coalesce(*(F.when(age == j, F.col(f"by_{j}")) for j in range(months)))
    to_come = F.lit(1.0)
    for j in range(months - 1):
        to_come = to_come * F.when(age <= j, F.col(f"factor_{j}")).otherwise(1.0)
    estimated = triangle.join(F.broadcast(factors)).select("origin", "claims", reported.alias("reported"), to_come.alias("to_come"))

    final = claims.current_valid_claims(feed, ("claim_date",)).filter(service).groupBy(origin).agg(F.sum("claim_amount").alias("actual"))
    ultimate = F.col("reported").cast("double") * F.col("to_come")
    return estimated.join(final, "origin", "left").select(
        "origin", "claims", "reported",
        ultimate.alias("ultimate"),
        (ultimate - F.col("reported").cast("double")).alias("outstanding"),
        F.coalesce("actual", F.lit(0)).cast("decimal(22,2)").alias("actual"),
    )


def billing_outliers(valid: DataFrame, providers: DataFrame) -> DataFrame:
    """How far each provider's billed money lies from the median of its specialty, in robust standard deviations.

    The spread is the median distance from that median, which a few extreme
    providers do not move.  Providers without a known specialty are peers of each other.
    """
    billed = valid.filter("provider_id IS NOT NULL").groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("claims"), F.sum("claim_amount").cast("decimal(22,2)").alias("billed")
    )
    known = providers.select("provider_id", "specialty_id")
    each = stored(billed.join(known, "provider_id", "left").withColumn("amount", F.col("billed").cast("double")), "provider-billing")

    def with_peers(rows: DataFrame, figures: DataFrame) -> DataFrame:
        named = figures.withColumnRenamed("specialty_id", "peer_specialty")
        return rows.join(named, F.col("specialty_id").eqNullSafe(F.col("peer_specialty"))).drop("peer_specialty")

    middle = each.groupBy("specialty_id").agg(F.count(F.lit(1)).alias("peers"), F.median("amount").alias("peer_median"))
    apart = with_peers(each, middle).withColumn("apart", F.col("amount") - F.col("peer_median"))
    spread = apart.groupBy("specialty_id").agg(F.median(F.abs("apart")).alias("spread"))
    score = F.when(F.col("spread") != 0, NORMAL_DEVIATION * F.col("apart") / F.col("spread"))
    return with_peers(apart, spread).withColumn("score", score).select(
        "provider_id", "specialty_id", "claims", "billed", "peers", "peer_median", "score",
        F.coalesce(F.col("score") > OUTLIER_SCORE, F.lit(False)).alias("is_outlier"),
    )


def claims_reserve_estimate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money to set aside for claims not reported yet, against what came later."""
    return reserve_estimate(read_source(spark, data_dir, "claim_feed"))


def provider_billing_outliers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Providers whose billing stands out from their specialty, for fraud and error reviews."""
    valid = claims.current_valid_claims(read_source(spark, data_dir, "claim_feed"), ("provider_id",))
    return billing_outliers(valid, silver.current_providers_job(spark, data_dir))


# Reference SQL over the raw tables; the second also reads the current providers as ``providers``.
CLAIMS_RESERVE_ESTIMATE_SQL = f"""
WITH latest AS ({claims.CURRENT_VALID_CLAIMS_SQL}),
known AS ({claims.CURRENT_VALID_CLAIMS_SQL.replace("FROM claim_feed", f"FROM claim_feed WHERE arrived_at < TIMESTAMP '{CLOSING_DATE}'")}),
firsts AS (SELECT claim_id, min(arrived_at) AS first_seen FROM claim_feed GROUP BY claim_id),
lagged AS (
    SELECT date_trunc('month', claim_date) AS origin, amt, greatest(date_diff('month', claim_date, first_seen), 0) AS lag
    FROM known JOIN firsts USING (claim_id) WHERE claim_date >= DATE '{FIRST_SERVICE_DATE}' AND claim_date < DATE '{CLOSING_DATE}'
),
origins AS (
    SELECT origin, count(*) AS claims, date_diff('month', origin, DATE '{CLOSING_DATE}') - 1 AS k FROM lagged GROUP BY origin
),
cumulated AS (
    SELECT o.origin, k, claims, j, coalesce(sum(amt) FILTER (lag <= j), 0) AS c
    FROM origins o CROSS JOIN range(0, 9) r(j) JOIN lagged l ON l.origin = o.origin GROUP BY ALL
),
factors AS (
    SELECT a.j, CASE WHEN sum(a.c) = 0 THEN 1 ELSE CAST(sum(b.c) AS DOUBLE) / CAST(sum(a.c) AS DOUBLE) END AS f
    FROM cumulated a JOIN cumulated b ON a.origin = b.origin AND b.j = a.j + 1 WHERE a.k > a.j GROUP BY a.j
),
ultimates AS (
    SELECT origin, claims, c AS reported, CAST(c AS DOUBLE) * coalesce((SELECT product(f) FROM factors WHERE factors.j >= k), 1) AS ultimate
    FROM cumulated WHERE j = k
)
SELECT CAST(origin AS DATE), claims, reported, ultimate, ultimate - reported,
       coalesce((SELECT sum(amt) FROM latest WHERE date_trunc('month', claim_date) = origin), 0)
FROM ultimates
"""

PROVIDER_BILLING_OUTLIERS_SQL = f"""
WITH valid AS ({claims.CURRENT_VALID_CLAIMS_SQL}),
billed AS (
    SELECT v.provider_id, p.specialty_id, count(*) AS claims, sum(amt) AS billed
    FROM valid v LEFT JOIN providers p ON v.provider_id = p.provider_id WHERE v.provider_id IS NOT NULL GROUP BY ALL
),
centred AS (
    SELECT *, count(*) OVER s AS peers, median(CAST(billed AS DOUBLE)) OVER s AS peer_median FROM billed WINDOW s AS (PARTITION BY specialty_id)
),
spread AS (SELECT *, median(abs(billed - peer_median)) OVER (PARTITION BY specialty_id) AS spread FROM centred),
scored AS (SELECT *, CASE WHEN spread <> 0 THEN {NORMAL_DEVIATION} * (billed - peer_median) / spread END AS score FROM spread)
SELECT provider_id, specialty_id, claims, billed, peers, peer_median, score, coalesce(score > {OUTLIER_SCORE}, false) FROM scored
"""
