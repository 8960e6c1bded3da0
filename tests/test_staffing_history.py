"""The staffing mart kept up to date from changes, against the one computed afresh."""

from pyspark.sql import functions as F

from carelake.operators.batches import wall_clock
from carelake.plans import gold, silver, staffing
from carelake.sources.lake import Lake
from carelake.sources.tables import read_source
from tests.conftest import data_dir


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_each_delivery_leaves_the_mart_that_a_rebuild_gives(spark):
    where = data_dir("odd")
    feed = read_source(spark, where, "provider_feed")
    masters = [silver.silver_hospital_rows(spark, where).cache(), silver.silver_specialty_rows(spark, where).cache()]
    deliveries = [r[0] for r in feed.select("arrived_at").distinct().orderBy("arrived_at").collect()][:6]
    lake = Lake.in_scratch(spark, "staffing")

    def refresh(landed):
        return staffing.refresh_hospital_history(lake, feed.filter(F.col("arrived_at").isin(*map(wall_clock, landed))), *masters)

    def afresh(landed, until):
        known = [d for d in landed if d <= until]
        providers = silver.current_providers(feed.filter(F.col("arrived_at").isin(*map(wall_clock, known))))
        return rows(gold.hospital_summary(providers, *masters))

    without_third = deliveries[:2] + deliveries[3:5]
    refresh(without_third[:3])
    for landed in (without_third, without_third, deliveries):
        history = refresh(landed)
        assert history.select("arrived_at").distinct().count() == len(landed)
        for arrived in landed[1:]:
            assert rows(history.filter(F.col("arrived_at") == wall_clock(arrived)).drop("arrived_at")) == afresh(landed, arrived)
