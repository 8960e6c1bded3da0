"""A feed whose files change their columns, made up for the tests."""

import pytest
from pyspark.sql.types import StructType

from carelake.sources.lake import Lake, new_work_dir
from carelake.streaming.growing import grown_schema, ingest_growing_feed


def test_a_feed_grows_and_refuses_what_does_not_fit(spark):
    landing, lake = new_work_dir(spark, "growing"), Lake.in_scratch(spark, "growing")

    def land(rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)

    def load():
        table = ingest_growing_feed(spark, landing, lake, "things", f"{lake.root}/_checkpoint")
        return sorted(map(tuple, table.drop("ingestion_time").collect()), key=repr)

    land([(1, 5)], "id int, size int")
    assert load() == [(1, 5, 1)]
    land([(2, 6 << 40, "red")], "id int, size bigint, colour string")
    grown = [(1, 5, None, 1), (2, 6 << 40, "red", 2)]
    assert load() == grown
    land([("H3", 7)], "id string, size int")
    land([(4, 8)], "id smallint, size int")
    assert load() == [*grown, (4, 8, None, 1)]
    assert load() == [*grown, (4, 8, None, 1)]
    refused = lake.read("bronze", "things_refused").collect()
    assert [(r.column_name, r.expected, r.found) for r in refused] == [("id", "int", "string")]
    assert [r.version for r in lake.read("bronze", "things_schemas").orderBy("version").collect()] == [1, 2]

    land([(True, 1)], "size boolean, id int")
    later = Lake(spark, lake.root, prefix=f"{lake.prefix}_later")
    table = ingest_growing_feed(spark, landing, later, "things", f"{lake.root}/_checkpoint")
    assert table.count() == 3 and later.read("bronze", "things_refused").count() == 2


@pytest.mark.parametrize(
    "held, found, grown, misfits",
    [
        ("a int", "a bigint, b date", "a bigint, b date", []),
        ("a bigint", "a smallint", "a bigint", []),
        ("a float, b int", "b string, a double", "a double, b int", [("b", "int", "string")]),
        ("a int", "a double", "a int", [("a", "int", "double")]),
    ],
)
def test_schemas_grow_only_where_no_value_is_lost(held, found, grown, misfits):
    assert grown_schema(StructType.fromDDL(held), StructType.fromDDL(found)) == (StructType.fromDDL(grown), misfits)
