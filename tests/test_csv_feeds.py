"""Feeds and snapshots landed as CSV files."""

import datetime as dt

import pytest
from carelake.sources.lake import Lake, new_work_dir
from carelake.streaming.ingest import all_records, ingest_feed, read_quarantine


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_malformed_records_are_kept_apart_and_a_restart_adds_only_new_files(spark):
    schema = "id bigint, name string, born date, size int"
    header = "id,name,born,size\n"
    # Records made up for the test; those numbered from 10 are malformed.
    first = ['1," a ""b"", \\c\nnext line ",2020-01-31,5', '2,"",\\N,\\N', "3,\\N,2020-02-29,-1"]
    bad = ["10,x,2020-02-30,5", '11,"two\nlines",2020-01-01', "12,x,2020-01-01,5,6", "13,x,2020-01-01,1.5", "14,x,2020-01-01,99999999999"]
    landing, lake = new_work_dir(spark, "csv"), Lake.in_scratch(spark, "csv")

    def land(lines):
        spark.createDataFrame([(header + "\n".join(lines),)], "value string").coalesce(1).write.mode("append").text(landing)
        ingest_feed(spark, landing, lake, "things", f"{lake.root}/_checkpoint", schema, fmt="csv")

    land([*first[:2], *bad])
    land([first[2], bad[0]])
    good = [(1, ' a "b", \\c\nnext line ', dt.date(2020, 1, 31), 5), (2, "", None, None), (3, None, dt.date(2020, 2, 29), -1)]
    expected = [(*r, False, None) for r in good] + [(int(b[:2]), None, None, None, True, b) for b in [*bad, bad[0]]]
    assert rows(all_records(lake, "things", "id")) == sorted(expected, key=repr)
    kept = read_quarantine(lake, "things")
    assert kept.select("_source_file_path").distinct().count() == 2
    assert kept.filter("id = 13").select("name").first()[0] == "x"
