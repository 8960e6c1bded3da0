import datetime as dt
import decimal

from pyspark.sql import functions as F

from carelake.functions import (
    age_years,
    blank_to_default,
    collapse_whitespace,
    full_name,
    normalize_email,
    parse_amount,
    proper_case,
    standardize_claim_status,
    standardize_gender,
)


def one_column(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_proper_case_trims_spaces_only_and_breaks_words_at_spaces(spark):
    got = one_column(spark, [" o'neil-SMITH jr ", "NY", None, "\tada", "ada LEE", ""], proper_case)
    assert got == ["O'neil-smith Jr", "Ny", None, "\tada", "Ada lee", ""]


def test_email_and_gender(spark):
    assert one_column(spark, [" A@Example.COM ", None], normalize_email) == ["a@example.com", None]
    got = one_column(spark, [" MALE ", "female", "F", "M", "other", "", None, "\tmale"], standardize_gender)
    assert got == ["Male", "Female", "Unknown", "Unknown", "Unknown", "Unknown", "Unknown", "Unknown"]


def test_full_name_skips_nulls(spark):
    df = spark.createDataFrame([(" aDA ", "LEE"), (None, "LEE"), (None, None)], "a string, b string")
    assert [r[0] for r in df.select(full_name("a", "b")).collect()] == [" aDA  LEE", "LEE", ""]


def test_age_is_whole_365_25_day_years(spark):
    df = spark.createDataFrame([(dt.date(2023, 1, 1),), (dt.date(2020, 1, 1),), (dt.date(2024, 1, 2),), (None,)], "d date")
    got = [r[0] for r in df.select(age_years("d", F.lit(dt.date(2024, 1, 1)))).collect()]
    assert got == [0, 4, -1, None]


def test_parse_amount_accepts_only_plain_numbers(spark):
    values = ["190.34", " 12.5 ", "-3", "1,234.50", "N/A", "", None, "12 3", "12\n", "1.234", "12345678901", "1234567890.99", "\t5"]
    got = one_column(spark, values, parse_amount)
    D = decimal.Decimal
    assert got == [D("190.34"), D("12.50"), D("-3.00"), None, None, None, None, None, None, None, None, D("1234567890.99"), None]


def test_claim_status(spark):
    got = one_column(spark, [" APPROVED", "pending ", "REJECTED", "Denied", "n/a", "", None, "Paid"], standardize_claim_status)
    assert got == ["Approved", "Pending", "Rejected", "Unknown", "Unknown", "Unknown", "Unknown", "Unknown"]


def test_collapse_whitespace_and_blank_default(spark):
    got = one_column(spark, ["  12 \t main  st \n", "   ", None, "a"], collapse_whitespace)
    assert got == ["12 main st", "", None, "a"]
    got = one_column(spark, [None, "", "   ", "\t", " x "], lambda c: blank_to_default(c))
    assert got == ["Unknown", "Unknown", "Unknown", "\t", " x "]
