"""Rule-based row validation with a quarantine split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FAILED_RULES = "failed_rules"
IS_VALID = "is_valid"


def failed_rules(rules: dict[str, Column]) -> Column:
    """Names of the rules a row fails, in rule order; a rule whose test is NULL fails."""
    # array_remove compiles into the query, where array_compact would be interpreted row by row.
    names = [F.when(F.coalesce(test, F.lit(False)), F.lit("")).otherwise(F.lit(name)) for name, test in rules.items()]
    return F.array_remove(F.array(*names), "")


def validate(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Add ``failed_rules`` (array of rule names) and ``is_valid`` (no rule failed)."""
    return df.withColumn(FAILED_RULES, failed_rules(rules)).withColumn(IS_VALID, F.size(F.col(FAILED_RULES)) == 0)


def split_valid(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows without the helper columns, rejected rows with ``failed_rules``)."""
    valid = validated.filter(F.col(IS_VALID)).drop(FAILED_RULES, IS_VALID)
    rejected = validated.filter(~F.col(IS_VALID)).drop(IS_VALID)
    return valid, rejected
