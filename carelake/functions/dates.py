"""Date expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_YEAR = 365.25


def age_years(dob: Column | str, as_of: Column) -> Column:
    """Whole 365.25-day years from ``dob`` to ``as_of`` as a bigint.

    This is not calendar age: 365 days give 0, a future birth date gives a
    negative age and a NULL birth date gives NULL.
    """
    d = F.col(dob) if isinstance(dob, str) else dob
    return F.floor(F.datediff(as_of, d) / F.lit(DAYS_PER_YEAR))


def month_start(c: Column | str) -> Column:
    """First day of the month of a date."""
    d = F.col(c) if isinstance(c, str) else c
    return F.trunc(d, "month")
