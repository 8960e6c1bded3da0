"""Column expressions used by the cleaning and reporting jobs.

All of them are built from Spark SQL built-ins, so they stay inside
whole-stage code generation and never call back into Python.
"""

from carelake.functions.amounts import parse_amount, standardize_claim_status
from carelake.functions.dates import age_years, month_start
from carelake.functions.text import (
    blank_to_default,
    collapse_whitespace,
    full_name,
    normalize_email,
    proper_case,
    standardize_gender,
)

__all__ = [
    "age_years",
    "blank_to_default",
    "collapse_whitespace",
    "full_name",
    "month_start",
    "normalize_email",
    "parse_amount",
    "proper_case",
    "standardize_claim_status",
    "standardize_gender",
]
