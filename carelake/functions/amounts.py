"""Parsing of money text and claim status text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted money text after trimming spaces: an optional minus sign, one to
# ten digits, then optionally a point and one or two digits.  ``\z`` anchors
# at the very end, so a trailing newline does not match.
AMOUNT_PATTERN = r"^-?[0-9]{1,10}(\.[0-9]{1,2})?\z"

AMOUNT_TYPE = "decimal(12,2)"


def parse_amount(c: Column | str) -> Column:
    """Text to ``decimal(12,2)``; malformed text (``N/A``, ``1,234.50``, empty) gives NULL.

    The pattern check runs before the cast, so the conversion never raises,
    even with ANSI mode on.
    """
    v = F.trim(F.col(c) if isinstance(c, str) else c)
    return F.when(v.rlike(AMOUNT_PATTERN), v.cast(AMOUNT_TYPE)).otherwise(F.lit(None).cast(AMOUNT_TYPE))


# Recognised claim status words (spaces trimmed, any case) and their labels;
# every other value, NULL included, is Unknown.
CLAIM_STATUS_LABELS = {"approved": "Approved", "pending": "Pending", "rejected": "Rejected"}


def standardize_claim_status(c: Column | str) -> Column:
    """Map raw claim status text to Approved, Pending, Rejected or Unknown."""
    v = F.lower(F.trim(F.col(c) if isinstance(c, str) else c))
    out = None
    for word, label in CLAIM_STATUS_LABELS.items():
        out = F.when(v == word, label) if out is None else out.when(v == word, label)
    return out.otherwise("Unknown")
