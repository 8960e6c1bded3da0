"""Text cleaning expressions.

Trimming in this module removes the plain space (U+0020) only, as Spark's
``trim`` does: tabs and no-break spaces are data, not padding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Characters treated as whitespace by collapse_whitespace: space, tab,
# newline, carriage return and the no-break space U+00A0.
WHITESPACE_RUN = "[ \\t\\n\\r\\u00A0]+"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def proper_case(c: ColumnOrName) -> Column:
    """Trim spaces, then upper-case each word's first letter and lower-case the rest.

    Words are separated by spaces only, so ``"NY"`` becomes ``"Ny"`` and
    ``"o'neil-SMITH"`` becomes ``"O'neil-smith"``.  NULL stays NULL.
    """
    return F.initcap(F.trim(_col(c)))


def normalize_email(c: ColumnOrName) -> Column:
    """Trim spaces and lower-case; the address is not validated."""
    return F.lower(F.trim(_col(c)))


def standardize_gender(c: ColumnOrName) -> Column:
    """Map free-text gender to ``Male``, ``Female`` or ``Unknown``.

    Only the words male and female (spaces trimmed, any case) are
    recognised; abbreviations such as ``M`` or ``F``, other values, empty
    text and NULL all give ``Unknown``.
    """
    v = F.lower(F.trim(_col(c)))
    return F.when(v == "male", "Male").when(v == "female", "Female").otherwise("Unknown")


def full_name(*parts: ColumnOrName) -> Column:
    """Join name parts with one space, skipping NULLs; all NULL gives ``''``."""
    return F.concat_ws(" ", *[_col(p) for p in parts])


def collapse_whitespace(c: ColumnOrName) -> Column:
    """Turn every whitespace run into one space and trim the ends.

    Whitespace-only text becomes empty text; NULL stays NULL; case and every
    other character are kept.
    """
    return F.trim(F.regexp_replace(_col(c), WHITESPACE_RUN, " "))


def blank_to_default(c: ColumnOrName, default: str = "Unknown") -> Column:
    """Replace NULL, empty or space-only text by ``default``; keep anything else as is."""
    v = _col(c)
    return F.when(v.isNull() | (F.trim(v) == ""), F.lit(default)).otherwise(v)
