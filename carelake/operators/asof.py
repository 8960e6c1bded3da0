"""Point-in-time (as-of) join of facts to dimension versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.sources.lake import stored


def match_version_in_force(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    date_col: str,
    *,
    start_col: str = "start_date",
    end_col: str = "end_date",
) -> DataFrame:
    """Left-join each fact to the version of its key valid on ``date_col``, from ``versions`` as they are.

    Versions cover ``[start, end)``; an open end means still valid.  The join
    is an equi-join on ``key`` with the interval as an extra condition, so
    Spark hashes or sorts on the key alone and a key's candidates are only
    its own versions.  Tables clustered by ``key`` in equally many buckets
    join without a shuffle.  Returns ``facts`` aliased ``f`` joined with
    ``versions`` aliased ``v``; facts without a version are kept.
    """
    f, v = facts.alias("f"), versions.alias("v")
    in_force = (
        (F.col(f"f.{key}") == F.col(f"v.{key}"))
        & (F.col(f"v.{start_col}") <= F.col(f"f.{date_col}"))
        & (F.col(f"v.{end_col}").isNull() | (F.col(f"v.{end_col}") > F.col(f"f.{date_col}")))
    )
    return f.join(v, in_force, "left")


def join_version_in_force(facts: DataFrame, versions: DataFrame, key: str, date_col: str) -> DataFrame:
    """As :func:`match_version_in_force`, with computed ``versions`` stored first.

    Both sides are then plain shuffles, which adaptive execution splits where
    one key, or NULL, has very many facts.
    """
    return match_version_in_force(facts, stored(versions, "versions"), key, date_col)
