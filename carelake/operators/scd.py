"""Slowly changing dimensions.

``scd1_merge`` keeps the latest values per key (Type 1).  ``scd2_merge``
keeps history (Type 2): a version is closed when a tracked column changes
and the new row opens the next version.

Both are pure functions from (current table, incoming rows) to the new
table.  Incoming rows may span several deliveries, ordered by a column such
as ``arrived_at``; the result equals merging the deliveries one at a time,
in order, but costs one shuffle instead of one per delivery.

Type 2 is a state machine per key: whether a row opens a version depends on
the key's *active* version, which is the last row that opened one.  Each
key's rows (at most one per delivery, plus its active version) are gathered
into an array and the machine runs in a Spark ``aggregate`` higher-order
function, so it stays on the JVM; closed versions never move.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.operators.dedup import latest_per_key, more_than_one, unique_per_key

# Outcome of each incoming row in a Type 2 merge.
SEED = 0  # the key's active version before the merge
NEW = 1  # first version of a key
REOPENED = 2  # closes the active version and opens a new one
IGNORED = 3  # no tracked change: the row is dropped

OUTCOME = "_outcome"


def _any_null_key(keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])


def scd1_merge(target: DataFrame | None, source: DataFrame, keys: Sequence[str], order_col: str | None = None) -> DataFrame:
    """Type 1 merge: matched keys take every column of their newest source row.

    NULL values in the source overwrite; keys absent from the source keep
    their row; new keys are inserted.  With ``order_col``, rows of a late
    delivery lose to a newer row in the target.  Identical source rows count once, and
    two different rows of one key in one delivery (one ``order_col`` value)
    fail the query.  Source rows with a NULL key never match and are
    appended as they are.
    """
    null_key = _any_null_key(keys)
    keyed = source.filter(~null_key)
    unmatched = source.filter(null_key)
    if order_col is None:
        winners = unique_per_key(keyed, keys)
    else:
        winners = latest_per_key(unique_per_key(keyed, [*keys, order_col], what="key and delivery"), keys, order_col)
    if target is None:
        return winners.unionByName(unmatched)
    if order_col is not None:
        held = target.select(*keys, F.col(order_col).alias("_held"))
        newer = F.col("_held").isNull() | (F.col(order_col) >= F.col("_held"))
        winners = winners.join(held, list(keys), "left").filter(newer).select(*source.columns)
    merged = winners.unionByName(unmatched)
    kept = target.join(winners.select(*keys), list(keys), "left_anti")
    return kept.unionByName(merged)


def _changed(state: Column, row: Column, tracked: Sequence[str], null_safe: bool) -> Column:
    if null_safe:
        tests = [~state[c].eqNullSafe(row[c]) for c in tracked]
    else:
        # A comparison involving NULL is not a change.
        tests = [F.coalesce(state[c] != row[c], F.lit(False)) for c in tracked]
    return reduce(lambda a, b: a | b, tests)


def scd2_timeline(
    target: DataFrame | None,
    source: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    order_col: str,
    *,
    null_safe: bool = False,
    start_col: str = "start_date",
    end_col: str = "end_date",
    active_col: str = "is_active",
) -> DataFrame:
    """Every active version and incoming row, with its Type 2 outcome.

    ``source`` holds candidate versions (every dimension column except
    ``end_col`` and ``active_col``, with ``start_col`` set to the run date).
    Returns the version columns plus ``_outcome`` (SEED, NEW, REOPENED or
    IGNORED); for rows that are versions, ``end_col`` is the next version's
    start and ``active_col`` is ``'Y'`` only on the last version.
    """
    src_cols = list(source.columns)
    version_cols = [*src_cols, end_col, active_col]
    # A NULL key equals no other: each such row opens a version that nothing closes.
    has_key = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    unkeyed = source.filter(~has_key).select(
        *src_cols, F.lit(None).cast("date").alias(end_col), F.lit("Y").alias(active_col), F.lit(NEW).alias(OUTCOME)
    )
    if target is not None:
        unkeyed = unkeyed.unionByName(
            target.filter((F.col(active_col) == "Y") & ~has_key).select(*version_cols, F.lit(SEED).alias(OUTCOME))
        )
        target = target.filter(has_key)
    source = source.filter(has_key)
    events = source.select(*src_cols, F.lit(None).cast("date").alias(end_col), F.lit("Y").alias(active_col), F.lit(1).alias("_rank"))
    rows = events
    if target is not None:
        seed = target.filter(F.col(active_col) == "Y").select(*version_cols, F.lit(0).alias("_rank"))
        rows = seed.unionByName(events)
    payload = [c for c in version_cols if c not in keys]
    element = F.struct(F.col("_rank"), F.col(order_col).alias("_order"), F.struct(*[F.col(c) for c in payload]).alias("r"))
    # One shuffle: repeated rows are dropped before it where they lie together.  The set can still
    # hold a row twice if Spark kept it in two forms, so the rest go afterwards.
    collected = rows.groupBy(*keys).agg(
        F.collect_list(F.when(F.col("_rank") == 0, element)).alias("_seeds"), F.collect_set(F.when(F.col("_rank") == 1, element)).alias("_rows")
    )
    distinct = collected.select(*keys, F.array_sort("_seeds").alias("_seeds"), F.array_sort(F.array_distinct("_rows")).alias("_rows"))
    one_per_delivery = F.size(F.array_distinct(F.transform("_rows", lambda x: x["_order"]))) == F.size("_rows")
    checked = F.when(one_per_delivery, F.concat("_seeds", "_rows")).otherwise(more_than_one(keys, "key and delivery", distinct.schema["_rows"].dataType))
    grouped = distinct.select(*keys, checked.alias("_h"))

    types = {c: rows.schema[c].dataType for c in tracked}
    start = F.struct(
        *[F.lit(None).cast(types[c]).alias(c) for c in tracked],
        F.lit(False).alias("_has"),
        F.array().cast("array<int>").alias("_out"),
    )

    def step(acc: Column, x: Column) -> Column:
        r = x["r"]
        outcome = (
            F.when(x["_rank"] == 0, F.lit(SEED))
            .when(~acc["_has"], F.lit(NEW))
            .when(_changed(acc, r, tracked, null_safe), F.lit(REOPENED))
            .otherwise(F.lit(IGNORED))
        )
        opens = outcome != IGNORED
        return F.struct(
            *[F.when(opens, r[c]).otherwise(acc[c]).alias(c) for c in tracked],
            F.lit(True).alias("_has"),
            F.concat(acc["_out"], F.array(outcome)).alias("_out"),
        )

    with_outcome = grouped.withColumn("_out", F.aggregate("_h", start, step)["_out"])
    zipped = with_outcome.withColumn(
        "_z", F.transform("_h", lambda x, i: F.struct(x["r"].alias("r"), F.element_at(F.col("_out"), i + 1).alias("o")))
    )

    # Walk backwards to give each version the start of the next one as its end.
    back_start = F.struct(F.lit(None).cast("date").alias("nxt"), F.array().cast("array<date>").alias("ends"))

    def back(acc: Column, z: Column) -> Column:
        is_version = z["o"] != IGNORED
        return F.struct(
            F.when(is_version, z["r"][start_col]).otherwise(acc["nxt"]).alias("nxt"),
            F.concat(F.array(F.when(is_version, acc["nxt"])), acc["ends"]).alias("ends"),
        )

    with_ends = zipped.withColumn("_ends", F.aggregate(F.reverse("_z"), back_start, back)["ends"])
    exploded = with_ends.select(
        *keys,
        F.inline(
            F.transform(
                "_z",
                lambda z, i: F.struct(z["r"].alias("r"), z["o"].alias(OUTCOME), F.element_at(F.col("_ends"), i + 1).alias("_end")),
            )
        ),
    )
    is_version = F.col(OUTCOME) != IGNORED
    out = []
    for c in version_cols:
        if c in keys:
            out.append(F.col(c))
        elif c == end_col:
            out.append(F.when(is_version, F.col("_end")).otherwise(F.col(f"r.{c}")).alias(c))
        elif c == active_col:
            out.append(F.when(is_version & F.col("_end").isNotNull(), F.lit("N")).otherwise(F.col(f"r.{c}")).alias(c))
        else:
            out.append(F.col(f"r.{c}").alias(c))
    return exploded.select(*out, F.col(OUTCOME)).unionByName(unkeyed)


def scd2_merge(
    target: DataFrame | None,
    source: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    order_col: str,
    *,
    null_safe: bool = False,
    start_col: str = "start_date",
    end_col: str = "end_date",
    active_col: str = "is_active",
) -> DataFrame:
    """Type 2 merge of incoming rows (one or more deliveries) into ``target``.

    A key's active version is closed (``end_col`` = the run date of the
    changing row, ``active_col`` = ``'N'``) when a tracked column differs
    from the incoming row; by default a comparison involving NULL is no
    change, with ``null_safe=True`` NULL differs from every value.  Rows of
    keys without an active version are inserted; other rows are dropped,
    even when untracked columns changed.  Keys missing from the source are
    never closed.  ``target=None`` means an empty dimension.
    """
    timeline = scd2_timeline(
        target, source, keys, tracked, order_col, null_safe=null_safe, start_col=start_col, end_col=end_col, active_col=active_col
    )
    version_cols = [*source.columns, end_col, active_col]
    versions = timeline.filter(F.col(OUTCOME) != IGNORED).select(*version_cols)
    if target is None:
        return versions
    closed = target.filter(~F.coalesce(F.col(active_col) == "Y", F.lit(False))).select(*version_cols)
    return closed.unionByName(versions)
