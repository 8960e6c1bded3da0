"""Near-duplicate vectors by cosine, found through spherical-cap filters.

A filter is a direction on the sphere; a vector belongs to it if it lies in the
cap around it.  Two vectors with a high cosine share many of their filters.
Directions are pairs of codewords, one for each half of the rotated space, so a
vector finds all filters it belongs to from its products with a few hundred
codewords instead of with every direction (list decoding).  Several rotations
have a code each.  Vectors that meet in
a filter are compared exactly.

Equal vectors are compared once.  A filter that holds very many vectors is cut
into blocks, and each pair of blocks is a task of its own that returns counts
and one link per vector, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.workers import send_library
from carelake.operators.components import component_labels
from carelake.sources.lake import stored
from carelake.sources.tables import read_source

MIN_COSINE = 0.9
MIN_DIMENSIONS = 64  # shorter vectors are padded, which keeps their products
# Many small codes instead of a large one keep the number of filters of a vector even, about 21.  Simulated
# pairs share a filter in 98.4 % of cases at a cosine of 0.9, in 99.6 % at 0.95 and in 99.9 % at 0.98.
ROTATIONS = 16
CODEWORDS = 64
CAP_DEVIATIONS = 3.3  # height of a cap in standard deviations of a random product
BLOCK_VECTORS = 2_000
GROUPS = 2_000  # groups into which small filters are gathered for the tasks


@lru_cache(maxsize=4)
def _codes(dimensions: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Fixed rotations, each with the codewords of the two halves of the rotated space."""
    random = np.random.default_rng(dimensions)
    size = max(dimensions, MIN_DIMENSIONS)
    codes = []
    for _ in range(ROTATIONS):
        rotation = np.linalg.qr(random.standard_normal((size, size)))[0][:dimensions]
        halves = [random.standard_normal((CODEWORDS, width)) for width in (size // 2, size - size // 2)]
        codes.append((rotation, *(half / np.linalg.norm(half, axis=1, keepdims=True) for half in halves)))
    return codes


def decode(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, filter) of every filter whose cap holds a unit vector, sorted by row."""
    rows, filters = [], []
    for number, (rotation, first, second) in enumerate(_codes(units.shape[1])):
        turned = units @ rotation
        split = first.shape[1]
        a, b = turned[:, :split] @ first.T, turned[:, split:] @ second.T
        height = CAP_DEVIATIONS * np.sqrt(2 / turned.shape[1])
        row, left = np.nonzero(a >= height - b.max(axis=1, keepdims=True))
        hit, right = np.nonzero(b[row] >= height - a[row, left][:, None])
        rows.append(row[hit])
        filters.append((number * CODEWORDS + left[hit]) * CODEWORDS + right)
    order = np.argsort(np.concatenate(rows), kind="stable")
    return np.concatenate(rows)[order], np.concatenate(filters)[order]


def _unit(vectors: pd.Series) -> np.ndarray:
    stacked = np.stack(vectors.to_list()).astype(np.float64)
    stacked /= np.abs(stacked).max(axis=1, keepdims=True)  # keeps squares in range
    return stacked / np.linalg.norm(stacked, axis=1, keepdims=True)


def _members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A row for each filter of each vector, which carries the list of all its filters."""
    for batch in batches:
        for dimensions, same in batch.groupby(batch["vector"].map(len)):
            for at in range(0, len(same), 1_000):
                part = same.iloc[at : at + 1_000]
                row, found = decode(_unit(part["vector"]))
                lists = np.split(found, np.searchsorted(row, np.arange(1, len(part))))
                members = part.iloc[row].assign(filter=found, dimensions=int(dimensions))
                members["filters"] = [lists[r] for r in row]
                yield members[["dimensions", "filter", "node", "copies", "vector", "filters"]]


def _links(members: pd.DataFrame, other: pd.DataFrame | None, current: int, min_cosine: float) -> pd.DataFrame | None:
    """Links within ``members``, or from it to ``other``: each node's linked copies and a link towards its group.

    Copies of a pair count in the first filter that both share, and nowhere else.
    """
    right = members if other is None else other
    close = _unit(members["vector"]) @ _unit(right["vector"]).T >= min_cosine
    if other is None:
        np.fill_diagonal(close, False)
    a, b = np.nonzero(close)
    if not len(a):
        return None
    earlier = [[f[f < current] for f in side["filters"]] for side in (members, right)]
    known = np.unique(np.concatenate([*earlier[0], np.empty(0, np.int64)]))
    if len(known):
        holds = []
        for lists in earlier:
            flat = np.concatenate([*lists, np.empty(0, np.int64)]).astype(np.int64)
            owner = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
            place = np.minimum(np.searchsorted(known, flat), len(known) - 1)
            same = known[place] == flat
            table = np.zeros((len(lists), len(known)), np.float32)
            table[owner[same], place[same]] = 1
            holds.append(table)
        close &= holds[0] @ holds[1].T == 0
    nodes = [members["node"].to_numpy(), right["node"].to_numpy()]
    group = [nodes[0].copy(), nodes[1].copy() if other is not None else None]
    sides = (group[0], group[0] if other is None else group[1])
    while True:
        total = sides[0].sum(dtype=object) + sides[1].sum(dtype=object)
        np.minimum.at(sides[0], a, sides[1][b])
        np.minimum.at(sides[1], b, sides[0][a])
        if total == sides[0].sum(dtype=object) + sides[1].sum(dtype=object):
            break
    parts = [(nodes[0], close @ right["copies"].to_numpy(np.float64), sides[0], np.unique(a))]
    if other is not None:
        parts.append((nodes[1], close.T @ members["copies"].to_numpy(np.float64), sides[1], np.unique(b)))
    frames = [pd.DataFrame({"node": n[u], "linked": c[u].astype(np.int64), "towards": g[u]}) for n, c, g, u in parts]
    return pd.concat(frames)


def linked_vectors(classes: DataFrame, min_cosine: float) -> DataFrame:
    """(node, linked, towards): copies linked with each distinct vector, and a vector of its group.

    ``classes`` holds distinct vectors: node (id), copies, vector.  A node has
    a row for every filter in which it has links; ``linked`` adds up over them.
    """
    send_library()
    kind = classes.schema["vector"].dataType.simpleString()
    schema = f"dimensions int, filter int, node long, copies long, vector {kind}, filters array<int>"
    members = stored(classes.select("node", "copies", "vector").mapInPandas(_members, schema), "caps")
    sizes = members.groupBy("dimensions", "filter").agg(F.count("*").alias("size"))
    shared = stored(sizes.filter("size > 1").withColumn("blocks", F.ceil(F.col("size") / BLOCK_VECTORS).cast("int")), "filters")
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(F.least(k, "block").alias("low"), F.greatest(k, "block").alias("high")))
    dealt = (
        members.join(shared, ["dimensions", "filter"])
        .withColumn("block", block)
        .withColumn("pair", F.explode(pairs))
        .withColumn("gathered", F.when(F.col("blocks") == 1, F.pmod("filter", F.lit(GROUPS))).otherwise(F.col("filter") + GROUPS))
        .select("dimensions", "gathered", "pair", "filter", "block", "node", "copies", "vector", "filters")
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        pair = rows["pair"].iloc[0]
        low, high = (pair["low"], pair["high"]) if isinstance(pair, dict) else (pair[0], pair[1])
        for current, members in rows.groupby("filter"):
            if low == high:
                found.append(_links(members, None, current, min_cosine))
            else:
                sides = [members[members["block"] == b] for b in (low, high)]
                found.append(_links(*sides, current, min_cosine) if len(sides[0]) and len(sides[1]) else None)
        found = [f for f in found if f is not None]
        return pd.concat(found) if found else pd.DataFrame({"node": [], "linked": [], "towards": []}, dtype="int64")

    return dealt.groupBy("dimensions", "gathered", "pair").applyInPandas(compare, "node long, linked long, towards long")


def embedding_groups(
    vectors: DataFrame, min_cosine: float = MIN_COSINE, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Links and group of every vector: vec_id, n_links, component_id, kept.

    ``n_links`` counts the other vectors at a cosine of ``min_cosine`` or more
    that share a filter; ``component_id`` is the least id of the group they
    connect, whose vector is ``kept``.  Vectors that are null, empty or zero,
    hold a null or a value that is not finite, or have no id link with
    nothing, as do vectors of different lengths.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"))
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))
    usable = F.coalesce(
        F.col("vec_id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda v: v != 0), F.lit(False)
    )
    classes = stored(rows.filter(usable).groupBy("vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vectors")
    links = stored(linked_vectors(classes, min_cosine), "vector-links")
    linked = links.groupBy("node").agg(F.sum("linked").alias("linked"))
    labelled = stored(
        classes.join(linked, "node", "left")
        .join(component_labels(links, "node", "towards"), "node", "left")
        .select("vector", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")),
        "vector-groups",
    )
    alone = rows.filter(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    grouped = rows.filter(usable).join(labelled, "vector").select("vec_id", "n_links", "component_id").union(alone)
    return grouped.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def embedding_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of nearly equal embeddings, to keep one of each."""
    return embedding_groups(read_source(spark, data_dir, "embeddings"))
