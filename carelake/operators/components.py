"""Connected components of graphs given by links or by shared attribute values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.sources.lake import stored


def component_labels(links: DataFrame, left: str, right: str) -> DataFrame:
    """The component of every node that has a link: (node, component), component being its least node.

    Each round gives a node the least label among itself and its neighbours
    and then the label of that label's node, so distances to the least node
    shrink by a factor and long chains take logarithmically many rounds.
    Labels are stored after each round, in the shared scratch folder; joins
    read stored tables on both sides, so adaptive execution can split the
    links of a node that has very many.  Links with a null end are ignored.
    """
    one_way = links.select(F.col(left).alias("node"), F.col(right).alias("neighbour")).dropna()
    both_ways = one_way.union(one_way.select("neighbour", "node"))
    edges = stored(both_ways.filter("node <> neighbour").union(one_way.select("node", "node")).distinct(), "links")
    labels = stored(edges.groupBy("node").agg(F.min("neighbour").alias("label")), "labels")
    while True:
        reached = labels.select(F.col("node").alias("neighbour"), F.col("label").alias("near"))
        nearest = edges.join(reached, "neighbour").groupBy("node").agg(F.min("near").alias("near"))
        onward = labels.select(F.col("node").alias("near"), F.col("label").alias("far"))
        updated = stored(
            labels.join(nearest, "node").join(onward, "near").select(
                "node", F.col("far").alias("label"), (F.col("far") != F.col("label")).alias("changed")
            ),
            "labels",
        )
        labels = updated.select("node", "label")
        if updated.filter("changed").isEmpty():
            return labels.withColumnRenamed("label", "component")


def connected_components(links: DataFrame, node_col: str, value_col: str) -> DataFrame:
    """Group nodes that share a value, directly or through a chain of links.

    ``links`` holds (node, value) pairs; two nodes sharing a value are
    linked.  Returns (node, component) for every node with at least one
    value, where component is the least node id of its group.

    Every node is linked to the least node of each of its values, so a value
    shared by very many nodes adds one link per node and no pairs.
    """
    pairs = stored(links.select(F.col(node_col).alias("node"), F.col(value_col).alias("value")).dropna(), "pairs")
    least = stored(pairs.groupBy("value").agg(F.min("node").alias("first")), "values")
    return component_labels(pairs.join(least, "value"), "node", "first").withColumnRenamed("node", node_col)
