"""Connected components of a distributed graph, and removal of tables that only one run needs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdsift.session import materialize


def _stars(edges: DataFrame, keep: str) -> DataFrame:
    """Join every neighbour of a node to the smallest of them and the node itself.

    `keep` says which neighbours move: the larger or the smaller ones. Each node's smallest neighbour
    comes from a partial aggregation, so a node with many neighbours isn't gathered in one task.
    """
    both = edges.union(edges.select("b", "a")) if keep == "larger" else edges.select(F.greatest("a", "b"), F.least("a", "b"))
    both = both.toDF("node", "near")
    least = both.groupBy("node").agg(F.least("node", F.min("near")).alias("least"))
    moved = both.join(least, "node")
    if keep == "larger":
        return moved.where("near > node").select(F.col("near").alias("a"), F.col("least").alias("b"))
    chained = moved.where("near <> least").select(F.col("near").alias("a"), F.col("least").alias("b"))
    return chained.union(least.select(F.col("node").alias("a"), F.col("least").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of an edge; a component is named by its smallest node.

    `edges` has two columns of the same type. Alternating large and small stars shorten every path to
    the smallest node; the edges stop changing once each node is joined to it. Each round's edges are
    written to the shared checkpoint folder, so a lost executor costs no more than one round.
    """
    current = materialize(edges.toDF("a", "b").where("a <> b").distinct())
    before = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long")), F.sum(F.hash("b", "a").cast("long"))).first()
        if state == before or not state[0]:
            break
        before = state
        current = materialize(_stars(_stars(current, "larger"), "smaller").where("a <> b").distinct())
    ends = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return ends.union(current.select("b", "b")).distinct()
