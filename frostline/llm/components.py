"""Connected components of a large graph by distributed union-find (DataFrame operations only)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.session import cut_lineage


def _flatten(parents: DataFrame) -> DataFrame:
    """Point every node at the root of its tree; each pass follows paths of up to four steps."""
    while True:
        up = parents
        for here, there in (("parent", "second"), ("second", "third"), ("third", "fourth")):
            step = parents.select(F.col("node").alias(here), F.col("parent").alias(there))
            up = up.join(step, here, "left")
        parents = cut_lineage(
            up.select("node", F.coalesce("fourth", "third", "second", "parent").alias("parent"), F.col("fourth").isNotNull().alias("more"))
        )
        more, parents = parents.where("more"), parents.select("node", "parent")
        if more.isEmpty():
            return parents


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node that an edge names.

    `edges` has two columns of one orderable type; direction, repeats, loops and edges with a null
    end mean nothing. Returns (node, component), where `component` is the smallest node reachable.
    No edges give no rows.

    Every round each root joins its smallest neighbour if that is smaller, trees are flattened by
    following pointers, and edges are rewritten to roots; edges within one tree vanish. The smallest
    neighbour is a partially aggregated minimum, so a node with very many edges is no hot spot.
    """
    a, b = edges.columns

    def ordered(ends: DataFrame, x: str, y: str) -> DataFrame:
        known = ends.where(F.col(x) != F.col(y))
        return cut_lineage(known.select(F.greatest(x, y).alias("high"), F.least(x, y).alias("low")).distinct())

    left = ordered(edges, a, b)
    found = left.select(F.explode(F.array("high", "low")).alias("node")).distinct().select("node", F.col("node").alias("component"))
    while not left.isEmpty():
        roots = _flatten(left.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("parent")))

        def root_of(table: DataFrame, column: str) -> DataFrame:
            to = roots.select(F.col("node").alias(column), F.col("parent").alias("root"))
            return table.join(to, column, "left").withColumn(column, F.coalesce("root", column)).drop("root")

        found = root_of(found, "component")
        left = ordered(root_of(root_of(left, "high"), "low"), "high", "low")
    return found.select("node", "component")
