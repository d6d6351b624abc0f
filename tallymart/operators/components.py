"""Connected components using the large-star/small-star algorithm of Kiveris et al. (SoCC 2014).

Each step is an aggregation and a join, so the edges of a high-degree node are never collected in
one task. Path lengths roughly halve in each iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tallymart.operators.joins import join_summary
from tallymart.session import materialize


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, the minimum of its component.

    Root nodes have no row of their own in the result.
    """
    oriented_edges = edges.select(greatest(*edges.columns), least(*edges.columns)).toDF(
        "node", "root"
    )
    current_edges = materialize(oriented_edges.filter("node != root").distinct())
    while not _is_star_forest(current_edges):
        current_edges = materialize(_small_star(_large_star(current_edges)))
    return current_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its root to that root's minimum neighbour, if it is smaller."""
    min_roots = edges.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    joined_df = join_summary(edges, min_roots, ["root"], "left")
    return joined_df.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node, and all its other roots, to its minimum root."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    new_edges = join_summary(edges, min_roots, ["node"]).select(node, "lowest")
    return new_edges.toDF("node", "root").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root has a root of its own."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("is_root", "id"))
    degrees = endpoints.groupBy("id").agg(
        count("*").alias("links"), F.min("is_root").alias("is_root")
    )
    return degrees.filter("is_root = 0 AND links > 1").isEmpty()
