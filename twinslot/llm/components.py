"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinslot.operators.joins import join_group_attributes
from twinslot.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, its component's smallest node.

    Root nodes are omitted. No step collects a node's full adjacency list.
    """
    src, dst = (edges[name] for name in edges.columns)
    edges = edges.where(src != dst).select(F.greatest(src, dst), F.least(src, dst))
    edges = materialize(edges.toDF("node", "root").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum neighbour of its smaller endpoint."""
    joined = join_group_attributes(
        edges, _min_neighbours(edges).toDF("root", "least"), ["root"]
    )
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = join_group_attributes(edges, _min_neighbours(edges), ["node"])
    node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(node.alias("node"), F.col("least").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node appears in exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (end, hangs)")
    flagged = endpoints.groupBy("end").agg(
        (F.bool_or("hangs") & (F.count("*") > 1)).alias("busy")
    )
    return flagged.where("busy").count() == 0
