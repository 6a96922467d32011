"""Roll up totals over a parent-child hierarchy of any depth, which may contain cycles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinslot.operators.joins import join_group_attributes, union_all
from twinslot.session import materialize


def compute_subtree_totals(
    nodes: DataFrame,
    scope: Sequence[str],
    node_col: str,
    parent_col: str,
    measures: Sequence[str],
) -> DataFrame:
    """Sum ``measures`` over each node and its descendants, and add an ``in_cycle`` flag.

    Uses pointer doubling (Wyllie, 1979). After k iterations a node holds the totals of the 2^k
    levels rooted at it, and points to its ancestor 2^k levels up. Each iteration shuffles one row
    per node and builds no ancestor-descendant pairs, so a chain of a million nodes takes about 20
    iterations. Finished nodes are filtered out, which keeps later iterations small.
    """
    base_nodes = materialize(
        nodes.select(
            *scope,
            F.col(node_col).alias("_id"),
            F.col(parent_col).alias("_up"),
            *measures,
        )
    )
    is_active = F.col("_up").isNotNull() | F.col("_reached")
    active = base_nodes.withColumn("_least", F.col("_id"))
    finished = []
    prev_reached_count = None
    while True:
        updated = materialize(_double_pointers(active, scope, measures))
        finished.append(updated.where(~is_active))
        active = updated.where(is_active)
        reached_count, relabelled_count = (
            updated.where("_reached")
            .agg(F.count("*"), F.count_if("_relabelled"))
            .first()
        )
        # Once the set of pointer targets stops shrinking, it contains exactly the nodes on cycles.
        if reached_count == 0 or (
            reached_count == prev_reached_count and not relabelled_count
        ):
            break
        prev_reached_count = reached_count

    acyclic_nodes = union_all([*finished, active.where(~F.col("_reached"))])
    results = [
        acyclic_nodes.select(*scope, "_id", *measures, F.lit(False).alias("in_cycle"))
    ]
    if reached_count:
        results.append(_compute_cycle_totals(base_nodes, active, scope, measures))
    return union_all(results).withColumnRenamed("_id", node_col)


def _double_pointers(
    active: DataFrame, scope: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Add each node's totals to the ancestor it points to, then copy that ancestor's pointer.

    ``_least`` is the minimum id on the path so far; on a cycle it converges to the cycle's label.
    """
    ancestors = active.select(
        *scope,
        F.col("_id").alias("_up"),
        F.col("_up").alias("_next_up"),
        F.col("_least").alias("_next_least"),
    )
    advanced = active.join(ancestors, [*scope, "_up"], "left").select(
        *scope,
        "_id",
        *measures,
        F.col("_next_up").alias("_up"),
        F.least("_least", "_next_least").alias("_least"),
        (F.col("_next_least") < F.col("_least")).alias("_relabelled"),
    )
    # Totals propagated around a cycle keep growing and are discarded, so overflow is tolerated.
    descendant_totals = (
        active.where(F.col("_up").isNotNull())
        .groupBy(*scope, F.col("_up").alias("_id"))
        .agg(
            F.struct(*(F.try_sum(name).alias(name) for name in measures)).alias(
                "_below"
            )
        )
    )
    subtotals = F.col("_below")
    totals = {
        name: F.coalesce(F.try_add(name, subtotals[name]), name, subtotals[name])
        for name in measures
    }
    return (
        advanced.join(descendant_totals, [*scope, "_id"], "left")
        .withColumns({**totals, "_reached": subtotals.isNotNull()})
        .drop("_below")
    )


def _compute_cycle_totals(
    base_nodes: DataFrame,
    active: DataFrame,
    scope: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Compute totals for cycle nodes, which share one subtree: the cycle and its descendants."""
    cycle_key = [*scope, "_cycle"]
    cycle_nodes = active.where("_reached").select(
        *scope, "_id", F.col("_least").alias("_cycle")
    )
    totals = (
        active.select(*scope, "_id", "_up")
        .join(cycle_nodes.withColumnRenamed("_id", "_up"), [*scope, "_up"])
        .join(base_nodes.drop("_up"), [*scope, "_id"])
        .groupBy(*cycle_key)
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    return (
        join_group_attributes(cycle_nodes, totals, cycle_key)
        .drop("_cycle")
        .withColumn("in_cycle", F.lit(True))
    )
