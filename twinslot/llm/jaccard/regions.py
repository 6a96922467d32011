"""Recursively splits regions across the cluster until each fits in one task, then joins locally."""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinslot.llm.arrays import from_lists
from twinslot.llm.frames import broadcast_if_small, map_cogroups, map_groups
from twinslot.llm.jaccard.voronoi import INSIDE, LEFT, RIGHT, Region, ShingleSets
from twinslot.llm.words import min_overlap
from twinslot.operators.joins import join_group_attributes, union_all
from twinslot.session import materialize

REGION_KEY = ["leader", "path"]
MAX_REGION_DOCUMENTS = 512
MAX_REGION_SHINGLES = 2**21
MAX_PIVOTS = 32


def join_regions(
    shingle_sets: DataFrame, threshold: float, region_documents: int
) -> DataFrame:
    """Run the similarity join and return one row per region and matched document.

    Each row has the ``doc_id``, the ``root`` of its connected component within the region, and its
    match count (``links``). A match is weighted by the other document's number of copies and is
    counted in only one region.
    """
    rows = shingle_sets.select(
        "*", F.posexplode("leaders").alias("place", "leader")
    ).select(
        "leader",
        F.lit("").alias("path"),
        "doc_id",
        F.lit(INSIDE).alias("side"),
        "copies",
        F.slice("leaders", 1, F.col("place")).alias("earlier_leaders"),
        "size",
        F.col("size").alias("stored"),
        "shingles",
    )
    # Fraction of a task's capacity used by a row, capped so that four rows of any size always fit.
    row_load = F.greatest(
        F.col("stored") / MAX_REGION_SHINGLES, F.lit(1 / region_documents)
    )
    n_tasks = F.ceil(F.sum(F.least(row_load, F.lit(0.25)))).alias("tasks")
    has_pairs = F.bool_or(F.col("side") != LEFT) & F.bool_or(F.col("side") != RIGHT)

    small_regions, core_links = [], []
    for depth in count():
        region_loads = rows.groupBy(*REGION_KEY).agg(
            n_tasks, has_pairs.alias("has_pairs")
        )
        large_regions = broadcast_if_small(region_loads.where("tasks > 1"))
        if not large_regions.count():
            return union_all(
                [
                    _join_in_tasks(union_all([*small_regions, rows]), threshold),
                    *core_links,
                ]
            )
        small_regions.append(rows.join(large_regions, REGION_KEY, "left_anti"))
        rows = rows.join(large_regions, REGION_KEY).where("has_pairs")
        if depth:
            rows = materialize(_split_large_regions(rows, threshold, depth))
        else:
            # Deduplicate first, because no pivot can separate identical rows.
            rows = materialize(
                _split_large_regions(
                    rows.dropDuplicates([*REGION_KEY, "doc_id"]), threshold, 0
                )
            )
            core_links.append(_count_core_links(rows.where(F.col("side") == RIGHT)))


def _split_large_regions(rows: DataFrame, threshold: float, depth: int) -> DataFrame:
    """Split each large region into Voronoi regions and boundary windows, one block per task.

    In a dense cluster, almost all rows have the same nearest pivot. The slack reduces this skew by
    spreading them over the other pivots, and grows with depth until every region must shrink.

    At depth 0, a neighbourhood is only separated from its *core*: the rows within half the radius
    of the pivots' majority shingle set. By the triangle inequality, all core rows match each
    other, so these near-duplicates only need to be compared with non-core rows.
    """
    radius = 1 - threshold
    slack = max(radius, 0.05) * 4 ** min(depth - 1, 3)
    doc_hash = F.xxhash64("doc_id", F.lit(depth))
    pivot_bucket = F.pmod(
        doc_hash, F.least(3 * F.col("tasks"), F.lit(MAX_PIVOTS))
    ).alias("lane")
    sampled_pivot = F.min_by(
        F.struct("doc_id", "side", "size", "shingles"), doc_hash
    ).alias("pivot")
    pivots = rows.groupBy(*REGION_KEY, "tasks", pivot_bucket).agg(sampled_pivot)
    block_ids = F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)).alias("block")
    pivots = pivots.select(*REGION_KEY, block_ids, "pivot.*")

    def split_block(block: pa.Table, pivot_rows: pa.Table) -> list:
        if not len(block):
            return []
        region = Region.of(block)
        block_pivots = Region.of(pivot_rows.sort_by("doc_id"))
        base = _majority_shingles(block_pivots.sets)
        rebased = _symmetric_differences(region.sets, base)
        if depth:
            row_indices, partition_ids, sides = region.divide(
                block_pivots, radius, slack, depth
            )
        else:
            diff_sizes = rebased.value_lengths().to_numpy()
            intersection_sizes = (region.sizes + len(base) - diff_sizes) // 2
            is_close = intersection_sizes >= min_overlap(
                intersection_sizes + diff_sizes, (1 + threshold) / 2
            )
            is_first_leader = (
                block["earlier_leaders"].combine_chunks().value_lengths().to_numpy()
                == 0
            )
            row_indices, partition_ids, sides = _partition_by_core(
                is_close & is_first_leader
            )
        shingles = rebased.take(row_indices)
        passthrough = block.select(
            [*REGION_KEY, "doc_id", "copies", "earlier_leaders", "size"]
        )
        return [
            *passthrough.take(row_indices).columns,
            partition_ids,
            sides,
            shingles.value_lengths(),
            shingles,
        ]

    schema = (
        "leader long, path string, doc_id long, copies long, earlier_leaders array<long>, "
        "size long, part int, side int, stored long, shingles array<long>"
    )
    blocks = rows.withColumn("block", F.pmod(F.hash(doc_hash), F.col("tasks")))
    subregions = map_cogroups(
        blocks, pivots, [*REGION_KEY, "block"], split_block, schema
    )
    return subregions.withColumn("path", F.concat_ws("/", "path", "part")).drop("part")


def _partition_by_core(
    in_core: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row indices, partition ids and sides that separate core from non-core rows.

    Partition 0 is a window with the core on its right. Partition 1 is a region of non-core rows.
    """
    non_core = np.flatnonzero(~in_core)
    sides = np.append(np.where(in_core, RIGHT, LEFT), np.full(len(non_core), INSIDE))
    return (
        np.append(np.arange(len(in_core)), non_core),
        (sides == INSIDE).astype(int),
        sides,
    )


def _count_core_links(core_rows: DataFrame) -> DataFrame:
    totals = core_rows.groupBy("leader").agg(
        F.min("doc_id").alias("root"), F.sum("copies").alias("n")
    )
    return join_group_attributes(core_rows, totals, ["leader"]).selectExpr(
        "doc_id", "root", "n - copies AS links"
    )


def _majority_shingles(shingle_sets: ShingleSets) -> np.ndarray:
    """Return the shingles that occur in more than half of the sets."""
    values, counts = np.unique(shingle_sets.values, return_counts=True)
    return values[2 * counts > len(shingle_sets.offsets) - 1]


def _symmetric_differences(shingle_sets: ShingleSets, base: np.ndarray) -> pa.ListArray:
    shingle_arrays = np.split(shingle_sets.values, shingle_sets.offsets[1:-1])
    return pa.array(
        [np.setxor1d(shingles, base, True) for shingles in shingle_arrays],
        pa.list_(pa.int64()),
    )


def _join_in_tasks(rows: DataFrame, threshold: float) -> DataFrame:
    def join_region(region: pa.Table) -> list:
        ids, first_indices = np.unique(region["doc_id"].to_numpy(), return_index=True)
        region = region.take(first_indices)
        adjacency = np.zeros((len(ids), len(ids)), bool)
        for pairs in Region.of(region).links(threshold):
            left_indices, right_indices = np.searchsorted(ids, pairs)
            adjacency[left_indices, right_indices] = adjacency[
                right_indices, left_indices
            ] = True
        # Count each pair only in the first neighbourhood that contains both documents.
        earlier_leaders = ShingleSets(*from_lists(region["earlier_leaders"]))
        adjacency &= earlier_leaders.overlaps(earlier_leaders) == 0
        link_counts = adjacency @ region["copies"].to_numpy()
        return [
            column[link_counts > 0]
            for column in (ids, ids[_find_component_roots(adjacency)], link_counts)
        ]

    # Range partitioning balances row counts; hash partitioning would put several full regions in one task.
    partitioned = rows.withColumn("lot", F.xxhash64(*REGION_KEY)).repartitionByRange(
        "lot"
    )
    return map_groups(
        partitioned,
        ["lot", *REGION_KEY],
        join_region,
        "doc_id long, root long, links long",
    )


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest row index in each row's connected component."""
    roots = np.arange(len(adjacency))
    while (
        (min_neighbour_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1))
        < roots
    ).any():
        roots = np.minimum(min_neighbour_roots, roots)
        roots = roots[roots]
    return roots
