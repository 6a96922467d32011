"""Task-local similarity join of one region: Jaccard distances, pivot partitioning and matching."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa

from twinslot.llm.arrays import (
    distinct,
    from_lists,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from twinslot.llm.words import min_overlap

# A region self-joins its INSIDE documents; a boundary window joins its LEFT side with its RIGHT.
INSIDE, LEFT, RIGHT = 0, 1, 2

LEAF_PAIRS = 16
LOCAL_PIVOTS = 4

_MAX_MATRIX_COLUMNS = 4096
_EPSILON = 1e-9


@dataclass(frozen=True)
class ShingleSets:
    values: np.ndarray
    offsets: np.ndarray

    def take(self, indices: np.ndarray) -> ShingleSets:
        lengths = np.diff(self.offsets)[indices]
        return ShingleSets(
            self.values[concat_ranges(self.offsets[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def overlaps(self, other: ShingleSets) -> np.ndarray:
        """Return the pairwise intersection sizes between these sets and those in ``other``."""
        common = np.intersect1d(
            distinct(self.values), distinct(other.values), assume_unique=True
        )
        counts = np.zeros((len(self.offsets) - 1, len(other.offsets) - 1), np.int64)
        for left, right in zip(self._matrices(common), other._matrices(common)):
            counts += (left @ right.T).astype(np.int64)
        return counts

    def _matrices(self, common: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the set membership matrix for the ``common`` values in blocks of bounded width."""
        if not len(common):
            return
        columns = np.searchsorted(common, self.values)
        is_common = common.take(columns, mode="clip") == self.values
        rows, (blocks, columns) = parent_indices(self.offsets)[is_common], divmod(
            columns[is_common], _MAX_MATRIX_COLUMNS
        )
        shape = (len(self.offsets) - 1, min(len(common), _MAX_MATRIX_COLUMNS))
        for block in range(-(-len(common) // _MAX_MATRIX_COLUMNS)):
            matrix = np.zeros(shape, np.float32)
            matrix[rows[blocks == block], columns[blocks == block]] = 1
            yield matrix


@dataclass(frozen=True)
class Region:
    """A group of documents with their join sides and shingle set sizes.

    ``sets`` stores each document's symmetric difference from a shared base set. Distances do not
    depend on the base, and a well-chosen base leaves few shingles to store for near-duplicates.
    """

    ids: np.ndarray
    sides: np.ndarray
    sizes: np.ndarray
    sets: ShingleSets

    @classmethod
    def of(cls, table: pa.Table) -> Region:
        columns = (table[name].to_numpy() for name in ("doc_id", "side", "size"))
        return cls(*columns, ShingleSets(*from_lists(table["shingles"])))

    def take(self, indices: np.ndarray) -> Region:
        return Region(
            self.ids[indices],
            self.sides[indices],
            self.sizes[indices],
            self.sets.take(indices),
        )

    def compare(self, other: Region) -> tuple[np.ndarray, np.ndarray]:
        """Return the exact pairwise intersection and union sizes with the documents in ``other``."""
        lengths = np.diff(self.sets.offsets)[:, None] + np.diff(other.sets.offsets)
        diff_sizes = lengths - 2 * self.sets.overlaps(other.sets)
        intersection_sizes = (self.sizes[:, None] + other.sizes - diff_sizes) // 2
        return intersection_sizes, intersection_sizes + diff_sizes

    def divide(
        self, pivots: Region, radius: float, slack: float, seed: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Partition rows by pivot and return the row index, partition id and side of each replica.

        Any two rows within ``radius`` of each other are compared in exactly one partition.

        Each row is assigned, by hash, to a pivot at most ``slack`` farther away than its nearest.
        If a row within ``radius`` is assigned to a different pivot, then by the triangle inequality
        that pivot is at most ``2 * radius + slack`` farther away than the nearest. For each such
        pivot, the row is replicated into the boundary window between the two regions.
        """
        intersection_sizes, union_sizes = self.compare(pivots)
        distances = 1 - intersection_sizes / union_sizes
        excess = distances - distances.min(axis=1, keepdims=True)
        tie_breakers = mix64(mix64(self.ids ^ seed)[:, None] + mix64(pivots.ids)) | 1
        assignments = np.where(excess <= slack, tie_breakers, 0).argmax(axis=1)
        row_indices, nearby_pivots = np.nonzero(excess <= 2 * radius + slack + _EPSILON)
        assigned_pivots = assignments[row_indices]
        sides = self.sides[row_indices]
        window_sides = np.select(
            [assigned_pivots < nearby_pivots, assigned_pivots > nearby_pivots],
            [LEFT, RIGHT],
            INSIDE,
        )
        sides = np.where(sides == INSIDE, window_sides, sides)
        left, right = np.where(
            sides == RIGHT,
            (nearby_pivots, assigned_pivots),
            (assigned_pivots, nearby_pivots),
        )
        return row_indices, left * len(pivots.ids) + right, sides

    def links(self, threshold: float, depth: int = 0) -> Iterator[np.ndarray]:
        """Yield each matching pair of document ids once, in arrays of shape ``(2, n)``.

        The region is split recursively as long as that saves at least 25% of the comparisons.
        """
        n_pairs = _count_pairs(self.sides)
        if n_pairs > LEAF_PAIRS:
            pivots = self.take(np.argsort(mix64(self.ids ^ depth))[:LOCAL_PIVOTS])
            row_indices, partition_ids, sides = self.divide(
                pivots, 1 - threshold, 0, depth
            )
            sort_order = np.argsort(partition_ids)
            groups = [
                sort_order[start:end]
                for start, end in pairwise(run_offsets(partition_ids[sort_order]))
            ]
            if sum(_count_pairs(sides[group]) for group in groups) <= 0.75 * n_pairs:
                for group in groups:
                    subregion = replace(
                        self.take(row_indices[group]), sides=sides[group]
                    )
                    yield from subregion.links(threshold, depth + 1)
                return
        if n_pairs:
            left, right = (
                self.take(np.flatnonzero(self.sides != side)) for side in (RIGHT, LEFT)
            )
            intersection_sizes, union_sizes = left.compare(right)
            left_indices, right_indices = np.nonzero(
                intersection_sizes >= min_overlap(union_sizes, threshold)
            )
            pairs = np.stack([left.ids[left_indices], right.ids[right_indices]])
            yield pairs[:, (left.sides[left_indices] == LEFT) | (pairs[0] < pairs[1])]


def _count_pairs(sides: np.ndarray) -> int:
    n_inside, n_left, n_right = np.bincount(sides, minlength=3).tolist()
    return n_inside * (n_inside - 1) // 2 + n_left * n_right
