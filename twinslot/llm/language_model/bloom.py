"""A log-frequency Bloom filter (Talbot and Osborne, 2007), built in shards across the cluster.

Each count is quantised to a *level* on a log scale, and its key is inserted once per level up to
that one. A lookup probes successive levels until the first miss, so it may overestimate the level
but never underestimates it. All bits of a probe are in one 64-bit word, so each probe costs a
single memory access.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from twinslot.llm.arrays import (
    from_binaries,
    mix64,
    run_offsets,
    segment_sum,
    to_binaries,
)
from twinslot.llm.frames import map_groups

# These settings give a false positive rate of about 1 in 30 probes.
BITS_PER_INSERTION = 8
BITS_PER_PROBE = 4

# The minimum count per level (starting at level 1) and the estimated count (starting at level 0).
COUNT_THRESHOLDS = np.unique(np.ceil(1.5 ** np.arange(100)))
COUNT_ESTIMATES = np.append(
    0, np.sqrt(COUNT_THRESHOLDS[:-1] * (COUNT_THRESHOLDS[1:] - 1))
)

COUNTS_SCHEMA = "shard int, order int, keys binary, counts binary"

_KEY_BATCH_SIZE = 2**16


def assign_shards(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Map each hash to a shard by its upper 32 bits. The lower 32 are its key within the shard."""
    return ((hashes >> 32) * n_shards >> 32).view(np.int64)


def count_by_shard(hashes: np.ndarray, n_shards: int, order: int) -> pa.Table:
    """Return ``COUNTS_SCHEMA`` rows with each shard's distinct keys and counts packed as uint32."""
    hashes = np.sort(hashes)
    key_offsets = run_offsets(hashes)
    shard_ids = assign_shards(hashes[key_offsets[:-1]], n_shards)
    shard_offsets = run_offsets(shard_ids)
    packed = (
        to_binaries(arr.astype("<u4"), shard_offsets)
        for arr in (hashes[key_offsets[:-1]], np.diff(key_offsets))
    )
    columns = [
        shard_ids[shard_offsets[:-1]],
        np.full(len(shard_offsets) - 1, order),
        *packed,
    ]
    return pa.table(columns, ["shard", "order", "keys", "counts"])


def build_shards(counts: DataFrame) -> DataFrame:
    """Build one row per ``shard``: ``bits``, ``n_bytes``, and total and distinct unigram counts."""

    def build_shard(table: pa.Table) -> list:
        is_unigram = table["order"].to_numpy() == 1
        unigrams = _sum_counts_by_key(table.filter(is_unigram))
        higher_order = _sum_counts_by_key(table.filter(~is_unigram))
        keys = np.append(unigrams[0], higher_order[0])
        levels = np.searchsorted(
            COUNT_THRESHOLDS, np.append(unigrams[1], higher_order[1]), "right"
        )
        bits = np.zeros(BITS_PER_INSERTION * levels.sum() // 64 + 1, np.uint64)
        for level in range(1, levels.max() + 1):
            keys = keys[levels >= level]
            levels = levels[levels >= level]
            for key_batch in np.array_split(keys, len(keys) // _KEY_BATCH_SIZE + 1):
                np.bitwise_or.at(bits, *_probe(key_batch, level, np.uint64(len(bits))))
        shard_id = table["shard"][0].as_py()
        return [
            [shard_id],
            [bits.tobytes()],
            [bits.nbytes],
            [unigrams[1].sum()],
            [len(unigrams[0])],
        ]

    schema = "shard int, bits binary, n_bytes long, n_tokens long, n_types long"
    return map_groups(counts, ["shard"], build_shard, schema)


@dataclass(frozen=True)
class FrequencyFilter:
    """Some or all of the filter's shards, concatenated into one bit array.

    The last word is an all-zero sentinel used for lookups in any shard that is not loaded.
    """

    n_shards: int
    shards: np.ndarray
    offsets: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(cls, shards: pa.Table, n_shards: int) -> FrequencyFilter:
        rows = zip(
            shards["shard"].to_pylist(), (bits.as_buffer() for bits in shards["bits"])
        )
        return cls._joined(
            rows, n_shards, sum(len(bits.as_buffer()) for bits in shards["bits"])
        )

    @classmethod
    def fetch(cls, shards: DataFrame, n_shards: int, n_bytes: int) -> FrequencyFilter:
        """Collect the full filter to the driver, one partition at a time.

        The caller must check that it fits in memory.
        """
        return cls._joined(shards.toLocalIterator(), n_shards, n_bytes)

    @classmethod
    def _joined(
        cls, rows: Iterable[tuple], n_shards: int, n_bytes: int
    ) -> FrequencyFilter:
        bits = np.zeros(n_bytes // 8 + 1, np.uint64)
        shard_ids = []
        offsets = [0]
        for shard_id, shard_bytes in rows:
            shard_ids.append(shard_id)
            offsets.append(offsets[-1] + len(shard_bytes) // 8)
            bits[offsets[-2] : offsets[-1]] = np.frombuffer(shard_bytes, np.uint64)
        return cls(
            n_shards,
            np.array(shard_ids, np.int64),
            np.array([*offsets, len(bits)]),
            bits,
        )

    def levels(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the level of each hash. ``COUNT_ESTIMATES`` maps levels to counts."""
        codes, hashes = pd.factorize(hashes)
        return self.levels_in(
            assign_shards(hashes, self.n_shards), hashes.astype(np.uint32)
        )[codes]

    def levels_in(self, shard_ids: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Look up the level of each key within its shard."""
        batches = (
            np.array_split(arr, len(keys) // _KEY_BATCH_SIZE + 1)
            for arr in (shard_ids, keys)
        )
        return np.concatenate([*map(self._climb, *batches)])

    def _climb(self, shard_ids: np.ndarray, keys: np.ndarray) -> np.ndarray:
        shard_indices = pd.Index(self.shards).get_indexer(shard_ids)
        starts = self.offsets[:-1][shard_indices]
        sizes = np.diff(self.offsets).astype(np.uint64)[shard_indices]
        levels = np.zeros(len(keys), np.uint8)
        active_indices = np.arange(len(keys))
        for level in range(1, len(COUNT_ESTIMATES)):
            word_indices, masks = _probe(
                keys[active_indices], level, sizes[active_indices]
            )
            active_indices = active_indices[
                self.bits[starts[active_indices] + word_indices] & masks == masks
            ]
            if not len(active_indices):
                break
            levels[active_indices] = level
        return levels


def _probe(
    keys: np.ndarray, level: int, shard_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index within its shard and its bit mask at the given level."""
    hashes = mix64(keys + np.uint64(level << 32))
    masks = np.zeros_like(hashes)
    for i in range(BITS_PER_PROBE):
        masks |= np.uint64(1) << (hashes >> 6 * i & 63)
    return ((hashes >> 32) * shard_sizes >> 32).view(np.int64), masks


def _sum_counts_by_key(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in a ``COUNTS_SCHEMA`` table and the total count of each."""
    keys, counts = (
        from_binaries(table[name])[0].view("<u4") for name in ("keys", "counts")
    )
    pairs = np.column_stack([counts, keys])
    pairs.view("<u8").ravel().sort()
    key_offsets = run_offsets(pairs[:, 1])
    return pairs[key_offsets[:-1], 1], segment_sum(pairs[:, 0], key_offsets)
