"""Prefix filtering for the join's initial regions: groups of documents sharing a rare shingle.

Under any global shingle ordering, two matching sets must share ``1 + spare`` shingles within their
*prefixes*, the first ``n - ceil(threshold * n) + 1 + spare`` shingles of each. Each document can
therefore prune its ``spare`` most frequent prefix shingles, which removes chance overlaps. The
document with the smallest id for a prefix shingle is that shingle's *leader*, and a leader's
neighbourhood contains all documents that retain such a shingle. Every matching pair falls within
a neighbourhood. The ordering and ``spare`` only affect the number of false positive candidates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twinslot.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    segment_unique,
    to_lists,
)
from twinslot.llm.frames import broadcast_if_small, map_texts
from twinslot.llm.words import (
    compute_polynomial_hashes,
    min_overlap,
    split_on_whitespace,
)
from twinslot.operators.joins import join_group_attributes
from twinslot.session import materialize

FREQUENCY_BUCKETS = 2**22
COUNTING_CHUNK_BYTES = 4 * 2**20

_CANONICAL_COLUMNS = ("doc_id", "fingerprint", "copies")


def compute_signatures(docs: DataFrame, width: int, threshold: float) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``fingerprint``, ``spare`` and ``prefix`` for each row."""
    frequency_table = docs.sparkSession.sparkContext.broadcast(
        _estimate_shingle_frequencies(docs, width)
    )

    def compute_chunk_signatures(chunk: pa.RecordBatch) -> list:
        shingles, offsets = _shingle_sets(chunk["text"], width)
        sizes = np.diff(offsets)
        log_frequencies = frequency_table.value[shingles % FREQUENCY_BUCKETS]
        frequency_order = np.argsort(
            parent_indices(offsets) << 8 | log_frequencies, kind="stable"
        )
        # The required overlap is also the smallest matching set size, which has the lowest spare.
        required_overlap = min_overlap(sizes, threshold)
        lengths = np.minimum(
            sizes - required_overlap + 1 + _prefix_extension(sizes, threshold), sizes
        )
        prefixes = to_lists(
            shingles[frequency_order[concat_ranges(offsets[:-1], lengths)]],
            lengths_to_offsets(lengths),
        )
        fingerprints = _compute_fingerprints(shingles, offsets)
        return [
            chunk["doc_id"],
            sizes,
            fingerprints,
            _prefix_extension(required_overlap, threshold),
            prefixes,
        ]

    schema = "doc_id long, n_shingles long, fingerprint binary, spare long, prefix array<long>"
    return map_texts(docs, compute_chunk_signatures, schema)


def build_candidate_sets(
    docs: DataFrame, signatures: DataFrame, canonical_docs: DataFrame, width: int
) -> DataFrame:
    """Return ``doc_id``, ``copies``, sorted ``leaders``, ``size`` and ``shingles`` per candidate.

    Canonical documents that share no neighbourhood cannot match another set and are omitted.
    """
    postings = signatures.select("doc_id", F.explode("prefix").alias("shingle"))
    shingle_stats = postings.groupBy("shingle").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("n")
    )
    leader_counts = join_group_attributes(
        postings, shingle_stats.where("n > 1"), ["shingle"], "inner"
    ).groupBy("doc_id", "n", "leader")
    frequency_window = Window.partitionBy("doc_id").orderBy(
        F.desc("n"), F.desc("leader")
    )
    leader_counts = leader_counts.count().withColumn(
        "reached", F.sum("count").over(frequency_window)
    )
    filtered = leader_counts.join(canonical_docs, "doc_id").where("reached > spare")
    min_leader = F.min("leader").over(Window.partitionBy("doc_id")).alias("first")
    members = materialize(
        filtered.select(*_CANONICAL_COLUMNS, "leader", min_leader).distinct()
    )
    leaders = join_group_attributes(
        members, _merge_neighbourhoods(members), ["leader"], "inner"
    ).groupBy(*_CANONICAL_COLUMNS)
    leaders = leaders.agg(F.sort_array(F.collect_set("merged")).alias("leaders"))
    candidates = docs.join(broadcast_if_small(leaders), "doc_id")

    def shingle_chunk(chunk: pa.RecordBatch) -> list:
        shingles, offsets = _shingle_sets(chunk["text"], width)
        matches_fingerprint = pc.equal(
            _compute_fingerprints(shingles, offsets), chunk["fingerprint"]
        )
        passthrough_cols = [chunk[name] for name in ("doc_id", "copies", "leaders")]
        shingle_cols = [pa.array(np.diff(offsets)), to_lists(shingles, offsets)]
        return [
            column.filter(matches_fingerprint)
            for column in passthrough_cols + shingle_cols
        ]

    schema = (
        "doc_id long, copies long, leaders array<long>, size long, shingles array<long>"
    )
    return map_texts(candidates, shingle_chunk, schema)


def _merge_neighbourhoods(members: DataFrame) -> DataFrame:
    """Map each ``leader`` with more than one document to its ``merged`` neighbourhood.

    A group of near duplicates has several leaders with almost the same members. To compare them
    only once, a neighbourhood is merged into the ``first`` leader of a majority of its members.
    """
    member_counts = members.groupBy("leader", "first").count().groupBy("leader")
    size = F.sum("count")
    most_common = F.max(F.struct("count", "first"))
    merged = F.when(2 * most_common["count"] > size, most_common["first"]).otherwise(
        F.col("leader")
    )
    return member_counts.agg(F.when(size > 1, merged).alias("merged")).dropna()


def _prefix_extension(sizes: np.ndarray, threshold: float) -> np.ndarray:
    """Return about a fifth of the base prefix length plus two, capped below the minimum overlap."""
    required_overlap = min_overlap(sizes, threshold)
    return np.minimum(
        (sizes - required_overlap) // 5 + 2, np.maximum(required_overlap - 1, 0)
    )


def _shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted shingle hash sets. The high bits sort longer, usually rarer, shingles first."""
    words = split_on_whitespace(pc.ascii_lower(texts))
    raw_hashes, offsets = compute_polynomial_hashes(
        words.hashes(), words.offsets, width, GOLDEN_GAMMA
    )
    lengths, _ = compute_polynomial_hashes(words.lengths, words.offsets, width, 1)
    hashes = (mix64(raw_hashes) >> 6).view(np.int64)
    return segment_unique((31 - np.minimum(lengths, 63)) << 58 | hashes, offsets)


def _compute_fingerprints(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
    doc_sets = np.split(shingles, offsets[1:-1])
    return pa.array(
        [xxhash.xxh3_128_digest(doc_set) for doc_set in doc_sets], pa.binary()
    )


def _estimate_shingle_frequencies(docs: DataFrame, width: int) -> np.ndarray:
    """Estimate log-scale shingle frequencies in a fixed-size table of hash buckets.

    Only repeats within a chunk are counted. This detects corpus-wide boilerplate without
    shuffling the vast majority of shingles, which occur only once.
    """

    def count_repeats(chunk: pa.RecordBatch) -> list:
        shingles = np.sort(_shingle_sets(chunk["text"], width)[0])
        repeats = shingles[1:][shingles[1:] == shingles[:-1]]
        runs = run_offsets(repeats)
        return [repeats[runs[:-1]] % FREQUENCY_BUCKETS, np.diff(runs)]

    repeat_counts = map_texts(
        docs, count_repeats, "cell int, n long", COUNTING_CHUNK_BYTES
    )
    bucket_counts = (
        repeat_counts.groupBy("cell").agg(F.sum("n").cast("float").alias("n")).toArrow()
    )
    totals = np.zeros(FREQUENCY_BUCKETS, np.float32)
    totals[bucket_counts["cell"].to_numpy()] = bucket_counts["n"].to_numpy()
    noise_floor = 1 + 8 * np.median(totals)
    return np.log2(1 + totals / noise_floor).astype(np.uint8)
