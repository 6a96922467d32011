"""Scores texts with an n-gram model whose counts are stored in a log-frequency Bloom filter.

The filter is sized for every n-gram in the training texts, with no frequency pruning, so it grows
with the corpus. If it fits in ``max_broadcast_bytes``, it is broadcast and lookups need no shuffle.
Otherwise, the lookup keys are shuffled to the filter's shards. Both paths give the same scores.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinslot.functions.expressions import or_zero
from twinslot.llm.arrays import from_binaries, concat_ranges, segment_sum, to_binaries
from twinslot.llm.frames import select_documents, map_cogroups, map_groups, map_texts
from twinslot.llm.language_model import bloom
from twinslot.llm.language_model.tokens import CHUNK_BYTES, with_text_hash, hash_ngrams
from twinslot.session import materialize

MAX_BROADCAST_BYTES = 128 * 2**20
# Bytes of text per filter shard for a single n-gram order, roughly four million n-grams.
SHARD_TEXT_BYTES = 24 * 2**20

_SCORES_SCHEMA = "doc_id long, text_hash long, n_tokens long, score double"


@dataclass(frozen=True)
class Smoothing:
    """Interpolates each n-gram order with the next lower one, down to add-one smoothed unigrams.

    A context seen ``c`` times gets the weight ``max_weight * c / (c + half_trust)``.
    """

    n_tokens: int
    n_types: int
    max_weight: float = 0.5
    half_trust: float = 20.0

    def log10_probabilities(
        self, levels: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the log10 probability of each text.

        ``levels`` holds the filter's levels, indexed by order and position (see ``hash_ngrams``).
        """
        positions = concat_ranges(0, np.diff(offsets))
        counts = bloom.COUNT_ESTIMATES[levels[0]]
        denominator = self.n_tokens + self.n_types + 1
        probabilities = (np.minimum(counts, self.n_tokens) + 1) / denominator
        for order in range(1, len(levels)):
            context_counts = np.roll(counts, 1) * (positions >= order)
            # Cap each count at its prefix and suffix counts, which corrects many false positives.
            counts = np.minimum(
                bloom.COUNT_ESTIMATES[levels[order]], np.minimum(context_counts, counts)
            )
            weight_per_count = self.max_weight / (context_counts + self.half_trust)
            probabilities = (
                weight_per_count * counts
                + (1 - weight_per_count * context_counts) * probabilities
            )
        return segment_sum(np.log10(probabilities) * (positions > 0), offsets)


@dataclass(frozen=True)
class NgramModel:
    """A trained n-gram model.

    ``shards`` stores the filter as ``shard`` and ``bits`` columns; ``n_bytes`` is its total size.
    """

    order: int
    shards: DataFrame
    n_shards: int
    n_bytes: int
    smoothing: Smoothing


def train(
    docs: DataFrame, order: int = 2, shard_text_bytes: int = SHARD_TEXT_BYTES
) -> NgramModel:
    """Train on all n-grams up to ``order``, using lowercased words and one end token per text.

    Duplicate rows are counted each time. A model trained on empty input assigns probability 1 to
    every text.
    """
    docs = select_documents(docs)
    n_shards = order * _total_text_bytes(docs) // shard_text_bytes + 1

    def count_ngrams(batch: pa.RecordBatch) -> list:
        hashes, offsets = hash_ngrams(batch["text"], order)
        positions = concat_ranges(0, np.diff(offsets))
        valid_hashes = (hashes[n][positions >= max(n, 1)] for n in range(order))
        tables = [
            bloom.count_by_shard(keys, n_shards, n)
            for n, keys in enumerate(valid_hashes, 1)
        ]
        return pa.concat_tables(tables).columns

    shards = materialize(
        bloom.build_shards(
            map_texts(docs, count_ngrams, bloom.COUNTS_SCHEMA, CHUNK_BYTES)
        )
    )
    totals = (or_zero(F.sum(name)) for name in ("n_bytes", "n_tokens", "n_types"))
    n_bytes, n_tokens, n_types = shards.agg(*totals).first()
    smoothing = Smoothing(n_tokens, n_types)
    return NgramModel(
        order, shards.select("shard", "bits"), n_shards, n_bytes, smoothing
    )


def score(
    docs: DataFrame, model: NgramModel, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_tokens`` and ``score`` (log10 probability) per text.

    A null or empty text is scored as a single end token. Results are deduplicated by id and text.
    """
    scorer = (
        _score_with_broadcast
        if model.n_bytes <= max_broadcast_bytes
        else _score_with_shuffle
    )
    return scorer(with_text_hash(docs), model).dropDuplicates(["doc_id", "text_hash"])


def _score_with_broadcast(docs: DataFrame, model: NgramModel) -> DataFrame:
    bloom_filter = bloom.FrequencyFilter.fetch(
        model.shards, model.n_shards, model.n_bytes
    )
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(bloom_filter)
    order, smoothing = model.order, model.smoothing

    def score_batch(batch: pa.RecordBatch) -> list:
        hashes, offsets = hash_ngrams(batch["text"], order)
        levels = np.stack([broadcast_filter.value.levels(keys) for keys in hashes])
        scores = smoothing.log10_probabilities(levels, offsets)
        return [batch["doc_id"], batch["text_hash"], np.diff(offsets) - 1, scores]

    return map_texts(docs, score_batch, _SCORES_SCHEMA)


def _score_with_shuffle(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Hash-partition the texts into chunks and shuffle each chunk's distinct keys to their shards.

    Each chunk's keys are sorted, so the returned levels can be matched by position. If the input
    is larger than the training corpus, the lookups are salted and each shard is replicated per
    salt value (``lane``).
    """
    order = model.order
    n_shards = model.n_shards
    smoothing = model.smoothing
    text_bytes = _total_text_bytes(docs)
    key_columns = ["doc_id", "text_hash"]
    n_salts = order * text_bytes // (2 * n_shards * SHARD_TEXT_BYTES) + 1

    def build_probes(texts: pa.Table) -> list:
        hashes, _ = hash_ngrams(texts["text"], order)
        probes = bloom.count_by_shard(hashes.ravel(), n_shards, order)
        return [
            pa.repeat(texts["chunk"][0], len(probes)),
            probes["shard"],
            probes["keys"],
        ]

    def probe_shard(probes: pa.Table, shard: pa.Table) -> list:
        keys, offsets = from_binaries(probes["keys"])
        shard_ids = np.repeat(probes["shard"].to_numpy(), np.diff(offsets) // 4)
        levels = bloom.FrequencyFilter.of(shard, n_shards).levels_in(
            shard_ids, keys.view("<u4")
        )
        return [probes["chunk"], probes["shard"], to_binaries(levels, offsets // 4)]

    def score_chunk(texts: pa.Table, probe_results: pa.Table) -> list:
        hashes, offsets = hash_ngrams(texts["text"], order)
        levels, _ = from_binaries(probe_results.sort_by("shard")["levels"])
        inverse_indices = np.unique(hashes, return_inverse=True)[1].reshape(
            hashes.shape
        )
        scores = smoothing.log10_probabilities(levels[inverse_indices], offsets)
        return [*texts.select(key_columns).columns, np.diff(offsets) - 1, scores]

    chunk_id = F.pmod(F.xxhash64(*key_columns), F.lit(text_bytes // CHUNK_BYTES + 1))
    chunks = (
        docs.withColumn("chunk", chunk_id)
        .repartition("chunk")
        .dropDuplicates(["chunk", *key_columns])
    )
    probes = map_groups(
        chunks, ["chunk"], build_probes, "chunk long, shard int, keys binary"
    )
    probes = probes.withColumn("lane", (F.col("chunk") % n_salts).cast("int"))
    salted_shards = model.shards.selectExpr(
        "*", f"explode(sequence(0, {n_salts - 1})) AS lane"
    )
    schema = "chunk long, shard int, levels binary"
    probe_results = map_cogroups(
        probes, salted_shards, ["shard", "lane"], probe_shard, schema
    )
    return map_cogroups(chunks, probe_results, ["chunk"], score_chunk, _SCORES_SCHEMA)


def _total_text_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes, adding 6 bytes (about one word) per end token."""
    return docs.agg(or_zero(F.sum(F.octet_length("text") + 6))).first()[0]
