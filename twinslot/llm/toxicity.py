"""Score toxicity by comparing how well two Zstandard dictionaries compress a text.

One dictionary is trained on toxic texts and one on ordinary texts. Each window of a text is
compressed with both, and its *gain* is the number of bytes saved by the toxic dictionary. Held-out
labelled texts calibrate the gain threshold for a toxic window and the mapping from window counts
to a probability.

Toxic texts differ from ordinary ones in only a few words, so two steps reduce noise from the rest:

* Each word stem is replaced by an eight-byte hash before compression. The compressor can then
  match only whole stems and stem sequences, never substrings that two words share by chance.
* Each training text is reduced to an excerpt of the most discriminative stems for its class.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from twinslot.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    sigmoid,
    segment_sum,
    to_lists,
)
from twinslot.llm.frames import (
    broadcast_if_small,
    select_documents,
    map_texts,
    apply_text_predicate,
)
from twinslot.llm.sampling import sample_by_hash
from twinslot.llm.words import split_normalized_words, hash_spans
from twinslot.operators.joins import union_all
from twinslot.session import materialize, scratch_scope

ORDINARY, TOXIC = CLASSES = (0, 1)
STEM_BYTES = np.array([4, 5, 6, 8, 12])
WINDOW_STEMS = 64
EXCERPT_STEMS = 8
DICTIONARY_BYTES = 2**16
GAIN_THRESHOLDS = range(1, 13)
TOXICITY_THRESHOLD = 0.5

# Minimum between-class frequency ratio and G statistic for a stem to be discriminative.
MIN_RATE_RATIO = 8
MIN_SIGNIFICANCE = 15

# Zstandard stores a window uncompressed when savings are small, which would hide small gains.
_COMPRESSIBLE_PADDING = b"~" * 32
_COMPRESSION_PARAMS = {
    "window_log": 17,
    "hash_log": 17,
    "chain_log": 16,
    "search_log": 5,
    "min_match": 6,
}


@dataclass(frozen=True)
class ToxicityModel:
    """Per-class dictionaries, the toxic-window gain threshold and logistic regression weights."""

    dictionaries: tuple[bytes, bytes]
    min_gain: int
    weights: tuple[float, ...]

    def judge(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the score, window count and toxic window count for each text."""
        gains, offsets = compute_window_gains(texts, self.dictionaries)
        n_windows = np.diff(offsets)
        n_toxic_windows = segment_sum(gains >= self.min_gain, offsets)
        logits = (_build_features(n_toxic_windows, n_windows) * self.weights).sum(
            axis=1
        )
        return sigmoid(logits) * (n_windows > 0), n_windows, n_toxic_windows


def train(
    docs: DataFrame, labels: DataFrame, max_per_class: int = 4000
) -> ToxicityModel:
    """Fit a model on a hash-based sample of at most ``max_per_class`` documents per class.

    ``labels`` has ``doc_id`` and ``toxic`` columns. Labels other than 0 and 1 are ignored, and a
    document with both is treated as toxic. A quarter of the sample is held out to calibrate
    dictionaries trained on the rest; the final dictionaries are then trained on the full sample.
    If either class is missing, the model scores every text 0.
    """
    with scratch_scope(docs.sparkSession):
        return _fit(docs, labels, max_per_class)


def _fit(docs: DataFrame, labels: DataFrame, max_per_class: int) -> ToxicityModel:
    valid_labels = labels.where(F.col("toxic").isin(*CLASSES)).groupBy("doc_id")
    valid_labels = valid_labels.agg(F.max("toxic").cast("int").alias("toxic"))
    valid_labels = materialize(
        valid_labels.join(
            select_documents(docs).select("doc_id"), "doc_id", "left_semi"
        )
    )
    class_counts = dict(valid_labels.groupBy("toxic").count().collect())
    if len(class_counts) < len(CLASSES):
        return ToxicityModel((b"", b""), 1, (-np.inf, 0, 0, 0))

    sampled_labels = union_all(
        sample_by_hash(
            valid_labels.where(F.col("toxic") == label),
            max_per_class,
            class_counts[label],
        )
        for label in CLASSES
    )
    sample = (
        select_documents(docs)
        .join(broadcast_if_small(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
    )
    sample = sample.agg(F.max("text").alias("text"))
    # Split by text hash so duplicates cannot leak between the training and calibration sets.
    sample = materialize(
        sample.withColumn("calibrates", F.pmod(F.xxhash64("text"), 4) == 0)
    )

    stem_sets = materialize(_extract_stem_sets(sample))
    initial_dictionaries = _train_dictionaries(stem_sets.where(~F.col("calibrates")))
    min_gain, weights = _calibrate(
        sample.where("calibrates"), initial_dictionaries, class_counts
    )
    return ToxicityModel(_train_dictionaries(stem_sets), min_gain, weights)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each document's toxicity.

    Returns ``doc_id``, ``score`` (0 to 1), ``predicted``, ``n_windows`` and ``n_toxic_windows``.
    Scores depend only on the text. A text with no words has no windows and scores 0.
    """

    def score_chunk(chunk: pa.RecordBatch) -> list:
        scores, n_windows, n_toxic_windows = model.judge(chunk["text"])
        return [
            chunk["doc_id"],
            scores,
            (scores >= TOXICITY_THRESHOLD).astype(int),
            n_windows,
            n_toxic_windows,
        ]

    schema = (
        "doc_id long, score double, predicted int, n_windows long, n_toxic_windows long"
    )
    return map_texts(select_documents(docs), score_chunk, schema)


def remove_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Drop rows that have a null ``doc_id`` or that :func:`score` would classify as toxic.

    Each row is classified by its own text, without a shuffle. All columns are preserved.
    """
    is_toxic = apply_text_predicate(
        docs.sparkSession, lambda texts: model.judge(texts)[0] >= TOXICITY_THRESHOLD
    )
    return docs.where(F.col("doc_id").isNotNull() & ~is_toxic)


def compute_window_gains(
    texts: pa.Array, dictionaries: tuple[bytes, bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the compression gain of every window and the offsets of each text's windows."""
    hashes, offsets = _hash_stems(texts)
    n_windows = -(-np.diff(offsets) // WINDOW_STEMS)
    starts = np.repeat(offsets[:-1], n_windows) + WINDOW_STEMS * concat_ranges(
        0, n_windows
    )
    ends = np.append(starts, len(hashes))[1:]
    content = hashes.tobytes()
    bounds = hashes.itemsize * np.column_stack([starts, ends])
    compress_ordinary, compress_toxic = (
        _make_compressor(dictionary).compress for dictionary in dictionaries
    )
    windows = (
        _COMPRESSIBLE_PADDING + content[start:end] + _COMPRESSIBLE_PADDING
        for start, end in bounds.tolist()
    )
    gains = [
        len(compress_ordinary(window)) - len(compress_toxic(window))
        for window in windows
    ]
    return np.array(gains, int), lengths_to_offsets(n_windows)


def _hash_stems(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word's ``STEM_BYTES`` prefixes, up to the first length that exceeds the word."""
    words = split_normalized_words(texts)
    n_stems = np.searchsorted(STEM_BYTES[:-1], words.lengths, "right") + 1
    prefix_lengths = STEM_BYTES[concat_ranges(0, n_stems)]
    word_lengths = np.repeat(words.lengths, n_stems)
    hashes = hash_spans(
        words.data,
        np.repeat(words.starts, n_stems),
        np.minimum(prefix_lengths, word_lengths),
    )
    return (
        np.where(prefix_lengths > word_lengths, ~hashes, hashes),
        lengths_to_offsets(n_stems)[words.offsets],
    )


def _make_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    # Load as raw content: per-dictionary entropy tables would bias every window's compressed size.
    raw_dictionary = zstandard.ZstdCompressionDict(
        dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY, **_COMPRESSION_PARAMS
    )
    return zstandard.ZstdCompressor(dict_data=raw_dictionary, compression_params=params)


def _extract_stem_sets(sample: DataFrame) -> DataFrame:
    def extract_stems(chunk: pa.RecordBatch) -> list:
        hashes, offsets = _hash_stems(chunk["text"])
        passthrough_columns = [
            chunk[name] for name in ("doc_id", "toxic", "calibrates")
        ]
        return [*passthrough_columns, to_lists(hashes.view(np.int64), offsets)]

    schema = "doc_id long, toxic int, calibrates boolean, stems array<long>"
    return map_texts(sample, extract_stems, schema).withColumn(
        "stems", F.array_distinct("stems")
    )


def _train_dictionaries(stem_sets: DataFrame) -> tuple[bytes, bytes]:
    """Train one dictionary per class on the texts' excerpts.

    A second pass compares only the toxic texts that have no excerpt against the ordinary texts.
    This finds discriminative stems in languages with few toxic examples.
    """
    excerpts = _collect_excerpts(stem_sets)
    if covered_ids := [row.doc_id for row in excerpts if row.toxic]:
        remaining = stem_sets.where(
            f"doc_id NOT IN ({', '.join(map(str, covered_ids))})"
        )
        excerpts += [row for row in _collect_excerpts(remaining) if row.toxic]
    samples = {label: [] for label in CLASSES}
    for _, label, stems in sorted(excerpts):
        samples[label].append(np.array(stems, np.int64).tobytes())
    return _train_dictionary(samples[ORDINARY]), _train_dictionary(samples[TOXIC])


def _collect_excerpts(stem_sets: DataFrame) -> list[Row]:
    """Collect each sampled text's id, label and most discriminative stems for that label."""
    class_counts = dict(stem_sets.groupBy("toxic").count().collect())
    n_ordinary, n_toxic = (
        F.lit(class_counts.get(label, 0)).cast("long") for label in CLASSES
    )
    doc_stems = stem_sets.select("doc_id", "toxic", F.explode("stems").alias("stem"))
    toxic_freq = F.sum("toxic")
    ordinary_freq = F.sum(1 - F.col("toxic"))
    stem_label = F.when(
        toxic_freq * n_ordinary > MIN_RATE_RATIO * ordinary_freq * n_toxic, TOXIC
    )
    stem_label = stem_label.when(
        ordinary_freq * n_toxic > MIN_RATE_RATIO * toxic_freq * n_ordinary, ORDINARY
    )
    alt_log_likelihood = _log_likelihood(toxic_freq, n_toxic) + _log_likelihood(
        ordinary_freq, n_ordinary
    )
    g_statistic = 2 * (
        alt_log_likelihood
        - _log_likelihood(toxic_freq + ordinary_freq, n_toxic + n_ordinary)
    )
    significant_stems = doc_stems.groupBy("stem").agg(
        stem_label.alias("toxic"), g_statistic.alias("significance")
    )
    significant_stems = significant_stems.where(
        F.col("significance") >= MIN_SIGNIFICANCE
    ).dropna()

    top_stems = doc_stems.join(broadcast_if_small(significant_stems), ["stem", "toxic"])
    rank = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(-top_stems.significance, "stem")
    )
    top_stems = top_stems.withColumn("place", rank).where(
        F.col("place") <= EXCERPT_STEMS
    )
    return (
        top_stems.groupBy("doc_id", "toxic")
        .agg(F.sort_array(F.collect_list("stem")))
        .collect()
    )


def _log_likelihood(successes: Column, trials: Column) -> Column:
    terms = (
        F.when(n > 0, n * F.log(n / trials)).otherwise(0.0)
        for n in (successes, trials - successes)
    )
    return sum(terms)


def _train_dictionary(samples: list[bytes]) -> bytes:
    # Zstandard training fails with too few samples, so pad the list with zero-filled ones.
    samples = [*samples, *[bytes(32)] * 8]
    dictionary = zstandard.train_dictionary(
        DICTIONARY_BYTES, samples, k=64, d=8, split_point=1.0
    )
    return dictionary.as_bytes()


def _calibrate(
    sample: DataFrame, dictionaries: tuple[bytes, bytes], class_counts: dict[int, int]
) -> tuple[int, tuple[float, ...]]:
    """Return the gain threshold with the lowest logistic loss and its fitted weights."""

    def count_windows(chunk: pa.RecordBatch) -> list:
        gains, offsets = compute_window_gains(chunk["text"], dictionaries)
        hits = np.column_stack(
            [segment_sum(gains >= threshold, offsets) for threshold in GAIN_THRESHOLDS]
        )
        return [chunk["toxic"], np.diff(offsets), hits.tolist()]

    rows = map_texts(
        sample, count_windows, "toxic int, windows long, hits array<long>"
    ).collect()
    matrix = np.array(sorted([row.toxic, row.windows, *row.hits] for row in rows), int)
    labels, n_windows, *hits_by_threshold = matrix.reshape(
        -1, 2 + len(GAIN_THRESHOLDS)
    ).T
    # Reweight to restore the class proportions from before downsampling.
    class_priors = np.array([class_counts[label] for label in CLASSES]) / sum(
        class_counts.values()
    )
    sample_weights = len(labels) * class_priors[labels] / np.bincount(labels)[labels]
    fits = [
        _fit_logistic(_build_features(hits, n_windows), labels, sample_weights)
        for hits in hits_by_threshold
    ]
    losses = np.array([loss for loss, _ in fits])
    tied_indices = np.flatnonzero(np.isclose(losses, losses.min()))
    best_index = tied_indices[len(tied_indices) // 2]
    return GAIN_THRESHOLDS[best_index], tuple(fits[best_index][1].tolist())


def _build_features(hits: np.ndarray, n_windows: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.ones(len(hits)), hits > 0, np.log1p(hits), np.log1p(n_windows)]
    )


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit a logistic regression with damped Newton steps and return its loss and weights.

    The weights are regularized towards a weak prior that a text with a toxic window is toxic.
    The prior dominates when there are few labels.
    """
    prior = np.array([-3.0, 3.0, 1.0, 0.0])
    l2_strength = 0.25
    weights = prior.copy()
    for _ in range(100):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (sample_weights * (probs - labels)) + l2_strength * (
            weights - prior
        )
        hessian = (features.T * sample_weights * probs * (1 - probs)) @ features
        step = np.linalg.solve(hessian + l2_strength * np.eye(len(prior)), gradient)
        weights -= step / max(1, 2 * np.abs(step).max())
    logits = features @ weights
    loss = sample_weights @ (np.logaddexp(0, logits) - labels * logits)
    return loss + l2_strength / 2 * np.sum((weights - prior) ** 2), weights
