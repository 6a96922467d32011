"""A weakly supervised text quality classifier that needs no labelled data.

Heuristic labelling functions vote or abstain on each document. Expectation-maximisation estimates
each function's confusion matrix from their agreement across the corpus (Dawid and Skene, 1979),
giving every document a probabilistic label. These labels train a logistic regression on hashed
words and word shapes, which also scores documents on which all labelling functions abstain.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinslot.llm.arrays import (
    from_lists,
    mix64,
    parent_indices,
    run_offsets,
    sigmoid,
    segment_unique,
    segment_sum,
    to_lists,
)
from twinslot.llm.frames import broadcast_if_small, select_documents, map_texts
from twinslot.llm.sampling import sample_by_hash
from twinslot.llm.words import WordSpans, compute_polynomial_hashes, split_on_whitespace
from twinslot.session import materialize

BAD, GOOD, ABSTAIN = 0, 1, 2
N_FEATURES = 2**16
# The driver collects one count per vote pattern, so at most 3 ** MAX_LABELLING_FUNCTIONS rows.
MAX_LABELLING_FUNCTIONS = 12

# ASCII character classes. All other bytes are treated as letters of unknown case.
_LETTER, _CAPITAL, _DIGIT, _STOP, _PAUSE, _SYMBOL = range(6)
_CHAR_CLASS_MEMBERS = {
    _CAPITAL: b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    _DIGIT: b"0123456789",
    _STOP: b"!.?",
    _PAUSE: b"\"'(),-:;",
    _SYMBOL: b"#$%&*+/<=>@[\\]^_`{|}~",
}
_CHAR_CLASS_BY_BYTE = np.array(
    [
        next(
            (
                char_class
                for char_class in _CHAR_CLASS_MEMBERS
                if byte in _CHAR_CLASS_MEMBERS[char_class]
            ),
            _LETTER,
        )
        for byte in range(256)
    ],
    np.uint8,
)


@dataclass(frozen=True)
class LabellingFunction:
    """A heuristic defined by SQL predicates on the output of :func:`compute_text_statistics`.

    ``bad`` takes precedence over ``good``. The function abstains if neither matches.
    """

    name: str
    bad: str = "false"
    good: str = "false"

    def vote(self) -> Column:
        return (
            F.when(F.expr(self.bad), BAD)
            .when(F.expr(self.good), GOOD)
            .otherwise(ABSTAIN)
        )


LABELLING_FUNCTIONS = (
    LabellingFunction("length", bad="n_words < 10"),
    LabellingFunction("symbols", bad="symbolic > 0.2", good="symbolic < 0.02"),
    LabellingFunction("shouting", bad="shouted > 0.3"),
    LabellingFunction("piled_marks", bad="piled > 0.2"),
    LabellingFunction("stutter", bad="stuttered > 0.3"),
    LabellingFunction("plain_words", bad="plain < 0.6", good="plain > 0.8"),
    LabellingFunction("flow", bad="flowing < 0.3", good="flowing > 0.5"),
    LabellingFunction("variety", bad="fresh < 0.4", good="fresh > 0.9"),
    LabellingFunction(
        "sentences", bad="n_words > 80 AND opening < 0.01", good="opening > 0.04"
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene label model.

    ``priors[label]`` is P(label), and ``likelihoods[lf, vote, label]`` is P(vote | label) for
    labelling function ``lf``.
    """

    priors: np.ndarray
    likelihoods: np.ndarray

    @classmethod
    def fit(
        cls, patterns: np.ndarray, counts: np.ndarray, max_iter: int = 200
    ) -> LabelModel:
        """Fit the model by expectation-maximisation over the distinct vote patterns.

        A document is initially assumed good unless it has at least two bad votes. This also
        determines which of the two latent classes is the good one.
        """
        p_good = sigmoid(3.0 * (1.5 - (patterns == BAD).sum(axis=1)))
        one_hot_votes = patterns[:, :, None] == np.arange(3)
        for _ in range(max_iter):
            weights = np.column_stack([1 - p_good, p_good]) * counts[:, None]
            vote_counts = np.einsum("pjv,pl->jvl", one_hot_votes, weights) + 1
            class_counts = weights.sum(axis=0) + 1
            model = cls(
                class_counts / class_counts.sum(),
                vote_counts / vote_counts.sum(axis=1, keepdims=True),
            )
            p_good, prev_p_good = model.posterior(patterns), p_good
            if np.allclose(p_good, prev_p_good, rtol=0, atol=1e-7):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that the document is good for each row of votes."""
        vote_likelihoods = self.likelihoods[np.arange(len(self.likelihoods)), votes]
        log_joint = np.log(self.priors) + np.log(vote_likelihoods).sum(axis=1)
        return sigmoid(log_joint[:, GOOD] - log_joint[:, BAD])

    @property
    def accuracies(self) -> np.ndarray:
        """Estimated accuracy of each labelling function, excluding abstentions."""
        joint = self.likelihoods[:, :ABSTAIN] * self.priors
        return (joint[:, BAD, BAD] + joint[:, GOOD, GOOD]) / joint.sum(axis=(1, 2))


@dataclass(frozen=True)
class QualityModel:
    labels: LabelModel
    weights: np.ndarray
    intercept: float


def train(
    docs: DataFrame,
    labelling_functions: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    max_training_docs: int = 10_000,
) -> QualityModel:
    """Fit the label model on all documents and the classifier on ``max_training_docs`` of them.

    Training documents are sampled by id hash. Documents without words are excluded; if none
    remain, the classifier has zero weights and predicts 0.5.
    """
    if len(labelling_functions) > MAX_LABELLING_FUNCTIONS:
        raise ValueError(f"at most {MAX_LABELLING_FUNCTIONS} labellers are supported")
    votes_col = F.array(*(lf.vote() for lf in labelling_functions)).alias("votes")
    votes_df = materialize(
        compute_text_statistics(docs).where("n_words > 0").select("doc_id", votes_col)
    )
    pattern_counts = np.array(
        sorted(
            [*pattern, n] for pattern, n in votes_df.groupBy("votes").count().collect()
        ),
        int,
    )
    pattern_counts = pattern_counts.reshape(-1, len(labelling_functions) + 1)
    label_model = LabelModel.fit(pattern_counts[:, :-1], pattern_counts[:, -1])
    if not len(pattern_counts):
        return QualityModel(label_model, np.zeros(N_FEATURES), 0.0)

    sampled_votes_df = sample_by_hash(
        votes_df, max_training_docs, int(pattern_counts[:, -1].sum())
    ).distinct()
    grouped_docs = (
        select_documents(docs)
        .join(broadcast_if_small(sampled_votes_df), "doc_id")
        .groupBy("doc_id", "votes")
    )
    training_df = materialize(
        _build_weighted_examples(
            grouped_docs.agg(F.max("text").alias("text")), label_model
        )
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=1e-4, standardization=False
    )
    classifier = estimator.setMaxIter(40).fit(training_df)
    return QualityModel(
        label_model, classifier.coefficients.toArray(), classifier.intercept
    )


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (the probability of being good) and ``kept`` (score >= 0.5).

    A document without words scores 0.
    """
    weights = model.weights
    intercept = model.intercept

    def score_batch(batch: pa.RecordBatch) -> list:
        feature_indices, values, offsets = _extract_features(batch["text"])
        scores = sigmoid(
            intercept + segment_sum(weights[feature_indices] * values, offsets)
        )
        scores *= np.diff(offsets) > 0
        return [batch["doc_id"], scores, scores >= 0.5]

    return map_texts(
        select_documents(docs), score_batch, "doc_id long, score double, kept boolean"
    )


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the fraction of words in each category.

    - ``symbolic``: ends in a symbol.
    - ``shouted``: starts with two uppercase letters.
    - ``piled``: ends in a repeated punctuation mark or symbol.
    - ``stuttered``: repeats the previous word.
    - ``plain``: starts with a letter and is none of the above.
    - ``flowing``: is plain and follows a plain word.
    - ``opening``: starts a sentence other than the first.
    - ``fresh``: starts a trigram not seen earlier in the document (the distinct trigram ratio).
    """
    stat_names = (
        "symbolic",
        "shouted",
        "piled",
        "stuttered",
        "plain",
        "flowing",
        "opening",
        "fresh",
    )

    def compute_batch_statistics(batch: pa.RecordBatch) -> list:
        words = split_on_whitespace(batch["text"])
        hashes = words.hashes()
        n_words = np.diff(words.offsets)
        first, second, second_last, last = _word_boundary_bytes(words)
        has_multiple_bytes = words.lengths > 1
        ends_with_symbol = _CHAR_CLASS_BY_BYTE[last] == _SYMBOL
        has_caps_prefix = (
            has_multiple_bytes
            & (_CHAR_CLASS_BY_BYTE[first] == _CAPITAL)
            & (_CHAR_CLASS_BY_BYTE[second] == _CAPITAL)
        )
        has_repeated_punct = (
            has_multiple_bytes
            & (_CHAR_CLASS_BY_BYTE[last] >= _STOP)
            & (last == second_last)
        )
        is_repeated_word = hashes == _previous(hashes, words)
        is_plain = (_CHAR_CLASS_BY_BYTE[first] <= _CAPITAL) & ~(
            ends_with_symbol | has_caps_prefix | has_repeated_punct | is_repeated_word
        )
        is_plain_bigram = is_plain & _previous(is_plain, words)
        is_sentence_start = (
            is_plain_bigram
            & (_CHAR_CLASS_BY_BYTE[first] == _CAPITAL)
            & _previous(_CHAR_CLASS_BY_BYTE[last] == _STOP, words)
        )
        flags = (
            ends_with_symbol,
            has_caps_prefix,
            has_repeated_punct,
            is_repeated_word,
            is_plain,
            is_plain_bigram,
            is_sentence_start,
        )
        ratios = [
            segment_sum(flag, words.offsets) / np.maximum(n_words, 1) for flag in flags
        ]
        _, trigram_offsets = segment_unique(
            *compute_polynomial_hashes(hashes, words.offsets, 3, np.uint64(31))
        )
        return [
            batch["doc_id"],
            n_words,
            *ratios,
            np.diff(trigram_offsets) / np.maximum(n_words - 2, 1),
        ]

    schema = "doc_id long, n_words long, " + ", ".join(
        f"{name} double" for name in stat_names
    )
    return map_texts(select_documents(docs), compute_batch_statistics, schema)


def _word_boundary_bytes(words: WordSpans) -> list[np.ndarray]:
    """Return the first two and last two bytes of each word."""
    step, last_pos = words.lengths > 1, words.ends - 1
    return [
        words.data[pos]
        for pos in (words.starts, words.starts + step, last_pos - step, last_pos)
    ]


def _previous(values: np.ndarray, words: WordSpans) -> np.ndarray:
    """Lag ``values`` by one word, filling with 0 at the start of each text."""
    shifted = np.insert(values, 0, 0)
    shifted[words.offsets] = 0
    return shifted[:-1]


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash words and word shapes into CSR features: indices, sqrt term frequencies, row offsets."""
    words = split_on_whitespace(texts)
    hashes = words.hashes()
    shapes = (hashes == _previous(hashes, words)) + 1
    for byte in _word_boundary_bytes(words):
        shapes = shapes * 8 + _CHAR_CLASS_BY_BYTE[byte]
    row_starts = parent_indices(words.offsets) * N_FEATURES
    flat_indices = [
        row_starts + (codes % N_FEATURES).view(np.int64)
        for codes in (hashes, mix64(shapes))
    ]
    flat_indices = np.sort(np.concatenate(flat_indices))
    group_offsets = run_offsets(flat_indices)
    doc_indices, feature_indices = np.divmod(
        flat_indices[group_offsets[:-1]], N_FEATURES
    )
    values = np.sqrt(np.diff(group_offsets) / np.diff(words.offsets)[doc_indices])
    return (
        feature_indices,
        values,
        np.searchsorted(doc_indices, np.arange(len(words.offsets))),
    )


def _build_weighted_examples(
    sample_df: DataFrame, label_model: LabelModel
) -> DataFrame:
    """Build one positive and one negative example per document, weighted by its posterior."""

    def featurize_batch(batch: pa.RecordBatch) -> list:
        feature_indices, values, offsets = _extract_features(batch["text"])
        p_good = label_model.posterior(
            from_lists(batch["votes"])[0].reshape(len(batch), -1)
        )
        return [p_good, to_lists(feature_indices, offsets), to_lists(values, offsets)]

    df = map_texts(
        sample_df,
        featurize_batch,
        "good double, indices array<int>, values array<double>",
    )
    to_vector = F.udf(
        lambda indices, values: SparseVector(N_FEATURES, indices, values), VectorUDT()
    )
    df = df.select("good", to_vector("indices", "values").alias("features"))
    return df.selectExpr(
        "features", "stack(2, 1D, good, 0D, 1 - good) AS (label, weight)"
    )
