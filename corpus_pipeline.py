"""Corpus pipeline: toxicity filtering, deduplication, decontamination, redaction, tokenization.

Each stage takes a Spark session, the previous stage's output, and the input table directory, from
which it may read ``labels`` and ``benchmark``. Every stage except the last preserves its input
columns, regardless of their names.

Null or empty text is treated as clean and retained. Rows with a null ``doc_id`` cannot be evaluated
and are dropped. Filters evaluate each row on its own text, and near-duplicate removal leaves one
row per ID. Empty input produces empty output.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinslot.llm import bpe, decontamination, jaccard, secret_scan, toxicity
from twinslot.llm.arrays import to_lists
from twinslot.llm.queries import default_vocabulary, table
from twinslot.session import materialize_result


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop documents it flags."""
    return toxicity.remove_toxic(
        docs, toxicity.train(docs, table(spark, sf_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID row per cluster, linking at Jaccard >= 0.8 on five-word shingles."""
    return jaccard.deduplicate(docs, width=5, threshold=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the documents that contain a benchmark item."""
    return decontamination.remove_contaminated(docs, table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact likely live credentials, preserving example credentials found in many sources."""
    docs = docs.where(F.col("doc_id").isNotNull())
    return secret_scan.redact(docs, secret_scan.scan(docs), length_column="n_chars")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize into ``doc_id``, ``n_tokens``, ``token_ids`` and ``n_chars`` (decoded length)."""

    def build_columns(
        vocabulary: bpe.Vocabulary,
        doc_ids: pa.Array,
        token_ids: np.ndarray,
        offsets: np.ndarray,
    ) -> list:
        n_chars = [len(text) for text in vocabulary.decode(token_ids, offsets)]
        return [doc_ids, np.diff(offsets), to_lists(token_ids, offsets), n_chars]

    schema = "doc_id long, n_tokens long, token_ids array<int>, n_chars long"
    return bpe.map_tokens(docs, default_vocabulary(), build_columns, schema)


STAGES = [
    ("toxicity", drop_toxic),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output for the next.

    A stage's input and scratch directories are released once its output is written, so the shared
    directory never holds more than two copies of the corpus.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return table(spark, sf_dir, "documents")
        *upstream, (_, last_stage) = stages
        return materialize_result(
            spark, lambda: last_stage(spark, run_stages(upstream), sf_dir)
        )

    return run_stages(STAGES)
