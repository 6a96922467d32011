"""An exact unigram model with add-one smoothing, used as the baseline for n-gram scores.

The vocabulary grows with the corpus, so only the most frequent tokens are broadcast. These cover
all the hot keys; the remaining rare tokens in each text are joined with the counts table.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinslot.functions.expressions import or_zero
from twinslot.llm.arrays import lengths_to_offsets, run_offsets, segment_sum, to_lists
from twinslot.llm.frames import select_documents, map_texts
from twinslot.llm.language_model.tokens import CHUNK_BYTES, with_text_hash, hash_tokens
from twinslot.session import materialize

MAX_FREQUENT_TOKENS = 2**20


@dataclass(frozen=True)
class UnigramModel:
    """A trained unigram model.

    ``frequent`` holds counts indexed by token hash; ``rare`` has ``token`` and ``n`` columns.
    """

    frequent: pd.Series
    rare: DataFrame
    n_tokens: int
    n_types: int


def train(docs: DataFrame, max_frequent: int = MAX_FREQUENT_TOKENS) -> UnigramModel:
    """Train a unigram model by counting every token. Duplicate rows are counted each time."""

    def count_tokens(batch: pa.RecordBatch) -> list:
        tokens = np.sort(hash_tokens(batch["text"])[0].view(np.int64))
        token_offsets = run_offsets(tokens)
        return [tokens[token_offsets[:-1]], np.diff(token_offsets)]

    counts = map_texts(
        select_documents(docs), count_tokens, "token long, n long", CHUNK_BYTES
    )
    counts = materialize(counts.groupBy("token").agg(F.sum("n").alias("n")))
    frequency_bucket = F.floor(2 * F.log2("n"))
    histogram = sorted(
        counts.groupBy(frequency_bucket).agg(F.count("*"), F.sum("n")).collect(),
        reverse=True,
    )
    n_types, n_tokens, max_rare_bucket = 0, 0, -1
    for bucket, bucket_types, bucket_tokens in histogram:
        n_types = n_types + bucket_types
        n_tokens = n_tokens + bucket_tokens
        if n_types > max_frequent:
            max_rare_bucket = max(max_rare_bucket, bucket)
    frequent_table = counts.where(frequency_bucket > max_rare_bucket).toArrow()
    frequent_counts = pd.Series(
        frequent_table["n"].to_numpy(), frequent_table["token"].to_numpy()
    )
    return UnigramModel(
        frequent_counts,
        counts.where(frequency_bucket <= max_rare_bucket),
        n_tokens,
        n_types,
    )


def score(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_known`` (in-vocabulary tokens) and ``base_score``.

    The score is the sum of log10((count + 1) / (total tokens + vocabulary size + 1)). A null or
    empty text is scored as a single end token. Results are deduplicated by id and text.
    """
    broadcast_log_counts = docs.sparkSession.sparkContext.broadcast(
        np.log10(model.frequent + 1)
    )

    def score_frequent_tokens(batch: pa.RecordBatch) -> list:
        tokens, offsets = hash_tokens(batch["text"])
        log_counts = broadcast_log_counts.value.reindex(
            tokens.view(np.int64), fill_value=0
        ).to_numpy()
        n_tokens = np.diff(offsets)
        n_rare = segment_sum(log_counts == 0, offsets)
        rare_tokens = to_lists(
            tokens[log_counts == 0].view(np.int64), lengths_to_offsets(n_rare)
        )
        key_columns = [batch["doc_id"], batch["text_hash"]]
        return [
            *key_columns,
            n_tokens,
            n_tokens - n_rare,
            segment_sum(log_counts, offsets),
            rare_tokens,
        ]

    schema = "doc_id long, text_hash long, n_tokens long, known long, logs double, rare array<long>"
    partial_scores = map_texts(with_text_hash(docs), score_frequent_tokens, schema)
    partial_scores = materialize(
        partial_scores.withColumn("row", F.monotonically_increasing_id())
    )
    rare_matches = partial_scores.select("row", F.explode("rare").alias("token")).join(
        model.rare, "token"
    )
    rare_matches = rare_matches.groupBy("row").agg(
        F.count("*").alias("rare_known"),
        F.sum(F.log10(F.col("n") + 1)).alias("rare_logs"),
    )
    log_denominator = F.col("n_tokens") * F.log10(
        F.lit(model.n_tokens + model.n_types + 1)
    )
    scores = partial_scores.join(rare_matches, "row", "left").select(
        "doc_id",
        "text_hash",
        (F.col("known") + or_zero("rare_known")).alias("n_known"),
        (F.col("logs") + or_zero("rare_logs") - log_denominator).alias("base_score"),
    )
    return scores.dropDuplicates(["doc_id", "text_hash"])
