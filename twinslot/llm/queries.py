"""End-to-end queries that run each operator on a full table, given a session and a data directory.

The directory contains the ``documents``, ``labels``, ``benchmark`` and ``pages`` Parquet tables.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinslot.llm import (
    bpe,
    decontamination,
    jaccard,
    language_model,
    quality_rules,
    secret_scan,
    toxicity,
    training_order,
    warc,
    weak_labels,
)
from twinslot.llm.arrays import to_binaries
from twinslot.llm.language_model import unigrams
from twinslot.session import new_work_dir

GENERAL_SECRET_KINDS = ("assign", "access", "hex")
# Pages have no fetch timestamp, so all of them are archived with the crawl timestamp.
CRAWL_TIME = "2026-03-15T00:00:00Z"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_vocabulary() -> bpe.Vocabulary:
    """Load the 50,257-token byte-level BPE vocabulary from ``TOKENIZER_DIR``."""
    return bpe.Vocabulary.load(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def in_fold(n_folds: int, fold: int) -> Column:
    """Test whether a document is in ``fold``, assigning folds by the CRC-32 of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as shuffled 2,048-token sequences and return the slot index."""
    docs = table(spark, data_dir, "documents")
    output_dir = new_work_dir(spark, "shards")
    return training_order.write_shards(
        docs, default_vocabulary(), output_dir, key="epoch-0"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model with one of five folds held out, then score every document."""
    docs = table(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    model = toxicity.train(docs, table(spark, data_dir, "labels").where(~held_out))
    scores = toxicity.score(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests of its token ids and decoded text."""

    def compute_digests(
        vocabulary: bpe.Vocabulary,
        doc_ids: pa.Array,
        ids: np.ndarray,
        offsets: np.ndarray,
    ) -> list:
        packed = to_binaries(ids.astype("<u4"), offsets).to_pylist()
        decoded = [text.encode() for text in vocabulary.decode(ids, offsets)]
        hashes = (
            [hashlib.sha256(x).hexdigest() for x in values]
            for values in (packed, decoded)
        )
        return [doc_ids, np.diff(offsets), *hashes]

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return bpe.map_tokens(
        table(spark, data_dir, "documents"),
        default_vocabulary(),
        compute_digests,
        schema,
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply quality rules to every document, with per-language cutoffs calibrated on the labels."""
    metrics = quality_rules.compute_metrics(
        table(spark, data_dir, "documents"), stratum="lang"
    )
    cutoffs = quality_rules.calibrate_cutoffs(metrics, table(spark, data_dir, "labels"))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    verdicts = quality_rules.judge(metrics, cutoffs)
    return verdicts.select(
        "doc_id", *count_columns, "base_failed", "kept", "failed_rules"
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return jaccard.cluster_near_duplicates(
        table(spark, data_dir, "documents"), width=3, threshold=0.9
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train language models with one of seven folds held out, then score every document."""
    docs = table(spark, data_dir, "documents")
    held_out = in_fold(7, 2)
    baseline = unigrams.train(docs.where(~held_out))
    base_scores = unigrams.score(docs, baseline)
    scores = language_model.score(docs, language_model.train(docs.where(~held_out)))
    return scores.join(base_scores, ["doc_id", "text_hash"]).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(baseline.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains 80% of any benchmark item's five-word shingles."""
    docs = table(spark, data_dir, "documents")
    benchmark = table(spark, data_dir, "benchmark")
    return decontamination.compute_contamination(docs, benchmark)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets, with counts of likely live secrets and widely copied examples.

    Each source is treated as an owner and each document as a repository. Spans of the general
    secret kinds cover the whole match, so an assignment starts at the variable name.
    """

    def to_reported_span(span: Column) -> Column:
        is_general = span.kind.isin(*GENERAL_SECRET_KINDS)
        start = (
            F.when(is_general, span.match_start).otherwise(span.start).alias("start")
        )
        return F.struct(
            start, *(span[name].alias(name) for name in ("detector", "kind", "end"))
        )

    def format_spans(spans: Column) -> Column:
        sorted_spans = F.sort_array(F.transform(spans, to_reported_span))
        parts = F.transform(
            sorted_spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)
        )
        return F.array_join(parts, ",")

    def count_spans(field: str, value: str) -> Column:
        matching = F.filter("spans", lambda span: span[field] == value)
        return F.size(matching).cast("long").alias(f"n_{value}")

    general_spans = F.filter(
        "spans", lambda span: span.kind.isin(*GENERAL_SECRET_KINDS)
    )
    docs = table(spark, data_dir, "documents")
    return secret_scan.scan(docs, repository="doc_id", owner="source").select(
        "doc_id",
        *(count_spans("kind", kind) for kind in GENERAL_SECRET_KINDS),
        F.sha2(format_spans(general_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        *(
            count_spans("verdict", verdict)
            for verdict in (secret_scan.LIVE, secret_scan.EXAMPLE)
        ),
    )


def weak_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a classifier trained only on heuristic labels."""
    docs = table(spark, data_dir, "documents")
    return weak_labels.score(docs, weak_labels.train(docs))


def archived_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back and build a combined capture history."""
    pages = table(spark, data_dir, "pages")
    crawl_time = F.lit(CRAWL_TIME).cast("timestamp")
    listing = warc.write_archives(pages, new_work_dir(spark, "archives"), crawl_time)
    record_columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    history = warc.capture_history(warc.read_archives(listing))
    return history.select(*record_columns, "url_key", "capture_rank", "capture_no")
