"""Detect credentials and distinguish live secrets from widely copied examples.

Regexes find candidate values, and only their hashes leave the task. Distinct repositories and
owners are then counted per hash across the corpus. A value shared by many owners is treated as
documentation or a test fixture; a high-entropy value with few owners is probably live.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinslot.llm.frames import (
    broadcast_if_small,
    select_documents,
    map_texts,
    apply_text_predicate,
)
from twinslot.operators.joins import join_group_attributes
from twinslot.session import materialize

LIVE = "live"
EXAMPLE = "example"
PLACEHOLDER = "placeholder"
MIN_BITS_PER_CHARACTER = 2.0
MASK = "<SECRET>"


@dataclass(frozen=True)
class Detector:
    """A regex whose capture group, or else whole match, is a candidate if it meets ``min_length``."""

    kind: str
    pattern: str
    min_length: int = 1


# Generic patterns first, followed by published service-specific token formats.
DETECTORS = (
    Detector(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
    ),
    Detector("access", r"AKIA[A-Z0-9]{12,}"),
    Detector("hex", r"[0-9a-f]{32,}"),
    Detector("url_password", r"://[^\s:/@]+:([^\s:/@]+)@", min_length=6),
    Detector(
        "private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]{32,})"
    ),
    Detector("web_token", r"(?:^|[^\w-])(eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,})"),
    Detector("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Detector("google", r"AIza[\w-]{35}"),
    Detector("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Detector("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
)
_CANDIDATE_PATTERN = "|".join(f"(?:{detector.pattern})" for detector in DETECTORS)
_PLACEHOLDER_PATTERN = re.compile(
    "changeme|dummy|example|placeholder|redacted|sample|your[_-]|xxxx", re.I
)
_SPANS_TYPE = (
    "array<struct<start:int, detector:int, kind:string, end:int, match_start:int, "
    "hash:string, random:boolean>>"
)


def scan(
    docs: DataFrame,
    repository: str = "doc_id",
    owner: str = "source",
    min_example_owners: int = 5,
    min_example_repositories: int = 10,
) -> DataFrame:
    """Return each document's ``doc_id``, ``text_hash`` and detected secret ``spans``.

    Spans are sorted by start, then detector. Each has ``kind``, ``start`` and ``end`` (code points,
    end exclusive), the value's ``hash``, ``n_repositories``, ``n_owners`` and a ``verdict``:
    ``example`` if both minimum counts are met, else ``live`` if the value looks random, else
    ``placeholder``. Each detector's matches are leftmost and non-overlapping, but matches from
    different detectors may overlap. ``start`` and ``end`` cover only the value; ``match_start`` is
    the start of the whole match, such as the variable name in an assignment.

    ``repository`` and ``owner`` are column names. Null owners count as a single owner, and null
    repositories as a single repository per owner. Duplicate rows do not affect the counts. Null or
    empty texts have no spans.
    """
    ownership_columns = (
        F.xxhash64(owner).alias("owner"),
        F.xxhash64(repository).alias("repository"),
    )
    scanned_docs = materialize(
        _find_candidates(select_documents(docs, *ownership_columns))
    )
    candidates = scanned_docs.select("row", "owner", "repository", F.inline("spans"))

    is_example = (F.col("n_owners") >= min_example_owners) & (
        F.col("n_repositories") >= min_example_repositories
    )
    verdict = (
        F.when(is_example, EXAMPLE).when(F.col("random"), LIVE).otherwise(PLACEHOLDER)
    )
    span_fields = (
        "start",
        "detector",
        "kind",
        "end",
        "match_start",
        "hash",
        "n_repositories",
        "n_owners",
    )
    span = F.struct(*span_fields, verdict.alias("verdict"))
    spans_by_row = join_group_attributes(
        candidates, count_repositories_and_owners(candidates), ["hash"]
    ).groupBy("row")
    spans_by_row = spans_by_row.agg(F.sort_array(F.collect_list(span)).alias("spans"))
    results = scanned_docs.select("row", "doc_id", "text_hash").join(
        spans_by_row, "row", "left"
    )
    return results.select(
        "doc_id", "text_hash", F.coalesce("spans", F.array()).alias("spans")
    )


def count_repositories_and_owners(candidates: DataFrame) -> DataFrame:
    """Count distinct repositories and owners per ``hash`` without collecting them into sets."""
    occurrences = candidates.select("hash", "owner", "repository").distinct()
    by_hash = occurrences.groupBy("hash", "owner").count().groupBy("hash")
    return by_hash.agg(
        F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners")
    )


def redact(
    docs: DataFrame, scan_results: DataFrame, length_column: str | None = None
) -> DataFrame:
    """Mask every live secret in ``docs``, merging overlapping spans.

    ``length_column`` is updated for redacted texts; all other values are unchanged. Only texts
    that contain a candidate are joined with the spans, so the rest are never shuffled.
    """
    live_spans = F.filter("spans", lambda span: span["verdict"] == LIVE)
    bounds = F.transform(
        live_spans, lambda span: F.array(span["start"], span["end"])
    ).alias("bounds")
    masks = (
        scan_results.select("doc_id", "text_hash", bounds)
        .where(F.size("bounds") > 0)
        .distinct()
    )
    masks = broadcast_if_small(masks)
    has_candidate = apply_text_predicate(docs.sparkSession, _may_contain_secrets)
    # Filtering and masking in one task would need two Python workers, which the executor retains.
    candidate_docs = materialize(docs.where(has_candidate))
    text = F.make_valid_utf8(candidate_docs["text"])
    join_condition = (candidate_docs["doc_id"] == masks["doc_id"]) & (
        F.xxhash64(text) == masks["text_hash"]
    )
    masked_text = _mask_spans(
        F.when(masks["bounds"].isNotNull(), text), masks["bounds"]
    )
    columns = {
        name: candidate_docs["`" + name.replace("`", "``") + "`"]
        for name in docs.columns
    }
    for name, value in (("text", masked_text), (length_column, F.length(masked_text))):
        if name in columns:
            columns[name] = F.coalesce(value, columns[name]).alias(name)
    redacted_docs = candidate_docs.join(masks, join_condition, "left").select(
        *columns.values()
    )
    return docs.where(~has_candidate).union(redacted_docs)


def _may_contain_secrets(texts: pa.Array) -> np.ndarray:
    """Flag the few texts that need a full detector scan, using one fast regex pass."""
    return pc.match_substring_regex(texts, _CANDIDATE_PATTERN).to_numpy(
        zero_copy_only=False
    )


def _find_candidates(docs: DataFrame) -> DataFrame:
    def scan_chunk(chunk: pa.RecordBatch) -> list:
        has_candidate = _may_contain_secrets(chunk["text"])
        spans = [
            _detect_spans(text.as_py()) if hit else []
            for text, hit in zip(chunk["text"], has_candidate)
        ]
        return [*chunk.drop_columns("text").columns, spans]

    schema = (
        f"doc_id long, owner long, repository long, text_hash long, spans {_SPANS_TYPE}"
    )
    scanned_docs = map_texts(
        docs.withColumn("text_hash", F.xxhash64("text")), scan_chunk, schema
    )
    return scanned_docs.withColumn("row", F.monotonically_increasing_id())


def _detect_spans(text: str) -> list[tuple]:
    spans = []
    for detector_index, detector in enumerate(DETECTORS):
        for match in re.finditer(detector.pattern, text, re.ASCII):
            start, end = match.span(match.lastindex or 0)
            if end - start >= detector.min_length:
                value = text[start:end]
                digest = hashlib.sha256(value.encode()).hexdigest()
                match_fields = (
                    start,
                    detector_index,
                    detector.kind,
                    end,
                    match.start(),
                )
                spans.append((*match_fields, digest, _looks_random(value)))
    return spans


def _looks_random(value: str) -> bool:
    probabilities = [count / len(value) for count in Counter(value).values()]
    entropy = -sum(p * math.log2(p) for p in probabilities)
    return entropy >= MIN_BITS_PER_CHARACTER and not _PLACEHOLDER_PATTERN.search(value)


def _mask_spans(text: Column, bounds: Column) -> Column:
    def mask_text(text: str, spans: list[list[int]]) -> str:
        unmasked_parts, cursor = [], 0
        for start, end in spans:
            if start >= cursor:
                unmasked_parts.append(text[cursor:start])
            cursor = max(cursor, end)
        return MASK.join([*unmasked_parts, text[cursor:]])

    def mask_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array(
            [text and mask_text(text, spans) for text, spans in pairs], pa.string()
        )

    return F.arrow_udf(mask_batch, "string")(text, bounds)
