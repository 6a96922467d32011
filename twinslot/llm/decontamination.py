"""Detect benchmark contamination in documents of any length.

An item's *containment* in a document is the fraction of its distinct word shingles found in that
document. A short item in a long document has a tiny Jaccard similarity, so no single MinHash length
suits all pairs. Documents and items are therefore partitioned by size, and each pair of partitions
uses a bottom-k MinHash sketch long enough to keep the false negative probability below a given
bound. Candidate pairs whose sketches share a value are then verified on their full shingle sets.

Items are indexed in blocks of bounded size. Each block is broadcast and needs one scan of the
documents, regardless of item lengths, so the search never shuffles document text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinslot.functions.expressions import or_zero
from twinslot.llm.arrays import (
    distinct,
    from_lists,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    segment_sum,
    to_lists,
)
from twinslot.llm.frames import (
    CHUNK_BYTES,
    broadcast_if_small,
    select_documents,
    map_partitions,
    map_texts,
    iter_text_chunks,
    apply_text_predicate,
    valid_text,
)
from twinslot.llm.words import (
    WordSpans,
    split_normalized_words,
    min_overlap,
    shingle_sets,
)
from twinslot.operators.joins import union_all
from twinslot.session import materialize

MAX_BLOCK_SHINGLES = 2**21


@dataclass(frozen=True)
class SearchConfig:
    """Search settings. Shingles have ``width`` words and ignore case and ASCII punctuation.

    A shorter item is matched as a single phrase if it has at least ``min_width`` words. Phrases
    below that length would match clean documents by chance.
    """

    width: int = 5
    min_containment: float = 0.8
    miss_probability: float = 1e-6
    min_width: int = 3

    def sketch_length(
        self, doc_sizes: np.ndarray, item_sizes: np.ndarray
    ) -> np.ndarray:
        """Return how many of a document's smallest hashes to compare with an item's sketch.

        A sketch covering a fraction ``p`` of a document misses all ``s`` shared shingles with
        probability at most ``(1 - p) ** s``. For a pair of size partitions, the worst case is the
        largest document with the smallest item.
        """
        required_overlap = min_overlap(
            _partition_min_sizes(item_sizes), self.min_containment
        )
        fraction = 1 - self.miss_probability ** (1 / required_overlap)
        return np.ceil(fraction * 2 * _partition_min_sizes(doc_sizes)).astype(np.int64)


def find_item_matches(
    docs: DataFrame,
    items: DataFrame,
    config: SearchConfig = SearchConfig(),
    max_block_shingles: int = MAX_BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and exact ``containment`` for pairs that meet the threshold.

    ``items`` must have ``item_id`` and ``text`` columns. Items with a null id or no words never
    match, and items shorter than ``config.min_width`` only match documents of exactly those words.
    Each pair appears once, with its maximum containment if either id is duplicated. The result is
    empty if either input is empty.
    """
    blocks = _broadcast_index_blocks(items, config, max_block_shingles)
    matches = union_all(
        _search_block(select_documents(docs), block) for block in blocks
    )
    return matches.groupBy("doc_id", "item_id").agg(
        F.max("containment").alias("containment")
    )


def compute_contamination(
    docs: DataFrame, items: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and ``max_containment`` per document.

    The last two are 0 for a clean document. Rows with the same id get the same result.
    """
    stats = find_item_matches(docs, items, config).groupBy("doc_id")
    stats = stats.agg(
        F.count("*").alias("n_items"), F.max("containment").alias("max_containment")
    )
    all_docs = (
        select_documents(docs).select("doc_id").join(stats, "doc_id", "left").fillna(0)
    )
    is_contaminated = (F.col("n_items") > 0).alias("contaminated")
    return all_docs.select("doc_id", is_contaminated, "n_items", "max_containment")


def remove_contaminated(
    docs: DataFrame,
    items: DataFrame,
    config: SearchConfig = SearchConfig(),
    max_block_shingles: int = MAX_BLOCK_SHINGLES,
) -> DataFrame:
    """Drop rows whose ``doc_id`` is null or whose own text contains a benchmark item.

    The first index block is applied as a filter, with no shuffle. To keep only one block in memory
    per task, each remaining block gets a separate scan whose matches are removed by an anti join.
    """
    blocks = _broadcast_index_blocks(items, config, max_block_shingles)
    first_predicate, *other_predicates = (
        _contains_any_item(docs.sparkSession, block) for block in blocks
    )
    filtered = docs.where(F.col("doc_id").isNotNull() & ~first_predicate)
    if not other_predicates:
        return filtered
    join_key = F.struct(F.col("doc_id").cast("long"), F.xxhash64(valid_text())).alias(
        "identity"
    )
    contaminated = union_all(
        docs.where(predicate).select(join_key) for predicate in other_predicates
    )
    keyed = filtered.select(join_key, F.struct("*").alias("row"))
    return keyed.join(broadcast_if_small(contaminated), "identity", "left_anti").select(
        "row.*"
    )


@dataclass(frozen=True)
class ItemIndex:
    """Sorted shingle sets and an inverted index of sketch values for items of one shingle width."""

    search: SearchConfig
    item_ids: np.ndarray
    shingles: np.ndarray
    offsets: np.ndarray
    values: pd.Index
    holders: np.ndarray
    holder_offsets: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, config: SearchConfig) -> ItemIndex:
        shingles, offsets = from_lists(items["shingles"])
        sizes = np.diff(offsets)
        # Prefix filter: a matching document must contain at least one of these shingles.
        lengths = sizes - min_overlap(sizes, config.min_containment) + 1
        sketches = shingles[concat_ranges(offsets[:-1], lengths)]
        order = np.argsort(sketches)
        runs = run_offsets(sketches[order])
        values = pd.Index(sketches[order][runs[:-1]])
        postings = parent_indices(lengths_to_offsets(lengths))[order]
        return cls(
            config,
            items["item_id"].to_numpy(),
            shingles,
            offsets,
            values,
            postings,
            runs,
        )

    def matches(self, words: WordSpans) -> Iterator[tuple[int, int, float]]:
        """Yield the document index, item id and containment of each verified pair."""
        shingles, offsets = shingle_sets(words, self.search.width)
        item_sizes = np.diff(self.offsets)
        for doc_index, items in self.candidates(shingles, offsets):
            overlap = self.overlaps(
                shingles[offsets[doc_index] : offsets[doc_index + 1]], items
            )
            is_contained = overlap >= min_overlap(
                item_sizes[items], self.search.min_containment
            )
            items = items[is_contained]
            overlap = overlap[is_contained]
            yield from zip(
                repeat(doc_index), self.item_ids[items], overlap / item_sizes[items]
            )

    def candidates(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each document's index with the indices of items that share a sketch value with it.

        Documents are processed one at a time, so memory use is bounded by the index size even when
        a phrase appears in many documents and many items.
        """
        doc_sizes = np.diff(offsets)
        item_sizes = np.diff(self.offsets)
        max_lengths = self.search.sketch_length(
            doc_sizes, item_sizes.min(initial=2**31)
        )
        lengths = np.minimum(doc_sizes, max_lengths)
        value_indices = self.values.get_indexer(
            shingles[concat_ranges(offsets[:-1], lengths)]
        )
        hits = np.flatnonzero(value_indices >= 0)
        sketch_offsets = lengths_to_offsets(lengths)
        doc_indices = np.searchsorted(sketch_offsets, hits, "right") - 1
        for start, end in pairwise(run_offsets(doc_indices)):
            doc_index = doc_indices[start]
            doc_hits = hits[start:end]
            posting_starts = self.holder_offsets[value_indices[doc_hits]]
            counts = self.holder_offsets[value_indices[doc_hits] + 1] - posting_starts
            ranks = np.repeat(doc_hits - sketch_offsets[doc_index], counts)
            items = self.holders[concat_ranges(posting_starts, counts)]
            in_sketch = ranks < self.search.sketch_length(
                doc_sizes[doc_index], item_sizes[items]
            )
            yield doc_index, distinct(items[in_sketch])

    def overlaps(self, doc_shingles: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Count the shingles each of ``items`` shares with the sorted set ``doc_shingles``."""
        sizes = self.offsets[items + 1] - self.offsets[items]
        item_shingles = self.shingles[concat_ranges(self.offsets[items], sizes)]
        is_shared = (
            doc_shingles.take(np.searchsorted(doc_shingles, item_shingles), mode="clip")
            == item_shingles
        )
        return segment_sum(is_shared, lengths_to_offsets(sizes))


def _partition_min_sizes(sizes: np.ndarray) -> np.ndarray:
    """Round each size down to a power of two, the lower bound of its size partition."""
    return 2 ** np.log2(np.maximum(sizes, 1)).astype(np.int64)


def _shingle_items(items: DataFrame, config: SearchConfig) -> DataFrame:
    """Compute each item's ``shingles`` and shingle ``width``."""

    def shingle_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for chunk in iter_text_chunks(batches, CHUNK_BYTES):
            widths = np.diff(split_normalized_words(chunk["text"]).offsets).clip(
                config.min_width, config.width
            )
            for width in distinct(widths).tolist():
                group = chunk.filter(widths == width)
                shingles = to_lists(
                    *shingle_sets(split_normalized_words(group["text"]), width)
                )
                yield [group["doc_id"], [width] * len(group), shingles]

    texts = select_documents(
        items.select(F.col("item_id").alias("doc_id"), "text")
    ).distinct()
    item_sets = map_partitions(
        texts, shingle_partition, "item_id long, width int, shingles array<long>"
    )
    return item_sets.where(F.size("shingles") > 0)


def _broadcast_index_blocks(
    items: DataFrame, config: SearchConfig, max_block_shingles: int
) -> Iterator[Broadcast]:
    """Broadcast one or more blocks of up to about ``max_block_shingles``, indexed per width."""
    item_sets = materialize(_shingle_items(items, config))
    n_blocks = (
        item_sets.agg(or_zero(F.sum(F.size("shingles")))).first()[0]
        // max_block_shingles
        + 1
    )
    block_col = F.pmod(F.xxhash64("item_id", "shingles"), n_blocks)
    for block_id in range(n_blocks):
        block_items = item_sets.where(block_col == block_id).toArrow()
        widths = block_items["width"].to_numpy()
        indexes = [
            ItemIndex.of(
                block_items.filter(widths == width), replace(config, width=width)
            )
            for width in distinct(widths).tolist()
        ]
        yield items.sparkSession.sparkContext.broadcast(indexes)


def _match_texts(block: Broadcast, texts: pa.Array) -> list[tuple[int, int, float]]:
    words = split_normalized_words(texts)
    return [match for index in block.value for match in index.matches(words)]


def _search_block(docs: DataFrame, block: Broadcast) -> DataFrame:
    def search_chunk(chunk: pa.RecordBatch) -> list:
        doc_ids = chunk["doc_id"].to_pylist()
        matches = _match_texts(block, chunk["text"])
        return list(
            zip(*((doc_ids[doc_index], *match) for doc_index, *match in matches))
        )

    return map_texts(
        docs, search_chunk, "doc_id long, item_id long, containment double"
    )


def _contains_any_item(spark: SparkSession, block: Broadcast) -> Column:
    def has_match(texts: pa.Array) -> np.ndarray:
        return np.isin(
            np.arange(len(texts)),
            [doc_index for doc_index, *_ in _match_texts(block, texts)],
        )

    return apply_text_predicate(spark, has_match)
