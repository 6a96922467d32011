"""Vectorized tokenization and 64-bit hashing of words and word shingles."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from twinslot.llm.arrays import (
    GOLDEN_GAMMA,
    from_binaries,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    segment_unique,
)

_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


@dataclass(frozen=True)
class WordSpans:
    """Word ``i`` is ``data[starts[i]:ends[i]]``; ``offsets`` delimit the words of each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.lengths)


def split_on_whitespace(texts: pa.Array) -> WordSpans:
    """Split texts on ASCII whitespace, preserving case and punctuation."""
    data, offsets = from_binaries(texts)
    return _find_word_spans(data, offsets, (data != 32) & (data - 9 > 4))


def split_normalized_words(texts: pa.Array) -> WordSpans:
    """Lowercase texts and split them on ASCII whitespace, punctuation and control characters."""
    data, offsets = from_binaries(pc.utf8_lower(texts))
    return _find_word_spans(
        data, offsets, (data - ord("a") < 26) | (data - ord("0") < 10) | (data > 127)
    )


def _find_word_spans(
    data: np.ndarray, offsets: np.ndarray, is_word_byte: np.ndarray
) -> WordSpans:
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    return WordSpans(data, starts, ends, np.searchsorted(starts, offsets))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash the full contents of each span, reading 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)

    def read_block(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        return uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]

    hashes = mix64(
        read_block(starts, lengths) + lengths.astype(np.uint64) * GOLDEN_GAMMA
    )
    long_spans = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, n_tail_blocks)
    byte_offsets = 8 * concat_ranges(1, n_tail_blocks)
    tail_hashes = mix64(
        read_block(
            starts[span_indices] + byte_offsets, lengths[span_indices] - byte_offsets
        )
    )
    tail_hashes = mix64(tail_hashes + byte_offsets.astype(np.uint64))
    hashes[long_spans] = mix64(
        hashes[long_spans]
        + np.add.reduceat(tail_hashes, lengths_to_offsets(n_tail_blocks)[:-1])
    )
    return hashes


def shingle_sets(words: WordSpans, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes, along with the per-text offsets.

    A text shorter than ``shingle_size`` words yields one shingle, or none if it has no words.
    """
    hashes, offsets = compute_polynomial_hashes(
        words.hashes(), words.offsets, shingle_size, GOLDEN_GAMMA
    )
    return segment_unique(mix64(hashes).view(np.int64), offsets)


def min_overlap(sizes: np.ndarray, threshold: float) -> np.ndarray:
    """Return ``ceil(threshold * sizes)``, in integer arithmetic to avoid floating-point error."""
    ratio = Fraction(threshold).limit_denominator(10**6)
    return -(-sizes.astype(np.int64) * ratio.numerator // ratio.denominator)


def compute_polynomial_hashes(
    values: np.ndarray, offsets: np.ndarray, shingle_size: int, base: int | np.uint64
) -> tuple[np.ndarray, np.ndarray]:
    """Return the polynomial hash of each shingle of ``values`` and the per-text shingle offsets."""
    n_words = np.diff(offsets)
    padding = np.where(n_words > 0, np.maximum(shingle_size - n_words, 0), 0)
    values = np.insert(values, np.repeat(offsets[1:], padding), 0)
    hashes = values[: max(len(values) - shingle_size + 1, 0)].copy()
    for shift in range(1, shingle_size):
        hashes *= base
        hashes += values[shift : shift + len(hashes)]
    n_shingles = np.maximum(n_words + padding - shingle_size + 1, 0)
    return hashes[
        concat_ranges(lengths_to_offsets(n_words + padding)[:-1], n_shingles)
    ], lengths_to_offsets(n_shingles)
