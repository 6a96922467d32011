"""Tokenize greedily, verify adjacent token pairs, and fall back to exact BPE for rejected words."""

from __future__ import annotations

import heapq
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from twinslot.llm.arrays import (
    from_binaries,
    lengths_to_offsets,
    concat_ranges,
    to_binaries,
)
from twinslot.llm.bpe.splitting import word_offsets
from twinslot.llm.bpe.vocabulary import NO_MERGE_RANK, Vocabulary, pair_keys

# Vectorized loops run until the longest word is done, so words over this limit are split into
# segments for greedy matching and merged individually.
MAX_VECTORIZED_WORD_BYTES = 128
NO_TOKEN = -1


def encode_texts(
    vocabulary: Vocabulary, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``texts``, returning the flat token ids and per-text offsets."""
    data, offsets = from_binaries(texts)
    word_bounds = word_offsets(data, offsets, vocabulary.specials)
    words = pc.dictionary_encode(to_binaries(data, word_bounds))
    ids, id_offsets = _encode_words(vocabulary, words.dictionary)
    word_ids = words.indices.to_numpy()
    counts = np.diff(id_offsets)[word_ids]
    return (
        ids[concat_ranges(id_offsets[word_ids], counts)],
        lengths_to_offsets(counts)[np.searchsorted(word_bounds, offsets)],
    )


def _encode_words(
    vocabulary: Vocabulary, words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = from_binaries(words)
    token_at = propose_greedy_tokens(vocabulary, data, offsets)
    rejected = find_rejected_words(vocabulary, token_at, offsets)
    starts = offsets[rejected]
    lengths = np.diff(offsets)[rejected]
    is_short = lengths <= MAX_VECTORIZED_WORD_BYTES
    positions = concat_ranges(starts[is_short], lengths[is_short])
    token_at[positions] = _merge_vectorized(
        vocabulary, data[positions], lengths[is_short]
    )
    for start, end in zip(starts[~is_short], (starts + lengths)[~is_short]):
        token_at[start:end] = _merge_long_word(vocabulary, data[start:end])
    for special_token, token_id in vocabulary.specials.items():
        if (word_idx := words.index(special_token).as_py()) >= 0:
            token_at[offsets[word_idx] : offsets[word_idx + 1]] = NO_TOKEN
            token_at[offsets[word_idx]] = token_id
    positions = np.flatnonzero(token_at != NO_TOKEN)
    return token_at[positions], np.searchsorted(positions, offsets)


def propose_greedy_tokens(
    vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the greedy longest-match token starting at each byte position, or ``NO_TOKEN``."""
    edges, node_tokens = _build_trie(vocabulary)
    segment_counts = -(-np.diff(offsets) // MAX_VECTORIZED_WORD_BYTES)
    starts = np.repeat(
        offsets[:-1], segment_counts
    ) + MAX_VECTORIZED_WORD_BYTES * concat_ranges(0, segment_counts)
    ends = np.append(starts, len(data))[1:]
    token_at = np.full(len(data), NO_TOKEN, np.int32)
    while len(starts):
        best_token = vocabulary.byte_ids[data[starts]]
        best_end = starts + 1
        active = np.arange(len(starts))
        node = data[starts]
        pos = starts + 1
        while len(active):
            edge = edges.get_indexer(pair_keys(node, data.take(pos, mode="clip")))
            matched = np.flatnonzero((edge >= 0) & (pos < ends[active]))
            active = active[matched]
            node = edge[matched] + 256
            pos = pos[matched] + 1
            terminal = np.flatnonzero(node_tokens[node] != NO_TOKEN)
            best_token[active[terminal]], best_end[active[terminal]] = (
                node_tokens[node[terminal]],
                pos[terminal],
            )
        token_at[starts] = best_token
        unfinished = np.flatnonzero(best_end < ends)
        starts = best_end[unfinished]
        ends = ends[unfinished]
    return token_at


def find_rejected_words(
    vocabulary: Vocabulary, token_at: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the indices of words whose proposed tokens include an incompatible adjacent pair."""
    positions = np.flatnonzero(token_at != NO_TOKEN)
    is_continuation = np.ones(len(token_at), bool)
    is_continuation[offsets[:-1]] = False
    right_idx = np.flatnonzero(is_continuation[positions])
    left = token_at[positions[right_idx - 1]]
    right = token_at[positions[right_idx]]
    pair_codes, unique_pairs = pd.factorize(pair_keys(left, right))
    unique_idx = np.empty(len(unique_pairs), np.int64)
    unique_idx[pair_codes] = np.arange(len(pair_codes))
    is_invalid = np.zeros(len(token_at), bool)
    is_invalid[positions[right_idx]] = ~are_compatible(
        vocabulary, left[unique_idx], right[unique_idx]
    )[pair_codes]
    return np.flatnonzero(np.logical_or.reduceat(is_invalid, offsets[:-1]))


def are_compatible(
    vocabulary: Vocabulary,
    left: np.ndarray,
    right: np.ndarray,
    rank_limit: np.ndarray | int = NO_MERGE_RANK,
) -> np.ndarray:
    """Return True for each pair whose boundary is not crossed by a merge ranked below ``rank_limit``.

    The merges that produced the two tokens are undone in reverse order. At each step, the two
    subtokens at the boundary must not be mergeable before either is consumed by another merge.
    """
    is_compatible = np.ones(len(left), bool)
    pending = np.arange(len(left))
    while len(pending):
        crosses_boundary = vocabulary.merge_ranks(left, right) < rank_limit
        is_compatible[pending[crosses_boundary]] = False
        left_rank = vocabulary.born[left]
        right_rank = vocabulary.born[right]
        latest_rank = np.maximum(left_rank, right_rank)
        keep = np.flatnonzero(~crosses_boundary & (latest_rank >= 0))
        pending = pending[keep]
        latest_rank = latest_rank[keep]
        undo_right = (right_rank >= left_rank)[keep]
        left = np.where(undo_right, left[keep], vocabulary.merges[latest_rank, 1])
        right = np.where(undo_right, vocabulary.merges[latest_rank, 0], right[keep])
        # Equal-rank merges apply left to right, so a boundary merge precedes one in the right token.
        rank_limit = latest_rank + undo_right
    return is_compatible


@lru_cache(maxsize=1)
def _build_trie(vocabulary: Vocabulary) -> tuple[pd.Index, np.ndarray]:
    """Build a trie of the tokens reachable by BPE, returning its edges and each node's token id.

    Nodes below 256 are single bytes, and edge ``i`` leads to node ``256 + i``.
    """
    left, right, _ = vocabulary.merges.T
    is_valid_merge = are_compatible(vocabulary, left, right, np.arange(len(left)))
    node_tokens = vocabulary.byte_ids.tolist()
    reachable, edges = set(node_tokens), {}
    for left_id, right_id, merged_id in vocabulary.merges[is_valid_merge].tolist():
        if left_id in reachable and right_id in reachable:
            reachable.add(merged_id)
            node, *rest = vocabulary.tokens[merged_id]
            for byte in rest:
                node = edges.setdefault((node, byte), 256 + len(edges))
            node_tokens += [NO_TOKEN] * (256 + len(edges) - len(node_tokens))
            node_tokens[node] = merged_id
    keys = pair_keys(*np.array(list(edges), np.int64).reshape(-1, 2).T)
    return pd.Index(keys), np.array(node_tokens, np.int32)


def _merge_vectorized(
    vocabulary: Vocabulary, data: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Apply exact BPE to a batch of words. Each step merges every word's leftmost lowest-rank pair."""
    token_at = np.full(len(data), NO_TOKEN, np.int32)
    starts = lengths_to_offsets(lengths)[:-1]
    tokens = positions = ranks = np.empty(0, np.int32)
    for width in range(lengths.max(initial=0), 0, -1):
        # Add words to the matrix once its width has shrunk to their length.
        new_positions = (starts[lengths == width, None] + np.arange(width)).astype(
            np.int32
        )
        new_tokens = vocabulary.byte_ids[data[new_positions]]
        new_ranks = vocabulary.merge_ranks(
            new_tokens.ravel(), np.roll(new_tokens.ravel(), -1)
        )
        tokens = np.append(tokens, new_tokens)
        positions = np.append(positions, new_positions)
        ranks = np.append(ranks, new_ranks)
        ranks[width - 1 :: width] = NO_MERGE_RANK

        best_idx = ranks.reshape(-1, width).argmin(axis=1) + np.arange(
            0, len(ranks), width
        )
        can_merge = ranks[best_idx] != NO_MERGE_RANK
        keep = np.repeat(can_merge, width)
        token_at[positions[~keep]] = tokens[~keep]
        best_idx = best_idx[can_merge]
        tokens[best_idx] = vocabulary.merges[ranks[best_idx], 2]
        keep[best_idx + 1] = False
        tokens = tokens[keep]
        positions = positions[keep]
        ranks = ranks[keep]
        best_idx = best_idx % width + np.arange(len(best_idx)) * (width - 1)
        changed_idx = np.append(best_idx - 1, best_idx)
        next_tokens = tokens.take(changed_idx + 1, mode="wrap")
        ranks[changed_idx] = vocabulary.merge_ranks(tokens[changed_idx], next_tokens)
    return token_at


def _merge_long_word(vocabulary: Vocabulary, data: np.ndarray) -> list[int]:
    """Apply exact BPE to a single word using a min-heap of candidate merges."""
    merges = _merges_by_pair(vocabulary)
    size = len(data)
    token_at = [*vocabulary.byte_ids[data].tolist(), NO_TOKEN]
    next_pos = list(range(1, size + 2))
    prev_pos = list(range(-1, size))

    def get_merge_at(pos: int) -> tuple[int, int] | None:
        return (
            merges.get((token_at[pos], token_at[next_pos[pos]])) if pos >= 0 else None
        )

    heap = sorted((merge, pos) for pos in range(size) if (merge := get_merge_at(pos)))
    while heap:
        merge, pos = heapq.heappop(heap)
        if get_merge_at(pos) == merge:
            token_at[pos], token_at[next_pos[pos]] = merge[1], NO_TOKEN
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for neighbour in (prev_pos[pos], pos):
                if merge := get_merge_at(neighbour):
                    heapq.heappush(heap, (merge, neighbour))
    return token_at[:size]


@lru_cache(maxsize=1)
def _merges_by_pair(vocabulary: Vocabulary) -> dict[tuple[int, int], tuple[int, int]]:
    merges = enumerate(vocabulary.merges.tolist())
    return {(left, right): (rank, merged) for rank, (left, right, merged) in merges}
