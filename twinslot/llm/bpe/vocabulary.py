"""A byte-level BPE vocabulary, with the lookup tables that encoding needs."""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from twinslot.llm.arrays import from_binaries, to_binaries

NO_MERGE_RANK = np.iinfo(np.int32).max

# Bytes that map to themselves in a byte-level vocabulary. The rest are escaped from U+0100 up.
_PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """BPE tokens by id, merges by rank as (left, right, merged) ids, and special token ids."""

    tokens: list[bytes]
    merges: np.ndarray
    specials: dict[bytes, int]

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a ``tokenizers`` JSON file. Raise ``ValueError`` if not plain byte-level BPE."""
        spec = json.loads(Path(path).read_text("utf-8"))
        _require_byte_level(spec)
        escaped_bytes = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
        unescape = {256 + i: byte for i, byte in enumerate(escaped_bytes)}
        special_tokens = {
            added["content"].encode(): added["id"] for added in spec["added_tokens"]
        }
        ids = spec["model"]["vocab"]
        id_to_token = {token_id: token for token, token_id in special_tokens.items()}
        for token, token_id in ids.items():
            if token_id not in id_to_token:
                id_to_token[token_id] = token.translate(unescape).encode("latin-1")
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        )
        merges = np.array(
            [(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int32
        ).reshape(-1, 3)
        vocabulary = cls(
            [id_to_token.get(i, b"") for i in range(max(id_to_token) + 1)],
            merges,
            special_tokens,
        )
        ranks = np.arange(len(merges))
        token_ranks = vocabulary.born[merges]
        if (token_ranks[:, 2] != ranks).any() or (
            token_ranks[:, :2] >= ranks[:, None]
        ).any():
            raise ValueError(
                "each token must be made by one merge, from tokens made earlier"
            )
        return vocabulary

    @cached_property
    def born(self) -> np.ndarray:
        """The rank of the merge that produces each token, or -1 if there is none."""
        ranks = np.full(len(self.tokens), -1, np.int32)
        ranks[self.merges[:, 2]] = np.arange(len(self.merges))
        return ranks

    @cached_property
    def byte_ids(self) -> np.ndarray:
        ids = {
            token: token_id
            for token_id, token in enumerate(self.tokens)
            if len(token) == 1
        }
        return np.array([ids[bytes([byte])] for byte in range(256)], np.int32)

    def merge_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or ``NO_MERGE_RANK`` if it has none."""
        return (
            self._pairs.get_indexer(pair_keys(left, right)).astype(np.int32)
            & NO_MERGE_RANK
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode each sequence of token ids into text."""
        lookup_ids = np.where(
            (ids >= 0) & (ids < len(self.tokens)), ids, len(self.tokens)
        )
        data, token_offsets = from_binaries(self._token_bytes.take(lookup_ids))
        texts = to_binaries(data, token_offsets[offsets]).to_pylist()
        return [text.decode(errors="replace") for text in texts]

    @cached_property
    def _pairs(self) -> pd.Index:
        return pd.Index(pair_keys(self.merges[:, 0], self.merges[:, 1]))

    @cached_property
    def _token_bytes(self) -> pa.Array:
        return pa.array([*self.tokens, b""], pa.large_binary())


def pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a unique key per pair. The multiplier exceeds every id and spreads the hashes."""
    return left.astype(np.int64) * 2_654_435_761 + right


def _require_byte_level(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    affixes = ("continuing_subword_prefix", "end_of_word_suffix")
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in ("dropout", "ignore_merges", *affixes))
        or any(
            added.get(option)
            for added in spec["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE without a normalizer is supported")
