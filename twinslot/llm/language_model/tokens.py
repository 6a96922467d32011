"""Language model tokenisation: lowercase A-Z, split on ASCII whitespace and append an end token."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinslot.llm.arrays import GOLDEN_GAMMA, mix64
from twinslot.llm.frames import select_documents
from twinslot.llm.words import split_on_whitespace

END_TOKEN_HASH = GOLDEN_GAMMA
# Counts are pre-aggregated per chunk, so larger chunks reduce shuffle volume.
CHUNK_BYTES = 4 * 2**20


def with_text_hash(docs: DataFrame) -> DataFrame:
    """Return the documents with a ``text_hash`` column to distinguish rows that share an id."""
    return select_documents(docs).withColumn("text_hash", F.xxhash64("text"))


def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit token hashes and each text's offset into them."""
    words = split_on_whitespace(pc.ascii_lower(texts))
    offsets = words.offsets + np.arange(len(words.offsets))
    return np.insert(words.hashes(), words.offsets[1:], END_TOKEN_HASH), offsets


def hash_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of n-gram hashes up to ``order`` and each text's offset into it.

    Row ``n`` holds the hash of the ``n + 1`` tokens ending at each position. Each text is padded
    with an end token at position 0 as the context for its first word. Values in row ``n`` are
    invalid before position ``n``, but never depend on another text.
    """
    tokens, offsets = hash_tokens(texts)
    hashes_by_order = [np.insert(tokens, offsets[:-1], END_TOKEN_HASH)]
    offsets = offsets + np.arange(len(offsets))
    for _ in range(1, order):
        hashes_by_order.append(
            mix64(np.roll(hashes_by_order[-1], 1) * GOLDEN_GAMMA + hashes_by_order[0])
        )
        hashes_by_order[-1][offsets[:-1]] = END_TOKEN_HASH
    return np.stack(hashes_by_order), offsets
