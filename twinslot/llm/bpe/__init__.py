"""Byte-level BPE encoding and decoding of a corpus, using speculative tokenization.

Greedy longest-match tokenization proposes tokens for each distinct word in a chunk of texts. A
proposal matches the BPE output if and only if every adjacent token pair does, so all pairs are
verified at once and only rejected words fall back to the slower exact merge. Neither encoding nor
decoding requires a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinslot.llm.arrays import from_lists, to_lists
from twinslot.llm.bpe.speculation import encode_texts
from twinslot.llm.bpe.vocabulary import Vocabulary
from twinslot.llm.frames import select_documents, map_batches, map_texts

__all__ = ["Vocabulary", "decode", "encode", "map_tokens"]

# Larger chunks have a higher share of duplicate words, which are encoded only once.
CHUNK_BYTES = 2 * 2**20


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``n_tokens`` and ``token_ids``.

    The ids match the ``tokenizers`` library without added special tokens. Special token strings in
    the text are encoded as their special tokens. Null or empty text produces no tokens.
    """

    def build_columns(
        _: Vocabulary, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> list:
        return [doc_ids, np.diff(offsets), to_lists(token_ids, offsets)]

    return map_tokens(
        docs,
        vocabulary,
        build_columns,
        "doc_id long, n_tokens long, token_ids array<int>",
    )


def decode(tokens: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``token_ids``, returning ``doc_id`` and ``text``.

    A null list decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8
    bytes are replaced with U+FFFD.
    """
    broadcast_vocab = tokens.sparkSession.sparkContext.broadcast(vocabulary)
    token_ids = F.array_compact(F.col("token_ids").cast("array<long>")).alias(
        "token_ids"
    )
    return map_batches(
        tokens.select(F.col("doc_id").cast("long"), token_ids),
        lambda batch: [
            batch["doc_id"],
            broadcast_vocab.value.decode(*from_lists(batch["token_ids"])),
        ],
        "doc_id long, text string",
    )


def map_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    build_columns: Callable[[Vocabulary, pa.Array, np.ndarray, np.ndarray], Sequence],
    schema: str,
) -> DataFrame:
    """Encode the documents and process the token ids in the same task, before conversion to rows.

    ``build_columns`` receives the vocabulary and each chunk's document ids, token ids and offsets.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def process_chunk(chunk: pa.RecordBatch) -> Sequence:
        return build_columns(
            broadcast_vocab.value,
            chunk["doc_id"],
            *encode_texts(broadcast_vocab.value, chunk["text"]),
        )

    return map_texts(select_documents(docs), process_chunk, schema, CHUNK_BYTES)
