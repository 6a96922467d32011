import hashlib
import os
import struct

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import to_multiset, create_df, rows
from tests.llm.corpus import EDGE_CASE_ROWS, create_docs_df, drop_null_ids, random_words
from twinslot.llm import bpe, queries
from twinslot.llm.arrays import from_binaries
from twinslot.llm.bpe.speculation import (
    NO_TOKEN,
    encode_texts,
    find_rejected_words,
    propose_greedy_tokens,
)

PIECES = [
    "'",
    "s",
    "re",
    "ll",
    " ",
    "\n",
    "\xa0",
    "\x85",
    "7",
    "aaa",
    "=" * 70,
    "<|endoftext|>",
    "<|",
]
TEXTS = st.lists(st.sampled_from(PIECES) | st.text(max_size=4), max_size=12).map(
    "".join
)


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=150, deadline=None, database=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=6))
def test_encoding_matches_reference_and_round_trips(vocabulary, tokenizer, texts):
    ids, offsets = encode_texts(vocabulary, pa.array(texts, pa.string()))
    ids_per_text = [part.tolist() for part in np.split(ids, offsets[1:-1])]
    assert ids_per_text == [reference_token_ids(tokenizer, text) for text in texts]
    assert vocabulary.decode(ids, offsets) == texts


def test_verification_rejects_exactly_the_incorrect_proposals(vocabulary, tokenizer):
    samples = [f" {word}" for word in random_words(1, 2000)] + [
        "a" * n for n in range(1, 300, 7)
    ]
    data, offsets = from_binaries(pa.array(samples))
    token_by_pos = propose_greedy_tokens(vocabulary, data, offsets)
    proposals = (
        part[part != NO_TOKEN].tolist()
        for part in np.split(token_by_pos, offsets[1:-1])
    )
    mismatches = [
        i
        for i, ids in enumerate(proposals)
        if ids != reference_token_ids(tokenizer, samples[i])
    ]
    assert 0 < len(mismatches) < len(samples)
    assert find_rejected_words(vocabulary, token_by_pos, offsets).tolist() == mismatches


@pytest.mark.parametrize("records", [EDGE_CASE_ROWS, []])
def test_round_trips_edge_cases_and_empty_input(spark, vocabulary, tokenizer, records):
    tokens_df = bpe.encode(create_docs_df(spark, records), vocabulary)
    expected = sorted(
        (doc_id, reference_token_ids(tokenizer, text))
        for doc_id, text in drop_null_ids(records)
    )
    assert sorted(map(tuple, tokens_df.drop("n_tokens").collect())) == expected
    assert rows(bpe.decode(tokens_df, vocabulary)) == to_multiset(
        *((doc_id, text or "") for doc_id, text in drop_null_ids(records))
    )


def test_decodes_invalid_token_ids_like_reference(spark, vocabulary, tokenizer):
    partial_ids = reference_token_ids(tokenizer, "\N{GRINNING FACE}")[:1]
    records = [(1, None), (2, [64, None, 99_999, -1, 65]), (3, partial_ids)]
    decoded_df = bpe.decode(
        create_df(spark, "doc_id long, token_ids array<int>", records), vocabulary
    )
    assert rows(decoded_df) == to_multiset(
        (1, ""), (2, "ab"), (3, tokenizer.decode(partial_ids))
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.load(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_digests_match_reference_on_generated_data(spark, data_root, tokenizer):
    sf_dir, expected = str(data_root / "sf0.01"), []
    for doc in queries.table(spark, sf_dir, "documents").collect():
        ids = reference_token_ids(tokenizer, doc.text)
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, False).encode(),
        )
        expected.append(
            (doc.doc_id, len(ids), *(hashlib.sha256(p).hexdigest() for p in payloads))
        )
    assert rows(queries.bpe_round_trip(spark, sf_dir)) == to_multiset(*expected)
