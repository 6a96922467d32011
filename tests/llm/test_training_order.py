import zlib

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, create_docs_df, drop_null_ids, random_text
from twinslot.llm.feistel import FeistelPermutation
from twinslot.llm.training_order import (
    ShardLayout,
    iterate_sequences,
    read_sequences,
    write_shards,
)

RECORDS = [
    (doc_id, random_text(doc_id, 7 * doc_id)) for doc_id in range(40)
] + EDGE_CASE_ROWS
SHARD_OPTIONS = {"key": "test", "sequence_length": 256, "shard_sequences": 300}


def read_all(shard_dir, first_slot=0):
    return np.vstack(
        [token_ids for _, token_ids in iterate_sequences(shard_dir, first_slot)]
    )


@pytest.fixture(scope="module")
def written(spark, vocabulary, tmp_path_factory):
    shard_dir = str(tmp_path_factory.mktemp("shards"))
    return shard_dir, sorted(
        write_shards(
            create_docs_df(spark, RECORDS), vocabulary, shard_dir, **SHARD_OPTIONS
        ).collect()
    )


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1000, 65_537])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, "key")
    values = np.arange(size)
    slots = permutation.forward(values)
    assert (np.sort(slots) == values).all() and (
        permutation.backward(slots) == values
    ).all()


def test_permutations_are_uncorrelated_with_input_and_each_other():
    values = np.arange(10_000)
    slots_a, slots_b = (FeistelPermutation(10**15, key).forward(values) for key in "ab")
    assert (
        np.abs(
            np.corrcoef([values, slots_a, slots_b, np.roll(slots_a, 1)]) - np.eye(4)
        ).max()
        < 0.05
    )


def test_shards_contain_full_token_stream_in_permuted_order(written, tokenizer):
    shard_dir, index = written
    texts = (
        text or ""
        for _, text in sorted(drop_null_ids(RECORDS), key=lambda record: record[0])
    )
    token_stream = [
        token_id for text in texts for token_id in (*tokenizer.encode(text).ids, 50256)
    ]
    layout = ShardLayout.read(shard_dir)
    sequences = read_all(shard_dir)
    in_stream_order = sequences[
        layout.permutation.forward(np.arange(layout.n_sequences))
    ]
    assert in_stream_order.ravel().tolist() == token_stream + [50256] * (
        -len(token_stream) % 256
    )
    assert layout.n_shards > 1 and sum(row.n_tokens for row in index) == len(
        token_stream
    )
    assert [(row.shard, row.byte_offset, row.crc32) for row in index] == [
        (slot // 300, slot % 300 * 512, zlib.crc32(token_ids))
        for slot, token_ids in enumerate(sequences)
    ]


def test_reading_resumes_at_any_slot(spark, written):
    shard_dir, _ = written
    expected = read_all(shard_dir)[299:]
    assert (read_all(shard_dir, 299) == expected).all()
    assert [
        token_ids
        for _, token_ids in sorted(read_sequences(spark, shard_dir, 299).collect())
    ] == expected.tolist()


def test_shards_are_independent_of_input_order_and_partitioning(
    spark, vocabulary, written, tmp_path
):
    write_shards(
        create_docs_df(spark, RECORDS[::-1]).repartition(3),
        vocabulary,
        str(tmp_path),
        **SHARD_OPTIONS,
    )
    assert (read_all(str(tmp_path)) == read_all(written[0])).all()


def test_empty_input_writes_manifest_that_prevents_overwrite(
    spark, vocabulary, tmp_path
):
    assert write_shards(
        create_docs_df(spark, []), vocabulary, str(tmp_path), **SHARD_OPTIONS
    ).isEmpty()
    assert read_sequences(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_shards(
            create_docs_df(spark, RECORDS), vocabulary, str(tmp_path), **SHARD_OPTIONS
        )
