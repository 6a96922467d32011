import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.helpers import rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    create_docs_df,
    drop_null_ids,
    random_text,
    split,
    random_words,
)
from twinslot.llm import language_model, queries
from twinslot.llm.arrays import mix64
from twinslot.llm.language_model import bloom, unigrams

END_TOKEN = ""
PHRASES = [" ".join(random_words(seed, 4)) for seed in range(60)]
TRAINING_DOCS = [
    (n, " ".join(random.Random(n).choices(PHRASES, k=20))) for n in range(100)
]


def tokens(text):
    return [*split(text, lower=True), END_TOKEN]


def assert_exact_baseline(scores, train_records, records):
    counts = Counter(
        token for _, text in drop_null_ids(train_records) for token in tokens(text)
    )
    total = counts.total() + len(counts) + 1
    assert set(scores) == {doc_id for doc_id, _ in drop_null_ids(records)}
    for doc_id, text in drop_null_ids(records):
        token_counts = [counts[token] for token in tokens(text)]
        assert scores[doc_id].n_known == sum(map(bool, token_counts))
        assert scores[doc_id].base_score == pytest.approx(
            sum(math.log10((count + 1) / total) for count in token_counts)
        )


@pytest.mark.parametrize("max_frequent", [0, 50, 10**6])
def test_unigram_baseline_is_exact_regardless_of_broadcast_size(spark, max_frequent):
    train_records = TRAINING_DOCS + EDGE_CASE_ROWS[-3:]
    model = unigrams.train(create_docs_df(spark, train_records), max_frequent)
    assert len(model.frequent) <= max_frequent
    assert_exact_baseline(
        collect_by_doc_id(unigrams.score(create_docs_df(spark, EDGE_CASE_ROWS), model)),
        train_records,
        EDGE_CASE_ROWS,
    )


def test_bloom_filter_never_underestimates_and_rarely_overestimates(spark):
    keys = mix64(np.arange(40_000))
    counts = np.append(20_000 // np.arange(1, 20_001), [0] * 20_000)
    batches = (
        bloom.count_by_shard(chunk, 5, 1)
        for chunk in np.array_split(np.repeat(keys, counts), 2)
    )
    counts_df = spark.createDataFrame(
        [row for batch in batches for row in batch.to_pylist()], bloom.COUNTS_SCHEMA
    )
    levels = bloom.FrequencyFilter.of(
        bloom.build_shards(counts_df).toArrow(), 5
    ).levels(keys)
    exact_levels = np.searchsorted(bloom.COUNT_THRESHOLDS, counts, "right")
    assert (levels >= exact_levels).all() and (levels > exact_levels).mean() < 0.05
    assert np.allclose(bloom.COUNT_ESTIMATES[exact_levels], counts, rtol=0.25)


@pytest.mark.parametrize("order", [2, 3])
def test_scores_approximate_reference_with_and_without_broadcast(
    spark, order, monkeypatch
):
    monkeypatch.setattr(language_model, "SHARD_TEXT_BYTES", 2000)
    monkeypatch.setattr(language_model, "CHUNK_BYTES", 100_000)
    counts = Counter()
    for _, text in TRAINING_DOCS:
        sequence = [END_TOKEN, *tokens(text)]
        counts.update(
            (*sequence[i - n : i + 1],)
            for i in range(1, len(sequence))
            for n in range(min(order, i + 1))
        )
    total = sum(count + 1 for ngram, count in counts.items() if len(ngram) == 1) + 1

    def reference_score(text):
        sequence, score = [END_TOKEN, *tokens(text)], 0
        for i in range(1, len(sequence)):
            prob = (counts[sequence[i],] + 1) / total
            for ngram in (
                (*sequence[i - n : i + 1],) for n in range(1, min(order, i + 1))
            ):
                weight = 0.5 / (counts[ngram[:-1]] + 20)
                prob = weight * counts[ngram] + (1 - weight * counts[ngram[:-1]]) * prob
            score += math.log10(prob)
        return score

    fluent_text = " ".join(PHRASES)
    eval_records = [
        (1, fluent_text),
        (2, " ".join(sorted(fluent_text.split()))),
        (3, random_text(999, 240)),
    ]
    model = language_model.train(
        create_docs_df(spark, TRAINING_DOCS), order, shard_text_bytes=2000
    )
    docs = create_docs_df(spark, eval_records + EDGE_CASE_ROWS)
    scores = language_model.score(docs, model)
    assert rows(scores) == rows(
        language_model.score(docs, model, max_broadcast_bytes=0)
    )
    scores = collect_by_doc_id(scores)
    assert [scores[doc_id].score for doc_id, _ in eval_records] == pytest.approx(
        [reference_score(text) for _, text in eval_records], rel=0.05
    )
    assert 0 > scores[1].score > scores[2].score > scores[3].score
    assert [scores[doc_id].n_tokens for doc_id in (-1, 1001, 1003, 1006)] == [
        1,
        1,
        2,
        60_001,
    ]


@pytest.mark.parametrize("records", [EDGE_CASE_ROWS[:4], []])
def test_model_trained_on_empty_corpus_scores_zero(spark, records):
    empty_df = create_docs_df(spark, [])
    docs = create_docs_df(spark, records)
    scores = language_model.score(docs, language_model.train(empty_df)).select("score")
    scores = scores.union(
        unigrams.score(docs, unigrams.train(empty_df)).select("base_score")
    )
    assert [score for (score,) in scores.collect()] == [0] * 2 * len(records)


def test_scores_match_reference_on_generated_data(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    records = (
        queries.table(spark, sf_dir, "documents").select("doc_id", "text").collect()
    )
    train_records = [
        row for row in records if zlib.crc32(str(row.doc_id).encode()) % 7 != 2
    ]
    scores = collect_by_doc_id(queries.language_model_scores(spark, sf_dir))
    assert_exact_baseline(scores, train_records, records)
    assert scores[0].train_tokens == sum(len(tokens(text)) for _, text in train_records)
    held_out = [row for row in scores.values() if row.held_out]
    assert len(held_out) == len(records) - len(train_records)
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)
