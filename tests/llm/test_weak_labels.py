import numpy as np
import pytest

from tests.helpers import to_multiset, rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    create_docs_df,
    drop_null_ids,
    random_text,
    random_words,
)
from twinslot.llm import queries, weak_labels
from twinslot.llm.weak_labels import ABSTAIN, GOOD, LabelModel


def make_text(seed):
    """Generate prose or, for 3 in every 15 seeds, one of three kinds of low-quality text."""
    words = random_words(seed, 100)
    low_quality_texts = [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(sorted(words[:5] * 20)),
    ]
    return low_quality_texts[seed % 15] if seed % 15 < 3 else random_text(seed)


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    true_labels = (rng.random((50_000, 1)) < 0.75).astype(int)
    votes = np.where(rng.random((50_000, 5)) < accuracies, true_labels, 1 - true_labels)
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.priors[GOOD] == pytest.approx(0.75, abs=0.02)


def test_scores_unseen_documents_and_edge_cases(spark):
    train_df = create_docs_df(
        spark, [(doc_id, make_text(doc_id)) for doc_id in range(400)] + EDGE_CASE_ROWS
    )
    model = weak_labels.train(train_df, max_training_docs=300)
    held_out = [(doc_id, make_text(doc_id)) for doc_id in range(400, 500)]
    scores = weak_labels.score(create_docs_df(spark, held_out + EDGE_CASE_ROWS), model)
    assert rows(scores, "doc_id") == to_multiset(
        *(record[:1] for record in drop_null_ids(held_out + EDGE_CASE_ROWS))
    )
    scores = collect_by_doc_id(scores)
    assert [scores[doc_id].kept for doc_id, _ in held_out] == [
        doc_id % 15 >= 3 for doc_id, _ in held_out
    ]
    assert scores[1006].kept and {
        scores[doc_id].score for doc_id in (-1, 1001, 1002)
    } == {0}


@pytest.mark.parametrize("count", [0, 1, 60])
def test_keeps_all_documents_in_clean_corpus(spark, count):
    docs_df = create_docs_df(
        spark, [(doc_id, random_text(doc_id)) for doc_id in range(count)]
    )
    assert rows(
        weak_labels.score(docs_df, weak_labels.train(docs_df)), "kept"
    ) == to_multiset(*[(True,)] * count)


def test_accuracy_against_unseen_ground_truth_labels(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    scores_df = queries.weak_quality_scores(spark, data_dir)
    counts = rows(
        scores_df.join(queries.table(spark, data_dir, "labels"), "doc_id"),
        "quality",
        "kept",
    )
    assert (
        counts[1, False] < 0.03 * counts[1, True]
        and counts[0, True] < 0.1 * counts[0, False]
    )
