import random
import zlib

import pytest

from tests.helpers import to_multiset, get_executed_plan, create_df, rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    create_docs_df,
    drop_null_ids,
    random_text,
    random_words,
)
from twinslot.llm import queries, toxicity

# Synthetic stand-ins for toxic terms.
INSULTS = ["gruzzle", "Fwip", "vexhog", "zw\xfcrch"]
LABEL_SCHEMA = "doc_id long, toxic int"


def make_text(seed):
    """Generate 60 random words, inserting two insults if the seed is a multiple of five."""
    rng = random.Random(seed)
    words = random_words(seed, 60)
    for insult in rng.sample(INSULTS, 2) if seed % 5 == 0 else ():
        words.insert(rng.randrange(60), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    docs_df = create_docs_df(
        spark, [(doc_id, make_text(doc_id)) for doc_id in range(400)] + EDGE_CASE_ROWS
    )
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    edge_case_labels = [
        (None, 1),
        (1, None),
        (2, 7),
        (5, 0),
        (-1, 0),
        (2**40, 0),
        (77_777, 1),
    ]
    return toxicity.train(
        docs_df,
        create_df(spark, LABEL_SCHEMA, labels + edge_case_labels),
        max_per_class=250,
    )


def test_classifies_unseen_documents(spark, model):
    docs_df = create_docs_df(
        spark, [(doc_id, make_text(doc_id)) for doc_id in range(400, 600)]
    )
    predictions = rows(toxicity.score(docs_df, model), "doc_id", "predicted")
    assert predictions == to_multiset(
        *((doc_id, int(doc_id % 5 == 0)) for doc_id in range(400, 600))
    )


def test_scores_edge_cases_and_does_not_truncate_long_text(spark, model):
    toxic_suffix = " ".join(make_text(seed).upper() for seed in range(0, 50, 5))
    records = [*EDGE_CASE_ROWS, (1, f"{random_text(1, 20_000)} {toxic_suffix}")]
    scores_df = toxicity.score(create_docs_df(spark, records), model)
    assert rows(scores_df, "doc_id", "predicted") == to_multiset(
        *((doc_id, int(doc_id == 1)) for doc_id, _ in drop_null_ids(records))
    )
    assert {
        collect_by_doc_id(scores_df)[doc_id].score for doc_id in (-1, 1001, 1002)
    } == {0}


def test_removes_toxic_rows_without_shuffle(spark, model):
    clean_records = [*EDGE_CASE_ROWS, (1, make_text(401)), (2, make_text(402))]
    docs_df = create_docs_df(
        spark, [*clean_records, (2, make_text(405)), (3, make_text(410))]
    )
    filtered_df = toxicity.remove_toxic(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert rows(filtered_df) == rows(
        create_docs_df(spark, drop_null_ids(clean_records))
    )
    assert "Exchange" not in get_executed_plan(filtered_df)
    assert toxicity.remove_toxic(create_docs_df(spark, []), model).isEmpty()


@pytest.mark.parametrize("records", [EDGE_CASE_ROWS[:5], []])
def test_predicts_non_toxic_when_a_training_class_is_missing(spark, records):
    docs_df = create_docs_df(spark, records)
    scores_df = toxicity.score(
        docs_df, toxicity.train(docs_df, create_df(spark, LABEL_SCHEMA, [(1003, 1)]))
    )
    assert rows(scores_df, "score", "predicted") == to_multiset(
        *[(0.0, 0)] * len(records)
    )


def test_trains_with_one_label_per_class(spark):
    docs_df = create_docs_df(spark, [(1, None), (2, "a b")])
    scores_df = toxicity.score(
        docs_df,
        toxicity.train(docs_df, create_df(spark, LABEL_SCHEMA, [(1, 1), (2, 0)])),
    )
    assert rows(scores_df, "predicted") == to_multiset((0,), (0,))


def test_held_out_accuracy_on_generated_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores_df = queries.toxicity_scores(spark, data_dir)
    labels_df = queries.table(spark, data_dir, "labels")
    held_out_rows = scores_df.join(labels_df, "doc_id").where("held_out").collect()
    assert all(zlib.crc32(str(row.doc_id).encode()) % 5 == 0 for row in held_out_rows)
    for label, min_recall in ((0, 0.98), (1, 0.85)):
        is_correct = [
            row.predicted == label for row in held_out_rows if row.toxic == label
        ]
        assert sum(is_correct) >= min_recall * len(is_correct) > 0
