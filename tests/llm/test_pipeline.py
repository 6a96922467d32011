import pytest

import corpus_pipeline
from tests.helpers import to_multiset, create_df, rows
from tests.llm.corpus import EDGE_CASE_ROWS, create_docs_df, drop_null_ids, random_text
from twinslot.llm import bpe
from twinslot.session import materialize

CLEAN_DOCS = [(doc_id, random_text(100 + doc_id)) for doc_id in range(160)]
# The insult and the password are synthetic.
TOXIC_DOCS = [
    (doc_id, f"{random_text(doc_id)} You gruzzle!") for doc_id in range(500, 540)
]
ITEM = random_text(2000, 30)
INJECTED_DOCS = [
    (600, CLEAN_DOCS[0][1]),
    (601, f"{CLEAN_DOCS[1][1]} And more."),
    (602, f"{random_text(602, 900)} {ITEM}"),
    (603, f"{random_text(603)} password=k3Xw9qLz72"),
]


@pytest.fixture
def folder(spark, tmp_path):
    labels = [(doc_id, 0) for doc_id, _ in CLEAN_DOCS[::2]] + [
        (doc_id, 1) for doc_id, _ in TOXIC_DOCS[::2]
    ]
    create_df(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    create_df(spark, "item_id long, text string", [(1, ITEM)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_removes_only_its_target_content(spark, folder, vocabulary):
    edge_cases = drop_null_ids(EDGE_CASE_ROWS)
    redacted_row = (603, f"{random_text(603)} password=<SECRET>")
    deduped = [record for record in edge_cases[:-1] if record[1] != "one"]
    outputs = [
        edge_cases + INJECTED_DOCS,
        deduped + INJECTED_DOCS[2:],
        deduped + INJECTED_DOCS[3:],
        [*deduped, redacted_row],
    ]
    docs = materialize(
        create_docs_df(spark, CLEAN_DOCS + TOXIC_DOCS + INJECTED_DOCS + EDGE_CASE_ROWS)
    )
    *filters, (_, encode) = corpus_pipeline.STAGES
    for (name, stage), retained_rows in zip(filters, outputs, strict=True):
        docs = materialize(stage(spark, docs, folder))
        expected_df = create_docs_df(spark, CLEAN_DOCS + retained_rows)
        assert (docs.dtypes, rows(docs)) == (
            expected_df.dtypes,
            rows(expected_df),
        ), name
    decoded_df = bpe.decode(encode(spark, docs, folder), vocabulary)
    assert rows(decoded_df) == to_multiset(
        *((doc_id, text or "") for doc_id, text in CLEAN_DOCS + outputs[-1])
    )


def test_empty_input_returns_no_tokens_and_cleans_up_intermediates(
    spark, folder, shared
):
    create_docs_df(spark, []).write.parquet(f"{folder}/documents.parquet")
    tokens_df = corpus_pipeline.run(spark, folder)
    assert tokens_df.isEmpty() and "token_ids" in tokens_df.columns
    assert sum(entry.is_dir() for entry in shared.iterdir()) == 1
