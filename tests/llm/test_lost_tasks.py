"""Task retry tests for operators that write files or assign row numbers."""

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.helpers import to_multiset, create_df, rows
from tests.llm.corpus import create_docs_df, random_text
from twinslot.llm import secret_scan, training_order, warc

RECORDS = [(doc_id, random_text(doc_id)) for doc_id in range(20)]


@pytest.fixture(autouse=True)
def lose_first_attempts(spark, monkeypatch):
    """Fail the first attempt of each Arrow task after it has processed all batches."""
    df_class = type(spark.range(0))
    original_map_in_arrow = df_class.mapInArrow

    def flaky_map_in_arrow(self, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("lost on purpose")

        return original_map_in_arrow(self, fail_first_attempt, schema)

    monkeypatch.setattr(df_class, "mapInArrow", flaky_map_in_arrow)


def test_shards_contain_each_token_exactly_once(
    spark, vocabulary, tokenizer, tmp_path, shared
):
    output_dir = str(tmp_path)
    training_order.write_shards(
        create_docs_df(spark, RECORDS), vocabulary, output_dir, "test", 64, 40
    )
    layout = training_order.ShardLayout.read(output_dir)
    sequences = np.vstack(
        [ids for _, ids in training_order.iterate_sequences(output_dir)]
    )
    unshuffled = sequences[layout.permutation.forward(np.arange(layout.n_sequences))]
    stream = [
        token_id
        for _, text in RECORDS
        for token_id in (*tokenizer.encode(text).ids, 50256)
    ]
    assert unshuffled.ravel().tolist() == stream + [50256] * (-len(stream) % 64)
    assert not any(entry.is_dir() for entry in shared.iterdir())


def test_manifest_excludes_archives_from_failed_attempts(spark, tmp_path):
    pages = [(page_id, "http://a.example/", text) for page_id, text in RECORDS]
    pages = create_df(spark, "page_id long, url string, html string", pages).coalesce(2)
    manifest_df = warc.write_archives(
        pages, str(tmp_path), F.timestamp_seconds("page_id")
    )
    assert len(list(tmp_path.glob("*.warc.gz"))) == 2 * manifest_df.count()
    history_df = warc.capture_history(warc.read_archives(manifest_df))
    assert rows(history_df, "page_id", "capture_no") == to_multiset(
        *((page_id, page_id + 1) for page_id, _ in RECORDS)
    )


def test_secret_spans_map_to_correct_documents(spark):
    # The passwords are fake.
    docs = create_docs_df(
        spark, [(n, f"{' ' * n}password=k3Xw9qLz{n}") for n in range(20)]
    )
    findings_df = secret_scan.scan(docs).select("doc_id", F.inline("spans"))
    expected = to_multiset(*((n, n + len("password="), 1) for n in range(20)))
    assert rows(findings_df, "doc_id", "start", "n_repositories") == expected
