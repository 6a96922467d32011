import pytest
from pyspark.sql import functions as F

from tests.helpers import rows
from twinslot.llm.sampling import sample_by_hash


@pytest.mark.parametrize(
    ("n_rows", "n_stated", "doc_id"),
    [
        (5000, 5000, "id"),
        (5000, 500_000, "id"),
        (5000, 5000, "least(id, 200)"),
        (7, 7, "id"),
        (0, 0, "id"),
    ],
)
def test_hash_sample_matches_full_sort(spark, n_rows, n_stated, doc_id):
    df = spark.range(n_rows).selectExpr(f"{doc_id} AS doc_id", "id")
    expected_df = df.orderBy(F.xxhash64("doc_id"), "id").limit(50)
    assert rows(sample_by_hash(df, 50, n_stated)) == rows(expected_df)
