from datetime import datetime

import pytest
from pyspark.sql.types import StructType

from tests.helpers import NOON, to_multiset, get_executed_plan, create_df, rows
from twinslot.model import LoadRefused
from twinslot.operators import delta, diff, duplicates, lookup, provenance

FEED_SCHEMA = "row_id int, extract int, code string, line int, note string"
DELIVERY_ROWS = [
    (1, 1, "a", 1, None),
    (1, 1, "a", 1, None),
    (2, 1, "a\xa0", 1, "None"),
    (3, 1, "A", 1, None),
    (4, 2, "a", 1, None),
    (5, 3, None, 1, ""),
    (6, 3, " ", 1, None),
    (7, 4, "b", None, None),
]
KEY = ["code", "line"]


@pytest.fixture
def feed(spark):
    return create_df(spark, FEED_SCHEMA, DELIVERY_ROWS)


def test_extract_key_check_trims_keys_and_deduplicates_replays(feed):
    assert rows(duplicates.check_extract_keys(feed, ["extract"], KEY)) == to_multiset(
        (1, 3, 0, 1, 1, "duplicates"),
        (2, 1, 0, 0, 0, "ok"),
        (3, 2, 1, 1, 1, "duplicates"),
        (4, 1, 1, 0, 0, "null_keys"),
    )


def test_key_validation_error_reports_duplicate_and_null_counts(feed):
    duplicates.require_valid_keys(feed.where("extract = 2"), ["extract"], KEY)
    with pytest.raises(LoadRefused, match="2 groups of duplicate keys and 2 null keys"):
        duplicates.require_valid_keys(feed, ["extract"], KEY)


def test_duplicate_conflicts_list_differing_columns(feed):
    conflicts_df = duplicates.find_duplicate_conflicts(
        feed, ["extract"], KEY, ["code", "line", "note"]
    )
    assert rows(conflicts_df, "extract", "differing_columns") == to_multiset(
        (1, "code"), (3, "code,note")
    )


def test_rejected_extract_samples_are_first_distinct_rows(feed):
    samples_df = duplicates.sample_rejected_extracts(feed, ["extract"], KEY, 2)
    assert rows(samples_df, "row_id", "sample_no", "rows_not_shown") == to_multiset(
        (1, 1, 1), (2, 2, 1), (5, 1, 0), (6, 2, 0), (7, 1, 0)
    )


def test_trimmed_key_matching_flags_inexact_matches(spark, feed):
    target_df = create_df(
        spark, "extract int, code string, line int", [(1, "a", 1), (3, "", 1)]
    )
    matched_df = lookup.match_trimmed_keys(target_df, feed, ["extract"], KEY, "row_id")
    expected = to_multiset((1, True), (2, False), (5, False), (6, False))
    assert rows(matched_df, "row_id", "exact_match") == expected


def test_diffs_distinguish_null_from_empty_string(spark):
    schema = "id int, a string, b int"
    before_df = create_df(spark, schema, [(1, None, 1), (2, None, 1), (3, "x", 1)])
    after_df = create_df(spark, schema, [(1, None, 1), (2, "", 1), (4, None, None)])
    assert rows(diff.diff_rows(before_df, after_df, ["id"], ["a", "b"])) == to_multiset(
        (2, "changed", "a"), (3, "removed", None), (4, "added", None)
    )
    assert rows(
        diff.diff_values(before_df, after_df, ["id"], ["a", "b"])
    ) == to_multiset(
        (2, "a", "changed", None, "", 1), (4, "*", "absent", None, None, None)
    )


def test_schema_alignment_ignores_case_fills_missing_and_drops_extra_columns(spark):
    incoming_df = create_df(spark, "Extra int, NAME string, Id string", [(0, "a", "7")])
    aligned_df = provenance.align_to_schema(
        incoming_df, StructType.fromDDL("id int, name string, note string")
    )
    assert [row.asDict() for row in aligned_df.collect()] == [
        {"id": 7, "name": "a", "note": None}
    ]


@pytest.mark.parametrize("names", [["a b", "c"], ["1a", "c"], ["Id", "ID"]])
def test_unsafe_column_names_are_rejected(spark, names):
    with pytest.raises(ValueError, match="unsafe or repeated"):
        provenance.with_safe_names(create_df(spark, "a int, b int", []).toDF(*names))


def test_ensure_provenance_adds_only_missing_columns(spark):
    df = create_df(spark, "id int, _source string", [(1, None)])
    assert rows(provenance.ensure_provenance(df, "core", NOON)) == to_multiset(
        (1, None, NOON)
    )


def test_delta_filter_is_inclusive_and_pushed_down(spark, tmp_path):
    records = [
        (1, "20260216", datetime(2026, 2, 17)),
        (2, "20260217", datetime(2026, 2, 16, 23, 59)),
        (3, None, None),
    ]
    create_df(spark, "id int, day string, time timestamp_ntz", records).write.parquet(
        f"{tmp_path}/t"
    )
    df = spark.read.parquet(f"{tmp_path}/t")

    def filter_since(start, *columns):
        return df.where(delta.changed_since(df, columns, delta.delta_start_date(start)))

    start = "2026-02-17T23:30:00-05:00"
    assert rows(filter_since(start, "day"), "id") == to_multiset((2,))
    assert rows(filter_since(start, "time"), "id") == to_multiset((1,))
    assert rows(filter_since(start, "day", "time"), "id") == to_multiset((1,), (2,))
    assert filter_since(None, "day").count() == 3
    assert "GreaterThanOrEqual(day,20260217)" in get_executed_plan(
        filter_since(start, "day")
    )
