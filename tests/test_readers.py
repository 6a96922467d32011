import pytest

from tests.helpers import to_multiset, get_executed_plan, create_df, rows
from twinslot.audit.readers import count_changes_by_stage, snapshot_views

ITEM = "site_id int, code string"
COUNT_COLUMNS = ("stage", "site_id", "row_count", "rows_differing")


@pytest.fixture
def items(spark, tmp_path):
    path = str(tmp_path / "items")
    create_df(spark, ITEM, [(1, "a"), (1, "a"), (1, None), (None, "")]).write.parquet(
        path
    )
    return path


def snapshot_query(spark, query, cache=None):
    spark.sql(query).createOrReplaceGlobalTempView("watched")
    try:
        return snapshot_views(spark, "global_temp", ["watched"], cache)
    finally:
        spark.catalog.dropGlobalTempView("watched")


def test_stage_comparison_shuffles_rows_once(spark):
    values_by_stage = {
        "before": "(1, 'x', NULL), (1, 'x', NULL), (2, 'a', 'b')",
        "after": "(1, 'x', NULL), (1, NULL, 'x'), (1, NULL, 'x'), (1, 'x', ''), (3, 'a', 'b')",
    }
    changes_df = count_changes_by_stage(
        {
            stage: snapshot_query(
                spark, f"SELECT * FROM VALUES {values_sql} AS t(site_id, stage, `a.b`)"
            )
            for stage, values_sql in values_by_stage.items()
        }
    )
    assert rows(
        changes_df, "stage", "site_id", "row_count", "rows_differing"
    ) == to_multiset(
        ("before", 1, 2, 0), ("before", 2, 1, 0), ("after", 1, 4, 3), ("after", 3, 1, 1)
    )
    plan = get_executed_plan(changes_df)
    # The second shuffle moves only per-site aggregates.
    assert "Join" not in plan and plan.count("Exchange hashpartitioning") == 2


def test_stage_comparison_supports_complex_types_and_schema_changes(spark):
    base_select = "SELECT 1 AS site_id, map('k', 0.5D) AS m, parse_json('[1]') AS v, NULL AS nothing"
    columns_by_stage = {
        "before": "7 AS code",
        "wider": "7L AS code, CAST(NULL AS string) AS note",
        "noted": "7 AS code, 'new' AS note",
        "as text": "'seven' AS code",
    }
    snapshots = {
        stage: snapshot_query(spark, f"{base_select}, {columns}")
        for stage, columns in columns_by_stage.items()
    }
    assert rows(
        count_changes_by_stage(snapshots), "stage", "rows_differing"
    ) == to_multiset(("before", 0), ("wider", 0), ("noted", 1), ("as text", 1))


def test_unchanged_view_is_snapshotted_and_scanned_once(spark, items):
    query = f"WITH item AS (SELECT * FROM parquet.`{items}`) SELECT * FROM item"
    cache = []
    changes_df = count_changes_by_stage(
        {stage: snapshot_query(spark, query, cache) for stage in ("one", "two")}
    )
    assert rows(changes_df, *COUNT_COLUMNS) == to_multiset(
        ("one", 1, 3, 0), ("one", None, 1, 0), ("two", 1, 3, 0), ("two", None, 1, 0)
    )
    plan = get_executed_plan(changes_df)
    assert (
        len(cache)
        == plan.count("FileScan")
        == plan.count("Exchange hashpartitioning")
        == 1
    )


def test_restored_view_reuses_original_snapshot(spark, items):
    base_query = f"SELECT * FROM parquet.`{items}`"
    cache = []
    queries = {
        "before": base_query,
        "changed": f"SELECT site_id, upper(code) AS code FROM ({base_query})",
        "renamed": f"SELECT site_id, code AS name FROM ({base_query})",
        "emptied": f"{base_query} WHERE site_id = 2",
        "back": base_query,
    }
    cached_snapshots = {
        stage: snapshot_query(spark, query, cache) for stage, query in queries.items()
    }
    uncached_snapshots = {
        stage: snapshot_query(spark, query) for stage, query in queries.items()
    }
    assert rows(count_changes_by_stage(cached_snapshots)) == rows(
        count_changes_by_stage(uncached_snapshots)
    )
    assert (
        len(cache)
        == get_executed_plan(count_changes_by_stage(cached_snapshots)).count("FileScan")
        == 4
    )


def test_snapshot_is_not_reused_when_source_files_change(spark, items):
    query = f"SELECT * FROM parquet.`{items}`"
    cache = []
    initial_snapshot = snapshot_query(spark, query, cache)
    create_df(spark, ITEM, [(1, None), (1, "b")]).write.parquet(items, mode="overwrite")
    changes_df = count_changes_by_stage(
        {"before": initial_snapshot, "after": snapshot_query(spark, query, cache)}
    )
    assert rows(changes_df, *COUNT_COLUMNS) == to_multiset(
        ("before", 1, 3, 0), ("before", None, 1, 0), ("after", 1, 2, 1)
    )


@pytest.mark.parametrize("value", ["uuid()", "current_timestamp()"])
def test_snapshot_is_not_reused_for_nondeterministic_view(spark, items, value):
    query = f"SELECT site_id, {value} AS value FROM parquet.`{items}`"
    cache = []
    changes_df = count_changes_by_stage(
        {stage: snapshot_query(spark, query, cache) for stage in ("one", "two")}
    )
    assert rows(changes_df.where("stage = 'two'"), "rows_differing") == to_multiset(
        (3,), (1,)
    )


def test_all_rows_differ_when_view_is_missing_from_first_stage(spark, items):
    snapshot = snapshot_query(spark, f"SELECT * FROM parquet.`{items}`")
    changes_df = count_changes_by_stage({"before": {}, "after": snapshot})
    assert rows(changes_df, *COUNT_COLUMNS) == to_multiset(
        ("after", 1, 3, 3), ("after", None, 1, 1)
    )
