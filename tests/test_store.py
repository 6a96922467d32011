from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.helpers import to_multiset, create_df, publish, rows
from twinslot.jobs.maintenance import find_unreferenced_folders
from twinslot.session import new_work_dir
from twinslot.store import CommitConflict, Store, StoredTable, versions
from twinslot.store.custom_views import refresh_views
from twinslot.store.public_views import register_public_views, find_stale_views


def items(spark, *ids):
    return create_df(
        spark, "site_id bigint, id int, _source string", [(1, n, "core") for n in ids]
    )


def test_work_dirs_are_unique_and_under_shared_checkpoint_dir(spark):
    first_dir = new_work_dir(spark, "a")
    second_dir = new_work_dir(spark, "a")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first_dir != second_dir and first_dir.startswith(checkpoint_dir)


def test_writes_are_visible_only_after_commit_and_old_versions_are_retained(
    spark, store
):
    first_version = publish(store, ["id"], {"a": items(spark, 1), "b": items(spark, 5)})
    staged_table = store.write("a", items(spark, 2))
    assert rows(store.read("a"), "id") == to_multiset((1,))

    store.commit(first_version, "load", {"a": staged_table})
    reopened_store = Store(spark, store.root)
    assert rows(reopened_store.read("a"), "id") == to_multiset((2,))
    assert rows(
        reopened_store.read("a", reopened_store.version(1)), "id"
    ) == to_multiset((1,))
    assert reopened_store.current().table("b") == first_version.table("b")
    assert find_unreferenced_folders(store, keep_versions=2) == []
    assert find_unreferenced_folders(store, keep_versions=1) == [
        first_version.table("a").parts[0].path
    ]


def test_commits_conflict_only_on_same_table(store):
    base_version = store.current()
    store.commit(base_version, "one", {"a": StoredTable({"x": "int"})})
    assert set(store.commit(base_version, "two", {"b": StoredTable({})}).tables) == {
        "a",
        "b",
    }
    with pytest.raises(CommitConflict, match=": a$"):
        store.commit(base_version, "three", {"a": StoredTable({"y": "int"})})


def test_concurrent_commits_do_not_lose_updates(spark, store):
    base_version = store.current()

    def commit(i):
        return (
            Store(spark, store.root)
            .commit(base_version, "job", {f"t{i}": StoredTable({})})
            .number
        )

    with ThreadPoolExecutor(8) as pool:
        assert sorted(pool.map(commit, range(12))) == list(range(1, 13))
    assert len(store.current().tables) == 12


def test_revert_restores_previous_version(spark, store):
    first_version = publish(store, ["id"], {"a": items(spark, 1)})
    with pytest.raises(LookupError, match="no previous version"):
        store.revert()
    reverted_version = publish(store, ["id"], {"a": items(spark, 2)})
    assert store.revert().tables == first_version.tables
    assert rows(store.read("a", reverted_version), "id") == to_multiset((2,))


def test_log_compaction_limits_part_count_and_preserves_rows(spark, store, monkeypatch):
    monkeypatch.setattr(versions, "MAX_LOG_PARTS", 3)
    for i in range(7):
        base_version = store.current()
        log_table = store.appended(
            base_version, "log", store.write("log", items(spark, i))
        )
        assert (
            len(
                store.commit(base_version, "append", {"log": log_table})
                .table("log")
                .parts
            )
            <= 3
        )
    assert rows(store.read("log"), "id") == to_multiset(*((i,) for i in range(7)))


def test_public_views_hide_provenance_and_are_pinned_to_version(spark, store):
    publish(store, ["id"], {"blue.item": items(spark, 1)})
    assert register_public_views(store) == ["public_item"]
    assert find_stale_views(store) == []

    publish(store, ["id"], {"blue.item": items(spark, 2)})
    assert rows(spark.table("public_item")) == to_multiset((1, 1))
    assert find_stale_views(store) == ["public_item"]


def test_custom_views_are_refreshed_independently(spark, store, tmp_path):
    publish(
        store, ["id"], {"blue.item": items(spark, 1), "green.item": items(spark, 2, 3)}
    )
    templates = {
        "1.sql": "CREATE VIEW typo AS SELECT nothing FROM {target_schema}.item",
        "2.sql": "CREATE VIEW command AS DROP TABLE item",
        "3.sql": "SELECT 1",
        "4.sql": "DROP VIEW IF EXISTS public.Large;\nCREATE VIEW public.Large AS\n"
        "SELECT id, '{x}' AS braces FROM {target_schema}.ITEM WHERE id > :least;\n",
        "notes.txt": "",
    }
    for name, text in templates.items():
        (tmp_path / name).write_text(text)
    outcomes = refresh_views(store, str(tmp_path), "green", parameters={"least": 2})
    assert [outcome.view_name for outcome in outcomes] == [None, None, None, "large"]
    assert all(outcome.error for outcome in outcomes[:3])
    assert rows(spark.table("large")) == to_multiset((3, "{x}"))

    refresh_views(store, str(tmp_path), parameters={"least": 0})
    assert rows(spark.table("large")) == to_multiset((1, "{x}"))
    with pytest.raises(ValueError, match="unknown slot"):
        refresh_views(store, str(tmp_path), "red")
    with pytest.raises(FileNotFoundError):
        refresh_views(store, f"{tmp_path}/absent", "blue")
