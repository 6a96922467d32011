"""Tests for jobs that operate across the blue and green slots."""

import pytest

from tests.helpers import (
    DELIVERY_COLUMNS,
    NOON,
    at,
    to_multiset,
    make_table_config,
    create_df,
    create_input_df,
    publish,
    rows,
)
from twinslot.jobs import publishing, restore, side_import, slot_sync
from twinslot.model import Field, LoadRefused, TableSpec
from twinslot.store import CommitConflict, Part, Store, StoredTable
from twinslot.store.public_views import (
    DEFAULT_SLOT,
    SERVED_SLOTS,
    register_public_views,
)

KEY = ["site_id", "code"]
TARGET_SCHEMA = "site_id bigint, code string, note string, _source string, _imported_at timestamp_ntz"
DELIVERY_SCHEMA = f"{DELIVERY_COLUMNS}, code string, note string"
ITEM_SPEC = TableSpec("item", (Field("code"), Field("note")), ("code",))


def seed_tables(store, tables):
    table_dfs = {
        name: create_df(store.spark, TARGET_SCHEMA, records)
        for name, records in tables.items()
    }
    return publish(store, KEY, table_dfs)


def create_delivery_df(spark, *records):
    return create_df(
        spark,
        DELIVERY_SCHEMA,
        [(n, 1, at(n), *record) for n, record in enumerate(records)],
    )


def read_table_rows(store, name):
    return rows(store.read(name).drop("_imported_at"))


@pytest.mark.parametrize("listed_sites", [0, 10])
def test_rollback_restores_previously_published_rows(
    spark, store, monkeypatch, listed_sites
):
    monkeypatch.setattr(publishing, "MAX_LISTED_VALUES", listed_sites)
    seed_tables(
        store,
        {"green.item": [(1, "a", "old"), (2, "a", "old")], "green.other": [(1, "b")]},
    )
    store.commit(store.current(), "serve green", {}, {DEFAULT_SLOT: "green"})
    for invalid_action in (
        publishing.roll_back,
        lambda store: publishing.publish_slot(store, "blue"),
    ):
        with pytest.raises(LoadRefused):
            invalid_action(store)
    register_public_views(store)
    initial_rows = rows(spark.table("public_item"))

    publishing.publish_slot(
        store, "blue", {ITEM_SPEC: create_df(spark, TARGET_SCHEMA, [(1, "a", "new")])}
    )
    published_version = publishing.publish_slot(store, "blue")
    assert rows(spark.table("public_item")) == to_multiset(
        (1, "a", "new"), (2, "a", "old")
    )
    assert spark.table("public_other").isEmpty()
    assert rows(store.read(SERVED_SLOTS)) == to_multiset(
        (1, "blue", "switched"), (2, "green", "refused")
    )

    rollback_version = publishing.roll_back(Store(spark, store.root))
    assert rows(spark.table("public_item")) == initial_rows
    assert rollback_version.table("blue.item") == published_version.table("blue.item")
    with pytest.raises(LoadRefused, match="already"):
        publishing.roll_back(store)


def test_sync_and_restore_do_not_reintroduce_rolled_back_rows(spark, store):
    valid_row = (1, "a", "good", "core")
    seed_tables(
        store, {"green.item": [valid_row], "blue.item": [(1, "a", "withdrawn", "core")]}
    )
    publishing.roll_back(store)
    slot_sync.sync_slots(store, NOON)
    restore.restore_source(
        store, ["item"], create_df(spark, "site_id bigint", [(1,)]), "core"
    )
    assert read_table_rows(store, "green.item") == to_multiset(valid_row)


def test_sync_conflicts_with_concurrent_rollback(store, monkeypatch):
    base_version = seed_tables(
        store, {"green.item": [(1, "a", "good")], "blue.item": [(1, "a", "withdrawn")]}
    )
    publishing.roll_back(store)
    mock_versions = iter([base_version, store.current()])
    monkeypatch.setattr(store, "current", lambda: next(mock_versions))
    with pytest.raises(CommitConflict):
        slot_sync.sync_slots(store, NOON)


def test_staging_keeps_provenance_columns_missing_from_published_table(spark, store):
    seed_tables(
        store, {"green.item": [(1, "a", "old", "core"), (2, "a", "old", "core")]}
    )
    legacy_schema = "site_id bigint, code string, note string"
    publish(
        store, KEY, {"blue.item": create_df(spark, legacy_schema, [(1, "a", "new")])}
    )
    with pytest.raises(LoadRefused, match="no provenance"):
        restore.restore_source(
            store, ["item"], create_df(spark, "site_id bigint", [(1,)]), "core"
        )
    slot_sync.sync_slots(store, NOON)
    assert read_table_rows(store, "green.item") == to_multiset(
        (1, "a", "new", None), (2, "a", "old", "core")
    )


def test_table_sync_failure_does_not_block_other_tables(store, tmp_path):
    base_version = seed_tables(
        store, {"blue.item": [(1, "a", "new")], "green.item": [(1, "x"), (2, "y")]}
    )
    unreadable_table = StoredTable(
        {"site_id": "bigint"}, parts=(Part(f"{tmp_path}/absent"),)
    )
    store.commit(base_version, "lose a table", {"blue.lost": unreadable_table})

    version = slot_sync.sync_slots(store, NOON)
    assert rows(store.read("green.item"), "site_id", "code") == to_multiset(
        (1, "a"), (2, "y")
    )
    assert version.table("blue.item") == base_version.table("blue.item")
    assert rows(
        store.read(slot_sync.REPORT), "site_id", "table_name", "status"
    ) == to_multiset(
        (1, "item", "success"), (2, "item", "skipped"), (None, "lost", "error")
    )
    columns = ("status", "total_rows_copied", "synced_at")
    assert rows(store.read(slot_sync.SUMMARY), *columns) == to_multiset(
        ("partial", 1, NOON)
    )
    slot_sync.sync_slots(store, NOON, ["ITEM"])
    assert rows(store.read(slot_sync.SUMMARY), "status") == to_multiset(("success",))


def test_side_import_leaves_protected_rows_and_failed_sites_unchanged(spark, store):
    existing_rows = [
        (1, "core", "old", "core"),
        (1, "nobody", "old", None),
        (1, "manual", "old", "manual"),
    ]
    seed_tables(
        store,
        {
            "green.item": [*existing_rows, (2, "waiting", "old", "side")],
            "blue.item": existing_rows,
        },
    )
    incoming_rows = [(1, code, "new") for code in ("core", "nobody", "manual", "fresh")]
    deliveries = {
        "item": create_delivery_df(
            spark, *incoming_rows, (2, "twice", "new"), (2, "twice ", "new")
        )
    }
    config_df = create_input_df(
        spark,
        "table_config",
        [make_table_config(n, "Item", side_query="q") for n in (1, 2)],
    )

    for expected_inserts in (1, 0):
        side_import.run_side_import(store, deliveries, config_df, NOON)
        new_row = (1, "fresh", "new", "side")
        assert read_table_rows(store, "green.item") == to_multiset(
            *existing_rows[:2],
            (1, "manual", "new", "manual"),
            new_row,
            (2, "waiting", "old", "side"),
        )
        assert read_table_rows(store, "blue.item") == to_multiset(
            *existing_rows, new_row
        )
        assert rows(store.read(side_import.REPORT).drop("table_name")) == to_multiset(
            (1, "success", 4, expected_inserts, 2 - expected_inserts, 2, 1),
            (2, "failed", 0, 0, 0, 0, 0),
        )
    with pytest.raises(ValueError, match="at least one"):
        side_import.run_side_import(store, deliveries, config_df, NOON, selection=[])


def test_cast_error_fails_only_affected_site(spark, store):
    int_key_schema = TARGET_SCHEMA.replace("code string", "code int")
    publish(store, KEY, {"green.item": create_df(spark, int_key_schema, [])})
    deliveries = {"item": create_delivery_df(spark, (1, "7", "x"), (2, "seven", "x"))}
    config_df = create_input_df(
        spark,
        "table_config",
        [make_table_config(n, "ITEM", side_query="q") for n in (1, 2)],
    )
    side_import.run_side_import(store, deliveries, config_df, NOON)
    assert read_table_rows(store, "blue.item") == to_multiset((1, 7, "x", "side"))
    assert rows(store.read(side_import.REPORT), "outcome") == to_multiset(
        ("success",), ("failed",)
    )


def test_side_import_creates_tables_and_appends_to_keyless_tables(spark, store):
    deliveries = {
        "keyed": create_delivery_df(spark, (1, "a", "x")),
        "keyless": create_delivery_df(spark, (1, None, "x"), (1, None, "x")),
    }
    config_df = create_input_df(
        spark,
        "table_config",
        [make_table_config(1, n, side_query="q") for n in deliveries],
    )
    version = side_import.run_side_import(
        store, deliveries, config_df, NOON, new_table_keys={"keyed": KEY}
    )
    assert read_table_rows(store, "blue.keyed") == to_multiset((1, "a", "x", "side"))
    assert store.read("green.keyless").count() == 2
    assert "blue.keyless" not in version.tables


def test_key_conflict_in_one_table_aborts_entire_site_restore(spark, store):
    staged_rows = [(site, "half", "x", "core") for site in (1, 2, 3)] + [
        (1, "unowned", "x", None)
    ]
    base_version = seed_tables(
        store,
        {
            "green.item": staged_rows,
            "blue.item": [(site, "good", "x", "core") for site in (1, 2, 3)],
            "green.other": [(2, "taken", "x", None)],
            "blue.other": [(2, "taken", "x", "core")],
        },
    )
    failed_sites_df = create_df(spark, "site_id bigint", [(1,), (2,)])
    version = restore.restore_source(store, ["item", "other"], failed_sites_df, "core")
    assert read_table_rows(store, "green.item") == to_multiset(
        (1, "good", "x", "core"), *staged_rows[1:]
    )
    assert version.table("blue.item") == base_version.table("blue.item")
    assert rows(store.read(restore.REPORT)) == to_multiset(
        (1, "item", "restored", 1, 1, 0),
        (2, "item", "abandoned", 0, 0, 0),
        (2, "other", "abandoned", 0, 0, 1),
    )
