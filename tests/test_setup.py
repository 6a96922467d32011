import pytest

from tests.helpers import (
    NOON,
    at,
    to_multiset,
    make_table_config,
    create_input_df,
    make_poll,
    rows,
)
from twinslot.jobs import configure, discovery, table_setup
from twinslot.plans.configuration import CONFIG_TABLE
from twinslot.plans.structure import FINGERPRINT_COLUMNS
from twinslot.store import CommitConflict


def create_table_defs_df(spark, *definitions):
    records = [
        (n, 1, name, at(n), definition, "ID")
        for n, (name, definition) in enumerate(definitions)
    ]
    return create_input_df(spark, "table_defs", records)


def test_setup_creates_table_once_and_blocks_on_schema_drift(spark, store):
    catalog_df = create_input_df(spark, "column_catalog", [])
    pending_configs = [
        make_table_config(1, name, setup_status="pending") for name in "ABC"
    ]
    config_df = create_input_df(spark, "table_config", pending_configs)
    table_defs_df = create_table_defs_df(
        spark, ("a", "id int(9), amount dec(7,2)"), ("b", "id raw")
    )

    table_setup.run_setup(store, config_df, table_defs_df, catalog_df, at(1), ["green"])
    columns = ("table_name", "setup_status", "primary_key", "updated_at")
    assert rows(store.read(CONFIG_TABLE), *columns) == to_multiset(
        ("A", "ready", "ID", at(1)),
        ("B", "pending", "", NOON),
        ("C", "pending", "", NOON),
    )
    assert rows(store.read(table_setup.SUMMARY)) == to_multiset((1, 1, 1, 0, 2))
    created_table = table_setup.get_created_table(store, 1, "A", "green")
    assert created_table.key == ("id",)
    assert store.read(created_table).isEmpty()
    assert store.read(created_table).dtypes == [
        ("id", "bigint"),
        ("amount", "decimal(7,2)"),
        ("_source", "string"),
        ("_imported_at", "timestamp_ntz"),
    ]
    with pytest.raises(LookupError):
        table_setup.get_created_table(store, 1, "A", "blue")

    table_setup.run_setup(
        store, store.read(CONFIG_TABLE), table_defs_df, catalog_df, at(2)
    )
    assert rows(
        store.read(table_setup.OUTCOMES).where("created"), "target_slot"
    ) == to_multiset(("blue",))
    assert store.read(table_setup.SCHEMAS).count() == 8

    baseline_fingerprints = rows(
        store.read(CONFIG_TABLE), "table_name", *FINGERPRINT_COLUMNS
    )
    drifted_defs_df = create_table_defs_df(spark, ("a", "id bigint, amount dec(7,2)"))
    table_setup.run_setup(
        store, store.read(CONFIG_TABLE), drifted_defs_df, catalog_df, at(3), ["blue"]
    )
    outcome_df = store.read(table_setup.OUTCOMES).where("table_name = 'A'")
    assert rows(outcome_df, "outcome", "api_changed", "local_changed") == to_multiset(
        ("blocked", True, False)
    )
    assert rows(
        store.read(CONFIG_TABLE).where("setup_status = 'blocked'"), "table_name"
    ) == to_multiset(("A",))
    assert (
        rows(store.read(CONFIG_TABLE), "table_name", *FINGERPRINT_COLUMNS)
        == baseline_fingerprints
    )


def test_discovery_adds_table_once_and_preserves_existing_config(spark, store):
    polls_df = create_input_df(
        spark, "status_polls", [make_poll(1, {"status": [{"name": n} for n in "abc"]})]
    )
    config_df = create_input_df(
        spark, "table_config", [make_table_config(1, "a", enabled=False)]
    )

    def discover(config_df, requested_tables):
        discovery.run_discovery(store, polls_df, config_df, at(1), requested_tables)
        return dict(
            store.read(discovery.REPORT).select("table_name", "state").collect()
        )

    expected_states = {"A": "known", "B": "added", "C": "not_added", "Z": "not_offered"}
    assert discover(config_df, [" b", "B", "z", ""]) == expected_states
    assert discover(store.read(CONFIG_TABLE), ["b", "z"]) == {
        **expected_states,
        "B": "known",
    }
    assert discover(store.read(CONFIG_TABLE), None) == {
        "A": "known",
        "B": "known",
        "C": "added",
    }
    assert rows(
        store.read(CONFIG_TABLE), "table_name", "enabled", "setup_status"
    ) == to_multiset(
        ("a", False, "ready"), ("B", True, "pending"), ("C", True, "pending")
    )


def test_config_edits_affect_only_named_tables_ignoring_case(spark):
    table_configs = [
        make_table_config(1, "a", delta="day"),
        make_table_config(2, "old table"),
        make_table_config(3, "A"),
    ]
    config_df = create_input_df(spark, "table_config", table_configs)
    columns = (
        "site_id",
        "table_name",
        "enabled",
        "delta",
        "setup_status",
        "updated_at",
    )
    initial_rows = rows(config_df, *columns)

    updated_df = configure.update_tables(
        config_df, [" A"], {"enabled": False}, at(1), sites=[1, 2]
    )
    assert rows(updated_df, *columns) - initial_rows == to_multiset(
        (1, "a", False, "day", "ready", at(1))
    )
    extended_df = configure.add_tables(config_df, ["a", "A"], at(1))
    assert rows(extended_df, *columns) == initial_rows + to_multiset(
        (2, "A", True, "", "pending", at(1))
    )
    assert rows(
        configure.remove_tables(config_df, ["Old Table"]), "site_id"
    ) == to_multiset((1,), (3,))
    with pytest.raises(ValueError, match="not usable"):
        configure.add_tables(config_df, ["a; b"], at(1))


def test_concurrent_config_edit_raises_commit_conflict(spark, store):
    base_version = store.current()
    config_df = create_input_df(spark, "table_config", [])
    configure.save_config(
        store, base_version, configure.add_tables(config_df, ["a"], NOON, sites=[1])
    )
    with pytest.raises(CommitConflict):
        configure.save_config(
            store, base_version, configure.add_tables(config_df, ["b"], NOON, sites=[1])
        )
    assert rows(store.read(CONFIG_TABLE), "site_id", "table_name") == to_multiset(
        (1, "A")
    )
