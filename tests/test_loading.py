import os

import pytest

from tests.helpers import (
    DELIVERY_COLUMNS,
    NOON,
    at,
    to_multiset,
    get_executed_plan,
    create_df,
    publish,
    rows,
)
from twinslot.jobs import loading, maintenance
from twinslot.model import LoadRefused
from twinslot.operators import lookup
from twinslot.operators.delivery import Delivery
from twinslot.operators.merge import UPSERT, MergeRule, merge, get_affected_rows
from twinslot.store import versions

KEY = ["site_id", "code"]
TARGET_SCHEMA = "site_id bigint, code string, amount int, _source string, _imported_at timestamp_ntz"
DELIVERY_SCHEMA = f"{DELIVERY_COLUMNS}, CODE string, amount int"


def make_delivery(spark, *records):
    numbered_rows = [
        (index, 1, at(index), 1, *record) for index, record in enumerate(records)
    ]
    return Delivery(
        create_df(spark, DELIVERY_SCHEMA, numbered_rows + numbered_rows[:1]),
        "side",
        NOON,
    )


@pytest.fixture(autouse=True)
def first_version(spark, store):
    initial_rows = [(1, "A", 1, "core", None), (1, "B", 2, None, None)]
    return publish(store, KEY, {"item": create_df(spark, TARGET_SCHEMA, initial_rows)})


@pytest.mark.parametrize("load", [loading.merge_delivery, loading.patch_delivery])
def test_load_publishes_table_rejected_rows_and_counts(
    spark, store, first_version, load
):
    load(
        store, "item", make_delivery(spark, ("A", 5), ("A", None), ("C", 3), (None, 9))
    )
    assert rows(store.read("item")) == to_multiset(
        (1, "A", None, "core", NOON), (1, "B", 2, None, None), (1, "C", 3, "side", NOON)
    )
    assert rows(store.read("rejected.item"), "amount") == to_multiset((9,))
    assert rows(loading.get_load_counts(store, "item")) == to_multiset((1, 1, 1, 0))
    assert rows(store.read("item", first_version), "amount") == to_multiset((1,), (2,))


def test_strict_load_fails_before_writing(spark, store, tmp_path):
    files_before = os.listdir(tmp_path / "store" / "data")
    with pytest.raises(LoadRefused, match="1 groups"):
        loading.merge_delivery(
            store, "item", make_delivery(spark, ("A", 1), ("A ", 2)), strict=True
        )
    assert os.listdir(tmp_path / "store" / "data") == files_before


def test_patches_are_compacted_without_rewriting_base_table(
    spark, store, first_version, monkeypatch
):
    monkeypatch.setattr(versions, "MAX_PATCHES", 2)
    base_parts = first_version.table("item").parts
    for amount, patch_count in [(7, 1), (5, 2), (6, 1), (8, 2), (4, 1)]:
        table = loading.patch_delivery(
            store, "item", make_delivery(spark, ("A", amount))
        ).table("item")
        assert (len(table.patches), table.parts) == (patch_count, base_parts)
        assert rows(store.read("item"), "code", "amount") == to_multiset(
            ("A", amount), ("B", 2)
        )
    assert not maintenance.compact(store).table("item").patches
    assert rows(store.read("item"), "code", "amount") == to_multiset(("A", 4), ("B", 2))


@pytest.mark.parametrize("load", [loading.merge_delivery, loading.patch_delivery])
def test_patch_and_rewrite_produce_same_reports(spark, store, load):
    load(
        store,
        "item",
        make_delivery(spark, ("A", 5), ("C", 3)),
        MergeRule(protected_source="core"),
    )
    assert rows(loading.get_load_counts(store, "item")) == to_multiset((1, 1, 0, 1))
    assert rows(store.read("loaded.item")) == to_multiset(
        (1, "C", 3, "side", NOON, "insert")
    )
    assert rows(store.read("skipped.item")) == to_multiset((1, "A", "skipped"))


def test_patch_prunes_value_columns_from_target_scan(spark, store):
    target_df = store.read("item")
    rule = MergeRule(protected_source="core")
    plan = get_executed_plan(
        get_affected_rows(
            target_df, create_df(spark, TARGET_SCHEMA, [(1, "A", 8)]), KEY, rule
        )
    )
    assert "ReadSchema: struct<site_id:bigint,code:string,_source:string>" in plan


def test_key_deleted_by_patch_can_be_reinserted(spark, store, first_version):
    target_df = store.read("item")
    table, _ = loading.write_replacement_patch(
        store,
        "item",
        first_version.table("item"),
        target_df,
        target_df.where("code = 'B'"),
    )
    store.commit(first_version, "drop", {"item": table})
    assert rows(store.read("item"), "code") == to_multiset(("B",))
    loading.insert_if_absent(store, "item", make_delivery(spark, ("A", 7)))
    assert rows(store.read("item"), "code", "amount") == to_multiset(("A", 7), ("B", 2))


@pytest.mark.parametrize("listed_values", [0, 10])
def test_small_patch_upserts_into_large_table(spark, store, monkeypatch, listed_values):
    monkeypatch.setattr(lookup, "MAX_LISTED_VALUES", listed_values)
    large_df = spark.range(100_000).selectExpr(
        "id site_id", "'A' code", "0 amount", "'core' _source"
    )
    publish(store, KEY, {"item": large_df})
    loading.patch_delivery(store, "item", make_delivery(spark, ("A", 5), ("C", 3)))
    assert store.read("item").count() == 100_001
    patched_df = store.read("item").where("amount > 0")
    assert rows(patched_df) == to_multiset((1, "A", 5, "core"), (1, "C", 3, "side"))


def test_merge_preserves_bucketing_and_avoids_target_shuffle(spark, store):
    maintenance.bucket_by_key(store, "item", 3)
    table = loading.merge_delivery(store, "item", make_delivery(spark, ("C", 3))).table(
        "item"
    )
    target_df = store.read(table)
    incoming_df = table.colocated(
        create_df(spark, TARGET_SCHEMA, [(1, "A", 8), (1, "C", 9)])
    )
    merged_df = merge(target_df, incoming_df, KEY)
    assert rows(merged_df, "code", "amount") == to_multiset(
        ("A", 8), ("B", 2), ("C", 9)
    )
    assert get_executed_plan(merged_df).count("Exchange hashpartitioning") == 1
    assert not [entry for entry in spark.catalog.listTables() if not entry.isTemporary]


def test_bucketed_table_rewrites_produce_one_file_per_bucket(spark, store):
    maintenance.bucket_by_key(store, "item", 3)
    delivery = make_delivery(spark, *((f"N{index}", index) for index in range(200)))

    def patch_and_compact():
        loading.patch_delivery(store, "item", delivery)
        maintenance.compact(store, ["item"])

    for rewrite in (
        lambda: loading.merge_deliveries(
            store, "item", [(delivery, UPSERT), (delivery, UPSERT)]
        ),
        lambda: loading.merge_delivery(
            store, "item", delivery, MergeRule(insert_new=False)
        ),
        patch_and_compact,
    ):
        rewrite()
        assert (len(store.read("item").inputFiles()), store.read("item").count()) == (
            3,
            202,
        )


def test_insert_if_absent_is_idempotent(spark, store):
    delivery = make_delivery(spark, (" a", 7), ("c ", 3), ("C", 4), (" ", 5))
    loading.insert_if_absent(store, "item", delivery)
    assert rows(store.read("loaded.item"), "code", "amount") == to_multiset(("C", 3))
    loading.insert_if_absent(store, "item", delivery)
    assert store.read("loaded.item").isEmpty()
    assert rows(store.read("item"), "amount") == to_multiset((1,), (2,), (3,))


def test_append_drops_only_replayed_rows(spark, store):
    loading.append_delivery(
        store, "item", make_delivery(spark, ("A", 1), ("A", 1), (None, 3))
    )
    assert store.read("item").count() == 5
    assert rows(loading.get_load_counts(store, "item")) == to_multiset((1, 3, 0, 0))


def test_text_table_is_created_only_once(spark, store):
    created_version = loading.create_text_table(
        store, "new", make_delivery(spark, ("A", 1), (None, 2)), KEY
    )
    assert rows(store.read("new"), "code", "amount") == to_multiset(("A", "1"))
    assert store.read("new").columns == [
        "site_id",
        "code",
        "amount",
        "_source",
        "_imported_at",
    ]
    assert (
        loading.create_text_table(store, "new", make_delivery(spark, ("B", 2)), KEY)
        == created_version
    )

    loading.create_text_table(
        store, "keyless", make_delivery(spark, ("A", 1), ("A", 2)), key=[]
    )
    assert rows(store.read("keyless"), "amount") == to_multiset(("1",), ("2",))


def test_published_change_feed_excludes_unchanged_rows(spark, store, first_version):
    delivery = make_delivery(spark, ("A", 1), ("B", 3), ("C", 4))
    version = loading.publish_change_feed(store, "item", delivery)
    assert rows(store.read("changes.item"), "code") == to_multiset(("B",), ("C",))
    assert rows(store.read("report.item"), "_action", "row_count") == to_multiset(
        ("unchanged", 1), ("update", 1), ("insert", 1)
    )
    assert version.table("item") == first_version.table("item")


def test_add_provenance_is_idempotent(spark, store):
    publish(store, ["id"], {"old": create_df(spark, "id int", [(1,)])})
    migrated_version = maintenance.add_provenance(store, ["old", "item"], "core", NOON)
    assert rows(store.read("old")) == to_multiset((1, "core", NOON))
    assert (
        maintenance.add_provenance(store, ["old", "item"], "side", at(1))
        == migrated_version
    )
