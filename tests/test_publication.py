"""Tests for the data visible to readers after a publish or rollback."""

import hashlib
import uuid
from dataclasses import replace
from pathlib import Path

import pytest

from tests.helpers import DELIVERY_COLUMNS, NOON, to_multiset, create_df, rows
from tests.helpers import publish as adopt
from twinslot.jobs import loading, maintenance, publishing, slot_sync
from twinslot.model import LoadRefused
from twinslot.operators.delivery import Delivery
from twinslot.store import Store
from twinslot.store.custom_views import refresh_views
from twinslot.store.public_views import DEFAULT_SLOT
from twinslot.store.publication import enable_catalog_views, publish, read_view_report

KEY = ["site_id", "code"]
TARGET_SCHEMA = "site_id bigint, code string, amount int, _source string, _imported_at timestamp_ntz"
TOTAL_VIEW_SQL = "CREATE VIEW {} AS SELECT sum(amount) * :factor AS total FROM {{target_schema}}.item"


@pytest.fixture(autouse=True)
def first_version(spark, store):
    blue_rows = [(1, "a", 1), (2, "a", 2)]
    green_rows = [(1, "a", 10)]
    tables = {
        "blue.item": create_df(spark, TARGET_SCHEMA, blue_rows),
        "green.item": create_df(spark, TARGET_SCHEMA, green_rows),
    }
    return adopt(store, KEY, tables)


@pytest.fixture
def templates(tmp_path):
    (template_dir := tmp_path / "views").mkdir()
    (template_dir / "a.sql").write_text(
        "CREATE VIEW broken AS SELECT * FROM {target_schema}.absent"
    )
    (template_dir / "b.sql").write_text(TOTAL_VIEW_SQL.format("total"))
    (template_dir / "c.sql").write_text(TOTAL_VIEW_SQL.format("edited"))
    digest = hashlib.sha256((template_dir / "b.sql").read_bytes()).hexdigest()
    (template_dir / "SHA256SUMS").write_text(f"{digest}  b.sql\n{digest} *./c.sql\n")
    return str(template_dir)


@pytest.fixture
def database():
    return f"public_{uuid.uuid4().hex}"


def set_amount(store, amount):
    patch_df = create_df(
        store.spark,
        f"{DELIVERY_COLUMNS}, code string, amount int",
        [(1, 1, NOON, 1, "a", amount)],
    )
    return loading.patch_delivery(store, "blue.item", Delivery(patch_df, "core", NOON))


def test_all_views_reflect_publish_and_rollback(spark, store, templates, database):
    enable_catalog_views(store, database, templates, {"factor": 2})
    refresh_views(store, templates, parameters={"factor": 2})

    def read_totals():
        return rows(spark.newSession().table(f"{database}.total")) + rows(
            spark.table("total")
        )

    assert read_totals() == to_multiset((6,), (6,))
    set_amount(store, 3)
    reverted_version = set_amount(store, 5)
    assert read_totals() == to_multiset((14,), (14,))
    maintenance.compact(store)
    publishing.roll_back(Store(spark, store.root))
    assert read_totals() == to_multiset((10,), (10,))
    assert rows(spark.newSession().table(f"{database}.item")) == to_multiset(
        (1, "a", 3), (2, "a", 2)
    )
    assert rows(store.read("blue.item", reverted_version), "amount") == to_multiset(
        (5,), (2,)
    )

    broken_view, total_view, edited_view = read_view_report(store)
    assert (broken_view.view_name, total_view.view_name) == (None, "total")
    assert "checksum" in edited_view.error and not spark.catalog.tableExists(
        f"{database}.edited"
    )


@pytest.mark.parametrize("listed_sites", [0, 10])
def test_catalog_views_read_each_site_from_its_active_slot(
    spark, store, database, monkeypatch, listed_sites
):
    monkeypatch.setattr(publishing, "MAX_LISTED_VALUES", listed_sites)
    enable_catalog_views(store, database)
    publishing.publish_slot(store, "green")
    assert rows(spark.newSession().table(f"{database}.item")) == to_multiset(
        (1, "a", 10), (2, "a", 2)
    )


def test_rollback_restores_slot_overwritten_by_sync(spark, store):
    store.commit(store.current(), "serve green", {}, {DEFAULT_SLOT: "green"})
    publishing.publish_slot(store, "blue")
    slot_sync.sync_slots(store, NOON)
    publishing.roll_back(store)
    assert rows(spark.table("public_item")) == to_multiset((1, "a", 10))


@pytest.mark.parametrize("damage", ["cut off", "lost", "retyped"])
def test_publish_rejects_corrupt_table(spark, store, first_version, damage):
    table = store.write(
        "blue.item", create_df(spark, TARGET_SCHEMA, [(1, "b", 1)]).coalesce(1), KEY
    )
    (parquet_file,) = Path(table.parts[0].path.removeprefix("file:")).glob("*.parquet")
    if damage == "cut off":
        parquet_file.write_bytes(parquet_file.read_bytes()[:-1])
    elif damage == "lost":
        parquet_file.unlink()
    else:
        table = replace(table, columns={**table.columns, "amount": "string"})
    with pytest.raises(LoadRefused, match="blue.item"):
        publish(store, first_version, "load", {"blue.item": table})
    assert store.current() == first_version
