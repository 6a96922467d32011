"""Public views: each site's rows from its served slot, without provenance columns."""

from __future__ import annotations

import threading
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinslot.model import BLUE, SITE, SLOTS, qualified_name
from twinslot.operators.joins import join_group_attributes, union_all
from twinslot.operators.provenance import without_provenance
from twinslot.store.versions import Store, Version

# Table that maps each site to the slot that serves it.
SERVED_SLOTS = "admin.served_slots"
SERVED_SLOT = "served_slot"

# Version state keys: the slot that serves sites by default, and the IDs of the sites served from
# the other slot (None if there are too many to list).
DEFAULT_SLOT = "default_slot"
EXCEPTED_SITES = "excepted_sites"

# Prevents concurrent jobs from leaving the session with views from different versions.
VIEW_SWITCH_LOCK = threading.RLock()


def list_slot_tables(version: Version, *slots: str) -> list[str]:
    """Return the unqualified names of the tables in any of ``slots``."""
    name_parts = (name.partition(".") for name in version.tables)
    return sorted({table_name for slot, _, table_name in name_parts if slot in slots})


def get_default_slot(version: Version) -> str:
    return version.state.get(DEFAULT_SLOT, BLUE)


def get_active_slots(version: Version) -> tuple[str, ...]:
    """Return the slots that serve at least one site."""
    return (
        (get_default_slot(version),)
        if version.state.get(EXCEPTED_SITES, []) == []
        else SLOTS
    )


def filter_by_served_slot(
    store: Store, version: Version, df: DataFrame, slot: str
) -> DataFrame:
    """Filter ``df`` to the sites served from ``slot``.

    If the version state lists the excepted sites, the filter is pushed down to the scan so that
    readers skip nearly all of the inactive slot. Otherwise, fall back to a join on the site ID.
    """
    is_default = slot == get_default_slot(version)
    excepted_ids = version.state.get(EXCEPTED_SITES, [])
    if excepted_ids is None:
        sites_df = store.read(SERVED_SLOTS, version).where(
            F.col(SERVED_SLOT) != get_default_slot(version)
        )
        return join_group_attributes(
            df,
            sites_df.select(SITE),
            [SITE],
            "left_anti" if is_default else "left_semi",
        )
    is_excepted = F.expr(
        f"{SITE} IN ({', '.join(map(str, excepted_ids))})" if excepted_ids else "false"
    )
    return df.where(~is_excepted if is_default else is_excepted)


def read_served_rows(store: Store, table_name: str, version: Version) -> DataFrame:
    """Read a table's public rows, appending a ``served_slot`` column with their source slot."""

    def read_slot(slot: str) -> DataFrame:
        df = without_provenance(store.read(qualified_name(slot, table_name), version))
        return filter_by_served_slot(store, version, df, slot).withColumn(
            SERVED_SLOT, F.lit(slot)
        )

    slots = [
        slot for slot in SLOTS if qualified_name(slot, table_name) in version.tables
    ]
    if not slots:
        raise LookupError(f"version {version.number} has no table {table_name}")
    return union_all(map(read_slot, slots), fill_missing=True)


def read_public_rows(store: Store, table_name: str, version: Version) -> DataFrame:
    return read_served_rows(store, table_name, version).drop(SERVED_SLOT)


def register_public_views(
    store: Store,
    version: Version | None = None,
    table_names: Collection[str] | None = None,
) -> list[str]:
    """Register a version's ``public_<table>`` temp views, optionally limited to ``table_names``."""
    views = _build_public_views(store, version or store.current(), table_names)
    with VIEW_SWITCH_LOCK:
        for name, df in views.items():
            df.createOrReplaceTempView(name)
    return list(views)


def find_stale_views(store: Store, version: Version | None = None) -> list[str]:
    """Return the names of the session's public views that are missing or don't match ``version``."""
    spark = store.spark
    return [
        name
        for name, expected_df in _build_public_views(
            store, version or store.current()
        ).items()
        if not (
            spark.catalog.tableExists(name)
            and spark.table(name).sameSemantics(expected_df)
        )
    ]


def _build_public_views(
    store: Store, version: Version, table_names: Collection[str] | None = None
) -> dict[str, DataFrame]:
    selected_names = (
        name
        for name in list_slot_tables(version, *SLOTS)
        if table_names is None or name in table_names
    )
    return {
        f"public_{name}": read_public_rows(store, name, version)
        for name in selected_names
    }
