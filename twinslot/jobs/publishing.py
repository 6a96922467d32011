"""Switch each site's readers between the blue and green slots, and roll back any job's publication.

``admin.served_slots`` has one row per site with its active slot and the ``outcome`` of its last
switch. It is updated atomically, so readers never see a mix of tables from both slots.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinslot.model import (
    BLUE,
    GREEN,
    SITE,
    SLOT,
    SLOTS,
    LoadRefused,
    TableSpec,
    qualified_name,
)
from twinslot.operators.joins import union_all
from twinslot.operators.lookup import MAX_LISTED_VALUES
from twinslot.session import map_concurrently
from twinslot.store import Store, StoredTable, Version
from twinslot.store.public_views import (
    DEFAULT_SLOT,
    EXCEPTED_SITES,
    SERVED_SLOT,
    SERVED_SLOTS,
    get_default_slot,
    list_slot_tables,
    get_active_slots,
)
from twinslot.store.publication import publish

SWITCHED = "switched"
REFUSED = "refused"

_ROLLBACK = "rollback"


def publish_slot(
    store: Store, slot: str, contents: Mapping[TableSpec, DataFrame] | None = None
) -> Version:
    """Write ``contents`` to ``slot``, if given, and switch readers to that slot.

    The switch is rejected for a site with no rows in any of the slot's tables; that site stays on
    its current slot.
    """
    base = store.current()

    def write_table(spec: TableSpec) -> StoredTable:
        name = qualified_name(slot, spec.name)
        buckets = base.table(name).buckets if name in base.tables else 0
        layout = StoredTable(spec.site_columns, spec.site_key, buckets=buckets)
        return store.rewrite(name, layout, layout.colocated(contents[spec]))

    written = map_concurrently(store.spark, write_table, contents or {})
    tables = {qualified_name(slot, spec.name): table for spec, table in written.items()}
    if not tables and not list_slot_tables(base, slot):
        raise LoadRefused(f"slot {slot!r} has no tables to publish")
    return _switch_slots(store, base, "publish", dict.fromkeys(SLOTS, slot), tables)


def roll_back(store: Store) -> Version:
    """Restore the data served before the last publication, regardless of which job published it.

    The job's watermarks and record of loaded extracts are reverted with the tables so that it can
    be rerun. No data is rewritten, and the reverted rows remain readable in their version.

    If the store was initialized from two existing slots and has published nothing since, each
    site switches to its other slot. The rollback is rejected for a site with no rows there,
    because it has no previous version.
    """
    base = to_revert = store.current()
    while to_revert.number and not to_revert.published and to_revert.job != _ROLLBACK:
        to_revert = store.version(to_revert.number - 1)
    if to_revert.job == _ROLLBACK:
        raise LoadRefused("the last publication has been rolled back already")
    if to_revert.number > 1:
        return _publish_rollback(store, base, to_revert)
    if to_revert.number or not all(list_slot_tables(base, slot) for slot in SLOTS):
        raise LoadRefused("there is no previous version to return to")
    return _switch_slots(store, base, _ROLLBACK, {BLUE: GREEN, GREEN: BLUE}, {})


def _publish_rollback(store: Store, base: Version, to_revert: Version) -> Version:
    previous = store.version(to_revert.number - 1)
    # A previously active slot may since have been overwritten with staging data.
    served_tables = (
        qualified_name(slot, name)
        for slot in get_active_slots(previous)
        for name in (*list_slot_tables(previous, slot), *list_slot_tables(base, slot))
    )
    names = (*to_revert.published, *served_tables, SERVED_SLOTS)
    tables = {name: previous.tables.get(name) for name in names}
    previous_state = {
        DEFAULT_SLOT: get_default_slot(previous),
        EXCEPTED_SITES: [],
        **previous.state,
    }
    changed_keys = (
        name
        for name, value in to_revert.state.items()
        if value != previous_state.get(name)
    )
    state = {
        name: previous_state.get(name)
        for name in (*changed_keys, DEFAULT_SLOT, EXCEPTED_SITES)
    }
    return publish(store, base, _ROLLBACK, tables, state)


def _switch_slots(
    store: Store,
    base: Version,
    job: str,
    slot_mapping: Mapping[str, str],
    tables: Mapping[str, StoredTable],
) -> Version:
    """Publish ``tables`` and switch sites from their current slot to its target in ``slot_mapping``."""
    next_version = replace(base, tables={**base.tables, **tables})
    routes = store.write(
        SERVED_SLOTS, _compute_routes(store, next_version, slot_mapping), [SITE]
    )

    default_slot = slot_mapping[get_default_slot(base)]
    overrides = (
        store.read(routes)
        .where(F.col(SERVED_SLOT) != default_slot)
        .take(MAX_LISTED_VALUES + 1)
    )
    override_sites = (
        sorted(row[SITE] for row in overrides)
        if len(overrides) <= MAX_LISTED_VALUES
        else None
    )
    state = {DEFAULT_SLOT: default_slot, EXCEPTED_SITES: override_sites}
    # Switching is idempotent, so a repeated switch must not create a new rollback point.
    is_noop = not tables and store.read(routes).where("moved").isEmpty()
    tables = {**tables, SERVED_SLOTS: routes.without("moved")}
    return publish(
        store, base, job, tables, state, undoable=[] if is_noop else [SERVED_SLOTS]
    )


def _compute_routes(
    store: Store, version: Version, slot_mapping: Mapping[str, str]
) -> DataFrame:
    """Compute each site's next slot. A site switches only if it has rows in the target slot."""
    sites = (
        union_all(
            store.read(qualified_name(slot, name), version).select(
                SITE, F.lit(slot).alias(SLOT)
            )
            for slot in SLOTS
            for name in list_slot_tables(version, slot)
        )
        .groupBy(SITE)
        .agg(*(F.bool_or(F.col(SLOT) == slot).alias(slot) for slot in SLOTS))
    )
    current_slot = F.lit(get_default_slot(version))
    if SERVED_SLOTS in version.tables:
        sites = sites.join(store.read(SERVED_SLOTS, version), SITE, "full")
        current_slot = F.coalesce(SERVED_SLOT, current_slot)
    target_slot = F.when(current_slot == BLUE, slot_mapping[BLUE]).otherwise(
        slot_mapping[GREEN]
    )
    has_rows = F.when(target_slot == BLUE, F.col(BLUE)).otherwise(F.col(GREEN))
    return sites.select(
        SITE,
        F.when(has_rows, target_slot).otherwise(current_slot).alias(SERVED_SLOT),
        F.when(has_rows, SWITCHED).otherwise(REFUSED).alias("outcome"),
        (has_rows & (target_slot != current_slot)).alias("moved"),
    )
