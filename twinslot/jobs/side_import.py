"""Load the secondary source into the staging slot, then copy its rows to the published slot.

Rows owned by the protected source are never overwritten in either slot. Each slot is updated with
a patch of changed rows; unchanged rows are shared with the previous version.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinslot.functions.conversion import try_cast_field
from twinslot.functions.expressions import any_of, or_zero
from twinslot.jobs.loading import build_text_table, write_inserts, write_merge_patch
from twinslot.model import (
    BLUE,
    CORE,
    EXTRACT_SCOPE,
    GREEN,
    SIDE,
    SITE,
    SLOT,
    Field,
    qualified_name,
    select_tables,
)
from twinslot.operators.delivery import Delivery
from twinslot.operators.duplicates import find_invalid_keys
from twinslot.operators.joins import join_group_attributes, union_all
from twinslot.operators.merge import ACTION, SKIPPED, MergeRule, action_counts
from twinslot.operators.provenance import align_to_schema, owned_by
from twinslot.plans.configuration import has_side_query
from twinslot.session import map_concurrently, materialize
from twinslot.store import Store, StoredTable, Version
from twinslot.store.publication import publish
from twinslot.store.site_tables import resolve_site_table_name

REPORT = "report.side_import"
SYNC_REPORT = "report.source_sync"

_TABLE_KEY = [SITE, "table_name"]

# Maps each qualified table name to (updated table, affected rows).
Changes = dict[str, tuple[StoredTable, StoredTable]]


def run_side_import(
    store: Store,
    deliveries: Mapping[str, DataFrame],
    config: DataFrame,
    load_time: datetime,
    *,
    source: str = SIDE,
    protected_source: str = CORE,
    selection: Sequence[str] | None = None,
    new_table_keys: Mapping[str, Sequence[str]] | None = None,
    failed_extracts: DataFrame | None = None,
) -> Version:
    """Load ``deliveries``, optionally limited to ``selection``, and publish both slots.

    Each site loads the tables for which it has an enabled query. If ``selection`` is given, the
    site needs one for every selected table. The entire site fails if an extract contains a null or
    duplicate key or a value that cannot be cast to its column type, or if ``failed_extracts`` lists
    the site with one of these tables.

    Missing tables are created with string columns and the key from ``new_table_keys``. Tables
    without a key are appended to in staging and are not copied to the published slot. Outcomes and
    counts per site and table are written to ``report.side_import``.
    """
    base = store.current()
    table_names = (
        list(deliveries) if selection is None else select_tables(selection, deliveries)
    )
    staging_tables = {
        name: base.tables.get(qualified_name(GREEN, name))
        or build_text_table(deliveries[name], (new_table_keys or {}).get(name, ()))
        for name in table_names
    }
    deliveries = {
        name: cast_to_table_schema(deliveries[name], staging_tables[name])
        for name in table_names
    }
    failures = [
        find_invalid_sites(name, deliveries[name], staging_tables[name].key)
        for name in table_names
    ]
    if failed_extracts is not None:
        failures.append(failed_extracts.select(*_TABLE_KEY))
    outcomes = materialize(
        _build_outcomes(table_names, config, union_all(failures), selection is not None)
    )

    writer = SlotWriter(store, base, source, protected_source)

    def load_table(name: str) -> Changes:
        should_load = (F.col("table_name") == name) & (F.col("outcome") == "success")
        sites = outcomes.where(should_load).select(SITE)
        table = staging_tables[name]
        delivery = Delivery(
            join_group_attributes(deliveries[name], sites, [SITE], "left_semi"),
            source,
            load_time,
        )
        schema_df = store.read(table.emptied())
        rows = (
            delivery.incoming(schema_df, table.key)
            if table.key
            else delivery.all_rows(schema_df)
        )
        return writer.load(name, table, rows, sites)

    changes = combine_changes(
        map_concurrently(store.spark, load_table, table_names).values()
    )
    report = store.write(REPORT, with_counts(store, outcomes, changes))
    return publish(
        store, base, "side import", {**get_updated_tables(changes), REPORT: report}
    )


def sync_source(
    store: Store,
    table_names: Sequence[str],
    source: str = SIDE,
    protected_source: str = CORE,
) -> Version:
    """Copy one source's rows from staging to the published slot, atomically across tables.

    Tables without a key are skipped. Row counts per site and table are written to
    ``report.source_sync``.
    """
    base = store.current()
    staging_tables = {
        name: base.table(qualified_name(GREEN, name)) for name in table_names
    }
    writer = SlotWriter(store, base, source, protected_source)
    keyed_names = [name for name in table_names if staging_tables[name].key]
    results = map_concurrently(
        store.spark, lambda name: writer.copy(name, staging_tables[name]), keyed_names
    )
    if not (changes := combine_changes(results.values())):
        return base
    report = (
        _read_merge_actions(store, changes).groupBy(*_TABLE_KEY).agg(*action_counts())
    )
    report = report.withColumn(
        "rows_synced", F.col("rows_inserted") + F.col("rows_updated")
    )
    tables = {
        **get_updated_tables(changes),
        SYNC_REPORT: store.write(SYNC_REPORT, report),
    }
    return publish(store, base, "source sync", tables)


@dataclass(frozen=True)
class SlotWriter:
    """Writes one source's changes to the tables of ``base``, for the caller to publish."""

    store: Store
    base: Version
    source: str
    protected_source: str

    def load(
        self,
        name: str,
        staging_table: StoredTable,
        rows: DataFrame,
        filter_df: DataFrame,
    ) -> Changes:
        """Upsert ``rows`` into staging, then call :meth:`copy`. If the table has no key, only append."""
        target = qualified_name(GREEN, name)
        rule = MergeRule(protected_source=self.protected_source)
        if not staging_table.key:
            return {target: write_inserts(self.store, target, staging_table, rows)}
        merged_table, affected_rows = write_merge_patch(
            self.store, target, staging_table, rows, rule
        )
        return {
            target: (merged_table, affected_rows),
            **self.copy(name, merged_table, filter_df),
        }

    def copy(
        self, name: str, staging_table: StoredTable, filter_df: DataFrame | None = None
    ) -> Changes:
        """Upsert the source's staged rows into the published slot, overwriting all columns.

        If ``filter_df`` is given, only rows that match it are copied.
        """
        store = self.store
        target = qualified_name(BLUE, name)
        table = self.base.tables.get(target) or staging_table.emptied()
        rows = align_to_schema(
            store.read(staging_table).where(owned_by(self.source)),
            store.read(table).schema,
        )
        if filter_df is not None:
            rows = join_group_attributes(
                rows, filter_df, filter_df.columns, "left_semi"
            )
        rule = MergeRule(keep_columns=(), protected_source=self.protected_source)
        return {target: write_merge_patch(store, target, table, rows, rule)}


def combine_changes(change_sets: Iterable[Changes]) -> Changes:
    return {name: change for changes in change_sets for name, change in changes.items()}


def get_updated_tables(changes: Changes) -> dict[str, StoredTable]:
    return {name: table for name, (table, _) in changes.items()}


def with_counts(store: Store, outcomes: DataFrame, changes: Changes) -> DataFrame:
    """Add staging merge counts and the synced row count for each site and table."""
    is_published = F.col(SLOT) == BLUE
    actions = _read_merge_actions(store, changes).withColumns(
        {
            "_copied": is_published & (F.col(ACTION) != SKIPPED),
            ACTION: F.when(~is_published, F.col(ACTION)),
        }
    )
    counts = actions.groupBy(*_TABLE_KEY).agg(
        F.count(ACTION).alias("keys_fetched"),
        *action_counts(),
        F.count_if("_copied").alias("rows_synced"),
    )
    totals = (
        or_zero(name).alias(name) for name in counts.columns if name not in _TABLE_KEY
    )
    return outcomes.join(counts, _TABLE_KEY, "left").select(*outcomes.columns, *totals)


def cast_to_table_schema(rows: DataFrame, table: StoredTable) -> DataFrame:
    """Cast ``rows`` to the table's column types, flagging cast failures in ``_misfit``."""
    source_types = {name.lower(): dtype for name, dtype in rows.dtypes}

    def cast_column(name: str, dtype: str) -> Column:
        if source_types.get(name) == "string":
            return try_cast_field(F.col(name), Field(name, dtype))
        return (F.col(name) if name in source_types else F.lit(None)).try_cast(dtype)

    columns_to_cast = (
        (name, dtype)
        for name, dtype in table.columns.items()
        if source_types.get(name) != dtype
    )
    casts = {name: cast_column(name, dtype) for name, dtype in columns_to_cast}
    cast_failures = (
        F.col(name).isNotNull() & casts[name].isNull()
        for name in casts
        if name in source_types
    )
    return rows.withColumns({**casts, "_misfit": any_of(cast_failures)})


def find_invalid_sites(name: str, rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the sites with a cast failure or a null or duplicate key.

    ``rows`` must come from :func:`cast_to_table_schema`.
    """
    sites = rows.where("_misfit").select(SITE)
    if business_key := [column for column in key if column != SITE]:
        sites = sites.union(
            find_invalid_keys(rows, EXTRACT_SCOPE, business_key).select(SITE)
        )
    return sites.withColumn("table_name", F.lit(name))


def _build_outcomes(
    table_names: Sequence[str],
    config: DataFrame,
    failures: DataFrame,
    require_all_tables: bool,
) -> DataFrame:
    """Assign ``unknown_table``, ``failed`` or ``success`` to each configured site and table."""
    has_query = F.col("enabled") & has_side_query()
    table_flags = [
        F.struct(
            F.lit(name).alias("table_name"),
            F.bool_or(has_query & (F.upper("table_name") == name.upper())).alias(
                "known"
            ),
        )
        for name in table_names
    ]
    tables = config.groupBy(SITE).agg(F.inline(F.array(*table_flags)))

    # Window partitions are small: each site has at most one row per table in the run.
    site_window = Window.partitionBy(SITE)
    is_eligible = (
        F.bool_and("known").over(site_window) if require_all_tables else F.col("known")
    )
    outcome = (
        F.when(~is_eligible, "unknown_table")
        .when(F.bool_or(F.col("known") & F.col("faulty")).over(site_window), "failed")
        .otherwise("success")
    )
    failure_flags = failures.distinct().withColumn("faulty", F.lit(True))
    return tables.join(failure_flags, _TABLE_KEY, "left").select(
        *_TABLE_KEY, outcome.alias("outcome")
    )


def _read_merge_actions(store: Store, changes: Changes) -> DataFrame:
    def read_table_actions(target: str, affected_rows: StoredTable) -> DataFrame:
        slot, _, name = target.partition(".")
        return store.read(affected_rows).select(
            SITE, resolve_site_table_name(name), F.lit(slot).alias(SLOT), ACTION
        )

    return union_all(
        read_table_actions(target, affected_rows)
        for target, (_, affected_rows) in changes.items()
    )
