"""Load a delivery into a stored table.

Every load publishes a new table version along with three audit tables: ``loaded.<table>`` holds
the written rows with their ``_action``, ``skipped.<table>`` the keys skipped by the merge rule,
and ``rejected.<table>`` any rows with a null key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinslot.model import DELIVERY_COLUMNS, EXTRACT_SCOPE, PROVENANCE, SITE
from twinslot.operators import dedupe
from twinslot.operators.delivery import Delivery
from twinslot.operators.duplicates import require_valid_keys
from twinslot.operators.joins import union_all
from twinslot.operators.lookup import prefilter_by_values, anti_join_keys
from twinslot.operators.merge import (
    ACTION,
    INSERT,
    UPDATE,
    UPSERT,
    MergeRule,
    action_counts,
    build_change_feed,
    merge,
    merge_sequentially,
    get_affected_rows,
)
from twinslot.operators.provenance import with_safe_names, without_provenance
from twinslot.session import run_concurrently
from twinslot.store import Part, Store, StoredTable, Version
from twinslot.store.publication import publish
from twinslot.store.versions import DELETED

# A delivery smaller than this fraction of the table likely covers only a few sites.
SPARSE_SHARE = 0.01

_WRITTEN = "_written"


def merge_delivery(
    store: Store,
    name: str,
    delivery: Delivery,
    rule: MergeRule = UPSERT,
    strict: bool = False,
) -> Version:
    """Merge a delivery of any size and rewrite the table.

    With ``strict``, an extract with a duplicate or null key fails before anything is written.
    """
    if strict:
        require_valid_keys(
            delivery.rows, EXTRACT_SCOPE, store.current().table(name).key
        )
    return merge_deliveries(store, name, [(delivery, rule)])


def merge_deliveries(
    store: Store, name: str, deliveries: Sequence[tuple[Delivery, MergeRule]]
) -> Version:
    """Merge deliveries sequentially, each with its own rule, and rewrite the table once."""

    def merge_and_rewrite(
        table: StoredTable, target_df: DataFrame
    ) -> tuple[StoredTable, StoredTable]:
        steps = [
            (delivery.incoming(target_df, table.key, rule), rule)
            for delivery, rule in deliveries
        ]
        merged_df = merge_sequentially(target_df, steps, table.key, table.colocated)
        rewritten = store.rewrite(name, table, _flag_written(merged_df))
        return rewritten.without(ACTION, _WRITTEN), rewritten

    base = store.current()
    source_df = union_all(
        (delivery.rows for delivery, _ in deliveries), fill_missing=True
    )
    return _load(
        store, base, "merge", name, base.table(name), source_df, merge_and_rewrite
    )


def patch_delivery(
    store: Store, name: str, delivery: Delivery, rule: MergeRule = UPSERT
) -> Version:
    """Merge a delivery that is small relative to the table, writing only the affected rows."""

    def write_patch(
        table: StoredTable, target_df: DataFrame
    ) -> tuple[StoredTable, StoredTable]:
        return write_merge_patch(
            store, name, table, delivery.incoming(target_df, table.key, rule), rule
        )

    base = store.current()
    return _load(
        store, base, "patch", name, base.table(name), delivery.rows, write_patch
    )


def write_merge_patch(
    store: Store,
    name: str,
    table: StoredTable,
    source_df: DataFrame,
    rule: MergeRule,
    passthrough_columns: Sequence[str] = (),
) -> tuple[StoredTable, StoredTable]:
    """Write a merge as a patch, reusing existing files so that cost scales with delivery size.

    Returns the merged table and a table with one row per source key, including its ``_action``
    and ``passthrough_columns``.
    """

    def get_total_size(parts: Sequence[Part]) -> int:
        return sum(part.size or store.files.size(part.path) for part in parts)

    # Stage the source rows so that Spark knows their size and can broadcast a small delivery's keys.
    staged = store.write(f"incoming.{name}", source_df)
    target_df = store.read(table)
    source_df = store.read(staged)
    if get_total_size(staged.parts) < SPARSE_SHARE * get_total_size(table.parts):
        target_df = prefilter_by_values(target_df, source_df, table.key[0])
    affected_df = get_affected_rows(
        target_df, table.colocated(source_df), table.key, rule, passthrough_columns
    )
    affected = store.write(name, _flag_written(affected_df), table.key)
    return store.patched(name, table, affected.where(_WRITTEN, "true")), affected


def write_replacement_patch(
    store: Store,
    name: str,
    table: StoredTable,
    outdated_df: DataFrame,
    source_df: DataFrame,
) -> tuple[StoredTable, StoredTable]:
    """Write a patch that upserts ``source_df`` and deletes keys found only in ``outdated_df``.

    Returns the new table and the patch, in which deleted keys are flagged with ``_deleted``.
    """
    deleted_keys = anti_join_keys(outdated_df.select(*table.key), source_df, table.key)
    patch_df = union_all(
        [source_df, deleted_keys.withColumn(DELETED, F.lit(True))], fill_missing=True
    )
    patch = store.write(name, patch_df, table.key)
    return store.patched(name, table, patch), patch


def write_inserts(
    store: Store, name: str, table: StoredTable, df: DataFrame
) -> tuple[StoredTable, StoredTable]:
    """Insert rows whose keys are new. Returns the updated table and the inserts with ``_action``."""
    inserted = store.write(
        name, _flag_written(df.withColumn(ACTION, F.lit(INSERT))), table.key
    )
    # A tombstone in an existing patch would hide an appended row with the same key.
    return (
        store.patched(name, table, inserted)
        if table.patches
        else table.extended(inserted)
    ), inserted


def insert_if_absent(store: Store, name: str, delivery: Delivery) -> Version:
    """Normalize the keys, then insert the first delivered row for each key not yet in the table."""
    base = store.current()
    key = base.table(name).key
    normalized_df = dedupe.normalize_key(delivery.rows, key)

    def insert_new_rows(
        table: StoredTable, target_df: DataFrame
    ) -> tuple[StoredTable, StoredTable]:
        keyed_df = replace(delivery, rows=normalized_df).keyed(target_df, key)
        deduplicated_df = dedupe.first_per_key(keyed_df, key, delivery.order)
        unmatched_df = anti_join_keys(
            delivery.stamped_like(target_df, deduplicated_df), target_df, key
        )
        return write_inserts(store, name, table, unmatched_df)

    return _load(
        store, base, "insert", name, base.table(name), normalized_df, insert_new_rows
    )


def append_delivery(store: Store, name: str, delivery: Delivery) -> Version:
    """Append all delivered rows, deduplicating replays. The resulting table has no key."""
    base = store.current()
    table = base.table(name)
    target_df = store.read(table)
    if table.patches or table.buckets:
        table = store.write(name, target_df)
    written = write_inserts(
        store, name, replace(table, key=()), delivery.all_rows(target_df)
    )
    return publish(store, base, "append", _build_output_tables(name, *written))


def build_text_table(df: DataFrame, key: Sequence[str]) -> StoredTable:
    """Build an empty table for a schemaless source, typing every source column as a string."""
    source_columns = [
        name for name in with_safe_names(df).columns if name not in DELIVERY_COLUMNS
    ]
    columns = {SITE: "bigint", **dict.fromkeys(source_columns, "string"), **PROVENANCE}
    key = tuple(name.lower() for name in key)
    if missing_columns := set(key) - set(columns):
        raise ValueError(f"key columns were not delivered: {sorted(missing_columns)}")
    return StoredTable(columns, key)


def create_text_table(
    store: Store, name: str, delivery: Delivery, key: Sequence[str]
) -> Version:
    """Create a table from its first delivery using :func:`build_text_table`. No-op if it exists."""
    base = store.current()
    if name in base.tables:
        return base

    def write_initial_rows(
        table: StoredTable, target_df: DataFrame
    ) -> tuple[StoredTable, StoredTable]:
        source_df = (
            delivery.incoming(target_df, table.key)
            if table.key
            else delivery.all_rows(target_df)
        )
        return write_inserts(store, name, table, source_df)

    return _load(
        store,
        base,
        "create",
        name,
        build_text_table(delivery.rows, key),
        delivery.rows,
        write_initial_rows,
    )


def publish_change_feed(
    store: Store, name: str, delivery: Delivery, rule: MergeRule = UPSERT
) -> Version:
    """Publish the change feed for a merge without modifying the target table.

    ``feed.<table>`` holds each source row with its action. ``changes.<table>`` holds the inserts
    and value-changing updates for downstream readers. ``report.<table>`` counts actions per site.
    """
    base = store.current()
    target_df = store.read(name, base)
    key = base.table(name).key
    value_columns = [
        column for column in without_provenance(target_df).columns if column not in key
    ]
    feed_df = build_change_feed(
        target_df, delivery.incoming(target_df, key, rule), key, value_columns, rule
    )
    route = F.when(F.col(ACTION).isin(INSERT, UPDATE), "passed").otherwise("held")
    feed = store.write(
        f"feed.{name}", feed_df.withColumn("route", route), key, ["route"]
    )
    counts = store.read(feed).groupBy(SITE, ACTION).agg(F.count("*").alias("row_count"))
    tables = {
        f"feed.{name}": feed.select(*feed_df.columns),
        f"changes.{name}": feed.where("route", "passed"),
        f"report.{name}": store.write(f"report.{name}", counts),
    }
    return store.commit(base, "change feed", tables)


def get_load_counts(
    store: Store, name: str, version: Version | None = None
) -> DataFrame:
    """Return per-site counts of rows inserted, updated and skipped by the table's last load."""
    audit_dfs = (
        store.read(f"{prefix}.{name}", version) for prefix in ("loaded", "skipped")
    )
    actions = union_all(df.select(SITE, ACTION) for df in audit_dfs)
    return actions.groupBy(SITE).agg(*action_counts())


def _flag_written(df: DataFrame) -> DataFrame:
    return df.withColumn(_WRITTEN, F.col(ACTION).isin(INSERT, UPDATE).cast("string"))


def _build_output_tables(
    name: str, table: StoredTable, affected: StoredTable
) -> dict[str, StoredTable]:
    skipped = affected.where(_WRITTEN, "false").select(
        *dict.fromkeys([SITE, *table.key, ACTION])
    )
    loaded = affected.where(_WRITTEN, "true")
    return {name: table, f"loaded.{name}": loaded, f"skipped.{name}": skipped}


def _load(
    store: Store,
    base: Version,
    job: str,
    name: str,
    table: StoredTable,
    source_df: DataFrame,
    write_fn: Callable[[StoredTable, DataFrame], tuple[StoredTable, StoredTable]],
) -> Version:
    """Publish the table and affected rows returned by ``write_fn``, along with the rejected rows."""
    written, rejected = run_concurrently(
        store.spark,
        lambda: write_fn(table, store.read(table)),
        lambda: store.write(
            f"rejected.{name}", dedupe.select_null_key_rows(source_df, table.key)
        ),
    )
    return publish(
        store,
        base,
        job,
        {**_build_output_tables(name, *written), f"rejected.{name}": rejected},
    )
