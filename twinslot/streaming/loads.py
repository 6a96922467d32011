"""Streaming upserts into stored tables.

Each written row stores its stream position in ``_sequence`` and is only overwritten by a later one.
The table therefore acts as the streaming state: late data is always handled, and the result is
independent of arrival order and micro-batch boundaries. Each micro-batch writes only affected rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from twinslot.jobs.loading import write_merge_patch
from twinslot.model import BLUE, CORE, DELIVERY_ORDER, TableSpec, qualified_name
from twinslot.operators.dedupe import last_per_key, select_null_key_rows
from twinslot.operators.delivery import Delivery
from twinslot.operators.merge import UPSERT, MergeRule
from twinslot.operators.provenance import SEQUENCE
from twinslot.session import run_concurrently
from twinslot.sources.json_pages import RECORD_ORDER, read_records
from twinslot.store import Store, StoredTable, Version
from twinslot.streaming.sink import build_store_writer


def build_merge_writer(
    deliveries_df: DataFrame,
    store: Store,
    table_name: str,
    source: str,
    load_time: datetime | None = None,
    rule: MergeRule = UPSERT,
    order_by: Sequence[str] = DELIVERY_ORDER,
) -> DataStreamWriter:
    """Build a stream writer that merges deliveries into ``table_name``.

    Rows with a null key are quarantined in ``set_aside.<table_name>``. Merged rows are timestamped
    with ``load_time``, which defaults to the micro-batch's processing time.
    """
    if rule.null_keeps or rule.sequence_column:
        raise ValueError(
            "in a stream, only the position of a whole row decides whether it applies"
        )
    if rule.update_columns is not None:
        rule = replace(rule, update_columns=(*rule.update_columns, SEQUENCE))

    def write_batch(
        store: Store, base_version: Version, batch_df: DataFrame
    ) -> dict[str, StoredTable]:
        key = base_version.table(table_name).key
        quarantine_name = f"set_aside.{table_name}"
        delivery = Delivery(
            batch_df, source, load_time or datetime.now(timezone.utc), order_by
        )
        merged_table, rejected_table = run_concurrently(
            store.spark,
            lambda: _merge_batch(store, base_version, table_name, delivery, rule),
            lambda: store.write(quarantine_name, select_null_key_rows(batch_df, key)),
        )
        return {
            table_name: merged_table,
            quarantine_name: store.appended(
                base_version, quarantine_name, rejected_table
            ),
        }

    return build_store_writer(
        deliveries_df, store, f"merge-{source}-{table_name}", write_batch
    )


def build_page_writer(
    pages_df: DataFrame,
    store: Store,
    spec: TableSpec,
    load_time: datetime | None = None,
) -> DataStreamWriter:
    """Build a stream writer that loads pages as they arrive, without waiting for complete extracts.

    Unreadable pages and invalid records are quarantined in ``set_aside.<table>`` with their ``fault``.
    """
    table_name = qualified_name(BLUE, spec.name)
    quarantine_name = f"set_aside.{table_name}"

    def write_batch(
        store: Store, base_version: Version, batch_df: DataFrame
    ) -> dict[str, StoredTable]:
        route = F.when(F.col("fault").isNull(), "sound").otherwise("faulty")
        records_df = read_records(batch_df, spec, keep_unreadable=True).withColumn(
            "route", route
        )
        staged_table = store.write(
            f"records.{spec.name}", records_df, partition_by=["route"]
        )
        valid_df = store.read(staged_table.where("route", "sound"))
        delivery = Delivery(
            valid_df, CORE, load_time or datetime.now(timezone.utc), RECORD_ORDER
        )
        return {
            table_name: _merge_batch(store, base_version, table_name, delivery, UPSERT),
            quarantine_name: store.appended(
                base_version, quarantine_name, staged_table.where("route", "faulty")
            ),
        }

    return build_store_writer(pages_df, store, f"pages-{table_name}", write_batch)


def _merge_batch(
    store: Store,
    base_version: Version,
    table_name: str,
    delivery: Delivery,
    rule: MergeRule,
) -> StoredTable:
    sequence = F.struct(*delivery.order)
    table = base_version.table(table_name)
    # Files that predate the stream lack the column and read as null, which any sequence supersedes.
    ((_, sequence_type),) = delivery.rows.select(sequence).dtypes
    table = table.widened({SEQUENCE: sequence_type})
    template_df = store.read(table.emptied())

    latest_df = last_per_key(
        delivery.keyed(template_df, table.key, rule), table.key, delivery.order
    )
    incoming_df = delivery.stamped_like(
        template_df, latest_df.withColumn(SEQUENCE, sequence)
    )
    sequenced_rule = replace(rule, sequence_column=SEQUENCE)
    merged_table, _ = write_merge_patch(
        store, table_name, table, incoming_df, sequenced_rule
    )
    return merged_table
