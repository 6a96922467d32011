"""Overwrite staging tables with data from the published slot."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinslot.audit.runs import summarize_sync_runs
from twinslot.functions.times import to_utc_ntz
from twinslot.model import BLUE, GREEN, SITE, SLOTS, qualified_name, select_tables
from twinslot.operators.joins import join_group_attributes, union_all
from twinslot.operators.provenance import align_to_schema
from twinslot.session import map_concurrently
from twinslot.store import Store, StoredTable, Version
from twinslot.store.public_views import (
    SERVED_SLOTS,
    filter_by_served_slot,
    list_slot_tables,
)
from twinslot.store.publication import publish
from twinslot.store.site_tables import SITE_ROWS_TABLE, SITE_SCHEMAS_TABLE, TABLE_KEY

REPORT = "report.slot_sync"
SUMMARY = "report.slot_sync_summary"

_OUTCOME_COLUMNS = {
    SITE: "bigint",
    "table_name": "string",
    "status": "string",
    "created": "boolean",
    "rows_before": "bigint",
    "rows_copied": "bigint",
    "rows_after": "bigint",
    "error_text": "string",
}

logger = logging.getLogger(__name__)


def sync_slots(
    store: Store, synced_at: datetime, selection: Sequence[str] | None = None
) -> Version:
    """Replace each site's staged rows with its published rows, for all or selected tables.

    A site is ``skipped`` and keeps its green rows if it has no blue rows in the table or is served
    from green (e.g. after a rollback). A table that fails to copy is reported as a single ``error``
    row with a null site and does not stop the other tables.
    Outcomes are written to ``report.slot_sync`` and summarized in ``report.slot_sync_summary``.
    """
    base = store.current()
    table_names = list_slot_tables(base, *SLOTS)
    table_names = select_tables(
        table_names if selection is None else selection, table_names
    )

    def try_copy_table(name: str) -> tuple[StoredTable | None, DataFrame]:
        try:
            return _copy_table(store, base, name)
        except (PySparkException, Py4JJavaError) as error:
            logger.warning("could not sync %s: %s", name, error)
            outcome = {"table_name": name, "status": "error", "error_text": str(error)}
            columns = (F.lit(value).alias(column) for column, value in outcome.items())
            return None, store.spark.range(1).select(*columns)

    results = map_concurrently(store.spark, try_copy_table, table_names)
    tables = {
        qualified_name(GREEN, name): table
        for name, (table, _) in results.items()
        if table
    }
    report_schema = store.read(StoredTable(_OUTCOME_COLUMNS)).schema
    outcomes = union_all(
        align_to_schema(outcome, report_schema) for _, outcome in results.values()
    )
    tables[REPORT] = store.write(REPORT, outcomes)
    summary = summarize_sync_runs(store.read(tables[REPORT]), []).withColumn(
        "synced_at", to_utc_ntz(synced_at)
    )
    tables[SUMMARY] = store.write(SUMMARY, summary)
    return publish(
        store, base, "slot sync", tables, relies_on=[SERVED_SLOTS], undoable=()
    )


def _copy_table(
    store: Store, base: Version, name: str
) -> tuple[StoredTable, DataFrame]:
    blue, green = (
        base.tables.get(qualified_name(slot, name)) for slot in (BLUE, GREEN)
    )
    empty_table = (blue or green).emptied()
    published_df = filter_by_served_slot(
        store, base, store.read(blue or empty_table), BLUE
    )
    staged_df = store.read(green or empty_table)
    join_keys = TABLE_KEY if name in (SITE_ROWS_TABLE, SITE_SCHEMAS_TABLE) else [SITE]
    retained_df = join_group_attributes(
        staged_df, published_df.select(*join_keys).distinct(), join_keys, "left_anti"
    )
    target = green or empty_table
    synced_df = target.colocated(
        union_all([published_df, retained_df], fill_missing=True)
    )
    synced_table = store.rewrite(qualified_name(GREEN, name), target, synced_df)

    dfs_by_metric = {
        "rows_before": staged_df,
        "rows_copied": published_df,
        "rows_after": store.read(synced_table),
    }
    counts = (
        union_all(
            df.select(SITE, F.lit(metric).alias("role"))
            for metric, df in dfs_by_metric.items()
        )
        .groupBy(SITE)
        .agg(
            *(
                F.count_if(F.col("role") == metric).alias(metric)
                for metric in dfs_by_metric
            )
        )
    )
    has_copied_rows = F.col("rows_copied") > 0
    return synced_table, counts.withColumns(
        {
            "table_name": F.lit(name),
            "status": F.when(has_copied_rows, "success").otherwise("skipped"),
            "created": has_copied_rows & (F.col("rows_before") == 0),
        }
    )
