"""Backfill nightly imports in order, using only the data that had landed by each run time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinslot.functions.times import to_utc_ntz
from twinslot.jobs.page_import import (
    REPORT,
    STOPPED,
    create_nightly_run,
    read_watermarks,
    with_delta_day,
)
from twinslot.model import IMPORTED_AT, SITE, TableSpec
from twinslot.operators.joins import union_all
from twinslot.plans.gate import LoadMarks
from twinslot.sources.extracts import filter_landed_by
from twinslot.store import Store, Version
from twinslot.store.site_tables import TABLE_KEY, read_published_rows


def run_backfill(
    store: Store,
    run_times: Sequence[datetime],
    *,
    pages: DataFrame,
    polls: DataFrame,
    config: DataFrame,
    specs: Sequence[TableSpec],
    marks: LoadMarks = LoadMarks(),
    **options: Any,
) -> DataFrame:
    """Run the import as of each time in ``run_times`` and return the state after each run.

    The result has one row per ``run_at``, site and table. It contains the site's ``status`` (the
    stop reason, ``failed`` or ``success``) and ``stored_finish``, and the table's ``delta_day``,
    ``rows_published`` and ``rows_written`` for that run. ``options`` are passed to
    ``create_nightly_run``.
    """

    def summarize_run(version: Version, run_at: datetime) -> DataFrame:
        status = F.when(F.col("status") == STOPPED, F.col("reason")).otherwise(
            F.col("status")
        )
        site_statuses = (
            store.read(REPORT, version).groupBy(SITE).agg(F.max(status).alias("status"))
        )
        tables = (
            read_watermarks(store, version, marks)
            .add_to(site_statuses)
            .select(
                SITE,
                F.explode(F.lit([spec.source_name for spec in specs])).alias(
                    "table_name"
                ),
                to_utc_ntz(run_at).alias("run_at"),
                "status",
                F.col("last_finish").alias("stored_finish"),
            )
        )
        published_rows = read_published_rows(store, version).withColumn(
            "table_name", F.upper("table_name")
        )
        counts = published_rows.groupBy(*TABLE_KEY).agg(
            F.count("*").alias("rows_published"),
            F.count_if(F.col(IMPORTED_AT) == to_utc_ntz(run_at)).alias("rows_written"),
        )
        return (
            with_delta_day(store, version, tables, marks)
            .join(counts, TABLE_KEY, "left")
            .fillna(0)
        )

    def run_import(run_at: datetime) -> DataFrame:
        version = create_nightly_run(
            store,
            f"nightly-{run_at:%Y%m%dT%H%M%S}",
            pages=filter_landed_by(pages, run_at),
            polls=polls.where(F.col("polled_at") <= to_utc_ntz(run_at)),
            config=config,
            specs=specs,
            load_time=run_at,
            marks=marks,
            **options,
        ).finish()
        return summarize_run(version, run_at)

    return union_all([run_import(run_at) for run_at in sorted(run_times)])
