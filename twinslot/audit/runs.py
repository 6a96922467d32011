"""Reports on the task log, which has one row per table and run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinslot.functions.expressions import with_pushdown_barrier, or_zero
from twinslot.functions.text import non_empty
from twinslot.functions.times import (
    batch_duration_text,
    iso_text,
    run_duration_text,
    seconds_between,
)
from twinslot.model import SITE
from twinslot.operators.delta import FULL

RUN_KEY = (SITE, "run_id")
MAIN_SOURCE_JOBS = ("import", "correction")
LOAD_JOBS = (*MAIN_SOURCE_JOBS, "side_import")

FINGERPRINT_DISPLAY_LENGTH = 16
# The reciprocal of the maximum relative rank error of an approximate percentile.
PERCENTILE_ACCURACY = 1_000


def filter_tasks_by_job(tasks_df: DataFrame, *jobs: str) -> DataFrame:
    return tasks_df.where(F.col("job").isin(*jobs))


def summarize_load_runs(
    tasks_df: DataFrame, group_columns: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Aggregate table, success and row counts per load run, including tasks of any status."""
    return tasks_df.groupBy(*group_columns).agg(
        F.count("*").alias("tables_processed"),
        F.count_if(_has_status("success")).alias("tables_success"),
        *_row_totals("fetched", "inserted", "updated", "skipped"),
    )


def summarize_setup_runs(
    tasks_df: DataFrame, group_columns: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Count the ready, created, blocked and failed tables per setup run."""
    is_blocked = F.col("setup_status").eqNullSafe("blocked")
    is_ready = (F.col("setup_status") == "ready") & ~_has_status("error")
    return tasks_df.groupBy(*group_columns).agg(
        F.count_if(is_ready).alias("tables_ready"),
        F.count_if(is_ready & F.col("created")).alias("tables_created"),
        F.count_if(is_blocked).alias("tables_blocked"),
        F.count_if(_has_status("error") & ~is_blocked).alias("tables_error"),
    )


def summarize_sync_runs(
    tasks_df: DataFrame, group_columns: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Aggregate the status, table counts and rows copied per sync run.

    The status is ``success`` if no task failed, ``partial`` if some failed and some succeeded,
    and ``error`` otherwise.
    """
    is_synced = _has_status("success")
    is_failed = _has_status("error")
    status = (
        F.when(F.count_if(is_failed) == 0, "success")
        .when(F.count_if(is_synced) > 0, "partial")
        .otherwise("error")
    )
    return tasks_df.groupBy(*group_columns).agg(
        status.alias("status"),
        F.count_if(is_synced).alias("tables_synced"),
        F.count_if(is_failed).alias("tables_failed"),
        F.count_if(~is_synced & ~is_failed).alias("tables_skipped"),
        F.count_if(is_synced & F.col("created")).alias("tables_created"),
        or_zero(F.sum(F.when(is_synced, F.col("rows_copied")))).alias(
            "total_rows_copied"
        ),
    )


def build_run_reports(tasks_df: DataFrame) -> DataFrame:
    """Build one report per run, with totals and per-table details nested in ``tables``.

    A run has one task per configured table, which bounds the size of the collected array.
    """
    rows_fetched = or_zero("rows_fetched")
    fingerprint = F.col("fingerprint")
    start = F.min("started_at")
    end = F.max("finished_at")
    seconds = F.greatest(F.floor(seconds_between(start, end)).cast("bigint"), F.lit(0))
    fingerprint_prefix = F.concat(
        F.substring(fingerprint, 1, FINGERPRINT_DISPLAY_LENGTH), F.lit("...")
    )
    table_detail = F.struct(
        "result_id",
        "table_name",
        rows_fetched.alias("rows_fetched"),
        F.coalesce("import_type", F.lit(FULL)).alias("import_type"),
        F.when(non_empty(fingerprint), fingerprint_prefix)
        .otherwise("")
        .alias("fingerprint_prefix"),
    )
    return tasks_df.groupBy(*RUN_KEY).agg(
        F.count_if(rows_fetched == 0).alias("tables_skipped"),
        F.count_if(rows_fetched != 0).alias("total_tables"),
        *_row_totals("fetched", "inserted", "updated"),
        iso_text(start).alias("start_time"),
        F.when(end.isNotNull(), run_duration_text(seconds)).alias("duration"),
        F.sort_array(F.collect_list(table_detail)).alias("tables"),
    )


def summarize_batches(tasks_df: DataFrame) -> DataFrame:
    """Return the batch count and the total and mean batch duration for each task."""

    def make_accumulator(count: Column, total_ms: Column) -> Column:
        return F.struct(
            count.cast("int").alias("count"), total_ms.cast("bigint").alias("total")
        )

    batch_stats = F.aggregate(
        F.coalesce(F.array_compact("batch_ms"), F.array()),
        make_accumulator(F.lit(0), F.lit(0)),
        lambda acc, duration: make_accumulator(
            acc["count"] + 1, acc["total"] + duration
        ),
    )
    count = F.col("_batches.count")
    total_ms = F.col("_batches.total")
    seconds = total_ms.cast("decimal(19,0)") / 1_000
    return tasks_df.withColumn("_batches", with_pushdown_barrier(batch_stats)).select(
        "result_id",
        SITE,
        "table_name",
        count.alias("batch_count"),
        seconds.cast("decimal(20,3)").alias("total_seconds"),
        or_zero(F.try_divide(seconds, count))
        .cast("decimal(20,3)")
        .alias("mean_seconds"),
        batch_duration_text(total_ms).alias("duration_text"),
    )


def estimate_batch_percentiles(tasks_df: DataFrame) -> DataFrame:
    """Estimate batch duration percentiles per table, using a sketch that merges across tasks."""
    percentiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    return (
        tasks_df.select(F.upper("table_name").alias("table_name"), "batch_ms")
        .select("table_name", F.explode("batch_ms").alias("ms"))
        .where(F.col("ms").isNotNull())
        .groupBy("table_name")
        .agg(
            F.count("*").alias("batch_count"),
            F.percentile_approx(
                "ms", list(percentiles.values()), PERCENTILE_ACCURACY
            ).alias("at"),
            F.max("ms").alias("max_ms"),
        )
        .select(
            "table_name",
            "batch_count",
            *(F.col("at")[index].alias(name) for index, name in enumerate(percentiles)),
            "max_ms",
        )
    )


def _has_status(status: str) -> Column:
    return F.col("status").eqNullSafe(status)


def _row_totals(*metrics: str) -> list[Column]:
    return [
        or_zero(F.sum(f"rows_{metric}")).alias(f"total_{metric}") for metric in metrics
    ]
