"""Reports on run history and on stored and ingested data volumes."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinslot.audit import duration_model, failures, runs, volumes
from twinslot.functions.times import to_utc_ntz
from twinslot.ledger import DOCUMENT_LINES, TABLES
from twinslot.model import SITE
from twinslot.session import new_work_dir
from twinslot.sources.inputs import Inputs
from twinslot.sources.page_export import write_json_lines
from twinslot.sources.status_reports import get_latest_reports, explode_report_entries

TRAINING_CUTOFF = datetime(2026, 3, 1)


def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the table count, success count and row totals for each load run."""
    return runs.summarize_load_runs(_read_task_results(spark, folder, *runs.LOAD_JOBS))


def run_report_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive run reports as JSON and read back each main-source task with its run totals."""
    reports = runs.build_run_reports(
        _read_task_results(spark, folder, *runs.MAIN_SOURCE_JOBS)
    )
    archive = write_json_lines(reports, new_work_dir(spark, "run-reports"))
    detail_cols = ["table_name", "rows_fetched", "import_type", "fingerprint_prefix"]
    total_cols = [
        "tables_skipped",
        "total_tables",
        "total_fetched",
        "total_inserted",
        "total_updated",
    ]
    return archive.select("*", F.inline("tables")).select(
        "result_id", *runs.RUN_KEY, *detail_cols, *total_cols, "start_time", "duration"
    )


def failure_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Count failed tasks by site, job and cause, and flag the retryable causes."""
    return failures.count_failures_by_cause(Inputs(spark, folder).table("task_results"))


def setup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the ready, created, blocked and failed tables of each setup run."""
    return runs.summarize_setup_runs(_read_task_results(spark, folder, "setup"))


def sync_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return the status of each sync run: success, partial or error."""
    return runs.summarize_sync_runs(_read_task_results(spark, folder, "sync"))


def batch_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the batch count and the total and mean batch write time for each table load."""
    return runs.summarize_batches(_read_task_results(spark, folder, *runs.LOAD_JOBS))


def batch_duration_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate batch write time percentiles per table, across all sites and runs."""
    return runs.estimate_batch_percentiles(
        _read_task_results(spark, folder, *runs.LOAD_JOBS)
    )


def load_duration_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train on loads before the cutoff and return predicted and actual durations for the rest."""
    loads = duration_model.get_successful_loads(
        Inputs(spark, folder).table("task_results")
    )
    is_training = F.col("started_at") < to_utc_ntz(TRAINING_CUTOFF)
    model_path = new_work_dir(spark, "duration-model")
    duration_model.train(loads.where(is_training), model_path)
    return duration_model.predict(loads.where(~is_training), model_path).select(
        "result_id", "actual_seconds", "predicted_seconds", "over_limit"
    )


def daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Count the published document headers and lines written on each of the last 30 load days."""
    inputs = Inputs(spark, folder)
    documents = {name: inputs.slot(name) for name in ("bkpf", "bseg")}
    return volumes.count_rows_per_load_day(documents, days=30)


def last_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last load time of each stored table that has provenance columns."""
    return volumes.get_last_load_times(
        _read_tables(spark, folder, ["bkpf", "bseg", "csks", "cepc"])
    )


def largest_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 largest stored tables across all sites and both slots."""
    return volumes.get_largest_tables(_read_tables(spark, folder, TABLES), limit=20)


def compare_slot_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tables whose row counts differ between the two slots."""
    return volumes.find_slot_count_mismatches(_read_tables(spark, folder, TABLES))


def source_count_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the row counts in each site's latest report with the published row counts."""
    inputs = Inputs(spark, folder)
    entries = explode_report_entries(get_latest_reports(inputs.table("status_polls")))
    return volumes.reconcile_row_counts(
        entries, {name: inputs.slot(name) for name in TABLES}
    )


def approx_feed_key_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feed's row count and approximate distinct key count per site and source."""
    feed = Inputs(spark, folder).table("bseg_feed")
    return volumes.estimate_distinct_keys(feed, [SITE, "origin"], DOCUMENT_LINES.key)


def _read_task_results(spark: SparkSession, folder: str, *jobs: str) -> DataFrame:
    return runs.filter_tasks_by_job(Inputs(spark, folder).table("task_results"), *jobs)


def _read_tables(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    return {name: Inputs(spark, folder).table(name) for name in names}
