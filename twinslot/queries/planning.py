"""Queries for status reports, import readiness checks, load plans and incremental filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinslot.functions.times import day_text, is_valid_finish, utc_text
from twinslot.jobs import monitor
from twinslot.ledger import DOCUMENT_HEADERS as HEADERS
from twinslot.ledger import PAGED_TABLES
from twinslot.model import SITE
from twinslot.operators import delta
from twinslot.operators.provenance import without_provenance
from twinslot.plans import configuration, gate, loads
from twinslot.queries.night import LAST_IMPORT, create_seeded_store
from twinslot.sources import status_reports
from twinslot.sources.inputs import Inputs

# Report start time used as the watermark for the delta queries.
CATCH_UP_FROM = "2026-02-17T23:30:00-05:00"


def parse_status_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the status reports into one row per report and source table."""
    entries = status_reports.get_entries_with_latest_flag(
        Inputs(spark, folder).table("status_polls")
    )
    detail_columns = [
        "status",
        "mode",
        "row_count",
        "row_size",
        "table_finish",
        "is_latest",
    ]
    return entries.select("poll_id", "table_name", SITE, *detail_columns)


def normalize_report_times(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize each report's finish time to UTC and derive the delta date from its start time."""
    reports = status_reports.read_reports(Inputs(spark, folder).table("status_polls"))
    start_time = status_reports.report_start()
    finish_time = status_reports.report_finish()
    return reports.select(
        "poll_id",
        SITE,
        is_valid_finish(finish_time).alias("finish_valid"),
        utc_text(finish_time).alias("finish_utc"),
        F.coalesce(day_text(start_time), F.lit("")).alias("delta_date"),
    )


def status_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Return the change log of reports that differ from their site's previous report."""
    inputs = Inputs(spark, folder)
    store = create_seeded_store(inputs)
    return store.read(
        monitor.CHANGE_LOG, monitor.run_monitor(store, inputs.table("status_polls"))
    )


def fresh_report_triggers(spark: SparkSession, folder: str) -> DataFrame:
    """Determine which reports trigger an import and which are skipped."""
    return gate.replay_freshness_checks(Inputs(spark, folder).table("status_polls"))


def polling_waits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of polls and the time each import spent waiting for its report."""
    return gate.compute_polling_stats(Inputs(spark, folder).table("status_polls"))


def import_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether the nightly import can start at each site."""
    inputs = Inputs(spark, folder)
    polls = inputs.table("status_polls")
    config = inputs.table("table_config")
    return gate.evaluate_latest_reports(polls, config, LAST_IMPORT).select(
        SITE, "poll_id", "tables_enabled", "tables_missing", "tables_unready", "verdict"
    )


def missing_tables(spark: SparkSession, folder: str) -> DataFrame:
    """List the enabled tables that are missing or marked as failed in each finished report."""
    inputs = Inputs(spark, folder)
    return gate.find_unavailable_tables(
        inputs.table("status_polls"), inputs.table("table_config")
    )


def load_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the nightly load plan with each table's load mode (full or delta) and start date."""
    inputs = Inputs(spark, folder)
    config = inputs.table("table_config")
    polls = inputs.table("status_polls")
    return loads.plan_table_loads(config, polls, LAST_IMPORT)


def table_readiness(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each table in a site's latest report is ready to load."""
    inputs = Inputs(spark, folder)
    latest_reports = status_reports.get_latest_reports(inputs.table("status_polls"))
    return loads.check_load_readiness(
        status_reports.explode_report_entries(latest_reports),
        inputs.table("table_config"),
    )


def correction_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each site can manually reload its headers and cost centres, and if not, why."""
    inputs = Inputs(spark, folder)
    table_names = [spec.source_name for spec in PAGED_TABLES]
    return loads.validate_table_selection(
        table_names, inputs.table("table_config"), inputs.table("status_polls")
    )


def page_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Plan the page requests for a full load of each available table."""
    available_tables = loads.get_available_tables(
        Inputs(spark, folder).table("status_polls")
    )
    return loads.plan_page_requests(
        available_tables.select(SITE, "table_name", "row_count")
    )


def side_query_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the normalized query, key list and load mode for each side source table."""
    return configuration.list_side_queries(Inputs(spark, folder).table("table_config"))


def config_listing(spark: SparkSession, folder: str) -> DataFrame:
    """List each site's configured tables with their source, delta column and flags."""
    return configuration.list_configured_tables(
        Inputs(spark, folder).table("table_config")
    )


def unready_tables(spark: SparkSession, folder: str) -> DataFrame:
    """List the enabled tables whose setup is not ready."""
    return configuration.find_unready_tables(
        Inputs(spark, folder).table("table_config")
    )


def delta_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Select the headers for an incremental load, or all headers at sites with no delta configured."""
    inputs = Inputs(spark, folder)
    delta_sites = configuration.get_delta_sites(
        inputs.table("table_config"), HEADERS.source_name
    )
    headers = without_provenance(inputs.slot("bkpf"))
    return delta.select_delta_per_site(headers, delta_sites, ["cpudt"], CATCH_UP_FROM)


def delta_by_header(spark: SparkSession, folder: str) -> DataFrame:
    """Select the lines of documents entered since the last report."""
    inputs = Inputs(spark, folder)
    lines = without_provenance(inputs.slot("bseg"))
    headers = inputs.slot("bkpf")
    return delta.select_delta_by_header(
        lines, headers, HEADERS.site_key, ["cpudt"], CATCH_UP_FROM
    )


def delta_multi_column(spark: SparkSession, folder: str) -> DataFrame:
    """Select the headers entered or changed since the last report, labelled with a ``reason``."""
    headers = without_provenance(Inputs(spark, folder).slot("bkpf"))
    start_date = delta.delta_start_date(CATCH_UP_FROM)
    is_new, is_changed = (
        delta.changed_since(headers, [name], start_date) for name in ("cpudt", "aedat")
    )
    reason = (
        F.when(is_new & is_changed, "both").when(is_new, "entered").otherwise("changed")
    )
    return headers.where(is_new | is_changed).withColumn("reason", reason)
