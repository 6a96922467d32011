"""Plan the primary source's loads from the configuration and each site's latest report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinslot.functions.text import non_empty, trimmed
from twinslot.functions.times import day_text
from twinslot.model import SITE
from twinslot.operators.delta import import_type
from twinslot.plans.configuration import READY, setup_prevents_load
from twinslot.plans.gate import LoadMarks
from twinslot.sources.json_pages import DEFAULT_PAGE_SIZE
from twinslot.sources.status_reports import (
    OK,
    get_latest_reports,
    explode_report_entries,
)

_PAGES_PER_BATCH = 10_000


def get_available_tables(polls: DataFrame) -> DataFrame:
    """Return the tables that can be fetched according to each site's latest report."""
    return explode_report_entries(get_latest_reports(polls)).where(
        F.col("status") == OK
    )


def delta_from() -> Column:
    """Return a delta load's start date, or null (full load) if the delta column or watermark is missing."""
    return F.when(non_empty(F.col("delta")), day_text(F.col("last_start")))


def plan_table_loads(
    config: DataFrame, polls: DataFrame, watermarks: LoadMarks
) -> DataFrame:
    """Return the load type (full or delta) and start date for each enabled, available table."""
    available = get_available_tables(polls).withColumnRenamed("table_name", "_name")
    enabled = config.where("enabled").withColumn("_name", F.upper("table_name"))
    start_date = delta_from()
    return watermarks.add_to(enabled.join(available, [SITE, "_name"])).select(
        SITE,
        "table_name",
        "primary_key",
        (trimmed("primary_key") == "").alias("needs_key"),
        import_type(start_date).alias("import_type"),
        F.when(start_date.isNotNull(), F.col("delta")).alias("delta_column"),
        start_date.alias("delta_from"),
        F.col("row_count").alias("source_rows"),
        "table_finish",
    )


def check_load_readiness(requested: DataFrame, config: DataFrame) -> DataFrame:
    """Return the readiness of each requested site and table, with its primary key if ready."""
    table_key = [SITE, "table_name"]
    status = F.col("setup_status")
    readiness = (
        F.when(status.isNull(), "not_configured")
        .when(setup_prevents_load(), status)
        .otherwise(READY)
    )
    return (
        requested.select(*table_key)
        .join(config, table_key, "left")
        .select(
            *table_key,
            readiness.alias("readiness"),
            F.when(readiness == READY, F.col("primary_key")).alias("primary_key"),
        )
    )


def validate_table_selection(
    table_names: Sequence[str], config: DataFrame, polls: DataFrame
) -> DataFrame:
    """Return the ``stop_reason`` per configured site and selected table; null if it can be loaded."""
    table_key = [SITE, "table_name"]
    sites = config.select(SITE).distinct()
    requested = sites.withColumn("table_name", F.explode(F.lit(list(table_names))))
    stop_reason = (
        F.when(~F.col("enabled").eqNullSafe(True), "unknown_table")
        .when(setup_prevents_load(), "not_ready")
        .when(F.col("status").isNull(), "missing_tables")
    )
    joined = requested.join(config, table_key, "left").join(
        get_available_tables(polls), table_key, "left"
    )
    return joined.select(*table_key, stop_reason.alias("stop_reason"))


def plan_page_requests(
    tables: DataFrame, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Return one row per page needed to fetch ``row_count`` rows for each entry in ``tables``.

    Batches of pages are repartitioned before being exploded into individual pages, so that a
    single task does not generate every page of a very large table.
    """
    row_count = F.col("row_count")
    offset = F.col("page_offset")
    batch_rows = F.lit(page_size * _PAGES_PER_BATCH).cast("bigint")
    batch_start = F.col("_first")
    step = F.lit(page_size).cast("bigint")
    num_partitions = int(tables.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    offsets = F.sequence(
        batch_start, F.least(batch_start + batch_rows, row_count) - 1, step
    )
    return (
        tables.where(row_count > 0)
        .withColumn(
            "_first", F.explode(F.sequence(F.lit(0), row_count - 1, batch_rows))
        )
        .repartition(num_partitions, *tables.columns, batch_start)
        .withColumn("page_offset", F.explode(offsets))
        .select(
            *(name for name in tables.columns if name != "row_count"),
            (F.call_function("div", offset, step) + 1).alias("page_no"),
            offset,
            F.lit(page_size).alias("page_limit"),
            F.least(step, row_count - offset).cast("int").alias("rows_expected"),
        )
    )
