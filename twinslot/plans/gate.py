"""Check import preconditions: a finished, fresh report in which every enabled table is available."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinslot.functions.text import non_empty
from twinslot.functions.times import seconds_between
from twinslot.model import SITE
from twinslot.operators.joins import join_group_attributes
from twinslot.operators.ordered_groups import OrderedGroups
from twinslot.plans.configuration import setup_prevents_load
from twinslot.session import materialize
from twinslot.sources import status_reports as source
from twinslot.sources.status_reports import OK, POLL_COLUMNS, POLL_ORDER


@dataclass(frozen=True)
class LoadMarks:
    """Watermarks from the last report that each site loaded.

    Attributes:
        report_start: Start time as written by the source; the next delta load begins on that day.
        report_finish: Finish time as ``YYYY-MM-DDTHH:MM:SS`` in UTC; only later reports are fresh.
        sites: Per-site overrides, as rows of ``site_id`` and these two columns.
    """

    report_start: str | None = None
    report_finish: str | None = None
    sites: DataFrame | None = None

    def add_to(self, rows: DataFrame) -> DataFrame:
        """Add ``last_start`` and ``last_finish``, which are null for a site with no previous load."""
        start = F.lit(self.report_start or None).cast("string")
        finish = F.lit(self.report_finish or None).cast("string")
        if self.sites is not None:
            overrides = F.struct("report_start", "report_finish").alias("_own")
            rows = join_group_attributes(
                rows, self.sites.select(SITE, overrides), [SITE]
            )
            start = F.coalesce("_own.report_start", start)
            finish = F.coalesce("_own.report_finish", finish)
        return rows.withColumns({"last_start": start, "last_finish": finish}).drop(
            "_own"
        )


def evaluate_latest_reports(
    polls: DataFrame, config: DataFrame, watermarks: LoadMarks, force: bool = False
) -> DataFrame:
    """Return one row per configured site, with the verdict on its latest report.

    The verdict is the first match among ``no_report``, ``unfinished``, ``stale``,
    ``missing_tables``, ``not_ready`` and ``go``. ``force`` skips only the staleness check.
    ``report_start`` and ``report_finish`` are the watermarks to save if the site is loaded.
    """
    reports = source.get_latest_reports(polls).select(
        SITE,
        "poll_id",
        source.report_start().alias("report_start"),
        non_empty(source.report_finish()).alias("finished"),
        source.normalized_finish_time().alias("report_finish"),
        source.table_statuses().alias("statuses"),
    )
    enabled = F.col("enabled")
    sites = (
        join_group_attributes(config, reports, [SITE])
        .groupBy(SITE, "poll_id", "report_start", "finished", "report_finish")
        .agg(
            F.count_if(enabled).alias("tables_enabled"),
            F.count_if(enabled & ~_source_status().eqNullSafe(OK)).alias(
                "tables_missing"
            ),
            F.count_if(enabled & setup_prevents_load()).alias("tables_unready"),
        )
    )
    verdict = (
        F.when(F.col("poll_id").isNull(), "no_report")
        .when(~F.col("finished"), "unfinished")
        .when(
            F.lit(not force) & (F.col("report_finish") <= F.col("last_finish")), "stale"
        )
        .when(F.col("tables_missing") > 0, "missing_tables")
        .when(F.col("tables_unready") > 0, "not_ready")
        .otherwise("go")
    )
    return watermarks.add_to(sites).withColumn("verdict", verdict)


def find_unavailable_tables(polls: DataFrame, config: DataFrame) -> DataFrame:
    """Return the enabled tables that are ``absent`` or ``not_ok`` in each finished report."""
    reports = (
        source.read_reports(polls)
        .where(non_empty(source.report_finish()))
        .select("poll_id", SITE, source.table_statuses().alias("statuses"))
    )
    is_listed = F.array_contains(F.map_keys("statuses"), F.upper("table_name"))
    return (
        join_group_attributes(
            reports, config.where("enabled").select(SITE, "table_name"), [SITE], "inner"
        )
        .where(~_source_status().eqNullSafe(OK))
        .select(
            "poll_id",
            "table_name",
            SITE,
            F.when(is_listed, "not_ok").otherwise("absent").alias("reason"),
            _source_status().alias("source_status"),
        )
    )


def replay_freshness_checks(polls: DataFrame) -> DataFrame:
    """Replay the freshness check over all reports to find which would have triggered an import.

    The finish watermark never decreases, so it is the maximum valid finish time of earlier reports.
    A placeholder finish time cannot be compared; it triggers an import, as missing one is worse.
    """
    site_groups = OrderedGroups(polls, [SITE], POLL_ORDER)
    reports = source.read_reports(polls).select(
        *POLL_COLUMNS,
        non_empty(source.report_finish()).alias("finished"),
        source.normalized_finish_time().alias("finish"),
    )
    if site_groups.is_split:
        reports = materialize(reports)
    finish = F.col("finish")
    watermark = F.col("stored_finish")
    decision = (
        F.when(~F.col("finished"), "running")
        .when(finish.isNull(), "invalid")
        .when(watermark.isNull(), "first")
        .when(finish > watermark, "newer")
        .when(finish == watermark, "same")
        .otherwise("older")
    )
    return site_groups.earlier_max(reports, "stored_finish", finish).select(
        "poll_id",
        SITE,
        decision.alias("decision"),
        watermark,
        decision.isin("invalid", "first", "newer").alias("starts_import"),
    )


def compute_polling_stats(polls: DataFrame) -> DataFrame:
    """For each triggered import, return the count and time span of polls since the previous one.

    ``attempts`` includes the triggering poll; ``failed_attempts`` counts polls without a report.
    """
    decisions = replay_freshness_checks(polls).select("poll_id", "starts_import")
    attempts = materialize(
        polls.select(*POLL_COLUMNS).join(decisions, "poll_id", "left")
    )
    starts_import = F.col("starts_import").eqNullSafe(True)
    with_import_count = OrderedGroups(attempts, [SITE], POLL_ORDER).running_count(
        attempts, "_starts", starts_import
    )
    wait_seconds = seconds_between(F.min("polled_at"), F.max("polled_at"))
    return (
        with_import_count.groupBy(
            SITE, (F.col("_starts") + (~starts_import).cast("int")).alias("import_no")
        )
        .agg(
            F.max(F.when(starts_import, F.col("poll_id"))).alias("poll_id"),
            F.count("*").alias("attempts"),
            F.count_if(F.col("starts_import").isNull()).alias("failed_attempts"),
            F.floor(wait_seconds).cast("bigint").alias("waited_seconds"),
        )
        .where(F.col("poll_id").isNotNull())
    )


def _source_status() -> Column:
    return F.col("statuses")[F.upper("table_name")]
