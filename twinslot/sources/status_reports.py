"""Parse the primary source's status reports.

A poll contains a report if the response is HTTP 200 with a JSON object body:
``{"start": T, "finish": T, "status": [{"name", "status", "mode", "count", ...}, ...]}``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinslot.functions.expressions import let
from twinslot.functions.strict_json import Json, get_json_root, with_parsed_json
from twinslot.functions.times import is_valid_finish, utc_text
from twinslot.model import SITE
from twinslot.operators.dedupe import last_per_key
from twinslot.operators.joins import join_group_attributes

POLL_COLUMNS = ("poll_id", SITE, "polled_at")
POLL_ORDER = ("polled_at", "poll_id")

# OK marks a table as ready to fetch. UNKNOWN is the default for a missing status or mode.
OK = "OK"
UNKNOWN = "UNKNOWN"

# Maps each JSON field of an entry to (column name, default when absent).
_ENTRY_FIELDS = {
    "status": ("status", UNKNOWN),
    "mode": ("mode", UNKNOWN),
    "count": ("row_count", 0),
    "row_size": ("row_size", 0),
    "finish": ("table_finish", None),
}


def read_reports(polls: DataFrame) -> DataFrame:
    """Return the polls that contain a report, parsed once for this module's column functions."""
    return with_parsed_json(polls.where(F.col("http_status") == 200), "body").where(
        get_json_root().is_object
    )


def get_latest_reports(polls: DataFrame) -> DataFrame:
    """Return the latest row of :func:`read_reports` for each site.

    A site's older responses are parsed only if its latest response is not a valid report.
    """
    responses = polls.where(F.col("http_status") == 200)
    latest = read_reports(last_per_key(responses, [SITE], POLL_ORDER)).select(
        *polls.columns
    )
    older = read_reports(
        join_group_attributes(responses, latest.select(SITE), [SITE], "left_anti")
    )
    fallbacks = last_per_key(older.select(*polls.columns), [SITE], POLL_ORDER)
    return read_reports(latest.unionByName(fallbacks))


def explode_report_entries(reports: DataFrame) -> DataFrame:
    """Return one row per report and table: status, mode, row count, row size and finish time."""
    return reports.select(
        "poll_id", SITE, F.inline(_parse_entries(list(_ENTRY_FIELDS)))
    )


def get_entries_with_latest_flag(polls: DataFrame) -> DataFrame:
    """Return all report entries, with ``is_latest`` set for those in each site's latest report."""
    reports = read_reports(polls)
    latest = reports.groupBy(SITE).agg(
        F.max(F.struct(*POLL_ORDER))["poll_id"].alias("poll_id")
    )
    latest_flags = latest.select("poll_id", F.lit(True).alias("is_latest"))
    return (
        explode_report_entries(reports)
        .join(latest_flags, "poll_id", "left")
        .fillna({"is_latest": False})
    )


def report_start() -> Column:
    """Return the raw start time of the source's export; null if it is not a string."""
    return get_json_root()["start"].string


def report_finish() -> Column:
    """Return the raw finish time of the source's export; null or empty while it is running."""
    return get_json_root()["finish"].string


def normalized_finish_time() -> Column:
    """Return the finish time as a sortable UTC string; null if it is missing or a placeholder."""
    return let(
        report_finish(),
        lambda finish: F.when(is_valid_finish(finish), utc_text(finish)),
    )


def table_statuses() -> Column:
    """Return a map of uppercase table name to reported status."""
    return F.map_from_entries(_parse_entries(["status"]))


def report_digest() -> Column:
    """Hash the report's canonical JSON, so that equivalent reports have the same digest."""
    return F.sha2(get_json_root().canonical_text, 256)


def _parse_entries(fields: Sequence[str]) -> Column:
    """Parse the status array's named entries, keeping the last one per uppercase table name."""

    def parse_field(item: Column, field: str) -> Column:
        column_name, default = _ENTRY_FIELDS[field]
        json_value = Json(item[field])
        value = json_value.integer if isinstance(default, int) else json_value.string
        return F.when(json_value.is_absent, default).otherwise(value).alias(column_name)

    def parse_entry(item: Column, position: Column) -> Column:
        return F.struct(
            F.upper(Json(item["name"]).string).alias("table_name"),
            position.alias("position"),
            *(parse_field(item, field) for field in fields),
        )

    def deduplicate_by_name(sorted_entries: Column) -> Column:
        def is_last(item: Column, index: Column) -> Column:
            return ~item["table_name"].eqNullSafe(
                F.get(sorted_entries, index + 1)["table_name"]
            )

        return F.transform(
            F.filter(sorted_entries, is_last), lambda item: item.dropFields("position")
        )

    entry_schema = ",".join(f"{field}:variant" for field in ("name", *fields))
    entries = F.transform(
        get_json_root()["status"].cast(f"array<struct<{entry_schema}>>"), parse_entry
    )
    named_entries = F.filter(entries, lambda item: item["table_name"] != "")
    return let(F.sort_array(named_entries), deduplicate_by_name)
