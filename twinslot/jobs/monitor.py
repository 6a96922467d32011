"""Log a site's status report only when it differs from the previous one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinslot.functions.expressions import or_zero
from twinslot.jobs.loading import write_replacement_patch
from twinslot.model import SITE
from twinslot.operators.dedupe import last_per_key
from twinslot.operators.joins import join_group_attributes
from twinslot.operators.ordered_groups import OrderedGroups
from twinslot.sources.status_reports import (
    POLL_COLUMNS,
    POLL_ORDER,
    read_reports,
    report_digest,
)
from twinslot.store import Store, StoredTable, Version

CHANGE_LOG = "log.status_changes"
SEEN_REPORTS = "log.status_reports"
LAST_REPORTS = "admin.last_reports"

_LOG_KEY = [SITE, "poll_id"]
_LOG_COLUMNS = (*POLL_COLUMNS, "change_no", "previous_poll_id", "body")
_EMPTY_LAST_REPORTS = StoredTable(
    {
        SITE: "bigint",
        "polled_at": "timestamp_ntz",
        "poll_id": "bigint",
        "digest": "string",
        "change_no": "bigint",
    }
)


def run_monitor(store: Store, polls: DataFrame) -> Version:
    """Append the changes in ``polls`` to ``log.status_changes``, resuming from the last run."""
    base = store.current()
    return store.commit(base, "monitor", write_changes(store, base, polls))


def write_changes(
    store: Store, base: Version, polls: DataFrame
) -> dict[str, StoredTable]:
    """Write the updated logs and each site's latest report for the caller to commit atomically.

    Reports are compared as JSON values, and replayed reports are ignored. A late-arriving report
    causes its site's change log to be recomputed from that site's full report history.
    """
    last_reports = store.read(base.tables.get(LAST_REPORTS, _EMPTY_LAST_REPORTS))
    last_state = F.struct(
        F.struct(*POLL_ORDER).alias("position"), "digest", "change_no"
    )
    polls = join_group_attributes(
        polls, last_reports.select(SITE, last_state.alias("_last")), [SITE]
    )
    is_late = (F.struct(*POLL_ORDER) <= F.col("_last.position")).eqNullSafe(True)
    if SEEN_REPORTS in base.tables:
        new_late_polls = polls.where(is_late).join(
            store.read(SEEN_REPORTS, base), _LOG_KEY, "left_anti"
        )
        polls = polls.where(~is_late).unionByName(new_late_polls)
    parsed = read_reports(polls).select(
        *POLL_COLUMNS, report_digest().alias("digest"), "body", "_last"
    )
    staged = store.write(SEEN_REPORTS, parsed)
    history = store.appended(base, SEEN_REPORTS, staged.without("_last"))
    reports = store.read(staged)

    late_sites = reports.where(is_late).select(SITE).distinct()
    needs_recompute = CHANGE_LOG in base.tables and not late_sites.isEmpty()
    if needs_recompute:
        late_site_history = join_group_attributes(
            store.read(history), late_sites, [SITE], "left_semi"
        )
        reports = join_group_attributes(
            reports, late_sites, [SITE], "left_anti"
        ).unionByName(late_site_history, True)
        last_reports = join_group_attributes(
            last_reports, late_sites, [SITE], "left_anti"
        )
    classified = store.write(CHANGE_LOG, _detect_status_changes(reports), _LOG_KEY)
    changes = classified.where("verdict", "changed").select(*_LOG_COLUMNS)
    if needs_recompute:
        change_log = base.table(CHANGE_LOG)
        outdated_df = join_group_attributes(
            store.read(change_log), late_sites, [SITE], "left_semi"
        )
        change_log, _ = write_replacement_patch(
            store, CHANGE_LOG, change_log, outdated_df, store.read(changes)
        )
    else:
        change_log = store.appended(base, CHANGE_LOG, changes)

    candidates = last_reports.unionByName(
        store.read(classified.select(*last_reports.columns))
    )
    latest = store.write(
        LAST_REPORTS, last_per_key(candidates, [SITE], POLL_ORDER), [SITE]
    )
    return {CHANGE_LOG: change_log, SEEN_REPORTS: history, LAST_REPORTS: latest}


def _detect_status_changes(reports: DataFrame) -> DataFrame:
    """Return each report with its ``verdict`` and per-site running change count, resuming from ``_last``."""
    site_groups = OrderedGroups(reports, [SITE], POLL_ORDER)
    last_state = F.col("_last")
    previous = F.col("_previous")
    has_changed = ~F.col("digest").eqNullSafe(
        F.coalesce(previous["digest"], last_state["digest"])
    )
    lagged_df = site_groups.previous(reports, "_previous", ["digest"])
    return site_groups.running_count(lagged_df, "_changes", has_changed).select(
        *POLL_COLUMNS,
        "digest",
        F.when(has_changed, "changed").otherwise("same").alias("verdict"),
        (F.col("_changes") + or_zero(last_state["change_no"])).alias("change_no"),
        F.coalesce(previous["poll_id"], last_state["position"]["poll_id"]).alias(
            "previous_poll_id"
        ),
        F.when(has_changed, F.col("body")).alias("body"),
    )
