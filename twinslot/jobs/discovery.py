"""Discover and register source tables that a site has not configured yet."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinslot.jobs.configure import build_default_config_rows, normalize_source_names
from twinslot.model import SITE
from twinslot.operators.joins import join_group_attributes
from twinslot.plans.configuration import CONFIG_TABLE
from twinslot.sources.status_reports import get_latest_reports, table_statuses
from twinslot.store import Store, Version

REPORT = "report.discovery"

NOT_OFFERED = "not_offered"
KNOWN = "known"
ADDED = "added"
NOT_ADDED = "not_added"


def run_discovery(
    store: Store,
    polls: DataFrame,
    config: DataFrame,
    run_time: datetime,
    requested: Sequence[str] | None = None,
    base: Version | None = None,
) -> Version:
    """Register each site's available but unconfigured tables, limited to ``requested`` if given.

    Tables are added as enabled and pending so that the next setup run processes them.
    ``report.discovery`` records the state of every available or requested table. If ``config``
    was read from the store, pass that version as ``base`` to avoid overwriting concurrent edits.
    """
    base = base or store.current()
    report = store.write(REPORT, _classify_tables(polls, config, requested))
    new_rows = build_default_config_rows(
        config, store.read(report.where("state", ADDED)), run_time
    )
    updated_config = store.write(CONFIG_TABLE, config.unionByName(new_rows))
    return store.commit(
        base, "discovery", {CONFIG_TABLE: updated_config, REPORT: report}
    )


def with_site_totals(report: DataFrame) -> DataFrame:
    """Add per-site counts of available, new and added tables to a discovery report."""
    state = F.col("state")
    totals = report.groupBy(SITE).agg(
        F.count_if(state != NOT_OFFERED).alias("tables_available"),
        F.count_if(state.isin(ADDED, NOT_ADDED)).alias("tables_new"),
        F.count_if(state == ADDED).alias("tables_added"),
    )
    return join_group_attributes(report, totals, [SITE])


def _classify_tables(
    polls: DataFrame, config: DataFrame, requested: Sequence[str] | None
) -> DataFrame:
    requested_names = normalize_source_names(requested or ())
    offered = F.col("_offered")
    name = F.col("table_name")
    candidates = (
        get_latest_reports(polls)
        .select(
            SITE, F.coalesce(F.map_keys(table_statuses()), F.array()).alias("_offered")
        )
        .select(
            SITE,
            F.size(offered).alias("_offered_count"),
            F.posexplode(F.array_union(offered, F.lit(requested_names))).alias(
                "_index", "table_name"
            ),
        )
    )
    configured = config.select(SITE, F.upper(name).alias("table_name")).distinct()
    state = (
        F.when(F.col("_index") >= F.col("_offered_count"), NOT_OFFERED)
        .when(F.col("_known"), KNOWN)
        .when(F.lit(requested is None) | name.isin(requested_names), ADDED)
        .otherwise(NOT_ADDED)
    )
    joined = candidates.join(
        configured.withColumn("_known", F.lit(True)), [SITE, "table_name"], "left"
    )
    return joined.select(SITE, name, state.alias("state"))
