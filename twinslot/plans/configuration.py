"""Read the table configuration: each site's tables, their sources and their load modes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinslot.functions.text import (
    checked_table_name,
    key_names,
    non_empty,
    statement_text,
)
from twinslot.model import CORE, SIDE, SITE
from twinslot.operators.joins import join_group_attributes
from twinslot.operators.ordered_groups import OrderedGroups

# Name of the configuration table in a store.
CONFIG_TABLE = "admin.table_config"

PENDING = "pending"
READY = "ready"
BLOCKED = "blocked"

# Values treated as true in a manually entered flag.
TRUTHY_VALUES = ("true", "1", "yes", "oui")


def setup_prevents_load() -> Column:
    """Check whether the setup status is pending or blocked. Any other status allows loading."""
    return F.col("setup_status").isin(PENDING, BLOCKED)


def has_side_query() -> Column:
    return non_empty(F.col("side_query"))


def list_configured_tables(config: DataFrame) -> DataFrame:
    """List each site's tables, numbered with secondary-source tables first and then by name."""
    flagged = config.withColumn("_from_core", ~has_side_query())
    site_groups = OrderedGroups(flagged, [SITE], ["_from_core", "table_name"])
    legacy_flag = F.col("legacy_enable")
    return site_groups.row_number(flagged, "position").select(
        SITE,
        "table_name",
        F.col("position").cast("int"),
        "enabled",
        F.when(F.col("_from_core"), CORE).otherwise(SIDE).alias("source_type"),
        F.when(non_empty(F.col("delta")), F.col("delta"))
        .otherwise("-")
        .alias("delta_label"),
        "setup_status",
        checked_table_name(F.col("table_name")).alias("checked_name"),
        (legacy_flag.isNull() | F.lower(legacy_flag).isin(*TRUTHY_VALUES)).alias(
            "legacy_on"
        ),
    )


def find_unready_tables(config: DataFrame) -> DataFrame:
    """Return enabled tables whose setup is not ready, with each site's count of blocked tables."""
    status = F.col("setup_status")
    blocked_counts = config.groupBy(SITE).agg(
        F.count_if(status == BLOCKED).alias("site_blocked")
    )
    tables = config.where(F.col("enabled") & (status != READY))
    return join_group_attributes(
        tables.select(SITE, "table_name", "setup_status", "updated_at"),
        blocked_counts,
        [SITE],
    )


def list_side_queries(config: DataFrame) -> DataFrame:
    """List the secondary source's enabled extraction queries. Tables without a key are append-only."""
    query = statement_text("side_query")
    keys = F.array_join(key_names("primary_key"), ",")
    return config.where(F.col("enabled") & has_side_query()).select(
        SITE,
        "table_name",
        query.alias("query_text"),
        (query != "").alias("runnable"),
        keys.alias("key_list"),
        F.when(keys == "", "append").otherwise("upsert").alias("load_mode"),
    )


def get_delta_sites(config: DataFrame, table_name: str) -> DataFrame:
    """Return the sites that have incremental loads configured for a table."""
    has_delta = (F.col("table_name") == table_name) & non_empty(F.col("delta"))
    return config.where(has_delta).select(SITE)
