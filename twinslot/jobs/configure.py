"""Edit the table configuration for selected sites or for all sites.

Each edit takes a configuration and returns an updated one; :func:`save_config` publishes it.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinslot.functions.text import IDENTIFIER, trimmed
from twinslot.functions.times import to_utc_ntz
from twinslot.model import SITE
from twinslot.operators.lookup import anti_join_keys
from twinslot.operators.provenance import align_to_schema
from twinslot.plans.configuration import CONFIG_TABLE, PENDING
from twinslot.store import Store, Version

# New tables default to a full load using the source's primary key, once they pass setup.
DEFAULT_TABLE_SETTINGS = {
    "enabled": True,
    "primary_key": "",
    "delta": "",
    "setup_status": PENDING,
}

_TABLE_KEY = [SITE, "table_name"]


def build_default_config_rows(
    config: DataFrame, tables: DataFrame, run_time: datetime
) -> DataFrame:
    """Build configuration rows for ``tables`` with the default settings."""
    defaults = {name: F.lit(value) for name, value in DEFAULT_TABLE_SETTINGS.items()}
    return align_to_schema(
        tables.withColumns({**defaults, "updated_at": to_utc_ntz(run_time)}),
        config.schema,
    )


def add_tables(
    config: DataFrame,
    table_names: Sequence[str],
    run_time: datetime,
    sites: Sequence[int] | None = None,
) -> DataFrame:
    """Add any missing ``table_names`` for ``sites``, which defaults to all configured sites."""
    if invalid_names := [
        name for name in table_names if not re.fullmatch(IDENTIFIER, name.strip())
    ]:
        raise ValueError(f"not usable as table names: {invalid_names}")
    if sites is None:
        target_sites = config.select(SITE).distinct()
    else:
        site_ids = F.lit(sorted(set(sites))).cast("array<bigint>")
        target_sites = config.sparkSession.range(1).select(
            F.explode(site_ids).alias(SITE)
        )
    requested = target_sites.withColumn(
        "table_name", F.explode(F.lit(normalize_source_names(table_names)))
    )
    existing = config.select(SITE, F.upper("table_name").alias("table_name")).distinct()
    return config.unionByName(
        build_default_config_rows(
            config, anti_join_keys(requested, existing, _TABLE_KEY), run_time
        )
    )


def update_tables(
    config: DataFrame,
    table_names: Sequence[str],
    settings: Mapping[str, object],
    run_time: datetime,
    sites: Sequence[int] | None = None,
) -> DataFrame:
    """Apply ``settings`` to the existing configuration rows for ``table_names``.

    To accept a blocked table's new schema, set its ``setup_status`` to ``pending``.
    """
    if not settings or not settings.keys() <= set(config.columns) - set(_TABLE_KEY):
        raise ValueError(f"expected some settings of a table, not {list(settings)}")
    updates = {name: F.lit(value) for name, value in settings.items()}
    updates["updated_at"] = to_utc_ntz(run_time)
    is_selected = _is_selected(table_names, sites)
    return config.withColumns(
        {
            name: F.when(is_selected, value).otherwise(F.col(name))
            for name, value in updates.items()
        }
    )


def remove_tables(
    config: DataFrame, table_names: Sequence[str], sites: Sequence[int] | None = None
) -> DataFrame:
    """Remove ``table_names`` from the configuration without deleting their stored rows."""
    return config.where(~_is_selected(table_names, sites))


def save_config(store: Store, base: Version, config: DataFrame) -> Version:
    """Publish a configuration that was derived from the one in ``base``."""
    return store.commit(
        base, "configure", {CONFIG_TABLE: store.write(CONFIG_TABLE, config)}
    )


def normalize_source_names(table_names: Sequence[str]) -> list[str]:
    """Trim and uppercase user-entered names to match the source, dropping blanks and duplicates."""
    return sorted({name.strip().upper() for name in table_names} - {""})


def _is_selected(table_names: Sequence[str], sites: Sequence[int] | None) -> Column:
    name_matches = F.upper(trimmed("table_name")).isin(
        normalize_source_names(table_names)
    )
    return (
        name_matches if sites is None else name_matches & F.col(SITE).isin(list(sites))
    )
