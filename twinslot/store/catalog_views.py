"""Expose the published version as Spark catalog views that any session can query by name.

A persistent view must be defined in SQL, so each data directory is registered as an external table
in a second database, ``<database>_files``. The view combines them as :meth:`Store.read` does.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from twinslot.model import SITE, SLOTS, qualified_name
from twinslot.operators.provenance import HIDDEN_COLUMNS
from twinslot.store.custom_views import (
    ViewRefreshResult,
    ViewTemplate,
    for_each_template,
)
from twinslot.store.public_views import (
    EXCEPTED_SITES,
    SERVED_SLOT,
    SERVED_SLOTS,
    get_default_slot,
    list_slot_tables,
)
from twinslot.store.versions import DELETED, Part, Store, StoredTable, Version

_EXTERNAL_TABLE_PATTERN = re.compile("folder_[0-9a-f]{32}")


def replace_views(
    store: Store,
    version: Version,
    database: str,
    templates: str | None,
    parameters: Mapping[str, object],
) -> list[ViewRefreshResult]:
    """Point each ``<database>.<table>`` view at ``version``, then rebuild the custom views."""
    spark = store.spark
    external_tables = _ExternalTables(store, f"{database}_files")
    for name in (database, external_tables.database):
        location = f"{store.root}/catalog/{name}"
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {{path}}", path=location
        )
    tables = list_slot_tables(version, *SLOTS)
    for table in tables:
        query = _build_public_query(version, table, external_tables)
        spark.sql(f"CREATE OR REPLACE VIEW {database}.`{table}` AS {query}")
    external_tables.forget_unused()

    def create_view(template: ViewTemplate) -> None:
        if template.name in tables:
            raise ValueError(f"{template.name} is the name of a public view")
        query = template.over_views(f"{database}.")
        spark.sql(
            f"CREATE OR REPLACE VIEW {database}.{template.name} AS {query}",
            dict(parameters),
        )

    try:
        return for_each_template(store, templates, create_view) if templates else []
    except FileNotFoundError as error:
        return [ViewRefreshResult(templates, error=str(error))]


@dataclass
class _ExternalTables:
    """Manages external tables over a version's directories. Dropping one keeps its data files."""

    store: Store
    database: str
    used: set[str] = field(default_factory=set)

    def rows(self, table: StoredTable, part: Part) -> str:
        """Register ``part`` as an external table and return its ``FROM`` and ``WHERE`` clauses."""
        columns = {
            **table.columns,
            **dict.fromkeys(part.where, "string"),
            DELETED: "boolean",
        }
        schema = ", ".join(
            f"`{name}` {data_type}" for name, data_type in columns.items()
        )
        name = (
            "folder_"
            + hashlib.sha256(f"{part.path} {schema}".encode()).hexdigest()[:32]
        )
        if name not in self.used:
            self.used.add(name)
            self.store.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.database}.{name} ({schema}) "
                "USING parquet LOCATION {path}",
                path=part.path,
            )
        conditions = (f"`{column}` = '{value}'" for column, value in part.where.items())
        return f"FROM {self.database}.{name} WHERE {' AND '.join(conditions) or 'true'}"

    def forget_unused(self) -> None:
        spark = self.store.spark
        for entry in spark.sql(f"SHOW TABLES IN {self.database}").collect():
            if (
                _EXTERNAL_TABLE_PATTERN.fullmatch(entry.tableName)
                and entry.tableName not in self.used
            ):
                spark.sql(f"DROP TABLE {self.database}.{entry.tableName}")


def _build_public_query(
    version: Version, name: str, external_tables: _ExternalTables
) -> str:
    slot_tables = {
        slot: version.tables.get(qualified_name(slot, name)) for slot in SLOTS
    }
    slot_tables = {
        slot: table.without(*HIDDEN_COLUMNS)
        for slot, table in slot_tables.items()
        if table
    }
    columns = dict.fromkeys(
        column for table in slot_tables.values() for column in table.columns
    )

    default_slot = get_default_slot(version)
    override_sites = version.state.get(EXCEPTED_SITES, [])
    override_filter = (
        f"{SITE} IN ({', '.join(map(str, override_sites))})"
        if override_sites
        else "false"
    )
    if override_sites is None:
        routing_query = _build_table_query(version.table(SERVED_SLOTS), external_tables)
        override_filter = f"{SITE} IN (SELECT {SITE} FROM ({routing_query}) WHERE {SERVED_SLOT} != '{default_slot}')"

    def build_slot_query(slot: str, table: StoredTable) -> str:
        select_exprs = (
            f"{'' if column in table.columns else 'NULL AS '}`{column}`"
            for column in columns
        )
        site_filter = (
            f"NOT {override_filter}" if slot == default_slot else override_filter
        )
        return f"SELECT {', '.join(select_exprs)} FROM ({_build_table_query(table, external_tables)}) WHERE {site_filter}"

    return _union_all_sql(build_slot_query(*item) for item in slot_tables.items())


def _build_table_query(table: StoredTable, external_tables: _ExternalTables) -> str:
    columns, key = (
        ", ".join(f"`{name}`" for name in names) for names in (table.columns, table.key)
    )
    null_columns = ", ".join(
        f"CAST(NULL AS {data_type}) AS `{name}`"
        for name, data_type in table.columns.items()
    )
    base_query = _union_all_sql(
        f"SELECT {columns} {external_tables.rows(table, part)}" for part in table.parts
    )
    base_query = base_query or f"SELECT {null_columns} WHERE false"
    if not table.patches:
        return base_query
    patch_query = _union_all_sql(
        f"SELECT {columns}, {DELETED}, {index} AS _patch {external_tables.rows(table, patch)}"
        for index, patch in enumerate(table.patches)
    )
    window_query = f"SELECT *, max(_patch) OVER (PARTITION BY {key}) AS _newest FROM ({patch_query})"
    return (
        f"SELECT {columns} FROM ({base_query}) ANTI JOIN ({patch_query}) USING ({key}) UNION ALL "
        f"SELECT {columns} FROM ({window_query}) WHERE _patch = _newest AND {DELETED} IS NULL"
    )


def _union_all_sql(queries: Iterable[str]) -> str:
    return " UNION ALL ".join(queries)
