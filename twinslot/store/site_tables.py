"""Tables with site-specific columns, types and keys.

There can be one schema per site and table, far too many to give each a directory and a Spark job.
Instead, each slot stores one schema per row in ``site_tables`` and all data in ``site_rows``, as
maps of validated values in canonical string form. A single query plan can then load any number of
schemas, and :func:`read_site_table` casts a table back to its declared types.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinslot.model import BLUE, GREEN, IMPORTED_AT, PROVENANCE, SITE, qualified_name
from twinslot.operators.joins import union_all
from twinslot.operators.provenance import SOURCE_EXTRACT_ID
from twinslot.store.public_views import list_slot_tables
from twinslot.store.versions import Store, StoredTable, Version

SITE_ROWS_TABLE = "site_rows"
SITE_SCHEMAS_TABLE = "site_tables"

TABLE_KEY = [SITE, "table_name"]
COLUMNS_TYPE = "array<struct<name:string,type:string,max_length:int>>"

_TABLE_KEY_SCHEMA = {SITE: "bigint", "table_name": "string"}
_RECORD_SCHEMA = {"row_key": "string", "record": "map<string,string>"}
_EMPTY_TABLES = {
    SITE_ROWS_TABLE: StoredTable(
        _TABLE_KEY_SCHEMA | _RECORD_SCHEMA | PROVENANCE | {SOURCE_EXTRACT_ID: "bigint"},
        (*TABLE_KEY, "row_key"),
    ),
    SITE_SCHEMAS_TABLE: StoredTable(
        _TABLE_KEY_SCHEMA | {"columns": COLUMNS_TYPE, "key": "array<string>"},
        (*TABLE_KEY,),
    ),
}


def get_stored_table(version: Version, slot: str, name: str) -> StoredTable:
    """Return a slot's ``site_rows`` or ``site_tables``, or an empty table if not yet written."""
    return version.tables.get(qualified_name(slot, name), _EMPTY_TABLES[name])


def read_site_table(
    store: Store,
    site_id: int,
    table_name: str,
    slot: str = BLUE,
    version: Version | None = None,
) -> DataFrame:
    """Read one site's table with its declared schema, followed by the provenance columns."""
    version = version or store.current()
    table_filter = (F.col(SITE) == site_id) & (F.col("table_name") == table_name)
    schema_row = (
        store.read(get_stored_table(version, slot, SITE_SCHEMAS_TABLE))
        .where(table_filter)
        .first()
    )
    if schema_row is None:
        raise LookupError(f"site {site_id} has no table {table_name} in {slot}")
    typed_columns = (
        F.col("record")[name].cast(dtype).alias(name)
        for name, dtype, _ in schema_row.columns
    )
    return (
        store.read(get_stored_table(version, slot, SITE_ROWS_TABLE))
        .where(table_filter)
        .select(*typed_columns, *PROVENANCE)
    )


def with_schema_drift(
    store: Store, version: Version, schemas_df: DataFrame
) -> DataFrame:
    """Add a ``drifted`` flag for tables that exist in green with different ``columns`` or ``key``."""
    signature = F.struct(F.sort_array("columns").alias("columns"), "key")
    existing_df = store.read(
        get_stored_table(version, GREEN, SITE_SCHEMAS_TABLE)
    ).select(*TABLE_KEY, signature.alias("_known"))
    has_drifted = (F.col("_known") != signature).eqNullSafe(True)
    return (
        schemas_df.join(existing_df, TABLE_KEY, "left")
        .withColumn("drifted", has_drifted)
        .drop("_known")
    )


def create_missing_tables(
    store: Store, version: Version, slot: str, schemas_df: DataFrame
) -> dict[str, StoredTable]:
    """Append the schemas of tables missing from ``slot``. The caller must publish the result."""
    name = qualified_name(slot, SITE_SCHEMAS_TABLE)
    table = get_stored_table(version, slot, SITE_SCHEMAS_TABLE)
    missing_df = schemas_df.select(*table.columns).join(
        store.read(table), TABLE_KEY, "left_anti"
    )
    return {
        name: store.appended(version, name, store.write(name, missing_df, TABLE_KEY))
    }


def resolve_site_table_name(name: str) -> Column:
    """Return a column with the site-level table name for each row of the slot table ``name``."""
    return (F.col("table_name") if name == SITE_ROWS_TABLE else F.lit(name)).alias(
        "table_name"
    )


def read_published_rows(store: Store, version: Version) -> DataFrame:
    """Read ``site_id``, ``table_name`` and ``_imported_at`` for every data row in the blue slot."""
    tables = {
        name: version.table(qualified_name(BLUE, name))
        for name in list_slot_tables(version, BLUE)
    }
    return union_all(
        store.read(table.widened(PROVENANCE)).select(
            SITE, resolve_site_table_name(name), IMPORTED_AT
        )
        for name, table in {
            SITE_ROWS_TABLE: _EMPTY_TABLES[SITE_ROWS_TABLE],
            **tables,
        }.items()
        if name != SITE_SCHEMAS_TABLE
    )


def profile_columns(store: Store, version: Version, slot: str) -> DataFrame:
    """Return the type and the row, non-null and distinct counts of each site table column."""
    schemas_df = store.read(get_stored_table(version, slot, SITE_SCHEMAS_TABLE))
    columns_df = schemas_df.select(*TABLE_KEY, F.inline("columns")).select(
        *TABLE_KEY,
        F.col("name").alias("column_name"),
        F.col("type").alias("column_type"),
    )
    records_df = store.read(get_stored_table(version, slot, SITE_ROWS_TABLE))
    values_df = records_df.select(
        *TABLE_KEY, F.explode("record").alias("column_name", "value")
    )
    counts_df = values_df.groupBy(*TABLE_KEY, "column_name").agg(
        F.count("*").alias("row_count"),
        F.count("value").alias("filled_count"),
        F.count_distinct("value").alias("distinct_count"),
    )
    return columns_df.join(counts_df, [*TABLE_KEY, "column_name"], "left").fillna(0)
