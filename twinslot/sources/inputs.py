"""Schemas and readers for the Parquet inputs: stored tables, source feeds and control tables."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinslot.ledger import DOCUMENT_LINES, TABLES
from twinslot.model import (
    BLUE,
    PROVENANCE,
    SITE,
    SLOT,
    SLOTS,
    TableSpec,
    qualified_name,
)
from twinslot.store import Part, StoredTable

# Legacy tables that predate the provenance columns.
TABLES_WITHOUT_PROVENANCE = ("prps",)


def _get_stored_columns(spec: TableSpec) -> dict[str, str]:
    base_columns = spec.site_columns
    return (
        base_columns
        if spec.name in TABLES_WITHOUT_PROVENANCE
        else {**base_columns, **PROVENANCE}
    )


def _to_ddl_schema(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


SCHEMAS = {
    **{
        name: _to_ddl_schema(
            {SITE: "bigint", SLOT: "string", **_get_stored_columns(spec)}
        )
        for name, spec in TABLES.items()
    },
    "bseg_feed": (
        "row_id bigint, extract_id bigint, site_id bigint, origin string, "
        "extracted_at timestamp_ntz, "
        + _to_ddl_schema({field.name: field.type for field in DOCUMENT_LINES.fields})
    ),
    "api_pages": (
        "extract_id bigint, page_offset bigint, site_id bigint, table_name string, "
        "body_format string, page_size int, fetched_at timestamp_ntz, body string"
    ),
    "table_config": (
        "site_id bigint, table_name string, enabled boolean, primary_key string, delta string, "
        "setup_status string, side_query string, legacy_enable string, updated_at timestamp_ntz"
    ),
    "table_defs": (
        "def_id bigint, site_id bigint, table_name string, fetched_at timestamp_ntz, "
        "definition string, keys_payload string"
    ),
    "column_catalog": (
        "site_id bigint, table_schema string, table_name string, ordinal_position int, "
        "column_name string, data_type string, character_maximum_length int, "
        "numeric_precision int, numeric_scale int, view_source string"
    ),
    "status_polls": (
        "poll_id bigint, site_id bigint, polled_at timestamp_ntz, http_status int, body string"
    ),
    "task_results": (
        "result_id bigint, run_id bigint, site_id bigint, job string, table_name string, "
        "started_at timestamp_ntz, finished_at timestamp_ntz, status string, setup_status string, "
        "created boolean, import_type string, rows_fetched bigint, rows_inserted bigint, "
        "rows_updated bigint, rows_skipped bigint, rows_copied bigint, fingerprint string, "
        "batch_ms array<int>, error_text string"
    ),
    "side_columns": "site_id bigint, table_name string, column_name string, position int",
    "side_rows": "row_id bigint, site_id bigint, table_name string, cells array<string>",
}


@dataclass(frozen=True)
class Inputs:
    """Reads ``<folder>/<name>.parquet`` using its declared schema."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def slot(self, name: str, slot: str = BLUE) -> DataFrame:
        """Read a stored table, filtered to one slot."""
        return self.table(name).where(F.col(SLOT) == slot).drop(SLOT)

    def feed(self, origin: str) -> DataFrame:
        """Read the document line feed, filtered to one source."""
        return self.table("bseg_feed").where(F.col("origin") == origin)

    def whole_table(self, name: str) -> StoredTable:
        """Return store metadata for reading a table in place, including its ``slot`` column."""
        spec = TABLES[name]
        columns = {SITE: "bigint", SLOT: "string", **_get_stored_columns(spec)}
        return StoredTable(columns, (SLOT, *spec.site_key), (Part(self.path(name)),))

    def stored_tables(
        self, names: Iterable[str] = TABLES, slots: Iterable[str] = SLOTS
    ) -> dict[str, StoredTable]:
        """Return table metadata for a store's initial version, referencing the files in place."""
        return {
            qualified_name(slot, name): StoredTable(
                _get_stored_columns(TABLES[name]),
                TABLES[name].site_key,
                (Part(self.path(name), {SLOT: slot}),),
            )
            for slot in slots
            for name in names
        }
