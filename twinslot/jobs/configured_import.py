"""Config-driven import that creates and loads tables without declaring their schemas in code."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinslot.functions.column_types import declared_length, spark_type
from twinslot.functions.conversion import ISO_DATE, try_cast_field
from twinslot.functions.text import key_names, trimmed
from twinslot.jobs.loading import write_merge_patch
from twinslot.model import BLUE, CORE, GREEN, SITE, Field, qualified_name
from twinslot.operators.dedupe import last_per_key
from twinslot.operators.joins import join_group_attributes
from twinslot.operators.merge import MergeRule
from twinslot.operators.provenance import SOURCE_EXTRACT_ID, with_provenance
from twinslot.plans.structure import column_errors, effective_key
from twinslot.session import map_concurrently, materialize
from twinslot.sources.definitions import (
    FETCH_ORDER,
    with_parsed_columns,
    with_parsed_keys,
)
from twinslot.sources.extracts import validate_extract_records
from twinslot.sources.json_pages import (
    PAGE_METADATA_COLUMNS,
    get_field_text,
    filter_json_pages,
    explode_page_records,
    select_records,
)
from twinslot.store import Store, StoredTable, Version, site_tables
from twinslot.store.publication import publish
from twinslot.store.site_tables import SITE_ROWS_TABLE, TABLE_KEY

REPORT = "report.configured_import"
LOADED = "loaded"

# Formats the main source emits for these types, which are stricter than the default patterns.
_SOURCE_PATTERNS = {"timestamp_ntz": ISO_DATE, "boolean": "true|false"}
_SOURCE_TABLE_KEY = [SITE, "source_name"]


def run_configured_import(
    store: Store,
    config: DataFrame,
    definitions: DataFrame,
    pages: DataFrame,
    load_time: datetime,
) -> Version:
    """Create each enabled table from its latest definition and upsert its page records by key.

    Every table that passes validation is written to green. A site's tables are published to blue
    together, and only if all of them pass. See :mod:`twinslot.store.site_tables` to read them.

    ``report.configured_import`` records whether each table's site was ``published`` and the first
    applicable ``status``: ``bad_structure``, ``no_key``, ``drifted`` (the table exists with a
    different schema), ``refused`` (with an extract's verdict as the ``reason``) or ``loaded``.
    """
    base = store.current()
    schemas = site_tables.with_schema_drift(
        store, base, _resolve_schemas(config, definitions)
    )
    schema_error = F.coalesce("unfit", F.when(F.col("drifted"), "drifted"))
    schemas = materialize(schemas.withColumn("unfit", schema_error))
    parsed = materialize(
        _parse_typed_records(pages, schemas.where(F.col("unfit").isNull()))
    )

    rejections = (
        validate_extract_records(parsed).where("verdict != 'ok'").groupBy(*TABLE_KEY)
    )
    rejections = rejections.agg(F.min_by("verdict", "extract_id").alias("reason"))
    status = F.coalesce(
        "unfit", F.when(F.col("reason").isNull(), LOADED).otherwise("refused")
    )
    # Window partitions stay small: each site has at most one row per table.
    all_tables_loaded = F.bool_and(status == LOADED).over(Window.partitionBy(SITE))
    outcomes = schemas.join(rejections, TABLE_KEY, "left")
    report = store.write(
        REPORT, outcomes.withColumns({"status": status, "published": all_tables_loaded})
    )

    def load_slot(slot: str) -> dict[str, StoredTable]:
        is_eligible = F.col("published") if slot == BLUE else F.col("status") == LOADED
        eligible_tables = store.read(report).where(is_eligible)
        name = qualified_name(slot, SITE_ROWS_TABLE)
        records = join_group_attributes(
            select_records(parsed),
            eligible_tables.select(*TABLE_KEY),
            TABLE_KEY,
            "left_semi",
        )
        latest = records.groupBy(*TABLE_KEY, "row_key").agg(
            F.max_by("record", "extract_id").alias("record"),
            F.max("extract_id").alias(SOURCE_EXTRACT_ID),
        )
        table = site_tables.get_stored_table(base, slot, SITE_ROWS_TABLE)
        rule = MergeRule(sequence_column=SOURCE_EXTRACT_ID)
        merged, _ = write_merge_patch(
            store, name, table, with_provenance(latest, CORE, load_time), rule
        )
        return {
            name: merged,
            **site_tables.create_missing_tables(store, base, slot, eligible_tables),
        }

    slot_tables = map_concurrently(store.spark, load_slot, [GREEN, BLUE])
    summary = report.select(
        *TABLE_KEY, "configured_name", "status", "reason", "published"
    )
    return publish(
        store,
        base,
        "configured import",
        {**slot_tables[GREEN], **slot_tables[BLUE], REPORT: summary},
    )


def _resolve_schemas(config: DataFrame, definitions: DataFrame) -> DataFrame:
    """Resolve each enabled table's ``columns`` and sorted ``key``, with any error in ``unfit``.

    Table names are lowercased unless the site has enabled several that differ only by case.
    """
    source_name = F.upper("table_name").alias("source_name")
    configured_name = F.col("table_name")
    latest_definitions = last_per_key(
        definitions.select("*", source_name), _SOURCE_TABLE_KEY, FETCH_ORDER
    )
    parsed_definitions = with_parsed_keys(
        with_parsed_columns(latest_definitions)
    ).withColumnRenamed("table_name", "fetched_name")
    name_count = F.count("*").over(Window.partitionBy(SITE, F.lower(configured_name)))
    enabled_tables = config.where("enabled").select(
        SITE,
        F.when(name_count > 1, configured_name)
        .otherwise(F.lower(configured_name))
        .alias("table_name"),
        configured_name.alias("configured_name"),
        source_name,
        "primary_key",
    )

    def to_column_spec(column: Column) -> Column:
        dtype = column["type_target"]
        return F.struct(
            F.lower(column["column_name"]), spark_type(dtype), declared_length(dtype)
        )

    errors = F.array_compact(column_errors(F.col("fetched_name"), F.col("columns")))
    key = key_names(effective_key(F.col("primary_key"), F.col("keys_csv")))
    schemas = enabled_tables.join(parsed_definitions, _SOURCE_TABLE_KEY, "left").select(
        *enabled_tables.columns[:-1],
        ((F.size("columns") > 0) & (F.size(errors) == 0))
        .eqNullSafe(True)
        .alias("sound"),
        F.transform("columns", to_column_spec)
        .cast(site_tables.COLUMNS_TYPE)
        .alias("columns"),
        F.sort_array(F.array_distinct(key)).alias("key"),
    )
    is_key_missing = (F.size("key") == 0) | (
        F.size(F.array_except("key", "columns.name")) > 0
    )
    schema_error = F.when(~F.col("sound"), "bad_structure").when(
        is_key_missing, "no_key"
    )
    return schemas.withColumn("unfit", schema_error).drop("sound")


def _parse_typed_records(pages: DataFrame, schemas: DataFrame) -> DataFrame:
    """Parse pages for the tables in ``schemas`` and validate each record against its schema."""
    # Safe to collect: there are fewer than a thousand distinct types, most of them decimals.
    dtypes = [
        dtype
        for (dtype,) in schemas.select(F.explode("columns.type")).distinct().collect()
    ]
    source_tables = schemas.select(SITE, F.col("source_name").alias("table_name"))
    records = explode_page_records(
        join_group_attributes(
            filter_json_pages(pages), source_tables, TABLE_KEY, "left_semi"
        )
    )
    records = records.withColumnRenamed("table_name", "source_name")
    columns = F.col("columns")
    raw_values = F.col("texts")
    values = F.col("values")

    def get_key_values(row_values: Column) -> Column:
        return F.transform(
            "key", lambda name: row_values[F.array_position(columns["name"], name) - 1]
        )

    too_long = F.zip_with(
        raw_values, columns, lambda text, column: F.length(text) > column.max_length
    )
    record_error = (
        F.when(
            F.exists(get_key_values(raw_values), lambda text: text.isNull()), "null_key"
        )
        .when(
            F.size(F.array_compact(values)) < F.size(F.array_compact(raw_values)),
            "bad_value",
        )
        .when(F.array_contains(too_long, True), "too_long")
    )
    canonical_values = F.zip_with(
        raw_values,
        columns,
        lambda text, column: _canonicalize_value(text, column["type"], dtypes),
    )
    return (
        join_group_attributes(records, schemas, _SOURCE_TABLE_KEY, "inner")
        .withColumn(
            "texts", F.transform(columns, lambda column: get_field_text(column["name"]))
        )
        .withColumn("values", canonical_values)
        .select(
            *PAGE_METADATA_COLUMNS,
            "row_index",
            F.to_json(get_key_values(values)).alias("row_key"),
            F.transform(get_key_values(values), lambda value: trimmed(value)).alias(
                "trimmed_key"
            ),
            F.map_from_arrays(columns["name"], values).alias("record"),
            record_error.alias("fault"),
        )
    )


def _canonicalize_value(text: Column, dtype: Column, dtypes: Sequence[str]) -> Column:
    """Return the canonical string form of ``text`` as ``dtype``, or null if it is invalid."""
    canonical = F.when(dtype.isin("string", "binary"), text)
    for type_name in sorted(set(dtypes) - {"string", "binary"}):
        value = try_cast_field(
            text, Field("", type_name, pattern=_SOURCE_PATTERNS.get(type_name))
        )
        if type_name == "double":
            # Adding zero normalizes -0.0 to 0.0.
            value = F.when(F.abs(value) < float("inf"), value + 0.0)
        canonical = canonical.when(dtype == type_name, value.cast("string"))
    return canonical
