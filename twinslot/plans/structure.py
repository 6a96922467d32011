"""Schema fingerprinting, column validation and schema drift detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinslot.functions.column_types import catalog_type, normalize_type, is_allowed
from twinslot.functions.expressions import any_of
from twinslot.functions.text import SAFE_NAME, key_names, matches, non_empty, trimmed
from twinslot.model import BLUE, PROVENANCE, SITE
from twinslot.operators.dedupe import last_per_key
from twinslot.operators.joins import join_group_attributes, union_all
from twinslot.operators.ordered_groups import OrderedGroups
from twinslot.session import materialize
from twinslot.sources.definitions import (
    FETCH_KEY,
    FETCH_ORDER,
    parse_typed_columns,
    with_parsed_columns,
    with_parsed_keys,
)

FINGERPRINT_COLUMNS = ("fingerprint_api", "fingerprint_local")

# Literals included in the hash input. Changing one invalidates every accepted fingerprint.
COLUMNS_LABEL = "COLUMNS:"
KEYS_LABEL = "|PRIMARY_KEYS:"
NO_KEY = "NO_PRIMARY_KEY"


def schema_fingerprint(columns: Column, type_field: str, keys_csv: Column) -> Column:
    """Return the SHA-256 hash of a schema. Column order matters; key order and case do not."""
    typed_columns = F.transform(
        columns,
        lambda column: F.concat_ws(":", column["column_name"], column[type_field]),
    )
    keys = F.when(keys_csv == "", NO_KEY).otherwise(
        F.array_join(F.sort_array(key_names(keys_csv)), ",")
    )
    hash_input = F.concat(
        F.lit(COLUMNS_LABEL), F.array_join(typed_columns, ","), F.lit(KEYS_LABEL), keys
    )
    return F.sha2(hash_input, 256)


def effective_key(configured_key: Column, source_key: Column) -> Column:
    """Return the configured primary key, falling back to the key declared by the source."""
    return F.when(non_empty(configured_key), configured_key).otherwise(source_key)


def with_fingerprints(definitions: DataFrame, config: DataFrame) -> DataFrame:
    """Add ``columns``, ``keys_csv`` and two schema fingerprints to each fetched definition.

    ``fingerprint_api`` hashes the source schema and ``fingerprint_local`` hashes the target schema.
    Both are empty for a definition without columns.
    """
    fetches = with_parsed_keys(with_parsed_columns(definitions))
    configured_keys = config.select(
        SITE, F.col("table_name").alias("_name"), "primary_key"
    )
    columns = F.col("columns")
    source_key = F.col("keys_csv")
    hashes = (
        schema_fingerprint(columns, "type_original", source_key),
        schema_fingerprint(
            columns, "type_target", effective_key(F.col("primary_key"), source_key)
        ),
    )
    with_join_key = fetches.withColumn("_name", F.upper("table_name"))
    return join_group_attributes(
        with_join_key, configured_keys, [SITE, "_name"]
    ).select(
        *fetches.columns,
        *(
            F.when(F.size(columns) > 0, value).otherwise("").alias(name)
            for name, value in zip(FINGERPRINT_COLUMNS, hashes)
        ),
    )


def column_errors(table_name: Column, columns: Column) -> Column:
    """Return an array with the error that blocks table creation for each column, or null if valid."""
    names = columns["column_name"]

    def validate_column(column: Column, index: Column) -> Column:
        return (
            F.when(~matches(trimmed(table_name), SAFE_NAME), "bad_table_name")
            .when(~matches(column["column_name"], SAFE_NAME), "bad_name")
            .when(
                F.array_position(names, column["column_name"]) <= index, "repeated_name"
            )
            .when(~is_allowed(column["type_target"]), "bad_type")
        )

    return F.transform(columns, validate_column)


def find_invalid_columns(definitions: DataFrame) -> DataFrame:
    """Return one row per fetched column whose name or type is unsafe or not allowed."""
    definition_key = ["table_name", "definition"]
    columns = F.col("columns")
    validated_columns = F.zip_with(
        columns,
        column_errors(F.col("table_name"), columns),
        lambda column, error: column.dropFields("type_original").withField(
            "fault", error
        ),
    )
    invalid_columns = (
        definitions.select(*definition_key)
        .distinct()
        .withColumn("columns", parse_typed_columns())
        .select(
            *definition_key, F.posexplode(validated_columns).alias("index", "column")
        )
        .where(F.col("column.fault").isNotNull())
    )
    return join_group_attributes(
        definitions, invalid_columns, definition_key, "inner"
    ).select(
        "def_id", (F.col("index") + 1).alias("ordinal"), SITE, "table_name", "column.*"
    )


def build_drift_history(
    definitions: DataFrame, config: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Flag schema drift between each fetch and the previous one, using two rules.

    Verification (``api_changed``, ``local_changed``) requires a stored table and columns in both
    fetches. Setup (``setup_changed``) is stricter: any change from a known schema counts as drift.
    """
    stored_tables = (
        catalog.where(F.col("table_schema") == BLUE)
        .select(SITE, F.col("table_name").alias("_name"))
        .distinct()
        .withColumn("_stored", F.lit(True))
    )
    ordered_groups = OrderedGroups(definitions, [SITE, "table_name"], FETCH_ORDER)
    fetches = with_fingerprints(definitions, config).drop("columns", "keys_csv")
    if ordered_groups.is_split:
        fetches = materialize(fetches)
    with_previous = ordered_groups.previous(
        fetches, "_old", FINGERPRINT_COLUMNS
    ).withColumn("_name", F.lower("table_name"))

    previous = F.col("_old")
    api_changed, local_changed = (
        non_empty(previous[name]) & (previous[name] != F.col(name))
        for name in FINGERPRINT_COLUMNS
    )
    is_verifiable = F.col("_stored").isNotNull() & (F.col("fingerprint_api") != "")
    return join_group_attributes(with_previous, stored_tables, [SITE, "_name"]).select(
        *FETCH_KEY,
        previous["def_id"].alias("previous_def_id"),
        (is_verifiable & api_changed).alias("api_changed"),
        (is_verifiable & local_changed).alias("local_changed"),
        any_of([api_changed, local_changed]).alias("setup_changed"),
    )


def with_type_names(catalog: DataFrame) -> DataFrame:
    """Add the short ``type_name`` of each column in the catalog."""
    fields = (
        "data_type",
        "character_maximum_length",
        "numeric_precision",
        "numeric_scale",
    )
    return catalog.withColumn("type_name", catalog_type(*map(F.col, fields)))


def detect_schema_changes(
    definitions: DataFrame, catalog: DataFrame, slot: str = BLUE
) -> DataFrame:
    """Return the columns added (``+``), removed (``-``) or changed in type (``~``) by the latest fetch.

    Tables that are not stored, or whose latest fetch has no columns, are skipped.
    """
    table_key = [SITE, "table_name"]
    column_key = [SITE, "table_name", "column_name"]
    normalized_definitions = definitions.drop("keys_payload").withColumn(
        "table_name", F.lower("table_name")
    )
    fetched_columns = (
        last_per_key(normalized_definitions, table_key, FETCH_ORDER)
        .select(
            *table_key, F.posexplode(parse_typed_columns()).alias("index", "column")
        )
        .select(
            *table_key,
            "column.column_name",
            F.struct("index", "column.type_target").alias("new"),
        )
    )
    stored_columns = (
        with_type_names(catalog)
        .where(
            (F.col("table_schema") == slot) & ~F.col("column_name").isin(*PROVENANCE)
        )
        .select(
            *table_key,
            F.upper("column_name").alias("column_name"),
            F.struct("ordinal_position", "column_name", "type_name").alias("old"),
        )
    )
    # If a column name is duplicated in either schema, use its last occurrence.
    column_types = materialize(
        union_all([stored_columns, fetched_columns], fill_missing=True)
        .groupBy(*column_key)
        .agg(
            F.max("old")["type_name"].alias("old_type"),
            F.max("new")["type_target"].alias("new_type"),
        )
    )

    old_type = F.col("old_type")
    new_type = F.col("new_type")
    has_both_schemas = (F.count(old_type) > 0) & (F.count(new_type) > 0)
    comparable_tables = (
        column_types.groupBy(*table_key)
        .agg(has_both_schemas.alias("comparable"))
        .where("comparable")
    )
    change = (
        F.when(old_type.isNull(), "+")
        .when(new_type.isNull(), "-")
        .when(
            (old_type != new_type)
            & (normalize_type(old_type) != normalize_type(new_type)),
            "~",
        )
    )
    changes = column_types.select(
        *column_key, change.alias("change"), old_type, new_type
    ).dropna(subset="change")
    return join_group_attributes(changes, comparable_tables, table_key, "left_semi")
