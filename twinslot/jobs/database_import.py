"""Extract, land and import data from the secondary source's databases."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinslot.functions.expressions import any_of, or_zero
from twinslot.functions.text import SAFE_NAME, key_names, matches, trimmed
from twinslot.jobs import side_import
from twinslot.model import (
    CORE,
    EXTRACT_SCOPE,
    GREEN,
    ROW_ID,
    SIDE,
    SITE,
    SLOTS,
    qualified_name,
)
from twinslot.operators.joins import join_group_attributes, union_all
from twinslot.operators.provenance import (
    HIDDEN_COLUMNS,
    align_to_schema,
    with_provenance,
)
from twinslot.plans.configuration import list_side_queries
from twinslot.session import map_concurrently, materialize
from twinslot.sources.database import INVALID_COLUMN_NAMES_ERROR, Source
from twinslot.store import Store, StoredTable, Version, site_tables
from twinslot.store.public_views import list_slot_tables
from twinslot.store.publication import publish
from twinslot.store.site_tables import SITE_ROWS_TABLE, SITE_SCHEMAS_TABLE, TABLE_KEY

LANDED = "landed.side_rows"
EXTRACT_REPORT = "report.side_extract"
REPORT = "report.database_import"

SUCCESS = "success"


def import_from_databases(
    store: Store,
    config: DataFrame,
    source: Source,
    load_time: datetime,
    *,
    protected_source: str = CORE,
    selection: Sequence[str] | None = None,
) -> Version:
    """Run all configured queries, or only those for tables in ``selection``, and load the results.

    Each result is loaded into the stored table of the same name and must match its columns and
    key. If there is no such table, a site-specific one is created with string columns
    (:mod:`twinslot.store.site_tables`). Keyed rows are upserted into green and copied to blue;
    keyless rows are only appended to green.

    Loads are atomic per site. ``report.database_import`` records each table's row counts and
    ``status``: ``query_failed`` or ``refused`` (with a ``reason``), ``withheld`` (another table
    at the site failed) or ``success``.
    """
    queries = list_side_queries(config)
    if selection is not None:
        if not (table_names := {name.strip().lower() for name in selection} - {""}):
            raise ValueError("select at least one table")
        queries = queries.where(F.lower("table_name").isin(*table_names))
    base = extract_tables(store, queries, source)
    landed = store.read(LANDED, base).withColumn("table_name", F.lower("table_name"))

    shared_tables = _get_shared_tables(base)
    results = materialize(_validate_query_results(store, base, queries, shared_tables))
    valid_tables = results.where(F.col("reason").isNull()).select(*TABLE_KEY, "key")
    landed = join_group_attributes(landed, valid_tables, TABLE_KEY, "inner")
    batches = {
        name: _cast_landed_rows(landed, name, table)
        for name, table in shared_tables.items()
    }
    violations = [
        side_import.find_invalid_sites(name, df, shared_tables[name].key)
        for name, df in batches.items()
    ]
    is_site_table = ~F.col("table_name").isin(*shared_tables)
    batches[SITE_ROWS_TABLE] = _build_site_rows(landed.where(is_site_table))
    outcomes = materialize(
        _build_outcomes(
            results,
            union_all([*violations, _find_key_violations(batches[SITE_ROWS_TABLE])]),
        )
    )

    writer = side_import.SlotWriter(store, base, SIDE, protected_source)
    eligible_tables = outcomes.where(F.col("status") == SUCCESS)
    staging = {
        **shared_tables,
        SITE_ROWS_TABLE: site_tables.get_stored_table(base, GREEN, SITE_ROWS_TABLE),
    }

    def load_table(name: str) -> side_import.Changes:
        join_keys = TABLE_KEY if name == SITE_ROWS_TABLE else [SITE]
        targets = eligible_tables.where(
            is_site_table if name == SITE_ROWS_TABLE else F.col("table_name") == name
        )
        df = join_group_attributes(
            batches[name], targets.select(*join_keys), join_keys, "left_semi"
        )
        df = align_to_schema(
            with_provenance(df, SIDE, load_time),
            store.read(staging[name].emptied()).schema,
        )
        return writer.load(
            name, staging[name], df, targets.where("size(key) > 0").select(*join_keys)
        )

    changes = side_import.combine_changes(
        map_concurrently(store.spark, load_table, staging).values()
    )
    tables = side_import.get_updated_tables(changes)
    for slot in SLOTS:
        tables |= site_tables.create_missing_tables(
            store, base, slot, eligible_tables.where(is_site_table)
        )
    summary = outcomes.select(*TABLE_KEY, "configured_name", "status", "reason")
    tables[REPORT] = store.write(
        REPORT, side_import.with_counts(store, summary, changes)
    )
    return publish(store, base, "database import", tables)


def extract_tables(store: Store, queries: DataFrame, source: Source) -> Version:
    """Run ``queries`` and write each row to ``landed.side_rows`` as a ``record`` of strings.

    ``report.side_extract`` records each query's status: ``success``, ``error`` or ``skipped``
    (blank query). A failed query does not stop the others, but may leave partial results.
    """
    base = store.current()
    extracted = source.run(queries.where("runnable")).withColumns(
        {
            "extract_id": F.lit(base.number + 1).cast("bigint"),
            "kind": F.when(F.col(ROW_ID).isNull(), "outcome").otherwise("row"),
        }
    )
    landed = store.write(LANDED, extracted)
    outcomes = _extract_outcomes(
        queries, store.read(landed.widened({"rows_expected": "bigint"}))
    )
    tables = {
        LANDED: landed.where("kind", "row").select(
            *TABLE_KEY, "extract_id", ROW_ID, "record"
        ),
        EXTRACT_REPORT: store.write(EXTRACT_REPORT, outcomes),
    }
    return store.commit(base, "side extract", tables)


def _extract_outcomes(queries: DataFrame, landed: DataFrame) -> DataFrame:
    row_count_error = F.when(
        F.count(ROW_ID) != F.max("rows_expected"),
        "the result changed while it was read",
    )
    results = landed.groupBy(*TABLE_KEY).agg(
        F.count(ROW_ID).alias("rows_fetched"),
        F.max("column_names").alias("column_names"),
        F.coalesce(F.max("error_text"), row_count_error).alias("error_text"),
    )
    status = (
        F.when(~F.col("runnable"), "skipped")
        .when(F.col("error_text").isNotNull(), "error")
        .otherwise(SUCCESS)
    )
    return queries.join(results, TABLE_KEY, "left").select(
        *TABLE_KEY,
        status.alias("status"),
        or_zero("rows_fetched").alias("rows_fetched"),
        "column_names",
        "error_text",
    )


def _get_shared_tables(version: Version) -> dict[str, StoredTable]:
    """Return the staging copy of each table shared by all sites, empty if only blue exists."""
    table_names = (
        name
        for name in list_slot_tables(version, *SLOTS)
        if name not in (SITE_ROWS_TABLE, SITE_SCHEMAS_TABLE)
    )
    slot_tables = {
        name: [version.tables.get(qualified_name(slot, name)) for slot in SLOTS]
        for name in table_names
    }
    return {
        name: green or blue.emptied() for name, (blue, green) in slot_tables.items()
    }


def _validate_query_results(
    store: Store,
    base: Version,
    queries: DataFrame,
    shared_tables: Mapping[str, StoredTable],
) -> DataFrame:
    """Return each query's ``columns`` and ``key``, with a ``reason`` if validation fails."""
    table_name = F.col("table_name")
    column_names = F.sort_array("columns.name")
    key = F.col("key")
    string_columns = F.transform(
        key_names("column_names"),
        lambda column: F.struct(column, F.lit("string"), F.lit(None)),
    )
    results = (
        store.read(EXTRACT_REPORT, base)
        .join(queries, TABLE_KEY)
        .select(
            SITE,
            F.lower(table_name).alias("table_name"),
            table_name.alias("configured_name"),
            F.coalesce(
                "error_text", F.when(~F.col("runnable"), "the query is blank")
            ).alias("error"),
            string_columns.cast(site_tables.COLUMNS_TYPE).alias("columns"),
            F.sort_array(F.array_distinct(key_names("key_list"))).alias("key"),
        )
    )

    def schema_differs(table: StoredTable) -> Column:
        stored_columns, stored_key = (
            set(names) - {SITE, *HIDDEN_COLUMNS} for names in (table.columns, table.key)
        )
        pairs = ((column_names, stored_columns), (key, stored_key))
        return any_of(
            F.array_join(actual, ",") != ",".join(sorted(expected))
            for actual, expected in pairs
        )

    has_schema_mismatch = any_of(
        (table_name == name) & schema_differs(table)
        for name, table in shared_tables.items()
    )
    reason = (
        F.when(F.col("error").isNotNull(), F.col("error"))
        .when(~matches(trimmed("configured_name"), SAFE_NAME), "unsafe table name")
        .when(
            F.count("*").over(Window.partitionBy(*TABLE_KEY)) > 1,
            "two queries for one table",
        )
        .when(
            F.size(F.array_except(key, column_names)) > 0,
            "a key column was not delivered",
        )
        .when(
            has_schema_mismatch | F.col("drifted"),
            "other columns or another key than the stored table's",
        )
    )
    return site_tables.with_schema_drift(store, base, results).withColumn(
        "reason", reason
    )


def _cast_landed_rows(
    landed: DataFrame, table_name: str, table: StoredTable
) -> DataFrame:
    data_columns = table.without(SITE, *HIDDEN_COLUMNS).columns
    values = (F.col("record")[column].alias(column) for column in data_columns)
    df = landed.where(F.col("table_name") == table_name).select(
        *EXTRACT_SCOPE, ROW_ID, *values
    )
    return side_import.cast_to_table_schema(df, table)


def _build_site_rows(landed: DataFrame) -> DataFrame:
    """Build rows for ``site_rows``. Keyless tables use extract and row IDs as a surrogate key."""
    key_values = F.transform("key", lambda name: F.col("record")[name])
    surrogate_key = F.concat_ws("/", "extract_id", ROW_ID)
    row_key = F.when(F.size("key") > 0, F.to_json(key_values)).otherwise(surrogate_key)
    return landed.withColumns({"key_values": key_values, "row_key": row_key})


def _find_key_violations(site_rows: DataFrame) -> DataFrame:
    """Find tables with null key values or with duplicate keys after trimming."""
    trimmed_key = F.transform("key_values", lambda value: trimmed(value)).alias(
        "trimmed_key"
    )
    key_counts = (
        site_rows.where(F.size("key") > 0).groupBy(*TABLE_KEY, trimmed_key).count()
    )
    has_null = F.exists("trimmed_key", lambda value: value.isNull())
    return key_counts.where(has_null | (F.col("count") > 1)).select(*TABLE_KEY)


def _build_outcomes(results: DataFrame, invalid_tables: DataFrame) -> DataFrame:
    row_error = F.lit("a null or repeated key, or a value that does not fit").alias(
        "bad_rows"
    )
    validated = results.join(
        invalid_tables.distinct().select("*", row_error), TABLE_KEY, "left"
    )
    # Window partitions stay small: each site has at most one row per table.
    status = (
        F.when(F.col("error") != INVALID_COLUMN_NAMES_ERROR, "query_failed")
        .when(F.col("reason").isNotNull(), "refused")
        .when(F.count("reason").over(Window.partitionBy(SITE)) > 0, "withheld")
        .otherwise(SUCCESS)
    )
    outcomes = validated.withColumn("reason", F.coalesce("reason", "bad_rows"))
    return outcomes.withColumn("status", status)
