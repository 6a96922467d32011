"""Setup job that blocks tables with schema drift and creates missing tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinslot.audit.runs import summarize_setup_runs
from twinslot.functions.column_types import declared_length, spark_type
from twinslot.functions.expressions import all_of
from twinslot.functions.text import key_names
from twinslot.functions.times import to_utc_ntz
from twinslot.model import BLUE, PROVENANCE, SITE, SLOTS, Field, TableSpec
from twinslot.operators.joins import union_all
from twinslot.operators.merge import ACTION, MergeRule, merge
from twinslot.plans.configuration import BLOCKED, CONFIG_TABLE, PENDING, READY
from twinslot.plans.structure import (
    FINGERPRINT_COLUMNS,
    column_errors,
    effective_key,
    with_fingerprints,
)
from twinslot.sources.definitions import FETCH_ORDER
from twinslot.store import Store, StoredTable, Version

SCHEMAS = "admin.table_schemas"
OUTCOMES = "report.setup"
SUMMARY = "report.setup_summary"

ERROR = "error"

_TABLE_KEY = [SITE, "table_name"]
_TARGET_KEY = [*_TABLE_KEY, "target_slot"]
_COLUMN_ATTRIBUTES = ("column_name", "column_type", "max_length", "is_key")
_DRIFT_FLAGS = ("api_changed", "local_changed")


def run_setup(
    store: Store,
    config: DataFrame,
    definitions: DataFrame,
    catalog: DataFrame,
    run_time: datetime,
    slots: Sequence[str] = SLOTS,
    base: Version | None = None,
) -> Version:
    """Validate every enabled table in each of ``slots``, continuing past per-table errors.

    Publishes the outcomes (``report.setup``) and their counts per site, the schemas of the created
    tables (``admin.table_schemas``), and the configuration with each table's status, key and
    accepted fingerprints. If ``config`` was read from the store, pass that version as ``base`` to
    avoid overwriting concurrent edits.
    """
    if not slots or set(slots) - set(SLOTS):
        raise ValueError(f"slots must be among {SLOTS}, not {slots!r}")
    base = base or store.current()
    existing_tables = [
        catalog.select(SITE, "table_name", F.col("table_schema").alias("target_slot"))
    ]
    if SCHEMAS in base.tables:
        schemas_df = store.read(SCHEMAS, base).withColumn(
            "table_name", F.lower("table_name")
        )
        existing_tables.append(schemas_df.select(*_TARGET_KEY))
    config = config.withColumns(
        {
            name: F.lit(None).cast("string")
            for name in FINGERPRINT_COLUMNS
            if name not in config.columns
        }
    )

    outcomes_table = store.write(
        OUTCOMES,
        _compute_outcomes(config, definitions, union_all(existing_tables), slots),
    )
    outcomes = store.read(outcomes_table)
    task_results = outcomes.withColumns(
        {"setup_status": F.col("outcome"), "status": F.col("outcome")}
    )
    tables = store.write_all(
        base,
        {
            SCHEMAS: _explode_created_columns(outcomes),
            CONFIG_TABLE: _update_config(config, outcomes, run_time),
            SUMMARY: summarize_setup_runs(task_results, [SITE]),
        },
    )
    tables[SCHEMAS] = store.appended(base, SCHEMAS, tables[SCHEMAS])
    tables[OUTCOMES] = outcomes_table.select(
        *_TARGET_KEY, "outcome", "created", *_DRIFT_FLAGS, "columns_count"
    )
    return store.commit(base, "setup", tables)


def get_created_table(
    store: Store, site_id: int, table_name: str, slot: str
) -> StoredTable:
    """Return an empty table with the schema and key created by setup, readable through the store."""
    key_values = zip(_TARGET_KEY, (site_id, table_name, slot))
    is_target = all_of(F.col(name) == value for name, value in key_values)
    column_defs = store.read(SCHEMAS).where(is_target).orderBy("ordinal").collect()
    if not column_defs:
        raise LookupError(
            f"setup has not created {slot}.{table_name} for site {site_id}"
        )
    return StoredTable(
        {column.column_name: column.column_type for column in column_defs},
        tuple(column.column_name for column in column_defs if column.is_key),
    )


def get_created_specs(
    store: Store, version: Version, names_df: DataFrame
) -> dict[str, TableSpec | None]:
    """Return specs for the tables in ``names_df.table_name`` created by setup, by lowercase name.

    If a table has the same schema at all sites, it gets a spec that the import jobs can use.
    Otherwise it maps to None and only the configured import can load it. Only one schema per table
    name is collected to the driver.
    """
    if SCHEMAS not in version.tables:
        return {}
    name = F.lower("table_name").alias("name")
    columns = F.col("columns")
    is_blue_data_column = (F.col("target_slot") == BLUE) & ~F.col("column_name").isin(
        *PROVENANCE
    )
    schemas_df = (
        store.read(version.table(SCHEMAS).widened({"max_length": "int"}))
        .where(is_blue_data_column)
        .groupBy(*_TABLE_KEY)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("ordinal", *_COLUMN_ATTRIBUTES))
            ).alias("columns")
        )
        .groupBy(name)
        .agg(F.when(F.min(columns) == F.max(columns), F.min(columns)))
        .join(names_df.select(name).distinct(), "name", "left_semi")
    )

    def build_spec(table_name: str, column_defs: list) -> TableSpec:
        fields = tuple(Field(*column[1:-1]) for column in column_defs)
        key = tuple(column.column_name for column in column_defs if column.is_key)
        delta_columns = tuple(
            field.name for field in fields if field.type in ("string", "timestamp_ntz")
        )
        return TableSpec(table_name, fields, key, delta_columns)

    return {
        table_name: schema and build_spec(table_name, schema)
        for table_name, schema in schemas_df.collect()
    }


def _resolve_schemas(config: DataFrame, definitions: DataFrame) -> DataFrame:
    """Return the ``current`` and ``first`` non-empty schemas per site and uppercase ``_name``."""
    schema = F.struct(
        *FETCH_ORDER, *FINGERPRINT_COLUMNS, "table_name", "columns", "keys_csv"
    )
    valid_fingerprints = F.when(
        F.size("columns") > 0, F.struct(*FETCH_ORDER, *FINGERPRINT_COLUMNS)
    )
    return (
        with_fingerprints(definitions, config)
        .groupBy(SITE, F.upper("table_name").alias("_name"))
        .agg(F.max(schema).alias("current"), F.min(valid_fingerprints).alias("first"))
    )


def _compute_outcomes(
    config: DataFrame,
    definitions: DataFrame,
    existing_tables: DataFrame,
    slots: Sequence[str],
) -> DataFrame:
    existing_slots = (
        existing_tables.distinct()
        .groupBy(SITE, F.col("table_name").alias("_stored_name"))
        .agg(F.collect_set("target_slot").alias("_stored_in"))
    )
    current = F.col("current")
    columns = F.col("current.columns")
    accepted_fingerprints = {
        name: F.when(
            F.col("setup_status") != PENDING, F.coalesce(name, f"first.{name}")
        )
        for name in FINGERPRINT_COLUMNS
    }
    targets = (
        config.where("enabled")
        .withColumns(
            {"_name": F.upper("table_name"), "_stored_name": F.lower("table_name")}
        )
        .join(_resolve_schemas(config, definitions), [SITE, "_name"], "left")
        .join(existing_slots, [SITE, "_stored_name"], "left")
        .withColumns(accepted_fingerprints)
        .withColumn("target_slot", F.explode(F.lit(list(slots))))
    )

    drift_checks = [
        F.col(name).isNotNull() & (F.col(name) != current[name])
        for name in FINGERPRINT_COLUMNS
    ]
    is_missing = ~F.array_contains("_stored_in", F.col("target_slot")).eqNullSafe(True)
    schema_errors = F.array_compact(column_errors(current["table_name"], columns))
    outcome_expr = (
        F.when(columns.isNull() | (F.size(columns) == 0), ERROR)
        .when(drift_checks[0] | drift_checks[1], BLOCKED)
        .when(is_missing & (F.size(schema_errors) > 0), ERROR)
        .otherwise(READY)
    )
    outcome = F.col("outcome")
    key = effective_key(F.col("primary_key"), current["keys_csv"])
    is_ready = outcome == READY
    is_blocked = outcome == BLOCKED
    return targets.withColumn("outcome", outcome_expr).select(
        *_TARGET_KEY,
        outcome,
        (is_ready & is_missing).alias("created"),
        *(
            (is_blocked & has_drift).alias(name)
            for name, has_drift in zip(_DRIFT_FLAGS, drift_checks)
        ),
        F.when(outcome == ERROR, 0).otherwise(F.size(columns)).alias("columns_count"),
        F.when(is_ready & is_missing, columns).alias("columns"),
        F.when(is_ready, key).alias("primary_key"),
        *(
            F.when(is_ready, current[name]).otherwise(F.col(name)).alias(name)
            for name in FINGERPRINT_COLUMNS
        ),
    )


def _explode_created_columns(outcomes: DataFrame) -> DataFrame:
    def build_column_struct(*values: Column) -> Column:
        return F.struct(
            *(value.alias(name) for name, value in zip(_COLUMN_ATTRIBUTES, values))
        )

    def convert_source_column(column: Column) -> Column:
        name = F.lower(column["column_name"])
        dtype = column["type_target"]
        is_key = F.array_contains(key_names("primary_key"), name)
        return build_column_struct(
            name, spark_type(dtype), declared_length(dtype), is_key
        )

    no_max_length = F.lit(None).cast("int")
    non_key = F.lit(False)
    provenance_columns = (
        build_column_struct(F.lit(name), F.lit(dtype), no_max_length, non_key)
        for name, dtype in PROVENANCE.items()
    )
    columns = F.concat(
        F.transform("columns", convert_source_column), F.array(*provenance_columns)
    )
    return (
        outcomes.where("created")
        .select(*_TARGET_KEY, F.posexplode(columns).alias("index", "column"))
        .select(*_TARGET_KEY, (F.col("index") + 1).alias("ordinal"), "column.*")
    )


def _update_config(
    config: DataFrame, outcomes: DataFrame, run_time: datetime
) -> DataFrame:
    """Merge the status, key and fingerprints of non-error outcomes into the configuration.

    Schema drift is independent of the slot, so these outcomes deduplicate to one row per site and
    table.
    """
    updates = (
        outcomes.where(F.col("outcome") != ERROR)
        .select(
            *_TABLE_KEY,
            F.col("outcome").alias("setup_status"),
            "primary_key",
            *FINGERPRINT_COLUMNS,
        )
        .distinct()
        .withColumn("updated_at", to_utc_ntz(run_time))
    )
    rule = MergeRule(
        update_columns=tuple(updates.columns), insert_new=False, null_keeps=True
    )
    return merge(config, updates, _TABLE_KEY, rule).drop(ACTION)
