"""Queries for table definitions, schema fingerprints and drift, and the setup and discovery jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinslot.functions.text import key_names
from twinslot.jobs import discovery
from twinslot.jobs import table_setup as setup_job
from twinslot.model import SITE
from twinslot.plans import structure
from twinslot.queries.night import CORE_LOAD_TIME, create_seeded_store
from twinslot.sources import definitions
from twinslot.sources.definitions import FETCH_KEY
from twinslot.sources.inputs import Inputs
from twinslot.store import Store

# Raw input from the request form, including whitespace, duplicates and an empty entry.
REQUESTED_TABLES = [" zinv_head", "ZINV_LINE", "zinv_line", "ZTAX_RATE", "ZNONE", ""]


def parse_table_definitions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each fetch's ordered columns and source types; see also :func:`definition_errors`."""
    return definitions.explode_definition_columns(
        Inputs(spark, folder).table("table_defs")
    )


def definition_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fetches whose definition has no columns."""
    return definitions.find_empty_definitions(Inputs(spark, folder).table("table_defs"))


def map_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Map each source type in use to its target type in the store."""
    return definitions.summarize_source_types(Inputs(spark, folder).table("table_defs"))


def check_column_definitions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the invalid columns that would prevent table creation, each with the reason."""
    return structure.find_invalid_columns(Inputs(spark, folder).table("table_defs"))


def parse_key_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the primary key of each fetch from any of the source's payload formats."""
    key_columns = key_names("keys_csv")
    return definitions.with_parsed_keys(
        Inputs(spark, folder).table("table_defs")
    ).select(
        *FETCH_KEY,
        "keys_csv",
        F.array_join(key_columns, ",").alias("key_list"),
        F.size(key_columns).alias("key_count"),
    )


def structure_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Return both schema fingerprints for each fetch that has columns."""
    inputs = Inputs(spark, folder)
    fetches = structure.with_fingerprints(
        inputs.table("table_defs"), inputs.table("table_config")
    )
    return fetches.where(F.size("columns") > 0).select(
        *FETCH_KEY, *structure.FINGERPRINT_COLUMNS
    )


def fingerprint_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Detect schema drift between each fetch and the previous one."""
    inputs = Inputs(spark, folder)
    return structure.build_drift_history(
        inputs.table("table_defs"),
        inputs.table("table_config"),
        inputs.table("column_catalog"),
    )


def render_catalog_types(spark: SparkSession, folder: str) -> DataFrame:
    """Return the short type name of each column in the catalog."""
    return structure.with_type_names(
        Inputs(spark, folder).table("column_catalog")
    ).select(SITE, "table_schema", "table_name", "column_name", "type_name")


def diff_structure(spark: SparkSession, folder: str) -> DataFrame:
    """Return the columns added, removed or retyped in the source relative to the stored tables."""
    inputs = Inputs(spark, folder)
    return structure.detect_schema_changes(
        inputs.table("table_defs"), inputs.table("column_catalog")
    )


def table_setup(spark: SparkSession, folder: str) -> DataFrame:
    """Run the setup job and return its outcome for each enabled table in each slot."""
    return _run_setup(Inputs(spark, folder)).read(setup_job.OUTCOMES)


def create_typed_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Run the setup job and return the columns, types and keys of the tables it creates."""
    return _run_setup(Inputs(spark, folder)).read(setup_job.SCHEMAS).drop("max_length")


def table_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Register the requested tables and return the outcome per available or requested table."""
    inputs = Inputs(spark, folder)
    store = create_seeded_store(inputs)
    polls = inputs.table("status_polls")
    config = inputs.table("table_config")
    version = discovery.run_discovery(
        store, polls, config, CORE_LOAD_TIME, REQUESTED_TABLES
    )
    return discovery.with_site_totals(store.read(discovery.REPORT, version))


def _run_setup(inputs: Inputs) -> Store:
    store = create_seeded_store(inputs)
    setup_job.run_setup(
        store,
        inputs.table("table_config"),
        inputs.table("table_defs"),
        inputs.table("column_catalog"),
        CORE_LOAD_TIME,
    )
    return store
