"""Queries that run the core and side source import jobs and restore data after a failed import."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinslot.audit.readers import ViewSnapshot, count_changes_by_stage, snapshot_views
from twinslot.functions.expressions import or_zero
from twinslot.jobs import configured_import as configured_job
from twinslot.jobs import database_import as database_job
from twinslot.jobs import page_import, restore
from twinslot.jobs import side_import as side_job
from twinslot.jobs.publishing import roll_back
from twinslot.ledger import DOCUMENT_HEADERS, PAGED_TABLES, TABLES
from twinslot.model import CORE, GREEN, SIDE, SITE, SLOTS
from twinslot.operators.provenance import SOURCE_EXTRACT_ID
from twinslot.queries.night import (
    CORE_LOAD_TIME,
    LAST_IMPORT,
    SIDE_LOAD_TIME,
    TODAY,
    create_seeded_store,
)
from twinslot.queries.publication import TEMPLATES
from twinslot.sources.database_snapshot import Snapshot
from twinslot.sources.inputs import Inputs
from twinslot.store import Store
from twinslot.store.publication import enable_catalog_views
from twinslot.store.site_tables import TABLE_KEY, profile_columns, read_published_rows


def nightly_import(spark: SparkSession, folder: str) -> DataFrame:
    """Run the nightly import of document headers and cost centres and return the published headers."""
    inputs = Inputs(spark, folder)
    store = create_seeded_store(inputs, ["bkpf", "csks"])
    return store.read("blue.bkpf", _build_nightly_run(inputs, store).finish()).drop(
        SOURCE_EXTRACT_ID
    )


def import_rollback(spark: SparkSession, folder: str) -> DataFrame:
    """Count the changes other sessions see in each view across an import, rollback and reimport."""
    inputs = Inputs(spark, folder)
    database = f"public_{uuid.uuid4().hex}"
    root = create_seeded_store(inputs, TABLES).root
    custom_views = enable_catalog_views(
        Store(spark, root), database, f"file:{TEMPLATES}", {"today": TODAY}
    )
    views = [*TABLES, *(view.view_name for view in custom_views if view.view_name)]
    jobs = {
        "imported": lambda store: _build_nightly_run(inputs, store).finish(),
        "rolled_back": roll_back,
        "reimported": lambda store: _build_nightly_run(
            inputs, store, "repeat"
        ).finish(),
    }
    snapshots: list[ViewSnapshot] = []
    snapshots_by_stage = {"before": snapshot_views(spark, database, views, snapshots)}
    for stage, job in jobs.items():
        job(Store(spark, root))
        snapshots_by_stage[stage] = snapshot_views(spark, database, views, snapshots)
    return count_changes_by_stage(snapshots_by_stage)


def configured_import(spark: SparkSession, folder: str) -> DataFrame:
    """Run a configuration-driven import into an empty store and profile every column."""
    inputs = Inputs(spark, folder)
    store = create_seeded_store(inputs)
    input_tables = map(inputs.table, ("table_config", "table_defs", "api_pages"))
    version = configured_job.run_configured_import(store, *input_tables, CORE_LOAD_TIME)
    report = store.read(configured_job.REPORT, version)
    return report.join(
        profile_columns(store, version, GREEN), TABLE_KEY, "left"
    ).select(
        SITE,
        F.col("configured_name").alias("table_name"),
        F.coalesce("column_name", F.lit("")).alias("column_name"),
        "status",
        "column_type",
        "row_count",
        "filled_count",
        "distinct_count",
        "published",
    )


def import_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Resume a nightly import interrupted after loading the headers and return its report."""
    inputs = Inputs(spark, folder)
    store = create_seeded_store(inputs, ["bkpf", "csks"])
    _build_nightly_run(inputs, store).load(DOCUMENT_HEADERS)

    reopened_store = Store(spark, store.root)
    report = reopened_store.read(
        page_import.REPORT, _build_nightly_run(inputs, reopened_store).finish()
    )
    table_results = report.where(F.col("status") != page_import.STOPPED).dropna(
        subset="table_name"
    )
    count_columns = ("rows_fetched", "rows_inserted", "rows_updated", "rows_published")
    return _with_published_counts(reopened_store, table_results).select(
        *TABLE_KEY, "status", "import_type", *count_columns
    )


def correction_import(spark: SparkSession, folder: str) -> DataFrame:
    """Return the document headers after a manually requested full reload."""
    inputs = Inputs(spark, folder)
    store = create_seeded_store(inputs, ["bkpf", "csks"])
    run = page_import.create_correction_run(
        store,
        f"correction-{TODAY}",
        ["Bkpf"],
        pages=inputs.table("api_pages"),
        polls=inputs.table("status_polls"),
        config=inputs.table("table_config"),
        specs=PAGED_TABLES,
        load_time=CORE_LOAD_TIME,
    )
    return store.read("blue.bkpf", run.finish()).drop(SOURCE_EXTRACT_ID)


def purge_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cost centres after overwriting each site's rows with its latest valid extract."""
    inputs = Inputs(spark, folder)
    store = create_seeded_store(inputs, ["csks"])
    run = page_import.create_purge_run(
        store,
        f"purge-{TODAY}",
        [" csks"],
        pages=inputs.table("api_pages"),
        specs=PAGED_TABLES,
        load_time=CORE_LOAD_TIME,
    )
    return store.read("blue.csks", run.finish()).drop(SOURCE_EXTRACT_ID)


def side_import(spark: SparkSession, folder: str) -> DataFrame:
    """Run the side source import and return the published document lines."""
    return _run_side_import(Inputs(spark, folder)).read("blue.bseg")


def side_correction_import(spark: SparkSession, folder: str) -> DataFrame:
    """Rerun the side source import for document lines and return the status and counts per site."""
    store = _run_side_import(Inputs(spark, folder), selection=["bseg"])
    return store.read(side_job.REPORT).drop("table_name")


def database_import(spark: SparkSession, folder: str) -> DataFrame:
    """Run the side source's queries on its database snapshot and return status and counts per table."""
    inputs = Inputs(spark, folder)
    store = create_seeded_store(inputs, ["bseg"], SLOTS)
    config = inputs.table("table_config")
    source = Snapshot(inputs.table("side_columns"), inputs.table("side_rows"))
    database_job.import_from_databases(
        store, config, source, SIDE_LOAD_TIME, protected_source=CORE
    )
    report = _with_published_counts(store, store.read(database_job.REPORT))
    count_columns = (
        f"rows_{kind}"
        for kind in ("inserted", "updated", "skipped", "synced", "published")
    )
    return report.select(
        SITE, F.col("configured_name").alias("table_name"), "status", *count_columns
    )


def sync_source_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Sync the side source's staged headers and lines and return the published lines."""
    store = create_seeded_store(Inputs(spark, folder), ["bkpf", "bseg"], SLOTS)
    return store.read(
        "blue.bseg", side_job.sync_source(store, ["bkpf", "bseg"], SIDE, CORE)
    )


def restore_after_failure(spark: SparkSession, folder: str) -> DataFrame:
    """Restore core source rows at sites where its import failed and return the staged lines."""
    inputs = Inputs(spark, folder)
    store = create_seeded_store(inputs, ["bkpf", "bseg"], SLOTS)
    failed_sites = restore.get_failed_sites(inputs.table("task_results"))
    return store.read(
        "green.bseg",
        restore.restore_source(store, ["bkpf", "bseg"], failed_sites, CORE),
    )


def _with_published_counts(store: Store, report: DataFrame) -> DataFrame:
    counts = read_published_rows(store, store.current()).groupBy(*TABLE_KEY).count()
    with_join_key = report.withColumn("_name", F.lower("table_name"))
    with_counts = with_join_key.join(
        counts.withColumnRenamed("table_name", "_name"), [SITE, "_name"], "left"
    )
    return with_counts.withColumn("rows_published", or_zero("count"))


def _build_nightly_run(
    inputs: Inputs, store: Store, run_id_prefix: str = "nightly"
) -> page_import.ImportRun:
    return page_import.create_nightly_run(
        store,
        f"{run_id_prefix}-{TODAY}",
        pages=inputs.table("api_pages"),
        polls=inputs.table("status_polls"),
        config=inputs.table("table_config"),
        specs=PAGED_TABLES,
        load_time=CORE_LOAD_TIME,
        marks=LAST_IMPORT,
    )


def _run_side_import(inputs: Inputs, selection: list[str] | None = None) -> Store:
    store = create_seeded_store(inputs, ["bseg"], SLOTS)
    side_job.run_side_import(
        store,
        {"bseg": inputs.feed(SIDE)},
        inputs.table("table_config"),
        SIDE_LOAD_TIME,
        source=SIDE,
        protected_source=CORE,
        selection=selection,
    )
    return store
