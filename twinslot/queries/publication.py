"""Queries for publishing, rolling back and syncing slots, and for the views built on them."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinslot.audit.catalog import tables_without_view, validate_public_views
from twinslot.functions.expressions import or_zero
from twinslot.jobs import slot_sync as sync_job
from twinslot.jobs.loading import merge_deliveries
from twinslot.jobs.publishing import publish_slot, roll_back
from twinslot.ledger import DOCUMENT_LINES, TABLES
from twinslot.model import BLUE, CORE, GREEN, SIDE, SITE, SLOTS, SOURCE, qualified_name
from twinslot.operators.delivery import Delivery
from twinslot.operators.diff import diff_rows
from twinslot.operators.hierarchy import compute_subtree_totals
from twinslot.operators.joins import union_all
from twinslot.operators.merge import UPSERT, MergeRule
from twinslot.operators.pairs import new, old, pair_rows
from twinslot.queries.night import (
    CORE_LOAD_TIME,
    SIDE_LOAD_TIME,
    TODAY,
    create_seeded_store,
)
from twinslot.sources.inputs import Inputs
from twinslot.store import Version
from twinslot.store.custom_views import ViewRefreshResult, ViewTemplate, refresh_views
from twinslot.store.public_views import read_served_rows

TEMPLATES = Path(__file__).resolve().parent / "view_templates"


def publish_version(spark: SparkSession, folder: str) -> DataFrame:
    """Load the five tables into the blue slot, publish it and return the headers served to readers."""
    inputs = Inputs(spark, folder)
    store = create_seeded_store(inputs, TABLES, [GREEN], served=GREEN)
    version = publish_slot(
        store, BLUE, {spec: inputs.slot(name) for name, spec in TABLES.items()}
    )
    return read_served_rows(store, "bkpf", version)


def rollback_version(spark: SparkSession, folder: str) -> DataFrame:
    """Roll back the publication of the blue slot and return the lines served to readers."""
    store = create_seeded_store(Inputs(spark, folder), TABLES, SLOTS, served=BLUE)
    return read_served_rows(store, "bseg", roll_back(store))


def slot_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the staged tables with the published ones and return the result per site and table."""
    store = create_seeded_store(Inputs(spark, folder), TABLES, SLOTS)
    version = sync_job.sync_slots(store, CORE_LOAD_TIME)
    return store.read(sync_job.REPORT, version).drop("error_text")


def refresh_custom_views(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the custom views and return the status and row count for each template."""
    store = create_seeded_store(Inputs(spark, folder), TABLES)
    results = refresh_views(
        store, f"file:{TEMPLATES}", BLUE, parameters={"today": TODAY}
    )

    def summarize_result(position: int, result: ViewRefreshResult) -> DataFrame:
        succeeded = result.view_name is not None
        view_df = spark.table(result.view_name) if succeeded else spark.range(0)
        return view_df.agg(
            F.lit(result.file_name).alias("file_name"),
            F.lit(position).alias("position"),
            F.lit("ok" if succeeded else "ko").alias("status"),
            F.when(F.lit(succeeded), F.count("*")).alias("row_count"),
            F.lit(result.error).cast("string").alias("error_text"),
        )

    return union_all(
        summarize_result(*indexed_result)
        for indexed_result in enumerate(results, start=1)
    )


def two_source_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Compare spend per profit centre before and after the nightly merges of both sources."""
    inputs = Inputs(spark, folder)
    store = create_seeded_store(inputs, ["bseg", "cepc"])
    base_version = store.current()
    merged_version = merge_deliveries(
        store,
        "blue.bseg",
        [
            (Delivery(inputs.feed(CORE), CORE, CORE_LOAD_TIME), UPSERT),
            (
                Delivery(inputs.feed(SIDE), SIDE, SIDE_LOAD_TIME),
                MergeRule(protected_source=CORE),
            ),
        ],
    )
    template = _load_template("c_spend_by_profit_centre.sql")

    def compute_spend(version: Version) -> DataFrame:
        return template.rows(
            spark, lambda name: store.read(qualified_name(BLUE, name), version)
        )

    updated_spend = compute_spend(merged_version)
    updated_spend.createOrReplaceTempView(template.name)
    return pair_rows(
        compute_spend(base_version), updated_spend, [SITE, "prctr"], "full"
    ).select(
        SITE,
        "prctr",
        or_zero(old("posting_count")).alias("old_count"),
        or_zero(new("posting_count")).alias("new_count"),
        old("total_amount").alias("old_amount"),
        new("total_amount").alias("new_amount"),
    )


def view_current_cost_centres(spark: SparkSession, folder: str) -> DataFrame:
    """Return each currently valid cost centre joined to every project element of its company."""
    template = _load_template("a_current_cost_centres.sql")
    return template.rows(spark, Inputs(spark, folder).slot, {"today": TODAY})


def view_spend_by_profit_centre(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total amount and posting count per profit centre."""
    return _load_template("c_spend_by_profit_centre.sql").rows(
        spark, Inputs(spark, folder).slot
    )


def view_project_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up the postings of each project element and all of its descendants."""
    inputs = Inputs(spark, folder)
    postings = (
        inputs.slot("bseg")
        .groupBy(SITE, "posid")
        .agg(F.count("*").alias("lines"), F.sum("dmbtr").alias("amount"))
    )
    node_measures = {
        "subtree_size": F.lit(1).cast("bigint"),
        "posting_count": or_zero("lines"),
        "total_amount": or_zero("amount"),
    }
    elements = (
        inputs.slot("prps")
        .join(postings, [SITE, "posid"], "left")
        .withColumns(node_measures)
    )
    return compute_subtree_totals(
        elements, [SITE], "posid", "parent_posid", list(node_measures)
    ).select(
        SITE,
        "posid",
        "subtree_size",
        "in_cycle",
        "posting_count",
        F.col("total_amount").cast("decimal(25,2)"),
    )


def verify_published(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each managed public view in the catalog reads from the blue slot."""
    return validate_public_views(
        Inputs(spark, folder).table("column_catalog"),
        BLUE,
        custom_views=["current_cost_centres", "spend_by_profit_centre"],
        failed_views=["spend_by_profit_centre"],
    )


def unpublished_tables(spark: SparkSession, folder: str) -> DataFrame:
    """List the blue slot tables without a public view, with the columns each view should expose."""
    return tables_without_view(Inputs(spark, folder).table("column_catalog"), BLUE)


def version_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lines added, removed or changed in the blue slot relative to the green slot."""
    inputs = Inputs(spark, folder)
    changes = diff_rows(
        inputs.slot("bseg", GREEN),
        inputs.slot("bseg", BLUE),
        DOCUMENT_LINES.site_key,
        [*DOCUMENT_LINES.value_columns, SOURCE],
        show=["dmbtr"],
    )
    return changes.withColumnsRenamed(
        {"old_dmbtr": "old_amount", "new_dmbtr": "new_amount"}
    )


def _load_template(file_name: str) -> ViewTemplate:
    return ViewTemplate.from_text((TEMPLATES / file_name).read_text(encoding="utf-8"))
