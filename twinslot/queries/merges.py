"""Queries covering the strategies for merging incoming document lines into the stored table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinslot.functions.expressions import or_zero
from twinslot.functions.times import to_utc_ntz
from twinslot.jobs import loading, maintenance
from twinslot.ledger import DOCUMENT_LINES
from twinslot.model import CORE, GREEN, IMPORTED_AT, SIDE, SITE, SLOT, SOURCE
from twinslot.operators.backlog import replay_counts
from twinslot.operators.delivery import Delivery
from twinslot.operators.joins import union_all
from twinslot.operators.merge import ACTION, UPSERT, MergeRule
from twinslot.queries.night import CORE_LOAD_TIME, SIDE_LOAD_TIME, create_seeded_store
from twinslot.sources.inputs import Inputs

LINES_TABLE = "blue.bseg"
PROTECT_CORE = MergeRule(protected_source=CORE)
LAST_DELIVERY_DAY = datetime(2026, 3, 14)


def merge_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the document lines after upserting the core source's rows."""
    inputs = Inputs(spark, folder)
    return _merge_and_read_lines(inputs, _build_core_delivery(inputs), UPSERT)


def merge_protected(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lines after merging side source rows without overwriting core source rows."""
    inputs = Inputs(spark, folder)
    return _merge_and_read_lines(inputs, _build_side_delivery(inputs), PROTECT_CORE)


def merge_update_only(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lines with updated cost centre, profit centre and project element; ignore new keys."""
    inputs = Inputs(spark, folder)
    rule = MergeRule(
        update_columns=("kostl", "prctr", "posid", IMPORTED_AT), insert_new=False
    )
    return _merge_and_read_lines(inputs, _build_core_delivery(inputs), rule)


def merge_partial_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lines after an upsert that updates only amount, debit/credit flag and import time."""
    inputs = Inputs(spark, folder)
    return _merge_and_read_lines(
        inputs,
        _build_core_delivery(inputs),
        MergeRule(update_columns=("shkzg", "dmbtr", IMPORTED_AT)),
    )


def merge_coalesce(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lines after a series of partial updates in which nulls preserve stored values."""
    inputs = Inputs(spark, folder)
    return _merge_and_read_lines(
        inputs,
        _build_core_delivery(inputs),
        MergeRule(insert_new=False, null_keeps=True),
    )


def merge_newer_only(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lines after an upsert that never overwrites a row newer than the extract."""
    inputs = Inputs(spark, folder)
    delivery = Delivery(inputs.feed(CORE), CORE, load_time=F.col("extracted_at"))
    return _merge_and_read_lines(
        inputs, delivery, MergeRule(sequence_column=IMPORTED_AT)
    )


def merge_daily_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Publish one day's delivery as a patch and return control totals for all lines."""
    inputs = Inputs(spark, folder)
    store = create_seeded_store(inputs, ["bseg"])
    daily_delta = inputs.feed(CORE).where(
        F.col("extracted_at") >= to_utc_ntz(LAST_DELIVERY_DAY)
    )
    version = loading.patch_delivery(
        store, LINES_TABLE, Delivery(daily_delta, CORE, CORE_LOAD_TIME)
    )
    return (
        store.read(LINES_TABLE, version)
        .groupBy(SITE, "gjahr")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col(IMPORTED_AT) == to_utc_ntz(CORE_LOAD_TIME)).alias(
                "rows_stamped"
            ),
            or_zero(F.sum("dmbtr")).alias("total_amount"),
        )
    )


def merge_bucketed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lines after bucketing once and merging both sources without shuffling the target."""
    inputs = Inputs(spark, folder)
    store = create_seeded_store(inputs, ["bseg"])
    merge_steps = [
        (_build_core_delivery(inputs), UPSERT),
        (_build_side_delivery(inputs), PROTECT_CORE),
    ]
    num_buckets = maintenance.estimate_bucket_count(
        store.read(LINES_TABLE), *(delivery.rows for delivery, _ in merge_steps)
    )
    maintenance.bucket_by_key(store, LINES_TABLE, num_buckets)
    return store.read(
        LINES_TABLE, loading.merge_deliveries(store, LINES_TABLE, merge_steps)
    )


def merge_insert_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Insert the lines whose normalized key is not yet stored and return the inserted rows."""
    inputs = Inputs(spark, folder)
    store = create_seeded_store(inputs, ["bseg"])
    version = loading.insert_if_absent(store, LINES_TABLE, _build_core_delivery(inputs))
    return store.read(f"loaded.{LINES_TABLE}", version).drop(ACTION)


def merge_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return each side source line with the action a protected merge takes for it."""
    inputs = Inputs(spark, folder)
    store = create_seeded_store(inputs, ["bseg"])
    version = loading.publish_change_feed(
        store, LINES_TABLE, _build_side_delivery(inputs), PROTECT_CORE
    )
    return store.read(f"feed.{LINES_TABLE}", version).withColumnRenamed(
        ACTION, "action"
    )


def merge_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows inserted, updated and skipped by each load in the backlog of both sources."""
    inputs = Inputs(spark, folder)
    return replay_counts(
        inputs.slot("bseg"),
        inputs.table("bseg_feed"),
        DOCUMENT_LINES.site_key,
        load=[SITE, "extracted_at", "extract_id", "origin"],
        protected_source=CORE,
    )


def first_load_as_text(spark: SparkSession, folder: str) -> DataFrame:
    """Return the table of string columns created by the side source's initial load."""
    inputs = Inputs(spark, folder)
    store = create_seeded_store(inputs)
    version = loading.create_text_table(
        store, "green.bseg", _build_side_delivery(inputs), DOCUMENT_LINES.site_key
    )
    return store.read("green.bseg", version)


def append_keyless(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staged lines after appending all side source rows, as for a table without a key."""
    inputs = Inputs(spark, folder)
    store = create_seeded_store(inputs, ["bseg"], [GREEN])
    return store.read(
        "green.bseg",
        loading.append_delivery(store, "green.bseg", _build_side_delivery(inputs)),
    )


def backfill_provenance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the provenance of project elements (backfilled) and profit centres (already present)."""
    keys = {
        "prps": ("posid", F.lit(""), F.lit("")),
        "cepc": ("prctr", "datbi", "kokrs"),
    }
    inputs = Inputs(spark, folder)
    store = create_seeded_store(inputs)
    store.commit(
        store.current(), "adopt", {name: inputs.whole_table(name) for name in keys}
    )
    version = maintenance.add_provenance(store, list(keys), CORE, CORE_LOAD_TIME)
    return union_all(
        store.read(name, version)
        .select(F.lit(name), SITE, SLOT, *key, SOURCE, IMPORTED_AT)
        .toDF("table_name", SITE, SLOT, "code", "datbi", "kokrs", SOURCE, IMPORTED_AT)
        for name, key in keys.items()
    )


def source_split(spark: SparkSession, folder: str) -> DataFrame:
    """Write the published side source lines and all others separately and return totals for each."""
    store = create_seeded_store(Inputs(spark, folder), ["bseg"])
    version = maintenance.split_by_source(store, LINES_TABLE, SIDE)
    subsets = {SIDE: f"owned.{LINES_TABLE}", "rest": f"rest.{LINES_TABLE}"}
    lines = union_all(
        store.read(name, version).withColumn("subset", F.lit(subset))
        for subset, name in subsets.items()
    )
    return lines.groupBy(SITE, "subset").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col(SOURCE).isNull()).alias("unowned_rows"),
        or_zero(F.sum("dmbtr")).alias("total_amount"),
    )


def _build_core_delivery(inputs: Inputs) -> Delivery:
    return Delivery(inputs.feed(CORE), CORE, CORE_LOAD_TIME)


def _build_side_delivery(inputs: Inputs) -> Delivery:
    return Delivery(inputs.feed(SIDE), SIDE, SIDE_LOAD_TIME)


def _merge_and_read_lines(
    inputs: Inputs, delivery: Delivery, rule: MergeRule
) -> DataFrame:
    store = create_seeded_store(inputs, ["bseg"])
    return store.read(
        LINES_TABLE, loading.merge_delivery(store, LINES_TABLE, delivery, rule)
    )
