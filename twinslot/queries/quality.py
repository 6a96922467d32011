"""Data quality checks on incoming document lines: duplicate keys and diffs against stored rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinslot.ledger import DOCUMENT_LINES as LINES
from twinslot.model import CORE, DELIVERY_ORDER, EXTRACT_SCOPE, ROW_ID, SIDE, SITE
from twinslot.operators import duplicates
from twinslot.operators.dedupe import last_per_key_with_versions, drop_null_keys
from twinslot.operators.delivery import Delivery
from twinslot.operators.diff import with_change_counts, diff_values
from twinslot.operators.lookup import match_trimmed_keys, semi_join_keys
from twinslot.queries.night import CORE_LOAD_TIME
from twinslot.session import materialize
from twinslot.sources.inputs import Inputs

SAMPLE_SIZE = 5


def duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return all rows whose key is duplicated within their extract."""
    feed = Inputs(spark, folder).table("bseg_feed")
    return duplicates.find_duplicate_rows(
        feed, EXTRACT_SCOPE, LINES.key, show=["dmbtr", "sgtxt"]
    )


def duplicate_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Check each extract for duplicate or null keys that would block a merge.

    Use :func:`twinslot.operators.duplicates.require_valid_keys` to raise an error instead.
    """
    feed = Inputs(spark, folder).table("bseg_feed")
    return duplicates.check_extract_keys(feed, EXTRACT_SCOPE, LINES.key)


def duplicate_column_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the columns with conflicting values for each duplicate key."""
    feed = Inputs(spark, folder).table("bseg_feed")
    return duplicates.find_duplicate_conflicts(
        feed, EXTRACT_SCOPE, LINES.key, LINES.columns
    )


def conflict_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the first five rows of each rejected extract with the stored rows for their keys."""
    inputs = Inputs(spark, folder)
    feed = inputs.table("bseg_feed").drop("origin", "extracted_at")
    samples = materialize(
        duplicates.sample_rejected_extracts(feed, EXTRACT_SCOPE, LINES.key, SAMPLE_SIZE)
    )
    sample_diffs = with_change_counts(
        inputs.slot("bseg"), samples, LINES.site_key, LINES.value_columns
    )
    return sample_diffs.select(
        ROW_ID,
        "extract_id",
        "sample_no",
        *LINES.site_key,
        "stored",
        "columns_changed",
        "rows_not_shown",
    )


def dedupe_last_wins(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the feed, returning the latest row and the version count for each key."""
    feed = drop_null_keys(Inputs(spark, folder).table("bseg_feed"), LINES.key)
    return last_per_key_with_versions(
        feed, LINES.site_key, DELIVERY_ORDER, ROW_ID
    ).select(
        SITE, *LINES.columns, ROW_ID, "extract_id", "origin", "extracted_at", "versions"
    )


def key_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the published lines whose keys appear in the side source's feed."""
    inputs = Inputs(spark, folder)
    return semi_join_keys(inputs.slot("bseg"), inputs.feed(SIDE), LINES.site_key)


def key_match_text(spark: SparkSession, folder: str) -> DataFrame:
    """Match incoming rows to published rows on trimmed keys to detect whitespace-padded keys."""
    inputs = Inputs(spark, folder)
    return match_trimmed_keys(
        inputs.slot("bseg"), inputs.table("bseg_feed"), [SITE], LINES.key, ROW_ID
    )


def diff_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the values the core source's delivery would update and the keys it would insert."""
    inputs = Inputs(spark, folder)
    stored = inputs.slot("bseg")
    incoming = Delivery(inputs.feed(CORE), CORE, CORE_LOAD_TIME).incoming(
        stored, LINES.site_key
    )
    return diff_values(stored, incoming, LINES.site_key, LINES.value_columns)
