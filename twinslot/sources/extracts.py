"""Validate extracts. An extract is a single pull of one table, accepted or rejected as a whole."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinslot.functions.expressions import or_zero
from twinslot.functions.text import normalize_key_columns
from twinslot.functions.times import to_utc_ntz
from twinslot.model import SITE, TableSpec
from twinslot.operators.joins import join_group_attributes, union_all
from twinslot.operators.lookup import anti_join_keys
from twinslot.session import materialize
from twinslot.sources.json_pages import (
    EXTRACT_KEY,
    PAGE_METADATA_COLUMNS,
    filter_json_pages,
    select_page_metadata,
    parse_pages,
    select_records,
)
from twinslot.sources.page_chains import check_pagination_from_metadata


def judge_extracts(parsed_by_table: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Run :func:`validate_extract_records` on each table's ``parse_pages`` output.

    The input DataFrames should already be materialized.
    """

    def select_validation_columns(spec: TableSpec, df: DataFrame) -> DataFrame:
        key = F.array(*normalize_key_columns(df, spec.key).values()).alias(
            "trimmed_key"
        )
        return df.select(*PAGE_METADATA_COLUMNS, "row_index", "fault", key)

    return validate_extract_records(
        union_all(select_validation_columns(*item) for item in parsed_by_table.items())
    )


def validate_extract_records(parsed: DataFrame) -> DataFrame:
    """Return one validation result per extract.

    ``parsed`` must include each record's ``fault`` and ``trimmed_key``. The ``verdict`` is the
    first match among ``unreadable``, ``incomplete``, ``bad_rows``, ``duplicates`` and ``ok``.
    """
    pagination = check_pagination_from_metadata(select_page_metadata(parsed))
    counts = _count_records(select_records(parsed))
    verdict = (
        F.when(F.col("unreadable_pages") > 0, "unreadable")
        .when(F.col("outcome") != "complete", "incomplete")
        .when(F.col("bad_rows") > 0, "bad_rows")
        .when(F.col("duplicate_groups") > 0, "duplicates")
        .otherwise("ok")
    )
    return pagination.join(counts, list(EXTRACT_KEY), "left").select(
        *EXTRACT_KEY,
        or_zero("rows_fetched").alias("rows_fetched"),
        or_zero("bad_rows").alias("bad_rows"),
        "unreadable_pages",
        or_zero("duplicate_groups").alias("duplicate_groups"),
        verdict.alias("verdict"),
    )


def get_latest_extract_pages(pages: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the JSON pages of each site's latest extract of a table."""
    pages = filter_json_pages(pages, spec)
    latest_extracts = pages.groupBy(SITE).agg(F.max("extract_id").alias("extract_id"))
    return join_group_attributes(
        pages, latest_extracts, [SITE, "extract_id"], "left_semi"
    )


def filter_landed_by(pages: DataFrame, cutoff: datetime) -> DataFrame:
    """Filter out every extract that has a page fetched after ``cutoff``."""
    late_extracts = (
        pages.where(F.col("fetched_at") > to_utc_ntz(cutoff))
        .select(*EXTRACT_KEY)
        .distinct()
    )
    return join_group_attributes(pages, late_extracts, EXTRACT_KEY, "left_anti")


def find_orphaned_rows(
    stored_rows: DataFrame, pages: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return stored rows missing from their site's latest full extract, with its ``extract_id``.

    Upserts never delete these rows. Sites whose latest extract fails validation are excluded,
    since a missing page would make valid rows appear deleted at the source.
    """
    parsed = materialize(
        parse_pages(get_latest_extract_pages(pages, spec), spec).drop(
            *spec.value_columns
        )
    )
    records = select_records(parsed)
    valid_extracts = judge_extracts({spec: parsed}).where("verdict = 'ok'")
    candidates = join_group_attributes(
        stored_rows, valid_extracts.select(SITE, "extract_id"), [SITE], "inner"
    )
    return anti_join_keys(
        candidates, records.select(*spec.site_key).distinct(), spec.site_key
    )


def _count_records(records: DataFrame) -> DataFrame:
    key = F.when(F.col("fault").isNull(), F.col("trimmed_key"))
    is_invalid = F.col("key").isNull()
    count = F.col("count")
    return (
        records.groupBy(*EXTRACT_KEY, key.alias("key"))
        .count()
        .groupBy(*EXTRACT_KEY)
        .agg(
            F.sum(count).alias("rows_fetched"),
            F.sum(F.when(is_invalid, count)).alias("bad_rows"),
            F.count_if(~is_invalid & (count > 1)).alias("duplicate_groups"),
        )
    )
