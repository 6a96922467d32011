"""Parse records from the primary source's JSON pages.

A page is either a top-level array of records or an envelope,
``{"data": {"count": N, "top": N, "row": [...]}}``, in which ``row`` may also be a single record or
missing. Any other body is unreadable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinslot.functions.conversion import try_cast_field
from twinslot.functions.expressions import any_of, let, or_zero
from twinslot.functions.strict_json import (
    get_json_root,
    has_lossy_floats,
    quote_floats,
    restore_fractions,
    with_parsed_json,
)
from twinslot.model import SITE, TableSpec

EXTRACT_KEY = (SITE, "table_name", "extract_id")
RECORD_ORDER = ("extract_id", "page_offset", "row_index")
PAGE_METADATA_COLUMNS = (*EXTRACT_KEY, "page_offset", "record_count", "more_follow")

# Records per page when the source does not specify a page size.
DEFAULT_PAGE_SIZE = 99

_RECORD_TYPE = "map<string,string>"


def filter_json_pages(pages: DataFrame, *specs: TableSpec) -> DataFrame:
    """Return the JSON pages of the given tables, or of all tables if none are given."""
    pages = pages.where(F.col("body_format") == "json")
    table_names = [spec.source_name for spec in specs]
    return pages.where(F.col("table_name").isin(table_names)) if table_names else pages


def parse_page_metadata(pages: DataFrame) -> DataFrame:
    """Return each page's ``record_count`` (null if unreadable) and ``more_follow`` flag.

    Pagination ends at a page that is not full or that reaches the envelope's total count.
    """
    return _with_page_metadata(
        with_parsed_json(filter_json_pages(pages), "body")
    ).select(*PAGE_METADATA_COLUMNS)


def _with_page_metadata(pages: DataFrame) -> DataFrame:
    page = get_json_root()
    data = get_json_root()["data"]
    record_count = F.col("record_count")
    page_size = F.when(
        data.is_object, F.coalesce(data["top"].integer, F.lit(DEFAULT_PAGE_SIZE))
    )
    total_count = F.coalesce(data["count"].integer, F.lit(0))
    has_next_page = (
        (record_count > 0)
        & (record_count >= page_size.otherwise(F.col("page_size")))
        & (~data.is_object | (F.col("page_offset") + record_count < total_count))
    )
    envelope_row_count = F.coalesce(
        data["row"].length, _has_single_record().cast("int")
    )
    count_expr = F.when(data.is_object, envelope_row_count).otherwise(page.length)
    return pages.withColumn("record_count", count_expr).withColumn(
        "more_follow", has_next_page
    )


def unreadable_pages(pages: DataFrame) -> DataFrame:
    """Find JSON pages whose body is missing, truncated, or neither an array nor an envelope."""
    unreadable = parse_page_metadata(pages).where(F.col("record_count").isNull())
    return unreadable.select(*EXTRACT_KEY, "page_offset").distinct()


def read_records(
    pages: DataFrame, spec: TableSpec, keep_unreadable: bool = False
) -> DataFrame:
    """Return one row per record in ``spec``'s pages, cast to the declared types.

    Fields are matched to columns case-insensitively, using the last match. Pages are deduplicated.
    Invalid records do not fail the read; ``fault`` holds the reason the store would reject them:
    ``null_key``, ``bad_value`` or ``too_long``. With ``keep_unreadable``, each unreadable page also
    produces a row with ``fault`` set to ``unreadable``.
    """
    parsed = parse_pages(pages, spec)
    if keep_unreadable:
        row_index = F.when(F.col("record_count").isNull(), 0).otherwise(
            F.col("row_index")
        )
        parsed = parsed.withColumn("row_index", row_index)
    return select_records(parsed).select(*RECORD_ORDER, SITE, *spec.columns, "fault")


def parse_pages(pages: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse ``spec``'s pages into typed records and page metadata in a single pass.

    Use :func:`select_records` and :func:`select_page_metadata` to split the result.
    """
    raw_columns = (
        get_field_text(F.lit(name.lower())).alias(name) for name in spec.columns
    )
    records = explode_page_records(filter_json_pages(pages, spec)).select(
        *PAGE_METADATA_COLUMNS, "row_index", *raw_columns
    )
    typed_columns = {
        f"_typed_{field.name}": try_cast_field(F.col(field.name), field)
        for field in spec.fields
    }
    return records.withColumns(typed_columns).select(
        *PAGE_METADATA_COLUMNS,
        "row_index",
        *(F.col(f"_typed_{name}").alias(name) for name in spec.columns),
        _classify_fault(spec).alias("fault"),
    )


def explode_page_records(pages: DataFrame) -> DataFrame:
    """Return one row per record, with page metadata and raw fields for :func:`get_field_text`.

    A page without records produces one row with a null ``row_index``. The deduplication shuffle
    also spreads pages across all partitions, since their size understates the cost of parsing.
    """
    page_key = [*EXTRACT_KEY, "page_offset"]
    num_partitions = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bodies = pages.select(*page_key, "page_size", "body").repartition(
        num_partitions, *page_key
    )
    names = F.transform(F.reverse(F.map_keys("_record")), lambda name: F.lower(name))
    values = F.map_values("_record")
    values = F.when(
        F.col("_fragile"), F.transform(values, restore_fractions)
    ).otherwise(values)
    return (
        _with_page_metadata(with_parsed_json(bodies.dropDuplicates(page_key), "body"))
        .withColumn("_fragile", has_lossy_floats(F.col("body")))
        .select("*", F.posexplode_outer(_parse_records()).alias("row_index", "_record"))
        .select(
            *PAGE_METADATA_COLUMNS,
            "row_index",
            names.alias("_names"),
            values.alias("_texts"),
        )
    )


def get_field_text(name: Column) -> Column:
    """Return the raw value of the last field whose lowercased name equals ``name``.

    Applies to the output of :func:`explode_page_records`.
    """
    return F.get(
        "_texts", F.array_size("_texts") - F.array_position("_names", name).cast("int")
    )


def select_records(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("row_index").isNotNull())


def select_page_metadata(parsed: DataFrame) -> DataFrame:
    return parsed.where(or_zero("row_index") == 0).select(*PAGE_METADATA_COLUMNS)


def _classify_fault(spec: TableSpec) -> Column:
    has_null_key = any_of(F.col(name).isNull() for name in spec.key)
    has_failed_cast = any_of(
        F.col(field.name).isNotNull() & F.col(f"_typed_{field.name}").isNull()
        for field in spec.fields
        if not field.takes_any_text
    )
    exceeds_max_length = any_of(
        F.length(field.name) > field.max_length
        for field in spec.fields
        if field.max_length
    )
    return (
        F.when(F.col("record_count").isNull(), "unreadable")
        .when(has_null_key, "null_key")
        .when(has_failed_cast, "bad_value")
        .when(exceeds_max_length, "too_long")
    )


def _has_single_record() -> Column:
    row = get_json_root()["data"]["row"]
    return row.is_object & (row.canonical_text != "{}")


def _parse_records() -> Column:
    """Parse a page's records into string maps in source order; null if the page is unreadable.

    The parsed JSON provides the page structure but sorts keys, so values come from the raw body.
    """
    page = get_json_root()
    data = get_json_root()["data"]
    row = get_json_root()["data"]["row"]
    body = F.when(F.col("_fragile"), quote_floats(F.col("body"))).otherwise(
        F.col("body")
    )
    wrapped_body = F.concat(F.lit('{"data":{"row":'), body, F.lit("}}"))
    envelope = F.when(data.is_object, body).otherwise(wrapped_body)
    # Parse the whole array, falling back to per-element parsing if it contains non-objects.
    parsed_array = _parse_row_field(envelope, f"array<{_RECORD_TYPE}>")
    parsed_elements = F.zip_with(
        _parse_row_field(envelope, "array<string>"),
        F.coalesce(row.objects, page.objects),
        lambda text, element: F.when(
            element.isNotNull(), F.from_json(text, _RECORD_TYPE)
        ),
    )
    # Only the parsed JSON handles an envelope with a duplicate key whose values differ in type.
    records = F.coalesce(
        parsed_array, parsed_elements, row.cast(f"array<{_RECORD_TYPE}>")
    )
    single_record = F.coalesce(
        _parse_row_field(envelope, _RECORD_TYPE), row.cast(_RECORD_TYPE)
    )
    return (
        F.when(F.coalesce(row.length, page.length).isNotNull(), records)
        .when(_has_single_record(), F.array(single_record))
        .when(data.is_object, F.array())
    )


def _parse_row_field(envelope: Column, spark_type: str) -> Column:
    """Parse ``data.row`` as ``spark_type``, returning null on any schema mismatch."""
    schema = f"data struct<row:{spark_type}>, _misfit string"
    return let(
        F.from_json(envelope, schema, {"columnNameOfCorruptRecord": "_misfit"}),
        lambda parsed: F.when(parsed["_misfit"].isNull(), parsed["data"]["row"]),
    )
