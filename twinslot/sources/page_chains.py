"""Traverse each extract's pagination chain to detect missing or unreadable pages.

Each page is a segment from its offset to the next expected offset. An extract may have too many
pages for one task, so traversal has two stages: pages are bucketed by offset range and merged into
one segment per entry offset of each bucket, then those segments are traversed from offset 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinslot.functions.expressions import or_zero
from twinslot.sources.json_pages import EXTRACT_KEY, parse_page_metadata

OFFSET_SPAN = 100_000


def check_pagination(pages: DataFrame, bucket_size: int = OFFSET_SPAN) -> DataFrame:
    """Return one row per JSON extract with its outcome: ``complete``, ``gap`` or ``unreadable``.

    ``stop_offset`` is the last expected offset. ``pages_read`` and ``rows_read`` cover only the
    traversed pages; ``pages_landed`` and ``unreadable_pages`` cover all pages, traversed or not.
    """
    return check_pagination_from_metadata(parse_page_metadata(pages), bucket_size)


def check_pagination_from_metadata(
    page_metadata: DataFrame, bucket_size: int = OFFSET_SPAN
) -> DataFrame:
    """Check pagination like :func:`check_pagination`, using already parsed page metadata."""
    offset = F.col("page_offset")
    count = F.col("record_count")
    has_next_page = F.col("more_follow")
    next_offset = F.when(has_next_page, offset + count).otherwise(offset)
    page_segment = _build_chain_segment(
        start=offset,
        stop=next_offset,
        pages=count.isNotNull(),
        rows=or_zero(count),
        outcome=F.when(count.isNull(), "unreadable").when(~has_next_page, "complete"),
    )

    def get_bucket(position: Column) -> Column:
        return F.call_function("div", position, F.lit(bucket_size))

    def build_bucket_row(
        position: Column, segment: Column, entry_offset: Column
    ) -> Column:
        return F.struct(
            get_bucket(position).alias("span"),
            segment.alias("hop"),
            entry_offset.alias("entry"),
        )

    current_bucket_row = build_bucket_row(
        offset, page_segment, F.when(offset == 0, offset)
    )
    next_bucket_row = build_bucket_row(next_offset, F.lit(None), next_offset)
    bucket_rows = F.when(
        get_bucket(next_offset) == get_bucket(offset), F.array(current_bucket_row)
    ).otherwise(F.array(current_bucket_row, next_bucket_row))
    buckets = (
        page_metadata.select(*EXTRACT_KEY, F.inline(bucket_rows))
        .groupBy(*EXTRACT_KEY, "span")
        .agg(
            F.sort_array(F.collect_set("hop")).alias("hops"),
            F.collect_set("entry").alias("ways"),
        )
    )

    entry_offsets = F.when(F.size("ways") > 0, F.col("ways"))
    bucket_segments = F.transform(
        entry_offsets, lambda start: _walk(F.col("hops"), start)
    )
    unreadable_pages = F.filter("hops", lambda page: page["outcome"] == "unreadable")
    extracts = buckets.groupBy(*EXTRACT_KEY).agg(
        F.sort_array(F.flatten(F.collect_list(bucket_segments))).alias("hops"),
        F.sum(F.size("hops")).alias("pages_landed"),
        F.sum(F.size(unreadable_pages)).alias("unreadable_pages"),
    )
    return extracts.withColumn("walk", _walk(F.col("hops"), F.lit(0))).select(
        *EXTRACT_KEY,
        F.coalesce("walk.outcome", F.lit("gap")).alias("outcome"),
        F.col("walk.stop").alias("stop_offset"),
        F.col("walk.pages").alias("pages_read"),
        F.col("walk.rows").alias("rows_read"),
        "pages_landed",
        "unreadable_pages",
    )


def _build_chain_segment(
    start: Column, stop: Column, pages: Column, rows: Column, outcome: Column
) -> Column:
    """Build a segment struct. A null ``outcome`` means the chain continues at ``stop``."""
    numeric_fields = {"start": start, "stop": stop, "pages": pages, "rows": rows}
    return F.struct(
        *(value.cast("bigint").alias(name) for name, value in numeric_fields.items()),
        outcome.cast("string").alias("outcome"),
    )


def _walk(segments: Column, start: Column) -> Column:
    """Merge contiguous ``segments`` beginning at offset ``start``.

    A single pass is enough because segments are sorted and only point forward.
    """

    def merge_segment(acc: Column, segment: Column) -> Column:
        merged = _build_chain_segment(
            acc["start"],
            segment["stop"],
            acc["pages"] + segment["pages"],
            acc["rows"] + segment["rows"],
            segment["outcome"],
        )
        is_next = acc["outcome"].isNull() & (segment["start"] == acc["stop"])
        return F.when(is_next, merged).otherwise(acc)

    return F.aggregate(
        segments,
        _build_chain_segment(start, start, F.lit(0), F.lit(0), F.lit(None)),
        merge_segment,
    )
