"""Export a table as JSON pages, ordered by key so that no row is duplicated or skipped."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinslot.model import SITE
from twinslot.operators.ordered_groups import OrderedGroups
from twinslot.operators.provenance import without_provenance
from twinslot.sources.json_pages import DEFAULT_PAGE_SIZE

_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def paginate(
    df: DataFrame, key: Sequence[str], page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Return one row per site and ``page_offset``, with the page's ``records`` in key order.

    A table without a key is ordered by all its columns.
    """
    public_df = without_provenance(df)
    columns = [name for name in public_df.columns if name != SITE]
    numbered_df = OrderedGroups(public_df, [SITE], key or columns).row_number(
        public_df, "_number"
    )
    row_offset = F.col("_number") - 1
    sorted_rows = F.sort_array(
        F.collect_list(F.struct("_number", F.struct(*columns).alias("record")))
    )
    return numbered_df.groupBy(
        SITE, (row_offset - row_offset % page_size).alias("page_offset")
    ).agg(sorted_rows["record"].alias("records"))


def explode_pages(pages: DataFrame) -> DataFrame:
    """Explode the output of :func:`paginate` into one row per record, with its ``row_index``."""
    return pages.select(
        SITE, "page_offset", F.posexplode("records").alias("row_index", "record")
    ).select(SITE, "page_offset", "row_index", "record.*")


def write_json_lines(documents: DataFrame, path: str) -> DataFrame:
    """Write ``documents`` as JSON Lines to a new directory and read them back."""
    documents.write.options(**_LOSSLESS_JSON_OPTIONS).json(path)
    reader = documents.sparkSession.read.options(
        mode="FAILFAST", **_LOSSLESS_JSON_OPTIONS
    )
    return reader.schema(documents.schema).json(path)
