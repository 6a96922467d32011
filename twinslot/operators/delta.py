"""Select the rows for an incremental load.

The watermark is the start date of the last report, inclusive. Reprocessing that day is safe
because merges are idempotent. If there is no previous report, all rows are selected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinslot.functions.expressions import any_of
from twinslot.functions.times import day_text
from twinslot.model import SITE
from twinslot.operators.joins import join_group_attributes

DELTA = "delta"
FULL = "full"


def delta_start_date(last_report_start: str | None) -> Column:
    """Return the first date to fetch as ``YYYYMMDD``, or null if there is no previous report."""
    return day_text(F.lit(last_report_start or None).cast("string"))


def changed_since(
    rows: DataFrame, columns: Sequence[str], start_date: Column
) -> Column:
    """Check whether any of ``columns`` (string, date or timestamp) is on or after ``start_date``.

    The date is cast rather than the column, so a literal date is pushed down to the Parquet scan.
    """
    dtypes = dict(rows.dtypes)

    def cast_start_date(name: str) -> Column:
        return (
            start_date
            if dtypes[name] == "string"
            else F.to_date(start_date, "yyyyMMdd").cast(dtypes[name])
        )

    return start_date.isNull() | any_of(
        F.col(name) >= cast_start_date(name) for name in columns
    )


def changed_in_column(
    rows: DataFrame, columns: Sequence[str], delta_column: Column, start_date: Column
) -> Column:
    """Like :func:`changed_since`, but check only the column named by ``delta_column``."""
    dtypes = dict(rows.dtypes)

    def to_date_string(name: str) -> Column:
        return (
            F.col(name) if dtypes[name] == "string" else F.date_format(name, "yyyyMMdd")
        )

    return start_date.isNull() | any_of(
        (delta_column == name) & (to_date_string(name) >= start_date)
        for name in columns
    )


def import_type(start_date: Column) -> Column:
    return F.when(start_date.isNull(), FULL).otherwise(DELTA)


def select_delta_per_site(
    rows: DataFrame,
    delta_sites: DataFrame,
    columns: Sequence[str],
    last_report_start: str | None,
) -> DataFrame:
    """Select changed rows for ``delta_sites`` and all rows for the rest, adding ``import_type``."""
    start_dates_df = delta_sites.select(
        SITE, delta_start_date(last_report_start).alias("delta_from")
    )
    start_date = F.col("delta_from")
    return (
        join_group_attributes(rows, start_dates_df, [SITE])
        .where(changed_since(rows, columns, start_date))
        .select(*rows.columns, import_type(start_date).alias("import_type"))
    )


def select_delta_by_header(
    line_items: DataFrame,
    headers: DataFrame,
    header_key: Sequence[str],
    columns: Sequence[str],
    last_report_start: str | None,
) -> DataFrame:
    """Select line items whose header changed, for tables with no date column of their own."""
    if not last_report_start:
        return line_items
    changed_headers_df = headers.where(
        changed_since(headers, columns, delta_start_date(last_report_start))
    )
    delta_df = line_items.join(
        changed_headers_df.select(*header_key), list(header_key), "left_semi"
    )
    return delta_df.select(*line_items.columns)
