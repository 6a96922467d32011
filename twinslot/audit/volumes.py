"""Row count and load time reports for stored and incoming data.

``tables`` maps table names to DataFrames. Scans are pruned to the required columns, and counts
are partially aggregated before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinslot.functions.expressions import any_null, or_zero
from twinslot.model import BLUE, GREEN, IMPORTED_AT, SITE, SLOT, SLOTS
from twinslot.operators.joins import union_all
from twinslot.sources.status_reports import OK

# A sketch of 2^14 hashes is exact up to that many keys, with about 0.8 percent error beyond that.
KEY_SKETCH_BITS = 14

_TABLE_KEY = [SITE, "table_name"]


def count_rows_per_load_day(tables: Mapping[str, DataFrame], days: int) -> DataFrame:
    """Count the rows written on each of the latest ``days`` load dates, per site and table.

    Rows with a null load time rank first and count as a separate date.
    """
    counts_df = _count_by_group(
        _union_tables(tables, SITE, F.col(IMPORTED_AT).cast("date").alias("load_day"))
    )
    recency_window = Window.partitionBy(*_TABLE_KEY).orderBy(
        F.desc_nulls_first("load_day")
    )
    return counts_df.select(
        *_TABLE_KEY,
        F.row_number().over(recency_window).alias("day_rank"),
        "load_day",
        "row_count",
    ).where(F.col("day_rank") <= days)


def get_last_load_times(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the latest load time per site, slot and table."""
    return (
        _union_tables(tables, SITE, SLOT, IMPORTED_AT)
        .groupBy(SITE, SLOT, "table_name")
        .agg(
            F.max(IMPORTED_AT).alias("last_imported_at"),
            F.count("*").alias("row_count"),
            F.count_if(F.col(IMPORTED_AT).isNull()).alias("unstamped_rows"),
        )
    )


def get_largest_tables(tables: Mapping[str, DataFrame], limit: int) -> DataFrame:
    """Return the ``limit`` largest tables across all sites and both slots, ranked in ``position``."""
    sort_order = [F.desc("row_count"), SITE, SLOT, "table_name"]
    counts_df = _count_by_group(
        _union_tables(tables, SITE, SLOT).where(F.col(SLOT).isin(*SLOTS))
    )
    largest_df = counts_df.orderBy(*sort_order).limit(limit)
    return largest_df.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("position"), "*"
    )


def find_slot_count_mismatches(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the published tables whose staging copy has a different row count."""
    return (
        _union_tables(tables, SITE, SLOT)
        .groupBy(*_TABLE_KEY)
        .agg(
            *(
                F.count_if(F.col(SLOT) == slot).alias(f"{slot}_rows")
                for slot in (BLUE, GREEN)
            )
        )
        .where((F.col("blue_rows") > 0) & (F.col("blue_rows") != F.col("green_rows")))
    )


def reconcile_row_counts(
    entries_df: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Compare the source row counts in status report entries with the stored row counts."""
    tables = {name.upper(): df for name, df in tables.items()}
    counts_df = _count_by_group(_union_tables(tables, SITE)).withColumnRenamed(
        "row_count", "stored_rows"
    )
    source_count = F.col("row_count")
    stored_count = or_zero("stored_rows")
    verdict = (
        F.when(~F.col("status").eqNullSafe(OK) | source_count.isNull(), "unknown")
        .when(stored_count == source_count, "equal")
        .when(stored_count < source_count, "short")
        .otherwise("surplus")
    )
    return (
        entries_df.where(F.col("table_name").isin(*tables))
        .join(counts_df, _TABLE_KEY, "left")
        .select(
            *_TABLE_KEY,
            source_count.alias("source_rows"),
            stored_count.alias("stored_rows"),
            (stored_count - source_count).alias("difference"),
            verdict.alias("verdict"),
        )
    )


def estimate_distinct_keys(
    df: DataFrame, group_columns: Sequence[str], key_columns: Sequence[str]
) -> DataFrame:
    """Return the row count and approximate number of distinct, fully non-null keys per group.

    Only sketches are shuffled. A theta sketch retains the smallest hashes, so neither row order
    nor duplicates affect the estimate.
    """
    sketch = F.theta_sketch_agg(
        F.when(~any_null(key_columns), F.xxhash64(*key_columns)), KEY_SKETCH_BITS
    )
    return df.groupBy(*group_columns).agg(
        F.count("*").alias("rows_delivered"),
        F.theta_sketch_estimate(sketch).alias("approx_keys"),
    )


def _union_tables(tables: Mapping[str, DataFrame], *columns: Column | str) -> DataFrame:
    return union_all(
        df.select(*columns, F.lit(name).alias("table_name"))
        for name, df in tables.items()
    )


def _count_by_group(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(F.count("*").alias("row_count"))
