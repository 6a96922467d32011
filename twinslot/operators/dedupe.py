"""Deduplicate incoming rows by key.

Deduplication uses aggregations, so partial aggregation reduces a hot key to one row per task
before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinslot.functions.expressions import any_null
from twinslot.functions.text import trimmed
from twinslot.operators.joins import HOT_KEY_ROWS, MAX_HOT_KEYS


def drop_null_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Drop rows with a null key column. They never match, so every load would reinsert them."""
    return rows.where(~any_null(key))


def select_null_key_rows(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    return rows.where(any_null(key))


def normalize_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Trim and uppercase the string columns of ``key``, converting empty strings to null."""
    string_columns = [
        name for name, dtype in rows.select(*key).dtypes if dtype == "string"
    ]
    return rows.withColumns(
        {name: F.nullif(F.upper(trimmed(name)), F.lit("")) for name in string_columns}
    )


def last_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the latest row per key by ``order``, plus any additional ``aggregates``."""
    return _one_per_key(F.max, rows, key, order, aggregates)


def last_per_key_with_versions(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], row_id: str
) -> DataFrame:
    """Apply :func:`last_per_key` to non-null keys, adding the distinct id count as ``versions``.

    Partial aggregation discards row ids, and counting them separately takes two extra shuffles.
    That is only worthwhile for frequent keys; the rest are shuffled once, without pre-aggregation.
    """
    rows = drop_null_keys(rows, key)
    version_count = F.count_distinct(row_id).alias("versions")
    is_frequent = _is_frequent(rows, key)
    rare_df = rows.where(~is_frequent)
    frequent_df = rows.where(is_frequent)
    version_counts_df = frequent_df.groupBy(*key).agg(version_count)
    latest_frequent_df = last_per_key(frequent_df, key, order).join(
        version_counts_df, list(key)
    )
    return last_per_key(
        rare_df.repartition(*key), key, order, version_count
    ).unionByName(latest_frequent_df)


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the earliest row per key by ``order``."""
    return _one_per_key(F.min, rows, key, order, ())


def last_values_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Merge partial updates by taking each column's latest non-null value per key."""
    sort_key = F.struct(*order)
    latest_values = [
        F.max_by(name, F.when(F.col(name).isNotNull(), sort_key)).alias(name)
        for name in rows.columns
        if name not in key
    ]
    return rows.groupBy(*key).agg(*latest_values)


def _is_frequent(rows: DataFrame, key: Sequence[str]) -> Column:
    """Match hot keys, or all keys if partial aggregation would at least halve the row count.

    Both are estimated in one scan of the key columns. Estimates affect the plan, never the result.
    """
    key_hash = F.xxhash64(*key)
    hashes_df = rows.select(
        key_hash.alias("hash"), F.spark_partition_id().alias("task")
    )
    n_rows, n_preaggregated_rows, top_hashes = hashes_df.agg(
        F.count("*"),
        F.approx_count_distinct(F.xxhash64("task", "hash")),
        F.expr(f"approx_top_k(hash, {MAX_HOT_KEYS}, {10 * MAX_HOT_KEYS})"),
    ).first()
    if 2 * n_preaggregated_rows <= n_rows:
        return F.lit(True)
    return key_hash.isin([value for value, count in top_hashes if count > HOT_KEY_ROWS])


def _one_per_key(
    agg_func: Callable[[Column], Column],
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    aggregates: Sequence[Column],
) -> DataFrame:
    if not key:
        raise ValueError("rows cannot be reduced without a key")
    # Break ties on the remaining columns so the result is deterministic across task retries.
    tiebreakers = [name for name in rows.columns if name not in (*key, *order)]
    deduped_df = rows.groupBy(*key).agg(
        agg_func(F.struct(*order, *tiebreakers)).alias("_row"), *aggregates
    )
    columns = [
        name if name in key else F.col("_row")[name].alias(name)
        for name in rows.columns
    ]
    return deduped_df.select(*columns, *deduped_df.columns[len(key) + 1 :])
