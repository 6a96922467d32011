"""Compute merge metrics for each load in a backlog without applying the loads sequentially."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinslot.functions.expressions import any_null
from twinslot.model import ORIGIN, ROW_ID, SOURCE
from twinslot.operators.joins import join_group_attributes, is_hot_key
from twinslot.operators.merge import (
    ACTION,
    INSERT,
    SKIPPED,
    UPDATE,
    action_counts,
    is_protected,
)
from twinslot.operators.pairs import is_stored, new, old, pair_rows


def replay_counts(
    target: DataFrame,
    feed: DataFrame,
    key: Sequence[str],
    load: Sequence[str],
    protected_source: str,
) -> DataFrame:
    """Count the rows that each load fetches, rejects, supersedes, inserts, updates and skips.

    ``load`` lists the columns that identify a load, including ``origin``; loads apply in ascending
    order of these columns. Updates never change a row's owner, so a key's owner comes from the
    stored row or else from the first load containing the key. The cost is therefore independent
    of the number of loads.
    """
    is_hot = is_hot_key(feed, key)
    regular_df = _count_deliveries_windowed(target, feed.where(~is_hot), key, load)
    skewed_df = _count_deliveries_skewed(
        target.where(is_hot), feed.where(is_hot), key, load
    )

    is_rejected = any_null(key)
    row_count = F.col("row_count")
    is_skipped = (F.col(ORIGIN) != protected_source) & is_protected(
        F.col("owner"), protected_source
    )
    action = (
        F.when(is_rejected, None)
        .when(F.col("inserted_by") == F.struct(*load), INSERT)
        .when(is_skipped, SKIPPED)
        .otherwise(UPDATE)
    )
    return (
        regular_df.unionByName(skewed_df)
        .withColumn(ACTION, action)
        .groupBy(*load)
        .agg(
            F.sum(row_count).alias("rows_fetched"),
            F.sum(F.when(is_rejected, row_count).otherwise(0)).alias("rows_rejected"),
            F.sum(F.when(is_rejected, 0).otherwise(row_count - 1)).alias(
                "rows_superseded"
            ),
            *action_counts(),
        )
    )


def _count_deliveries_windowed(
    target: DataFrame, feed: DataFrame, key: Sequence[str], load: Sequence[str]
) -> DataFrame:
    """Return one row per key and load, with ``row_count`` and the key's :func:`_ownership_columns`.

    The feed is partitioned by key, so both windows and the join share one shuffle and one sort.
    An aggregation would keep hash tables of these rows in memory in addition to that sort.
    """
    group_columns = list(dict.fromkeys([*key, *load]))
    row_id_window = Window.partitionBy(*group_columns).orderBy(F.asc_nulls_last(ROW_ID))
    running_id_count = F.dense_rank().over(row_id_window) - F.col(ROW_ID).isNull().cast(
        "int"
    )
    is_last = F.lead(F.lit(True)).over(row_id_window).isNull()
    # Each task sorts rows from both tables, so double the partition count to halve its input.
    n_partitions = 2 * int(feed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    deliveries_df = (
        feed.repartition(n_partitions, *key)
        .select(
            *group_columns,
            running_id_count.alias("row_count"),
            is_last.alias("is_last"),
        )
        .where("is_last")
        .withColumn("first_load", _first_load(load).over(Window.partitionBy(*key)))
    )
    return pair_rows(target, deliveries_df, key, "right").select(
        *(name if name in key else new(name) for name in group_columns),
        new("row_count"),
        *_ownership_columns(),
    )


def _count_deliveries_skewed(
    target: DataFrame, feed: DataFrame, key: Sequence[str], load: Sequence[str]
) -> DataFrame:
    """Like :func:`_count_deliveries_windowed`, for hot keys with too many rows for one task.

    This variant requires additional shuffles.
    """
    deliveries_df = feed.groupBy(*dict.fromkeys([*load, *key])).agg(
        F.count_distinct(ROW_ID).alias("row_count")
    )
    first_loads_df = deliveries_df.groupBy(*key).agg(
        _first_load(load).alias("first_load")
    )
    owners_df = pair_rows(target, first_loads_df, key, "right").select(
        *key, *_ownership_columns()
    )
    return join_group_attributes(deliveries_df, owners_df, key)


def _first_load(load: Sequence[str]) -> Column:
    # Referencing row_count keeps the deliveries subplan identical for all consumers, so they
    # share one scan.
    return F.min(F.when(F.col("row_count") > 0, F.struct(*load)))


def _ownership_columns() -> list[Column]:
    """Return a key's ``owner`` and ``inserted_by`` (the inserting load, null for existing keys)."""
    return [
        F.when(is_stored(), old(SOURCE))
        .otherwise(new("first_load")[ORIGIN])
        .alias("owner"),
        F.when(~is_stored(), new("first_load")).alias("inserted_by"),
    ]
