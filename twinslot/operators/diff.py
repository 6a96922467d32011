"""Row-level comparisons of two tables with the same key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinslot.functions.expressions import count_true, concat_matching_names
from twinslot.operators.pairs import (
    differs,
    is_incoming,
    is_stored,
    new,
    old,
    pair_rows,
)


def diff_rows(
    before: DataFrame,
    after: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    show: Sequence[str] = (),
) -> DataFrame:
    """Return one row per key that was ``added``, ``removed``, or ``changed`` in any of ``columns``.

    Each column in ``show`` is returned twice, as ``old_<name>`` and ``new_<name>``.
    """
    changed_columns = concat_matching_names({name: differs(name) for name in columns})
    change_type = (
        F.when(~is_stored(), "added")
        .when(~is_incoming(), "removed")
        .otherwise("changed")
    )
    return (
        pair_rows(before, after, key, "full")
        .select(
            *key,
            change_type.alias("change"),
            F.when(is_stored() & is_incoming(), changed_columns).alias(
                "changed_columns"
            ),
            *(old(name).alias(f"old_{name}") for name in show),
            *(new(name).alias(f"new_{name}") for name in show),
        )
        .where(~F.col("changed_columns").eqNullSafe(""))
    )


def diff_values(
    target: DataFrame, incoming: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Preview a load: return one row per changed value and one per key missing from ``target``."""
    changes = [
        F.when(
            differs(name),
            F.struct(
                F.lit(name).alias("column_name"),
                old(name).cast("string").alias("old_value"),
                new(name).cast("string").alias("new_value"),
            ),
        )
        for name in columns
    ]
    unchanged_count = len(columns) - count_true(map(differs, columns))
    return (
        pair_rows(target, incoming, key, "right")
        .where(~is_stored() | (unchanged_count < len(columns)))
        .select(
            *key,
            F.when(is_stored(), "changed").otherwise("absent").alias("state"),
            F.when(is_stored(), unchanged_count).alias("unchanged_columns"),
            F.inline_outer(F.when(is_stored(), F.array(*changes))),
        )
        .where(F.col("column_name").isNotNull() | (F.col("state") == "absent"))
        .select(
            *key,
            F.coalesce("column_name", F.lit("*")).alias("column_name"),
            "state",
            "old_value",
            "new_value",
            "unchanged_columns",
        )
    )


def with_change_counts(
    target: DataFrame, rows: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``stored`` (the key exists in ``target``) and, for existing keys, ``columns_changed``."""
    matched_df = target.join(rows.select(*key), list(key), "left_semi")
    return pair_rows(matched_df, rows, key, "right").select(
        *(name if name in key else new(name) for name in rows.columns),
        is_stored().alias("stored"),
        F.when(is_stored(), count_true(map(differs, columns))).alias("columns_changed"),
    )
