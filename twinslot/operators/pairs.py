"""Join stored and incoming rows by key, as the basis for merges and diffs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRESENT = "_present"


def pair_rows(
    base: DataFrame, incoming: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join ``base`` (left, as ``old``) and ``incoming`` (right, as ``new``) for this module's helpers."""
    if not key:
        raise ValueError("rows cannot be matched without a key")
    return (
        with_presence_flag(base)
        .alias("old")
        .join(with_presence_flag(incoming).alias("new"), list(key), how)
    )


def with_presence_flag(rows: DataFrame) -> DataFrame:
    """Add a flag that distinguishes a missing row from an all-null row after an outer join."""
    return rows.withColumn(PRESENT, F.lit(True))


def old(column: str) -> Column:
    return F.col(f"old.`{column}`")


def new(column: str) -> Column:
    return F.col(f"new.`{column}`")


def is_stored() -> Column:
    return old(PRESENT).isNotNull()


def is_incoming() -> Column:
    return new(PRESENT).isNotNull()


def differs(column: str) -> Column:
    """Check whether the stored and incoming values differ, using a null-safe comparison."""
    return ~old(column).eqNullSafe(new(column))
