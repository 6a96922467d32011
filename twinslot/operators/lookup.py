"""Look up stored rows by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from twinslot.functions.expressions import any_of
from twinslot.functions.text import normalize_key_columns
from twinslot.operators.joins import SALT, find_hot_key_hashes, salt_hot_keys
from twinslot.operators.pairs import differs, new, old, pair_rows

MAX_LISTED_VALUES = 1_000


def prefilter_by_values(
    base: DataFrame, lookup_keys: DataFrame, column: str
) -> DataFrame:
    """Filter ``base`` to the values of ``column`` in ``lookup_keys``, if there are few enough.

    A short IN list is pushed down to the Parquet scan, which then skips most of a table sorted by
    that column. With more than ``MAX_LISTED_VALUES`` values, ``base`` is returned unfiltered.
    """
    values = [
        value
        for (value,) in lookup_keys.select(column)
        .distinct()
        .take(MAX_LISTED_VALUES + 1)
    ]
    return (
        base.where(base[column].isin(values))
        if len(values) <= MAX_LISTED_VALUES
        else base
    )


def semi_join_keys(
    base: DataFrame, lookup_keys: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return rows of ``base`` whose exact key is in ``lookup_keys``, ignoring duplicate lookups."""
    return base.join(
        lookup_keys.select(*key).distinct(), list(key), "left_semi"
    ).select(*base.columns)


def anti_join_keys(
    base: DataFrame, excluded_keys: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return rows of ``base`` whose exact key is not in ``excluded_keys``, which are assumed unique."""
    return base.join(excluded_keys.select(*key), list(key), "left_anti").select(
        *base.columns
    )


def match_trimmed_keys(
    base: DataFrame,
    rows: DataFrame,
    scope: Sequence[str],
    key: Sequence[str],
    row_id: str,
) -> DataFrame:
    """Match each row id to the stored keys in its ``scope`` that equal its key after trimming.

    ``exact_match`` is false where the two keys differ in padding, in which case a merge would
    insert a duplicate row.
    """
    normalized_keys = normalize_key_columns(rows, key)
    join_cols = [*scope, *normalized_keys]
    salted_incoming, salted_base = salt_hot_keys(
        rows.select(row_id, *scope, *key).distinct().withColumns(normalized_keys),
        base.select(*scope, *key).withColumns(normalize_key_columns(base, key)),
        join_cols,
        find_hot_key_hashes(rows.withColumns(normalized_keys), join_cols),
    )
    return pair_rows(salted_base, salted_incoming, [*join_cols, SALT], "inner").select(
        new(row_id),
        *scope,
        *map(old, key),
        (~any_of(map(differs, key))).alias("exact_match"),
    )
