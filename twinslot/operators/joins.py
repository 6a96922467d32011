"""Joins and unions shared by the other operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinslot.functions.expressions import all_of

SALT = "_lane"
HOT_KEY_ROWS = 10_000
MAX_HOT_KEYS = 100

_SAMPLE_FRACTION = 0.002


def join_group_attributes(
    rows: DataFrame, attributes: DataFrame, group_cols: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join per-group ``attributes`` to ``rows``, which may be heavily skewed towards one group.

    Spark broadcasts ``attributes`` if they are below the broadcast threshold. Above it, adaptive
    query execution splits a skewed group across tasks, but only if the join has its own shuffles;
    a plain join would reuse the shuffle of the aggregation that produced the attributes. Null-safe
    equality hashes differently, which keeps the join eligible for skew handling.
    """
    aliases = {name: f"_fact_{name}" for name in group_cols}
    join_condition = all_of(
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    )
    return rows.join(attributes.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def salt_hot_keys(
    skewed: DataFrame, other: DataFrame, key: Sequence[str], hot_hashes: Sequence[int]
) -> tuple[DataFrame, DataFrame]:
    """Add a salt column (``_lane``) to both sides of a join, to be joined on along with ``key``.

    For each hot key, rows of ``skewed`` are distributed across all salt values, and rows of
    ``other`` are replicated once per salt value.
    """
    num_partitions = int(skewed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = F.when(_key_hash(key).isin(list(hot_hashes)), num_partitions).otherwise(
        1
    )
    return (
        skewed.withColumn(SALT, F.pmod(F.hash(*skewed.columns), num_salts)),
        other.withColumn(SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))),
    )


def find_hot_key_hashes(rows: DataFrame, key: Sequence[str]) -> list[int]:
    """Return the hashes of the most frequent keys with more than about ``HOT_KEY_ROWS`` rows.

    They are estimated from a sample and only affect a join's load balancing, never its result.
    """
    counts = (
        rows.sample(_SAMPLE_FRACTION, seed=0)
        .groupBy(_key_hash(key).alias("hash"))
        .count()
    )
    hot_keys = counts.where(F.col("count") > HOT_KEY_ROWS * _SAMPLE_FRACTION).orderBy(
        F.desc("count")
    )
    return [row.hash for row in hot_keys.take(MAX_HOT_KEYS)]


def is_hot_key(rows: DataFrame, key: Sequence[str]) -> Column:
    """Return a predicate matching the keys that :func:`find_hot_key_hashes` finds in ``rows``.

    Without hot keys it is always false, so Spark prunes the branch of the plan that it filters.
    """
    return _key_hash(key).isin(find_hot_key_hashes(rows, key))


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. With ``fill_missing``, fill missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)


def _key_hash(key: Sequence[str]) -> Column:
    """Hash the key as strings, so both sides of a join agree even if their integer widths differ."""
    return F.xxhash64(*(F.col(name).cast("string") for name in key))
