"""Detect duplicate keys in an extract.

Keys are compared as trimmed strings, with null treated as the empty string, because a key that
differs only in padding is a source data error rather than a separate record. ``scope`` lists the
columns that identify an extract. Rows with the same ``row_id`` are replays and count once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinslot.functions.expressions import any_null, concat_matching_names
from twinslot.functions.text import normalize_key_columns
from twinslot.model import ROW_ID, LoadRefused
from twinslot.operators.joins import join_group_attributes
from twinslot.operators.ordered_groups import OrderedGroups
from twinslot.session import materialize

# String representation of null, used when comparing duplicate rows to report conflicts.
NULL_TEXT = "None"


def check_extract_keys(
    rows: DataFrame, scope: Sequence[str], key: Sequence[str]
) -> DataFrame:
    """Return each extract's key counts and verdict: ``duplicates``, else ``null_keys``, else ``ok``."""
    keyed, group_cols = _with_string_keys(rows, scope, key)
    group_size = F.col("group_size")
    verdict = (
        F.when(F.col("duplicate_groups") > 0, "duplicates")
        .when(F.col("null_key_rows") > 0, "null_keys")
        .otherwise("ok")
    )
    return (
        keyed.select(*group_cols, ROW_ID, any_null(key).alias("null_key"))
        .distinct()
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("group_size"),
            F.count_if("null_key").alias("null_key_rows"),
        )
        .groupBy(*scope)
        .agg(
            F.sum(group_size).alias("rows_fetched"),
            F.sum("null_key_rows").alias("null_key_rows"),
            F.count_if(group_size > 1).alias("duplicate_groups"),
            F.sum(group_size - 1).alias("surplus_rows"),
        )
        .withColumn("verdict", verdict)
    )


def require_valid_keys(
    rows: DataFrame, scope: Sequence[str], key: Sequence[str]
) -> None:
    """Raise :class:`LoadRefused` if any extract contains a duplicate or null key."""
    duplicate_count, null_key_count = (
        find_invalid_keys(rows, scope, key)
        .agg(F.count_if("repeated"), F.count_if("null_key"))
        .first()
    )
    if duplicate_count or null_key_count:
        raise LoadRefused(
            f"{duplicate_count} groups of duplicate keys and {null_key_count} null keys"
        )


def find_invalid_keys(
    rows: DataFrame, scope: Sequence[str], key: Sequence[str]
) -> DataFrame:
    """Return each extract's ``repeated`` or ``null_key`` keys, using one shuffle of few columns."""
    keyed, group_cols = _with_string_keys(rows, scope, key)
    return (
        keyed.groupBy(*group_cols)
        .agg(
            _has_several_rows().alias("repeated"),
            F.bool_or(any_null(key)).alias("null_key"),
        )
        .where(F.col("repeated") | F.col("null_key"))
    )


def find_duplicate_rows(
    rows: DataFrame, scope: Sequence[str], key: Sequence[str], show: Sequence[str]
) -> DataFrame:
    """Return rows with duplicate keys, with ``group_size``, ``member_no`` and the ``show`` columns."""
    candidates, group_cols = _find_duplicate_candidates(rows, scope, key)
    candidates = materialize(candidates.select(ROW_ID, *group_cols, *show).distinct())
    group_sizes = (
        candidates.groupBy(*group_cols)
        .agg(F.count("*").alias("group_size"))
        .where("group_size > 1")
    )
    numbered = OrderedGroups(candidates, group_cols, [ROW_ID]).row_number(
        candidates, "member_no"
    )
    return join_group_attributes(numbered, group_sizes, group_cols, "inner").select(
        ROW_ID, *group_cols, "group_size", "member_no", *show
    )


def find_duplicate_conflicts(
    rows: DataFrame, scope: Sequence[str], key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per duplicate key, listing which ``columns`` have conflicting values."""
    candidates, group_cols = _find_duplicate_candidates(rows, scope, key)
    string_cols = {
        name: F.coalesce(F.col(name).cast("string"), F.lit(NULL_TEXT))
        for name in columns
    }
    differing_cols = concat_matching_names(
        {name: F.min(col) != F.max(col) for name, col in string_cols.items()}
    )
    return (
        candidates.select(ROW_ID, *group_cols, *columns)
        .distinct()
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("group_size"), differing_cols.alias("differing_columns")
        )
        .where("group_size > 1")
        .withColumn("identical", F.col("differing_columns") == "")
    )


def sample_rejected_extracts(
    rows: DataFrame, scope: Sequence[str], key: Sequence[str], sample_size: int
) -> DataFrame:
    """Return the first rows of each rejected extract, with ``sample_no`` and ``rows_not_shown``."""
    rejected_extracts = materialize(
        find_invalid_keys(rows, scope, key).select(*scope).distinct()
    )
    rejected_rows = join_group_attributes(rows, rejected_extracts, scope, "left_semi")
    omitted_count = F.greatest(F.count_distinct(ROW_ID) - sample_size, F.lit(0))
    totals = rejected_rows.groupBy(*scope).agg(omitted_count.alias("rows_not_shown"))
    # Spark applies the row number limit before the shuffle, so no task receives a whole extract.
    sample_no = F.row_number().over(Window.partitionBy(*scope).orderBy(ROW_ID))
    samples = rejected_rows.distinct().withColumn("sample_no", sample_no)
    return samples.where(F.col("sample_no") <= sample_size).join(totals, list(scope))


def _with_string_keys(
    rows: DataFrame, scope: Sequence[str], key: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    normalized_keys = normalize_key_columns(rows, key)
    return rows.withColumns(normalized_keys), [*scope, *normalized_keys]


def _find_duplicate_candidates(
    rows: DataFrame, scope: Sequence[str], key: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Find rows that share a key hash with another row, a superset of the duplicates.

    Grouping by one hash is much cheaper than grouping by the key strings. Callers group the few
    remaining rows by the strings themselves, which eliminates hash collisions.
    """
    keyed, group_cols = _with_string_keys(rows, scope, key)
    hashed = keyed.withColumn("_hash", F.xxhash64(*group_cols))
    duplicate_hashes = (
        hashed.groupBy("_hash").agg(_has_several_rows().alias("shared")).where("shared")
    )
    return (
        hashed.join(
            materialize(duplicate_hashes.select("_hash")), "_hash", "left_semi"
        ),
        group_cols,
    )


def _has_several_rows() -> Column:
    return F.min(ROW_ID) < F.max(ROW_ID)
