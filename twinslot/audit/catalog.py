"""Catalog checks that every table at each site is published from the expected slot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinslot.functions.text import qualify, schema_part, table_part
from twinslot.model import PROVENANCE, SITE
from twinslot.operators.joins import join_group_attributes

PUBLIC_SCHEMA = "public"

_TABLE_KEY = [SITE, "table_name"]


def validate_public_views(
    catalog_df: DataFrame,
    slot: str,
    custom_views: Sequence[str] = (),
    failed_views: Sequence[str] = (),
) -> DataFrame:
    """Classify each public view as ``ok`` if it reads from ``slot`` and ``wrong`` otherwise.

    Views that match no table in the slot and are not in ``custom_views`` are ``unmanaged``, and
    those whose refresh is known to have failed are ``ignored``. A site is verified unless one of
    its views is ``wrong``.
    """
    name = F.lower("table_name")
    source = F.col("view_source")
    views_df = (
        _filter_by_schema(catalog_df, PUBLIC_SCHEMA)
        .groupBy(*_TABLE_KEY)
        .agg(name.alias("_name"), F.min(source).alias("view_source"))
    )
    tables_df = (
        _filter_by_schema(catalog_df, slot).select(SITE, name.alias("_name")).distinct()
    )
    in_slot_df = tables_df.withColumn("_held", F.lit(True))
    verdict = (
        F.when(F.col("_held").isNull() & ~name.isin(_lower(custom_views)), "unmanaged")
        .when(name.isin(_lower(failed_views)), "ignored")
        .when(schema_part(source) == slot, "ok")
        .otherwise("wrong")
    )
    view_status_df = views_df.join(in_slot_df, [SITE, "_name"], "left").select(
        SITE,
        F.col("table_name").alias("view_name"),
        schema_part(source).alias("source_slot"),
        table_part(source).alias("source_table"),
        verdict.alias("verdict"),
    )
    site_status_df = view_status_df.groupBy(SITE).agg(
        F.bool_and(F.col("verdict") != "wrong").alias("site_verified")
    )
    return join_group_attributes(view_status_df, site_status_df, [SITE])


def tables_without_view(catalog_df: DataFrame, slot: str) -> DataFrame:
    """Return the tables in ``slot`` that have no public view, with the columns to expose."""
    views_df = (
        _filter_by_schema(catalog_df, PUBLIC_SCHEMA).select(*_TABLE_KEY).distinct()
    )
    public_column = F.when(
        ~F.col("column_name").isin(*PROVENANCE),
        F.struct("ordinal_position", "column_name"),
    )
    select_list = F.when(F.size("_shown") == 0, "*").otherwise(
        F.array_join("_shown.column_name", ",")
    )
    return (
        join_group_attributes(
            _filter_by_schema(catalog_df, slot), views_df, _TABLE_KEY, "left_anti"
        )
        .groupBy(*_TABLE_KEY)
        .agg(F.sort_array(F.collect_list(public_column)).alias("_shown"))
        .select(
            *_TABLE_KEY,
            qualify(F.lit(slot), F.col("table_name")).alias("qualified_name"),
            select_list.alias("view_columns"),
        )
    )


def _filter_by_schema(catalog_df: DataFrame, schema: str) -> DataFrame:
    return catalog_df.where(F.col("table_schema") == schema)


def _lower(names: Sequence[str]) -> list[str]:
    return [name.lower() for name in names]
