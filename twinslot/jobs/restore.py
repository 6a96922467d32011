"""Restore a single source's rows in the staging slot after a failed load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twinslot.jobs.loading import write_replacement_patch
from twinslot.model import BLUE, GREEN, SITE, SOURCE, LoadRefused, qualified_name
from twinslot.operators.joins import join_group_attributes, union_all
from twinslot.operators.provenance import align_to_schema, owned_by
from twinslot.session import map_concurrently, materialize
from twinslot.store import Store, StoredTable, Version
from twinslot.store.public_views import SERVED_SLOTS, filter_by_served_slot
from twinslot.store.publication import publish

REPORT = "report.restore"

_ROLES = ("removed", "stays", "restored")


def get_failed_sites(task_results: DataFrame, job: str = "import") -> DataFrame:
    """Return the sites whose latest run of ``job`` has a task that did not succeed."""
    return (
        task_results.where(F.col("job") == job)
        .groupBy(SITE, "run_id")
        .agg(
            F.max(F.struct("started_at", "result_id")).alias("last_task"),
            F.bool_or(~F.col("status").eqNullSafe("success")).alias("failed"),
        )
        .groupBy(SITE)
        .agg(F.max_by("failed", "last_task").alias("failed"))
        .where("failed")
        .select(SITE)
    )


def restore_source(
    store: Store, table_names: Sequence[str], sites: DataFrame, source: str
) -> Version:
    """Replace the staged rows of ``source`` with its published rows for the given sites.

    Rows from other sources are retained. If a restored row's key conflicts with a retained row,
    the site's restore is abandoned for all tables. Sites served from the green slot are skipped.
    Outcomes and counts are written to ``report.restore``. Only tables without a key are rewritten.
    """
    base = store.current()
    sites = materialize(filter_by_served_slot(store, base, sites.select(SITE), BLUE))
    staged_dfs, published_dfs = {}, {}
    for name in table_names:
        green = base.table(qualified_name(GREEN, name))
        blue = base.tables.get(qualified_name(BLUE, name), green.emptied())
        if SOURCE not in green.columns or SOURCE not in blue.columns:
            raise LoadRefused(
                f"{name} has no provenance, so the rows of {source} are not known"
            )
        staged_dfs[name] = store.read(green)
        published_dfs[name] = align_to_schema(
            store.read(blue), staged_dfs[name].schema
        ).where(owned_by(source))

    def compute_table_impact(name: str) -> DataFrame:
        key = base.table(qualified_name(GREEN, name)).key
        return _compute_restore_impact(
            staged_dfs[name], published_dfs[name], key, sites, source
        ).withColumn("table_name", F.lit(name))

    # Window partitions are small: each site has at most one row per table.
    can_restore = F.sum("key_conflicts").over(Window.partitionBy(SITE)) == 0
    outcomes = union_all(map(compute_table_impact, table_names)).select(
        SITE,
        "table_name",
        F.when(can_restore, "restored").otherwise("abandoned").alias("outcome"),
        F.when(can_restore, F.col("rows_removed")).otherwise(0).alias("rows_removed"),
        F.when(can_restore, F.col("rows_restored")).otherwise(0).alias("rows_restored"),
        "key_conflicts",
    )
    report = store.write(REPORT, outcomes)

    def restore_table(name: str) -> StoredTable:
        target = qualified_name(GREEN, name)
        eligible_sites = store.read(
            report.where("outcome", "restored").where("table_name", name)
        )
        eligible_sites = eligible_sites.select(SITE, F.lit(True).alias("_restored"))
        restored_df = join_group_attributes(
            published_dfs[name], eligible_sites, [SITE], "left_semi"
        )
        staged_df = join_group_attributes(staged_dfs[name], eligible_sites, [SITE])
        should_remove = F.col("_restored").isNotNull() & owned_by(source)
        if base.table(target).key:
            return write_replacement_patch(
                store,
                target,
                base.table(target),
                staged_df.where(should_remove),
                restored_df,
            )[0]
        return store.write(
            target,
            staged_df.where(~should_remove).drop("_restored").unionByName(restored_df),
        )

    restored_tables = map_concurrently(store.spark, restore_table, table_names)
    tables = {REPORT: report} | {
        qualified_name(GREEN, name): table for name, table in restored_tables.items()
    }
    return publish(
        store, base, f"restore {source}", tables, relies_on=[SERVED_SLOTS], undoable=()
    )


def _compute_restore_impact(
    staged_df: DataFrame,
    published_df: DataFrame,
    key: Sequence[str],
    sites: DataFrame,
    source: str,
) -> DataFrame:
    """Count the rows to remove, rows to restore and key conflicts for each site."""
    group_columns = key or [SITE]
    tagged_dfs = [
        staged_df.select(
            *group_columns,
            F.when(owned_by(source), "removed").otherwise("stays").alias("role"),
        ),
        published_df.select(*group_columns, F.lit("restored").alias("role")),
    ]
    role_counts = (F.count_if(F.col("role") == role).alias(role) for role in _ROLES)
    has_conflict = F.lit(bool(key)) & (F.col("restored") > 0) & (F.col("stays") > 0)
    return (
        join_group_attributes(union_all(tagged_dfs), sites, [SITE], "left_semi")
        .groupBy(*group_columns)
        .agg(*role_counts)
        .groupBy(SITE)
        .agg(
            F.sum("removed").alias("rows_removed"),
            F.sum("restored").alias("rows_restored"),
            F.count_if(has_conflict).alias("key_conflicts"),
        )
    )
