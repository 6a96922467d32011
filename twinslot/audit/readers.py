"""Snapshot and compare views to audit the changes readers see across publications."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinslot.model import SITE
from twinslot.operators.joins import union_all
from twinslot.session import map_concurrently, new_work_dir

_JSON_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
# The types whose values Spark groups together only if they are identical.
_GROUPABLE_TYPE_PATTERN = re.compile(
    r"(tiny|small|big)?int|decimal.*|string|binary|boolean|date|timestamp.*"
)
_SNAPSHOT = "_reading_copy"


@dataclass(frozen=True)
class ViewSnapshot:
    """A view's materialized ``rows``, with the ``query`` and input ``files`` that produced them."""

    query: DataFrame
    files: frozenset[str]
    rows: DataFrame

    def answers(self, query: DataFrame, files: frozenset[str]) -> bool:
        """Return whether this snapshot can be reused for ``query`` over ``files``.

        Spark's plan comparison ignores column names and directory contents, so the schema and
        input files are checked separately.
        """
        if not files or files != self.files or query.schema != self.query.schema:
            return False
        # Unlike the plans that ``sameSemantics`` compares, optimized plans have CTEs inlined and
        # the current time resolved to a literal.
        plan, snapshot_plan = (
            df._jdf.queryExecution().optimizedPlan() for df in (query, self.query)
        )
        return plan.deterministic() and plan.sameResult(snapshot_plan)


def snapshot_views(
    spark: SparkSession,
    database: str,
    views: Sequence[str],
    cache: list[ViewSnapshot] | None = None,
) -> dict[str, DataFrame]:
    """Read the views by name in a new session and materialize a snapshot of each.

    Floating-point, nested and other columns that cannot be grouped exactly are serialized as JSON.

    Calls may share a ``cache``, to which each appends its snapshots. A cached snapshot is reused
    when a view resolves to the same query over the same files in the new session. This assumes
    that views depend only on immutable files, such as those of a store.
    """
    reader_session = spark.newSession()
    work_dir = new_work_dir(spark, "views")
    cache = [] if cache is None else cache

    def get_or_create_snapshot(name: str) -> DataFrame:
        query = reader_session.table(f"{database}.{name}")
        path = f"{work_dir}/{views.index(name)}"
        files = frozenset(query.inputFiles())
        if cached := next(
            (snapshot for snapshot in cache if snapshot.answers(query, files)), None
        ):
            return cached.rows
        ungroupable_columns = [
            column
            for column, dtype in query.dtypes
            if not _GROUPABLE_TYPE_PATTERN.fullmatch(dtype)
        ]
        serialized_df = _serialize_as_json(query, ungroupable_columns)
        serialized_df.write.parquet(path)
        snapshot_df = spark.read.schema(serialized_df.schema).parquet(path)
        cache.append(ViewSnapshot(query, files, snapshot_df))
        return snapshot_df

    return map_concurrently(spark, get_or_create_snapshot, dict.fromkeys(views))


def count_changes_by_stage(
    snapshots_by_stage: Mapping[str, Mapping[str, DataFrame]],
) -> DataFrame:
    """Count total rows and rows with no match in the first stage, per stage, site and view."""
    views = dict.fromkeys(
        name for snapshots in snapshots_by_stage.values() for name in snapshots
    )
    return union_all(_count_view_changes(snapshots_by_stage, name) for name in views)


def _count_view_changes(
    snapshots_by_stage: Mapping[str, Mapping[str, DataFrame]], view: str
) -> DataFrame:
    """Count changes to one view, scanning each snapshot once even if several stages share it."""
    view_by_stage = {
        stage: snapshots[view]
        for stage, snapshots in snapshots_by_stage.items()
        if view in snapshots
    }
    count_columns = {
        df: f"{_SNAPSHOT}_{n}"
        for n, df in enumerate(dict.fromkeys(view_by_stage.values()))
    }
    first_stage = next(iter(snapshots_by_stage))
    is_new = (
        F.col(count_columns[view_by_stage[first_stage]]) == 0
        if first_stage in view_by_stage
        else F.lit(True)
    )
    totals = (
        F.struct(
            F.lit(stage).alias("stage"),
            F.sum(count_columns[df]).alias("row_count"),
            F.sum(F.when(is_new, F.col(count_columns[df])).otherwise(0)).alias(
                "rows_differing"
            ),
        )
        for stage, df in view_by_stage.items()
    )
    return (
        _count_row_occurrences(count_columns)
        .groupBy(SITE)
        .agg(F.array(*totals).alias("stages"))
        .select(SITE, F.inline("stages"))
        .where("row_count > 0")
        .select(
            "stage", SITE, F.lit(view).alias("view_name"), "row_count", "rows_differing"
        )
    )


def _count_row_occurrences(count_columns: Mapping[DataFrame, str]) -> DataFrame:
    """Count each row's occurrences per snapshot, in the columns named by ``count_columns``.

    One shuffle groups identical rows across all snapshots. A single snapshot needs no shuffle.
    """
    if len(count_columns) == 1:
        [(df, count_column)] = count_columns.items()
        return df.withColumn(count_column, F.lit(1))
    type_counts = Counter(
        name for name, _ in {field for df in count_columns for field in df.dtypes}
    )
    mixed_type_columns = [name for name, count in type_counts.items() if count > 1]
    tagged_dfs = (
        _serialize_as_json(df, mixed_type_columns).withColumn(_SNAPSHOT, F.lit(n))
        for n, df in enumerate(count_columns)
    )
    group_columns = [_quoted_column(name) for name in sorted(type_counts)]
    return (
        union_all(tagged_dfs, fill_missing=True)
        # Duplicates within a snapshot are rare, so map-side aggregation would only waste memory.
        .repartition(*group_columns)
        .groupBy(*group_columns)
        .agg(
            *(
                F.count_if(F.col(_SNAPSHOT) == n).alias(name)
                for n, name in enumerate(count_columns.values())
            )
        )
    )


def _serialize_as_json(df: DataFrame, columns: Collection[str]) -> DataFrame:
    def serialize(value: Column) -> Column:
        return F.when(
            value.isNotNull(), F.to_json(F.struct(value), _JSON_TIMESTAMP_OPTIONS)
        )

    return df.withColumns({name: serialize(_quoted_column(name)) for name in columns})


def _quoted_column(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")
