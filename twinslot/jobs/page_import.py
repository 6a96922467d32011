"""Import the main source's landed pages in a nightly, correction or purge run.

The three run types differ only in their plan, which has one row per site and table:

* ``stop_reason``: why the site is blocked from loading, or null;
* ``delta_column`` and ``delta_from``: the delta load's column and start date, or null for a full load;
* ``refusal``: why all its extracts are rejected, or null;
* ``report_start`` and ``report_finish``: the watermarks to save if the site loads, or null.

Each site loads its planned tables atomically and never blocks another site. Only changed rows are
written; unchanged rows are shared with the previous version.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinslot.functions.expressions import any_of, or_zero
from twinslot.functions.text import non_empty, trimmed
from twinslot.functions.times import day_text, is_dated
from twinslot.jobs.loading import write_merge_patch, write_replacement_patch
from twinslot.model import (
    BLUE,
    CORE,
    GREEN,
    PROVENANCE,
    SITE,
    LoadRefused,
    TableSpec,
    qualified_name,
    select_tables,
)
from twinslot.operators.dedupe import last_per_key
from twinslot.operators.delta import changed_in_column, delta_start_date, import_type
from twinslot.operators.joins import join_group_attributes, union_all
from twinslot.operators.merge import ACTION, INSERT, MergeRule, action_counts, merge
from twinslot.operators.provenance import (
    SOURCE_EXTRACT_ID,
    align_to_schema,
    ensure_provenance,
    with_provenance,
)
from twinslot.plans.gate import LoadMarks, evaluate_latest_reports
from twinslot.plans.loads import validate_table_selection
from twinslot.session import map_concurrently, materialize
from twinslot.sources.extracts import judge_extracts, get_latest_extract_pages
from twinslot.sources.json_pages import (
    EXTRACT_KEY,
    filter_json_pages,
    parse_pages,
    select_records,
)
from twinslot.store import Store, StoredTable, Version
from twinslot.store.public_views import (
    SERVED_SLOTS,
    filter_by_served_slot,
    get_active_slots,
)
from twinslot.store.publication import publish
from twinslot.store.versions import DELETED

WATERMARKS = "admin.load_marks"
DELTA_DAYS = "admin.delta_days"
# One row per processed extract, with its ``outcome``. These extracts never become pending again.
PROCESSED_EXTRACTS = "admin.settled_extracts"
REPORT = "report.import"

SUCCESS = "success"
STOPPED = "stopped"
FAILED = "failed"

# Extract outcomes: merged into the table (LOADED), or replaced its site's rows (PURGED).
LOADED = "loaded"
PURGED = "purged"

_TABLE_KEY = [SITE, "table_name"]
_WATERMARK_COLUMNS = ("report_start", "report_finish")
_PLAN_COLUMNS = (
    "stop_reason",
    "delta_column",
    "delta_from",
    "refusal",
    *_WATERMARK_COLUMNS,
)
_RECORDS = "_records"
_LAST_RUN = "last_import"


def create_nightly_run(
    store: Store,
    run_id: str,
    *,
    pages: DataFrame,
    polls: DataFrame,
    config: DataFrame,
    specs: Sequence[TableSpec],
    load_time: datetime,
    marks: LoadMarks = LoadMarks(),
    force: bool = False,
    purge: Sequence[str] = (),
    validate_watermarks: bool = True,
) -> ImportRun:
    """Create a run that loads each eligible site's enabled tables and advances its watermarks.

    An extract stays pending until it is loaded or rejected, however late it arrives. A delta load
    uses the site's configured column; if that is not in the table's ``delta_columns``, its
    extracts are rejected. ``marks`` are the defaults for sites without saved watermarks. The
    tables in ``purge`` are replaced in full.

    Watermarks are compared as strings, so an invalid timestamp could block all later reports.
    Such values are not saved unless ``validate_watermarks`` is false.
    """
    is_valid_watermark = is_dated if validate_watermarks else non_empty
    base = store.current()
    purge_specs = _select_specs(specs, purge) if purge else []
    delta_specs = [
        spec for spec in specs if spec.delta_columns and spec not in purge_specs
    ]
    has_delta = _matches_specs(delta_specs) & non_empty(F.col("delta"))
    delta_column = F.lower(trimmed("delta"))
    is_valid_delta = any_of(
        _matches_specs([spec]) & delta_column.isin(*spec.delta_columns)
        for spec in delta_specs
    )

    enabled_tables = config.where(F.col("enabled") & _matches_specs(specs)).select(
        *_TABLE_KEY, "delta"
    )
    gate_results = evaluate_latest_reports(
        polls, config, read_watermarks(store, base, marks), force
    )
    plan = _build_plan(
        gate_results.join(
            with_delta_day(store, base, enabled_tables, marks), SITE, "left"
        ),
        stop_reason=F.nullif("verdict", F.lit("go")),
        delta_column=F.when(has_delta, delta_column),
        delta_from=F.when(has_delta, F.col("delta_day")),
        refusal=F.when(has_delta & ~is_valid_delta, "bad_delta"),
        **{
            name: F.when(is_valid_watermark(F.col(name)), F.col(name))
            for name in _WATERMARK_COLUMNS
        },
    )
    return ImportRun(
        store, run_id, plan, pages, specs, load_time, purge_specs, moves_marks=True
    )


def read_watermarks(store: Store, version: Version, defaults: LoadMarks) -> LoadMarks:
    if WATERMARKS not in version.tables:
        return defaults
    return replace(defaults, sites=store.read(WATERMARKS, version))


def with_delta_day(
    store: Store, version: Version, tables: DataFrame, defaults: LoadMarks
) -> DataFrame:
    """Add ``delta_day``, the start date of the next delta load, for each site and table.

    The date advances only when the table loads an extract, so a night without one leaves no gap.
    """
    default_start_date = delta_start_date(defaults.report_start)
    if DELTA_DAYS not in version.tables:
        return tables.withColumn("delta_day", default_start_date)
    joined = tables.join(store.read(DELTA_DAYS, version), _TABLE_KEY, "left")
    return joined.withColumn("delta_day", F.coalesce("delta_day", default_start_date))


def create_correction_run(
    store: Store,
    run_id: str,
    selection: Sequence[str],
    *,
    pages: DataFrame,
    polls: DataFrame,
    config: DataFrame,
    specs: Sequence[TableSpec],
    load_time: datetime,
) -> ImportRun:
    """Create a full reload of the selected tables that needs no new report and leaves watermarks unchanged."""
    selected_specs = _select_specs(specs, selection)
    validation_results = validate_table_selection(
        [spec.source_name for spec in selected_specs], config, polls
    )
    plan = _build_plan(validation_results, stop_reason=F.col("stop_reason"))
    return ImportRun(store, run_id, plan, pages, selected_specs, load_time)


def create_purge_run(
    store: Store,
    run_id: str,
    selection: Sequence[str],
    *,
    pages: DataFrame,
    specs: Sequence[TableSpec],
    load_time: datetime,
) -> ImportRun:
    """Create a run that replaces each site's rows with its latest extract to propagate source deletes."""
    selected_specs = _select_specs(specs, selection)
    plan = _build_plan(
        filter_json_pages(pages, *selected_specs).select(*_TABLE_KEY).distinct()
    )
    return ImportRun(
        store, run_id, plan, pages, selected_specs, load_time, purged=selected_specs
    )


@dataclass(frozen=True)
class ImportRun:
    """A resumable import whose steps are checkpointed in the store under ``run_id``.

    To resume, recreate the run with the same ID and call :meth:`finish`; completed steps are
    skipped. Changes are not visible to readers until all tables, the watermarks and the report
    are published in one commit.
    """

    store: Store
    run_id: str
    plan: DataFrame
    pages: DataFrame
    specs: Sequence[TableSpec]
    load_time: datetime
    purged: Sequence[TableSpec] = ()
    moves_marks: bool = False

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", self.run_id):
            raise ValueError(
                f"a run id must be usable as a folder name, not {self.run_id!r}"
            )
        if keyless_tables := [spec.name for spec in self.specs if not spec.key]:
            raise LoadRefused(
                f"tables without a key cannot be imported: {', '.join(keyless_tables)}"
            )

    def load(self, spec: TableSpec) -> StoredTable:
        """Write a table's next version without publishing it."""
        return self._written(spec)["table"]

    def finish(self) -> Version:
        """Load what is left, verify it, and publish it with ``report.import``."""
        store, latest = self.store, self.store.current()
        if latest.state.get(_LAST_RUN) == self.run_id:
            return latest
        if store.is_done(f"{self.run_id}/published"):
            raise LoadRefused(
                f"run {self.run_id} was published before; use a new run id"
            )
        base, decisions = self._base, self._decisions
        written = map_concurrently(store.spark, self._written, self.specs)

        report = self._report(
            {spec: tables["touched"] for spec, tables in written.items()}
        )
        tables = store.write_all(base, {REPORT: report, **self._progress(decisions)})
        _validate_row_counts(store.read(tables[REPORT]))
        if processed := tables.get(PROCESSED_EXTRACTS):
            tables[PROCESSED_EXTRACTS] = store.appended(
                base, PROCESSED_EXTRACTS, processed
            )
        tables |= {
            qualified_name(BLUE, spec.name): written[spec]["table"]
            for spec in self.specs
        }

        job = f"import {self.run_id}"
        state = {_LAST_RUN: self.run_id}
        version = publish(store, base, job, tables, state, relies_on=[SERVED_SLOTS])
        store.once(f"{self.run_id}/published", lambda: tables)
        return version

    @cached_property
    def _base(self) -> Version:
        """The table snapshot at the start of the run, checkpointed so that restarts reuse it."""
        latest = self.store.current()
        tables = self.store.once(f"{self.run_id}/start", lambda: latest.tables)
        return replace(latest, tables=tables)

    @cached_property
    def _checked(self) -> dict[str, StoredTable]:
        return self.store.once(f"{self.run_id}/check", self._check)

    @cached_property
    def _decisions(self) -> DataFrame:
        return self.store.read(self._checked["decisions"])

    def _check(self) -> dict[str, StoredTable]:
        """Parse eligible sites' pages once for both validation and merge, and set each site's status."""
        store, plan = self.store, self.plan
        if GREEN in get_active_slots(self._base):
            # Imports write to blue, so readers of a site served from green would not see the data.
            blue_plan, green_plan = (
                filter_by_served_slot(store, self._base, plan, slot)
                for slot in (BLUE, GREEN)
            )
            plan = blue_plan.unionByName(
                green_plan.withColumn("stop_reason", F.lit("served_from_green"))
            )
        plan = materialize(plan)
        eligible_tables = plan.where(F.col("stop_reason").isNull())
        eligible_pages = join_group_attributes(
            self.pages, eligible_tables.select(*_TABLE_KEY), _TABLE_KEY, "left_semi"
        )

        def stage_records(spec: TableSpec) -> StoredTable:
            pages = (
                get_latest_extract_pages(eligible_pages, spec)
                if spec in self.purged
                else self._due(eligible_pages)
            )
            return store.write(f"records.{spec.name}", parse_pages(pages, spec))

        staged = map_concurrently(store.spark, stage_records, self.specs)
        validation_results = judge_extracts(
            {spec: store.read(table) for spec, table in staged.items()}
        )
        rejection_reason = F.coalesce(
            "refusal", F.nullif("verdict", F.lit("ok"))
        ).alias("refusal")
        extracts = store.write(
            "extracts",
            join_group_attributes(validation_results, plan, _TABLE_KEY).select(
                *EXTRACT_KEY, rejection_reason
            ),
        )
        return {
            "extracts": extracts,
            "decisions": store.write(
                "decisions", _with_site_status(plan, store.read(extracts))
            ),
            **{f"records.{spec.name}": table for spec, table in staged.items()},
        }

    def _due(self, pages: DataFrame) -> DataFrame:
        """Filter out processed extracts and any that would restore rows deleted by a later purge."""
        if not self.moves_marks or PROCESSED_EXTRACTS not in self._base.tables:
            return pages
        processed = self.store.read(PROCESSED_EXTRACTS, self._base)
        purges = processed.where(F.col("outcome") == PURGED).groupBy(*_TABLE_KEY)
        pages = join_group_attributes(
            pages, purges.agg(F.max("extract_id").alias("_purge")), _TABLE_KEY
        )
        pages = pages.where(
            F.col("_purge").isNull() | (F.col("extract_id") > F.col("_purge"))
        )
        return join_group_attributes(
            pages, processed.select(*EXTRACT_KEY), EXTRACT_KEY, "left_anti"
        )

    def _table(self, spec: TableSpec) -> StoredTable:
        """Return the published table with provenance columns, or an empty table on first import."""
        name = qualified_name(BLUE, spec.name)
        store = self.store
        empty_table = StoredTable({**spec.site_columns, **PROVENANCE}, spec.site_key)
        table = self._base.tables.get(name, empty_table)
        if not PROVENANCE.keys() <= table.columns.keys():
            backfilled_df = ensure_provenance(store.read(table), CORE, self.load_time)
            table = store.rewrite(name, table, table.colocated(backfilled_df))
        return table.widened({SOURCE_EXTRACT_ID: "bigint"})

    def _fetched(self, spec: TableSpec) -> DataFrame:
        """Return the records of the sites being loaded, with the delta filter applied."""
        records = select_records(self.store.read(self._checked[f"records.{spec.name}"]))
        delta_config = self._decisions.where(_should_load([spec])).select(
            SITE, "delta_column", "delta_from"
        )
        delta_column = F.col("delta_column")
        start_date = F.col("delta_from")
        return (
            join_group_attributes(records, delta_config, [SITE], "inner")
            .where(
                changed_in_column(records, spec.delta_columns, delta_column, start_date)
            )
            .select(SITE, F.col("extract_id").alias(SOURCE_EXTRACT_ID), *spec.columns)
        )

    def _written(self, spec: TableSpec) -> dict[str, StoredTable]:
        """Write and checkpoint the next table version (``table``) and its affected rows (``touched``)."""
        name = qualified_name(BLUE, spec.name)
        store = self.store

        def write_patch() -> dict[str, StoredTable]:
            table = self._table(spec)
            record_count = F.count("*").alias(_RECORDS)
            latest_df = last_per_key(
                self._fetched(spec), spec.site_key, [SOURCE_EXTRACT_ID], record_count
            )
            fields = [*store.read(table.emptied()).schema, latest_df.schema[_RECORDS]]
            source_df = align_to_schema(
                with_provenance(latest_df, CORE, self.load_time), fields
            )
            if spec in self.purged:
                purged_sites = self._decisions.where(_should_load([spec])).select(SITE)
                outdated_df = join_group_attributes(
                    store.read(table), purged_sites, [SITE], "left_semi"
                )
                source_df = source_df.withColumn(ACTION, F.lit(INSERT))
                written = write_replacement_patch(
                    store, name, table, outdated_df, source_df
                )
            else:
                rule = MergeRule(sequence_column=SOURCE_EXTRACT_ID)
                written = write_merge_patch(
                    store, name, table, source_df, rule, [_RECORDS]
                )
            return dict(zip(("table", "touched"), written))

        return store.once(f"{self.run_id}/{name}", write_patch)

    def _progress(self, decisions: DataFrame) -> dict[str, DataFrame]:
        """Build the state for later runs: newly processed extracts, all watermarks and delta start dates."""
        state_dfs = {}
        succeeded = F.col("status") == SUCCESS
        if self.moves_marks or self.purged:
            success_outcome = F.when(_matches_specs(self.purged), PURGED).otherwise(
                LOADED
            )
            outcome = F.coalesce("refusal", F.when(succeeded, success_outcome)).alias(
                "outcome"
            )
            extracts = join_group_attributes(
                self.store.read(self._checked["extracts"]), decisions, _TABLE_KEY
            )
            state_dfs[PROCESSED_EXTRACTS] = extracts.select(
                *EXTRACT_KEY, outcome
            ).dropna()
        if self.moves_marks:
            watermarks = (
                decisions.where(succeeded).select(SITE, *_WATERMARK_COLUMNS).distinct()
            )
            start_date = F.nullif(day_text(F.col("report_start")), F.lit("")).alias(
                "delta_day"
            )
            start_dates = decisions.where(_should_load(self.specs)).select(
                *_TABLE_KEY, start_date
            )
            state_dfs[WATERMARKS] = self._updated(WATERMARKS, watermarks, [SITE])
            state_dfs[DELTA_DAYS] = self._updated(DELTA_DAYS, start_dates, _TABLE_KEY)
        return state_dfs

    def _updated(self, name: str, changes: DataFrame, key: Sequence[str]) -> DataFrame:
        if name not in self._base.tables:
            return changes
        target_df = self.store.read(name, self._base)
        return merge(target_df, changes, key, MergeRule(null_keeps=True)).drop(ACTION)

    def _report(self, affected: dict[TableSpec, StoredTable]) -> DataFrame:
        """Count the fetched records and the affected rows read back from storage in one aggregation."""

        def build_count_input(spec: TableSpec) -> DataFrame:
            fetched_df = self._fetched(spec).select(SITE, F.lit(True).alias("_fetched"))
            affected_df = self.store.read(affected[spec].widened({DELETED: "boolean"}))
            combined_df = union_all(
                [fetched_df, affected_df.select(SITE, ACTION, _RECORDS, DELETED)], True
            )
            return combined_df.withColumn("table_name", F.lit(spec.source_name))

        totals = (
            union_all(map(build_count_input, self.specs))
            .groupBy(*_TABLE_KEY)
            .agg(
                F.count("_fetched").alias("rows_fetched"),
                *action_counts(),
                F.sum(F.col(_RECORDS) - 1).alias("rows_superseded"),
                F.count(DELETED).alias("rows_removed"),
            )
        )
        return self._decisions.join(totals, _TABLE_KEY, "left").select(
            *_TABLE_KEY,
            "status",
            "reason",
            import_type(F.col("delta_from")).alias("import_type"),
            *(
                or_zero(name).alias(name)
                for name in totals.columns
                if name not in _TABLE_KEY
            ),
        )


def _select_specs(
    specs: Sequence[TableSpec], selection: Sequence[str]
) -> list[TableSpec]:
    names = select_tables(selection, [spec.name for spec in specs])
    return [spec for spec in specs if spec.name in names]


def _matches_specs(specs: Sequence[TableSpec]) -> Column:
    return F.col("table_name").isin([spec.source_name for spec in specs])


def _should_load(specs: Sequence[TableSpec]) -> Column:
    """Match decision rows for these tables where the site passed validation and has an extract."""
    return (
        _matches_specs(specs)
        & (F.col("status") == SUCCESS)
        & F.col("last_extract").isNotNull()
    )


def _build_plan(tables: DataFrame, **overrides: Column) -> DataFrame:
    columns = (
        overrides.get(name, F.lit(None)).cast("string").alias(name)
        for name in _PLAN_COLUMNS
    )
    return tables.select(*_TABLE_KEY, *columns)


def _with_site_status(plan: DataFrame, extracts: DataFrame) -> DataFrame:
    """Add each site's ``status``, and a ``reason`` for the tables that caused it to stop or fail."""
    extract_summary = extracts.groupBy(*_TABLE_KEY).agg(
        F.max("extract_id").alias("last_extract"), F.max("refusal").alias("refusal")
    )
    # Window partitions stay small: a site has at most one row per table in the run.
    site_window = Window.partitionBy(SITE)
    status = (
        F.when(F.count("stop_reason").over(site_window) > 0, STOPPED)
        .when(F.count("refusal").over(site_window) > 0, FAILED)
        .otherwise(SUCCESS)
    )
    joined = plan.drop("refusal").join(extract_summary, _TABLE_KEY, "left")
    reason = F.coalesce("stop_reason", "refusal")
    return joined.withColumns({"status": status, "reason": reason}).drop("refusal")


def _validate_row_counts(report: DataFrame) -> None:
    """Reconcile fetched counts against the rows read back to detect lost or duplicated rows."""
    mismatch = report.where(
        "rows_fetched != rows_inserted + rows_updated + rows_skipped + rows_superseded"
    ).first()
    if mismatch:
        raise LoadRefused(f"the written rows do not add up: {mismatch.asDict()}")
