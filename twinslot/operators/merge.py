"""Merge rows into a table by key.

All functions expect ``incoming`` to have at most one row per key and no null keys; see
:mod:`twinslot.operators.dedupe`. The join key is then unique on both sides, so there is no skew.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinslot.functions.expressions import any_of
from twinslot.model import SOURCE
from twinslot.operators.pairs import (
    PRESENT,
    differs,
    is_incoming,
    is_stored,
    with_presence_flag,
    new,
    old,
    pair_rows,
)

ACTION = "_action"
INSERT = "insert"
UPDATE = "update"
SKIPPED = "skipped"
UNCHANGED = "unchanged"


@dataclass(frozen=True)
class MergeRule:
    """Insert and update rules for a merge. The default upserts and preserves the stored source.

    Attributes:
        update_columns: The columns to update on a matched row; all of them if None.
        keep_columns: Columns that are never updated on a matched row.
        insert_new: Whether to insert unmatched incoming rows.
        null_keeps: Whether an incoming null preserves the stored value.
        protected_source: Rows from this source, or with a null source, are never overwritten.
        sequence_column: A row is not overwritten by one with a lower value in this column.
    """

    update_columns: tuple[str, ...] | None = None
    keep_columns: tuple[str, ...] = (SOURCE,)
    insert_new: bool = True
    null_keeps: bool = False
    protected_source: str | None = None
    sequence_column: str | None = None

    def updates(self, column: str) -> bool:
        is_selected = self.update_columns is None or column in self.update_columns
        return is_selected and column not in self.keep_columns

    def action(self) -> Column:
        """Return the merge action for a pair of rows, or null if there is no incoming row."""
        skip_conditions = []
        if self.protected_source is not None:
            skip_conditions.append(is_protected(old(SOURCE), self.protected_source))
        if self.sequence_column is not None:
            old_seq = old(self.sequence_column)
            new_seq = new(self.sequence_column)
            skip_conditions.append(
                old_seq.isNotNull() & (new_seq.isNull() | (new_seq < old_seq))
            )
        return (
            F.when(~is_incoming(), None)
            .when(~is_stored(), INSERT if self.insert_new else SKIPPED)
            .when(any_of(skip_conditions), SKIPPED)
            .otherwise(UPDATE)
        )


UPSERT = MergeRule()


def is_protected(source: Column, protected_source: str) -> Column:
    """Check whether ``source`` is protected or null, as an unknown source might be the protected one."""
    return source.isNull() | (source == protected_source)


def merge(
    base: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    rule: MergeRule = UPSERT,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the full merged table, using a single join. Rows are never deleted.

    The output has the columns of ``base``, then ``_action``, then the incoming ``passthrough_cols``.
    """
    pairs = pair_rows(base, incoming, key, "full" if rule.insert_new else "left")
    return _resolve(pairs, base.columns, key, rule, passthrough_cols)


def merge_sequentially(
    base: DataFrame,
    steps: Sequence[tuple[DataFrame, MergeRule]],
    key: Sequence[str],
    copartition: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Apply several merges in order, using a single join with ``base``.

    ``copartition`` may repartition the incoming rows to match ``base``. A key's ``_action`` comes
    from the first step that writes it.
    """
    if len(steps) == 1:
        incoming, rule = steps[0]
        return merge(base, copartition(incoming), key, rule)
    value_cols = [name for name in base.columns if name not in key]
    step_cols = [*value_cols, PRESENT]
    step_inputs = [
        with_presence_flag(incoming).select(
            *key, *(F.col(name).alias(f"_{step}_{name}") for name in step_cols)
        )
        for step, (incoming, _) in enumerate(steps)
    ]
    all_incoming = reduce(
        lambda left, right: left.join(right, list(key), "full"), step_inputs
    )
    merged = (
        with_presence_flag(base)
        .join(copartition(all_incoming), list(key), "full")
        .withColumn(ACTION, F.lit(None))
    )

    action = F.col("_step_action")
    prev_action = F.col(ACTION)
    for step, (_, rule) in enumerate(steps):
        incoming_row = F.struct(
            *(F.col(f"_{step}_{name}").alias(name) for name in step_cols)
        )
        pairs = merged.alias("old").withColumn("new", incoming_row)
        merged = pairs.withColumn("_step_action", rule.action()).withColumns(
            {
                **{name: _merged_value(name, rule, action) for name in value_cols},
                PRESENT: F.when(is_stored() | (action == INSERT), True),
                ACTION: F.coalesce(
                    F.nullif(prev_action, F.lit(SKIPPED)), action, prev_action
                ),
            }
        )
    if not all(rule.insert_new for _, rule in steps):
        merged = merged.where(PRESENT)
    return merged.select(*base.columns, ACTION)


def get_affected_rows(
    base: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    rule: MergeRule = UPSERT,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the rows that :func:`merge` inserts or updates, and the keys that it skips.

    Only the key and the columns that ``rule`` preserves or checks are read from ``base``, so the
    values returned for a skipped key are not meaningful. ``base`` is first filtered to the incoming
    keys. If Spark can broadcast those keys, ``base`` is not shuffled; otherwise both joins share
    one shuffle.
    """
    matched = base.join(incoming.select(*key), list(key), "left_semi")
    pairs = pair_rows(matched, incoming, key, "right")
    overwrite_cols = [
        name for name in base.columns if rule.updates(name) and not rule.null_keeps
    ]
    return _resolve(pairs, base.columns, key, rule, passthrough_cols, overwrite_cols)


def build_change_feed(
    base: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    rule: MergeRule = UPSERT,
) -> DataFrame:
    """Return the incoming ``columns`` with their ``_action``, marking no-op updates ``unchanged``."""
    has_changes = any_of(
        differs(name) & new(name).isNotNull() if rule.null_keeps else differs(name)
        for name in columns
        if rule.updates(name)
    )
    action = rule.action()
    return pair_rows(base, incoming, key, "right").select(
        *key,
        *map(new, columns),
        F.when((action == UPDATE) & ~has_changes, UNCHANGED)
        .otherwise(action)
        .alias(ACTION),
    )


def action_counts() -> list[Column]:
    """Return aggregates of ``_action``: ``rows_inserted``, ``rows_updated`` and ``rows_skipped``."""
    metric_actions = {
        "rows_inserted": INSERT,
        "rows_updated": UPDATE,
        "rows_skipped": SKIPPED,
    }
    return [
        F.count_if(F.col(ACTION) == action).alias(name)
        for name, action in metric_actions.items()
    ]


def _resolve(
    pairs: DataFrame,
    columns: Sequence[str],
    key: Sequence[str],
    rule: MergeRule,
    passthrough_cols: Sequence[str],
    overwrite_cols: Sequence[str] = (),
) -> DataFrame:
    if unknown_cols := set(rule.update_columns or ()) - set(columns):
        raise ValueError(f"cannot update unknown columns: {sorted(unknown_cols)}")
    exprs = {name: _merged_value(name, rule, F.col(ACTION)) for name in columns}
    exprs |= {name: new(name) for name in overwrite_cols} | {
        name: F.col(name) for name in key
    }
    with_action = pairs.withColumn(ACTION, rule.action())
    return with_action.select(*exprs.values(), ACTION, *map(new, passthrough_cols))


def _merged_value(name: str, rule: MergeRule, action: Column) -> Column:
    if not rule.updates(name) and not rule.insert_new:
        return old(name).alias(name)
    new_value = F.coalesce(new(name), old(name)) if rule.null_keeps else new(name)
    should_write = (
        action.isin(INSERT, UPDATE) if rule.updates(name) else action == INSERT
    )
    return F.when(should_write, new_value).otherwise(old(name)).alias(name)
