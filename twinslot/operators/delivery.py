"""Prepare incoming rows to be appended to or merged into a target table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame

from twinslot.model import DELIVERY_ORDER, EXTRACT_SCOPE, ROW_ID
from twinslot.operators import dedupe
from twinslot.operators.merge import UPSERT, MergeRule
from twinslot.operators.provenance import (
    align_to_schema,
    with_provenance,
    without_provenance,
)


@dataclass(frozen=True)
class Delivery:
    """A batch of rows from ``source``. For each key, the latest row sorts last by ``order``."""

    rows: DataFrame
    source: str
    load_time: datetime | Column
    order: Sequence[str] = DELIVERY_ORDER

    def stamped_like(self, target: DataFrame, rows: DataFrame) -> DataFrame:
        """Add this delivery's provenance to ``rows`` and align them to the ``target`` schema."""
        return align_to_schema(
            with_provenance(rows, self.source, self.load_time), target.schema
        )

    def all_rows(self, target: DataFrame) -> DataFrame:
        """Return all rows with replays deduplicated, ready to append to ``target``."""
        return self.stamped_like(
            target, self.rows.dropDuplicates([*EXTRACT_SCOPE, ROW_ID])
        )

    def keyed(
        self, target: DataFrame, key: Sequence[str], rule: MergeRule = UPSERT
    ) -> DataFrame:
        """Select the columns ``rule`` needs, cast them to the target types and drop null keys."""
        required_fields = [
            field
            for field in without_provenance(target).schema
            if field.name in key or rule.insert_new or rule.updates(field.name)
        ]
        field_names = {field.name for field in required_fields}
        required_fields += [
            self.rows.schema[name] for name in self.order if name not in field_names
        ]
        return dedupe.drop_null_keys(align_to_schema(self.rows, required_fields), key)

    def incoming(
        self, target: DataFrame, key: Sequence[str], rule: MergeRule = UPSERT
    ) -> DataFrame:
        """Return one row per non-null key, ready to merge into ``target`` using ``rule``."""
        deduplicate = (
            dedupe.last_values_per_key if rule.null_keeps else dedupe.last_per_key
        )
        return self.stamped_like(
            target, deduplicate(self.keyed(target, key, rule), key, self.order)
        )
