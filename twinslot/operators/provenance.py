"""Conform rows to the stored schema and manage the two provenance columns."""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from twinslot.functions.text import SAFE_NAME
from twinslot.functions.times import to_utc_ntz
from twinslot.model import IMPORTED_AT, PROVENANCE, SOURCE

# Maintained by streaming loads: the stream position of the last row applied to a key.
SEQUENCE = "_sequence"
# Maintained by page imports: the extract that last wrote a row. Lower ids cannot overwrite the row.
SOURCE_EXTRACT_ID = "_extract_id"
HIDDEN_COLUMNS = (*PROVENANCE, SEQUENCE, SOURCE_EXTRACT_ID)


def align_to_schema(rows: DataFrame, fields: Iterable[StructField]) -> DataFrame:
    """Select and cast ``fields`` case-insensitively, null-filling missing columns and dropping extras."""
    input_cols = {name.lower(): rows[index] for index, name in enumerate(rows.columns)}
    aligned_cols = [
        input_cols.get(field.name.lower(), F.lit(None))
        .cast(field.dataType)
        .alias(field.name)
        for field in fields
    ]
    return rows.select(*aligned_cols)


def with_safe_names(rows: DataFrame) -> DataFrame:
    """Lowercase the column names, raising ``ValueError`` if any are unsafe or would collide."""
    lowercase_names = [name.lower() for name in rows.columns]
    invalid_names = [
        name
        for name in rows.columns
        if not re.fullmatch(SAFE_NAME, name) or lowercase_names.count(name.lower()) > 1
    ]
    if invalid_names:
        raise ValueError(f"unsafe or repeated column names: {invalid_names}")
    return rows.toDF(*lowercase_names)


def with_provenance(
    rows: DataFrame, source: str, load_time: datetime | Column
) -> DataFrame:
    """Set the provenance columns to ``source`` and ``load_time``."""
    imported_at = (
        to_utc_ntz(load_time) if isinstance(load_time, datetime) else load_time
    )
    return rows.withColumns({SOURCE: F.lit(source), IMPORTED_AT: imported_at})


def ensure_provenance(rows: DataFrame, source: str, load_time: datetime) -> DataFrame:
    """Add any missing provenance columns. Existing ones keep their values, including nulls."""
    defaults = {SOURCE: F.lit(source), IMPORTED_AT: to_utc_ntz(load_time)}
    return rows.withColumns(
        {name: value for name, value in defaults.items() if name not in rows.columns}
    )


def without_provenance(rows: DataFrame) -> DataFrame:
    """Drop the metadata columns hidden from readers, preserving the order of the data columns."""
    return rows.drop(*HIDDEN_COLUMNS)


def owned_by(source: str) -> Column:
    """Check whether ``source`` owns the row. Null-safe, so negating it keeps null-source rows."""
    return F.col(SOURCE).eqNullSafe(source)
