"""Strict casting of source strings to their declared types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from twinslot.functions.text import matches
from twinslot.model import Field

ISO_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
INTEGER_PATTERN = "[+-]?[0-9]+"
JSON_NUMBER = r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?"

# Accepted input formats for each type. Spark's casts alone would also accept ' 7 ', '2026' as a
# date, or 'y' as true.
TYPE_PATTERNS = {
    "smallint": INTEGER_PATTERN,
    "int": INTEGER_PATTERN,
    "bigint": INTEGER_PATTERN,
    "decimal": JSON_NUMBER,
    "double": JSON_NUMBER,
    "boolean": "(?i:true|false)|0|1",
    "binary": r"\\x(?:[0-9a-fA-F]{2})*+",
    "date": ISO_DATE,
    "timestamp_ntz": ISO_DATE + r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?",
}

# Magnitudes below this round to zero in every Spark decimal type.
UNDERFLOW_THRESHOLD = 1e-39


def try_cast_field(text: Column, field: Field) -> Column:
    """Cast ``text`` to the field's type, returning null for invalid input. Never raises."""
    base_type = field.type.partition("(")[0]
    value = text.try_cast(field.type)
    if base_type == "binary":
        value = F.unhex(F.substr(text, F.lit(3)))
    elif base_type == "decimal":
        # A direct cast would expand an exponent such as e-999999999 digit by digit.
        is_underflow = F.abs(text.try_cast("double")) < UNDERFLOW_THRESHOLD
        value = F.when(is_underflow, F.lit(0).cast(field.type)).otherwise(value)
    pattern = field.pattern or TYPE_PATTERNS.get(base_type)
    return F.when(matches(text, pattern), value) if pattern else value
