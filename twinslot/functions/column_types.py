"""Type mappings between source, store and Spark column types."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from twinslot.functions.expressions import let
from twinslot.functions.text import SPACE, matches

# Maps source type names to store type names. Unlisted names pass through unchanged.
TYPE_ALIASES = {
    "CLOB": "TEXT",
    "NVARCHAR": "VARCHAR",
    "CHARACTER": "CHAR",
    "NCHAR": "CHAR",
    "TINYINT": "SMALLINT",
    "INT2": "SMALLINT",
    "MEDIUMINT": "INTEGER",
    "INT8": "BIGINT",
    "DECIMAL": "NUMERIC",
    "DEC": "NUMERIC",
    "REAL": "DOUBLE PRECISION",
    "DOUBLE": "DOUBLE PRECISION",
    "FLOAT": "DOUBLE PRECISION",
    "DATE": "TIMESTAMP",
    "DATETIME": "TIMESTAMP",
    "BLOB": "BYTEA",
}

# Store types that take no length or precision.
UNSIZED_TYPES = (
    "INTEGER",
    "SMALLINT",
    "BIGINT",
    "TIMESTAMP",
    "TEXT",
    "DOUBLE PRECISION",
    "BYTEA",
    "BOOLEAN",
)

# Store types allowed when creating a table.
_SIZE = f"{SPACE}*([0-9]+){SPACE}*"
_SIZED_NUMERIC = rf"NUMERIC\({_SIZE}(?:,{_SIZE})?\)"
ALLOWED_TYPES = (
    "TEXT|BOOLEAN|BYTEA|UUID|JSON|JSONB|INTERVAL|SMALLINT|INTEGER|INT|BIGINT|FLOAT8"
    rf"|DOUBLE PRECISION|TIMESTAMP|TIME|(VARCHAR|CHAR)(\({_SIZE}\))?|NUMERIC|{_SIZED_NUMERIC}"
)

# Maps store types to Spark types, excluding text types and NUMERIC.
SPARK_TYPES = {
    "SMALLINT": "smallint",
    "INTEGER": "int",
    "INT": "int",
    "BIGINT": "bigint",
    "DOUBLE PRECISION": "double",
    "FLOAT8": "double",
    "BOOLEAN": "boolean",
    "TIMESTAMP": "timestamp_ntz",
    "BYTEA": "binary",
}
WIDEST_DECIMAL = "decimal(38,18)"

_TYPE_NAME_PATTERN = r"\A([\p{L}0-9_]*)(\([^)]*\))?"


def store_type(
    source_type: Column, type_aliases: Mapping[str, str] = TYPE_ALIASES
) -> Column:
    """Map an uppercase source type to a store type, sizing integers by their declared width."""

    def map_type(parts: Column) -> Column:
        base_type, parameters = parts[0], parts[1]
        mapped_type = F.coalesce(_map_lookup(type_aliases, base_type), base_type)
        return (
            F.when(base_type == "", "TEXT")
            .when(parameters == "", mapped_type)
            .when(base_type.isin("INTEGER", "INT"), _integer_of_width(parameters))
            .when(mapped_type.isin(*UNSIZED_TYPES), mapped_type)
            .otherwise(F.concat(mapped_type, parameters))
        )

    parts = [
        F.regexp_extract(source_type, _TYPE_NAME_PATTERN, group) for group in (1, 2)
    ]
    return let(F.array(*parts), map_type)


def _integer_of_width(parameters: Column) -> Column:
    digits = F.regexp_extract(parameters, rf"\A\({SPACE}*([+-]?[0-9]+){SPACE}*\)", 1)
    width = F.nullif(digits, F.lit("")).cast("double")
    return F.when(width <= 2, "SMALLINT").when(width > 4, "BIGINT").otherwise("INTEGER")


def is_allowed(type_name: Column) -> Column:
    return matches(type_name, ALLOWED_TYPES)


def spark_type(type_name: Column) -> Column:
    """Map a store type to a Spark type. Unsized or out-of-range NUMERIC uses ``WIDEST_DECIMAL``."""
    precision, scale = (
        F.concat(
            F.lit("0"), F.regexp_extract(type_name, _SIZED_NUMERIC, group)
        ).try_cast("int")
        for group in (1, 2)
    )
    decimal_type = F.when(
        precision.between(1, 38) & (scale <= precision),
        F.format_string("decimal(%d,%d)", precision, scale),
    ).otherwise(WIDEST_DECIMAL)
    return F.coalesce(
        _map_lookup(SPARK_TYPES, type_name),
        F.when(matches(type_name, f"NUMERIC|{_SIZED_NUMERIC}"), decimal_type),
        F.lit("string"),
    )


def declared_length(type_name: Column) -> Column:
    """Return the maximum length of a text type, or null if it declares no limit."""
    return F.regexp_extract(type_name, rf"\A(?:VAR)?CHAR\({_SIZE}\)", 1).try_cast("int")


def catalog_type(
    data_type: Column, length: Column, precision: Column, scale: Column
) -> Column:
    """Build a short type name from SQL information schema fields."""
    name = F.upper(data_type)
    text_size = F.when(length != 0, _in_parentheses(length)).otherwise("")
    numeric_size = F.when(
        precision.isNotNull(), _in_parentheses(precision, scale)
    ).otherwise("")
    return (
        F.when(name == "CHARACTER VARYING", F.concat(F.lit("VARCHAR"), text_size))
        .when(name == "CHARACTER", F.concat(F.lit("BPCHAR"), text_size))
        .when(name == "NUMERIC", F.concat(name, numeric_size))
        .when(name == "TIMESTAMP WITHOUT TIME ZONE", "TIMESTAMP")
        .when(name == "TIMESTAMP WITH TIME ZONE", "TIMESTAMPTZ")
        .otherwise(name)
    )


def normalize_type(type_name: Column) -> Column:
    """Normalize type aliases and whitespace so they are not reported as schema drift."""
    compact = F.regexp_replace(type_name, SPACE, "")
    return F.when(compact == "INT", "INTEGER").otherwise(
        F.regexp_replace(compact, r"\bBPCHAR\b", "CHAR")
    )


def _in_parentheses(*numbers: Column) -> Column:
    joined = F.concat_ws(",", *(number.cast("string") for number in numbers))
    return F.concat(F.lit("("), joined, F.lit(")"))


def _map_lookup(mapping: Mapping[str, str], key: Column) -> Column:
    literals = (F.lit(text) for pair in mapping.items() for text in pair)
    return F.create_map(*literals).cast("map<string,string>")[key]
