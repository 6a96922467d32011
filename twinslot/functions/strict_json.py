"""Strict, type-aware JSON parsing using Spark's VARIANT type.

``from_json`` alone is too permissive for ingestion: it ignores trailing content after the first
value and cannot distinguish ``"7"`` from ``7``, or a null field from a missing one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinslot.functions.expressions import with_pushdown_barrier, let

PARSED = "_parsed"

# A code point that Unicode reserves for internal use. Input may contain it literally or escaped.
_SENTINEL = chr(0xFFFF)
_INPUT_SENTINEL_PATTERN = rf"{_SENTINEL}|(?<!\\)(?:\\\\)*+\\u[fF]{{4}}"
# These match, in order: a float literal (including -0); a float that Java prints unchanged; and
# all strings, integers and punctuation between the previous match and the next float.
_FRACTION = "(?:-?[0-9]++[.eE][0-9.eE+-]++|-0)"
_PLAIN_FRACTION = r"-?(?!0\.000)[0-9]{1,7}\.(?:0|[0-9]{0,5}[1-9])\b"
_BEFORE_FRACTION = r'\G(?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|(?!-0)-?[0-9]++(?![.eE]))*+'


def with_parsed_json(df: DataFrame, text_column: str) -> DataFrame:
    """Parse ``text_column`` once into the column read by :func:`get_json_root`.

    Duplicate keys resolve to the last value. Spark only supports this through a session config,
    which ``build_session`` sets and this function enables for any other session.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Wrap the text and its hash in an array. The text is exactly one JSON value if and only if
    # the hash parses as the second element.
    checksum = F.xxhash64(text_column)
    wrapped = F.concat(
        F.lit("["), text_column, F.lit(","), checksum.cast("string"), F.lit("]")
    )
    parsed = let(
        F.try_parse_json(wrapped),
        lambda value: F.when(
            F.try_variant_get(value, "$[1]", "bigint") == checksum, value
        ),
    )
    return df.withColumn(PARSED, with_pushdown_barrier(parsed))


def get_json_root() -> Json:
    """Return the root value parsed by :func:`with_parsed_json`; it is absent for invalid JSON."""
    return Json(F.col(PARSED), "$[0]")


def has_lossy_floats(json_text: Column) -> Column:
    """Check whether the text may contain a number that would not round-trip through a double."""
    return json_text.rlike(rf"[:,\[]\s*+(?={_FRACTION})(?!{_PLAIN_FRACTION})")


def quote_floats(json_text: Column) -> Column:
    """Convert each number with a fraction or exponent to a sentinel-prefixed string.

    ``from_json`` would parse it as a double, changing its format and losing precision. Sentinels
    already in the input are escaped with a trailing ``!`` so they never directly precede a number.
    """
    escaped = F.regexp_replace(json_text, _INPUT_SENTINEL_PATTERN, "$0!")
    return F.regexp_replace(
        escaped, f"({_BEFORE_FRACTION})({_FRACTION})", f'$1"{_SENTINEL}$2"'
    )


def restore_fractions(value: Column) -> Column:
    """Reverse :func:`quote_floats` in the text of a single value."""
    restored = F.regexp_replace(value, f'"?{_SENTINEL}({_FRACTION})"?', "$1")
    restored = F.replace(restored, F.lit(f"{_SENTINEL}!"), F.lit(_SENTINEL))
    return F.when(value.contains(_SENTINEL), restored).otherwise(value)


@dataclass(frozen=True)
class Json:
    """A JSON path into a VARIANT. Accessing a field extends the path without copying data."""

    root: Column
    path: str = "$"

    def __getitem__(self, key: str) -> Json:
        return Json(self.root, f"{self.path}.{key}")

    def cast(self, spark_type: str) -> Column:
        """Cast the value to ``spark_type``, producing null wherever the cast fails."""
        return F.try_variant_get(self.root, self.path, spark_type)

    @property
    def value(self) -> Column:
        return self.root if self.path == "$" else self.cast("variant")

    @property
    def is_absent(self) -> Column:
        """True for a missing field, but not for an explicit JSON ``null``."""
        return self.value.isNull()

    @property
    def is_object(self) -> Column:
        return self.cast("struct<>").isNotNull()

    @property
    def objects(self) -> Column:
        """An array of empty structs with null for non-object elements; null if not an array."""
        return self.cast("array<struct<>>")

    @property
    def length(self) -> Column:
        """The array length, or null if the value is not an array."""
        return F.array_size(self.objects)

    @property
    def string(self) -> Column:
        """The string value, or null for other types, since only strings cast to binary."""
        return self.cast("binary").cast("string")

    @property
    def integer(self) -> Column:
        """The 64-bit integer value, or null for anything else, including ``"7"`` and ``7.0``."""
        return F.when(F.schema_of_variant(self.value) == "BIGINT", self.cast("bigint"))

    @property
    def canonical_text(self) -> Column:
        """The value serialized as compact JSON with sorted keys and normalized escapes."""
        return F.to_json(self.value)
