"""String helpers for trimming, key normalization, key lists and identifiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# All characters with the Unicode White_Space property. Spark's default trim only removes spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
SPACE = r"\p{IsWhite_Space}"

# The pattern for source table names, and a stricter one for objects created in the store.
IDENTIFIER = "[A-Za-z0-9_]{1,63}"
SAFE_NAME = "[A-Za-z_][A-Za-z0-9_]{0,62}"


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace from ``text``."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def non_empty(text: Column) -> Column:
    """Check that ``text`` is neither null nor empty."""
    return text.isNotNull() & (text != "")


def matches(text: Column, pattern: str) -> Column:
    """Check for a full regex match. Unlike ``$``, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def normalize_key_columns(df: DataFrame, key: Sequence[str]) -> dict[str, Column]:
    """Build ``key_<column>`` expressions for comparison: trimmed strings, with null as empty."""
    dtypes = {name.lower(): dtype for name, dtype in df.dtypes}
    exprs = (
        trimmed(name) if dtypes[name.lower()] == "string" else F.col(name)
        for name in key
    )
    return {
        f"key_{name}": F.coalesce(expr.cast("string"), F.lit(""))
        for name, expr in zip(key, exprs)
    }


def key_names(key_list: Column | str) -> Column:
    """Split a comma-separated list into lowercase column names, in order, dropping blanks."""
    names = F.transform(F.split(key_list, ","), lambda name: F.lower(trimmed(name)))
    return F.array_remove(names, "")


def checked_table_name(name: Column) -> Column:
    """Return the trimmed, uppercase name, or null if it is not a valid identifier."""
    return F.when(matches(trimmed(name), IDENTIFIER), F.upper(trimmed(name)))


def qualify(schema: Column, table: Column) -> Column:
    return F.lower(F.concat(schema, F.lit("."), table))


def schema_part(name: Column) -> Column:
    """Return the lowercase text before the first dot, or null if the name is unqualified."""
    return F.when(name.contains("."), F.substring_index(F.lower(name), ".", 1))


def table_part(name: Column) -> Column:
    """Return the lowercase text after the first dot, or the whole name if it is unqualified."""
    return F.regexp_replace(F.lower(name), r"\A[^.]*\.", "")


def statement_text(query: Column | str) -> Column:
    """Strip surrounding whitespace and trailing semicolons so ``query`` can be a subquery."""
    return trimmed(F.rtrim(trimmed(query), F.lit(";")))
