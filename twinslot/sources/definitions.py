"""Parsers for the main source's table definitions: ``NAME TYPE, NAME TYPE(13,2), ...``."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinslot.functions.column_types import TYPE_ALIASES, store_type
from twinslot.functions.expressions import with_pushdown_barrier
from twinslot.functions.strict_json import Json, get_json_root, with_parsed_json
from twinslot.functions.text import SPACE, matches, trimmed
from twinslot.model import PROVENANCE, SITE
from twinslot.operators.joins import join_group_attributes

FETCH_KEY = ("def_id", SITE, "table_name")
FETCH_ORDER = ("fetched_at", "def_id")

_NAME_AND_TYPE = rf"(?s)\A([^{SPACE}]++){SPACE}++(.+)"
# Match the common case, a definition with balanced, non-nested parentheses, and one of its entries.
_FLAT_DEFINITION = r"(?:[^()]++|\([^()]*+\))*+"
_FLAT_ENTRY = r"(?:[^,(]++|\([^)]*+\))++"


def with_parsed_columns(
    fetches: DataFrame, type_aliases: Mapping[str, str] = TYPE_ALIASES
) -> DataFrame:
    """Replace ``definition`` with the ``columns`` array from :func:`parse_typed_columns`.

    Most fetches repeat an earlier definition, so each distinct definition is parsed only once.
    """
    distinct_definitions = fetches.select("definition").distinct()
    parsed = distinct_definitions.withColumn(
        "columns", with_pushdown_barrier(parse_typed_columns(type_aliases))
    )
    return join_group_attributes(fetches, parsed, ["definition"]).drop("definition")


def with_parsed_keys(fetches: DataFrame) -> DataFrame:
    """Replace ``keys_payload`` with the comma-separated ``keys_csv``, empty if there is no key.

    The source sends plain text, a JSON string, a JSON array or ``{"keys": [...]}``.
    """
    payload = get_json_root()
    key_array = F.coalesce(
        payload.cast("array<variant>"), payload["keys"].cast("array<variant>")
    )
    key_names = F.array_remove(
        F.transform(key_array, lambda item: Json(item).string), ""
    )
    key_string = F.when(payload.is_absent, F.col("keys_payload")).otherwise(
        payload.string
    )
    keys_csv = F.coalesce(F.array_join(key_names, ","), trimmed(key_string), F.lit(""))
    passthrough_cols = fetches.drop("keys_payload").columns
    return with_parsed_json(fetches, "keys_payload").select(
        *passthrough_cols, keys_csv.alias("keys_csv")
    )


def explode_definition_columns(definitions: DataFrame) -> DataFrame:
    """Return one row per fetch and column, with its 1-based ``ordinal`` and source type."""
    return definitions.select(
        *FETCH_KEY, F.posexplode(parse_declared_columns()).alias("index", "column")
    ).select(
        "def_id", (F.col("index") + 1).alias("ordinal"), SITE, "table_name", "column.*"
    )


def find_empty_definitions(definitions: DataFrame) -> DataFrame:
    """Return the fetches whose definition has no columns, which indicates a source error."""
    is_blank = F.coalesce(trimmed("definition"), F.lit("")) == ""
    error = F.when(is_blank, "no_definition").otherwise("no_columns")
    return definitions.where(F.size(parse_declared_columns()) == 0).select(
        *FETCH_KEY, error.alias("error")
    )


def summarize_source_types(
    definitions: DataFrame, type_aliases: Mapping[str, str] = TYPE_ALIASES
) -> DataFrame:
    """Return each distinct source type with its target type and column count."""
    return (
        definitions.groupBy("definition")
        .count()
        .select("count", F.inline(parse_declared_columns()))
        .groupBy("type_original")
        .agg(
            store_type(F.col("type_original"), type_aliases).alias("type_target"),
            F.sum("count").alias("column_count"),
        )
    )


def parse_typed_columns(type_aliases: Mapping[str, str] = TYPE_ALIASES) -> Column:
    """Extend :func:`parse_declared_columns` with each column's store type as ``type_target``."""

    def with_target_type(column: Column) -> Column:
        return column.withField(
            "type_target", store_type(column["type_original"], type_aliases)
        )

    return F.transform(parse_declared_columns(), with_target_type)


def parse_declared_columns() -> Column:
    """Parse ``definition`` into an array of uppercase ``(column_name, type_original)`` structs.

    Provenance columns and entries without a type are excluded. The array is never null.
    """

    def parse_entry(entry: Column) -> Column:
        return F.struct(
            F.regexp_extract(entry, _NAME_AND_TYPE, 1).alias("column_name"),
            F.regexp_extract(entry, _NAME_AND_TYPE, 2).alias("type_original"),
        )

    entries = _split_outside_parentheses(F.upper(F.coalesce("definition", F.lit(""))))
    columns = F.transform(
        F.transform(entries, lambda entry: trimmed(entry)), parse_entry
    )
    excluded_names = ["", *(name.upper() for name in PROVENANCE)]
    return F.filter(columns, lambda column: ~column["column_name"].isin(excluded_names))


def _split_outside_parentheses(text: Column) -> Column:
    flat_entries = F.regexp_extract_all(text, F.lit(_FLAT_ENTRY), 0)
    return F.when(matches(text, _FLAT_DEFINITION), flat_entries).otherwise(
        _split_by_parenthesis_depth(text)
    )


def _split_by_parenthesis_depth(text: Column) -> Column:
    """Split on every comma, then rejoin tokens until the counts of ``(`` and ``)`` match."""

    def make_state(entries: Column, pending: Column) -> Column:
        return F.struct(entries.alias("entries"), pending.alias("pending"))

    def merge_token(acc: Column, token: Column) -> Column:
        entry = F.concat_ws(",", acc["pending"], token)
        without_opening, without_closing = (
            F.replace(entry, F.lit(paren)) for paren in "()"
        )
        return F.when(
            F.octet_length(without_opening) == F.octet_length(without_closing),
            make_state(F.array_append(acc["entries"], entry), F.lit(None)),
        ).otherwise(make_state(acc["entries"], entry))

    return F.aggregate(
        F.split(text, ","),
        make_state(F.array(), F.lit(None)).cast(
            "struct<entries:array<string>,pending:string>"
        ),
        merge_token,
        lambda acc: F.array_append(
            acc["entries"], F.coalesce(acc["pending"], F.lit(""))
        ),
    )
