"""A snapshot of the secondary source: the tables of all its databases, landed as Parquet.

It evaluates the simple extracts that sites configure, ``SELECT columns FROM table`` with optional
comparisons to string literals combined with ``AND``, for all sites in one join. Any other query
fails without affecting the rest, and needs a connection (:mod:`twinslot.sources.database`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinslot.functions.text import SAFE_NAME, matches
from twinslot.model import PROVENANCE, ROW_ID, SITE
from twinslot.operators.joins import join_group_attributes, union_all
from twinslot.session import materialize
from twinslot.sources.database import INVALID_COLUMN_NAMES_ERROR

_IDENTIFIER = r"[\p{L}\w$#]++"
_SELECT_ITEM = rf"({_IDENTIFIER})(?:\s++(?:AS\s++)?(?!FROM\b)({_IDENTIFIER}))?"
_PREDICATE = rf"({_IDENTIFIER})\s*+(<=|>=|<>|!=|<|>|=)\s*+'((?:[^']|'')*+)'"
_SELECT_STATEMENT = rf"(?is)\ASELECT\s++(.+?)\s++FROM\s++(?:({_IDENTIFIER})\.)?({_IDENTIFIER})(?:\s++WHERE\s++(.++))?\z"
_TABLE_KEY = [SITE, "table_name"]
_SOURCE_TABLE_KEY = [SITE, "source_table"]


@dataclass(frozen=True)
class Snapshot:
    """A source that evaluates queries against a database snapshot.

    ``columns`` holds each column's 1-based ``position`` in the ``cells`` string array of ``rows``.
    Identifiers in a query are uppercased before they are resolved.
    """

    columns: DataFrame
    rows: DataFrame
    default_schema: str = "LEDGER"

    def run(self, queries: DataFrame) -> DataFrame:
        """See :class:`twinslot.sources.database.Source`."""
        plans = materialize(self._plans(queries))

        def get_cell(position: Column) -> Column:
            return F.get("cells", position - 1)

        def evaluate_predicate(predicate: Column) -> Column:
            value = get_cell(predicate["position"])
            comparison = F.when(value < predicate["text"], "<").when(
                value > predicate["text"], ">"
            )
            return predicate["operator"].contains(
                comparison.when(value.isNotNull(), "=")
            )

        valid_plans = plans.where(F.col("error_text").isNull())
        rows = self.rows.withColumnRenamed("table_name", "source_table")
        rows = join_group_attributes(
            rows, valid_plans, _SOURCE_TABLE_KEY, "inner"
        ).where(F.forall("tests", evaluate_predicate))
        record = F.map_from_arrays("names", F.transform("positions", get_cell)).alias(
            "record"
        )
        outcomes = plans.select(*_TABLE_KEY, "column_names", "error_text")
        return union_all(
            [rows.select(*_TABLE_KEY, ROW_ID, record), outcomes], fill_missing=True
        )

    def _plans(self, queries: DataFrame) -> DataFrame:
        """Parse each query into its projection and predicates, or an ``error_text``."""
        layout = F.sort_array(F.collect_set(F.struct("position", "column_name"))).alias(
            "layout"
        )
        layouts = self.columns.groupBy(
            SITE, F.col("table_name").alias("source_table")
        ).agg(layout)
        select_list, schema, table, where_clause = (
            F.regexp_extract("query_text", _SELECT_STATEMENT, group)
            for group in (1, 2, 3, 4)
        )
        table_columns = F.col("layout.column_name")

        def extract_all(text: Column, pattern: str, group: int) -> Column:
            return F.regexp_extract_all(text, F.lit(f"(?i){pattern}"), group)

        def get_position(name: Column) -> Column:
            return F.get(
                "layout.position",
                (F.array_position(table_columns, F.upper(name)) - 1).cast("int"),
            )

        def parse_predicate(text: Column) -> Column:
            name, operator, literal = (
                F.regexp_extract(text, _PREDICATE, group) for group in (1, 2, 3)
            )
            return F.struct(
                get_position(name).alias("position"),
                F.replace(operator, F.lit("!="), F.lit("<>")).alias("operator"),
                F.replace(literal, F.lit("''"), F.lit("'")).alias("text"),
            )

        selected_columns = F.when(select_list == "*", table_columns).otherwise(
            extract_all(select_list, _SELECT_ITEM, 1)
        )
        aliases = F.transform(
            extract_all(select_list, _SELECT_ITEM, 2),
            lambda alias: F.when(alias != "", alias),
        )
        output_names = F.zip_with(
            aliases,
            selected_columns,
            lambda alias, name: F.lower(F.coalesce(alias, name)),
        )
        is_supported = matches(
            select_list, rf"(?i)\*|{_SELECT_ITEM}(?:\s*+,\s*+{_SELECT_ITEM})*+"
        ) & matches(where_clause, rf"(?i)|{_PREDICATE}(?:\s++AND\s++{_PREDICATE})*+")
        in_default_schema = F.upper(schema).isin("", self.default_schema)
        plans = (
            queries.withColumn(
                "source_table", F.when(in_default_schema, F.upper(table))
            )
            .join(layouts, _SOURCE_TABLE_KEY, "left")
            .withColumns(
                {
                    "names": output_names,
                    "positions": F.transform(selected_columns, get_position),
                    "tests": F.transform(
                        extract_all(where_clause, _PREDICATE, 0), parse_predicate
                    ),
                }
            )
        )

        referenced_positions = F.concat("positions", "tests.position")
        error = (
            F.when(~is_supported, "the query is more than a plain extract")
            .when(table_columns.isNull(), "no such table")
            .when(
                F.exists(referenced_positions, lambda pos: pos.isNull()),
                "no such column",
            )
        )
        safe_names = F.filter("names", lambda name: matches(name, SAFE_NAME))
        has_invalid_names = F.size(
            F.array_except(safe_names, F.lit(list(PROVENANCE)))
        ) < F.size("names")
        return plans.select(
            *_TABLE_KEY,
            "source_table",
            "names",
            "positions",
            "tests",
            F.when(error.isNull(), F.array_join("names", ",")).alias("column_names"),
            error.when(has_invalid_names, INVALID_COLUMN_NAMES_ERROR).alias(
                "error_text"
            ),
        )
