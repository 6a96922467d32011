"""Readers for the secondary source, which consists of one database per site.

One DataFrame per query does not scale to thousands of sites and tables, so :class:`Database`
distributes the configured queries to the executors, which run them over DB-API connections. For a
few large queries, :class:`JdbcDatabase` and :func:`read_query` keep the rows in the JVM.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Callable, Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from itertools import pairwise
from typing import Any, Protocol

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from twinslot.functions.text import SAFE_NAME
from twinslot.model import PROVENANCE, ROW_ID, SITE
from twinslot.operators.joins import union_all
from twinslot.operators.provenance import with_safe_names
from twinslot.session import map_concurrently, materialize
from twinslot.store.files import HadoopFileSystem

FETCH_SIZE = 5_000
MAX_JDBC_QUERIES = 1_000
INVALID_COLUMN_NAMES_ERROR = "unsafe, reserved or repeated column names"

_TABLE_KEY = [SITE, "table_name"]
_REQUEST_SCHEMA = (
    "site_id bigint, table_name string, first_row bigint, rows_expected bigint, "
    "statement string, bounds binary"
)
_FETCH_RESULT_SCHEMA = (
    "site_id bigint, table_name string, first_row bigint, rows_expected bigint, "
    "columns array<string>, values array<array<string>>, error_text string"
)


class Source(Protocol):
    def run(self, queries: DataFrame) -> DataFrame:
        """Run each ``query_text`` at its site and return a ``row_id`` and ``record`` per row.

        A record maps lowercase column names to string values. Every query also produces at least
        one status row with a null ``row_id``, containing its ``column_names`` or ``error_text``
        and optionally ``rows_expected``.
        """


@dataclass(frozen=True)
class Database:
    """A source that queries the site databases over DB-API.

    A result with a key is range-partitioned on one key column, with nulls in the first range. The
    ranges are disjoint and each is read by its own task. Partitioning does not change the result.

    Attributes:
        connect: Opens a connection for a site id. Called on the executors.
        markers: The DB-API driver's placeholders for the first and second bind parameters.
        slice_rows: Target number of rows per range.
        max_slices: Maximum number of connections to one database per query. Each connection
            reruns the query, so beyond this limit the ranges grow instead.
        fetch_size: Number of rows to fetch per batch.
    """

    connect: Callable[[int], Any]
    markers: tuple[str, str] = ("?", "?")
    slice_rows: int = 1_000_000
    max_slices: int = 32
    fetch_size: int = FETCH_SIZE

    def run(self, queries: DataFrame) -> DataFrame:
        # Materialize the ranges so that a retried task reads the same range.
        batches = _fetch_batches(
            materialize(_build_range_requests(queries, self)), self
        )
        rows = F.transform(
            F.col("values")[0],
            lambda _, i: F.transform("values", lambda column: column[i]),
        )
        return batches.select(
            "*", F.posexplode_outer(rows).alias("index", "cells")
        ).select(
            *_TABLE_KEY,
            (F.col("first_row") + F.col("index")).alias(ROW_ID),
            F.map_from_arrays("columns", "cells").alias("record"),
            F.when(F.col("index").isNull(), F.array_join("columns", ",")).alias(
                "column_names"
            ),
            "error_text",
            "rows_expected",
        )


@dataclass(frozen=True)
class JdbcDatabase:
    """A source that queries the site databases over JDBC, running each query as a Spark job.

    ``{site}`` in ``url`` is replaced with the site id. ``options`` are passed to :func:`read_query`.
    """

    url: str
    options: Mapping[str, Any] = field(default_factory=dict)

    def run(self, queries: DataFrame) -> DataFrame:
        spark = queries.sparkSession
        query_rows = queries.select(*_TABLE_KEY, "query_text").take(
            MAX_JDBC_QUERIES + 1
        )
        if len(query_rows) > MAX_JDBC_QUERIES:
            raise ValueError(
                f"more than {MAX_JDBC_QUERIES} queries need a Database instead"
            )

        def run_query(
            site: int, table_name: str, sql: str
        ) -> tuple[DataFrame | None, tuple]:
            try:
                url = self.url.replace("{site}", str(site))
                df = read_query(spark, url, sql, **self.options)
                if PROVENANCE.keys() & set(df.columns):
                    raise ValueError(INVALID_COLUMN_NAMES_ERROR)
                key_columns = {
                    SITE: F.lit(site).cast("bigint"),
                    "table_name": F.lit(table_name),
                }
                records = materialize(_to_records(df).withColumns(key_columns))
                return records, (",".join(df.columns), None)
            except (PySparkException, Py4JJavaError) as error:
                return None, (None, str(error).partition("\n\tat ")[0])
            except ValueError:
                return None, (None, INVALID_COLUMN_NAMES_ERROR)

        results = map_concurrently(spark, lambda query: run_query(*query), query_rows)
        outcomes = spark.createDataFrame(
            [(*query[:2], *outcome) for query, (_, outcome) in results.items()],
            "site_id bigint, table_name string, column_names string, error_text string",
        )
        empty_records = _to_records(spark.range(0))
        record_dfs = (df for df, _ in results.values() if df is not None)
        return union_all([outcomes, empty_records, *record_dfs], fill_missing=True)


def read_query(
    spark: SparkSession,
    url: str,
    query: str,
    *,
    split_column: str | None = None,
    partitions: int = 1,
    fetch_size: int = FETCH_SIZE,
    **options: str,
) -> DataFrame:
    """Read the result of ``query`` over JDBC, with lowercase column names.

    With a numeric or date ``split_column``, its range is read over ``partitions`` connections.
    """
    statement = query.strip().rstrip(";").strip()
    if not statement:
        raise ValueError("the query is blank")

    def read_jdbc(sql: str, **extra_options: str) -> DataFrame:
        reader = spark.read.format("jdbc").options(**options, **extra_options)
        return reader.options(
            url=url, dbtable=f"({sql}\n) q", fetchsize=fetch_size
        ).load()

    partition_options = {}
    if split_column and partitions > 1:
        bounds_sql = f"SELECT MIN({split_column}) low, MAX({split_column}) high FROM ({statement}\n) b"
        low, high = read_jdbc(bounds_sql).first()
        if low is not None:
            partition_options = {
                "partitionColumn": split_column,
                "lowerBound": str(low if hasattr(low, "year") else int(low)),
                "upperBound": str(high if hasattr(high, "year") else int(high)),
                "numPartitions": str(partitions),
            }
    return with_safe_names(read_jdbc(statement, **partition_options))


def read_query_file(
    spark: SparkSession, url: str, path: str, **options: Any
) -> DataFrame:
    """Call :func:`read_query` with the query in an ``.sql`` file."""
    return read_query(spark, url, HadoopFileSystem(spark).read_text(path), **options)


def _to_records(df: DataFrame) -> DataFrame:
    values = (
        (
            F.concat(F.lit("\\x"), F.lower(F.hex(name)))
            if dtype == "binary"
            else F.col(name)
        )
        for name, dtype in df.dtypes
    )
    record = F.map_from_arrays(
        F.lit(df.columns), F.array(*(v.cast("string") for v in values))
    )
    return df.select(
        F.monotonically_increasing_id().alias(ROW_ID), record.alias("record")
    )


def _build_range_requests(queries: DataFrame, database: Database) -> DataFrame:
    """Build one SQL statement per query and key range."""
    execute, (first_marker, second_marker) = (
        _make_statement_executor(database),
        database.markers,
    )
    slice_rows = database.slice_rows
    max_slices = database.max_slices

    def compute_ranges(query: dict, column: str) -> tuple[list[int], list]:
        """Return the row count of each range and the lower bound of every range but the first."""
        counts_sql = f"SELECT {column} k, COUNT(*) n FROM ({query['query_text']}\n) q GROUP BY {column}"
        ntile_sql = f"SELECT k, n, NTILE({max_slices}) OVER (ORDER BY k) t FROM ({counts_sql}) v"
        statement = f"SELECT MIN(k), SUM(n) FROM ({ntile_sql}) r GROUP BY t ORDER BY t"
        sizes, bounds = [0], []
        with execute(query[SITE], statement) as cursor:
            for lower_bound, size in cursor.fetchall():
                if (
                    sizes[-1]
                    and sizes[-1] + size > slice_rows
                    and lower_bound is not None
                ):
                    sizes.append(0)
                    bounds.append(lower_bound)
                sizes[-1] += int(size)
        return sizes, bounds

    def choose_partitioning(query: dict) -> tuple[str, list[int], list] | None:
        best = None
        for column in filter(
            re.compile(SAFE_NAME).fullmatch, query["key_list"].split(",")
        ):
            try:
                sizes, bounds = compute_ranges(query, column)
            # The key may be missing from the result. Any real error surfaces when the query runs.
            except Exception:
                break
            if bounds and (best is None or max(sizes) < max(best[1])):
                best = column, sizes, bounds
            if max(sizes) <= max(slice_rows, 2 * sum(sizes) / max_slices):
                break
        return best

    def generate_requests(query: dict) -> Iterator[dict]:
        if not (partitioning := choose_partitioning(query)):
            yield {"first_row": 0, "statement": query["query_text"]}
            return
        key, sizes, bounds = partitioning
        ranges = [
            (f"{key} < {first_marker} OR {key} IS NULL", bounds[:1]),
            *(
                (f"{key} >= {first_marker} AND {key} < {second_marker}", b)
                for b in pairwise(bounds)
            ),
            (f"{key} >= {first_marker}", bounds[-1:]),
        ]
        for range_index, (predicate, params) in enumerate(ranges):
            yield {
                "first_row": range_index << 40,
                "rows_expected": sum(sizes),
                "statement": f"SELECT * FROM ({query['query_text']}\n) q WHERE {predicate}",
                "bounds": pickle.dumps(tuple(params)),
            }

    return _parallel_flat_map(queries, generate_requests, _REQUEST_SCHEMA)


def _fetch_batches(requests: DataFrame, database: Database) -> DataFrame:
    """Return one row per batch, plus a final row per statement with no values and any error."""
    execute = _make_statement_executor(database)
    fetch_size = database.fetch_size

    def stringify_value(value: object) -> str | None:
        if isinstance(value, (bytes, bytearray, memoryview)):
            return f"\\x{value.hex()}"
        return None if value is None else str(value)

    def stringify_column(column: tuple) -> tuple:
        is_string_column = set(map(type, column)) <= {str, type(None)}
        return column if is_string_column else tuple(map(stringify_value, column))

    def execute_request(request: dict) -> Iterator[dict]:
        bounds = [pickle.loads(request["bounds"])] if request["bounds"] else []
        try:
            with execute(request[SITE], request["statement"], *bounds) as cursor:
                columns = [description[0].lower() for description in cursor.description]
                valid_names = {
                    name for name in columns if re.fullmatch(SAFE_NAME, name)
                } - {*PROVENANCE}
                if len(valid_names) < len(columns):
                    yield {"columns": columns, "error_text": INVALID_COLUMN_NAMES_ERROR}
                    return
                first_row = request["first_row"]
                while batch := cursor.fetchmany(fetch_size):
                    values = [*map(stringify_column, zip(*batch))]
                    yield {"first_row": first_row, "columns": columns, "values": values}
                    first_row += len(batch)
                yield {"columns": columns}
        # DB-API drivers have no common base exception class.
        except Exception as error:
            yield {"error_text": f"{type(error).__name__}: {error}"}

    return _parallel_flat_map(requests, execute_request, _FETCH_RESULT_SCHEMA)


def _make_statement_executor(database: Database) -> Callable:
    """Return a context manager for tasks that runs a statement at a site and yields its cursor."""
    connect = database.connect
    fetch_size = database.fetch_size

    @contextmanager
    def execute(site: int, *execute_args: Any) -> Iterator[Any]:
        with closing(connect(site)) as connection, closing(
            connection.cursor()
        ) as cursor:
            cursor.arraysize = fetch_size
            cursor.execute(*execute_args)
            yield cursor

    return execute


def _parallel_flat_map(
    df: DataFrame, func: Callable[[dict], Iterator[dict]], schema: str
) -> DataFrame:
    """Flat-map ``func`` over ``df`` on all cores, filling missing columns from the input row."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            for result in func(row):
                yield pa.RecordBatch.from_pylist([row | result], arrow_schema)

    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_partitions, *df.columns).mapInArrow(map_partition, schema)
