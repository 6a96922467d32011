from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from twinslot.sources.inputs import SCHEMAS
from twinslot.store import Store, Version

NOON = datetime(2026, 3, 14, 12)
DELIVERY_COLUMNS = (
    "row_id int, extract_id int, extracted_at timestamp_ntz, site_id bigint"
)


def at(minutes: int) -> datetime:
    return NOON + timedelta(minutes=minutes)


def create_df(
    spark: SparkSession, schema: str, records: Iterable[tuple | dict]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts, filling missing columns with null."""
    struct = StructType.fromDDL(schema)
    dicts = [
        row if isinstance(row, dict) else dict(zip(struct.names, row))
        for row in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(dicts, to_arrow_schema(struct)), struct
    )


def rows(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns or ["*"]).collect()))


def to_multiset(*records: tuple) -> Counter:
    return Counter(records)


def publish(store: Store, key: list[str], tables: dict[str, DataFrame]) -> Version:
    written_tables = {name: store.write(name, df, key) for name, df in tables.items()}
    return store.commit(store.current(), "test", written_tables)


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan")[0]
    )


def assert_equals_sql(df: DataFrame, sql: str, folder: Path) -> None:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'"
            )
        expected = connection.sql(sql)
        assert df.columns == list(expected.columns)
        assert rows(df) == Counter(expected.fetchall())


def page(
    body: object, site=1, table="ITEM", extract=1, offset=0, size=99, form="json"
) -> dict:
    """Build a raw page record. A body other than a string or None is serialized as JSON."""
    return {
        "extract_id": extract,
        "page_offset": offset,
        "site_id": site,
        "table_name": table,
        "body_format": form,
        "page_size": size,
        "fetched_at": NOON,
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
    }


def make_poll(poll_id: int, body: object, site=1, http_status=200) -> dict:
    """Build a poll record ``poll_id`` minutes after noon, encoding the body like ``page``."""
    return {
        "poll_id": poll_id,
        "site_id": site,
        "polled_at": at(poll_id),
        "http_status": http_status,
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
    }


def make_table_config(site: int, table: str, **overrides: object) -> dict:
    defaults = {
        "enabled": True,
        "primary_key": "",
        "delta": "",
        "setup_status": "ready",
    }
    return {
        "site_id": site,
        "table_name": table,
        "updated_at": NOON,
        **defaults,
        **overrides,
    }


def create_input_df(
    spark: SparkSession, table: str, records: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame with the schema of the given input table."""
    return create_df(spark, SCHEMAS[table], records)


def write_inputs(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables as Parquet and return the directory. Unspecified tables are empty."""
    for name, schema in SCHEMAS.items():
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        arrow_table = pa.Table.from_pylist(list(tables.get(name, ())), arrow_schema)
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)
