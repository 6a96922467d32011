"""Test the secondary source readers on embedded databases with synthetic rows. No server is started."""

import sqlite3
from contextlib import closing
from dataclasses import replace
from types import SimpleNamespace

import pytest

from tests.helpers import (
    NOON,
    to_multiset,
    make_table_config,
    create_df,
    create_input_df,
    publish,
    rows,
)
from twinslot.jobs import database_import
from twinslot.jobs.database_import import (
    EXTRACT_REPORT,
    LANDED,
    REPORT,
    import_from_databases,
)
from twinslot.jobs.slot_sync import sync_slots
from twinslot.plans.configuration import list_side_queries
from twinslot.sources import database
from twinslot.sources.database_snapshot import Snapshot
from twinslot.store.site_tables import read_site_table

ITEMS = [
    (item_id, None if item_id == 3 else f"item {item_id}") for item_id in range(11)
]


@pytest.fixture
def sites(tmp_path):
    """Return a source with one SQLite database per site. Only site 1 has the ITEM table."""
    with closing(sqlite3.connect(tmp_path / "1.db")) as connection, connection:
        connection.execute("CREATE TABLE ITEM (ID, NOTE)")
        connection.executemany("INSERT INTO ITEM VALUES (?, ?)", ITEMS)
    return database.Database(
        lambda site_id: sqlite3.connect(tmp_path / f"{site_id}.db"),
        slice_rows=4,
        fetch_size=3,
    )


@pytest.fixture
def config(spark):
    table_configs = [
        make_table_config(
            1, "ITEM", side_query=" SELECT * FROM ITEM ;;\n", primary_key="ID"
        ),
        make_table_config(1, "KEYLESS", side_query="SELECT NOTE FROM ITEM"),
        make_table_config(
            1, "EMPTY", side_query="SELECT ID FROM ITEM WHERE ID < 0", primary_key="ID"
        ),
        make_table_config(1, "BLANK", side_query=";"),
        make_table_config(2, "ITEM", side_query="SELECT * FROM ITEM", primary_key="id"),
        make_table_config(2, "KEYLESS", side_query="SELECT 'x' AS NOTE"),
    ]
    return create_input_df(spark, "table_config", table_configs)


def test_configured_queries_run_in_slices_with_isolated_failures(store, sites, config):
    database_import.extract_tables(store, list_side_queries(config), sites)
    report_df = store.read(EXTRACT_REPORT)
    assert rows(report_df.drop("error_text")) == to_multiset(
        (1, "ITEM", "success", 11, "id,note"),
        (1, "KEYLESS", "success", 11, "note"),
        (1, "EMPTY", "success", 0, "id"),
        (1, "BLANK", "skipped", 0, None),
        (2, "ITEM", "error", 0, None),
        (2, "KEYLESS", "success", 1, "note"),
    )
    assert "no such table" in report_df.where("status = 'error'").first().error_text
    landed_df = store.read(LANDED).where("table_name = 'ITEM'")
    assert rows(landed_df.selectExpr("int(record.id)", "record.note")) == to_multiset(
        *ITEMS
    )
    assert landed_df.selectExpr("row_id >> 40").distinct().count() == 3


@pytest.mark.parametrize("slice_rows", [1, 4, 100])
def test_results_are_independent_of_slice_size(spark, sites, slice_rows):
    sql_by_table = {
        "REPEATED_AND_NULL": "SELECT nullif(ID % 4, 0) AS K, NOTE FROM ITEM",
        "NOT_SELECTED": "SELECT NOTE FROM ITEM",
    }
    table_configs = [
        make_table_config(1, name, side_query=sql, primary_key="K")
        for name, sql in sql_by_table.items()
    ]
    queries = list_side_queries(create_input_df(spark, "table_config", table_configs))
    fetched_df = (
        replace(sites, slice_rows=slice_rows).run(queries).where("row_id IS NOT NULL")
    )
    expected = to_multiset(
        *((name, note) for name in sql_by_table for _, note in ITEMS)
    )
    assert rows(fetched_df, "table_name", "record.note") == expected


@pytest.mark.parametrize("counted", [10, 12])
def test_extract_fails_when_result_changes_between_count_and_fetch(
    store, sites, config, counted
):
    class StaleCountCursor(sqlite3.Cursor):
        def execute(self, statement, *params):
            ranges_sql = f"VALUES (0, 5), (5, {counted - 5})"
            return super().execute(
                ranges_sql if "COUNT" in statement else statement, *params
            )

    def connect(site_id):
        connection = sites.connect(site_id)
        return SimpleNamespace(
            cursor=lambda: connection.cursor(StaleCountCursor), close=connection.close
        )

    query = list_side_queries(config).where("site_id = 1 AND table_name = 'ITEM'")
    database_import.extract_tables(store, query, replace(sites, connect=connect))
    assert "changed while" in store.read(EXTRACT_REPORT).first().error_text


def test_site_with_failed_query_imports_nothing(store, sites, config):
    for run_number in (1, 2):
        import_from_databases(store, config, sites, NOON, selection=["Item", "keyless"])
        assert rows(
            read_site_table(store, 1, "item").selectExpr("int(id)", "note")
        ) == to_multiset(*ITEMS)
        assert read_site_table(
            store, 1, "keyless", "green"
        ).count() == run_number * len(ITEMS)
    assert read_site_table(store, 1, "keyless").isEmpty()
    sync_slots(store, NOON)
    assert read_site_table(store, 1, "keyless", "green").count() == 2 * len(ITEMS)
    assert rows(
        store.read(REPORT), "site_id", "table_name", "status", "rows_updated"
    ) == to_multiset(
        (1, "item", "success", len(ITEMS)),
        (1, "keyless", "success", 0),
        (2, "item", "query_failed", 0),
        (2, "keyless", "withheld", 0),
    )


def test_rejected_result_does_not_create_table(spark, store, sites):
    cases = [
        ("NEW", ";", "", "query_failed"),
        ("NEW", "SELECT count(*)", "", "refused"),
        ("NEW", "SELECT 1 AS a, 2 AS A", "", "refused"),
        ("NEW", "SELECT 1 AS _source", "", "refused"),
        ("NEW", "SELECT 1 AS a", "b", "refused"),
        ("NEW", "SELECT NULL AS a", "a", "refused"),
        ("NEW", "SELECT 'x' AS a UNION SELECT 'x '", "a", "refused"),
        ("1-NEW", "SELECT 1 AS a", "a", "refused"),
    ]
    table_configs = [
        make_table_config(site_id, name, side_query=query, primary_key=key)
        for site_id, (name, query, key, _) in enumerate(cases)
    ]
    import_from_databases(
        store, create_input_df(spark, "table_config", table_configs), sites, NOON
    )
    assert rows(store.read(REPORT), "site_id", "status") == to_multiset(
        *enumerate(c[-1] for c in cases)
    )
    assert store.read("green.site_tables").isEmpty()


def test_snapshot_matches_live_database_for_simple_queries(spark, tmp_path):
    source_rows = [["1", "a"], ["2", None], ["3", "it's"], ["4"], ["5", ""]]
    with closing(sqlite3.connect(tmp_path / "text.db")) as connection, connection:
        connection.execute("CREATE TABLE T (ID, NOTE)")
        connection.executemany(
            "INSERT INTO T VALUES (?, ?)", [[*row, None][:2] for row in source_rows]
        )
    snapshot = Snapshot(
        create_input_df(
            spark, "side_columns", [(1, "T", "NOTE", 2), (1, "T", "ID", 1)]
        ),
        create_input_df(
            spark,
            "side_rows",
            [(row_id, 1, "T", row) for row_id, row in enumerate(source_rows)],
        ),
        default_schema="MAIN",
    )
    statements = [
        "select * from main.t",
        "SELECT note AS n,\nID i FROM T WHERE NOTE <> ';' and id >= '3'",
        "SELECT ID FROM T WHERE NOTE = 'it''s'",
        "SELECT ID FROM T WHERE NOTE != 'a' AND ID < '5'",
        "SELECT ID, id FROM T",
        "SELECT ID FROM OTHER.T",
        "SELECT ID FROM T WHERE ABSENT = ''",
        "SELECT ABSENT FROM T",
        "SELECT ID FROM",
    ]
    table_configs = [
        make_table_config(1, f"Q{i}", side_query=sql)
        for i, sql in enumerate(statements)
    ]
    queries = list_side_queries(create_input_df(spark, "table_config", table_configs))
    live_db = database.Database(lambda site_id: sqlite3.connect(tmp_path / "text.db"))
    select_exprs = (
        "table_name",
        "to_json(record)",
        "column_names",
        "error_text IS NULL",
    )
    results = [
        rows(source.run(queries).selectExpr(*select_exprs))
        for source in (snapshot, live_db)
    ]
    assert results[0] == results[1]


def test_typed_import_preserves_values_or_fails_site(spark, store, sites):
    schema = "site_id bigint, id int, data binary, day timestamp_ntz, _source string"
    publish(store, ["site_id", "id"], {"green.item": create_df(spark, schema, [])})
    query = "SELECT 1 AS id, x'00ff' AS data, '{}' AS day"
    table_configs = [
        make_table_config(1, "ITEM", side_query=query.format(NOON), primary_key="id"),
        make_table_config(2, "ITEM", side_query=query.format(2026), primary_key="id"),
        make_table_config(3, "ITEM", side_query=";"),
    ]
    config_df = create_input_df(spark, "table_config", table_configs)
    import_from_databases(store, config_df, sites, NOON)
    assert rows(store.read("blue.item")) == to_multiset(
        (1, 1, b"\x00\xff", NOON, "side")
    )
    assert rows(store.read(REPORT), "site_id", "status") == to_multiset(
        (1, "success"), (2, "refused"), (3, "query_failed")
    )


def test_jdbc_read_is_partitioned_and_lowercases_column_names(spark, tmp_path):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = "jdbc:derby:memory:items;create=true"
    spark.range(20).selectExpr("id AS ID", "id * 2 AS TWICE").coalesce(1).write.jdbc(
        url, "ITEM"
    )

    query_path = tmp_path / "item.sql"
    query_path.write_text("SELECT * FROM ITEM;\n")
    result_df = database.read_query_file(
        spark, url, str(query_path), split_column="ID", partitions=4
    )
    assert result_df.columns == ["id", "twice"]
    assert result_df.rdd.getNumPartitions() == 4
    assert rows(result_df) == to_multiset(
        *((item_id, 2 * item_id) for item_id in range(20))
    )
    with pytest.raises(ValueError, match="blank"):
        database.read_query(spark, url, " ; ")

    table_configs = [
        make_table_config(1, name, side_query=f"SELECT TWICE FROM {name}")
        for name in ("ITEM", "NO")
    ]
    fetched_df = database.JdbcDatabase(url).run(
        list_side_queries(create_input_df(spark, "table_config", table_configs))
    )
    agg_exprs = ("sum(int(record.twice))", "max(column_names)", "count(error_text)")
    assert rows(fetched_df.selectExpr(*agg_exprs)) == to_multiset((380, "twice", 1))
