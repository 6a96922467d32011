from datetime import datetime
from decimal import Decimal

import pytest

from tests.helpers import (
    NOON,
    at,
    to_multiset,
    make_table_config,
    create_input_df,
    page,
    rows,
    write_inputs,
)
from twinslot.jobs.configured_import import REPORT, run_configured_import
from twinslot.queries import imports, landing
from twinslot.store.site_tables import read_site_table

ALL_TYPES_DDL = "ID INTEGER(2), CODE CHAR(2), RATE DEC(4,2), DAY DATE, SIZE REAL, ON BOOLEAN, RAW BLOB"


def fetch(site_id, definition, table_name="ITEM", keys="ID", minute=0):
    columns = (
        "def_id",
        "site_id",
        "table_name",
        "fetched_at",
        "definition",
        "keys_payload",
    )
    return dict(
        zip(
            columns,
            (100 * minute + site_id, site_id, table_name, at(minute), definition, keys),
        )
    )


def run(store, config, definitions, pages):
    tables = {"table_config": config, "table_defs": definitions, "api_pages": pages}
    run_configured_import(
        store, *(create_input_df(store.spark, *table) for table in tables.items()), NOON
    )
    return store.read(REPORT)


def test_each_site_uses_its_own_schema_and_primary_key(store):
    record = {
        "id": "+7",
        "CODE": "x",
        "rate": 1.005,
        "day": "2026-03-01",
        "size": "1e2",
        "on": True,
    }
    run(
        store,
        [
            make_table_config(1, "Item"),
            make_table_config(2, "ITEM", primary_key=" code,"),
        ],
        [
            fetch(1, ALL_TYPES_DDL),
            fetch(2, "OLD TEXT"),
            fetch(2, "CODE TEXT, ID TEXT", minute=1),
        ],
        [
            page([{"id": 7, "code": "y"}], 1, extract=1),
            page([{**record, "raw": "\xe9"}], 1, extract=2),
            page([record], 2, extract=3),
        ],
    )
    assert rows(read_site_table(store, 1, "item")) == to_multiset(
        (
            7,
            "x",
            Decimal("1.01"),
            datetime(2026, 3, 1),
            100.0,
            True,
            b"\xc3\xa9",
            "core",
            NOON,
        )
    )
    assert rows(read_site_table(store, 2, "item")) == to_multiset(
        ("x", "+7", "core", NOON)
    )


def test_validates_extract_against_site_schema(store):
    invalid_fields = [
        {"id": None},
        {"id": 32768},
        {"code": "abc"},
        {"rate": "99.995"},
        {"day": "2026-03-01T00:00"},
        {"size": "1e999"},
        {"on": 1},
    ]
    bodies = [
        *([{"id": 1, **field}] for field in invalid_fields),
        [{"id": 1}, {"id": "01"}],
        "[",
        [],
    ]
    site_ids = range(len(bodies))
    report_df = run(
        store,
        [make_table_config(site_id, "ITEM") for site_id in site_ids],
        [fetch(site_id, ALL_TYPES_DDL) for site_id in site_ids],
        [page(body, site_id, extract=site_id) for site_id, body in enumerate(bodies)],
    )
    expected_reasons = [
        *["bad_rows"] * len(invalid_fields),
        "duplicates",
        "unreadable",
        None,
    ]
    assert rows(report_df, "site_id", "reason") == to_multiset(
        *enumerate(expected_reasons)
    )


def test_subsequent_run_merges_rows_but_rejects_schema_drift(store):
    config = [make_table_config(1, "ITEM"), make_table_config(2, "ITEM")]
    base_ddl = "ID INT, NOTE TEXT"
    initial_pages = [
        page([{"id": 1, "note": "first"}], site_id, extract=5 + site_id)
        for site_id in (1, 2)
    ]
    run(store, config, [fetch(1, base_ddl), fetch(2, base_ddl)], initial_pages)
    late_pages = [
        page([{"id": 1, "note": "late"}, {"id": 2}], site_id, extract=site_id)
        for site_id in (1, 2)
    ]
    report_df = run(
        store, config, [fetch(1, base_ddl), fetch(2, "ID TEXT, NOTE TEXT")], late_pages
    )
    assert rows(report_df, "site_id", "status") == to_multiset(
        (1, "loaded"), (2, "drifted")
    )
    assert rows(read_site_table(store, 1, "item"), "id", "note") == to_multiset(
        (1, "first"), (2, None)
    )
    assert rows(read_site_table(store, 2, "item"), "id", "note") == to_multiset(
        (1, "first")
    )


def test_site_tables_are_published_atomically(spark, store, tmp_path):
    table_names = ("ITEM", "UNDEFINED", "MISTYPED", "KEYLESS", "MISKEYED")
    tables = {
        "table_config": [make_table_config(1, name) for name in table_names],
        "table_defs": [
            fetch(1, "ID INT, NOTE TEXT"),
            fetch(1, "ID MONEY", "MISTYPED", minute=1),
            fetch(1, "ID INT", "KEYLESS", None, minute=2),
            fetch(1, "ID INT", "MISKEYED", "ID,NO", minute=3),
        ],
        "api_pages": [
            page([{"id": 1, "note": "a"}, {"id": 2, "note": "a"}, {"id": 3}])
        ],
    }
    run(store, *tables.values())
    assert read_site_table(store, 1, "item", "green").count() == 3
    with pytest.raises(LookupError):
        read_site_table(store, 1, "item")
    empty_profile = (None, None, None, None, False)
    assert rows(
        imports.configured_import(spark, write_inputs(tmp_path, **tables))
    ) == to_multiset(
        (1, "ITEM", "id", "loaded", "int", 3, 3, 3, False),
        (1, "ITEM", "note", "loaded", "string", 3, 2, 1, False),
        (1, "UNDEFINED", "", "bad_structure", *empty_profile),
        (1, "MISTYPED", "", "bad_structure", *empty_profile),
        (1, "KEYLESS", "", "no_key", *empty_profile),
        (1, "MISKEYED", "", "no_key", *empty_profile),
    )


def test_generated_header_counts_match_declared_schema_load(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    profile_df = imports.configured_import(spark, data_dir)
    loaded_df = profile_df.where(
        "table_name = 'BKPF' AND column_name = 'belnr' AND row_count > 0"
    )
    expected_df = (
        landing.read_typed_pages(spark, data_dir).select("site_id", "belnr").distinct()
    )
    counts = rows(loaded_df, "site_id", "distinct_count")
    assert len(counts) > 10 and counts <= rows(expected_df.groupBy("site_id").count())
