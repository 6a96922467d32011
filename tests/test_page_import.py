"""Test page imports with three synthetic sites: 1 is valid, 2 has a truncated page, 3 is not set up."""

import pytest

from tests.helpers import (
    NOON,
    to_multiset,
    make_table_config,
    create_df,
    create_input_df,
    page,
    make_poll,
    publish,
    rows,
)
from twinslot.jobs import page_import
from twinslot.jobs.page_import import DELTA_DAYS, WATERMARKS, REPORT, PROCESSED_EXTRACTS
from twinslot.jobs.publishing import roll_back
from twinslot.model import Field, LoadRefused, TableSpec
from twinslot.plans.gate import LoadMarks
from twinslot.store import CommitConflict, Store

FIELDS = (Field("code"), Field("day"))
DOC_SPEC = TableSpec("doc", FIELDS, ("code",), delta_columns=("day",))
UNIT_SPEC = TableSpec("unit", FIELDS, ("code",))
TARGET_SCHEMA = "site_id bigint, code string, day string, _source string, _imported_at timestamp_ntz"
SITES = (1, 2, 3)
STATUS_REPORT = {
    "start": "2026-03-14T22:00",
    "finish": "2026-03-15T02:00+01",
    "status": [{"name": name, "status": "OK"} for name in ("DOC", "UNIT")],
}
INITIAL_ROWS = [(site, "old", None) for site in SITES]


@pytest.fixture
def sources(spark, store):
    initial_df = create_df(
        spark, TARGET_SCHEMA, [(site, "old", None, "manual", None) for site in SITES]
    )
    publish(
        store, ["site_id", "code"], {"blue.doc": initial_df, "blue.unit": initial_df}
    )

    docs = [{"code": "early", "day": "20260307"}, {"code": "old", "day": "20260308"}]
    pages = [page("[{", 2, "UNIT", 29)]
    for site in SITES:
        pages += [
            page(docs, site, "DOC", 10 * site),
            page([{"code": "old", "day": "20260309"}], site, "DOC", 10 * site + 1),
            page([{"code": "dropped"}], site, "UNIT", 10 * site + 2),
            page([{"code": "new"}], site, "UNIT", 10 * site + 3),
        ]
    config = [
        make_table_config(
            site, name, delta="day", setup_status="pending" if site == 3 else "ready"
        )
        for site in SITES
        for name in ("DOC", "UNIT")
    ]
    return {
        "pages": create_input_df(spark, "api_pages", pages),
        "polls": create_input_df(
            spark,
            "status_polls",
            [make_poll(site, STATUS_REPORT, site) for site in SITES],
        ),
        "config": create_input_df(spark, "table_config", config),
        "specs": [DOC_SPEC, UNIT_SPEC],
        "load_time": NOON,
    }


def nightly(store, sources, run_id="night", **options):
    watermarks = LoadMarks("2026-03-08T22:00", "2026-03-09T01:00:00")
    return page_import.create_nightly_run(
        store, run_id, marks=watermarks, **sources, **options
    )


def read_table_rows(store, table_name):
    return rows(store.read(table_name), "site_id", "code", "day")


def test_interrupted_import_publishes_nothing_and_resumes(spark, store, sources):
    initial_version = store.current()
    staged_docs = nightly(store, sources).load(DOC_SPEC)
    assert store.current() == initial_version

    reopened_store = Store(spark, store.root)
    version = nightly(reopened_store, sources).finish()
    assert version.number == initial_version.number + 1
    assert version.table("blue.doc") == staged_docs
    assert staged_docs.parts == initial_version.table("blue.doc").parts
    assert read_table_rows(store, "blue.doc") == to_multiset(
        (1, "old", "20260309"), *INITIAL_ROWS[1:]
    )
    assert read_table_rows(store, "blue.unit") == to_multiset(
        (1, "dropped", None), (1, "new", None), *INITIAL_ROWS
    )
    assert rows(spark.table("public_doc")) == read_table_rows(store, "blue.doc")
    assert rows(store.read(WATERMARKS)) == to_multiset(
        (1, "2026-03-14T22:00", "2026-03-15T01:00:00")
    )
    columns = (
        "site_id",
        "table_name",
        "status",
        "reason",
        "rows_fetched",
        "rows_inserted",
    )
    assert rows(store.read(REPORT), *columns) == to_multiset(
        (1, "DOC", "success", None, 2, 0),
        (1, "UNIT", "success", None, 2, 2),
        (2, "DOC", "failed", None, 0, 0),
        (2, "UNIT", "failed", "unreadable", 0, 0),
        (3, "DOC", "stopped", "not_ready", 0, 0),
        (3, "UNIT", "stopped", "not_ready", 0, 0),
    )
    assert nightly(reopened_store, sources).finish() == version


def test_next_nightly_run_detects_stale_status_report(store, sources):
    first_version = nightly(store, sources, purge=[" Unit"]).finish()
    assert read_table_rows(store, "blue.unit") == to_multiset(
        (1, "new", None), *INITIAL_ROWS[1:]
    )
    nightly(store, sources, "next-night").finish()
    assert rows(store.read(REPORT).where("site_id = 1"), "reason") == to_multiset(
        ("stale",), ("stale",)
    )
    for name in ("blue.doc", "blue.unit", WATERMARKS):
        before_df, after_df = (
            store.read(name, version).where("site_id != 2")
            for version in (first_version, None)
        )
        assert rows(after_df) == rows(before_df)


def test_later_nightly_run_skips_processed_extracts(spark, store, sources):
    first_version = nightly(store, sources, purge=["unit"]).finish()
    later_poll = make_poll(
        9, {**STATUS_REPORT, "start": "2026-03-20T22:00", "finish": "2026-03-21T01:00"}
    )
    nightly(
        store,
        {**sources, "polls": create_input_df(spark, "status_polls", [later_poll])},
        "later",
    ).finish()
    assert rows(
        store.read(REPORT).where("site_id = 1"), "status", "rows_fetched"
    ) == to_multiset(("success", 0), ("success", 0))
    for name in ("blue.unit", DELTA_DAYS):
        before_df, after_df = (
            store.read(name, version).where("site_id = 1")
            for version in (first_version, None)
        )
        assert rows(after_df) == rows(before_df)


def test_failed_site_loads_pending_extracts_on_next_run(store, sources):
    nightly(store, sources).finish()
    processed_df = store.read(PROCESSED_EXTRACTS).where("site_id = 2")
    assert rows(processed_df) == to_multiset((2, "UNIT", 29, "unreadable"))
    nightly(store, sources, "next-night").finish()
    assert rows(
        store.read(REPORT).where("site_id = 2"), "status", "rows_fetched"
    ) == to_multiset(("success", 2), ("success", 2))


def test_late_arriving_extract_loads_without_overwriting_newer_rows(
    spark, store, sources
):
    nightly(store, sources).finish()
    late_page = page(
        [{"code": code, "day": "20260320"} for code in ("old", "late")], 1, "DOC", 5
    )
    sources["pages"] = create_input_df(spark, "api_pages", [late_page])
    nightly(store, sources, "late", force=True).finish()
    assert read_table_rows(store, "blue.doc") == to_multiset(
        (1, "old", "20260309"), (1, "late", "20260320"), *INITIAL_ROWS[1:]
    )


def test_delta_filter_uses_column_configured_per_site(spark, sources, tmp_path):
    fields = (*FIELDS, Field("changed", "timestamp_ntz"))
    records = [
        {"code": "entered", "day": "20260308"},
        {"code": "changed", "day": "20200101", "changed": "2026-03-08"},
    ]
    delta_columns = zip(SITES, ("day", " Changed\t", "code"))
    sources |= {
        "specs": [
            TableSpec("doc", fields, ("code",), delta_columns=("day", "changed"))
        ],
        "pages": create_input_df(
            spark, "api_pages", [page(records, site, "DOC", site) for site in SITES]
        ),
        "config": create_input_df(
            spark,
            "table_config",
            [
                make_table_config(site, "DOC", delta=column)
                for site, column in delta_columns
            ],
        ),
    }
    store = Store(spark, str(tmp_path / "new"))
    nightly(store, sources).finish()
    assert rows(store.read("blue.doc"), "site_id", "code") == to_multiset(
        (1, "entered"), (2, "changed")
    )
    assert rows(store.read(REPORT).where("site_id = 3"), "reason") == to_multiset(
        ("bad_delta",)
    )


def test_rollback_restores_tables_and_allows_reimport(spark, store, sources):
    initial_version = store.current()
    imported_version = nightly(store, sources).finish()
    tables = roll_back(Store(spark, store.root)).tables
    assert {
        name: tables[name] for name in tables if name != REPORT
    } == initial_version.tables
    assert rows(spark.table("public_doc")) == to_multiset(*INITIAL_ROWS)
    nightly(store, sources, "again").finish()
    assert rows(store.read("blue.doc")) == rows(
        store.read("blue.doc", imported_version)
    )
    assert rows(spark.table("public_doc")) == read_table_rows(store, "blue.doc")


def test_import_skips_site_served_from_green(spark, store, sources):
    publish(
        store,
        ["site_id", "code"],
        {"green.doc": create_df(spark, TARGET_SCHEMA, [(1, "older")])},
    )
    roll_back(store)
    nightly(store, sources).finish()
    stopped_df = store.read(REPORT).where("reason = 'served_from_green'")
    assert rows(stopped_df, "site_id", "status") == to_multiset(
        (1, "stopped"), (1, "stopped")
    )


def test_invalid_timestamps_are_not_saved_as_watermarks(spark, store, sources):
    invalid_poll = make_poll(1, {**STATUS_REPORT, "start": "2026", "finish": "n/a"})
    nightly(
        store,
        {**sources, "polls": create_input_df(spark, "status_polls", [invalid_poll])},
    ).finish()
    assert rows(store.read(WATERMARKS)) == to_multiset((1, None, None))


def test_correction_run_fully_loads_only_selected_tables(store, sources):
    initial_version = store.current()
    version = page_import.create_correction_run(
        store, "fix", ["Doc"], **sources
    ).finish()
    assert rows(
        store.read("blue.doc").where("code = 'early'"), "site_id"
    ) == to_multiset((1,), (2,))
    assert version.table("blue.unit") == initial_version.table("blue.unit")
    assert WATERMARKS not in version.tables
    with pytest.raises(ValueError, match="at least one"):
        page_import.create_correction_run(store, "nothing", [], **sources)

    store.revert()
    with pytest.raises(LoadRefused, match="published before"):
        page_import.create_correction_run(store, "fix", ["Doc"], **sources).finish()


def test_first_import_creates_table(spark, sources, tmp_path):
    new_store = Store(spark, str(tmp_path / "new"))
    page_import.create_correction_run(new_store, "first", ["unit"], **sources).finish()
    assert rows(new_store.read("blue.unit"), "code", "_source") == to_multiset(
        ("dropped", "core"), ("new", "core")
    )


def test_delta_day_does_not_advance_for_table_without_pages(store, sources):
    sources["pages"] = sources["pages"].where("table_name != 'DOC'")
    nightly(store, sources).finish()
    assert rows(store.read(WATERMARKS)) == to_multiset(
        (1, "2026-03-14T22:00", "2026-03-15T01:00:00")
    )
    assert rows(store.read(DELTA_DAYS)) == to_multiset((1, "UNIT", "20260314"))


def test_concurrent_table_change_raises_commit_conflict(spark, store, sources):
    page_import.create_correction_run(store, "fix", ["doc"], **sources).load(DOC_SPEC)
    concurrent_version = publish(
        store, ["site_id", "code"], {"blue.doc": create_df(spark, TARGET_SCHEMA, [])}
    )
    with pytest.raises(CommitConflict):
        page_import.create_correction_run(store, "fix", ["doc"], **sources).finish()
    assert store.current() == concurrent_version


def test_row_count_mismatch_blocks_publishing(store, sources):
    initial_version = store.current()
    run = page_import.create_correction_run(store, "fix", ["doc"], **sources)
    (patch,) = run.load(DOC_SPEC).patches
    store.spark.read.parquet(patch.path).limit(1).write.mode("append").parquet(
        patch.path
    )
    with pytest.raises(LoadRefused, match="do not add up"):
        run.finish()
    assert store.current() == initial_version
