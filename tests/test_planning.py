"""Tests for status reports, load gating and table schemas. Malformed inputs are synthetic."""

import hashlib

from tests.helpers import (
    at,
    to_multiset,
    make_table_config,
    create_df,
    create_input_df,
    make_poll,
    rows,
)
from twinslot.plans import gate, loads, structure
from twinslot.plans.gate import LoadMarks
from twinslot.sources import definitions
from twinslot.sources.status_reports import get_entries_with_latest_flag


def make_status_report(finish, **statuses):
    entries = [{"name": name, "status": status} for name, status in statuses.items()]
    return {"start": "2026-03-14T22:00", "finish": finish, "status": entries}


def create_table_defs_df(spark, column, values):
    records = [
        {
            "def_id": n,
            "site_id": 1,
            "table_name": "a",
            "fetched_at": at(n),
            column: value,
        }
        for n, value in enumerate(values)
    ]
    return create_input_df(spark, "table_defs", records)


def test_status_entries_apply_defaults_and_keep_last_per_name(spark):
    entries = [
        {"name": "a", "status": "OK", "count": 5},
        {"name": "A", "mode": None},
        {"name": " b", "status": 1, "count": "5", "row_size": 7, "finish": "x"},
        {"name": 5},
        {"name": ""},
        "end",
    ]
    failed_poll = make_poll(3, make_status_report("x", c="OK"), http_status=500)
    polls = [make_poll(1, {"status": entries}), make_poll(2, {}), failed_poll]
    parsed_df = get_entries_with_latest_flag(
        create_input_df(spark, "status_polls", polls)
    ).drop("poll_id", "site_id")
    assert rows(parsed_df) == to_multiset(
        ("A", "UNKNOWN", None, 0, 0, None, False),
        (" B", None, "UNKNOWN", None, 7, "x", False),
    )


def test_gate_verdicts_with_and_without_force(spark):
    fresh_finish = "2026-03-15T01:00Z"
    stale_finish = "2026-03-14T02:00+01:00"
    latest_reports = {
        2: make_status_report("", a="OK"),
        3: make_status_report(stale_finish, a="OK"),
        4: make_status_report(fresh_finish, a="ok"),
        5: make_status_report(fresh_finish, a="OK"),
        6: make_status_report("none", a="OK"),
        7: make_status_report(fresh_finish, a="OK"),
    }
    polls_df = create_input_df(
        spark,
        "status_polls",
        [make_poll(site, body, site) for site, body in latest_reports.items()],
    )
    config_df = create_input_df(
        spark,
        "table_config",
        [
            make_table_config(n, "a", setup_status="blocked" if n == 5 else "other")
            for n in range(1, 8)
        ],
    )
    site_watermarks = [(7, None, "2026-03-15T01:00:00")]
    watermarks = LoadMarks(
        report_finish="2026-03-14T01:00:00",
        sites=create_df(
            spark,
            "site_id bigint, report_start string, report_finish string",
            site_watermarks,
        ),
    )

    def get_verdicts(force):
        verdicts_df = gate.evaluate_latest_reports(
            polls_df, config_df, watermarks, force
        ).orderBy("site_id")
        return [row.verdict for row in verdicts_df.collect()]

    expected = [
        "no_report",
        "unfinished",
        "stale",
        "missing_tables",
        "not_ready",
        "go",
        "stale",
    ]
    assert get_verdicts(force=False) == expected
    assert get_verdicts(force=True) == [
        verdict.replace("stale", "go") for verdict in expected
    ]


def test_older_report_does_not_lower_finish_watermark(spark):
    finish_times = [
        None,
        "0",
        "20260302",
        "20260301",
        "2026-03-02T01:00+01",
        "20260303",
    ]
    polls_df = create_input_df(
        spark,
        "status_polls",
        [
            make_poll(n, make_status_report(finish))
            for n, finish in enumerate(finish_times)
        ],
    )
    decisions = [
        row.decision
        for row in gate.replay_freshness_checks(polls_df).sort("poll_id").collect()
    ]
    assert decisions == ["running", "invalid", "first", "older", "same", "newer"]


def test_plans_full_load_without_watermark(spark):
    polls_df = create_input_df(
        spark, "status_polls", [make_poll(1, make_status_report("", a="OK"))]
    )
    config_df = create_input_df(
        spark, "table_config", [make_table_config(1, "A", delta="day")]
    )
    for watermarks, expected in [
        (LoadMarks(), ("full", None, None)),
        (LoadMarks("2026-03-08T00:30+01:00"), ("delta", "day", "20260308")),
    ]:
        plan_df = loads.plan_table_loads(config_df, polls_df, watermarks)
        assert rows(
            plan_df, "import_type", "delta_column", "delta_from"
        ) == to_multiset(expected)


def test_definitions_split_only_where_parentheses_balance(spark):
    raw_definitions = [
        "a dec(1, 2) ,\n lone,, _source text,b\xa0 x  y",
        "a t((1,2),3),b )u(,c v(,d w",
        None,
    ]
    columns_df = definitions.explode_definition_columns(
        create_table_defs_df(spark, "definition", raw_definitions)
    )
    assert rows(
        columns_df, "def_id", "ordinal", "column_name", "type_original"
    ) == to_multiset(
        (0, 1, "A", "DEC(1, 2)"),
        (0, 2, "B", "X  Y"),
        (1, 1, "A", "T((1,2),3)"),
        (1, 2, "B", ")U("),
        (1, 3, "C", "V(,D W"),
    )


def test_parses_key_payloads(spark):
    expected = {
        " a, b\n": "a, b",
        '" a "': "a",
        '["a", "", null, 1, " b"]': "a, b",
        '{"keys": ["a"]}': "a",
        '{"keys": "a"}': "",
        '["a"': '["a"',
        "1,2": "1,2",
        "404": "",
        None: "",
    }
    parsed_df = definitions.with_parsed_keys(
        create_table_defs_df(spark, "keys_payload", expected)
    ).orderBy("def_id")
    assert [row.keys_csv for row in parsed_df.collect()] == list(expected.values())


def test_fingerprints_are_sha256_of_canonical_schema_strings(spark):
    config_df = create_input_df(
        spark, "table_config", [make_table_config(1, "A", primary_key="Name, ID,")]
    )
    table_defs_df = create_table_defs_df(
        spark, "definition", ["id integer(10), name clob"]
    )
    canonical_strings = (
        "COLUMNS:ID:INTEGER(10),NAME:CLOB|PRIMARY_KEYS:NO_PRIMARY_KEY",
        "COLUMNS:ID:BIGINT,NAME:TEXT|PRIMARY_KEYS:id,name",
    )
    expected = tuple(
        hashlib.sha256(text.encode()).hexdigest() for text in canonical_strings
    )
    fingerprints_df = structure.with_fingerprints(table_defs_df, config_df)
    assert rows(fingerprints_df, *structure.FINGERPRINT_COLUMNS) == to_multiset(
        expected
    )
