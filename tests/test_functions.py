from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.helpers import create_df
from twinslot.functions import column_types, text, times
from twinslot.functions.conversion import try_cast_field
from twinslot.functions.strict_json import get_json_root, with_parsed_json
from twinslot.model import Field, select_tables


@pytest.fixture
def check(spark):
    """Assert that a column function maps each key of a dict to its value."""

    def assert_mapping(column_fn, expected, input_type="string"):
        input_df = create_df(
            spark, f"value {input_type}", [(value,) for value in expected]
        ).repartition(1)
        assert (
            dict(input_df.select("value", column_fn(F.col("value"))).collect())
            == expected
        )

    return assert_mapping


def test_trims_ascii_and_unicode_whitespace(check):
    check(
        text.trimmed,
        {" \ta b\r\n": "a b", "\xa0a\N{EM SPACE}": "a", "": "", None: None},
    )


def test_parses_key_lists(check):
    check(text.key_names, {"B , a,,B\n": ["b", "a", "b"], " , ": [], "": []})


def test_validates_and_normalizes_table_names(check):
    invalid_cases = dict.fromkeys(
        ["a b", "a.b", "", "a" * 64, "\N{LATIN SMALL LETTER SHARP S}"]
    )
    check(text.checked_table_name, {" z_1\n": "Z_1", "9a": "9A", **invalid_cases})


def test_splits_qualified_names(check):
    check(text.schema_part, {"Blue.A.b": "blue", "a": None, None: None})
    check(text.table_part, {"Blue.A.b": "a.b", "A": "a", None: None})


def test_statement_text_strips_only_trailing_semicolons(check):
    check(text.statement_text, {" x ';' ;; \n": "x ';'", "x ; ;": "x ;", ";\n": ""})


def test_select_tables_ignores_case_and_rejects_unknown_names():
    assert select_tables([" B", "b", ""], ["a", "b"]) == ["b"]
    with pytest.raises(ValueError, match="at least one"):
        select_tables([" "], ["a"])
    with pytest.raises(ValueError, match="unknown tables: c"):
        select_tables(["a", "C"], ["a"])


def test_normalizes_reported_timestamps(check):
    check(
        times.utc_text,
        {
            " 2026-03-08 02:30 ": "2026-03-08T02:30:00",
            "2026-03-09T00:15:01.999999+01": "2026-03-08T23:15:01",
            "2026-03-09T23:45:00-0030": "2026-03-10T00:15:00",
            "2026-03-09T10:00+23:59": "2026-03-08T10:01:00",
            "20240229T10:00Z": "2024-02-29T10:00:00",
            "2026-03-09": "2026-03-09T00:00:00",
            "2026-02-30T10:00:00+01:00": "2026-02-30T10:00:00",
            "2026-03-09T10:00:60ZZ": "2026-03-09T10:00:60",
            "09/03/2026 10:00:00+0100": "09/03/2026T10:00:00",
            "2026-0309": "2026",
            "202603-09": "202603-09",
            "00000000": "00000000",
            None: "",
        },
    )


def test_placeholders_are_not_valid_finish_times(check):
    placeholders = dict.fromkeys(
        [None, " ", "NULL", " undefined", "0", "00000000"], False
    )
    check(times.is_valid_finish, {"soon": True, **placeholders})


def test_delta_day_uses_report_local_date(check):
    check(
        times.day_text,
        {"2026-02-17T23:30:00-05:00": "20260217", " 20260217": "20260217"},
    )


def test_formats_iso_timestamps(check):
    whole_second_ts = datetime(2026, 3, 8, 2, 30)
    fractional_ts = datetime(2026, 3, 8, 2, 30, 0, 120_000)
    expected = {
        whole_second_ts: "2026-03-08T02:30:00",
        fractional_ts: "2026-03-08T02:30:00.120000",
        None: None,
    }
    check(times.iso_text, expected, "timestamp_ntz")


def test_converts_timezone_aware_datetime_to_utc(spark):
    paris_time = datetime(2026, 3, 15, 3, tzinfo=timezone(timedelta(hours=1)))
    assert spark.range(1).select(times.to_utc_ntz(paris_time)).first()[0] == datetime(
        2026, 3, 15, 2
    )


def test_formats_durations(check):
    check(
        times.run_duration_text,
        {0: "0s", 59: "59s", 187: "3m 7s", 93_799: "26h 3m"},
        "bigint",
    )
    batch_durations = {
        0: "0ms",
        1_049: "1.0s",
        1_050: "1.1s",
        59_950: "60.0s",
        3_900_000: "1h5m",
    }
    check(times.batch_duration_text, batch_durations, "bigint")


def test_maps_source_types_to_store_types(check):
    check(
        column_types.store_type,
        {
            "INTEGER(2)": "SMALLINT",
            "INT( 4 )": "INTEGER",
            "INTEGER(99999999999999999999)": "BIGINT",
            "INT(2,1)": "INTEGER",
            "INT (2)": "INT",
            "DEC(13, 2) NOT NULL": "NUMERIC(13, 2)",
            "DATE(8)": "TIMESTAMP",
            "NVARCHAR(3": "VARCHAR",
            "RAW(16)": "RAW(16)",
            "(5)": "TEXT",
        },
    )


def test_type_mapping_can_be_overridden(check):
    check(
        lambda source_type: column_types.store_type(source_type, {"RAW": "BYTEA"}),
        {"RAW(16)": "BYTEA"},
    )
    check(
        lambda source_type: column_types.store_type(source_type, {}), {"CLOB": "CLOB"}
    )


def test_allowed_types(check):
    invalid_cases = dict.fromkeys(
        ["TEXT\n", "CHAR(-1)", "VARCHAR(1,2)", "TEXT; DROP"], False
    )
    check(
        column_types.is_allowed,
        {"NUMERIC( 5 , 2 )": True, "CHAR": True, **invalid_cases},
    )


def test_maps_store_types_to_spark_types(check):
    unsupported_numerics = [
        "NUMERIC",
        "NUMERIC(39)",
        "NUMERIC(2,3)",
        "NUMERIC(99999999999)",
    ]
    check(
        column_types.spark_type,
        {
            "NUMERIC( 05 , 2 )": "decimal(5,2)",
            "NUMERIC(7)": "decimal(7,0)",
            "FLOAT8": "double",
            "UUID": "string",
            **dict.fromkeys(unsupported_numerics, "decimal(38,18)"),
        },
    )


def test_decimal_cast_rounds_half_away_from_zero_and_never_raises(check):
    invalid_cases = dict.fromkeys(
        ["9999.999995", "1e999999999", "", " 1", "1,5", ".5", "01", "NaN"]
    )
    check(
        lambda value: try_cast_field(value, Field("rate", "decimal(9,5)")),
        {
            "-0.000005": Decimal("-0.00001"),
            "1E2": 100,
            "1e-999999999": 0,
            "0e99": 0,
            **invalid_cases,
        },
    )


def test_date_cast_returns_null_for_invalid_dates(check):
    invalid_cases = dict.fromkeys(["2026-02-29", "2026", "2026-1-1", "0000-01-01"])
    check(
        lambda value: try_cast_field(value, Field("day", "timestamp_ntz")),
        {"2024-02-29": datetime(2024, 2, 29), **invalid_cases},
    )


def test_json_parsing_rejects_malformed_input(spark):
    # Synthetic, deliberately malformed JSON.
    malformed = [
        '{"a":1} x',
        '{"a":1}{}',
        "1,2",
        '{"a":1}]',
        '{"a":',
        "{'a':1}",
        "[NaN]",
        "",
        None,
    ]
    valid = {' {"b":1, "a":"\\u0041", "b":[2]}\n': '{"a":"A","b":[2]}', "null": "null"}
    json_df = with_parsed_json(
        create_df(spark, "body string", [(body,) for body in [*malformed, *valid]]),
        "body",
    )
    parsed = dict(json_df.select("body", get_json_root().canonical_text).collect())
    assert parsed == {**dict.fromkeys(malformed), **valid}


def test_json_accessors_distinguish_types(spark):
    expected = {
        '{"a":7}': (None, 7, False),
        '{"a":"7"}': ("7", None, False),
        '{"a":7.0}': (None, None, False),
        '{"a":9223372036854775808}': (None, None, False),
        '{"a":true}': (None, None, False),
        '{"a":["7"]}': (None, None, False),
        '{"a":null}': (None, None, False),
        '{"A":7}': (None, None, True),
    }
    member = get_json_root()["a"]
    json_df = with_parsed_json(
        create_df(spark, "body string", [(body,) for body in expected]), "body"
    )
    result_df = json_df.select(
        "body", F.struct(member.string, member.integer, member.is_absent)
    )
    assert {body: tuple(values) for body, values in result_df.collect()} == expected
