"""Test reading and writing pages. The malformed page bodies are synthetic."""

import gzip
import json
import random
from collections import Counter
from decimal import Decimal

import pytest

from tests.helpers import NOON, to_multiset, create_df, create_input_df, page, rows
from twinslot.model import Field, TableSpec
from twinslot.sources.csv_exports import (
    parse_export_files,
    parse_exports,
    read_export_files,
    read_exports,
)
from twinslot.sources.extracts import judge_extracts
from twinslot.sources.json_pages import parse_pages, read_records, unreadable_pages
from twinslot.sources.landed_files import read_pages
from twinslot.sources.page_chains import check_pagination
from twinslot.sources.page_export import paginate, explode_pages, write_json_lines

ITEM_SPEC = TableSpec(
    "item",
    (Field("code", max_length=2), Field("amount", "decimal(30,2)"), Field("note")),
    key=("code",),
)


def create_pages_df(spark, bodies, **page_options):
    pages = [
        page(body, extract=extract_id, **page_options)
        for extract_id, body in enumerate(bodies)
    ]
    return create_input_df(spark, "api_pages", pages + pages[:1])


def test_reads_array_and_envelope_pages(spark):
    pages_df = create_pages_df(
        spark,
        [
            [{"code": "a"}, {"code": "b"}],
            {"data": {"row": [{"code": "c"}]}},
            {"data": {"row": {"code": "d"}}},
            '{"data":{"row":[{"code":"x"}],"row":[7,{"code":"e"}]}}',
            {"data": {"row": {}}},
            {"data": {"row": '[{"code":"x"}]'}},
            {"data": {}},
            [],
        ],
    )
    assert rows(
        read_records(pages_df, ITEM_SPEC), "extract_id", "row_index", "code"
    ) == to_multiset(
        (0, 0, "a"), (0, 1, "b"), (1, 0, "c"), (2, 0, "d"), (3, 0, None), (3, 1, "e")
    )
    assert unreadable_pages(pages_df).isEmpty()


def test_duplicate_envelope_key_uses_last_value_regardless_of_first(spark):
    bodies = [
        '{"data":{"row":"","row":[{"code":"a"}]}}',
        '{"data":1,"data":{"row":{"code":"b"}}}',
    ]
    assert rows(
        read_records(create_pages_df(spark, bodies), ITEM_SPEC), "code"
    ) == to_multiset(("a",), ("b",))


def test_malformed_or_unsupported_bodies_are_unreadable(spark):
    bodies = [
        None,
        "",
        "<html>",
        '[{"code":"a"}',
        '[{"code":"a"}] x',
        {"data": []},
        {},
        '"[]"',
    ]
    pages_df = create_pages_df(spark, bodies)
    assert read_records(pages_df, ITEM_SPEC).isEmpty()
    assert unreadable_pages(pages_df).count() == len(bodies)
    unreadable_df = read_records(pages_df, ITEM_SPEC, keep_unreadable=True)
    assert rows(unreadable_df, "fault") == Counter({("unreadable",): len(bodies)})


def test_fields_match_case_insensitively_and_faults_are_reported(spark):
    expected = {
        '{"code":"x","CODE":"y","Code":"z","other":1}': ("z", None, None, None),
        '{"code":"x","CODE":null}': (None, None, None, "null_key"),
        '{"code":12,"note":{"a": [true]}}': ("12", None, '{"a":[true]}', None),
        '{"code":"a","note":12345678.50}': ("a", None, "12345678.50", None),
        '{"code":"a","note":[1e3,"1.0"]}': ("a", None, '[1e3,"1.0"]', None),
        '{"code":"a","note":"\\":1.0,"}': ("a", None, '":1.0,', None),
        '{"code":"abc","amount":""}': ("abc", None, None, "bad_value"),
        '{"code":"abc","amount":"1.005"}': ("abc", Decimal("1.01"), None, "too_long"),
        '{"code":"a","amount":1234567890123456789.01}': (
            "a",
            Decimal("1234567890123456789.01"),
            None,
            None,
        ),
        '"{\\"code\\":\\"a\\"}"': (None, None, None, "null_key"),
    }
    records_df = read_records(
        create_pages_df(spark, [f"[{record}]" for record in expected]), ITEM_SPEC
    )
    actual = (
        records_df.orderBy("extract_id").select(*ITEM_SPEC.columns, "fault").collect()
    )
    assert list(map(tuple, actual)) == list(expected.values())


@pytest.mark.parametrize("span", [1, 5, 100_000])
def test_pagination_check_matches_sequential_traversal(spark, span):
    rng = random.Random(4)
    pages, expected = [], Counter()
    for extract_id in range(60):
        offsets = rng.sample(range(-2, 25), 25)
        row_counts = {
            offset: rng.choice([None, 1, *[2, 3, 7] * 6]) for offset in offsets
        }
        for offset, count in row_counts.items():
            body = "cut off" if count is None else [{}] * count
            pages.append(page(body, extract=extract_id, offset=offset, size=2))
        offset, visited_counts, outcome = 0, [], None
        while outcome is None:
            if row_counts.get(offset) is None:
                outcome = "unreadable" if offset in row_counts else "gap"
                continue
            visited_counts.append(row_counts[offset])
            if row_counts[offset] < 2:
                outcome = "complete"
            else:
                offset += row_counts[offset]
        expected[
            (extract_id, outcome, offset, len(visited_counts), sum(visited_counts), 25)
        ] += 1

    pagination_df = check_pagination(
        create_input_df(spark, "api_pages", pages + pages[::7]), span
    )
    assert (
        rows(pagination_df.drop("site_id", "table_name", "unreadable_pages"))
        == expected
    )
    assert {outcome for _, outcome, *_ in expected} == {"complete", "gap", "unreadable"}


def test_extract_validation_results(spark):
    record = {"code": "a"}
    expected = [
        ("[", "unreadable"),
        ({"data": {"count": 2, "top": 1, "row": [record]}}, "incomplete"),
        ({"data": {"count": "2", "top": 1, "row": [record]}}, "ok"),
        ({"data": {"count": 2, "top": "1", "row": [record]}}, "ok"),
        ([record, record, {}], "bad_rows"),
        ([record, {"code": "a\t"}], "duplicates"),
        ([record, {"code": "A"}], "ok"),
        ([], "ok"),
    ]
    pages_df = create_pages_df(spark, [body for body, _ in expected])
    results_df = judge_extracts({ITEM_SPEC: parse_pages(pages_df, ITEM_SPEC)}).orderBy(
        "extract_id"
    )
    assert [row.verdict for row in results_df.collect()] == [
        verdict for _, verdict in expected
    ]


def test_csv_quoting(spark):
    body = '\n"a\nheader",b\r\n\r\nx,1,"one, ""two""\r\nthree"\r\n"",, a\\\rb \nx,1\nx,1,,\nx,y,'
    parsed_df = parse_exports(create_pages_df(spark, [body], form="csv"), ITEM_SPEC)
    assert rows(parsed_df.where("fault IS NULL"), *ITEM_SPEC.columns) == to_multiset(
        ("x", 1, 'one, "two"\r\nthree'), (None, None, " a\\\rb ")
    )
    assert rows(
        parsed_df.where("fault IS NOT NULL"), "record_no", "fault"
    ) == to_multiset((3, "field_count"), (4, "field_count"), (5, "bad_value"))


def test_malformed_quotes_reject_entire_csv_file(spark):
    bodies = [
        None,
        *(f"h\nx,1,fine\nx,1,{field}" for field in ('"open', 'a"b', '"a"b', ' "a"')),
    ]
    parsed_df = parse_exports(create_pages_df(spark, bodies, form="csv"), ITEM_SPEC)
    assert rows(parsed_df, "extract_id", "fault") == Counter(
        (n, "unreadable") for n in range(5)
    )


def test_large_csv_file_is_read_without_truncation(spark):
    body = "h\n" + "x,1,plain\n" * 50_000 + 'x,1,"' + 'a""' * 50_000 + '"'
    records_df = read_exports(create_pages_df(spark, [body], form="csv"), ITEM_SPEC)
    assert rows(records_df.selectExpr("length(note)")) == Counter(
        {(5,): 50_000, (100_000,): 1}
    )


def test_pages_are_read_from_plain_and_compressed_files(spark, tmp_path, caplog):
    files = {
        "3/ITEM/7/0-2.json": b'[{"code":"a"},\n{"code":"b"}]',
        "3/ITEM/7/2-2.json.gz": gzip.compress(b'[{"code":"c"}]'),
        "3/ITEM/7/4-2.json.part": b"[",
        "5/ITEM/6/0-2.json.gz": gzip.compress(b'[{"code":"cut off"}]')[:20],
        "6/ITEM/5/0-2.json": b"",
        "3/ITEM/8/0-0.csv": "h\nd,1,caf\xe9\n".encode(),
        "4/ITEM/9/0-0.csv.gz": gzip.compress("h\nd,1,caf\xe9\n".encode()),
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    pages_df = read_pages(spark, "files", str(tmp_path))
    pagination_results = rows(
        check_pagination(pages_df), "site_id", "outcome", "rows_read"
    )
    assert pagination_results == to_multiset(
        (3, "complete", 3), (5, "unreadable", 0), (6, "unreadable", 0)
    )
    assert "4-2.json.part" in caplog.text
    assert rows(read_records(pages_df, ITEM_SPEC), "code") == to_multiset(
        ("a",), ("b",), ("c",)
    )
    exports_df = read_export_files(spark, str(tmp_path), ITEM_SPEC)
    assert rows(exports_df, "site_id", "note") == to_multiset(
        (3, "caf\xe9"), (4, "caf\xe9")
    )
    with pytest.raises(ValueError, match="unknown page layout"):
        read_pages(spark, "tape", str(tmp_path))


def test_csv_exports_parse_identically_from_files_and_table(spark, tmp_path):
    bodies = [
        '\n"a\nheader",b\r\n\r\nx,1,"one, ""two""\r\nthree"\r\n"",, a\\\rb \nx,1\nx,y,',
        *(
            f"h\nx,1,fine\nx,1,{field}"
            for field in ('"open', 'a"b', '"a"b', ' "a"', "end\r")
        ),
    ]
    files = {
        f"1/ITEM/{extract_id}/0-0.csv": body.encode()
        for extract_id, body in enumerate(bodies)
    }
    files |= {
        "ITEM.csv": b"h",
        "2/ITEM/9/0-0.csv.gz": gzip.compress(b"h\nx,1,cut off\n" * 9)[:25],
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    parsed_df = parse_export_files(spark, str(tmp_path), ITEM_SPEC)
    expected_df = parse_exports(create_pages_df(spark, bodies, form="csv"), ITEM_SPEC)
    assert rows(parsed_df.where("site_id = 1").drop("path")) == rows(expected_df)
    invalid_files_df = parsed_df.where("site_id IS DISTINCT FROM 1").selectExpr(
        "fault", "right(path, 8)"
    )
    assert rows(invalid_files_df) == to_multiset(
        ("unreadable", None), ("misnamed", "ITEM.csv")
    )


def test_strings_containing_number_sentinel_are_preserved(spark):
    notes = ["a\uffff1.5", "\uffff!", "\\uffff", "\\\uffff1e3"]
    records = [{"note": note} for note in notes]
    json_bodies = (json.dumps(records, ensure_ascii=escape) for escape in (True, False))
    pages_df = create_pages_df(
        spark, [f'{body[:-1]}, {{"note": 1.50}}]' for body in json_bodies]
    )
    assert rows(read_records(pages_df, ITEM_SPEC), "note") == Counter(
        {(note,): 2 for note in [*notes, "1.50"]}
    )


@pytest.mark.parametrize("key", [["id"], []])
def test_exported_pages_round_trip(spark, tmp_path, key):
    timestamp = NOON.replace(microsecond=7)
    records = [
        (1, 10, None, timestamp),
        (1, 9, '"\\\n', None),
        (1, 11, "", timestamp),
        (2, 1, "\xe9", timestamp),
    ]
    df = create_df(
        spark, "site_id int, id int, note string, time timestamp_ntz", records
    )
    pages_df = write_json_lines(paginate(df, key, page_size=2), f"{tmp_path}/pages")
    assert rows(explode_pages(pages_df), *df.columns) == to_multiset(*records)
    assert rows(
        explode_pages(pages_df), "id", "page_offset", "row_index"
    ) == to_multiset((9, 0, 0), (10, 0, 1), (11, 2, 0), (1, 0, 0))
