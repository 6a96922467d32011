"""Fuzz test the parsers against plain Python reference implementations using synthetic input."""

import json
import random
from collections import Counter

from pyspark.sql import functions as F

from tests.helpers import create_df, create_input_df, page, rows
from twinslot.functions.strict_json import get_json_root, with_parsed_json
from twinslot.model import Field, TableSpec
from twinslot.sources.csv_exports import parse_exports
from twinslot.sources.definitions import parse_declared_columns
from twinslot.sources.json_pages import read_records

PAIR_SPEC = TableSpec("item", (Field("a"), Field("b")), key=("a",))


def random_texts(tokens, token_limit, count=3_000):
    rng = random.Random(7)
    token_lists = (
        rng.choices(tokens, k=rng.randrange(token_limit)) for _ in range(count)
    )
    return sorted(set(map("".join, token_lists)))


def reference_parse_csv(text):
    """Parse CSV text into records, or return None if the quoting is malformed."""
    records = []
    fields = []
    field = ""
    state = "start"
    for position, character in enumerate(text + "\n"):
        if state == "quoted":
            state, field = (
                ("closed", field) if character == '"' else (state, field + character)
            )
        elif character == '"':
            if state == "plain":
                return None
            state, field = "quoted", field + '"' * (state == "closed")
        elif text[position : position + 2] == "\r\n":
            continue
        elif character == ",":
            fields = [*fields, field]
            field = ""
            state = "start"
        elif character == "\n":
            records += [[*fields, field]] if fields or state != "start" else []
            fields, field, state = [], "", "start"
        elif state == "closed":
            return None
        else:
            state, field = "plain", field + character
    return None if state == "quoted" else records


def test_csv_parser_matches_reference(spark):
    tokens = ["x", "\\", ",", ",", '"', '""', '"x,\n"', "\n", "\r\n", "\r", " "]
    bodies = [f"header\n{text}" for text in random_texts(tokens, 8)]
    expected = Counter()
    for extract_id, body in enumerate(bodies):
        records = reference_parse_csv(body)
        if records is None:
            expected[(extract_id, "unreadable", None)] += 1
        for record in (records or [])[1:]:
            values = tuple(field or None for field in record)
            outcome = (None, values) if len(values) == 2 else ("field_count", None)
            expected[(extract_id, *outcome)] += 1

    pages = [
        page(body, extract=extract_id, form="csv")
        for extract_id, body in enumerate(bodies)
    ]
    parsed_df = parse_exports(create_input_df(spark, "api_pages", pages), PAIR_SPEC)
    values = F.when(F.col("fault").isNull(), F.struct("a", "b"))
    assert rows(parsed_df.select("extract_id", "fault", values)) == expected


def test_json_validation_matches_stdlib(spark):
    tokens = [*'{}[],"\\10-.e ', '"a":', '"a"', "null"]
    expected = {}
    for text in random_texts(tokens, 6, count=10_000):
        try:
            json.loads(text)
        except ValueError:
            expected[text] = False
        else:
            expected[text] = True
    parsed_df = with_parsed_json(
        create_df(spark, "body string", [(text,) for text in expected]), "body"
    )
    assert (
        dict(parsed_df.select("body", ~get_json_root().is_absent).collect()) == expected
    )


def test_page_parser_preserves_strings_and_numeric_literals(spark):
    strings = random_texts(
        ['"', "\\", ":", ",", "1.50", "-", "e", "}", "\n", "\N{RECEIPT}"], 6, 500
    )
    numbers = [
        "1.50",
        "-0.0",
        "1E+2",
        "2e-7",
        "0.1234567890123456789012",
        "12345678901234567890",
    ]
    expected = [
        (text, numbers[index % len(numbers)]) for index, text in enumerate(strings)
    ]
    body = ",".join(
        f'{{"A": {json.dumps(text)}, "b": {number}}}' for text, number in expected
    )
    records_df = read_records(
        create_input_df(spark, "api_pages", [page(f"[{body}]")]), PAIR_SPEC
    )
    assert rows(records_df, "a", "b") == Counter(expected)


def test_decimal_formatting_is_preserved_in_single_value_pages(spark):
    rng = random.Random(8)
    numbers = [
        f"{rng.uniform(-1, 1) * 10 ** rng.randrange(-4, 10):.{rng.randrange(9)}f}"
        for _ in range(3_000)
    ]
    pages = [
        page(f'[{{"a":{number}}}]', extract=index)
        for index, number in enumerate(numbers)
    ]
    records_df = read_records(create_input_df(spark, "api_pages", pages), PAIR_SPEC)
    assert rows(records_df, "extract_id", "a") == Counter(enumerate(numbers))


def test_column_definition_parser_matches_reference(spark):
    expected = {}
    for text in random_texts(
        ["a b", "c", ",", ",", "(", ")", "(1,2)", " ", "\n", "\xa0"], 10
    ):
        entries = [""]
        for position, character in enumerate(text):
            if character == "," and text[:position].count("(") == text[:position].count(
                ")"
            ):
                entries.append("")
            else:
                entries[-1] += character
        columns = (tuple(entry.upper().strip().split(maxsplit=1)) for entry in entries)
        expected[text] = [column for column in columns if len(column) == 2]
    definitions_df = create_df(
        spark, "definition string", [(text,) for text in expected]
    )
    assert (
        dict(definitions_df.select("definition", parse_declared_columns()).collect())
        == expected
    )
