"""Tests for the latest record and version count per key under different key distributions."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import at, to_multiset, get_executed_plan, rows, write_inputs
from twinslot.operators import dedupe
from twinslot.queries.quality import dedupe_last_wins

OUTPUT_COLUMNS = ("belnr", "row_id", "sgtxt", "versions")


def make_line_item(row_id, belnr, minute=0, text=None, site=1):
    key = {"site_id": site, "bukrs": "U1", "belnr": belnr, "gjahr": 2026, "buzei": 1}
    extracted_at = None if minute is None else at(minute)
    return {**key, "row_id": row_id, "extracted_at": extracted_at, "sgtxt": text}


@pytest.fixture
def latest(spark, tmp_path):
    return lambda line_items: dedupe_last_wins(
        spark, write_inputs(tmp_path, bseg_feed=line_items)
    )


@pytest.mark.parametrize("frequent", ["false", "true", "belnr IN ('late', 'no id')"])
def test_edge_case_results_are_independent_of_hot_key_selection(
    latest, monkeypatch, frequent
):
    monkeypatch.setattr(
        dedupe, "_is_frequent", lambda *_: F.expr(frequent), raising=False
    )
    line_items = [
        make_line_item(1, "late", 5),
        make_line_item(1, "late", 5),
        make_line_item(2, "late", 1, "older"),
        make_line_item(None, "late", None, "undated"),
        make_line_item(3, "same id", 0, "a"),
        make_line_item(3, "same id", 0, "b"),
        make_line_item(3, ""),
        make_line_item(None, "no id"),
        make_line_item(4, None),
        make_line_item(5, "no site", site=None),
    ]
    assert rows(latest(line_items), *OUTPUT_COLUMNS) == to_multiset(
        ("late", 1, None, 2),
        ("same id", 3, "b", 1),
        ("", 3, None, 1),
        ("no id", None, None, 0),
    )


def test_empty_feed_returns_no_rows(latest):
    assert not rows(latest([]))


def test_mostly_unique_keys_use_single_shuffle(latest):
    plan = get_executed_plan(latest(make_line_item(n, str(n % 90)) for n in range(100)))
    assert "Join" not in plan and plan.count("Exchange") == 1


def test_only_hot_keys_are_aggregated_before_shuffle(latest):
    result = latest(
        make_line_item(n, "hot" if n % 4 == 0 else str(n)) for n in range(100_000)
    )
    assert rows(result, "versions") == {(1,): 75_000, (25_000,): 1}
    plan = get_executed_plan(result)
    assert "Join" in plan and "REPARTITION" in plan


def test_heavily_duplicated_feed_is_aggregated_before_shuffle(latest):
    result = latest(make_line_item(n, str(n % 20)) for n in range(100))
    assert rows(result, *OUTPUT_COLUMNS) == to_multiset(
        *((str(n % 20), n, None, 5) for n in range(80, 100))
    )
    assert "REPARTITION" not in get_executed_plan(result)
