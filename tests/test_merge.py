"""Test the merge operators against a row-by-row reference implementation in plain Python."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.helpers import to_multiset, get_executed_plan, create_df, rows
from twinslot.operators import backlog, dedupe
from twinslot.operators.backlog import replay_counts
from twinslot.operators.merge import (
    ACTION,
    MergeRule,
    build_change_feed,
    merge,
    merge_sequentially,
    get_affected_rows,
)

SCHEMA = "id int, a string, b string, seq int, _source string"
COLUMNS = ["id", "a", "b", "seq", "_source"]
RULES = [
    MergeRule(),
    MergeRule(protected_source="core"),
    MergeRule(keep_columns=(), protected_source="core"),
    MergeRule(update_columns=("a",)),
    MergeRule(update_columns=("b",), insert_new=False),
    MergeRule(null_keeps=True, insert_new=False),
    MergeRule(sequence_column="seq"),
]


def random_table(seed):
    rng = random.Random(seed)
    strings = [None, "", "x", "X "]
    seq_values = [None, 1, 2]
    sources = [None, "core", "side"]
    return {
        key: dict(
            zip(
                COLUMNS,
                [key, *map(rng.choice, (strings, strings, seq_values, sources))],
            )
        )
        for key in rng.sample(range(120), 80)
    }


def reference_merge(target, incoming, rule):
    target = {key: dict(row) for key, row in target.items()}
    for key, incoming_row in incoming.items():
        target_row = target.get(key)
        if target_row is None:
            if rule.insert_new:
                target[key] = incoming_row
            continue
        if rule.protected_source and target_row["_source"] in (
            None,
            rule.protected_source,
        ):
            continue
        if rule.sequence_column and (incoming_row["seq"] or 0) < (
            target_row["seq"] or 0
        ):
            continue
        for column in set(rule.update_columns or COLUMNS) - set(rule.keep_columns):
            if incoming_row[column] is not None or not rule.null_keeps:
                target_row[column] = incoming_row[column]
    return target


def table_to_multiset(table):
    return Counter(tuple(row.values()) for row in table.values())


@pytest.mark.parametrize("rule", RULES)
def test_merge_matches_reference_and_is_idempotent(spark, rule):
    target = random_table(1)
    incoming = random_table(2)
    target_df, incoming_df = (
        create_df(spark, SCHEMA, table.values()) for table in (target, incoming)
    )
    expected = table_to_multiset(reference_merge(target, incoming, rule))

    merged_df = merge(target_df, incoming_df, ["id"], rule)
    assert rows(merged_df, *COLUMNS) == expected
    assert (
        rows(merge(merged_df.drop(ACTION), incoming_df, ["id"], rule), *COLUMNS)
        == expected
    )
    upserted_df = merged_df.where("_action IN ('insert', 'update')")
    affected_df = get_affected_rows(target_df, incoming_df, ["id"], rule)
    assert rows(affected_df.where("_action != 'skipped'")) == rows(upserted_df)
    assert rows(affected_df, "id") == rows(incoming_df, "id")


@pytest.mark.parametrize("rules", [RULES[:2], [RULES[5], RULES[6], RULES[2]]])
def test_merge_sequentially_matches_successive_reference_merges(spark, rules):
    expected = target = random_table(0)
    steps = []
    for seed, rule in enumerate(rules, start=1):
        expected = reference_merge(expected, random_table(seed), rule)
        steps.append((create_df(spark, SCHEMA, random_table(seed).values()), rule))
    merged_df = merge_sequentially(
        create_df(spark, SCHEMA, target.values()), steps, ["id"]
    )
    assert rows(merged_df, *COLUMNS) == table_to_multiset(expected)


def test_change_feed_labels_rows_with_action(spark):
    schema = "id int, a string, _source string"
    target_rows = [
        (1, None, "side"),
        (2, None, "side"),
        (3, "x", "core"),
        (4, "x", None),
        (9, "", None),
    ]
    incoming_rows = [(1, None), (2, ""), (3, "y"), (4, "y"), (5, "y")]
    change_feed_df = build_change_feed(
        create_df(spark, schema, target_rows),
        create_df(spark, schema, incoming_rows),
        ["id"],
        ["a"],
        RULES[1],
    )
    assert rows(change_feed_df, "id", ACTION) == to_multiset(
        (1, "unchanged"), (2, "update"), (3, "skipped"), (4, "skipped"), (5, "insert")
    )


def test_merge_rejects_empty_key_and_unknown_columns(spark):
    empty_df = create_df(spark, SCHEMA, [])
    with pytest.raises(ValueError, match="without a key"):
        merge(empty_df, empty_df, [])
    with pytest.raises(ValueError, match="unknown columns"):
        merge(empty_df, empty_df, ["id"], MergeRule(update_columns=("c",)))


def test_deduplication_and_join_share_one_delivery_shuffle(spark):
    target_df, delivery_df = (
        create_df(spark, SCHEMA, random_table(seed).values()) for seed in (1, 2)
    )
    plan = get_executed_plan(
        merge(target_df, dedupe.last_per_key(delivery_df, ["id"], ["seq"]), ["id"])
    )
    assert plan.count("Exchange hashpartitioning") == 2


def test_deduplication_selects_whole_rows_or_last_non_null_values(spark):
    updates_df = create_df(
        spark,
        "id int, seq int, a string, b string",
        [(1, 2, "", None), (1, 3, None, None), (1, 3, None, None), (1, 1, "x", "y")],
    )
    assert rows(dedupe.last_per_key(updates_df, ["id"], ["seq"])) == to_multiset(
        (1, 3, None, None)
    )
    assert rows(dedupe.first_per_key(updates_df, ["id"], ["seq"])) == to_multiset(
        (1, 1, "x", "y")
    )
    assert rows(dedupe.last_values_per_key(updates_df, ["id"], ["seq"])) == to_multiset(
        (1, 3, "", "y")
    )


def test_backlog_counts_match_sequential_replay(spark):
    rng = random.Random(3)
    source_by_key = {
        key: rng.choice([None, "core", "side", "manual"]) for key in range(10)
    }
    backlog_rows = [
        (row_id, rng.randrange(5), rng.choice(["core", "side"]), key)
        for row_id, key in enumerate(rng.choices([None, *range(25)], k=150))
    ]
    target_df = create_df(spark, "id int, _source string", source_by_key.items())
    backlog_df = create_df(
        spark,
        "row_id int, day int, origin string, id int",
        backlog_rows + backlog_rows[:30],
    )

    expected = Counter()
    for load in sorted({row[1:3] for row in backlog_rows}):
        keys = [row[3] for row in backlog_rows if row[1:3] == load]
        actions = Counter()
        for key in set(keys) - {None}:
            if key not in source_by_key:
                source_by_key[key] = load[1]
                actions["insert"] += 1
            elif load[1] != "core" and source_by_key[key] in (None, "core"):
                actions["skip"] += 1
            else:
                actions["update"] += 1
        rejected_count = keys.count(None)
        counts = (
            len(keys),
            rejected_count,
            len(keys) - rejected_count - actions.total(),
        )
        expected[
            (*load, *counts, actions["insert"], actions["update"], actions["skip"])
        ] += 1
    assert (
        rows(replay_counts(target_df, backlog_df, ["id"], ["day", "origin"], "core"))
        == expected
    )


@pytest.mark.parametrize("hot", ["false", "true", "id <=> 1 OR id IS NULL"])
def test_backlog_edge_case_counts_are_independent_of_hot_keys(spark, monkeypatch, hot):
    monkeypatch.setattr(backlog, "is_hot_key", lambda *_: F.expr(hot), raising=False)
    target_df = create_df(
        spark, "id int, _source string", [(None, "core"), (3, "side"), (3, "side")]
    )
    backlog_rows = [
        (None, 1, "core", 1),
        (1, 2, "side", 1),
        (1, 2, "side", 1),
        (None, 2, "side", 1),
        (1, 2, "side", 2),
        (2, 2, "side", None),
        (3, None, None, 2),
        (4, 3, "side", 3),
    ]
    backlog_df = create_df(
        spark, "row_id int, day int, origin string, id int", backlog_rows
    )
    assert rows(
        replay_counts(target_df, backlog_df, ["id"], ["day", "origin"], "core")
    ) == to_multiset(
        (None, None, 1, 0, 0, 1, 0, 0),
        # A row with a null row_id is not counted as fetched or inserted.
        (1, "core", 0, 0, -1, 0, 1, 0),
        (2, "side", 3, 1, 0, 1, 0, 1),
        # A key that appears twice in the target is counted twice.
        (3, "side", 2, 0, 0, 0, 2, 0),
    )


def test_empty_backlog_returns_no_counts(spark):
    target_df = create_df(spark, "id int, _source string", [(1, "core")])
    backlog_df = create_df(spark, "row_id int, origin string, id int", [])
    assert not rows(replay_counts(target_df, backlog_df, ["id"], ["origin"], "core"))


def test_backlog_is_shuffled_and_sorted_once(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    target_df = spark.range(50).selectExpr("id", "'core' AS _source")
    backlog_df = spark.range(300).selectExpr(
        "id row_id", "id % 7 day", "'side' origin", "id % 90 id"
    )
    plan = get_executed_plan(
        replay_counts(target_df, backlog_df, ["id"], ["day", "origin"], "core")
    )
    # The target keys add one shuffle and one sort; the per-load totals add another shuffle.
    assert (plan.count("Exchange hashpartitioning"), plan.count("Sort [")) == (3, 2)


def test_backlog_hot_key_uses_partial_aggregation(spark):
    target_df = create_df(spark, "id bigint, _source string", [(0, "core")])
    backlog_df = spark.range(60_000).selectExpr(
        "id AS row_id",
        "id % 2 AS day",
        "'side' AS origin",
        "if(id < 40000, 0, id) AS id",
    )
    counts_df = replay_counts(target_df, backlog_df, ["id"], ["day", "origin"], "core")
    assert rows(counts_df) == to_multiset(
        *((day, "side", 30_000, 0, 19_999, 10_000, 0, 1) for day in (0, 1))
    )
    assert "partial_count(distinct" in get_executed_plan(counts_df)
