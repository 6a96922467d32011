"""Test data skew handling: these operators must not process a large group in a single task."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import (
    at,
    to_multiset,
    get_executed_plan,
    create_df,
    create_input_df,
    rows,
)
from twinslot.audit.runs import build_run_reports
from twinslot.audit.volumes import estimate_distinct_keys
from twinslot.operators.hierarchy import compute_subtree_totals
from twinslot.operators.joins import join_group_attributes
from twinslot.operators.lookup import match_trimmed_keys
from twinslot.operators.ordered_groups import OrderedGroups
from twinslot.plans.loads import plan_page_requests
from twinslot.queries.publication import TEMPLATES
from twinslot.store.custom_views import ViewTemplate


def test_split_groups_match_native_window_functions(spark, tiny_blocks):
    rng = random.Random(1)
    records = [
        (
            rng.choice(["hot", "hot", None, f"cold {row_id}"]),
            rng.choice([None, at(1), at(1).replace(microsecond=1), at(2)]),
            row_id,
            rng.choice([None, None, row_id]),
        )
        for row_id in range(400)
    ]
    df = create_df(spark, "grp string, time timestamp_ntz, id int, value int", records)
    groups = OrderedGroups(df, ["grp"], ["time", "id"])
    assert groups.is_split

    window = Window.partitionBy("grp").orderBy("time", "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    is_positive = F.col("value") > 0
    for actual_df, expected_col in [
        (groups.row_number(df, "out"), F.row_number().over(window)),
        (
            groups.running_count(df, "out", is_positive),
            F.count_if(is_positive).over(window),
        ),
        (groups.previous(df, "out", []), F.lag(F.struct("time", "id")).over(window)),
        (
            groups.earlier_max(df, "out", F.col("value")),
            F.max("value").over(preceding_window),
        ),
    ]:
        assert rows(actual_df) == rows(df.withColumn("out", expected_col))


def test_small_groups_are_not_split(spark, tiny_blocks):
    pairs_df = spark.range(2_000).selectExpr("id div 2 AS grp", "id")
    assert not OrderedGroups(pairs_df, ["grp"], ["id"]).is_split


def test_join_group_attributes_allows_aqe_skew_join(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    skewed_df = spark.range(0, 40_000, 1, 8).selectExpr(
        "if(id < 30000, 0, id) AS grp", "id"
    )
    joined_df = join_group_attributes(
        skewed_df, skewed_df.groupBy("grp").count(), ["grp"]
    )
    assert "skew=true" in get_executed_plan(
        joined_df.groupBy("grp").agg(F.max("id"), F.max("count"))
    )


def test_hot_key_lookup_is_spread_across_partitions(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.enabled", False)
    stored_df = spark.range(60_000).selectExpr("1L AS site", "id AS code")
    requests_df = spark.range(60_000).selectExpr(
        "1 AS site", "if(id < 40000, 0, id) AS code", "id"
    )
    matched_df = match_trimmed_keys(stored_df, requests_df, ["site"], ["code"], "id")
    assert rows(matched_df, "id", "code") == rows(requests_df, "id", "code")
    partition_counts_df = (
        matched_df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert partition_counts_df.agg(F.max("count")).first()[0] < 25_000


def test_subtree_totals_match_brute_force_traversal(spark):
    rng = random.Random(2)
    parents_by_site = {
        "random": {node: rng.choice([None, -1, *range(60)]) for node in range(60)},
        "chain": {node: node + 1 for node in range(33)},
        "lasso": {node: node + 1 if node < 35 else 20 for node in range(36)},
        "own parent": {0: 0, 1: 0},
    }
    records, expected = [], Counter()
    for site, parent_of in parents_by_site.items():
        ancestors = {}
        for node in parent_of:
            ancestors[node], current = set(), parent_of[node]
            while current in parent_of and current not in ancestors[node]:
                ancestors[node].add(current)
                current = parent_of[current]
        for node, parent in parent_of.items():
            records.append((site, node, parent, node + 1))
            total = sum(
                other + 1
                for other in parent_of
                if other == node or node in ancestors[other]
            )
            expected[(site, node, total, node in ancestors[node])] += 1
    nodes_df = create_df(
        spark, "site string, id int, parent int, weight bigint", records
    )
    assert (
        rows(compute_subtree_totals(nodes_df, ["site"], "id", "parent", ["weight"]))
        == expected
    )


def test_plans_page_requests_for_large_table(spark):
    row_counts = [("none", 0), ("one", 99), ("many", 1_980_001), ("unknown", None)]
    pages_df = plan_page_requests(
        create_df(spark, "name string, row_count bigint", row_counts)
    )
    totals_df = pages_df.groupBy("name").agg(
        F.count_distinct("page_offset"), F.max("page_no"), F.sum("rows_expected")
    )
    assert rows(totals_df) == to_multiset(
        ("one", 1, 1, 99), ("many", 20_001, 20_001, 1_980_001)
    )


def test_large_run_is_archived_as_single_report(spark):
    task_results = [
        {
            "result_id": n,
            "run_id": min(n, 1),
            "site_id": 1,
            "started_at": at(0),
            "rows_fetched": 1,
        }
        for n in range(10_002)
    ]
    reports_df = build_run_reports(create_input_df(spark, "task_results", task_results))
    assert rows(reports_df, "run_id", "total_tables") == to_multiset(
        (0, 1), (1, 10_001)
    )
    archived_ids_df = reports_df.select(F.explode("tables.result_id"))
    assert rows(archived_ids_df) == Counter((n,) for n in range(10_002))


def test_salted_join_preserves_all_pairs_for_large_company(spark):
    company_exprs = ["1 AS site_id", "'U1' AS bukrs"]
    tables = {
        "csks": spark.range(700).selectExpr(
            *company_exprs, "'K' kokrs", "id kostl", "'9' datbi"
        ),
        "prps": spark.range(5).selectExpr(*company_exprs, "id AS posid"),
    }
    template = ViewTemplate.from_text(
        (TEMPLATES / "a_current_cost_centres.sql").read_text()
    )
    pairs = rows(
        template.rows(spark, tables.get, {"today": "20260315"}), "kostl", "posid"
    )
    assert pairs == Counter(
        (cost_centre, wbs_element)
        for cost_centre in range(700)
        for wbs_element in range(5)
    )


def test_distinct_key_estimate_ignores_duplicates_and_row_order(spark):
    keys_df = spark.range(100_000).selectExpr("1 AS site", "id")
    baseline_estimate, estimate_with_duplicates = (
        estimate_distinct_keys(input_df, ["site"], ["id"]).first().approx_keys
        for input_df in (keys_df, keys_df.union(keys_df).repartition(3))
    )
    assert (
        baseline_estimate
        == estimate_with_duplicates
        == pytest.approx(100_000, rel=0.03)
    )
