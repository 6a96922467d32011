"""Tests for the built-in queries against generated datasets."""

import csv
import io
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.helpers import assert_equals_sql, rows
from twinslot.audit.runs import LOAD_JOBS
from twinslot.queries import (
    imports,
    landing,
    merges,
    planning,
    publication,
    quality,
    reports,
    statements,
    structures,
)
from twinslot.sources.inputs import Inputs

MODULES = (
    imports,
    landing,
    merges,
    planning,
    publication,
    quality,
    reports,
    structures,
)


def query(name):
    (query_fn,) = (getattr(module, name) for module in MODULES if hasattr(module, name))
    return query_fn


@pytest.fixture
def folder(data_root):
    return data_root / "sf0.01"


@pytest.fixture
def inputs(spark, folder):
    return Inputs(spark, str(folder))


@pytest.mark.parametrize(
    "name",
    [
        "config_listing",
        "duplicate_rows",
        "export_ordered_pages",
        "fingerprint_drift",
        "polling_waits",
        "status_monitor",
    ],
)
def test_query_matches_reference_sql_when_groups_are_split(
    spark, folder, tiny_blocks, name
):
    assert_equals_sql(
        query(name)(spark, str(folder)), statements.load_statement(name), folder
    )


def test_csv_export_parsing_matches_python_strict_reader(spark, inputs):
    files = inputs.table("api_pages").where("body_format = 'csv'").distinct().collect()
    expected_rows = Counter()
    expected_errors = Counter()
    for file in files:
        extract_key = (file.site_id, file.extract_id)
        try:
            records = [
                *filter(
                    None, csv.reader(io.StringIO(file.body, newline=""), strict=True)
                )
            ]
        except csv.Error:
            records = None
        if records is None or file.body is None:
            expected_errors[(*extract_key, None, "unreadable")] += 1
            continue
        for record_number, record in enumerate(records[1:], start=1):
            if len(record) == 6:
                expected_rows[(*extract_key, *(field or None for field in record))] += 1
            else:
                expected_errors[(*extract_key, record_number, "field_count")] += 1
    assert rows(landing.read_csv_export(spark, inputs.folder)) == expected_rows
    assert rows(landing.csv_export_faults(spark, inputs.folder)) == expected_errors


def test_invalid_template_does_not_block_other_views(spark, inputs):
    outcomes = (
        publication.refresh_custom_views(spark, inputs.folder)
        .orderBy("position")
        .collect()
    )
    cost_centres_df = publication.view_current_cost_centres(spark, inputs.folder)
    spend_df = publication.view_spend_by_profit_centre(spark, inputs.folder)
    assert [(row.file_name, row.status, row.row_count) for row in outcomes] == [
        ("a_current_cost_centres.sql", "ok", cost_centres_df.count()),
        ("b_broken.sql", "ko", None),
        ("c_spend_by_profit_centre.sql", "ok", spend_df.count()),
    ]
    assert [bool(row.error_text) for row in outcomes] == [False, True, False]
    assert rows(spark.table("spend_by_profit_centre")) == rows(spend_df)


def test_approx_key_counts_are_within_tolerance(spark, data_root):
    inputs = Inputs(spark, str(data_root / "sf0.1"))
    exact_df = spark.sql(
        "SELECT site_id, origin, count(*) AS n, count(DISTINCT bukrs, belnr, gjahr, buzei) AS keys "
        "FROM {feed} GROUP BY ALL",
        feed=inputs.table("bseg_feed"),
    )
    approx_df = reports.approx_feed_key_counts(spark, inputs.folder)
    for row in exact_df.join(approx_df, ["site_id", "origin"], "full").collect():
        assert row.rows_delivered == row.n
        assert abs(row.approx_keys - row["keys"]) <= 0.03 * row["keys"]


def test_percentile_rank_error_is_within_tolerance(spark, inputs):
    durations_by_table = defaultdict(list)
    for task in inputs.table("task_results").collect():
        for duration in task.batch_ms or () if task.job in LOAD_JOBS else ():
            if duration is not None:
                durations_by_table[task.table_name.upper()].append(duration)
    result = reports.batch_duration_percentiles(spark, inputs.folder).collect()
    assert {row.table_name for row in result} == set(durations_by_table)
    for row in result:
        durations = sorted(durations_by_table[row.table_name])
        assert (row.batch_count, row.max_ms) == (len(durations), durations[-1])
        for quantile, estimate in (
            (0.5, row.p50_ms),
            (0.95, row.p95_ms),
            (0.99, row.p99_ms),
        ):
            assert bisect_left(durations, estimate) / len(durations) <= quantile + 0.005
            assert (
                bisect_right(durations, estimate) / len(durations) >= quantile - 0.005
            )


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_duration_model_mae_is_within_tolerance_of_linear_baseline(
    spark, data_root, size
):
    inputs = Inputs(spark, str(data_root / size))
    tasks_pdf = (
        inputs.table("task_results").drop("batch_ms").toPandas().set_index("result_id")
    )
    loads_pdf = tasks_pdf[
        tasks_pdf.job.isin(LOAD_JOBS) & (tasks_pdf.status == "success")
    ]
    loads_pdf = loads_pdf.dropna(subset=["finished_at", "rows_fetched"])
    seconds = (loads_pdf.finished_at - loads_pdf.started_at).dt.total_seconds()
    is_train = loads_pdf.started_at < reports.TRAINING_CUTOFF
    coefficients = np.polyfit(loads_pdf.rows_fetched[is_train], seconds[is_train], 1)
    baseline_mae = np.abs(
        np.polyval(coefficients, loads_pdf.rows_fetched[~is_train]) - seconds[~is_train]
    ).mean()

    holdout_pdf = (
        reports.load_duration_model(spark, inputs.folder)
        .toPandas()
        .set_index("result_id")
    )
    assert sorted(holdout_pdf.index) == sorted(loads_pdf.index[~is_train])
    assert np.allclose(holdout_pdf.actual_seconds, seconds[holdout_pdf.index])
    assert (holdout_pdf.over_limit == (holdout_pdf.predicted_seconds > 1800)).all()
    assert (
        holdout_pdf.predicted_seconds - holdout_pdf.actual_seconds
    ).abs().mean() <= 1.05 * baseline_mae
