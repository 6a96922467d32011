"""Tests for reports on small tables with hand-computed expected results."""

from datetime import timedelta

from tests.helpers import (
    NOON,
    at,
    to_multiset,
    make_table_config,
    create_input_df,
    make_poll,
    rows,
    write_inputs,
)
from twinslot.jobs.monitor import CHANGE_LOG, run_monitor
from twinslot.queries import planning, publication, reports, structures


def make_task_result(result_id, **overrides):
    defaults = {"run_id": 1, "site_id": 1, "job": "import", "table_name": "T"}
    return {
        "result_id": result_id,
        "started_at": at(result_id),
        **defaults,
        **overrides,
    }


def make_catalog_column(schema, table, name="id", **overrides):
    defaults = {"site_id": 1, "ordinal_position": 1, "data_type": "text"}
    return {
        "table_schema": schema,
        "table_name": table,
        "column_name": name,
        **defaults,
        **overrides,
    }


def test_every_failed_task_has_one_cause(spark, tmp_path):
    tasks = [
        make_task_result(1, status="error", error_text=" HTTP 503 on BKPF\nagain"),
        make_task_result(
            2,
            status="error",
            error_text="http 503 \nseen on t",
            run_id=2,
            table_name="t",
        ),
        make_task_result(3, status="error", error_text="Key conflict on connection 3"),
        make_task_result(4, status="Success", error_text="HTTP 404"),
        make_task_result(5),
        make_task_result(6, status="blocked", error_text="\xa0"),
        make_task_result(7, status="error"),
        make_task_result(8, status="success", error_text="timeout"),
        make_task_result(9, status="skipped"),
    ]
    causes_df = reports.failure_causes(
        spark, write_inputs(tmp_path, task_results=tasks)
    )
    assert rows(causes_df.drop("site_id", "job")) == to_multiset(
        ("http 503", True, 2, 2, 1, at(2)),
        ("key conflict", False, 1, 1, 1, at(3)),
        ("http 404", False, 1, 1, 1, at(4)),
        ("killed", False, 1, 1, 1, at(5)),
        ("blocked", False, 1, 1, 1, at(6)),
        ("unknown", False, 1, 1, 1, at(7)),
    )


def test_load_summary_counts_failed_tasks_and_treats_null_as_zero(spark, tmp_path):
    tasks = [
        make_task_result(
            1, status="success", rows_fetched=5, rows_inserted=3, rows_updated=2
        ),
        make_task_result(2, status="error", rows_fetched=1),
        make_task_result(3, job="setup", run_id=2),
    ]
    summary_df = reports.load_summary(spark, write_inputs(tmp_path, task_results=tasks))
    assert rows(summary_df) == to_multiset((1, 1, 2, 1, 6, 3, 2, 0))


def test_volumes_by_day_and_by_table(spark, tmp_path):
    import_times = [NOON, at(1), NOON - timedelta(days=1), None]
    blue_rows = [
        {"site_id": 1, "slot": "blue", "_imported_at": imported_at}
        for imported_at in import_times
    ]
    input_dir = write_inputs(
        tmp_path, bseg=blue_rows, bkpf=[{**blue_rows[0], "slot": "green"}]
    )
    assert rows(reports.daily_volume(spark, input_dir)) == to_multiset(
        (1, "bseg", 1, None, 1),
        (1, "bseg", 2, import_times[0].date(), 2),
        (1, "bseg", 3, import_times[2].date(), 1),
    )
    largest_df = reports.largest_tables(spark, input_dir)
    assert rows(largest_df, "slot", "table_name", "row_count") == to_multiset(
        ("blue", "bseg", 4), ("green", "bkpf", 1)
    )


def test_detects_views_pointing_to_wrong_slot(spark, tmp_path):
    catalog = [
        *(make_catalog_column("blue", table) for table in ("right", "wrong")),
        make_catalog_column("public", "right", view_source="blue.right"),
        make_catalog_column("public", "wrong", view_source="green.wrong"),
    ]
    verdicts_df = publication.verify_published(
        spark, write_inputs(tmp_path, column_catalog=catalog)
    )
    assert rows(verdicts_df) == to_multiset(
        (1, "right", "blue", "right", "ok", False),
        (1, "wrong", "green", "wrong", "wrong", False),
    )


def test_schema_drift_is_reported_per_column(spark, tmp_path):
    table_def = {"def_id": 1, "site_id": 1, "table_name": "ITEM", "fetched_at": NOON}
    input_dir = write_inputs(
        tmp_path,
        table_defs=[{**table_def, "definition": "SAME CLOB, RETYPED INT8, ADDED DATE"}],
        column_catalog=[
            make_catalog_column("blue", "item", name)
            for name in ("same", "retyped", "removed")
        ],
    )
    assert rows(structures.diff_structure(spark, input_dir)) == to_multiset(
        (1, "item", "ADDED", "+", None, "TIMESTAMP"),
        (1, "item", "REMOVED", "-", "TEXT", None),
        (1, "item", "RETYPED", "~", "TEXT", "BIGINT"),
    )


def test_polling_wait_starts_at_first_poll_after_previous_import(spark, tmp_path):
    first_report, second_report = (
        {"finish": f"2026-03-{day}T01:00"} for day in (13, 14)
    )
    polls = [
        make_poll(1, first_report),
        make_poll(2, first_report),
        make_poll(3, None, http_status=503),
        make_poll(7, second_report),
        make_poll(8, {}),
    ]
    waits_df = planning.polling_waits(spark, write_inputs(tmp_path, status_polls=polls))
    assert rows(waits_df) == to_multiset((1, 1, 1, 1, 0, 0), (1, 2, 7, 3, 1, 300))


def test_correction_plan_sets_stop_reason_for_ineligible_sites(spark, tmp_path):
    status_report = {
        "status": [{"name": name, "status": "OK"} for name in ("BKPF", "CSKS")]
    }
    config = [
        make_table_config(1, "BKPF"),
        make_table_config(2, "BKPF", setup_status="blocked"),
        make_table_config(3, "BKPF"),
        make_table_config(4, "OTHER"),
    ]
    polls = [make_poll(site, status_report, site) for site in (1, 2, 4)]
    plan_df = planning.correction_plan(
        spark, write_inputs(tmp_path, table_config=config, status_polls=polls)
    )
    assert rows(
        plan_df.where("table_name = 'BKPF'"), "site_id", "stop_reason"
    ) == to_multiset(
        (1, None), (2, "not_ready"), (3, "missing_tables"), (4, "unknown_table")
    )


def test_late_arriving_poll_is_merged_into_change_log_in_order(spark, store):
    def run_and_read_log(*polls):
        run_monitor(store, create_input_df(spark, "status_polls", polls))
        return rows(store.read(CHANGE_LOG), "poll_id", "change_no", "previous_poll_id")

    state_a = {"state": 1}
    state_b = {"state": 2}
    other_site_row = (9, 1, None)
    assert run_and_read_log(
        make_poll(1, state_a), make_poll(5, state_a), make_poll(9, state_a, 2)
    ) == to_multiset((1, 1, None), other_site_row)
    assert run_and_read_log(
        make_poll(1, state_a), make_poll(3, state_b)
    ) == to_multiset((1, 1, None), (3, 2, 1), (5, 3, 3), other_site_row)
    assert run_and_read_log(make_poll(2, state_b)) == to_multiset(
        (1, 1, None), (2, 2, 1), (5, 3, 3), other_site_row
    )
    assert (6, 4, 5) in run_and_read_log(make_poll(3, state_b), make_poll(6, state_b))
