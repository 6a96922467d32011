"""Each stream is restarted between input batches. Malformed response bodies are synthetic."""

from tests.helpers import (
    NOON,
    at,
    to_multiset,
    create_df,
    create_input_df,
    page,
    make_poll,
    publish,
    rows,
)
from twinslot.jobs.monitor import CHANGE_LOG, write_changes
from twinslot.model import Field, TableSpec
from twinslot.operators.merge import MergeRule
from twinslot.sources.inputs import SCHEMAS
from twinslot.store import Store
from twinslot.store.public_views import register_public_views
from twinslot.streaming.loads import build_merge_writer, build_page_writer
from twinslot.streaming.monitor import monitor_stream
from twinslot.streaming.sink import commit_batch, read_landing_stream

TARGET_SCHEMA = "site_id bigint, code string, note string, _source string, _imported_at timestamp_ntz"
DELIVERY_SCHEMA = (
    "row_id int, extracted_at timestamp_ntz, site_id bigint, code string, note string"
)
ITEM_SPEC = TableSpec("item", (Field("code"), Field("note")), ("code",))


def run_micro_batches(store, tmp_path, schema, batches, build_writer):
    landing_path = str(tmp_path / "landing")
    for batch in batches:
        create_df(store.spark, schema, batch).write.mode("append").parquet(landing_path)
        stream = read_landing_stream(store.spark, landing_path, schema)
        writer = build_writer(stream, Store(store.spark, store.root))
        writer.trigger(availableNow=True).start().awaitTermination()


def seed_item_table(spark, store):
    target_df = create_df(
        spark, TARGET_SCHEMA, [(1, "a", "stored", None), (1, "z", "stored", "side")]
    )
    publish(store, ["site_id", "code"], {"blue.item": target_df})


def test_late_rows_are_inserted_without_overwriting_newer_rows(spark, store, tmp_path):
    seed_item_table(spark, store)
    batches = [
        [(1, at(5), 1, "a", None), (2, at(5), 1, None, "no key")],
        [(3, at(1), 1, "a", "late"), (4, at(1), 1, "b", "late")],
    ]

    def build_writer(stream, store):
        return build_merge_writer(stream, store, "blue.item", "core", NOON)

    run_micro_batches(store, tmp_path, DELIVERY_SCHEMA, batches, build_writer)
    assert rows(
        store.read("blue.item"), "code", "note", "_source", "_imported_at"
    ) == to_multiset(
        ("a", None, None, NOON),
        ("b", "late", "core", NOON),
        ("z", "stored", "side", None),
    )
    assert rows(store.read("blue.item", store.version(2)), "code") == to_multiset(
        ("a",), ("z",)
    )
    assert rows(store.read("set_aside.blue.item"), "note") == to_multiset(("no key",))
    register_public_views(store)
    assert spark.table("public_item").columns == ["site_id", "code", "note"]


def test_small_micro_batches_do_not_rewrite_table(spark, store, tmp_path):
    seed_item_table(spark, store)
    before = store.current()
    updates_df = create_df(
        spark, DELIVERY_SCHEMA, [(n, at(n), 1, f"k{n % 3}", str(n)) for n in range(20)]
    )
    updates_df.write.option("maxRecordsPerFile", 1).parquet(f"{tmp_path}/landing")
    stream = read_landing_stream(
        spark, f"{tmp_path}/landing", DELIVERY_SCHEMA, files_per_batch=1
    )
    writer = build_merge_writer(stream, store, "blue.item", "core", NOON)
    writer.trigger(availableNow=True).start().awaitTermination()
    after = store.current()
    assert after.number == before.number + 20
    assert after.table("blue.item").parts == before.table("blue.item").parts
    assert rows(store.read("blue.item").where("code LIKE 'k%'"), "note") == to_multiset(
        ("17",), ("18",), ("19",)
    )


def test_partial_updates_apply_in_order_with_keys_cast_to_target_type(
    spark, store, tmp_path
):
    int_key_df = create_df(
        spark, TARGET_SCHEMA.replace("code string", "code int"), [(1, 1, "stored")]
    )
    publish(store, ["site_id", "code"], {"blue.item": int_key_df})
    batches = [
        [(1, at(4), 1, "001", "older"), (2, at(5), 1, "1", "newest")],
        [(3, at(1), 1, "1", "late")],
    ]

    def build_writer(stream, store):
        rule = MergeRule(update_columns=("note",))
        return build_merge_writer(stream, store, "blue.item", "core", rule=rule)

    run_micro_batches(store, tmp_path, DELIVERY_SCHEMA, batches, build_writer)
    assert rows(store.read("blue.item"), "code", "note") == to_multiset((1, "newest"))


def test_page_stream_loads_valid_rows_and_quarantines_invalid_ones(
    spark, store, tmp_path
):
    seed_item_table(spark, store)
    latest_page = page(
        [{"code": "a", "note": "first"}, {"code": "a", "note": "last"}, {}], extract=3
    )
    batches = [
        [latest_page],
        [page([{"code": "a", "note": "late"}]), page("[", extract=2)],
    ]

    def build_writer(stream, store):
        return build_page_writer(stream, store, ITEM_SPEC)

    run_micro_batches(store, tmp_path, SCHEMAS["api_pages"], batches, build_writer)
    assert rows(store.read("blue.item"), "code", "note") == to_multiset(
        ("a", "last"), ("z", "stored")
    )
    quarantined_df = store.read("set_aside.blue.item")
    assert rows(quarantined_df, "extract_id", "fault") == to_multiset(
        (3, "null_key"), (2, "unreadable")
    )


def test_monitor_retains_last_report_per_site_across_restarts(store, tmp_path):
    first_poll = make_poll(1, '{"a":1,"b":{"x":"A","y":2}}')
    batches = [
        [first_poll, make_poll(2, {}, site=2)],
        [make_poll(3, "busy", http_status=503)],
        [
            first_poll,
            make_poll(4, '{ "b":{"y":2,"x":"\\u0041"}, "a":1}'),
            make_poll(5, {"a": None}, site=2),
        ],
        [make_poll(6, {"a": 2}), make_poll(7, first_poll["body"])],
    ]
    run_micro_batches(store, tmp_path, SCHEMAS["status_polls"], batches, monitor_stream)
    assert rows(
        store.read(CHANGE_LOG), "poll_id", "change_no", "previous_poll_id"
    ) == to_multiset((1, 1, None), (2, 1, None), (5, 2, 2), (6, 2, 4), (7, 3, 6))


def test_micro_batch_replay_is_idempotent(spark, store):
    batch_df = create_input_df(spark, "status_polls", [make_poll(1, {})])
    committed = commit_batch(store, "monitor", 0, batch_df, write_changes)
    assert commit_batch(store, "monitor", 0, batch_df, write_changes) == committed
