import base64
import gzip
import hashlib
import io
import random
from collections import Counter
from datetime import datetime, timedelta, timezone
from itertools import chain
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import to_multiset, create_df, rows
from tests.llm.corpus import drop_null_ids, random_text
from twinslot.llm import queries, warc
from twinslot.llm.warc import loser_tree, records

PAGE_SCHEMA = "page_id long, url string, html string, fetched timestamp, content string, original string"
# Falls in the ambiguous hour at the end of DST in the test time zone.
START = datetime(2026, 11, 1, 5, 30, tzinfo=timezone.utc)
# Synthetic pages, including one whose payload mimics a WARC record boundary.
EDGE_CASE_PAGES = [
    (1, "http://a.example/", "same", START),
    (9, "http://b.example/", "same", START),
    (9, "http://b.example/", "same", START),
    (2, None, None, None),
    (-3, "", "", START),
    (
        4,
        "http://c.example/\xe9 \r\nX: y",
        "\xe9\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
        START,
    ),
    (5, "mailto:nobody", random_text(5, 60_000), START),
    (None, "http://d.example/", "same", START),
]


def expected_records(pages, min_bytes=0):
    payloads = [(page[0], (page[2] or "").encode()) for page in drop_null_ids(pages)]
    max_id_by_payload = {payload: page_id for page_id, payload in sorted(payloads)}
    for page_id, payload in payloads:
        is_revisit = len(payload) >= min_bytes and max_id_by_payload[payload] != page_id
        refers_to = max_id_by_payload[payload] if is_revisit else None
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, len(payload), digest, (
            "response" if refers_to is None else "revisit"
        ), refers_to


def write(spark, pages, output_dir, **options):
    return warc.write_archives(
        create_df(spark, PAGE_SCHEMA, pages).coalesce(3),
        str(output_dir),
        F.col("fetched"),
        **options,
    )


@pytest.mark.parametrize("min_bytes", [0, 4, 5])
def test_pages_round_trip_through_archives(spark, tmp_path, min_bytes):
    archives_df = write(
        spark, EDGE_CASE_PAGES, tmp_path, min_revisit_bytes=min_bytes, archive_bytes=500
    )
    captures_df = warc.read_archives(archives_df, with_payloads=True)
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert rows(captures_df, *columns) == to_multiset(
        *expected_records(EDGE_CASE_PAGES, min_bytes)
    )
    html_by_page_id = {page[0]: (page[2] or "").encode() for page in EDGE_CASE_PAGES}
    for row in captures_df.collect():
        assert row.payload == (
            html_by_page_id[row.page_id] if row.record_type == "response" else None
        )
        member = Path(row.archive).read_bytes()[row.offset : row.offset + row.length]
        assert gzip.decompress(member).startswith(
            f"WARC/1.1\r\nWARC-Type: {row.record_type}".encode()
        )


def test_detects_truncated_and_corrupt_records():
    member = records.encode(
        1, "http://a.example/", "2026-01-01T00:00:00Z", b"payload", None
    )
    with pytest.raises(ValueError, match="cut off"):
        list(records.iter_gzip_members(io.BytesIO(member + member[:-3])))
    with pytest.raises(ValueError, match="fails its digest"):
        records.decode(gzip.decompress(member).replace(b"\npayload", b"\npayloaD"))
    with pytest.raises(ValueError, match="whole"):
        records.decode(gzip.decompress(member)[:-1])


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 9)).map(sorted), max_size=13))
def test_loser_tree_merges_sorted_runs(runs):
    assert list(loser_tree.merge(runs)) == sorted(chain(*runs))


def test_url_key_canonicalizes_urls(spark):
    cases = [
        ("HTTPS://me@WWW.Example.org:443/A/?y=2&x=1#top", "org,example)/a?x=1&y=2"),
        ("http://blog.example.org:8080", "org,example,blog:8080)/"),
        ("http://example.org./?", "org,example)/"),
        ("URN:page:1", "urn:page:1"),
        (None, ""),
    ]
    urls_df = create_df(spark, "url string", cases)
    assert rows(urls_df.select("url", warc.url_key(F.col("url")))) == to_multiset(
        *cases
    )


@pytest.mark.parametrize("range_captures", [7, 1000])
def test_capture_history_is_ordered_when_url_spans_multiple_ranges(
    spark, tmp_path, range_captures
):
    rng = random.Random(0)
    hosts = ["hot"] * 8 + ["a", "z", "m1", "m2"]
    fetches = [
        (rng.choice(hosts), START + timedelta(minutes=rng.randrange(5) * 20), n)
        for n in range(200)
    ]
    pages = [
        (n, f"http://{host}.example/", str(n % 9), fetched_at)
        for host, fetched_at, n in fetches
    ]
    captures_df = warc.read_archives(write(spark, pages, tmp_path, archive_bytes=9000))
    history_df = warc.capture_history(captures_df, range_captures).withColumn(
        "at", F.unix_seconds("captured_at")
    )
    capture_counts, expected = Counter(), []
    for rank, (host, fetched_at, page_id) in enumerate(sorted(fetches)):
        capture_counts[host] += 1
        expected.append((rank, page_id, fetched_at.timestamp(), capture_counts[host]))
    assert rows(
        history_df, "capture_rank", "page_id", "at", "capture_no"
    ) == to_multiset(*expected)


@pytest.mark.parametrize("pages", [EDGE_CASE_PAGES, []])
def test_archived_captures_handles_edge_cases_and_empty_input(spark, tmp_path, pages):
    create_df(spark, PAGE_SCHEMA, pages).write.parquet(f"{tmp_path}/pages.parquet")
    result_df = queries.archived_captures(spark, str(tmp_path))
    assert rows(result_df, *result_df.columns[:5]) == to_multiset(
        *expected_records(pages)
    )
