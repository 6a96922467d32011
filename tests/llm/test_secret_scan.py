"""Secret scanning and redaction tests. All credentials are fake and grant no access."""

import hashlib
import random
import re

from tests.helpers import to_multiset, get_executed_plan, rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    create_docs_df,
    drop_null_ids,
)
from twinslot.llm import queries, secret_scan

KEY = "AKIA" + "Q7W2E9R4T6Y1U8P3"
HEX = hashlib.sha1(b"made up").hexdigest()
GENERIC_RULES = [
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


def reference_secret_scan(text):
    spans = sorted(
        (match.start(), rule_idx, f"{kind}:{match.start()}:{match.end()}")
        for rule_idx, (kind, pattern, group, min_length) in enumerate(GENERIC_RULES)
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(span[2] for span in spans)
    counts = (sum(span[1] == rule_idx for span in spans) for rule_idx in range(3))
    return (
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def test_generic_rule_spans_match_reference(spark, tmp_path):
    fragments = [
        "Token",
        "secret",
        "ſecret",
        "API_KEY",
        "=",
        "' : \"",
        " ",
        "\N{KEY}",
        "AKIA",
        KEY,
        HEX,
        HEX[:16],
    ]
    rng = random.Random(0)
    records = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(25))))
        for doc_id in range(600)
    ]
    records += [
        *EDGE_CASE_ROWS,
        (900, f"{EDGE_CASE_ROWS[6][1]} {KEY}"),
        (901, "token=secret: abcdefghij"),
    ]
    create_docs_df(spark, records).write.parquet(f"{tmp_path}/documents.parquet")
    findings_df = queries.secret_findings(spark, str(tmp_path)).drop(
        "n_live", "n_example"
    )
    assert rows(findings_df) == to_multiset(
        *(
            (doc_id, *reference_secret_scan(text))
            for doc_id, text in drop_null_ids(records)
        )
    )


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    # In the second text, the hex match includes the first letter of the key name.
    records = [
        (1, f"\N{KEY} Token = '{KEY}'"),
        (2, f"{HEX}api_key:{HEX}"),
        (3, "password=short"),
    ]
    create_docs_df(spark, records).write.parquet(f"{tmp_path}/documents.parquet")
    expected = {
        1: "assign:2:31,access:11:31",
        2: "hex:0:41,assign:40:88,hex:48:88",
        3: "",
    }
    findings_df = queries.secret_findings(spark, str(tmp_path))
    assert rows(findings_df, "doc_id", "spans", "base_sha256") == to_multiset(
        *(
            (doc_id, spans, hashlib.sha256(spans.encode()).hexdigest())
            for doc_id, spans in expected.items()
        )
    )


def test_source_count_distinguishes_example_from_live_credentials(spark):
    records = [
        (doc_id, f"see {KEY}", None, f"owner {doc_id % 5}") for doc_id in range(10)
    ]
    records += [
        (doc_id, HEX, None, "one owner" if doc_id % 2 else None)
        for doc_id in range(10, 40)
    ]
    records += [
        records[10],
        (40, "password=your_password_here"),
        (41, "token: 00000000"),
    ]
    findings = collect_by_doc_id(secret_scan.scan(create_docs_df(spark, records)))
    classifications = [findings[doc_id].spans[0][-3:] for doc_id in (0, 10, 40, 41)]
    assert classifications == [
        (10, 5, "example"),
        (30, 2, "live"),
        *[(1, 1, "placeholder")] * 2,
    ]


def test_detects_service_tokens(spark):
    texts = {
        "github": "ghp_" + "aB3" * 12,
        "google": "AIza" + "Zy-9x" * 7,
        "slack": "xoxb-" + "12-Ab" * 3,
        "stripe": "sk_live_" + "Zy9x" * 5,
        "url_password": "https://user:madeUp99@host.example/",
        "web_token": "eyJmadeUp123.eyJmadeUp456.madeUp789",
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\n"
        + "madeUp+/" * 8
        + "\n-----END",
    }
    findings = collect_by_doc_id(
        secret_scan.scan(create_docs_df(spark, enumerate(texts.values())))
    )
    assert [
        span.kind for doc_id in range(len(texts)) for span in findings[doc_id].spans
    ] == list(texts)


def test_redacts_only_live_credentials(spark):
    example_rows = [(doc_id, KEY, None, f"owner {doc_id}") for doc_id in range(10)]
    live_rows = [
        (20, f'\N{KEY} token = "{HEX}X" and {HEX[::-1]}'),
        (20, HEX),
        (21, HEX),
        (21, HEX),
    ]
    redacted_rows = [
        (20, '\N{KEY} token = "<SECRET>" and <SECRET>'),
        *((doc_id, "<SECRET>") for doc_id in (20, 21, 21)),
    ]
    docs = create_docs_df(spark, example_rows + live_rows + EDGE_CASE_ROWS)
    redacted_df = secret_scan.redact(
        docs, secret_scan.scan(docs), length_column="n_chars"
    )
    assert redacted_df.dtypes == docs.dtypes
    assert rows(redacted_df) == rows(
        create_docs_df(spark, example_rows + redacted_rows + EDGE_CASE_ROWS)
    )


def test_documents_without_candidates_bypass_shuffle_join(spark, setting, monkeypatch):
    monkeypatch.setattr("twinslot.llm.frames.MAX_BROADCAST_BYTES", 0)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    # The password is fake.
    docs = create_docs_df(spark, [*EDGE_CASE_ROWS, (1, "password=k3Xw9qLz7 stays out")])
    redacted_df = secret_scan.redact(docs, secret_scan.scan(docs), "n_chars")
    assert rows(redacted_df) == rows(
        create_docs_df(spark, [*EDGE_CASE_ROWS, (1, "password=<SECRET> stays out")])
    )
    bypass_plan, join_plan = get_executed_plan(redacted_df).split("SortMergeJoin")
    assert (
        "Filter NOT" in bypass_plan
        and "Exchange" not in bypass_plan
        and "Exchange" in join_plan
    )


def test_redaction_task_uses_single_python_worker(spark):
    docs = create_docs_df(spark, [(1, "password=k3Xw9qLz7"), (2, "nothing to hide")])
    redacted_df = secret_scan.redact(docs, secret_scan.scan(docs))
    assert rows(redacted_df, "text") == to_multiset(
        ("password=<SECRET>",), ("nothing to hide",)
    )
    _, join_plan = get_executed_plan(redacted_df).split("BroadcastHashJoin")
    assert "EvalPython" not in join_plan


def test_empty_input_returns_no_findings(spark):
    assert secret_scan.scan(create_docs_df(spark, [])).isEmpty()
