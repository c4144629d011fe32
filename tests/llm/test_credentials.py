"""Tests for secret scanning. All credentials and hosts here are fake."""

import hashlib
import random
import re

import pytest

from hoplake.llm import expected_sql, queries
from hoplake.llm.credentials import DETECTORS, find_parts, link_parts, scan_secrets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_match_sql,
    collect_by_id,
    generate_text,
    create_texts_df,
    add_conflicting_columns,
)
from tests.rows import write_parquet

FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP0123456789"
FAKE_SECRET_KEY = "madeUp0" * 5 + "Key/1"
FRAGMENTS = [
    *(
        "password",
        "PassWd",
        "api_key",
        "to\u212aen",
        "ſecret",
        "pwd",
        "user",
        "host",
        "://",
        "@",
    ),
    *(
        "=",
        ": ",
        ' = "',
        "'",
        " ",
        " ",
        "\n",
        "\n\n",
        "😀",
        "abc",
        "x1_y2.z3",
        "10.0.0.1:22",
    ),
    *("0123456789ab", "deadbeef" * 3, "AKIA", FAKE_ACCESS_KEY_ID, FAKE_SECRET_KEY),
]


def generate_fuzz_texts(count):
    rng = random.Random(1)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(count)]


def find_high_confidence_spans(text):
    assign_pattern = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = [
        ("assign", assign_pattern, 6),
        ("access", "(AKIA[A-Z0-9]+)", 20),
        ("hex", "([0-9a-f]+)", 24),
    ]
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def find_all_spans(text):
    matches = [
        (
            x["match_start" if detector.is_strong else "start"],
            detector_index,
            x["kind"],
            x["end"],
        )
        for x in link_parts(find_parts(text or ""), 200)
        for detector_index, detector in enumerate(DETECTORS)
        if detector.kind == x["kind"]
    ]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(matches)]


def detect_credentials(text, max_distance=200):
    return [
        (x["kind"], text[x["start"] : x["end"]])
        for x in link_parts(find_parts(text), max_distance)
    ]


@pytest.mark.parametrize(
    "text",
    [
        "pwd=ab1",
        "user=kim host=db.example 10.0.0.1:22 https://example.org/a",
        FAKE_SECRET_KEY,
        "user=kim\n\npwd=ab1",
        "[staging]\nuser=kim\n[production]\npwd=ab1",
        "user=kim" + " far" * 60 + " pwd=ab1",
    ],
)
def test_ignores_low_confidence_parts_without_counterpart_in_scope(text):
    assert detect_credentials(text) == []


@pytest.mark.parametrize(
    ("text", "parts"),
    [
        ("DB_USER=kim\nDB_PASS=ab1", [("user", "kim"), ("password", "ab1")]),
        (
            "pwd: a! server: db.example:5",
            [("password", "a!"), ("host", "db.example:5")],
        ),
        (
            f"{FAKE_ACCESS_KEY_ID},{FAKE_SECRET_KEY}",
            [("access", FAKE_ACCESS_KEY_ID), ("random", FAKE_SECRET_KEY)],
        ),
        (
            "token=abcdef at 10.0.0.1:22",
            [("assign", "abcdef"), ("address", "10.0.0.1:22")],
        ),
        (
            "pg://kim:ab1@db.example/x",
            [("url_user", "kim"), ("url_password", "ab1"), ("url", "db.example")],
        ),
    ],
)
def test_reports_complementary_parts_together(text, parts):
    assert detect_credentials(text) == parts


def test_interval_join_matches_brute_force():
    def span_distance(left, right):
        return max(0, left.start - right.end, right.start - left.end)

    def is_secret(part):
        return DETECTORS[part.detector].role == "secret"

    for parts in map(find_parts, generate_fuzz_texts(1500)):
        expected = [
            (DETECTORS[part.detector].kind, part.start)
            for part in parts
            if any(
                other.scope == part.scope and is_secret(other) != is_secret(part)
                for other in parts
                if span_distance(part, other) <= 15
            )
        ]
        linked_parts = [
            x for x in link_parts(parts, 15) if x["partner_start"] is not None
        ]
        assert [(x["kind"], x["start"]) for x in linked_parts] == expected


def test_query_spans_match_reference_implementation(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_fuzz_texts(400),
        generate_text(0, 200_000) + " 😀 secret: abcdef",
    ]
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    write_parquet(tmp_path / "documents.parquet", rows)
    rows_by_id = collect_by_id(queries.secret_spans(spark, str(tmp_path)))
    for doc_id, text in enumerate(texts):
        digest = hashlib.sha256(
            ",".join(find_high_confidence_spans(text)).encode()
        ).hexdigest()
        assert rows_by_id[doc_id].base_sha256 == digest
        assert rows_by_id[doc_id].spans == ",".join(find_all_spans(text))


def test_assignment_span_starts_at_key(spark, tmp_path):
    cases = [
        ('😀 "API_Key" : "abcdef"', "assign:3:21", "assign:3:21"),
        (
            f"token={FAKE_ACCESS_KEY_ID}",
            "assign:0:26,access:6:26",
            "assign:0:26,access:6:26",
        ),
        ("0" * 23 + "apikey=abcdef", "hex:0:24,assign:23:36", "hex:0:24,assign:23:36"),
        ("user=token=abcdef", "assign:5:17", "assign:5:17,user:5:17"),
        ("token=abcde", "", ""),
    ]
    rows = [{"doc_id": doc_id, "text": text} for doc_id, (text, *_) in enumerate(cases)]
    write_parquet(tmp_path / "documents.parquet", rows)
    rows_by_id = collect_by_id(queries.secret_spans(spark, str(tmp_path)))
    for doc_id, (_, high_confidence_spans, all_spans) in enumerate(cases):
        assert rows_by_id[doc_id].spans == all_spans
        assert (
            rows_by_id[doc_id].base_sha256
            == hashlib.sha256(high_confidence_spans.encode()).hexdigest()
        )


def test_counts_match_sql_and_clean_documents_have_no_spans(spark, sample_dir):
    rows = queries.secret_spans(spark, sample_dir).collect()
    assert_columns_match_sql(rows, expected_sql.SECRET_COUNTS, sample_dir)
    assert all(
        bool(row.spans) == bool(row.n_assign + row.n_access + row.n_hex) for row in rows
    )


def test_redaction_merges_overlapping_spans_and_is_idempotent(spark):
    texts = [
        None,
        "",
        "plain",
        f"😀 token={'ab' * 12}-x user=kim.",
        "user=a pwd=b " * 5000,
    ]
    scanned_df = scan_secrets(create_texts_df(spark, texts))
    assert [row.redacted for row in scanned_df.collect()] == [
        *texts[:3],
        "😀 token=[REDACTED] user=[REDACTED]",
        "user=[REDACTED] pwd=[REDACTED] " * 5000,
    ]
    rescanned_rows = scan_secrets(scanned_df, text="redacted").collect()
    assert [row.secrets for row in rescanned_rows] == [[]] * 5
    assert [row.redacted for row in rescanned_rows] == [
        row.redacted for row in scanned_df.collect()
    ]


def test_scan_handles_duplicates_column_conflicts_and_empty_input(spark):
    docs_df = add_conflicting_columns(
        create_texts_df(spark, ["secret=abcdef"]), "secrets", "Redacted"
    )
    first, second = scan_secrets(docs_df.union(docs_df)).collect()
    assert first == second
    assert (first.redacted, first.Result, len(first.secrets)) == (
        "secret=[REDACTED]",
        "mine",
        1,
    )
    assert scan_secrets(docs_df.limit(0)).collect() == []
