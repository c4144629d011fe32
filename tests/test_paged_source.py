"""Tests for fetching from a paginated endpoint with an unknown page count."""

import tracemalloc

import pyarrow as pa
import pytest

from hoplake.errors import FetchError
from hoplake.frames import create_local_df
from hoplake.operators.pages import page_outcomes
from hoplake.plans.bronze import run_bronze
from hoplake.sources import page_client
from hoplake.sources.page_client import PageClient
from hoplake.sources.paged import ENDPOINT_SCHEMA, _download, read_pages
from tests.fake_endpoint import (
    URL,
    FakeServer,
    FlakyServer,
    GrowingServer,
    PageOverflowServer,
    endpoint,
)
from tests.rows import DAY_1, collect_multiset


@pytest.fixture
def pauses(monkeypatch):
    delays = []
    monkeypatch.setattr(page_client, "sleep", delays.append)
    return delays


def scan(spark, server):
    return endpoint(server).pager.scan(
        create_local_df(spark, [(DAY_1, 1, URL)], ENDPOINT_SCHEMA)
    )


def test_requests_pages_by_number_with_page_size_200():
    server = FakeServer([1])
    PageClient(headers={"X-team": "maps"}, handlers=[server]).connect()(
        f"{URL}?by=city", 3
    )
    (request,) = server.requests
    assert request.full_url == f"{URL}?by=city&page=3&per_page=200"
    assert request.get_header("X-team") == "maps"


def test_retries_transient_errors_with_backoff(pauses):
    server = FlakyServer([(None, ""), (429, ""), (503, ""), "[]"])
    assert PageClient(handlers=[server]).connect()(URL, 1)[:2] == (200, "[]")
    assert pauses == [1, 7, 4]


def test_configured_retry_after_cap_is_applied_and_logged(pauses, caplog):
    server = FlakyServer([(429, ""), "[]"])
    PageClient(longest_pause_seconds=5, handlers=[server]).connect()(URL, 1)
    assert pauses == [5]
    assert "before its 7 s are over" in caplog.text


@pytest.mark.parametrize(("status", "requests"), [(404, 1), (503, 4)])
def test_returns_response_for_persistent_error(pauses, status, requests):
    server = FakeServer([(status, "[]")])
    assert PageClient(handlers=[server]).connect()(URL, 1).status == status
    assert len(server.requests) == requests


@pytest.mark.parametrize("length", [0, 1, 2, 7, 8, 1000])
def test_detects_last_page_with_one_extra_request_per_connection(length):
    server = FakeServer([1] * length)
    fetch_page = PageClient(handlers=[server]).connect()
    readers = [
        read_pages(fetch_page, URL, range(start_page, 10**6, 3))
        for start_page in (1, 2, 3)
    ]
    pages = sorted(response["page"] for reader in readers for response in reader)
    assert pages == list(range(1, length + 4))
    assert len(server.requests) == length + 3


def test_streams_large_pages_intact_with_bounded_memory():
    body_size = 500_000
    bodies = [f'[{{"id":{n}}}]'.ljust(body_size if n % 3 else 0) for n in range(100)]
    client = PageClient(handlers=[FakeServer(bodies)])
    input_batch = pa.RecordBatch.from_pylist(
        [{"run_date": DAY_1, "attempt": 1, "url": URL, "lane": 0}]
    )
    tracemalloc.start()
    try:
        rows = (
            row
            for batch in _download(client, 1, None, [input_batch])
            for row in batch.to_pylist()
        )
        for row, expected in zip(
            rows, enumerate([*bodies, "[]"], start=1), strict=True
        ):
            assert (row["page"], row["body"]) == expected
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 10 * body_size


def test_preserves_record_order_and_continues_after_partial_page(spark):
    page_sizes = [200, 50, 200, 1, 3]
    rows = (
        scan(spark, FakeServer(page_sizes)).orderBy("seq").select("seq", "id").collect()
    )
    expected_ids = [
        f"{page}-{n}"
        for page, size in enumerate(page_sizes, start=1)
        for n in range(size)
    ]
    assert rows == list(enumerate(expected_ids))


def test_ignores_pages_after_first_empty_page(spark):
    assert scan(spark, FakeServer([2, 0, 2, (500, ""), 2, 2, 2])).count() == 2


def test_failed_fetch_returns_no_rows_and_is_logged(spark, caplog):
    assert scan(spark, FakeServer([2, (500, ""), 2])).count() == 0
    assert "failed at page 2: http_error" in caplog.text


def test_reads_records_added_during_scan(spark, tmp_path):
    assert scan(spark, GrowingServer([2, 2, 2], tmp_path / "grown")).count() == 8


def test_infinite_pagination_raises(lake):
    with pytest.raises(FetchError, match="no end"):
        run_bronze(
            endpoint(FakeServer([2], beyond="[{}]"), endless_after=100), lake, DAY_1
        )


def test_does_not_request_pages_far_beyond_last_page(spark):
    assert scan(spark, PageOverflowServer([2, 2, 2])).count() == 6


def test_reads_finite_sequence_of_identical_pages_in_full(spark):
    assert scan(spark, FakeServer(["[{}]"] * 500)).count() == 500


def test_response_log_preserves_raw_bodies_for_every_attempt(lake):
    with pytest.raises(FetchError, match="attempt 1"):
        run_bronze(endpoint(FakeServer([" [{}] ", (503, "später")])), lake, DAY_1)
    run_bronze(endpoint(FakeServer([0])), lake, DAY_1)
    responses_df = lake.responses.read()
    bodies = collect_multiset(responses_df.filter("body != '[]'"), "attempt", "body")
    assert set(bodies) == {(1, " [{}] "), (1, "später")}
    assert sorted(row[1:] for row in page_outcomes(responses_df).collect()) == [
        (1, 1, 200, 6, "records", 1, False),
        (1, 2, 503, 6, "failed", None, False),
        (2, 1, 200, 2, "end", 0, True),
    ]


# Simulated failures: error status, no response, truncated JSON, error object, invalid UTF-8.
@pytest.mark.parametrize(
    "bad",
    [
        (503, "[]"),
        (None, ""),
        '[{"id":',
        '{"message":"later"}',
        (200, b'[{"id":"\xff"}]'),
    ],
)
def test_page_error_aborts_ingestion_and_preserves_existing_snapshot(lake, bad):
    run_bronze(endpoint(FakeServer([2, 1])), lake, DAY_1)
    with pytest.raises(FetchError, match="page 2"):
        run_bronze(endpoint(FakeServer([5, bad, 5])), lake, DAY_1)
    assert collect_multiset(lake.bronze.read(), "page") == {1: 2, 2: 1}
