"""Tests that streaming jobs produce the same tables regardless of batching, restarts and replays."""

import random
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from hoplake.plans.silver import import_silver
from hoplake.schema import RECORD_SCHEMA, columns
from hoplake.sources.inputs import (
    API_PAGES,
    BRONZE_LINES,
    CHANGES,
    SILVER_STORE,
    SNAPSHOTS,
)
from hoplake.streaming import changes, expected_sql, gold, ingest, runner
from hoplake.streaming.runner import read_parquet_stream
from hoplake.streaming.sinks import MergeOnReadTable, make_sum_aggregator
from tests.comparison import assert_matches_sql, connect
from tests.rows import (
    DAY_1,
    collect_multiset,
    change,
    create_df,
    line,
    record,
    make_response,
    write_parquet,
)

JOBS = {
    "STREAM_PAGE_INGEST": (API_PAGES, ingest.land_pages, ingest.landing_table),
    "STREAM_SILVER": (BRONZE_LINES, ingest.load_lines, ingest.streamed_silver_table),
    "STREAM_GOLD_COUNTS": (
        SILVER_STORE,
        gold.count_added_rows,
        gold.running_counts_table,
    ),
    "STREAM_LATEST_GOLD": (SNAPSHOTS, gold.follow_snapshots, gold.latest_counts_table),
    "STREAM_CURRENT_RECORDS": (
        CHANGES,
        changes.keep_current_records,
        changes.current_records_table,
    ),
    "STREAM_LIVE_COUNTS": (
        CHANGES,
        changes.keep_live_counts,
        changes.live_counts_table,
    ),
    "STREAM_CHANGE_WINDOWS": (
        CHANGES,
        changes.monitor_changes,
        changes.hourly_changes_table,
    ),
}


class StreamHarness:
    """Write one input file per micro-batch and run a streaming job over the directory."""

    def __init__(self, lake, source, job):
        self.lake = lake
        self.source = source
        self.job = job
        self.files = 0
        self.folder = f"{lake.root}-inbox"

    def deliver(self, *batches):
        for rows in batches:
            self.files += 1
            write_parquet(
                f"{self.folder}/{self.files}.parquet", rows, self.source.schema
            )
        stream_df = read_parquet_stream(
            self.lake.spark, self.folder, self.source.schema, files_per_batch=1
        )
        self.job(stream_df, self.lake).awaitTermination()


@contextmanager
def dying_after_the_batch(_spark):
    yield
    raise OSError("stopped before the batch was committed")


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_batch_result_after_restarts_and_replay(
    lake, awkward_dir, monkeypatch, name
):
    source, job, get_table = JOBS[name]
    import_silver(lake, SILVER_STORE.read(lake.spark, awkward_dir))
    rows = pq.read_table(source.path(awkward_dir)).to_pylist()
    random.Random(3).shuffle(rows)
    harness = StreamHarness(lake, source, job)

    harness.deliver(rows[0::4], [])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(runner, "scratch_scope", dying_after_the_batch)
        harness.deliver(rows[1::4])
    harness.deliver(rows[2::4], rows[3::4])

    sql = getattr(expected_sql, name)
    actual_df = get_table(lake).read()
    with connect(awkward_dir) as connection:
        common_columns = [
            column
            for column in connection.sql(sql).columns
            if column in actual_df.columns
        ]
    projected_sql = f"SELECT {', '.join(common_columns)} FROM ({sql})"
    assert_matches_sql(actual_df.select(*common_columns), projected_sql, awkward_dir)


def test_quarantines_failed_pages_without_duplicates(lake):
    failed_pages = [
        make_response(1, "[]", status=503),
        make_response(2, None, status=None),
        make_response(3, "<html>"),
    ]
    StreamHarness(lake, API_PAGES, ingest.land_pages).deliver(
        failed_pages + failed_pages, [*failed_pages, make_response(4, [])]
    )
    faults = collect_multiset(ingest.bad_pages_table(lake).read(), "page", "fault")
    assert faults == {(1, "http_error"): 1, (2, "no_response"): 1, (3, "bad_body"): 1}


def test_quarantines_malformed_lines_verbatim(lake):
    # The second line is intentionally truncated.
    lines = [line(1, DAY_1, record()), line(2, DAY_1, '{"id":')]
    StreamHarness(lake, BRONZE_LINES, ingest.load_lines).deliver(lines)
    quarantined_df = ingest.malformed_lines_table(lake).read()
    assert collect_multiset(quarantined_df, "line_id", "record_json") == {
        (2, '{"id":'): 1
    }


def test_late_changes_do_not_override_newer_updates_or_deletes(lake):
    harness = StreamHarness(lake, CHANGES, changes.keep_current_records)
    harness.deliver([change(1, "a", hour=5, city="New"), change(2, "b", hour=1)])
    harness.deliver([change(3, "b", hour=5, is_delete=True)])
    harness.deliver([change(4, "a", hour=2, city="Old"), change(5, "b", hour=2)])
    assert collect_multiset(
        changes.current_records_table(lake).read(), "id", "city"
    ) == {("a", "New"): 1}


@pytest.mark.parametrize("name", list(JOBS)[2:])
def test_small_batches_after_large_batch_have_bounded_write_amplification(lake, name):
    def make_batch(start, row_count):
        return [
            change(i, f"id-{i % 20_000}", i % 24, city=f"city {i}")
            | {"snapshot_date": DAY_1, "country": f"country {i % 101}"}
            for i in range(start, start + row_count)
        ]

    def count_rows_by_file():
        files = Path(lake.root.uri).rglob("*.parquet")
        return {file: pq.read_metadata(file).num_rows for file in files}

    harness = StreamHarness(lake, *JOBS[name][:2])
    harness.deliver(make_batch(0, 20_000))
    counts_before = count_rows_by_file()
    harness.deliver(make_batch(20_000, 50), make_batch(20_050, 50))
    counts_after = count_rows_by_file()
    assert counts_before.keys() <= counts_after.keys()
    assert 0 < sum(counts_after.values()) - sum(counts_before.values()) <= 3 * 100


def test_live_counts_lookup_handles_max_id_filter_size(lake):
    import_silver(
        lake,
        create_df(lake.spark, [record(f"id-{i}") for i in range(600)], RECORD_SCHEMA),
    )
    deletes = [change(i, f"id-{i}", is_delete=True) for i in range(512)]
    StreamHarness(lake, CHANGES, changes.keep_live_counts).deliver(deletes)
    assert collect_multiset(
        changes.live_counts_table(lake).read(), "brewery_count"
    ) == {88: 1}


def test_compacts_small_segments_without_rewriting_large_segment(lake):
    def make_counts_df(row_count):
        return lake.spark.range(0, row_count, 1, 1).withColumn(
            "n", F.lit(1).cast("long")
        )

    schema = columns(id=LongType(), n=LongType())
    table = MergeOnReadTable(
        lake.folder("gold", "sums"), schema, make_sum_aggregator(["id"], "n"), fan_in=3
    )
    for batch_id, row_count in enumerate([50_000, *[1] * 8]):
        table.add(make_counts_df(row_count), batch_id)
        table.add(make_counts_df(row_count), batch_id)
    segments = [segment.name for segment in table.folder.children()]
    assert "batches_0_0" in segments and len(segments) <= 4
    assert collect_multiset(table.read(), "n") == {9: 1, 1: 49_999}


def test_processing_time_trigger_publishes_as_files_arrive(lake, tmp_path):
    input_dir = tmp_path / "inbox"
    schema = SILVER_STORE.schema
    input_dir.mkdir()
    query = gold.count_added_rows(
        read_parquet_stream(lake.spark, str(input_dir), schema), lake, "1 second"
    )
    try:
        for file_count in (1, 2):
            write_parquet(tmp_path / "upload.parquet", [record()], schema)
            (tmp_path / "upload.parquet").rename(input_dir / f"{file_count}.parquet")
            # The first call may return after a directory listing that began before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert collect_multiset(
                gold.running_counts_table(lake).read(), "brewery_count"
            ) == {file_count: 1}
    finally:
        query.stop()
