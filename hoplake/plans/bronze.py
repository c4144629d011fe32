"""Bronze jobs: ingest raw source data as daily snapshots."""

import logging
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from hoplake.errors import FetchError
from hoplake.functions.json_text import encode_object, is_object
from hoplake.operators.pages import (
    is_before_end_page,
    describe_failure,
    validate_pages,
    evaluate_fetches,
    get_page_bodies,
    page_records,
)
from hoplake.operators.timeline import Timeline, filter_date_range
from hoplake.schema import DATED_RECORD_SCHEMA, FETCH_KEYS, RECORD_FIELDS
from hoplake.scratch import scratch_scope
from hoplake.session import small_scan_partitions_conf, preferring
from hoplake.sources.lake import Lake
from hoplake.sources.paged import PageSource

log = logging.getLogger(__name__)


def run_bronze(source: PageSource, lake: Lake, run_date: date) -> None:
    """Fetch all pages and atomically write their records as the snapshot for ``run_date``.

    A rerun overwrites only that date. If no attempt passes validation, ``FetchError`` is raised
    and any existing snapshot for the date is preserved.
    """
    with scratch_scope(lake.spark), preferring(
        lake.spark, small_scan_partitions_conf(lake.spark)
    ):
        fetches = store_responses(source.responses(lake, run_date), lake)
    if not any(fetch.is_published for fetch in fetches):
        raise FetchError(
            "; ".join(map(describe_failure, fetches)) or f"no pages for {run_date}"
        )


def store_responses(responses: DataFrame, lake: Lake) -> list[Row]:
    """Write a snapshot for each run date in the responses, in a single pass.

    Returns one ``evaluate_fetches`` row per fetch, i.e. per ingestion attempt. Failed fetches are
    logged and not written.
    """
    fetches = sorted(evaluate_fetches(validate_pages(responses)).collect())
    for fetch in fetches:
        if fetch.reason:
            log.warning("%s", describe_failure(fetch))

    if published := [fetch for fetch in fetches if fetch.is_published]:
        pages = get_page_bodies(_filter_published_pages(published, responses))
        lake.bronze.write(
            page_records(pages).withColumnRenamed("run_date", "snapshot_date"),
            validated=True,
            empty_days=[fetch.run_date for fetch in published if fetch.is_empty],
        )
    for fetch in published:
        log.info(
            "stored attempt %s as the snapshot of %s", fetch.attempt, fetch.run_date
        )
    return fetches


def export_snapshots(snapshots: DataFrame, lake: Lake) -> None:
    """Serialize dated records to JSON and write them to bronze by snapshot date."""
    record_json = encode_object(RECORD_FIELDS).alias("record_json")
    lake.bronze.write(snapshots.select("snapshot_date", record_json), validated=True)


def read_snapshots(
    lake: Lake, days: Collection[date] | None = None, *, every_line: bool = False
) -> DataFrame:
    """Read dated records from bronze for the given days (all days by default).

    Malformed lines are skipped unless ``every_line`` is set; see ``SnapshotStore.records``.
    """
    extra_cols = ["doubtful_json"] if every_line else []
    return lake.bronze.records(days, every_line=every_line).select(
        *DATED_RECORD_SCHEMA.names, *extra_cols
    )


def find_malformed_dates(lines: DataFrame) -> list[date]:
    """Return the sorted snapshot dates that contain a line that is not a JSON object."""
    return list(Timeline.of(lines.filter(~is_object(F.col("record_json")))).dates)


def find_latest_valid_date(lines: DataFrame) -> date | None:
    """Return the latest snapshot date with no malformed line, if any. Older ones are not parsed."""
    with preferring(lines.sparkSession, small_scan_partitions_conf(lines.sparkSession)):
        for day in reversed(Timeline.of(lines).dates):
            if not find_malformed_dates(filter_date_range(lines, day, day)):
                return day
    return None


def _filter_published_pages(
    published: Sequence[Row], responses: DataFrame
) -> DataFrame:
    """Filter to the non-empty pages of each date's published fetch, without a join."""
    run_date, attempt = map(F.col, FETCH_KEYS)
    dates = F.lit([fetch.run_date for fetch in published])

    def lookup_by_run_date(field: str) -> Column:
        values = F.lit([fetch[field] for fetch in published]).cast("array<bigint>")
        return F.try_element_at(F.map_from_arrays(dates, values), run_date)

    # This predicate is logically redundant, but it can be pushed down to the file scan.
    pushdown_filter = attempt.isin({fetch.attempt for fetch in published})
    attempts = responses.filter(
        pushdown_filter & (attempt == lookup_by_run_date("attempt"))
    )
    return attempts.withColumn("end_page", lookup_by_run_date("end_page")).filter(
        is_before_end_page(F.col("page"))
    )
