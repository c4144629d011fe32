"""Validate paginated API responses and extract fetch outcomes and records.

A fetch is one attempt for one run date. A page is valid if its status is 200 and its body is a JSON
array of objects. A fetch ends at its first valid empty page and fails if an earlier page is
invalid. Responses logged more than once are deduplicated.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from hoplake.frames import with_expensive_columns
from hoplake.functions.json_text import count_objects, parse_objects, split_objects
from hoplake.operators.joins import join_summary
from hoplake.operators.ranking import with_running_totals
from hoplake.operators.records import filter_records_with_id
from hoplake.schema import FETCH_KEYS, PAGE_KEYS, PAGE_SIZE
from hoplake.scratch import materialize

log = logging.getLogger(__name__)


def validate_pages(responses: DataFrame) -> DataFrame:
    """Add ``record_count`` for valid pages and a failure reason (``fault``) for invalid ones."""
    status = F.col("http_status")
    record_count = F.when(status == 200, count_objects(F.col("body"))).cast("long")
    failure_reason = (
        F.when(status.isNull(), "no_response")
        .when(status != 200, "http_error")
        .when(F.isnull("record_count"), "bad_body")
    )
    return with_expensive_columns(responses, record_count=record_count).withColumn(
        "fault", failure_reason
    )


def deduplicate_pages(
    responses: DataFrame, broadcast_pages: int = 2_000_000
) -> DataFrame:
    """Deduplicate responses by page key, shuffling only the pages that have duplicates.

    Duplicates are detected from the key columns alone, and their keys are broadcast. If more than
    ``broadcast_pages`` keys are duplicated, this falls back to shuffling all pages.
    """
    keys = list(PAGE_KEYS)
    duplicate_keys = (
        responses.groupBy(*keys).count().filter(F.col("count") > 1).select(*keys)
    )
    collected_keys = duplicate_keys.limit(broadcast_pages + 1).toArrow()
    if not len(collected_keys):
        return responses
    if len(collected_keys) > broadcast_pages:
        return responses.dropDuplicates(keys)
    duplicate_keys = F.broadcast(
        responses.sparkSession.createDataFrame(collected_keys, duplicate_keys.schema)
    )
    deduplicated_df = responses.join(duplicate_keys, keys, "left_semi").dropDuplicates(
        keys
    )
    return responses.join(duplicate_keys, keys, "left_anti").unionByName(
        deduplicated_df
    )


def get_page_bodies(responses: DataFrame) -> DataFrame:
    """Return the keys and ``body`` of each page with status 200, deduplicated by page key."""
    return deduplicate_pages(
        responses.filter(F.col("http_status") == 200).select(*PAGE_KEYS, "body")
    )


def page_records(pages: DataFrame) -> DataFrame:
    """Explode each valid page's ``body`` into one row per record: ``pos`` and ``record_json``."""
    passthrough_cols = [name for name in pages.columns if name != "body"]
    known_count = F.col("record_count") if "record_count" in passthrough_cols else None
    records = split_objects(F.col("body"), known_count)
    return pages.select(
        *passthrough_cols, F.posexplode(records).alias("pos", "record_json")
    )


def evaluate_fetches(validated_pages: DataFrame) -> DataFrame:
    """Aggregate validated pages into one status row per fetch.

    Each row has ``end_page``, ``bad_page``, ``reason``, ``is_empty`` and ``is_published``. The
    published fetch for a date is its latest successful attempt, even if that attempt is empty.
    """
    fetch_bounds = validated_pages.groupBy(*FETCH_KEYS).agg(
        F.min("page").alias("first_page"),
        F.min(F.when(F.col("record_count") == 0, F.col("page"))).alias("end_page"),
        F.min(F.when(F.isnotnull("fault"), F.struct("page", "fault"))).alias(
            "first_bad"
        ),
    )
    failure = F.when(is_before_end_page(F.col("first_bad.page")), F.col("first_bad"))
    successful_attempt = F.when(failure.isNull(), F.col("attempt"))
    published_attempt = F.max(successful_attempt).over(Window.partitionBy("run_date"))
    return fetch_bounds.select(
        *FETCH_KEYS,
        "end_page",
        failure["page"].alias("bad_page"),
        failure["fault"].alias("reason"),
        F.col("end_page").eqNullSafe(F.col("first_page")).alias("is_empty"),
        F.col("attempt").eqNullSafe(published_attempt).alias("is_published"),
    )


def describe_failure(fetch: Row) -> str:
    """Format an error message for a failed fetch returned by ``evaluate_fetches``."""
    fetch_label = f"attempt {fetch.attempt} of {fetch.run_date}"
    return f"{fetch_label} failed at page {fetch.bad_page}: {fetch.reason}"


def is_before_end_page(page: Column) -> Column:
    """Return whether ``page`` precedes the row's ``end_page``, or ``end_page`` is null."""
    return F.isnull("end_page") | (page < F.col("end_page"))


def fetch_outcomes(responses: DataFrame) -> DataFrame:
    """Return each fetch's outcome, failure reason, record count and publication status."""
    pages = materialize(_summarize_pages(responses))
    fetches = evaluate_fetches(pages)
    is_counted = F.isnull("bad_page") & is_before_end_page(F.col("page"))
    outcome = (
        F.when(F.isnotnull("bad_page"), "failed")
        .when(F.col("is_empty"), "empty")
        .otherwise("ok")
    )
    return (
        join_summary(pages, fetches, FETCH_KEYS)
        .groupBy(*fetches.columns)
        .agg(
            F.sum(F.when(is_counted, F.col("record_count")).otherwise(0)).alias(
                "record_count"
            ),
            F.count_if(F.col("page") > F.col("end_page")).alias("ignored_pages"),
        )
        .select(
            *FETCH_KEYS,
            outcome.alias("outcome"),
            "end_page",
            "bad_page",
            "reason",
            "record_count",
            "ignored_pages",
            "is_published",
        )
    )


def page_outcomes(responses: DataFrame) -> DataFrame:
    """Return one audit row per page, up to and including the page where its fetch ended or failed.

    The ``outcome`` is ``records``, ``end`` or ``failed``, and ``body_length`` is in code points.
    """
    body_length = (
        F.coalesce(F.length("body"), F.lit(0)).cast("long").alias("body_length")
    )
    page_metadata = validate_pages(responses).select(
        *PAGE_KEYS, "http_status", body_length, "record_count", "fault"
    )
    pages = materialize(page_metadata.distinct())
    last_page = F.coalesce("bad_page", "end_page", "page")
    outcome = F.when(F.col("record_count") > 0, "records").when(
        F.isnull("fault"), "end"
    )
    return (
        join_summary(pages, evaluate_fetches(pages), FETCH_KEYS)
        .filter(F.col("page") <= last_page)
        .withColumn("outcome", outcome.otherwise("failed"))
        .select(
            *PAGE_KEYS,
            "http_status",
            "body_length",
            "outcome",
            "record_count",
            "is_published",
        )
    )


def page_record_counts(responses: DataFrame) -> DataFrame:
    """Return per-page and running record counts before each fetch's first invalid or empty page."""
    pages = _with_page_running_totals(_summarize_pages(responses)).filter(
        F.col("stops_so_far") == 0
    )
    is_short = (F.col("record_count") < PAGE_SIZE).alias("is_short")
    return pages.select(*PAGE_KEYS, "record_count", is_short, "records_so_far")


def get_ordered_records(responses: DataFrame) -> DataFrame:
    """Return the records of successful fetches with ``seq``, their zero-based index in the fetch.

    Failed fetches are logged and skipped.
    """
    summaries = materialize(_summarize_pages(responses))
    failed_fetches = materialize(
        evaluate_fetches(summaries).filter(F.isnotnull("bad_page"))
    )
    for fetch in failed_fetches.toLocalIterator():
        log.warning("%s", describe_failure(fetch))

    first_seq = (F.col("records_so_far") - F.col("record_count")).alias("first_seq")
    offsets = (
        _with_page_running_totals(
            summaries.join(failed_fetches, list(FETCH_KEYS), "left_anti")
        )
        .filter(F.col("stops_so_far") == 0)
        .select(*PAGE_KEYS, "record_count", first_seq)
    )
    pages = get_page_bodies(responses).join(materialize(offsets), list(PAGE_KEYS))
    seq = (F.col("first_seq") + F.col("pos")).alias("seq")
    return page_records(pages).select(*FETCH_KEYS, seq, "record_json")


def decode_pages(responses: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse valid pages into records with ``pos`` and ``fields``, regardless of fetch outcome."""
    records = parse_objects(F.col("body"), fields).alias("records")
    pages = get_page_bodies(responses).select(*PAGE_KEYS, records)
    # An inner explode would make the optimizer parse each body again to filter out empty ones.
    exploded_df = pages.select(
        *PAGE_KEYS, F.posexplode_outer("records").alias("pos", "record")
    )
    return exploded_df.filter(F.isnotnull("pos")).select(*PAGE_KEYS, "pos", "record.*")


def page_overlap(responses: DataFrame) -> DataFrame:
    """Find ids on multiple pages of a fetch, a sign that the source changed during pagination."""
    return (
        filter_records_with_id(decode_pages(responses, ["id"]))
        .groupBy(*FETCH_KEYS, "id")
        .agg(
            F.count_distinct("page").alias("page_count"),
            F.count("*").alias("record_count"),
            F.min("page").alias("first_page"),
            F.max("page").alias("last_page"),
        )
        .filter(F.col("page_count") > 1)
    )


def _summarize_pages(responses: DataFrame) -> DataFrame:
    """Return one summary row per page, dropping the response bodies before the shuffle."""
    return (
        validate_pages(responses).select(*PAGE_KEYS, "record_count", "fault").distinct()
    )


def _with_page_running_totals(summaries: DataFrame) -> DataFrame:
    record_count = F.coalesce("record_count", F.lit(0))
    running_exprs = {
        "records_so_far": record_count,
        "stops_so_far": (record_count == 0).cast("long"),
    }
    return with_running_totals(summaries, FETCH_KEYS, ["page"], running_exprs)
