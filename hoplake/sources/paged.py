"""Fetch paginated endpoints with an unknown page count, distributing requests across executors."""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import partial, reduce
from itertools import count
from operator import or_
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, LongType, StringType

from hoplake.errors import FetchError, task_failures_as
from hoplake.frames import create_local_df, with_expensive_columns
from hoplake.functions.json_text import parse_object
from hoplake.operators.pages import get_ordered_records
from hoplake.schema import FETCH_KEYS, RECORD_FIELDS, RESPONSE_SCHEMA, columns
from hoplake.scratch import materialize
from hoplake.sources.lake import Lake
from hoplake.sources.page_client import GetPage, PageClient, PageResponse

ENDPOINT_SCHEMA = columns(run_date=DateType(), attempt=LongType(), url=StringType())

_PAGES_PER_BATCH = 64
_CHARACTERS_PER_BATCH = 256 * 1024
_FIRST_RECORD_PATTERN = re.compile(r"\s*\[\s*\{")
_ENDLESS_PAGINATION_MESSAGE = (
    "the endpoint has no end, as it serves the same records whatever the page number"
)


class PageSource(Protocol):
    """A source of page responses for the bronze job."""

    def responses(self, lake: Lake, run_date: date) -> DataFrame:
        """Return the responses from all attempts for a run date as ``RESPONSE_SCHEMA`` rows."""


@dataclass(frozen=True)
class ResponseLog:
    """A page source backed by a table of previously fetched responses."""

    log: DataFrame

    def responses(self, lake: Lake, run_date: date) -> DataFrame:
        return self.log.where(F.col("run_date") == run_date)


@dataclass(frozen=True)
class Paginator:
    """Reads each endpoint from page 1 through its first page without records.

    ``connections`` is the number of concurrent requests. If a connection receives an identical
    body for ``endless_after`` consecutive pages, the endpoint is assumed to ignore the page number
    and ``FetchError`` is raised. Set ``endless_after`` to ``None`` to disable this check.
    """

    client: PageClient = PageClient()
    connections: int = 8
    endless_after: int | None = 1000

    def scan(
        self, endpoints: DataFrame, fields: Sequence[str] = RECORD_FIELDS
    ) -> DataFrame:
        """Read all endpoints into one DataFrame of fetch keys, record position ``seq`` and fields.

        An endpoint with an invalid page before the end of its data is logged and yields no rows.
        """
        records = get_ordered_records(self.fetch(endpoints))
        parsed = with_expensive_columns(
            records, record=parse_object(F.col("record_json"), fields)
        )
        return parsed.select(*FETCH_KEYS, "seq", "record.*")

    def fetch(self, endpoints: DataFrame) -> DataFrame:
        """Fetch the responses for each row of ``endpoints``, which must match ``ENDPOINT_SCHEMA``.

        Each of the ``connections`` tasks requests every n-th page until it reaches one without
        records. Together they cover all pages up to the first such page without knowing the page
        count. Later pages may be included; the page operators ignore them. The responses are
        materialized so that subsequent actions do not repeat the requests.
        """
        with task_failures_as(
            FetchError(_ENDLESS_PAGINATION_MESSAGE),
            mentioning=_ENDLESS_PAGINATION_MESSAGE,
        ):
            return materialize(self._requests(endpoints))

    def fetch_into(
        self, lake: Lake, dated_urls: Iterable[tuple[date, str]]
    ) -> DataFrame:
        """Like ``fetch``, but write all responses, including failures, to the lake's response log.

        Each URL is assigned the next attempt number for its run date. Returns only new responses.
        """
        endpoints = []
        first_new_attempt = {}
        last_attempt = {}
        for run_date, url in dated_urls:
            if run_date not in last_attempt:
                logged_attempts = map(int, lake.responses.subfolder_values(run_date))
                last_attempt[run_date] = max(logged_attempts, default=0)
                first_new_attempt[run_date] = last_attempt[run_date] + 1
            last_attempt[run_date] += 1
            endpoints.append((run_date, last_attempt[run_date], url))
        responses = self._requests(
            create_local_df(lake.spark, endpoints, ENDPOINT_SCHEMA)
        )
        with task_failures_as(
            FetchError(_ENDLESS_PAGINATION_MESSAGE),
            mentioning=_ENDLESS_PAGINATION_MESSAGE,
        ):
            lake.responses.overwrite_splits(responses)
        is_new = [
            (F.col("run_date") == day) & (F.col("attempt") >= n)
            for day, n in first_new_attempt.items()
        ]
        return lake.responses.read(first_new_attempt).where(
            reduce(or_, is_new, F.lit(False))
        )

    def _requests(self, endpoints: DataFrame) -> DataFrame:
        lane_id = F.explode(F.sequence(F.lit(0), F.lit(self.connections - 1)))
        lanes = endpoints.withColumn("lane", lane_id).repartitionById(
            self.connections, "lane"
        )
        download = partial(_download, self.client, self.connections, self.endless_after)
        return lanes.sortWithinPartitions(*FETCH_KEYS).mapInArrow(
            download, RESPONSE_SCHEMA
        )


@dataclass(frozen=True)
class Endpoint:
    """A live endpoint accepting ``page`` and ``per_page``. All responses are stored in the lake."""

    url: str
    pager: Paginator = Paginator()

    def responses(self, lake: Lake, run_date: date) -> DataFrame:
        return self.pager.fetch_into(lake, [(run_date, self.url)])


def read_pages(
    get_page: GetPage, url: str, pages: Iterable[int], endless_after: int | None = None
) -> Iterator[dict]:
    """Yield responses for ``pages`` in order, up to and including the first without records."""
    last_body, repeat_count = None, 0
    for page in pages:
        response = get_page(url, page)
        now = datetime.now(UTC).replace(tzinfo=None)
        yield {
            "page": page,
            "fetched_at": now,
            "http_status": response.status,
            "body": response.body,
        }
        if not _has_records(response):
            return
        last_body, repeat_count = response.body, (
            repeat_count + 1 if response.body == last_body else 1
        )
        if repeat_count == endless_after:
            raise FetchError(_ENDLESS_PAGINATION_MESSAGE)


def _download(
    client: PageClient,
    lane_count: int,
    endless_after: int | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    get_page = client.connect()
    for batch in batches:
        for row in batch.to_pylist():
            responses = read_pages(
                get_page, row["url"], count(row["lane"] + 1, lane_count), endless_after
            )
            yield from _batch_responses(row | response for response in responses)


def _batch_responses(responses: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    """Yield Arrow batches, flushing on page count or total body length to limit memory use."""
    schema = to_arrow_schema(RESPONSE_SCHEMA)
    buffer = []
    buffered_chars = 0
    for response in responses:
        buffer.append(response)
        buffered_chars += len(response["body"] or "")
        if len(buffer) == _PAGES_PER_BATCH or buffered_chars >= _CHARACTERS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_chars = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def _has_records(response: PageResponse) -> bool:
    """Return whether the page appears to contain records, so that pagination should continue.

    Only the start of the body is checked. If the rest is malformed, validation fails the fetch.
    """
    return (
        response.status == 200
        and _FIRST_RECORD_PATTERN.match(response.body or "") is not None
    )
