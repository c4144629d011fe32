"""HTTP client that fetches individual pages from a paginated API. Runs on executors."""

import logging
import math
from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, field
from email.message import Message
from functools import partial
from http.client import HTTPException
from time import sleep
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import BaseHandler, OpenerDirector, Request, build_opener

from hoplake.schema import PAGE_SIZE

log = logging.getLogger(__name__)

_RETRYABLE_STATUSES = frozenset({None, 408, 429, 500, 502, 503, 504})


class PageResponse(NamedTuple):
    """The result of a page request. ``status`` and ``body`` are ``None`` if no response arrived."""

    status: int | None
    body: str | None
    retry_after: int = 0


GetPage = Callable[[str, int], PageResponse]


@dataclass(frozen=True)
class PageClient:
    """HTTP client for a paginated endpoint.

    Timeouts, throttling and server errors are retried up to ``retries`` times, using exponential
    backoff or the server's ``Retry-After`` delay, whichever is longer. The delay is unbounded
    unless capped by ``longest_pause_seconds``; a warning is logged when the cap shortens it.
    ``handlers`` are ``urllib`` handlers, e.g. for a proxy or authentication.
    """

    page_size: int = PAGE_SIZE
    timeout_seconds: float = 30.0
    retries: int = 3
    pause_seconds: float = 1.0
    longest_pause_seconds: float = math.inf
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    handlers: Sequence[BaseHandler] = ()

    def connect(self) -> GetPage:
        """Return a function that fetches a page given an endpoint URL and a page number."""
        return partial(self._get, build_opener(*self.handlers))

    def _get(self, opener: OpenerDirector, url: str, page: int) -> PageResponse:
        query = urlencode({"page": page, "per_page": self.page_size})
        page_url = f"{url}{'&' if '?' in url else '?'}{query}"
        response = self._send(opener, page_url)
        for retry in range(self.retries):
            if response.status not in _RETRYABLE_STATUSES:
                break
            delay = max(self.pause_seconds * 2**retry, response.retry_after)
            if delay > self.longest_pause_seconds:
                log.warning(
                    "asking for page %d again before its %g s are over", page, delay
                )
            sleep(min(delay, self.longest_pause_seconds))
            response = self._send(opener, page_url)
        return response

    def _send(self, opener: OpenerDirector, page_url: str) -> PageResponse:
        request = Request(
            page_url, headers={"Accept": "application/json", **self.headers}
        )
        try:
            with opener.open(request, timeout=self.timeout_seconds) as response:
                return PageResponse(
                    response.status, _decode_body(response.read(), response.headers)
                )
        except HTTPError as error:
            retry_after, body = error.headers.get("Retry-After", ""), None
            with error, suppress(OSError, HTTPException):
                body = _decode_body(error.read(), error.headers)
            return PageResponse(
                error.code, body, int(retry_after) if retry_after.isdecimal() else 0
            )
        except (OSError, HTTPException):
            return PageResponse(None, None)


def _decode_body(content: bytes, headers: Message) -> str | None:
    """Decode the response body, or return ``None`` if it cannot be decoded.

    A missing body fails page validation, whereas guessing the encoding could corrupt records.
    """
    charset = headers.get_content_charset("utf-8")
    try:
        return content.decode(charset).removeprefix("\N{BYTE ORDER MARK}")
    except (UnicodeDecodeError, LookupError):
        return None
