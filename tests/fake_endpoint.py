"""A fake API endpoint that handles HTTP requests in-process, without opening a socket."""

import json
import sys
from email.message import Message
from io import BytesIO
from urllib.error import URLError
from urllib.parse import parse_qsl, urlsplit
from urllib.request import HTTPHandler
from urllib.response import addinfourl

from pyspark import cloudpickle

from hoplake.sources.page_client import PageClient
from hoplake.sources.paged import Endpoint, Paginator

cloudpickle.register_pickle_by_value(sys.modules[__name__])

URL = "http://directory.example/breweries"


class FakeServer(HTTPHandler):
    """Serves 1-indexed ``pages``, each a record count, a body or a ``(status, body)`` tuple."""

    def __init__(self, pages, beyond=0):
        super().__init__()
        self.pages = pages
        self.beyond = beyond
        self.requests = []

    def http_open(self, request):
        self.requests.append(request)
        page = int(dict(parse_qsl(urlsplit(request.full_url).query))["page"])
        response_spec = self.answer(page)
        if isinstance(response_spec, int):
            listing = {
                "name": "Kettle",
                "brewery_type": "micro",
                "country": "X",
                "extra": [1],
            }
            response_spec = json.dumps(
                [{"id": f"{page}-{n}", **listing} for n in range(response_spec)]
            )
        status, body = (
            response_spec if isinstance(response_spec, tuple) else (200, response_spec)
        )
        if status is None:
            raise URLError("timed out")
        headers = Message()
        headers["Retry-After"] = "7" if status == 429 else ""
        content = BytesIO(body if isinstance(body, bytes) else body.encode())
        response = addinfourl(content, headers, request.full_url, status)
        response.msg = "made up"
        return response

    def answer(self, page):
        return self.pages[page - 1] if page <= len(self.pages) else self.beyond


class FlakyServer(FakeServer):
    """Returns the configured responses in sequence, regardless of the requested page."""

    def answer(self, page):
        return super().answer(len(self.requests))


class PageOverflowServer(FakeServer):
    """Wraps page numbers at 32 bits and treats page 0 as page 1."""

    def answer(self, page):
        return super().answer(page % 2**32 or 1)


class RequestValidatingServer(FakeServer):
    """Rejects requests without the expected team header or with a timeout over five seconds."""

    def answer(self, page):
        request = self.requests[-1]
        is_valid = request.get_header("X-team") == "maps" and request.timeout <= 5
        return super().answer(page) if is_valid else (403, "who?")


class GrowingServer(FakeServer):
    """Adds two pages immediately after it first serves any records."""

    def __init__(self, pages, marker):
        super().__init__(pages)
        self.marker = marker

    def answer(self, page):
        if self.marker.exists() and len(self.pages) < page <= len(self.pages) + 2:
            return 1
        if page <= len(self.pages):
            self.marker.touch()
        return super().answer(page)


def endpoint(server, **options):
    return Endpoint(
        URL,
        Paginator(PageClient(retries=0, handlers=[server]), connections=3, **options),
    )
