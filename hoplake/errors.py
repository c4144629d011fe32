"""Exceptions raised by lake jobs. Each leaves the stored tables unchanged."""

from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException


class LakeError(Exception):
    """Base class for lake job errors."""


class FetchError(LakeError):
    """No fetch attempt for a run date retrieved all pages."""


class MissingSnapshotError(LakeError):
    """Bronze has no snapshot for a date, not even an empty one."""


class MalformedSnapshotError(LakeError):
    """A bronze snapshot contains lines that are not valid JSON objects."""


class PartitionLayoutError(LakeError):
    """A directory contains data that does not match its table's partition layout."""


@contextmanager
def task_failures_as(error: LakeError, *, mentioning: str) -> Iterator[None]:
    """Raise ``error`` if a Spark task in the block fails with ``mentioning`` in its message.

    Spark propagates a task's exception only as text, wrapped in its own exception type.
    """
    try:
        yield
    except (PySparkException, Py4JJavaError) as exc:
        if mentioning in str(exc):
            raise error from exc
        raise
