"""Helpers for reading Arrow text batches in chunks to keep task memory bounded."""

import re
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

Item = TypeVar("Item")

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_WHITESPACE_PATTERN = re.compile(rb"\s")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already sets a limit.

    Several copies of a batch are held off-heap, which at Spark's default size takes much of a small
    executor's memory. The setting must stay in place, as Spark reads it when an action runs.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")


def as_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Yield each text as UTF-8 bytes, treating nulls as empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def as_strings(texts: pa.Array) -> Iterator[str]:
    """Decode each text, treating nulls as empty and invalid UTF-8 as replacement characters."""
    return (text.decode(errors="replace") for text in as_bytes(texts))


def chunk_at_whitespace(text: bytes, chunk_size: int) -> Iterator[bytes]:
    """Split text into chunks, each ending at the first whitespace after ``chunk_size`` bytes."""
    start = 0
    while start < len(text):
        match = _WHITESPACE_PATTERN.search(text, start + chunk_size)
        end = match.end() if match else len(text)
        yield text[start:end]
        start = end


def batch_by_size(
    items: Iterable[Item], size_fn: Callable[[Item], int], target_size: float
) -> Iterator[list[Item]]:
    """Batch all items in order, flushing each batch once its total size reaches ``target_size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def extend_hashes(hashes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Extend each 32-bit n-gram hash by one code. The high bits are the best mixed."""
    return ((hashes ^ (hashes >> 15)) + codes) * _HASH_MULTIPLIER


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its run: lengths 2 and 3 give 0, 1, 0, 1, 2."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
