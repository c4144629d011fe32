"""Column expressions for comparison, sort and partition keys."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from hoplake.schema import FINGERPRINT_SCHEMA

_FOLDER_LABEL_LENGTH = 40


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase text, so comparisons ignore case and surrounding spaces."""
    return F.lower(F.trim(text))


def split_words(text: Column | str) -> Column:
    """Split text into lowercase alphanumeric tokens."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def most_frequent(value: Column, count: Column) -> Column:
    """Aggregate to the non-null value with the highest count, breaking ties by smallest value."""
    return F.min(F.when(value.isNotNull(), F.struct(-count, value.alias("value"))))[
        "value"
    ]


def fingerprint(column_names: Sequence[str]) -> Column:
    """Return a 128-bit hash of the named columns for equality comparisons.

    It combines two independent 64-bit hashes, so the probability of any collision among a trillion
    distinct rows is about one in 10**15. ``xxhash64`` skips nulls, so null flags are hashed too.
    """
    hash_inputs = [
        value for name in column_names for value in (F.isnull(name), F.col(name))
    ]
    hashes = (
        F.xxhash64(F.lit(field), *hash_inputs).alias(field)
        for field in FINGERPRINT_SCHEMA.names
    )
    return F.struct(*hashes)


def partition_folder_key(text: Column) -> Column:
    """Build a path-safe partition key: a readable label followed by a hash of the exact value.

    Plain ``column=value`` partition directories turn ``''`` into null, fail on very long values
    and merge ``Peru`` with ``peru`` on case-insensitive storage.
    """
    label = F.regexp_replace(text, "[^A-Za-z0-9]+", "_").substr(1, _FOLDER_LABEL_LENGTH)
    return F.concat_ws("-", label, F.hex(F.xxhash64(text)))


def date_parts(date_col: Column) -> dict[str, Column]:
    """Return the zero-padded ``year``, ``month`` and ``day`` bronze partition values for a date."""
    return {
        "year": F.lpad(F.year(date_col).cast("string"), 4, "0"),
        "month": F.lpad(F.month(date_col).cast("string"), 2, "0"),
        "day": F.lpad(F.dayofmonth(date_col).cast("string"), 2, "0"),
    }
