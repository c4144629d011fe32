"""Individual pipeline steps as standalone queries over the input tables in ``sf_dir``.

Each query shows the effect of one transformation in isolation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoplake.functions import cleaning
from hoplake.functions.json_text import encode_object
from hoplake.functions.keys import date_parts
from hoplake.operators import counts, pages, records
from hoplake.schema import RECORD_FIELDS
from hoplake.sources.inputs import API_PAGES, SILVER_LEGACY, SILVER_STORE, SNAPSHOTS


def conform_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Conform legacy rows to the 16-field record schema, matching columns by name."""
    return records.conform_to_record_schema(SILVER_LEGACY.read(spark, sf_dir))


def require_name(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the raw rows with a non-null name."""
    return records.require_non_null(SNAPSHOTS.read(spark, sf_dir), "name")


def require_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the raw rows with a non-null brewery type."""
    return records.require_non_null(SNAPSHOTS.read(spark, sf_dir), "brewery_type")


def drop_null_partition_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop raw rows with a null country, the silver partition key."""
    return records.require_non_null(SNAPSHOTS.read(spark, sf_dir), "country")


def dedup_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove exact duplicates from each day's raw rows."""
    return SNAPSHOTS.read(spark, sf_dir).distinct()


def clean_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean the phone, postal code and website URL of each raw row."""
    return records.clean_records(SNAPSHOTS.read(spark, sf_dir))


def phone_digits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Strip non-digit characters from each raw phone number."""
    phone = cleaning.phone_digits(F.col("phone")).alias("phone")
    return SNAPSHOTS.read(spark, sf_dir).select("snapshot_date", "id", phone)


def trim_postal_code(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trim leading and trailing spaces from each raw postal code."""
    postal_code = cleaning.trim_postal_code(F.col("postal_code")).alias("postal_code")
    return SNAPSHOTS.read(spark, sf_dir).select("snapshot_date", "id", postal_code)


def url_has_web_scheme(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag whether each raw website URL starts with an HTTP(S) scheme."""
    has_scheme = cleaning.has_web_scheme(F.col("website_url")).alias("has_web_scheme")
    return SNAPSHOTS.read(spark, sf_dir).select("snapshot_date", "id", has_scheme)


def null_invalid_url(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each raw website URL, or null if it has no HTTP(S) scheme."""
    url = cleaning.web_url_or_null(F.col("website_url")).alias("website_url")
    return SNAPSHOTS.read(spark, sf_dir).select("snapshot_date", "id", url)


def date_partition_parts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Derive the bronze partition columns (year, month and day) for each raw row."""
    df = SNAPSHOTS.read(spark, sf_dir).select("snapshot_date", "id")
    return df.withColumns(date_parts(F.col("snapshot_date")))


def serialize_json_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Serialize each raw row as one line of JSON."""
    record_json = encode_object(RECORD_FIELDS).alias("record_json")
    return SNAPSHOTS.read(spark, sf_dir).select("snapshot_date", record_json)


def parse_json_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the records of every valid page into the 16 record fields."""
    return pages.decode_pages(API_PAGES.read(spark, sf_dir), RECORD_FIELDS)


def concat_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Concatenate the records of each successful fetch, numbered in the order served."""
    return pages.get_ordered_records(API_PAGES.read(spark, sf_dir))


def count_by_location_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count silver rows by country, state, city and type."""
    return counts.gold_counts(SILVER_STORE.read(spark, sf_dir))


def sort_by_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the gold counts in descending order."""
    return count_by_location_type(spark, sf_dir).orderBy(*counts.count_desc_order())
