"""Parse, validate, deduplicate and clean raw records for the silver layer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoplake.frames import with_expensive_columns
from hoplake.functions.cleaning import CLEANERS
from hoplake.functions.json_text import parse_object
from hoplake.functions.keys import fingerprint
from hoplake.schema import RECORD_FIELDS


def parse_lines(lines: DataFrame, on_malformed: Column | None = None) -> DataFrame:
    """Parse ``record_json`` into a new ``record`` struct column.

    ``record`` is null for lines that are not JSON objects, unless ``on_malformed`` raises an error.
    """
    record = parse_object(F.col("record_json"), RECORD_FIELDS)
    if on_malformed is not None:
        record = F.coalesce(record, on_malformed)
    return with_expensive_columns(lines, record=record)


def parse_valid_records(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return ``passthrough_cols`` and the record fields for each line that is a JSON object."""
    return (
        parse_lines(lines)
        .filter(F.isnotnull("record"))
        .select(*passthrough_cols, "record.*")
    )


def conform_to_record_schema(df: DataFrame) -> DataFrame:
    """Select the record fields by exact name, filling missing ones with null and dropping extras."""
    input_cols = set(df.columns)
    field_exprs = {
        name: F.col(name) if name in input_cols else F.lit(None)
        for name in RECORD_FIELDS
    }
    return df.select(
        *(expr.cast("string").alias(name) for name, expr in field_exprs.items())
    )


def require_non_null(df: DataFrame, *fields: str) -> DataFrame:
    """Drop rows in which any of the fields is null. Empty strings are allowed."""
    for name in fields:
        df = df.filter(F.isnotnull(name))
    return df


def filter_complete_records(df: DataFrame, partition_col: str = "country") -> DataFrame:
    """Keep rows with a non-null name, brewery type and partition key, as silver requires."""
    return require_non_null(df, "name", "brewery_type", partition_col)


def rejection_reason(partition_col: str = "country") -> Column:
    """Return the reason ``filter_complete_records`` drops a row, or null if the row is kept."""
    return (
        F.when(F.isnull("name"), "no_name")
        .when(F.isnull("brewery_type"), "no_type")
        .when(F.isnull(partition_col), f"no_{partition_col}")
    )


def filter_records_with_id(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null, non-empty id, which is needed to track a listing."""
    return df.filter(F.col("id") != "")


def clean_records(df: DataFrame) -> DataFrame:
    """Apply the cleaning rules, preserving all other columns and the column order."""
    return df.withColumns({name: rule(F.col(name)) for name, rule in CLEANERS.items()})


def deduplicate_with_counts(df: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Return ``group_cols`` and the occurrence count (``copies``) of each distinct record.

    Grouping by the record's fingerprint avoids shuffling all 16 fields.
    """
    grouped_records = df.groupBy(
        *group_cols, fingerprint(RECORD_FIELDS).alias("fingerprint")
    )
    return grouped_records.agg(F.count("*").alias("copies")).drop("fingerprint")


def silver_rows(df: DataFrame, partition_col: str = "country") -> DataFrame:
    """Return the complete, deduplicated and cleaned rows that a load writes to silver.

    Deduplication runs before cleaning, so rows that differ only in formatting are all kept. Extra
    columns are also compared: if ``snapshot_date`` is present, each date is deduplicated separately.
    """
    return clean_records(filter_complete_records(df, partition_col).distinct())
