"""Streaming ingestion of API pages and raw lines into the bronze and silver layers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StringType

from hoplake.functions.json_text import is_object
from hoplake.functions.keys import fingerprint
from hoplake.operators.pages import validate_pages, page_records, deduplicate_pages
from hoplake.operators.records import (
    clean_records,
    filter_complete_records,
    parse_valid_records,
)
from hoplake.schema import (
    DATED_RECORD_SCHEMA,
    FINGERPRINT_SCHEMA,
    PAGE_KEYS,
    RAW_LINE_SCHEMA,
    RECORD_FIELDS,
    RESPONSE_SCHEMA,
    columns,
    combine_schemas,
    project_schema,
)
from hoplake.sources.lake import Lake
from hoplake.streaming.runner import start_stream
from hoplake.streaming.sinks import AppendOnlyTable


def landing_table(lake: Lake) -> AppendOnlyTable:
    """Return the table of records from all valid pages, whether or not their fetch succeeded."""
    record_schema = columns(pos=IntegerType(), record_json=StringType())
    schema = combine_schemas(project_schema(RESPONSE_SCHEMA, PAGE_KEYS), record_schema)
    return AppendOnlyTable(lake.folder("bronze", "landing"), schema, "run_date")


def bad_pages_table(lake: Lake) -> AppendOnlyTable:
    """Return the quarantine table for invalid responses, with the reason in ``fault``."""
    schema = combine_schemas(RESPONSE_SCHEMA, columns(fault=StringType()))
    return AppendOnlyTable(lake.folder("bronze", "bad_pages"), schema, "run_date")


def streamed_silver_table(lake: Lake) -> AppendOnlyTable:
    """Return the date-partitioned silver table. ``raw_fingerprint`` hashes the uncleaned row."""
    schema = combine_schemas(
        DATED_RECORD_SCHEMA, columns(raw_fingerprint=FINGERPRINT_SCHEMA)
    )
    return AppendOnlyTable(
        lake.folder("silver", "streamed_breweries"), schema, "snapshot_date"
    )


def malformed_lines_table(lake: Lake) -> AppendOnlyTable:
    """Return the quarantine table for raw lines that are not valid JSON objects."""
    return AppendOnlyTable(
        lake.folder("silver", "malformed_lines"), RAW_LINE_SCHEMA, "snapshot_date"
    )


def land_pages(
    responses: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate pages, append the records of valid ones and quarantine invalid ones."""
    landing = landing_table(lake)
    bad_pages = bad_pages_table(lake)
    dedup_keys = ["attempt", "page"]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_dates = landing.values_in(batch_df)
        successful_df = deduplicate_pages(batch_df.filter(F.col("http_status") == 200))
        new_df = landing.unseen(successful_df, dedup_keys, run_dates, batch_id)
        landing.add(
            page_records(validate_pages(new_df).filter(F.isnull("fault"))), batch_id
        )
        invalid_df = validate_pages(batch_df).filter(F.isnotnull("fault"))
        bad_pages.add(
            bad_pages.unseen(invalid_df.distinct(), dedup_keys, run_dates, batch_id),
            batch_id,
        )

    return start_stream("land_pages", responses, lake, write_batch, interval)


def load_lines(
    lines: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Apply the silver rules to raw lines, deduplicating per date within and across batches."""
    silver = streamed_silver_table(lake)
    malformed = malformed_lines_table(lake)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        records_df = filter_complete_records(
            parse_valid_records(batch_df, "snapshot_date")
        ).distinct()
        records_df = records_df.withColumn(
            "raw_fingerprint", fingerprint(RECORD_FIELDS)
        )
        new_df = silver.unseen(
            records_df, ["raw_fingerprint"], silver.values_in(batch_df), batch_id
        )
        silver.add(clean_records(new_df), batch_id)
        malformed.add(batch_df.filter(~is_object(F.col("record_json"))), batch_id)

    return start_stream("load_lines", lines, lake, write_batch, interval)
