"""Streaming jobs that process all available data in the ``sf_dir`` input tables and then stop.

Each job writes to a temporary lake and returns the contents of its output table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoplake.functions.json_text import parse_object
from hoplake.schema import DATED_RECORD_SCHEMA, GOLD_KEYS, PAGE_KEYS
from hoplake.sources.inputs import (
    API_PAGES,
    BRONZE_LINES,
    CHANGES,
    SILVER_STORE,
    SNAPSHOTS,
    InputTable,
)
from hoplake.sources.lake import Lake
from hoplake.streaming import changes, gold, ingest
from hoplake.streaming.runner import read_parquet_stream


def stream_page_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the records of each valid page exactly once from a stream of API responses."""
    lake = Lake.temporary(spark)
    ingest.land_pages(
        _read_table_stream(API_PAGES, spark, sf_dir), lake
    ).awaitTermination()
    record_id = parse_object(F.col("record_json"), ["id"])["id"].alias("id")
    return (
        ingest.landing_table(lake)
        .read()
        .select(*PAGE_KEYS, "pos", record_id, "record_json")
    )


def stream_silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse, deduplicate and clean a stream of raw lines into silver rows for each date."""
    lake = Lake.temporary(spark)
    ingest.load_lines(
        _read_table_stream(BRONZE_LINES, spark, sf_dir), lake
    ).awaitTermination()
    return ingest.streamed_silver_table(lake).read().select(*DATED_RECORD_SCHEMA.names)


def stream_gold_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update the gold counts incrementally as silver files arrive."""
    lake = Lake.temporary(spark)
    gold.count_added_rows(
        _read_table_stream(SILVER_STORE, spark, sf_dir), lake
    ).awaitTermination()
    return gold.running_counts_table(lake).read()


def stream_latest_gold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain gold counts for each country's latest snapshot from a stream of snapshot rows."""
    lake = Lake.temporary(spark)
    gold.follow_snapshots(
        _read_table_stream(SNAPSHOTS, spark, sf_dir), lake
    ).awaitTermination()
    return (
        gold.latest_counts_table(lake)
        .read()
        .select(*GOLD_KEYS, "source_date", "brewery_count")
    )


def stream_current_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain one current, cleaned record per listing from the change feed."""
    lake = Lake.temporary(spark)
    changes.keep_current_records(
        _read_table_stream(CHANGES, spark, sf_dir), lake
    ).awaitTermination()
    return changes.current_records_table(lake).read()


def stream_live_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply deltas from the change feed to the counts of the stored silver table."""
    lake = Lake.temporary(spark)
    changes_df = _read_table_stream(CHANGES, spark, sf_dir)
    changes.keep_live_counts(
        changes_df, lake, silver=SILVER_STORE.read(spark, sf_dir)
    ).awaitTermination()
    return changes.live_counts_table(lake).read()


def stream_change_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count edits, deletes and late arrivals in the change feed per hour and country."""
    lake = Lake.temporary(spark)
    changes.monitor_changes(
        _read_table_stream(CHANGES, spark, sf_dir), lake
    ).awaitTermination()
    return changes.hourly_changes_table(lake).read()


def _read_table_stream(
    table: InputTable, spark: SparkSession, sf_dir: str
) -> DataFrame:
    return read_parquet_stream(spark, table.path(sf_dir), table.schema)
