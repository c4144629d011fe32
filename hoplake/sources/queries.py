"""Queries that write and read lake tables using the input tables in ``sf_dir``.

Each query runs in a temporary lake and returns the data it reads back.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoplake.functions.keys import most_frequent
from hoplake.location import Location
from hoplake.operators.counts import gold_counts
from hoplake.plans.bronze import find_latest_valid_date, read_snapshots
from hoplake.plans.gold import publish_counts
from hoplake.plans.silver import import_silver
from hoplake.schema import RECORD_SCHEMA, RECORD_FIELDS, combine_schemas, text_columns
from hoplake.sources.inputs import BRONZE_LINES, SILVER_LEGACY, SILVER_STORE
from hoplake.sources.lake import Lake
from hoplake.sources.tables import Table, rebalance_by_key


def json_snapshot_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write raw lines partitioned by date and read them all back, including malformed ones."""
    lake = Lake.temporary(spark)
    lake.bronze.write(BRONZE_LINES.read(spark, sf_dir).drop("line_id"))
    return lake.bronze.read().select("snapshot_date", "record_json")


def json_snapshot_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the latest valid bronze snapshot as parsed records."""
    lake = Lake.temporary(spark)
    lines = BRONZE_LINES.read(spark, sf_dir)
    lake.bronze.write(lines)
    latest_date = find_latest_valid_date(lines)
    return read_snapshots(lake, [latest_date] if latest_date else [])


def repartition_by_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repartition silver by country, as is done before a write."""
    return rebalance_by_key(SILVER_STORE.read(spark, sf_dir), "country")


def partitioned_parquet_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write silver as Parquet partitioned by country and read every country back unchanged."""
    table = Lake.temporary(spark).split_table(
        "silver", "breweries", RECORD_SCHEMA, "country"
    )
    table.overwrite_splits(SILVER_STORE.read(spark, sf_dir))
    return table.read()


def parquet_dataset_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read all Parquet files under a path as records, logging a warning if there are none."""
    return Table(
        Location(spark, SILVER_STORE.path(sf_dir)), RECORD_SCHEMA
    ).read_or_warn()


def sorted_parquet_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the gold counts as Parquet, sorted by descending count within and across files."""
    lake = Lake.temporary(spark)
    publish_counts(lake, gold_counts(SILVER_STORE.read(spark, sf_dir)))
    return lake.gold.read()


def country_slice(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the silver partition of the country with the most rows, pruning all other partitions."""
    lake = Lake.temporary(spark)
    silver = SILVER_STORE.read(spark, sf_dir)
    import_silver(lake, silver)
    country_counts = silver.groupBy("country").count()
    (top_country,) = country_counts.agg(
        most_frequent(F.col("country"), F.col("count"))
    ).first()
    return lake.silver.read([top_country]).select(*RECORD_FIELDS)


def union_by_name(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write silver files with the current and legacy schemas to one table and read them back."""
    lake = Lake.temporary(spark)
    for source in (SILVER_STORE, SILVER_LEGACY):
        df = source.read(spark, sf_dir)
        lake.table("silver", "all_layouts", df.schema).append(df)
    return lake.load(
        "silver", "all_layouts", combine_schemas(RECORD_SCHEMA, text_columns("county"))
    )
