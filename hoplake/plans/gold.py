"""Gold jobs: aggregate brewery counts by country, state, city and type."""

import logging

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from hoplake.operators.counts import daily_counts, gold_counts, count_desc_order
from hoplake.operators.loads import get_latest_loads
from hoplake.operators.timeline import Timeline
from hoplake.schema import GOLD_SCHEMA, GOLD_KEYS, columns, combine_schemas
from hoplake.scratch import scratch_scope
from hoplake.sources.lake import Lake
from hoplake.sources.tables import PartitionedTable

log = logging.getLogger(__name__)

_PREVIEW_SIZE = 5


def country_counts_table(lake: Lake) -> PartitionedTable:
    """Return the gold table partitioned by country, with each partition's ``source_date``."""
    schema = combine_schemas(GOLD_SCHEMA, columns(source_date=DateType()))
    return lake.split_table("gold", "brewery_counts_by_country", schema, "country")


def daily_counts_table(lake: Lake) -> PartitionedTable:
    """Return the table of historical gold counts, partitioned by snapshot date."""
    schema = combine_schemas(columns(snapshot_date=DateType()), GOLD_SCHEMA)
    return lake.split_table(
        "gold", "daily_brewery_counts", schema, "snapshot_date", gather=False
    )


def run_gold(
    lake: Lake, single_file: bool = False, split_by: str = "country"
) -> list[Row]:
    """Fully refresh gold from silver, then log and return the five largest groups.

    Gold is empty if silver is empty or missing. ``split_by`` selects which silver partition layout
    to read.
    """
    publish_counts(lake, gold_counts(lake.silver_by(split_by).read()), single_file)
    top_groups = lake.gold.read().orderBy(*count_desc_order()).take(_PREVIEW_SIZE)
    for group in top_groups:
        log.info("largest groups: %s", group.asDict())
    if not top_groups:
        log.warning("silver has no rows, so gold is empty")
    return top_groups


def publish_counts(lake: Lake, counts: DataFrame, single_file: bool = False) -> None:
    """Overwrite gold with the counts, sorted descending across files in file name order.

    ``single_file`` is for tools that can only read one file; a single task then writes all groups.
    """
    if single_file:
        lake.gold.replace(
            counts.repartition(1).sortWithinPartitions(*count_desc_order())
        )
    else:
        lake.gold.replace(counts.orderBy(*count_desc_order()))


def compare_with_silver(lake: Lake) -> DataFrame:
    """Return each silver country's row count alongside its gold group count and total.

    ``gold_total`` equals ``silver_rows`` wherever gold is up to date.
    """
    silver_stats_df = (
        lake.silver.read()
        .groupBy("country")
        .agg(
            F.max("source_date").alias("source_date"), F.count("*").alias("silver_rows")
        )
    )
    gold_stats_df = (
        lake.gold.read()
        .groupBy("country")
        .agg(
            F.count("*").alias("gold_groups"),
            F.sum("brewery_count").alias("gold_total"),
        )
    )
    return silver_stats_df.join(gold_stats_df, "country", "left").fillna(
        0, ["gold_groups", "gold_total"]
    )


def initialize_country_counts(lake: Lake, silver_df: DataFrame) -> None:
    """Build the per-country counts from all of silver as a baseline for incremental refreshes."""
    counts = gold_counts(silver_df).withColumn("source_date", F.lit(None).cast("date"))
    country_counts_table(lake).replace(counts)


def refresh_country_counts(lake: Lake, snapshots: DataFrame) -> None:
    """Overwrite counts only for the countries loaded from the snapshots, without reading silver."""
    with scratch_scope(lake.spark):
        counts = daily_counts(get_latest_loads(snapshots), *GOLD_KEYS)
        refreshed_df = counts.withColumnRenamed("snapshot_date", "source_date")
        country_counts_table(lake).overwrite_splits(refreshed_df)


def write_daily_counts(lake: Lake, snapshots: DataFrame) -> None:
    """Write counts per snapshot date, overwriting only those date partitions."""
    counts = daily_counts(snapshots, *GOLD_KEYS)
    daily_counts_table(lake).replace_splits(counts, Timeline.of(snapshots).dates)
