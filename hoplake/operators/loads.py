"""Compute the final state of a series of daily loads without replaying each one.

Each load fully overwrites its country partitions, so every country ends up with rows from a single
date. That date is derived from per-country aggregates and then used to filter the snapshots.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoplake.operators.counts import count_by, daily_counts
from hoplake.operators.joins import join_materialized
from hoplake.operators.records import filter_complete_records
from hoplake.operators.timeline import Timeline
from hoplake.scratch import materialize


def get_latest_load_dates(
    snapshots: DataFrame, partition_col: str = "country"
) -> DataFrame:
    """Return the latest ``snapshot_date`` with complete records for each partition."""
    latest_date = F.max("snapshot_date").alias("snapshot_date")
    return (
        filter_complete_records(snapshots, partition_col)
        .groupBy(partition_col)
        .agg(latest_date)
    )


def get_latest_loads(snapshots: DataFrame, partition_col: str = "country") -> DataFrame:
    """Return the rows from the latest load of each partition."""
    return filter_to_loads(
        snapshots, materialize(get_latest_load_dates(snapshots, partition_col))
    )


def validate_load_sizes(
    snapshots: DataFrame, silver: DataFrame, min_percent: int
) -> DataFrame:
    """Return each country's last accepted ``snapshot_date`` and its rejected dates (``held_back``).

    A load is rejected if its row count is below ``min_percent`` of the rows it would overwrite:
    initially those in ``silver``, then those of the last accepted load. The date is null if no
    load is accepted.
    """
    row_count = F.col("brewery_count")
    loads = F.sort_array(F.collect_list(F.struct("snapshot_date", row_count))).alias(
        "one_per_date"
    )
    loads_by_country = daily_counts(snapshots, "country").groupBy("country").agg(loads)
    initial_state = F.struct(
        F.lit(None).cast("date").alias("snapshot_date"),
        F.coalesce(row_count, F.lit(0)).alias("brewery_count"),
        F.array().cast("array<date>").alias("held_back"),
    )

    def apply_load(state: Column, load: Column) -> Column:
        meets_threshold = (
            load["brewery_count"] * 100 >= state["brewery_count"] * min_percent
        )
        rejected_dates = F.array_append(state["held_back"], load["snapshot_date"])
        accepted_state = load.withField("held_back", state["held_back"])
        return F.when(meets_threshold, accepted_state).otherwise(
            state.withField("held_back", rejected_dates)
        )

    return (
        loads_by_country.join(count_by(silver, "country"), "country", "left")
        .withColumn("final", F.aggregate("one_per_date", initial_state, apply_load))
        .select("country", "final.snapshot_date", "final.held_back")
    )


def filter_to_loads(snapshots: DataFrame, loads: DataFrame) -> DataFrame:
    """Filter to the materialized (partition, date) pairs, pruning other dates from the scan."""
    is_load_date = F.col("snapshot_date").isin(*Timeline.of(loads).dates)
    return join_materialized(
        snapshots.filter(is_load_date), loads, loads.columns, "left_semi"
    )
