"""Deduplication of listings, which may have conflicting records within a snapshot.

Ties are broken by sorting on the listing fields in ascending order with nulls last. The choice is
arbitrary, but deterministic across runs and independent of partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoplake.operators.joins import find_hot_key_hashes
from hoplake.operators.ranking import top_per_group
from hoplake.operators.records import (
    clean_records,
    filter_complete_records,
    filter_records_with_id,
)
from hoplake.schema import LISTING_FIELDS


def deduplicate_by_key(
    df: DataFrame, *keys: str, prefer: Sequence[Column] = ()
) -> DataFrame:
    """Keep the first row per key, ordered by ``prefer`` and then by the listing fields."""
    return top_per_group(df, keys, [*prefer, *_tiebreak_order()], 1).drop("rank_no")


def get_latest_listings(snapshots: DataFrame) -> DataFrame:
    """Return one raw row per listing, from the latest snapshot that contains it."""
    return deduplicate_by_key(
        filter_records_with_id(snapshots), "id", prefer=[F.desc("snapshot_date")]
    )


def daily_listings(snapshots: DataFrame, crowd: int = 10_000) -> DataFrame:
    """Return one cleaned record per snapshot date and listing.

    Rows are partitioned by id, so a window over a listing's dates needs no further shuffle. If an
    id has more than about ``crowd`` rows, each task first deduplicates by id and date to avoid
    skew. ``crowd`` affects performance only.
    """
    cleaned_df = clean_records(
        filter_complete_records(filter_records_with_id(snapshots))
    )
    if find_hot_key_hashes(filter_records_with_id(snapshots), ["id"], crowd):
        return deduplicate_by_key(cleaned_df, "id", "snapshot_date")

    listing_window = Window.partitionBy("id").orderBy(
        "snapshot_date", *_tiebreak_order()
    )
    is_duplicate = (
        F.lag("snapshot_date").over(listing_window).eqNullSafe(F.col("snapshot_date"))
    )
    return (
        cleaned_df.withColumn("is_repeat", is_duplicate)
        .filter("NOT is_repeat")
        .drop("is_repeat")
    )


def _tiebreak_order() -> list[Column]:
    return [F.asc_nulls_last(name) for name in LISTING_FIELDS]
