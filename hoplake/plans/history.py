"""Jobs that track listing history across daily snapshots."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, IntegerType, LongType

from hoplake.operators.listings import daily_listings, deduplicate_by_key
from hoplake.operators.records import (
    clean_records,
    filter_complete_records,
    filter_records_with_id,
)
from hoplake.operators.timeline import Timeline
from hoplake.schema import RECORD_SCHEMA, RECORD_FIELDS, columns, combine_schemas
from hoplake.sources.lake import Lake
from hoplake.sources.tables import Table

_OBSERVATION_SCHEMA = columns(
    first_seen=DateType(),
    last_seen=DateType(),
    dates_seen=LongType(),
    is_listed=BooleanType(),
)
_VALIDITY_SCHEMA = columns(
    version_no=IntegerType(), valid_from=DateType(), valid_to=DateType()
)


def listings_table(lake: Lake) -> Table:
    """Return the table holding the latest record of every listing, including delisted ones."""
    return lake.table(
        "silver", "listings", combine_schemas(RECORD_SCHEMA, _OBSERVATION_SCHEMA)
    )


def versions_table(lake: Lake) -> Table:
    """Return the SCD Type 2 table of listing versions, valid over ``[valid_from, valid_to)``."""
    return lake.table(
        "silver", "listing_versions", combine_schemas(RECORD_SCHEMA, _VALIDITY_SCHEMA)
    )


def merge_snapshots(
    lake: Lake, snapshots: DataFrame, full_refresh: bool = False
) -> None:
    """Merge dated snapshots into the listings table, in any order or batching.

    Merged dates are saved in the table's metadata in the same step that replaces its data. Later
    merges skip those dates, so merging is idempotent and old snapshots are not reread. If a merged
    snapshot has since been overwritten, use ``full_refresh`` to rebuild the table from only the
    given snapshots.
    """
    table = listings_table(lake)
    existing_df, metadata = (
        (table.empty(), {}) if full_refresh else (table.read(), table.notes())
    )
    merged_dates = {date.fromisoformat(day) for day in metadata.get("merged_dates", [])}
    new_dates = set(Timeline.of(snapshots).dates) - merged_dates
    if not new_dates:
        return

    new_df = clean_records(
        filter_complete_records(
            filter_records_with_id(
                snapshots.filter(F.col("snapshot_date").isin(new_dates))
            )
        )
    )
    dates = sorted(merged_dates | new_dates)
    table.replace(
        _merge_listings(existing_df, new_df).withColumn(
            "is_listed", F.col("last_seen") == dates[-1]
        ),
        notes={"merged_dates": [day.isoformat() for day in dates]},
    )


def build_versions(lake: Lake, snapshots: DataFrame) -> None:
    """Rebuild the versions table from all dated snapshots."""
    versions_table(lake).replace(listing_versions(snapshots))


def listing_versions(snapshots: DataFrame) -> DataFrame:
    """Collapse consecutive snapshots in which a listing is unchanged into one version row."""
    daily_df = Timeline.of(snapshots).with_neighbours(daily_listings(snapshots))
    id_window = Window.partitionBy("id").orderBy("snapshot_date")
    unbounded_window = id_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    record = F.struct(*RECORD_FIELDS)
    previous_end = F.lag("next_date").over(id_window)
    is_same_version = (previous_end == F.col("snapshot_date")) & (
        F.lag(record).over(id_window) == record
    )
    version_starts_df = daily_df.withColumns(
        {
            "earlier_end": previous_end,
            "final_end": F.last("next_date").over(unbounded_window),
            "continues": is_same_version.eqNullSafe(True),
        }
    ).filter(~F.col("continues"))
    return version_starts_df.select(
        *RECORD_FIELDS,
        F.row_number().over(id_window).alias("version_no"),
        F.col("snapshot_date").alias("valid_from"),
        F.coalesce(F.lead("earlier_end").over(id_window), "final_end").alias(
            "valid_to"
        ),
    )


def listings_as_of(versions: DataFrame, as_of_date: date) -> DataFrame:
    """Return the listings as of the latest snapshot on or before ``as_of_date``."""
    has_started = F.col("valid_from") <= as_of_date
    return versions.filter(
        has_started & (F.isnull("valid_to") | (F.col("valid_to") > as_of_date))
    )


def _merge_listings(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Upsert ``new_df`` into the existing listings. It must contain only unmerged dates."""
    records = existing_df.select(*RECORD_FIELDS, "last_seen").union(
        new_df.select(*RECORD_FIELDS, "snapshot_date")
    )
    stats_df = (
        existing_df.select("id", "first_seen", "dates_seen")
        .union(new_df.select("id", "snapshot_date", F.lit(1)).distinct())
        .groupBy("id")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.sum("dates_seen").alias("dates_seen"),
        )
    )
    return deduplicate_by_key(records, "id", prefer=[F.desc("last_seen")]).join(
        stats_df, "id"
    )
