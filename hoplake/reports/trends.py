"""Reports on changes between consecutive daily snapshots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoplake.functions.keys import fingerprint
from hoplake.operators.changes import winning_changes
from hoplake.operators.counts import count_by, daily_counts
from hoplake.operators.joins import join_summary
from hoplake.operators.listings import daily_listings
from hoplake.operators.loads import get_latest_load_dates, filter_to_loads
from hoplake.operators.records import (
    filter_complete_records,
    filter_records_with_id,
    require_non_null,
)
from hoplake.operators.timeline import Timeline
from hoplake.schema import GOLD_KEYS, LISTING_FIELDS, RECORD_FIELDS
from hoplake.scratch import materialize


def count_changes(snapshots: DataFrame, *keys: str) -> DataFrame:
    """Return groups whose silver row count changed since the previous snapshot.

    ``keys`` defaults to the gold grouping keys.
    """
    keys = keys or GOLD_KEYS
    counts = daily_counts(snapshots, *keys)
    before, after = (F.coalesce(col_name, F.lit(0)) for col_name in ("before", "after"))
    return (
        Timeline.of(snapshots)
        .differences(counts, keys, F.col("brewery_count"))
        .select(
            "snapshot_date",
            *keys,
            "previous_date",
            before.alias("previous_count"),
            after.alias("brewery_count"),
            (after - before).alias("count_change"),
        )
    )


def volume_alerts(
    snapshots: DataFrame, drop_percent: int = 80, surge_percent: int = 125
) -> DataFrame:
    """Flag loads in which a country appears, disappears or has a sharp change in row count.

    These anomalies can indicate a truncated fetch.
    """
    before = F.col("previous_count")
    after = F.col("brewery_count")
    alert = (
        F.when(before == 0, "appeared")
        .when(after == 0, "vanished")
        .when(after * 100 < before * drop_percent, "drop")
        .when(after * 100 > before * surge_percent, "surge")
    )
    return (
        count_changes(snapshots, "country")
        .filter(alert.isNotNull())
        .select(
            "snapshot_date",
            "country",
            "previous_date",
            before.alias("previous_rows"),
            after.alias("current_rows"),
            alert.alias("alert"),
        )
    )


def stale_countries(snapshots: DataFrame, silver: DataFrame) -> DataFrame:
    """Find countries that remain in silver and gold but are absent from the latest snapshot.

    ``silver`` is the state of the table before the snapshots were loaded.
    """
    latest_date = Timeline.of(snapshots).latest()
    load_date = F.col("snapshot_date")
    last_load_dates = materialize(get_latest_load_dates(snapshots))
    stale_records = filter_to_loads(
        snapshots, last_load_dates.filter(load_date < latest_date)
    )
    never_loaded = count_by(silver, "country").join(
        last_load_dates, "country", "left_anti"
    )
    return (
        daily_counts(stale_records, "country")
        .unionByName(never_loaded, allowMissingColumns=True)
        .select(
            "country",
            load_date.alias("last_loaded"),
            F.date_diff(latest_date, load_date).alias("days_stale"),
            F.col("brewery_count").alias("stale_rows"),
        )
    )


def snapshot_diff(snapshots: DataFrame) -> DataFrame:
    """Return listings ``added``, ``removed`` or ``changed`` since the previous snapshot."""
    before, after = F.col("before"), F.col("after")
    kind = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    diff_fields = (
        F.when(~before[name].eqNullSafe(after[name]), name) for name in LISTING_FIELDS
    )
    return (
        Timeline.of(snapshots)
        .differences(daily_listings(snapshots), ["id"], F.struct(*LISTING_FIELDS))
        .select(
            "snapshot_date",
            "id",
            "previous_date",
            kind.alias("change_kind"),
            F.when(kind == "changed", F.concat_ws(",", *diff_fields)).alias(
                "changed_fields"
            ),
        )
    )


def type_transitions(snapshots: DataFrame) -> DataFrame:
    """Count openings, closures and other type changes between a listing's consecutive snapshots."""
    daily_types = (
        require_non_null(filter_records_with_id(snapshots), "brewery_type")
        .groupBy("id", "snapshot_date")
        .agg(F.min("brewery_type").alias("to_type"))
    )
    previous_type = F.lag("to_type").over(
        Window.partitionBy("id").orderBy("snapshot_date")
    )
    return (
        daily_types.withColumn("from_type", previous_type)
        .filter(F.col("from_type") != F.col("to_type"))
        .groupBy("snapshot_date", "from_type", "to_type")
        .agg(F.count("*").alias("id_count"))
    )


def listing_retention(snapshots: DataFrame) -> DataFrame:
    """Compute the retention of each ``first_seen`` cohort in every snapshot from that date on.

    A snapshot with no listings from the cohort still gets a row, with a count of 0.
    """
    daily_ids = (
        filter_complete_records(filter_records_with_id(snapshots))
        .select("id", "snapshot_date")
        .distinct()
    )
    counts = F.map_from_entries(
        F.collect_list(F.struct("snapshot_date", "count"))
    ).alias("counts")
    dates = F.lit(list(Timeline.of(snapshots).dates)).cast("array<date>")
    listed_count = F.coalesce(F.col("counts")[F.col("snapshot_date")], F.lit(0))
    cohorts = (
        daily_ids.withColumn(
            "first_seen", F.min("snapshot_date").over(Window.partitionBy("id"))
        )
        .groupBy("first_seen", "snapshot_date")
        .count()
        .groupBy("first_seen")
        .agg(counts)
        .withColumn("snapshot_date", F.explode(dates))
        .filter(F.col("snapshot_date") >= F.col("first_seen"))
        .select("first_seen", "snapshot_date", listed_count.alias("listed_count"))
    )
    cohort_size = F.max("listed_count").over(Window.partitionBy("first_seen"))
    return cohorts.withColumn("listed_share", F.col("listed_count") / cohort_size)


def snapshot_freshness(snapshots: DataFrame, changes: DataFrame) -> DataFrame:
    """Compare each snapshot with the changes made before its date and count listings by verdict.

    An upsert is classified as ``current``, ``differs`` or ``missing``, and a delete as ``gone``
    or ``lingering``.
    """
    keys = ["snapshot_date", "id"]
    expected = _get_expected_states(changes, Timeline.of(snapshots))
    changed_ids = filter_records_with_id(changes).select("id").distinct()
    fingerprints = snapshots.select(*keys, fingerprint(RECORD_FIELDS).alias("content"))
    actual = join_summary(fingerprints, changed_ids, ["id"])
    # Match expected and actual rows with a union and two aggregations to avoid skew from hot IDs.
    is_found = F.col("is_found")
    is_delete = F.col("is_delete")
    listings = (
        expected.unionByName(actual, allowMissingColumns=True)
        .groupBy(*keys, "content")
        .agg(
            F.max(is_delete).alias("is_delete"),
            F.bool_or(is_delete.isNull()).alias("is_found"),
        )
        .groupBy(*keys)
        .agg(
            F.max(is_delete).alias("is_delete"),
            F.bool_or(is_found).alias("is_found"),
            F.bool_or(is_found & is_delete.isNotNull()).alias("is_current"),
        )
    )
    verdict = (
        F.when(is_delete, F.when(is_found, "lingering").otherwise("gone"))
        .when(F.col("is_current"), "current")
        .when(is_found, "differs")
        .otherwise("missing")
    )
    return (
        listings.filter(is_delete.isNotNull())
        .groupBy("snapshot_date", verdict.alias("verdict"))
        .agg(F.count("*").alias("id_count"))
    )


def _get_expected_states(changes: DataFrame, timeline: Timeline) -> DataFrame:
    """Return each listing's latest change strictly before each snapshot date."""
    dates = F.lit(list(timeline.dates)).cast("array<date>")
    change_date = F.col("changed_at").cast("date")
    binned_changes = changes.withColumns(
        {
            "content": fingerprint(RECORD_FIELDS),
            "dates_missed": F.size(F.filter(dates, lambda day: day <= change_date)),
        }
    )
    # Keep one change per ID and snapshot interval so window partitions stay small for hot IDs.
    latest = winning_changes(
        binned_changes, ["is_delete", "content"], within=["dates_missed"]
    )
    start = F.col("dates_missed")
    end = F.lead(start, default=len(timeline.dates)).over(
        Window.partitionBy("id").orderBy(start)
    )
    valid_date = F.explode(F.slice(dates, start + 1, F.col("end") - start)).alias(
        "snapshot_date"
    )
    return latest.withColumn("end", end).select(
        valid_date, "id", "is_delete", "content"
    )
