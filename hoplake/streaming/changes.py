"""Streaming jobs over the CDC feed, which can contain late, out-of-order and duplicate events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StringType, TimestampNTZType

from hoplake.operators.changes import get_valid_upserts, winning_changes
from hoplake.operators.joins import join_materialized
from hoplake.operators.records import filter_complete_records
from hoplake.schema import (
    CHANGE_SCHEMA,
    GOLD_SCHEMA,
    GOLD_KEYS,
    RECORD_SCHEMA,
    RECORD_FIELDS,
    columns,
    combine_schemas,
    project_schema,
)
from hoplake.scratch import materialize
from hoplake.sources.lake import Lake
from hoplake.streaming.runner import start_stream
from hoplake.streaming.sinks import (
    AppendOnlyTable,
    MergeOnReadTable,
    Transform,
    make_sum_aggregator,
)

LATE_AFTER_HOURS = 24

# Batch id for the initial state loaded from silver. Streaming batch ids start at 0.
_BOOTSTRAP_BATCH_ID = -1

# Maximum number of ids to push down as a scan filter, which skips non-matching data pages.
_MAX_LOOKUP_IDS = 512

_LATEST_CHANGE_SCHEMA = combine_schemas(
    RECORD_SCHEMA,
    project_schema(CHANGE_SCHEMA, ["change_id", "changed_at", "is_delete"]),
)
_GOLD_CONTRIBUTION_SCHEMA = combine_schemas(columns(id=StringType()), GOLD_SCHEMA)
_CHANGE_EVENT_SCHEMA = combine_schemas(
    project_schema(
        CHANGE_SCHEMA,
        ["change_id", "changed_at", "received_at", "is_delete", "country"],
    ),
    columns(change_date=DateType()),
)
_HOURLY_COUNTS_SCHEMA = columns(
    window_start=TimestampNTZType(),
    country=StringType(),
    change_count=LongType(),
    delete_count=LongType(),
    late_count=LongType(),
)


def current_records_table(lake: Lake) -> MergeOnReadTable:
    """Return the table with one cleaned record per active listing and its change metadata."""

    def select_active_records(latest_df: DataFrame) -> DataFrame:
        return get_valid_upserts(latest_df).select(
            *RECORD_FIELDS, "change_id", "changed_at"
        )

    return MergeOnReadTable(
        lake.folder("silver", "current_records"),
        _LATEST_CHANGE_SCHEMA,
        winning_changes,
        select_active_records,
    )


def live_counts_table(lake: Lake) -> MergeOnReadTable:
    """Return the table of gold counts with all processed changes applied."""
    folder = lake.folder("gold", "live_counts")
    return MergeOnReadTable(
        folder, GOLD_SCHEMA, make_sum_aggregator(GOLD_KEYS, "brewery_count")
    )


def hourly_changes_table(lake: Lake) -> MergeOnReadTable:
    """Return the table of change, delete and late-arrival counts per hour and country."""
    aggregator = make_sum_aggregator(
        _HOURLY_COUNTS_SCHEMA.names[:2], *_HOURLY_COUNTS_SCHEMA.names[2:]
    )
    return MergeOnReadTable(
        lake.folder("gold", "hourly_changes"), _HOURLY_COUNTS_SCHEMA, aggregator
    )


def keep_current_records(
    changes: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Apply inserts, updates and deletes to the table of current records.

    Each batch writes only its latest change per id. Deletes are kept as tombstones, so an older,
    late-arriving change cannot overwrite a newer record or restore a deleted one.
    """
    table = current_records_table(lake)
    return start_stream("keep_current_records", changes, lake, table.add, interval)


def keep_live_counts(
    changes: DataFrame,
    lake: Lake,
    interval: str | None = None,
    silver: DataFrame | None = None,
) -> StreamingQuery:
    """Incrementally update the gold counts as listings are added, moved, reclassified or deleted.

    The first run bootstraps the counts from ``silver`` (default: the lake's silver table). Two
    state tables sorted by id track each listing's initial group and its latest change. Each batch
    looks up its ids in those tables and writes only the count deltas.
    """
    counts_table = live_counts_table(lake)
    payload_cols = ["is_delete", "name", *GOLD_KEYS]
    baseline_table = MergeOnReadTable(
        lake.folder("gold", "opening_placements"),
        _GOLD_CONTRIBUTION_SCHEMA,
        lambda df: make_sum_aggregator(["id", *GOLD_KEYS], "brewery_count")(df).orderBy(
            "id", *GOLD_KEYS
        ),
    )
    latest_changes_table = MergeOnReadTable(
        lake.folder("gold", "counted_winners"),
        project_schema(CHANGE_SCHEMA, ["id", "changed_at", "change_id", *payload_cols]),
        lambda df: winning_changes(df, payload_cols).orderBy("id"),
    )
    if not counts_table.holds(_BOOTSTRAP_BATCH_ID):
        baseline_table.add(
            _get_gold_contributions(lake.silver.read() if silver is None else silver),
            _BOOTSTRAP_BATCH_ID,
        )
        counts_table.add(baseline_table.read_unfolded(), _BOOTSTRAP_BATCH_ID)

    def get_latest_contributions(df: DataFrame) -> DataFrame:
        return _get_gold_contributions(
            filter_complete_records(
                winning_changes(df, payload_cols).filter(~F.col("is_delete"))
            )
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = materialize(winning_changes(batch_df, payload_cols))
        filter_by_ids = _build_id_filter(incoming_df)
        previous_df = materialize(filter_by_ids(latest_changes_table.read_unfolded()))
        baseline_df = filter_by_ids(baseline_table.read_unfolded()).join(
            previous_df, "id", "left_anti"
        )
        negated_count = -F.col("brewery_count")
        retractions_df = (
            get_latest_contributions(previous_df)
            .union(baseline_df)
            .withColumn("brewery_count", negated_count)
        )
        # Write counts first, so a replayed batch is either already counted or sees the same state.
        counts_table.add(
            get_latest_contributions(previous_df.union(incoming_df)).union(
                retractions_df
            ),
            batch_id,
        )
        latest_changes_table.add(incoming_df, batch_id)

    return start_stream("keep_live_counts", changes, lake, process_batch, interval)


def monitor_changes(
    changes: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Maintain hourly counts of the change feed. Late changes are counted by event time."""
    hourly_table = hourly_changes_table(lake)
    folder = lake.folder("gold", "counted_changes")
    events_table = AppendOnlyTable(
        folder, _CHANGE_EVENT_SCHEMA, "change_date", gather=True
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        days = events_table.values_in(batch_df)
        new_df = materialize(
            events_table.unseen(batch_df.distinct(), ["change_id"], days, batch_id)
        )
        events_table.add(new_df, batch_id)
        hourly_table.add(_aggregate_hourly_counts(new_df), batch_id)

    events_df = changes.withColumn("change_date", F.col("changed_at").cast("date"))
    return start_stream(
        "monitor_changes",
        events_df.select(*_CHANGE_EVENT_SCHEMA.names),
        lake,
        process_batch,
        interval,
    )


def _get_gold_contributions(records_df: DataFrame) -> DataFrame:
    return records_df.select("id", *GOLD_KEYS, F.lit(1).alias("brewery_count"))


def _build_id_filter(materialized_df: DataFrame) -> Transform:
    """Return a transform that filters a table sorted by id to the ids in ``materialized_df``."""
    ids = [row.id for row in materialized_df.select("id").take(_MAX_LOOKUP_IDS + 1)]
    if len(ids) > _MAX_LOOKUP_IDS:
        return lambda df: join_materialized(
            df, materialized_df.select("id"), ["id"], "left_semi"
        )
    predicate = _build_id_predicate(ids)
    return lambda df: df.filter(predicate)


def _build_id_predicate(ids: Sequence[str]) -> Column:
    """Build a balanced OR tree of equalities, as ``isin`` pushes only min/max down to Parquet."""
    if len(ids) < 2:
        return F.col("id") == ids[0] if ids else F.lit(False)
    return _build_id_predicate(ids[::2]) | _build_id_predicate(ids[1::2])


def _aggregate_hourly_counts(events_df: DataFrame) -> DataFrame:
    changed_at = F.col("changed_at")

    def to_interval(hours: Column) -> Column:
        return F.make_dt_interval(hours=hours)

    # Build from the date, because date_trunc would convert through the session time zone.
    window_start = F.col("change_date").cast("timestamp_ntz") + to_interval(
        F.hour(changed_at)
    )
    is_late = F.col("received_at") > changed_at + to_interval(F.lit(LATE_AFTER_HOURS))
    return events_df.groupBy(window_start.alias("window_start"), "country").agg(
        F.count("*").alias("change_count"),
        F.count_if("is_delete").alias("delete_count"),
        F.count_if(is_late).alias("late_count"),
    )
