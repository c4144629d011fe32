"""Streaming gold counts, updated incrementally from new silver files or snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType

from hoplake.functions.keys import fingerprint
from hoplake.operators.loads import get_latest_loads
from hoplake.operators.records import filter_complete_records
from hoplake.schema import (
    FINGERPRINT_SCHEMA,
    GOLD_SCHEMA,
    GOLD_KEYS,
    RECORD_FIELDS,
    columns,
    combine_schemas,
    text_columns,
)
from hoplake.sources.lake import Lake
from hoplake.streaming.runner import start_stream
from hoplake.streaming.sinks import (
    AppendOnlyTable,
    MergeOnReadTable,
    make_sum_aggregator,
)

_GOLD_INPUT_SCHEMA = combine_schemas(
    columns(snapshot_date=DateType(), raw_fingerprint=FINGERPRINT_SCHEMA),
    text_columns(*GOLD_KEYS),
)


def running_counts_table(lake: Lake) -> MergeOnReadTable:
    """Return the table of gold counts for all rows processed by ``count_added_rows``."""
    folder = lake.folder("gold", "running_counts")
    return MergeOnReadTable(
        folder, GOLD_SCHEMA, make_sum_aggregator(GOLD_KEYS, "brewery_count")
    )


def latest_counts_table(lake: Lake) -> MergeOnReadTable:
    """Return the table of gold counts and ``source_date`` for each country's latest snapshot."""
    schema = combine_schemas(GOLD_SCHEMA, columns(source_date=DateType()))
    return MergeOnReadTable(
        lake.folder("gold", "latest_counts"), schema, _sum_latest_snapshot_counts
    )


def count_added_rows(
    silver: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Maintain running gold counts of appended silver rows. Each batch writes only its own counts.

    Every incoming row is counted, so the source folder must be append-only.
    """
    increments_df = silver.select(*GOLD_KEYS, F.lit(1).alias("brewery_count"))
    return start_stream(
        "count_added_rows",
        increments_df,
        lake,
        running_counts_table(lake).add,
        interval,
    )


def follow_snapshots(
    snapshots: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Maintain gold counts for each country's latest snapshot, which may span many batches.

    A newer date replaces a country's counts, more rows for the same date add to them, and late rows
    for an older date have no effect. Each batch writes counts only for previously unseen rows.
    """
    gold_table = latest_counts_table(lake)
    dedup_table = AppendOnlyTable(
        lake.folder("gold", "counted_rows"), _GOLD_INPUT_SCHEMA, "snapshot_date"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        df = get_latest_loads(batch_df).withColumn(
            "raw_fingerprint", fingerprint(RECORD_FIELDS)
        )
        days = dedup_table.values_in(df)
        df = df.select(*_GOLD_INPUT_SCHEMA.names).distinct()
        dedup_table.add(
            dedup_table.unseen(df, ["raw_fingerprint"], days, batch_id), batch_id
        )
        new_df = dedup_table.read(days).filter(F.col("batch_id") == batch_id)
        increment_cols = {
            "source_date": F.col("snapshot_date"),
            "brewery_count": F.lit(1),
        }
        gold_table.add(new_df.withColumns(increment_cols), batch_id)

    return start_stream(
        "follow_snapshots",
        filter_complete_records(snapshots),
        lake,
        process_batch,
        interval,
    )


def _sum_latest_snapshot_counts(counts: DataFrame) -> DataFrame:
    totals_df = make_sum_aggregator([*GOLD_KEYS, "source_date"], "brewery_count")(
        counts
    )
    latest_dates_df = counts.groupBy("country").agg(
        F.max("source_date").alias("source_date")
    )
    return totals_df.join(latest_dates_df, latest_dates_df.columns, "left_semi")
