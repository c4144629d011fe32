"""Permissive silver load that routes invalid and duplicate raw lines to a quarantine table."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoplake.functions.json_text import is_object
from hoplake.operators.records import (
    clean_records,
    filter_complete_records,
    rejection_reason,
    parse_valid_records,
)
from hoplake.operators.timeline import Timeline
from hoplake.schema import (
    DATED_RECORD_SCHEMA,
    RAW_LINE_SCHEMA,
    combine_schemas,
    project_schema,
    text_columns,
)
from hoplake.scratch import materialize, scratch_scope
from hoplake.sources.lake import Lake
from hoplake.sources.tables import PartitionedTable

_REJECTED_LINE_SCHEMA = combine_schemas(
    project_schema(RAW_LINE_SCHEMA, ["line_id", "snapshot_date"]),
    text_columns("reason", "record_json"),
)


def accepted_table(lake: Lake) -> PartitionedTable:
    """Return the table of cleaned records, partitioned by snapshot date."""
    return lake.split_table(
        "silver", "daily_records", DATED_RECORD_SCHEMA, "snapshot_date", gather=False
    )


def rejected_table(lake: Lake) -> PartitionedTable:
    """Return the table of rejected lines and their reasons, partitioned by snapshot date."""
    return lake.split_table(
        "silver", "quarantine", _REJECTED_LINE_SCHEMA, "snapshot_date"
    )


def load_with_quarantine(lake: Lake, lines: DataFrame) -> None:
    """Route raw lines to the accepted and rejected tables, overwriting their date partitions.

    The rejection reason is ``malformed``, ``duplicate`` (of a line with a lower ``line_id`` on the
    same date), or a missing required field: ``no_name``, ``no_type`` or ``no_country``.
    """
    snapshot_dates = Timeline.of(lines).dates
    with scratch_scope(lake.spark):
        records = parse_valid_records(lines, "line_id", "snapshot_date")
        deduplicated = materialize(
            records.groupBy(*DATED_RECORD_SCHEMA.names).agg(
                F.min("line_id").alias("line_id")
            )
        )
        accepted_table(lake).replace_splits(
            clean_records(filter_complete_records(deduplicated)), snapshot_dates
        )
        rejected_table(lake).replace_splits(
            _get_rejected_lines(lines, deduplicated), snapshot_dates
        )


def quarantine_bronze(lake: Lake, snapshot_dates: Collection[date]) -> None:
    """Run ``load_with_quarantine`` on bronze snapshots, generating any missing ``line_id``."""
    line_id = F.coalesce("line_id", F.monotonically_increasing_id())
    lines_with_ids = (
        lake.bronze.read(snapshot_dates)
        .withColumn("line_id", line_id)
        .select(*RAW_LINE_SCHEMA.names)
    )
    with scratch_scope(lake.spark):
        load_with_quarantine(lake, materialize(lines_with_ids))


def _get_rejected_lines(lines: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Return the rejected lines with their rejection reasons.

    Joins on date and line id rather than record content to avoid skew from heavily duplicated
    records.
    """
    status = F.coalesce(rejection_reason(), F.lit("accepted")).alias("verdict")
    join_keys = ["snapshot_date", "line_id"]
    lines_with_status = lines.join(
        deduplicated.select(*join_keys, status), join_keys, "left"
    )
    unmatched_reason = F.when(is_object(F.col("record_json")), "duplicate").otherwise(
        "malformed"
    )
    rejected = lines_with_status.filter(~F.col("verdict").eqNullSafe("accepted"))
    return rejected.withColumn("reason", F.coalesce("verdict", unmatched_reason))
