"""Silver jobs that load snapshots by overwriting whole partitions (by country, by default)."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from hoplake.operators.loads import (
    validate_load_sizes,
    get_latest_load_dates,
    filter_to_loads,
)
from hoplake.operators.records import (
    conform_to_record_schema,
    rejection_reason,
    silver_rows,
)
from hoplake.operators.timeline import Timeline, filter_date_range
from hoplake.schema import DATED_RECORD_SCHEMA
from hoplake.scratch import materialize, scratch_scope
from hoplake.session import preferring
from hoplake.sources.lake import Lake
from hoplake.sources.snapshots import translate_parse_errors

log = logging.getLogger(__name__)

MIN_ROW_COUNT_PERCENT = 80

# Adaptive query execution (AQE) prunes empty stages, which also discards their observed metrics.
_KEEP_EMPTY_STAGES_CONF = {
    "spark.sql.adaptive.optimizer.excludedRules": (
        "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"
    )
}


class BackfillResult(NamedTuple):
    """The loaded snapshot date (``replaced``) and skipped dates (``held_back``) per country."""

    replaced: dict[str, date]
    held_back: dict[str, list[date]]


def run_silver(
    lake: Lake,
    run_date: date,
    split_by: str = "country",
    *,
    full_refresh: bool = False,
    keep_newer: bool = False,
) -> list[str]:
    """Run ``load_snapshot`` and return the partition values that have rows from ``run_date``."""
    load_snapshot(
        lake, run_date, split_by, full_refresh=full_refresh, keep_newer=keep_newer
    )
    table = lake.silver_by(split_by)
    return sorted(
        table.values_in(table.read().filter(F.col("source_date") == run_date))
    )


def load_snapshot(
    lake: Lake,
    run_date: date,
    split_by: str = "country",
    *,
    full_refresh: bool = False,
    keep_newer: bool = False,
) -> None:
    """Load the bronze snapshot for ``run_date`` into silver in a single pass.

    Partitions present in the snapshot are overwritten and logged. Other partitions are preserved
    unless ``full_refresh`` is set. With ``keep_newer``, partitions loaded from a later snapshot
    are skipped. A missing or malformed snapshot raises and leaves silver unchanged.
    """
    if full_refresh and keep_newer:
        raise ValueError("a full refresh keeps nothing, so it cannot keep newer rows")
    table = lake.silver_by(split_by)
    write = table.replace if full_refresh else table.overwrite_splits
    raw = lake.bronze.records([run_date], strict=True).select(
        *DATED_RECORD_SCHEMA.names
    )
    if keep_newer:
        newer_partitions = table.values_in(
            table.read().filter(F.col("source_date") > run_date)
        )
        raw = raw.filter(F.isnull(split_by) | ~F.col(split_by).isin(newer_partitions))
    with translate_parse_errors(run_date), _log_load_metrics(
        raw, run_date, split_by
    ) as records:
        write(to_silver_rows(records, split_by))


def backfill_silver(
    lake: Lake,
    snapshots: DataFrame,
    start_date: date | None = None,
    end_date: date | None = None,
    split_by: str = "country",
) -> BackfillResult:
    """Backfill a date range of snapshots, equivalent to calling ``run_silver`` for each in order.

    Only each partition's latest load is deduplicated and written, so each partition is written
    once regardless of the number of snapshots.
    """
    snapshots = filter_date_range(snapshots, start_date, end_date)
    with scratch_scope(lake.spark):
        loads = materialize(get_latest_load_dates(snapshots, split_by))
        return BackfillResult(_apply_loads(lake, snapshots, loads, split_by), {})


def backfill_guarded(
    lake: Lake, snapshots: DataFrame, min_percent: int = MIN_ROW_COUNT_PERCENT
) -> BackfillResult:
    """Backfill silver with a row count check, so a truncated fetch cannot overwrite good data.

    A country's load is skipped if it has less than ``min_percent`` of its current row count.
    """
    with scratch_scope(lake.spark):
        load_checks = materialize(
            validate_load_sizes(snapshots, lake.silver.read(), min_percent)
        )
        replaced = _apply_loads(
            lake, snapshots, load_checks.drop("held_back").dropna(), "country"
        )
        skipped = dict(
            load_checks.filter(F.size("held_back") > 0).drop("snapshot_date").collect()
        )
    for country, dates in sorted(skipped.items()):
        log.warning("held back %r of %s", country, ", ".join(map(str, dates)))
    return BackfillResult(replaced, skipped)


def rebuild_silver(lake: Lake, snapshots: DataFrame) -> None:
    """Overwrite silver with the latest snapshot, dropping countries that are absent from it."""
    latest = snapshots.filter(F.col("snapshot_date") == Timeline.of(snapshots).latest())
    lake.silver.replace(to_silver_rows(latest, "country"))


def import_silver(lake: Lake, cleaned_records: DataFrame) -> None:
    """Initialize silver from externally cleaned records without cleaning them again."""
    lake.silver.replace(with_origin(conform_to_record_schema(cleaned_records), "store"))


def with_origin(records: DataFrame, origin: str) -> DataFrame:
    """Add silver's lineage columns to records that do not come from a snapshot."""
    return records.withColumns(
        {"origin": F.lit(origin), "source_date": F.lit(None).cast("date")}
    )


def to_silver_rows(snapshots: DataFrame, split_by: str = "country") -> DataFrame:
    """Transform snapshot records into silver rows with lineage columns."""
    lineage = {"origin": F.lit("snapshot"), "source_date": F.col("snapshot_date")}
    return silver_rows(snapshots, split_by).withColumns(lineage)


def _apply_loads(
    lake: Lake, snapshots: DataFrame, loads: DataFrame, split_by: str
) -> dict[str, date]:
    """Overwrite the partitions in ``loads`` and return the snapshot date loaded into each.

    ``loads`` must be materialized, with one (partition value, date) row per partition.
    """
    rows = to_silver_rows(filter_to_loads(snapshots, loads), split_by)
    lake.silver_by(split_by).overwrite_splits(rows)
    replaced = dict(sorted(loads.collect()))
    log.info("replaced %s", list(replaced))
    return replaced


@contextmanager
def _log_load_metrics(
    records: DataFrame, run_date: date, split_by: str
) -> Iterator[DataFrame]:
    """Yield the records to write, then log the overwritten partitions and incomplete record count.

    Metrics are collected only when INFO logging is enabled: in Spark 4.1, a session that has used
    an ``Observation`` can no longer apply the MLlib models that it trains.
    """
    if not log.isEnabledFor(logging.INFO):
        yield records
        return
    observation = Observation()
    reason = rejection_reason(split_by)
    partition_values = F.collect_set(F.when(reason.isNull(), F.col(split_by)))
    with preferring(records.sparkSession, _KEEP_EMPTY_STAGES_CONF):
        yield records.observe(
            observation, F.count(reason), F.count("*"), partition_values
        )
    dropped, total, replaced = observation.get.values()
    log.info(
        "%s: %d of %d records lacked a name, type or %s",
        run_date,
        dropped,
        total,
        split_by,
    )
    log.info("%s replaced %s", run_date, sorted(replaced))
