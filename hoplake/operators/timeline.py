"""Change detection between consecutive snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from hoplake.frames import create_local_df
from hoplake.schema import columns

_ADJACENT_DATES_SCHEMA = columns(
    snapshot_date=DateType(), previous_date=DateType(), next_date=DateType()
)


@dataclass(frozen=True)
class Timeline:
    """Snapshot dates in ascending order.

    There is at most one snapshot per day, regardless of the number of listings. This makes the
    dates safe to collect and broadcast, and keeps per-key window partitions small.
    """

    dates: tuple[date, ...]

    @classmethod
    def of(cls, df: DataFrame, column: str = "snapshot_date") -> Timeline:
        return cls(
            tuple(sorted(day for (day,) in df.select(column).distinct().collect()))
        )

    def latest(self) -> Column:
        """Return the latest date as a literal, or null if the timeline is empty."""
        return F.lit(self.dates[-1] if self.dates else None).cast("date")

    def with_neighbours(self, df: DataFrame) -> DataFrame:
        """Add the ``previous_date`` and ``next_date`` of each row's ``snapshot_date``."""
        date_rows = zip(
            self.dates, (None, *self.dates), (*self.dates[1:], None), strict=False
        )
        adjacent_dates_df = create_local_df(
            df.sparkSession, date_rows, _ADJACENT_DATES_SCHEMA
        )
        return df.join(F.broadcast(adjacent_dates_df), "snapshot_date")

    def differences(
        self, df: DataFrame, keys: Sequence[str], value: Column
    ) -> DataFrame:
        """Return a row for each key and date whose value differs from the previous snapshot.

        ``df`` must have at most one row per date and key. The result has ``snapshot_date``, the
        keys, ``previous_date``, ``before`` and ``after``; null on either side means absent.
        """
        key_window = Window.partitionBy(*keys).orderBy("snapshot_date")
        snapshot_date, previous_date, next_date = (
            F.col(name) for name in _ADJACENT_DATES_SCHEMA.names
        )
        values_df = self.with_neighbours(
            df.select("snapshot_date", *keys, value.alias("value"))
        )
        in_previous_snapshot = F.lag(snapshot_date).over(key_window) == previous_date
        values_df = values_df.withColumns(
            {
                "earlier": F.when(
                    in_previous_snapshot, F.lag("value").over(key_window)
                ),
                "stays": F.lead(snapshot_date).over(key_window).eqNullSafe(next_date),
            }
        )

        def build_change(
            start: Column, end: Column, before: Column, after: Column
        ) -> Column:
            return F.struct(
                end.alias("snapshot_date"),
                start.alias("previous_date"),
                before.alias("before"),
                after.alias("after"),
            )

        previous = F.col("earlier")
        current = F.col("value")
        upsert = F.when(
            ~previous.eqNullSafe(current),
            build_change(previous_date, snapshot_date, previous, current),
        )
        deletion = F.when(
            ~F.col("stays"),
            build_change(snapshot_date, next_date, current, F.lit(None)),
        )
        changes_df = values_df.select(*keys, F.inline(F.array(upsert, deletion)))
        return changes_df.filter(F.isnotnull("previous_date")).select(
            "snapshot_date", *keys, "previous_date", "before", "after"
        )


def filter_date_range(
    df: DataFrame, start_date: date | None, end_date: date | None
) -> DataFrame:
    """Filter to an inclusive ``snapshot_date`` range; ``None`` leaves that end unbounded."""
    if start_date is not None:
        df = df.filter(F.col("snapshot_date") >= start_date)
    if end_date is not None:
        df = df.filter(F.col("snapshot_date") <= end_date)
    return df
