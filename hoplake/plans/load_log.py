"""Silver loads that write a persistent audit log of the changes to each country."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType

from hoplake.functions.keys import fingerprint
from hoplake.operators.records import rejection_reason
from hoplake.operators.timeline import Timeline, filter_date_range
from hoplake.plans.silver import to_silver_rows
from hoplake.schema import (
    RECORD_FIELDS,
    SILVER_SCHEMA,
    columns,
    combine_schemas,
    text_columns,
)
from hoplake.scratch import materialize, scratch_folder, scratch_scope
from hoplake.session import backlog_shuffle_conf, preferring
from hoplake.sources.lake import Lake
from hoplake.sources.tables import PartitionedTable, Table

_LOG_ENTRY_SCHEMA = combine_schemas(
    columns(snapshot_date=DateType()),
    text_columns("country", "action"),
    columns(rows_before=LongType(), rows_after=LongType(), rows_unchanged=LongType()),
)
_STAGED_ROW_SCHEMA = combine_schemas(SILVER_SCHEMA, columns(replaced_on=DateType()))


def load_log_table(lake: Lake) -> PartitionedTable:
    """Return the audit log table, with one entry per load and country.

    Each entry has an action (``created``, ``replaced`` or ``kept``) and row counts.
    """
    return lake.split_table(
        "silver", "load_log", _LOG_ENTRY_SCHEMA, "snapshot_date", gather=False
    )


def load_with_log(lake: Lake, snapshots: DataFrame) -> dict[date, list[str]]:
    """Load snapshots sequentially, oldest first, and return the countries written per date.

    All dates are cleaned and diffed up front, so silver is not reread between loads. Log entries
    are written after the data, so a failed load leaves no entries. Reloading a date overwrites
    its entries.
    """
    with scratch_scope(lake.spark):
        countries_by_date = _get_countries_by_date(lake.silver, snapshots)
        loads = {}
        if not countries_by_date:
            return countries_by_date
        staging_table = Table(scratch_folder(lake.spark, "loads"), _STAGED_ROW_SCHEMA)
        for day in countries_by_date:
            df = to_silver_rows(filter_date_range(snapshots, day, day))
            df = df.withColumn(
                "replaced_on", _next_load_date(countries_by_date, after=day)
            )
            loads[day] = materialize(df, staging_table.folder / day.isoformat())
        with preferring(
            lake.spark, backlog_shuffle_conf(lake.spark, len(countries_by_date))
        ):
            changes = materialize(
                _count_row_changes(
                    lake.silver.read(), staging_table.read(), countries_by_date
                )
            )
        for day, df in loads.items():
            lake.silver.overwrite_splits(df)
            load_log_table(lake).overwrite_splits(
                _build_log_entries(changes, day, countries_by_date[day])
            )
    return countries_by_date


def _get_countries_by_date(
    silver: PartitionedTable, snapshots: DataFrame
) -> dict[date, list[str]]:
    """Map each snapshot date, in order, to the countries its load writes (possibly none)."""
    country = F.when(rejection_reason().isNull(), F.col("country")).alias("country")
    # Only one row per date and country partition. Coalesce so the lookups below avoid a shuffle.
    date_country_df = materialize(
        snapshots.select("snapshot_date", country).distinct()
    ).coalesce(1)
    return {
        day: sorted(
            silver.values_in(filter_date_range(date_country_df, day, day).dropna())
        )
        for day in Timeline.of(date_country_df).dates
    }


def _next_load_date(
    countries_by_date: dict[date, list[str]], after: date | None = None
) -> Column:
    """Return the first load date for a row's country, later than ``after`` if given, or null."""
    cases, seen_countries = [], set()
    for day, countries in countries_by_date.items():
        if (after is None or day > after) and (
            new_countries := set(countries) - seen_countries
        ):
            cases.append(
                F.when(F.col("country").isin(sorted(new_countries)), F.lit(day))
            )
            seen_countries |= new_countries
    return F.coalesce(*cases, F.lit(None).cast("date"))


def _count_row_changes(
    existing_df: DataFrame,
    staged_df: DataFrame,
    countries_by_date: dict[date, list[str]],
) -> DataFrame:
    """Count the rows ``added`` and ``removed`` per date and country, comparing by fingerprint.

    A row contributes +1 when loaded and -1 when replaced, so unchanged rows cancel out. Existing
    rows count as added on the day before the first load. For countries that no load writes, only
    the ``country`` column is read.
    """

    def build_delta(date_col: str, change: int) -> Column:
        return F.struct(
            F.col(date_col).alias("snapshot_date"),
            "record",
            F.lit(change).alias("change"),
        )

    record_hash = fingerprint(RECORD_FIELDS)
    replaced_df = existing_df.filter(
        F.col("country").isin(set().union(*countries_by_date.values()))
    )
    deltas_df = (
        staged_df.withColumn("record", record_hash)
        .select(
            "country",
            F.inline(
                F.array(build_delta("source_date", 1), build_delta("replaced_on", -1))
            ),
        )
        .filter(F.isnotnull("snapshot_date"))
        .union(
            existing_df.select(
                "country",
                F.date_sub(F.lit(min(countries_by_date)), 1),
                F.lit(None),
                F.lit(1),
            )
        )
        .union(
            replaced_df.select(
                "country", _next_load_date(countries_by_date), record_hash, F.lit(-1)
            )
        )
    )
    net_change = F.col("net")
    return (
        deltas_df.groupBy("snapshot_date", "country", "record.high", "record.low")
        .agg(F.sum("change").alias("net"))
        .groupBy("snapshot_date", "country")
        .agg(
            F.sum(F.greatest(net_change, F.lit(0))).alias("added"),
            F.sum(F.greatest(-net_change, F.lit(0))).alias("removed"),
        )
    )


def _build_log_entries(
    changes: DataFrame, load_date: date, countries: list[str]
) -> DataFrame:
    """Build one load's log entries by summing changes through ``load_date`` in a single task."""
    is_written = F.col("country").isin(countries)
    is_current_load = F.col("snapshot_date") == load_date
    net_change = F.col("added") - F.col("removed")
    action = F.when(~is_written, "kept").when(F.col("rows_before") > 0, "replaced")
    return (
        filter_date_range(changes, None, load_date)
        .filter(is_written.isNotNull())
        .coalesce(1)
        .groupBy("country")
        .agg(
            F.sum(F.when(is_current_load, 0).otherwise(net_change)).alias(
                "rows_before"
            ),
            F.sum(net_change).alias("rows_after"),
            F.sum(
                F.when(is_current_load, -F.col("removed")).otherwise(net_change)
            ).alias("rows_unchanged"),
        )
        .withColumns(
            {"snapshot_date": F.lit(load_date), "action": action.otherwise("created")}
        )
    )
