"""Bronze retention policy that expires old snapshots not needed to rebuild silver."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType

from hoplake.frames import create_local_df
from hoplake.functions.json_text import is_object
from hoplake.operators.loads import get_latest_load_dates
from hoplake.operators.records import rejection_reason
from hoplake.plans.bronze import read_snapshots
from hoplake.schema import columns
from hoplake.sources.lake import Lake

RETENTION_DAYS = 7

_RETENTION_REPORT_SCHEMA = columns(
    snapshot_date=DateType(),
    age_days=IntegerType(),
    source_countries=LongType(),
    verdict=StringType(),
    rows_before=LongType(),
)


def expire_snapshots(lake: Lake, retention_days: int = RETENTION_DAYS) -> DataFrame:
    """Expire old snapshots that are no longer needed and return a report with one row per date.

    A snapshot is ``recent`` if it is within ``retention_days`` of the latest one, ``needed`` if it
    is older but supplies a country's latest rows, and ``expired`` otherwise. A malformed snapshot
    cannot be loaded, so it is never ``needed``. Expired snapshots are moved intact to
    ``bronze/_replaced`` and treated as missing by later reads.
    """
    if retention_days < 0:
        raise ValueError("the days to keep cannot be negative")
    bronze, days = lake.bronze, lake.bronze.dates()
    daily_stats = _compute_daily_stats(
        read_snapshots(lake, days, every_line=True)
    ).collect()
    row_counts = {day: row_count for day, row_count, _ in daily_stats}
    country_counts = {
        day: country_count for day, _, country_count in daily_stats if country_count
    }

    report_rows = []
    for day in days:
        age = (days[-1] - day).days
        status = (
            "recent"
            if age <= retention_days
            else "needed" if day in country_counts else "expired"
        )
        report_rows.append(
            (day, age, country_counts.get(day, 0), status, row_counts.get(day, 0))
        )
        if status == "expired":
            bronze.retire(day)
    remaining_counts = (
        bronze.read().groupBy("snapshot_date").agg(F.count("*").alias("rows_after"))
    )
    return (
        create_local_df(lake.spark, report_rows, _RETENTION_REPORT_SCHEMA)
        .join(remaining_counts, "snapshot_date", "left")
        .fillna(0)
    )


def _compute_daily_stats(lines: DataFrame) -> DataFrame:
    """Count each snapshot's lines and the countries whose latest rows come from it.

    Both derive from one small aggregate by date and country, so the lines are scanned only once.
    """
    suspect_json = F.col("doubtful_json")
    count = F.col("count")
    is_well_formed = (suspect_json.isNull() | is_object(suspect_json)).alias("is_sound")
    is_loadable = rejection_reason().isNull()
    country = F.when(is_loadable, F.col("country")).otherwise("").alias("country")
    group_keys = [
        "snapshot_date",
        country,
        is_loadable.alias("is_loadable"),
        is_well_formed,
    ]
    # Give only loadable groups a placeholder name and type, so each group validates like its rows.
    placeholder = F.when(F.col("is_loadable"), "")
    groups = (
        lines.groupBy(*group_keys)
        .count()
        .withColumns({"name": placeholder, "brewery_type": placeholder})
    )

    malformed_count = F.sum(F.when(~F.col("is_sound"), count)).over(
        Window.partitionBy("snapshot_date")
    )
    latest_loads = get_latest_load_dates(
        groups.withColumn("damaged", malformed_count).filter(F.isnull("damaged"))
    )
    return (
        groups.select("snapshot_date", count, F.lit(0).alias("sources"))
        .union(latest_loads.select("snapshot_date", F.lit(0), F.lit(1)))
        .groupBy("snapshot_date")
        .sum("count", "sources")
    )
