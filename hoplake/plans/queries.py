"""Batch jobs that run on the input tables in ``sf_dir``.

Each job runs in a temporary lake and returns its output table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoplake.errors import FetchError, MalformedSnapshotError
from hoplake.frames import with_expensive_columns
from hoplake.functions.json_text import parse_object
from hoplake.functions.keys import date_parts
from hoplake.operators.joins import join_summary
from hoplake.operators.timeline import Timeline
from hoplake.plans import (
    bronze,
    dashboard,
    gold,
    history,
    merges,
    quarantine,
    silver,
    star,
)
from hoplake.plans.load_log import load_log_table, load_with_log
from hoplake.plans.medallion import LayerOutcome, Medallion, Status
from hoplake.plans.retention import expire_snapshots
from hoplake.schema import RECORD_FIELDS
from hoplake.sources.inputs import (
    API_PAGES,
    BRONZE_LINES,
    CHANGES,
    SILVER_LEGACY,
    SILVER_STORE,
    SNAPSHOTS,
)
from hoplake.sources.lake import Lake
from hoplake.sources.paged import ResponseLog


def bronze_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest logged API responses as daily raw snapshots and return one row per stored record."""
    lake = Lake.temporary(spark)
    bronze.store_responses(API_PAGES.read(spark, sf_dir), lake)
    return _describe_bronze_lines(lake, ["page", "pos"], ["id"])


def snapshot_json_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export tabular snapshots to bronze as date-partitioned JSON and return one row per record."""
    lake = Lake.temporary(spark)
    bronze.export_snapshots(SNAPSHOTS.read(spark, sf_dir), lake)
    return _describe_bronze_lines(lake, [], ["id", "name"])


def bronze_history_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the raw records of all bronze snapshots, skipping malformed lines."""
    lake = Lake.temporary(spark)
    lake.bronze.write(BRONZE_LINES.read(spark, sf_dir))
    return lake.bronze.records().select("line_id", "snapshot_date", *RECORD_FIELDS)


def bronze_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expire unneeded bronze snapshots older than a week and return the retention report."""
    lake = Lake.temporary(spark)
    bronze.export_snapshots(SNAPSHOTS.read(spark, sf_dir), lake)
    return expire_snapshots(lake)


def silver_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the latest valid raw snapshot into silver, overwriting the countries it contains."""
    lake = _create_lake_with_silver_copy(spark, sf_dir)
    lines = BRONZE_LINES.read(spark, sf_dir)
    if run_date := bronze.find_latest_valid_date(lines):
        lake.bronze.write(
            lines.filter(F.col("snapshot_date") == run_date), validated=True
        )
        silver.run_silver(lake, run_date)
    return lake.silver.read().select(*RECORD_FIELDS)


def silver_full_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild silver from the latest snapshot, dropping countries that are absent from it."""
    lake = _create_lake_with_silver_copy(spark, sf_dir)
    silver.rebuild_silver(lake, SNAPSHOTS.read(spark, sf_dir))
    return lake.silver.read().select(*RECORD_FIELDS)


def silver_by_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all snapshots into a silver table partitioned by state instead of country."""
    lake = Lake.temporary(spark)
    silver.backfill_silver(lake, SNAPSHOTS.read(spark, sf_dir), split_by="state")
    return lake.silver_by("state").read().drop("origin")


def silver_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill silver from all snapshots and return its rows with their source dates."""
    lake = _create_lake_with_silver_copy(spark, sf_dir)
    silver.backfill_silver(lake, SNAPSHOTS.read(spark, sf_dir))
    return lake.silver.read().drop("origin")


def silver_guarded_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill silver, skipping loads that would reduce a country's row count by more than 20%."""
    lake = _create_lake_with_silver_copy(spark, sf_dir)
    silver.backfill_guarded(lake, SNAPSHOTS.read(spark, sf_dir))
    return lake.silver.read().drop("origin")


def silver_load_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all snapshots in order and return the log of row counts and changes per country."""
    lake = _create_lake_with_silver_copy(spark, sf_dir)
    load_with_log(lake, SNAPSHOTS.read(spark, sf_dir))
    return load_log_table(lake).read()


def silver_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a permissive load and return the quarantined lines with their rejection reasons."""
    lake = Lake.temporary(spark)
    quarantine.load_with_quarantine(lake, BRONZE_LINES.read(spark, sf_dir))
    return quarantine.rejected_table(lake).read()


def silver_upsert_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the change feed into silver and label each row as kept, updated or inserted."""
    lake = _create_lake_with_silver_copy(spark, sf_dir)
    actions = merges.apply_changes(lake, CHANGES.read(spark, sf_dir))
    merged = join_summary(lake.silver.read(), actions, ["id"], "left").fillna(
        {"action": "kept"}
    )
    return merged.select(*RECORD_FIELDS, "action")


def silver_merge_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest record for each listing.

    Merges the historical snapshots in one batch, then the latest snapshot incrementally.
    """
    lake = Lake.temporary(spark)
    snapshots = SNAPSHOTS.read(spark, sf_dir)
    is_latest = F.col("snapshot_date") == Timeline.of(snapshots).latest()
    history.merge_snapshots(lake, snapshots.filter(~is_latest))
    history.merge_snapshots(lake, snapshots.filter(is_latest))
    return history.listings_table(lake).read()


def record_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every version of each listing with its validity date range (SCD Type 2)."""
    lake = Lake.temporary(spark)
    history.build_versions(lake, SNAPSHOTS.read(spark, sf_dir))
    return history.versions_table(lake).read()


def legacy_migration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Migrate listings that exist only in the legacy files and return the updated silver table."""
    lake = _create_lake_with_silver_copy(spark, sf_dir)
    merges.migrate_legacy(lake, SILVER_LEGACY.read(spark, sf_dir))
    return lake.silver.read().drop("source_date")


def gold_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate silver into gold counts per country, state, city and type."""
    lake = _create_lake_referencing_silver(spark, sf_dir)
    gold.run_gold(lake)
    return lake.gold.read()


def gold_incremental_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh the counts for countries in the snapshots and return gold with its refresh dates."""
    lake = Lake.temporary(spark)
    gold.initialize_country_counts(lake, SILVER_STORE.read(spark, sf_dir))
    gold.refresh_country_counts(lake, SNAPSHOTS.read(spark, sf_dir))
    return (
        gold.country_counts_table(lake)
        .read()
        .withColumnRenamed("source_date", "refreshed_on")
    )


def gold_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the gold counts for every snapshot date."""
    lake = Lake.temporary(spark)
    gold.write_daily_counts(lake, SNAPSHOTS.read(spark, sf_dir))
    return gold.daily_counts_table(lake).read()


def dashboard_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the dashboard's counts and map points from silver, and return the counts."""
    lake = _create_lake_referencing_silver(spark, sf_dir)
    dashboard.refresh_dashboard(lake)
    return dashboard.read_dashboard(lake)[0]


def dashboard_star_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the star schema and return the facts joined to their dimensions.

    Loads the historical snapshots in one batch, then the latest snapshot incrementally.
    """
    lake = Lake.temporary(spark)
    snapshots = SNAPSHOTS.read(spark, sf_dir)
    is_latest = F.col("snapshot_date") == Timeline.of(snapshots).latest()
    star.load_star(lake, snapshots.filter(~is_latest))
    star.load_star(lake, snapshots.filter(is_latest))
    return star.read_star(lake)


def medallion_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run bronze, silver and gold for every date in the response log and return the gold table."""
    lake = Lake.temporary(spark)
    responses = API_PAGES.read(spark, sf_dir)
    # Disable retries: replaying a failed fetch from the log would fail again.
    job = Medallion(lake, ResponseLog(responses), retries=0)
    _raise_unless_bad_input(job.run(Timeline.of(responses, "run_date").dates))
    return lake.gold.read()


def medallion_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stop a run between silver and gold, restart it, and reconcile the two layers per country."""
    lake = _create_lake_with_silver_copy(spark, sf_dir)
    lake.bronze.write(BRONZE_LINES.read(spark, sf_dir))
    job = Medallion(lake, retry_pause_seconds=0)
    run_dates = lake.bronze.dates()
    for outcome in job.steps(run_dates):
        if (outcome.layer, outcome.status) == ("silver", Status.FINISHED):
            break
    _raise_unless_bad_input(job.run(run_dates))
    return gold.compare_with_silver(lake)


def _create_lake_referencing_silver(spark: SparkSession, sf_dir: str) -> Lake:
    """Create a temporary lake that uses the silver files in place, for jobs that only read them."""
    return Lake.temporary(spark, {"silver/breweries": SILVER_STORE.path(sf_dir)})


def _create_lake_with_silver_copy(spark: SparkSession, sf_dir: str) -> Lake:
    """Create a temporary lake with a writable copy of silver, partitioned by country."""
    lake = Lake.temporary(spark)
    silver.import_silver(lake, SILVER_STORE.read(spark, sf_dir))
    return lake


def _raise_unless_bad_input(outcomes: list[LayerOutcome]) -> None:
    """Re-raise the first error that is not a failed fetch or a malformed snapshot.

    Those two are expected in the input data. Any other failure invalidates the result.
    """
    for outcome in outcomes:
        if outcome.error and not isinstance(
            outcome.error, FetchError | MalformedSnapshotError
        ):
            raise outcome.error


def _describe_bronze_lines(
    lake: Lake, position_cols: list[str], fields: list[str]
) -> DataFrame:
    """Return each bronze line with its partition values, position, parsed fields and key count."""
    record_json = F.col("record_json")
    lines = with_expensive_columns(
        lake.bronze.read(), record=parse_object(record_json, fields)
    )
    partition_cols = [
        part.alias(name) for name, part in date_parts(F.col("snapshot_date")).items()
    ]
    key_count = F.size(F.array_distinct(F.json_object_keys(record_json))).alias(
        "key_count"
    )
    return lines.select(
        *partition_cols, *position_cols, "record.*", key_count, record_json
    )
