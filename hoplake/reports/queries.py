"""Report queries over the input tables in ``sf_dir``."""

from pyspark.sql import DataFrame, SparkSession

from hoplake.operators import counts, pages
from hoplake.plans.sketches import id_sketches_table, write_id_sketches
from hoplake.reports import (
    distribution,
    duplicates,
    estimates,
    maps,
    monitoring,
    quality,
    trends,
)
from hoplake.sources.inputs import (
    API_PAGES,
    BRONZE_LINES,
    CHANGES,
    SILVER_STORE,
    SNAPSHOTS,
)
from hoplake.sources.lake import Lake


def top_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five largest gold groups with their ranks."""
    return counts.top_groups(counts.gold_counts(SILVER_STORE.read(spark, sf_dir)))


def gold_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all gold groups by brewery count and add a running total."""
    return counts.rank_groups(counts.gold_counts(SILVER_STORE.read(spark, sf_dir)))


def distribution_by_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count breweries by country and state."""
    return distribution.by_state(SILVER_STORE.read(spark, sf_dir))


def distribution_by_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count breweries by type."""
    return distribution.by_type(SILVER_STORE.read(spark, sf_dir))


def distribution_by_state_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count breweries by state and type."""
    return distribution.by_state_and_type(SILVER_STORE.read(spark, sf_dir))


def type_matrix_by_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a state-by-type crosstab that includes each state's most common type."""
    return distribution.type_matrix(SILVER_STORE.read(spark, sf_dir))


def location_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up counts from city to global level, with each row's share of its parent total."""
    return distribution.location_rollup(SILVER_STORE.read(spark, sf_dir))


def top_cities_per_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top three cities by brewery count in each state."""
    return distribution.top_cities(SILVER_STORE.read(spark, sf_dir))


def city_concentration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how concentrated each country's breweries are across its cities."""
    return distribution.city_concentration(SILVER_STORE.read(spark, sf_dir))


def gold_merged_spellings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recompute gold counts, merging keys that differ only in case or surrounding whitespace."""
    return distribution.merged_spellings(SILVER_STORE.read(spark, sf_dir))


def multi_site_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find brewery names that appear in multiple cities, such as chains."""
    return distribution.multi_site_names(SILVER_STORE.read(spark, sf_dir))


def contact_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report phone, website, postal address and coordinate coverage by state."""
    return distribution.contact_coverage(SILVER_STORE.read(spark, sf_dir))


def map_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return records with valid coordinates, with latitude and longitude cast to numbers."""
    return maps.map_points(SILVER_STORE.read(spark, sf_dir))


def map_density_grid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count breweries per grid cell at three zoom levels for a heat map."""
    return maps.density_grid(SILVER_STORE.read(spark, sf_dir))


def state_map_bubbles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute one map bubble per state, handling states that cross the antimeridian."""
    return maps.state_bubbles(SILVER_STORE.read(spark, sf_dir))


def nearest_brewery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each brewery's nearest neighbour within 50 km."""
    return maps.nearest_breweries(SILVER_STORE.read(spark, sf_dir))


def coordinate_repair(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Suggest coordinates for listings that lack valid ones or are over 100 km from their city."""
    return maps.coordinate_repairs(SILVER_STORE.read(spark, sf_dir))


def hotspot_regions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find contiguous regions of dense grid cells, ignoring administrative boundaries."""
    return maps.hotspot_regions(SILVER_STORE.read(spark, sf_dir))


def map_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Draw a weighted sample of 200 points per country, small enough for a dashboard map."""
    return maps.sample_points(SILVER_STORE.read(spark, sf_dir))


def near_duplicate_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find listing pairs within 200 m whose names have an edit distance of at most two."""
    return duplicates.near_duplicates(SILVER_STORE.read(spark, sf_dir))


def duplicate_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster listing IDs into sites by shared phone number or address."""
    return duplicates.duplicate_clusters(SILVER_STORE.read(spark, sf_dir))


def distinct_sites(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate listings by site, keeping the most complete record across the site's IDs."""
    return duplicates.distinct_sites(SILVER_STORE.read(spark, sf_dir))


def fetch_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each fetch's status, failure reason and whether it became the daily snapshot."""
    return pages.fetch_outcomes(API_PAGES.read(spark, sf_dir))


def page_record_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the records on each page of each fetch."""
    return pages.page_record_counts(API_PAGES.read(spark, sf_dir))


def page_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find listings returned on more than one page of the same fetch."""
    return pages.page_overlap(API_PAGES.read(spark, sf_dir))


def fetch_pacing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each fetch's duration and its missing and duplicate page counts."""
    return monitoring.fetch_pacing(API_PAGES.read(spark, sf_dir))


def change_feed_lag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the median and maximum change feed latency per day."""
    return monitoring.change_feed_lag(CHANGES.read(spark, sf_dir))


def silver_rule_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count stored silver rows that violate a constraint or expectation, by country."""
    return monitoring.silver_rule_checks(SILVER_STORE.read(spark, sf_dir))


def schema_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the JSON keys and value types found in each day's raw records."""
    return quality.schema_drift(BRONZE_LINES.read(spark, sf_dir))


def layer_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile daily raw row counts with rows dropped per rule and counted in silver and gold."""
    return quality.layer_reconciliation(SNAPSHOTS.read(spark, sf_dir))


def column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile all sixteen raw columns for each day."""
    return quality.column_profile(SNAPSHOTS.read(spark, sf_dir))


def cleaning_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the old and new values of each phone number, postal code and URL changed by cleaning."""
    return quality.cleaning_audit(SNAPSHOTS.read(spark, sf_dir))


def gold_overcount(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find gold groups that count a listing more than once."""
    return quality.gold_overcount(SILVER_STORE.read(spark, sf_dir))


def id_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find IDs with conflicting records within a snapshot and the fields that actually differ."""
    return quality.id_conflicts(SNAPSHOTS.read(spark, sf_dir))


def distinct_countries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the countries each daily load would write and whether any record lacks a country."""
    return quality.countries_per_day(SNAPSHOTS.read(spark, sf_dir))


def volume_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag loads in which a country appears, disappears or has a sharp change in row count."""
    return trends.volume_alerts(SNAPSHOTS.read(spark, sf_dir))


def stale_countries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find countries that remain in the lake but are absent from the latest snapshot."""
    return trends.stale_countries(
        SNAPSHOTS.read(spark, sf_dir), SILVER_STORE.read(spark, sf_dir)
    )


def snapshot_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return listings added, removed or changed between consecutive snapshots."""
    return trends.snapshot_diff(SNAPSHOTS.read(spark, sf_dir))


def type_transitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count openings, closures and other brewery type transitions by date."""
    return trends.type_transitions(SNAPSHOTS.read(spark, sf_dir))


def gold_count_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return gold groups added, removed or changed in count between consecutive snapshots."""
    return trends.count_changes(SNAPSHOTS.read(spark, sf_dir))


def listing_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute listing retention across snapshots, with cohorts defined by first-seen date."""
    return trends.listing_retention(SNAPSHOTS.read(spark, sf_dir))


def snapshot_freshness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how far each snapshot lags behind the changes made before its date."""
    return trends.snapshot_freshness(
        SNAPSHOTS.read(spark, sf_dir), CHANGES.read(spark, sf_dir)
    )


def approx_ids_to_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct listing counts per country from stored sketches."""
    lake = Lake.temporary(spark)
    write_id_sketches(lake, SNAPSHOTS.read(spark, sf_dir))
    return estimates.ids_to_date(id_sketches_table(lake).read())


def approx_top_cities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return approximate counts for cities that account for at least 0.5% of all raw rows."""
    return estimates.dominant_cities(SNAPSHOTS.read(spark, sf_dir))


def approx_city_size_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate quantiles of breweries per city for each day."""
    return estimates.city_size_quantiles(SNAPSHOTS.read(spark, sf_dir))
