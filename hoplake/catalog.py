"""Registry of the reports and streaming jobs that can be run on a lake by name."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from hoplake import schema
from hoplake.errors import LakeError
from hoplake.models import clusters, forecast, imputation, matching
from hoplake.operators import counts, pages
from hoplake.plans.bronze import read_snapshots
from hoplake.plans.sketches import id_sketches_table
from hoplake.reports import (
    distribution,
    duplicates,
    estimates,
    maps,
    monitoring,
    quality,
    trends,
)
from hoplake.sources.lake import Lake
from hoplake.streaming import changes, gold, ingest

# Readers for the report inputs stored in the lake.
LAKE_INPUTS: dict[str, Callable[[Lake], DataFrame]] = {
    "responses": lambda lake: lake.responses.read_or_warn(),
    "lines": lambda lake: lake.bronze.read(),
    "snapshots": read_snapshots,
    "silver": lambda lake: lake.silver.read().select(*schema.RECORD_FIELDS),
    "gold": lambda lake: lake.gold.read(),
    "sketches": lambda lake: id_sketches_table(lake).read(),
}

# Schemas of external Parquet inputs. Without a path, responses fall back to the lake's own log.
EXTERNAL_INPUT_SCHEMAS: dict[str, StructType] = {
    "responses": schema.RESPONSE_SCHEMA,
    "changes": schema.CHANGE_SCHEMA,
    "pairs": schema.LABELLED_PAIR_SCHEMA,
}


class Report(NamedTuple):
    """A DataFrame transformation and the names of its inputs."""

    compute: Callable[..., DataFrame]
    inputs: tuple[str, ...]

    def run(self, lake: Lake, external_path: str | None = None) -> DataFrame:
        def read_input(name: str) -> DataFrame:
            if name in EXTERNAL_INPUT_SCHEMAS and external_path is not None:
                return lake.spark.read.schema(EXTERNAL_INPUT_SCHEMAS[name]).parquet(
                    external_path
                )
            if name not in LAKE_INPUTS:
                raise LakeError(
                    f"this report needs the path of a Parquet table of {name}"
                )
            return LAKE_INPUTS[name](lake)

        return self.compute(*map(read_input, self.inputs))


class Stream(NamedTuple):
    """A streaming job and the schema of its source files."""

    start: Callable[[DataFrame, Lake, str | None], StreamingQuery]
    schema: StructType


def _build_reports(
    *inputs: str, **reports: Callable[..., DataFrame]
) -> dict[str, Report]:
    return {name: Report(compute, inputs) for name, compute in reports.items()}


REPORTS = {
    **_build_reports(
        "gold", top_groups=counts.top_groups, gold_ranking=counts.rank_groups
    ),
    **_build_reports(
        "silver",
        distribution_by_state=distribution.by_state,
        distribution_by_type=distribution.by_type,
        distribution_by_state_type=distribution.by_state_and_type,
        type_matrix_by_state=distribution.type_matrix,
        location_rollup=distribution.location_rollup,
        top_cities_per_state=distribution.top_cities,
        city_concentration=distribution.city_concentration,
        gold_merged_spellings=distribution.merged_spellings,
        multi_site_names=distribution.multi_site_names,
        contact_coverage=distribution.contact_coverage,
        map_points=maps.map_points,
        map_density_grid=maps.density_grid,
        state_map_bubbles=maps.state_bubbles,
        nearest_brewery=maps.nearest_breweries,
        coordinate_repair=maps.coordinate_repairs,
        hotspot_regions=maps.hotspot_regions,
        map_sample=maps.sample_points,
        map_cluster_centers=clusters.cluster_centers,
        near_duplicate_listings=duplicates.near_duplicates,
        duplicate_clusters=duplicates.duplicate_clusters,
        distinct_sites=duplicates.distinct_sites,
        gold_overcount=quality.gold_overcount,
        silver_rule_checks=monitoring.silver_rule_checks,
    ),
    **_build_reports(
        "snapshots",
        distinct_countries=quality.countries_per_day,
        layer_reconciliation=quality.layer_reconciliation,
        column_profile=quality.column_profile,
        cleaning_audit=quality.cleaning_audit,
        id_conflicts=quality.id_conflicts,
        volume_alerts=trends.volume_alerts,
        snapshot_diff=trends.snapshot_diff,
        type_transitions=trends.type_transitions,
        listing_retention=trends.listing_retention,
        gold_count_changes=trends.count_changes,
        approx_top_cities=estimates.dominant_cities,
        approx_city_size_quantiles=estimates.city_size_quantiles,
        predict_missing_type=imputation.suggest_types,
        predict_missing_country=imputation.suggest_countries,
        count_forecast=forecast.forecast_counts,
    ),
    **_build_reports(
        "responses",
        fetch_outcomes=pages.fetch_outcomes,
        page_record_counts=pages.page_record_counts,
        page_outcomes=pages.page_outcomes,
        page_overlap=pages.page_overlap,
        fetch_pacing=monitoring.fetch_pacing,
    ),
    **_build_reports("changes", change_feed_lag=monitoring.change_feed_lag),
    **_build_reports("lines", schema_drift=quality.schema_drift),
    **_build_reports("sketches", approx_ids_to_date=estimates.ids_to_date),
    **_build_reports("snapshots", "silver", stale_countries=trends.stale_countries),
    **_build_reports(
        "snapshots", "changes", snapshot_freshness=trends.snapshot_freshness
    ),
    **_build_reports("pairs", "silver", duplicate_pair_model=matching.score_pairs),
}

STREAMS = {
    "page_ingest": Stream(ingest.land_pages, schema.RESPONSE_SCHEMA),
    "silver": Stream(ingest.load_lines, schema.RAW_LINE_SCHEMA),
    "gold_counts": Stream(gold.count_added_rows, schema.RECORD_SCHEMA),
    "latest_gold": Stream(gold.follow_snapshots, schema.DATED_RECORD_SCHEMA),
    "current_records": Stream(changes.keep_current_records, schema.CHANGE_SCHEMA),
    "live_counts": Stream(changes.keep_live_counts, schema.CHANGE_SCHEMA),
    "change_windows": Stream(changes.monitor_changes, schema.CHANGE_SCHEMA),
}
