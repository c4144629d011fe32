"""Dashboard map layers and coordinate quality checks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoplake.functions import geo
from hoplake.operators.components import connected_components
from hoplake.operators.joins import join_null_safe, join_summary
from hoplake.operators.nearest import find_nearest_neighbours
from hoplake.operators.points import points, with_coordinates
from hoplake.operators.ranking import lower_medians, top_per_group, with_running_totals
from hoplake.operators.records import filter_records_with_id
from hoplake.schema import CITY_KEYS, MAP_POINT_SCHEMA, STATE_KEYS
from hoplake.scratch import materialize

_SHORTEST_MEAN_VECTOR = 1e-6

# Edges are undirected, so four of a cell's eight neighbour offsets cover every adjacent pair.
_FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def map_points(silver: DataFrame) -> DataFrame:
    """Return records that have valid coordinates, with numeric latitude and longitude."""
    return points(silver).select(*MAP_POINT_SCHEMA.names)


def density_grid(
    silver: DataFrame, zoom_levels: Sequence[int] = (1, 8, 64)
) -> DataFrame:
    """Count points and distinct types per grid cell at each zoom level (cells per degree)."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    cells = [
        F.struct(
            F.lit(zoom).alias("cells_per_degree"),
            *geo.to_grid_cell(latitude, longitude, zoom),
        )
        for zoom in zoom_levels
    ]
    return (
        points(silver)
        .select("brewery_type", F.inline(F.array(*cells)))
        .groupBy("cells_per_degree", "cell_x", "cell_y")
        .agg(
            F.count("*").alias("point_count"),
            F.count_distinct("brewery_type").alias("type_count"),
        )
    )


def state_bubbles(silver: DataFrame) -> DataFrame:
    """Return one map bubble per state, positioned at the spherical centroid of its points.

    Averaging unit vectors correctly handles states that cross the antimeridian. The centroid is
    null if the state has no valid points or their vectors cancel out.
    """
    vector = F.when(
        F.col("is_point"), geo.to_cartesian(F.col("latitude"), F.col("longitude"))
    )
    state_stats = (
        with_coordinates(silver)
        .groupBy(*STATE_KEYS)
        .agg(
            F.count("*").alias("brewery_count"),
            F.count_if("is_point").alias("point_count"),
            *(F.avg(vector[axis]).alias(axis) for axis in geo.AXES),
        )
    )
    mean_vector = [F.col(axis) for axis in geo.AXES]
    has_centroid = geo.norm(*mean_vector) >= _SHORTEST_MEAN_VECTOR
    latitude, longitude = geo.to_lat_lon(*mean_vector)
    return state_stats.withColumns(
        {
            "center_latitude": F.when(has_centroid, latitude),
            "center_longitude": F.when(has_centroid, longitude),
        }
    ).drop(*geo.AXES)


def nearest_breweries(silver: DataFrame, radius_km: float = 50.0) -> DataFrame:
    """Find each geocoded listing's nearest neighbour, to distinguish dense from sparse areas."""
    return find_nearest_neighbours(points(filter_records_with_id(silver)), radius_km)


def coordinate_repairs(
    silver: DataFrame, far_km: float = 100.0, min_points: int = 3
) -> DataFrame:
    """Suggest the city centre for listings whose coordinates are ``missing`` or ``far`` from it.

    The centre is the median latitude and longitude, which is robust to outliers.
    """
    listings = silver.filter(F.isnotnull("city")).select(
        "id", *CITY_KEYS, "latitude", "longitude"
    )
    coords = points(listings).unpivot(
        list(CITY_KEYS), ["latitude", "longitude"], "axis", "value"
    )
    city_centres = (
        lower_medians(coords, [*CITY_KEYS, "axis"], "value")
        .filter(F.col("value_count") >= min_points)
        .groupBy(*CITY_KEYS)
        .agg(
            *(
                F.max(F.when(F.col("axis") == axis, F.col("median"))).alias(
                    f"suggested_{axis}"
                )
                for axis in ("latitude", "longitude")
            )
        )
    )
    suggested_cols = ["suggested_latitude", "suggested_longitude"]
    is_point = F.col("is_point")
    distance = geo.great_circle_km(
        *map(F.col, ["latitude", "longitude", *suggested_cols])
    )
    return (
        join_summary(with_coordinates(listings), city_centres, CITY_KEYS)
        .filter(~is_point | (distance > far_km))
        .select(
            "id",
            *CITY_KEYS,
            F.when(is_point, "far").otherwise("missing").alias("problem"),
            *suggested_cols,
            F.when(is_point, distance).alias("distance_km"),
        )
    )


def hotspot_regions(
    silver: DataFrame, cells_per_degree: int = 8, min_points: int = 2
) -> DataFrame:
    """Group adjacent dense grid cells into regions, including across the antimeridian."""
    half_width = 180 * cells_per_degree

    def encode_cell_id(dx: int = 0, dy: int = 0) -> Column:
        """Return the column-major id of the cell at an offset, wrapping at the antimeridian."""
        wrapped_x = F.pmod(F.col("cell_x") + dx + half_width, 2 * half_width).cast(
            "long"
        )
        return wrapped_x * 2 * half_width + F.col("cell_y") + dy

    cell = geo.to_grid_cell(F.col("latitude"), F.col("longitude"), cells_per_degree)
    cell_counts = points(silver).groupBy(*cell).agg(F.count("*").alias("point_count"))
    dense_cells = materialize(cell_counts.filter(F.col("point_count") >= min_points))
    dense_cells = dense_cells.withColumn("node", encode_cell_id())

    neighbour_id = F.explode(
        F.array(*(encode_cell_id(*offset) for offset in _FORWARD_NEIGHBOUR_OFFSETS))
    )
    edges = dense_cells.select("node", neighbour_id.alias("neighbour")).join(
        dense_cells.select(F.col("node").alias("neighbour")), "neighbour", "left_semi"
    )
    labelled_cells = dense_cells.join(
        connected_components(edges), "node", "left"
    ).select(
        "cell_x",
        "cell_y",
        "point_count",
        F.coalesce("component", "node").alias("region"),
    )
    regions = labelled_cells.groupBy("region").agg(
        F.min("cell_x").alias("region_x"),
        F.min_by("cell_y", encode_cell_id()).alias("region_y"),
        F.count("*").alias("region_cells"),
        F.sum("point_count").alias("region_points"),
    )
    return join_summary(labelled_cells, regions, ["region"]).drop("region")


def sample_points(
    silver: DataFrame, per_country: int = 200, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of each country's points, with a sampling ``weight``.

    All points in a country have the same inclusion probability. The sample is stratified by
    brewery type with proportional allocation, so the map preserves the distribution of types.
    """
    stratum_keys = ["country", "brewery_type"]
    point_cols = ["country", "id", "brewery_type", "latitude", "longitude"]
    candidates = materialize(
        points(filter_records_with_id(silver)).select(*point_cols).distinct()
    )

    stratum_size = F.col("count")
    population = F.col("population")
    strata = with_running_totals(
        candidates.groupBy(*stratum_keys).count(),
        ["country"],
        ["brewery_type"],
        running={"up_to": stratum_size},
        overall={"population": stratum_size},
    )
    # Allocate quotas by systematic sampling: take evenly spaced positions from a random offset
    # across the country's points, ordered by type.
    sample_size = F.least(population, F.lit(per_country))
    random_offset = F.pmod(F.xxhash64(F.lit(seed), "country"), population)
    quota_start, quota_end = (
        F.floor((position * sample_size + random_offset) / population)
        for position in (F.col("up_to") - stratum_size, F.col("up_to"))
    )
    quota = quota_end - quota_start
    weight = population / sample_size
    quotas = strata.select(*stratum_keys, quota.alias("quota"), weight.alias("weight"))
    random_order = [F.xxhash64(F.lit(seed), *point_cols), "id", "latitude", "longitude"]
    return (
        join_null_safe(
            top_per_group(candidates, stratum_keys, random_order, per_country),
            quotas,
            stratum_keys,
        )
        .filter(F.col("rank_no") <= F.col("quota"))
        .select(*point_cols, "weight")
    )
