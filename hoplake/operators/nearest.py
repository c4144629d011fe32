"""Exact nearest neighbour search on the sphere, in near-linear time regardless of point density.

A grid with cells as large as the search radius would compare all pairs of points in a large city.
Instead, the grid resolution adapts to each site:

1. Points with the same coordinates are grouped into a site. If a site has two ids, they are each
   other's nearest neighbour.
2. Adjacent sites along a Z-order curve give each site its ``reach``: an upper bound on the
   distance to its nearest neighbour.
3. Each site probes the few surrounding grid cubes of about that size. Few sites with that bound
   fit in one cube, so each candidate is joined to only a few probes.
4. Cubes that still have many probes, such as when one id appears at many nearby coordinates, are
   subdivided. Subcubes that cannot contain a probe's nearest neighbour are pruned.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoplake.functions import geo
from hoplake.operators.joins import join_null_safe, join_summary
from hoplake.operators.points import with_cube_keys, explode_nearby_cubes
from hoplake.operators.ranking import top_per_group
from hoplake.scratch import materialize

_SITE_KEYS = ("site_latitude", "site_longitude")

# Cube edges, in km, are powers of this number, so that smaller cubes nest exactly in larger ones.
_EDGE_RATIO = 4.0
_MIN_EDGE_KM = _EDGE_RATIO**-14
_ROUNDING_MARGIN_KM = 1e-9


def find_nearest_neighbours(
    points: DataFrame, radius_km: float, split_threshold: int = 64
) -> DataFrame:
    """Find the nearest point with a different id for each distinct (id, latitude, longitude).

    Adds ``nearest_id`` and ``distance_km``, both null if there is no neighbour within the radius.
    Ties are broken by the smallest id. ``split_threshold`` is the number of probes above which a
    cube is subdivided; it affects performance only.
    """
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    site_cols = dict(
        zip(
            _SITE_KEYS,
            (latitude, geo.canonical_longitude(latitude, longitude)),
            strict=True,
        )
    )
    points = materialize(
        points.select("id", latitude, longitude).distinct()
    ).withColumns(site_cols)
    sites = materialize(_with_distance_bound(_aggregate_sites(points), radius_km))

    neighbours = _search_neighbours(sites, radius_km, split_threshold)
    site_neighbours = join_null_safe(
        sites.select(*_SITE_KEYS, "first_id", "second_id"),
        neighbours,
        _SITE_KEYS,
        "left",
    )
    has_multiple_ids = F.isnotnull("second_id")
    return join_summary(points, site_neighbours, _SITE_KEYS).select(
        "id",
        latitude,
        longitude,
        F.when(has_multiple_ids, _other_id(F.col("id")))
        .otherwise(F.col("best.id"))
        .alias("nearest_id"),
        F.when(has_multiple_ids, 0.0).otherwise(F.col("best.km")).alias("distance_km"),
    )


def _aggregate_sites(points: DataFrame) -> DataFrame:
    """Return one row per site with its two smallest ids, enough to break ties for any query id."""
    smallest_ids = top_per_group(
        points.select("id", *_SITE_KEYS).distinct(), _SITE_KEYS, ["id"], 2
    )
    position = geo.to_cartesian(*map(F.col, _SITE_KEYS), geo.EARTH_RADIUS_KM)
    return (
        smallest_ids.groupBy(*_SITE_KEYS)
        .agg(
            F.min("id").alias("first_id"),
            F.min(F.when(F.col("rank_no") == 2, F.col("id"))).alias("second_id"),
        )
        .withColumn("position", position)
    )


def _other_id(query_id: Column) -> Column:
    """Return the site's smallest id other than ``query_id``, or null if there is none."""
    return F.when(F.col("first_id") != query_id, F.col("first_id")).otherwise(
        F.col("second_id")
    )


def _with_distance_bound(sites: DataFrame, radius_km: float) -> DataFrame:
    """Add ``reach``, an upper bound on the search distance, from adjacent sites in Z-order.

    Any site with a different id gives a valid bound, so partition boundaries do not affect
    correctness.
    """
    z_indexed_df = sites.withColumn("curve", geo.z_order(*map(F.col, _SITE_KEYS)))
    partitioned_df = z_indexed_df.repartitionByRange("curve", *_SITE_KEYS).withColumn(
        "block", F.spark_partition_id()
    )
    curve_window = Window.partitionBy("block").orderBy("curve", *_SITE_KEYS)
    running_window = curve_window.rowsBetween(Window.unboundedPreceding, 0)

    def get_neighbour_position(offset: int) -> Column:
        has_different_id = F.lag("first_id", offset).over(curve_window) != F.col(
            "first_id"
        )
        return F.when(has_different_id, F.lag("position", offset).over(curve_window))

    lag_offsets = {"previous": 1, "next": -1, "second_previous": 2, "second_next": -2}
    neighbours = partitioned_df.withColumns(
        {name: get_neighbour_position(offset) for name, offset in lag_offsets.items()}
    )
    # Forward-fill so that consecutive sites with the same id all use the site preceding them.
    neighbours = neighbours.withColumn(
        "previous", F.last("previous", ignorenulls=True).over(running_window)
    )
    distances = (
        geo.euclidean_distance(F.col(name), F.col("position")) for name in lag_offsets
    )
    distance_bound = F.least(F.lit(radius_km), *distances) + _ROUNDING_MARGIN_KM
    return neighbours.select(*sites.columns, distance_bound.alias("reach"))


def _search_neighbours(
    sites: DataFrame, radius_km: float, split_threshold: int
) -> DataFrame:
    """Find the nearest neighbour (``best``) of each site that has a single id."""
    query_sites = sites.filter(F.isnull("second_id")).select(
        F.struct(*_SITE_KEYS, F.col("first_id").alias("id")).alias("seeker"),
        "position",
        "reach",
    )
    cube_size = F.pow(_EDGE_RATIO, F.ceil(F.log(_EDGE_RATIO, 2 * F.col("reach"))))
    probes = explode_nearby_cubes(
        query_sites.withColumn("edge", cube_size), F.col("reach"), F.col("edge")
    )
    probes = probes.select("seeker", F.col("position").alias("origin"), "reach", "cube")

    candidate_dfs = [
        with_cube_keys(probe_batch).join(
            with_cube_keys(_assign_cubes(sites, cube_sizes)), "cube"
        )
        for probe_batch, cube_sizes in _refine_dense_cubes(
            probes, sites, split_threshold
        )
    ]
    distance = geo.great_circle_km(
        *(F.col(f"seeker.{name}") for name in _SITE_KEYS), *map(F.col, _SITE_KEYS)
    )
    return (
        reduce(DataFrame.union, candidate_dfs)
        .filter(
            geo.euclidean_distance(F.col("origin"), F.col("position")) <= F.col("reach")
        )
        .select(
            *(f"seeker.{name}" for name in _SITE_KEYS),
            distance.alias("km"),
            _other_id(F.col("seeker.id")).alias("id"),
        )
        .filter(F.isnotnull("id"))
        .groupBy(*_SITE_KEYS)
        .agg(F.min(F.struct("km", "id")).alias("best"))
        .filter(F.col("best.km") <= radius_km)
    )


def _assign_cubes(sites: DataFrame, cube_sizes: Sequence[float]) -> DataFrame:
    """Return one row per site and cube size, with the ``cube`` that contains the site."""
    size_array = F.array(*map(F.lit, cube_sizes)).cast("array<double>")
    exploded_df = sites.drop("reach").withColumn("edge", F.explode(size_array))
    return exploded_df.withColumn(
        "cube", geo.to_grid_cube(F.col("position"), F.col("edge"))
    ).drop("edge")


def _collect_cube_sizes(probes: DataFrame) -> list[float]:
    """Collect the distinct cube sizes: about 20 at most, as each is a power of the edge ratio."""
    return [size for (size,) in probes.select("cube.edge").distinct().collect()]


def _refine_dense_cubes(
    probes: DataFrame, sites: DataFrame, split_threshold: int
) -> Iterator[tuple[DataFrame, list[float]]]:
    """Yield (probes, cube sizes) batches, subdividing cubes until each has few probes or sites."""
    dense_cubes = materialize(
        probes.groupBy("cube").count().filter(F.col("count") > split_threshold)
    )
    yield probes.join(dense_cubes, "cube", "left_anti").select(
        *probes.columns
    ), _collect_cube_sizes(probes)

    pending_probes, cube_sizes = probes.join(
        dense_cubes, "cube", "left_semi"
    ), _collect_cube_sizes(dense_cubes)
    while cube_sizes:
        subcube_probes = _move_to_subcubes(
            pending_probes, _assign_cubes(sites, cube_sizes)
        )
        is_leaf = (F.col("site_count") <= split_threshold) | (
            F.col("cube.edge") <= _MIN_EDGE_KM
        )
        subcube_sizes = [size / _EDGE_RATIO for size in cube_sizes]
        yield subcube_probes.filter(is_leaf).select(*probes.columns), subcube_sizes
        pending_probes = subcube_probes.filter(~is_leaf).select(*probes.columns)
        cube_sizes = _collect_cube_sizes(pending_probes)


def _move_to_subcubes(probes: DataFrame, sites: DataFrame) -> DataFrame:
    """Reassign each probe to the subcubes that may contain its nearest neighbour."""
    position = F.col("position")
    origin = F.col("origin")
    last_id = F.coalesce("second_id", "first_id")
    subcubes = (
        join_summary(sites, probes.select("cube").distinct(), ["cube"], "left_semi")
        .groupBy(
            "cube",
            geo.to_grid_cube(position, F.col("cube.edge") / _EDGE_RATIO).alias("part"),
        )
        .agg(
            F.count("*").alias("site_count"),
            F.struct(*(F.min(position[axis]).alias(axis) for axis in geo.AXES)).alias(
                "low"
            ),
            F.struct(*(F.max(position[axis]).alias(axis) for axis in geo.AXES)).alias(
                "high"
            ),
            F.min(F.struct(F.col("first_id").alias("id"), position)).alias("first"),
            F.max(F.struct(last_id.alias("id"), position)).alias("last"),
        )
    )
    query_id = F.col("seeker.id")
    representative = F.when(
        F.col("first.id") != query_id, F.col("first.position")
    ).when(F.col("last.id") != query_id, F.col("last.position"))
    candidates = join_summary(probes, subcubes, ["cube"]).filter(
        representative.isNotNull()
    )

    upper_bound = geo.euclidean_distance(origin, representative) + _ROUNDING_MARGIN_KM
    distance_bounds = candidates.groupBy("seeker").agg(
        F.min(F.least("reach", upper_bound)).alias("reach")
    )
    axis_distances = (
        F.greatest(
            F.col("low")[axis] - origin[axis],
            origin[axis] - F.col("high")[axis],
            F.lit(0),
        )
        for axis in geo.AXES
    )
    return materialize(
        candidates.drop("reach")
        .join(distance_bounds, "seeker")
        .filter(geo.norm(*axis_distances) <= F.col("reach"))
        .select("seeker", "origin", "reach", F.col("part").alias("cube"), "site_count")
    )
