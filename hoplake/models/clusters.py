"""Clusters brewery locations with spherical k-means.

MLlib's k-means ignores weights during initialisation and uses a single start, so it often converges
to a poor local optimum when city sizes are heavily skewed. This implementation runs several starts
on a coarse grid of the points, then refines the best centroids on the full dataset.
"""

import logging

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoplake.frames import with_expensive_columns
from hoplake.functions import geo
from hoplake.operators.points import points
from hoplake.scratch import materialize

log = logging.getLogger(__name__)

# The grid spans the points' bounding box, so at most 129 x 129 cells are collected.
_GRID_STEPS = 128
_STARTS, _PASSES_PER_START = 12, 20
_CONVERGENCE_TOLERANCE = 0.005


def cluster_centers(
    silver: DataFrame, cluster_count: int = 20, seed: int = 0, max_passes: int = 100
) -> DataFrame:
    """Return one row per centroid, numbered west to east, with its ``point_count`` and ``cost``.

    The cost is the sum of squared Euclidean distances from its points, on the unit sphere. Fewer
    than ``cluster_count`` centroids are returned only if there are fewer distinct positions. Logs
    a warning if the cost has not converged after ``max_passes`` iterations.
    """
    latitude = F.col("latitude")
    longitude = geo.canonical_longitude(latitude, F.col("longitude")).alias("longitude")
    sites = materialize(
        points(silver)
        .groupBy(latitude, longitude)
        .agg(F.count("*").alias("weight"))
        .withColumn("position", geo.to_cartesian(latitude, F.col("longitude")))
        .select("latitude", "longitude", "weight", "position.*")
    )
    initial_centroids = _select_initial_centroids(
        _aggregate_by_grid_cell(sites), cluster_count, np.random.default_rng(seed)
    )
    refined_centroids = _refine_centroids(
        sites, initial_centroids, cluster_count, max_passes
    )
    centroids = sorted(
        map(_to_degrees, refined_centroids), key=lambda centroid: centroid[::-1]
    )

    def lookup_by_cluster(values: list[float]) -> Column:
        return F.lit(values).cast("array<double>")[F.col("centre")]

    return (
        _assign_clusters(sites, [_to_vector(*centroid) for centroid in centroids])
        .groupBy("centre")
        .agg(F.sum("weight").alias("point_count"), _weighted_sum("gap").alias("cost"))
        .select(
            (F.col("centre") + 1).alias("cluster_no"),
            lookup_by_cluster([centroid[0] for centroid in centroids]).alias(
                "center_latitude"
            ),
            lookup_by_cluster([centroid[1] for centroid in centroids]).alias(
                "center_longitude"
            ),
            "point_count",
            "cost",
        )
    )


def _weighted_sum(name: str) -> Column:
    return F.sum(F.col(name) * F.col("weight"))


def _vector_sum() -> Column:
    return F.array(*map(_weighted_sum, geo.AXES)).alias("vector_sum")


def _assign_clusters(sites: DataFrame, centroids: list[np.ndarray]) -> DataFrame:
    """Add the nearest centroid's index (``centre``) and squared distance (``gap``).

    Ties go to the lowest index.
    """

    def squared_distance_sql(index: int) -> str:
        deltas = (
            f"({axis} - centres[{3 * index + n}])" for n, axis in enumerate(geo.AXES)
        )
        return " + ".join(f"{delta} * {delta}" for delta in deltas)

    # Pass the centroids as column data so that every iteration reuses the same compiled plan.
    coordinates = F.lit(np.ravel(centroids).tolist()).cast("array<double>")
    sq_distances = F.array(
        *(F.expr(squared_distance_sql(index)) for index in range(len(centroids)))
    )
    return (
        with_expensive_columns(sites, centres=coordinates)
        .withColumn("gaps", sq_distances.cast("array<double>"))
        .withColumn("gap", F.array_min("gaps"))
        .withColumn("centre", (F.array_position("gaps", F.col("gap")) - 1).cast("int"))
    )


def _refine_centroids(
    sites: DataFrame, centroids: list[np.ndarray], cluster_count: int, max_passes: int
) -> list[np.ndarray]:
    """Run Lloyd's algorithm until the cost converges or ``max_passes`` is reached.

    Empty clusters are dropped. While there are too few centroids, outliers seed new ones.
    """
    previous_cost, passes = np.inf, 0
    while centroids:
        assigned = _assign_clusters(sites, centroids)
        sums = assigned.groupBy("centre").agg(
            _vector_sum(), _weighted_sum("gap").alias("cost")
        )
        clusters = sorted(sums.collect())
        centroids = [centroids[cluster.centre] for cluster in clusters]
        if len(centroids) < cluster_count and (
            outliers := _find_farthest_points(assigned)
        ):
            centroids += outliers[: cluster_count - len(centroids)]
            continue
        cost = sum(cluster.cost for cluster in clusters)
        passes = passes + 1
        if cost >= previous_cost * (1 - _CONVERGENCE_TOLERANCE):
            break
        if passes >= max_passes:
            log.warning("the cluster centres had not settled after %d passes", passes)
            break
        previous_cost = cost
        centroids = list(
            _normalize_vectors(
                np.array([c.vector_sum for c in clusters]), np.array(centroids)
            )
        )
    return centroids


def _find_farthest_points(assigned: DataFrame) -> list[np.ndarray]:
    """Return the farthest point of each cluster with multiple sites, by descending distance."""
    candidates = (
        assigned.groupBy("centre")
        .agg(
            F.count("*").alias("site_count"),
            F.max(F.array("gap", *geo.AXES)).alias("farthest"),
        )
        .filter((F.col("site_count") > 1) & (F.col("farthest")[0] > 0))
    )
    by_distance = sorted(
        (cluster.farthest for cluster in candidates.collect()), reverse=True
    )
    return [np.array(position) for _, *position in by_distance]


def _aggregate_by_grid_cell(sites: DataFrame) -> np.ndarray:
    """Sum the unit vectors in each grid cell. The norm of each sum serves as the cell's weight."""
    axes = ("latitude", "longitude")
    ranges = sites.agg(*(F.array(F.min(axis), F.max(axis)) for axis in axes)).first()
    if None in ranges[0]:
        return np.empty((0, 3))
    cell_keys = [
        F.floor((F.col(axis) - low) / ((high - low) or 1.0) * _GRID_STEPS)
        for axis, (low, high) in zip(axes, ranges, strict=True)
    ]
    cells = sites.groupBy(*cell_keys).agg(_vector_sum()).collect()
    return np.array([row.vector_sum for row in sorted(cells)])


def _select_initial_centroids(
    cell_sums: np.ndarray, cluster_count: int, rng: np.random.Generator
) -> list[np.ndarray]:
    if not len(cell_sums):
        return []
    candidates = [
        _fit_grid(cell_sums, _kmeans_plus_plus(cell_sums, cluster_count, rng))
        for _ in range(_STARTS)
    ]
    return list(
        max(
            candidates,
            key=lambda centroids: (cell_sums @ centroids.T).max(axis=1).sum(),
        )
    )


def _kmeans_plus_plus(
    cell_sums: np.ndarray, cluster_count: int, rng: np.random.Generator
) -> np.ndarray:
    """Initialise centroids with k-means++, sampling cells by weight times squared distance."""
    weights = np.linalg.norm(cell_sums, axis=1)
    cells = cell_sums / weights[:, None]
    sq_distances = np.full(len(cell_sums), 4.0)
    centroids = []
    while len(centroids) < cluster_count and sq_distances.any():
        centroids.append(
            rng.choice(cells, p=weights * sq_distances / (weights @ sq_distances))
        )
        sq_distances = np.minimum(
            sq_distances, ((cells - centroids[-1]) ** 2).sum(axis=1)
        )
    return np.array(centroids)


def _fit_grid(cell_sums: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    for _ in range(_PASSES_PER_START):
        cluster_sums = np.zeros_like(centroids)
        np.add.at(cluster_sums, (cell_sums @ centroids.T).argmax(axis=1), cell_sums)
        centroids = _normalize_vectors(cluster_sums, centroids)
    return centroids


def _normalize_vectors(vectors: np.ndarray, fallback: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(vectors, norms, out=fallback.copy(), where=norms > 0)


def _to_degrees(vector: np.ndarray) -> tuple[float, float]:
    x, y, z = vector
    latitude, longitude = np.degrees(
        [np.arctan2(z, np.hypot(x, y)), np.arctan2(y, x)]
    ).tolist()
    return latitude, -180.0 if longitude == 180 else longitude


def _to_vector(latitude: float, longitude: float) -> np.ndarray:
    phi, lam = np.radians([latitude, longitude])
    return np.array([np.cos(phi) * np.cos(lam), np.cos(phi) * np.sin(lam), np.sin(phi)])
