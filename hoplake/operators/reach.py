"""Find groups of points within a radius of each other without comparing every pair of points.

Each group is summarized by its bounding box and a representative point (``witness``). A pair
matches if its representatives are within the radius and is pruned if its boxes are not. Otherwise,
both boxes are subdivided for another iteration, so individual points are compared only near the
radius boundary.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoplake.functions import geo
from hoplake.functions.keys import fingerprint
from hoplake.operators.joins import join_materialized, join_summary
from hoplake.scratch import materialize

_SIDES = ("left", "right")
_SPLITS_PER_AXIS = 6
# A box at or below this point count or this width is split into individual points.
_FEW_POSITIONS, _ROUNDING_KM = 16, 1e-9


def find_group_pairs_within_radius(
    pairs: DataFrame, members: DataFrame, radius_km: float, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct ``keys`` of group pairs whose closest points are within the radius.

    ``pairs`` must have ``left_group`` and ``right_group`` columns, and ``members`` must have
    ``group``, ``latitude`` and ``longitude``. Groups are identified by their ``fingerprint``.
    """
    position = geo.to_cartesian(
        F.col("latitude"), F.col("longitude"), geo.EARTH_RADIUS_KM
    )
    members = members.withColumn("position", position)
    matched_dfs = []
    while True:
        boxes = materialize(_compute_bounding_boxes(members))
        for side in _SIDES:
            pairs = join_materialized(
                pairs, boxes.toDF(f"{side}_group", side), [f"{side}_group"]
            )
        candidates = _filter_candidate_pairs(pairs, radius_km).select(
            *keys, "left_group", "right_group", "is_close"
        )
        candidates = materialize(candidates)
        matched_dfs.append(candidates.filter("is_close").select(*keys).distinct())
        pairs = materialize(candidates.join(matched_dfs[-1], list(keys), "left_anti"))
        if pairs.isEmpty():
            return reduce(DataFrame.union, matched_dfs)

        pending_groups = pairs.select(
            F.explode(F.array("left_group", "right_group")).alias("group")
        )
        pending_boxes = boxes.join(pending_groups.distinct(), "group")
        members = materialize(
            _subdivide_groups(join_summary(members, pending_boxes, ["group"]))
        )
        subgroups = materialize(members.select("whole", "group").distinct())
        for side in _SIDES:
            parent_pairs = pairs.withColumnRenamed(f"{side}_group", "whole")
            side_subgroups = subgroups.toDF("whole", f"{side}_group")
            pairs = join_materialized(parent_pairs, side_subgroups, ["whole"]).drop(
                "whole"
            )


def _compute_bounding_boxes(members: DataFrame) -> DataFrame:
    coordinates = F.struct("latitude", "longitude")
    box = F.struct(
        F.count("*").alias("size"),
        (F.min(coordinates) == F.max(coordinates)).alias("is_point"),
        F.min(coordinates).alias("witness"),
        F.struct(*(F.min(f"position.{axis}").alias(axis) for axis in geo.AXES)).alias(
            "low"
        ),
        F.struct(*(F.max(f"position.{axis}").alias(axis) for axis in geo.AXES)).alias(
            "high"
        ),
    )
    return members.groupBy("group").agg(box.alias("box"))


def _filter_candidate_pairs(pairs: DataFrame, radius_km: float) -> DataFrame:
    """Keep the pairs that are, or may be, within the radius.

    Pruning by Euclidean distance is safe because it never exceeds the great-circle distance.
    """
    left, right = map(F.col, _SIDES)
    representative_coords = (
        side["witness"][name]
        for side in (left, right)
        for name in ("latitude", "longitude")
    )
    axis_distances = (
        F.greatest(
            left["low"][axis] - right["high"][axis],
            right["low"][axis] - left["high"][axis],
            F.lit(0),
        )
        for axis in geo.AXES
    )
    are_points = left["is_point"] & right["is_point"]
    may_match = (geo.norm(*axis_distances) <= radius_km + _ROUNDING_KM) & ~are_points
    flagged_pairs = pairs.withColumn(
        "is_close", geo.great_circle_km(*representative_coords) <= radius_km
    )
    return flagged_pairs.filter(F.col("is_close") | may_match)


def _subdivide_groups(members: DataFrame) -> DataFrame:
    """Assign each member a new ``group`` by grid cell, keeping its parent group in ``whole``."""
    low, high = F.col("box.low"), F.col("box.high")
    width = F.greatest(*(high[axis] - low[axis] for axis in geo.AXES))
    cell_indices = [
        F.floor((F.col("position")[axis] - low[axis]) / width * _SPLITS_PER_AXIS)
        for axis in geo.AXES
    ]
    is_small = (F.col("box.size") <= _FEW_POSITIONS) | (width <= _ROUNDING_KM)
    subgroup_key = F.when(is_small, F.array("latitude", "longitude")).otherwise(
        F.array(*cell_indices)
    )
    return members.withColumn("part", subgroup_key).select(
        F.col("group").alias("whole"),
        fingerprint(["group", "part"]).alias("group"),
        "latitude",
        "longitude",
        "position",
    )
