"""Coordinate parsing and spatial grid indexing for records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoplake.frames import with_expensive_columns
from hoplake.functions.geo import AXES, parse_decimal


def with_coordinates(df: DataFrame) -> DataFrame:
    """Parse ``latitude`` and ``longitude`` as numbers and set ``is_point`` if both are valid."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    parsed_df = with_expensive_columns(
        df, latitude=parse_decimal(latitude), longitude=parse_decimal(longitude)
    )
    in_range = (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)
    return parsed_df.withColumn("is_point", in_range.eqNullSafe(True))


def points(df: DataFrame) -> DataFrame:
    """Return the rows with valid coordinates, parsed as numbers."""
    return with_coordinates(df).filter("is_point").drop("is_point")


def explode_nearby_cubes(df: DataFrame, radius: Column, cube_size: Column) -> DataFrame:
    """Explode each row into one per ``cube`` that may lie within ``radius`` of its ``position``.

    This produces at most eight cubes per row when ``cube_size`` is at least twice ``radius``.
    """
    input_cols = df.columns
    for axis in AXES:
        centre = F.col("position")[axis]
        cube_indices = F.sequence(
            F.floor((centre - radius) / cube_size),
            F.floor((centre + radius) / cube_size),
        )
        df = df.withColumn(axis, F.explode(cube_indices))
    return df.select(
        *input_cols, F.struct(cube_size.alias("edge"), *AXES).alias("cube")
    )


def with_cube_keys(df: DataFrame) -> DataFrame:
    """Replace ``cube`` with its hash for a cheaper join key. Collisions only add candidates."""
    return df.withColumn("cube", F.xxhash64("cube"))
