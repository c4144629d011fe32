"""Coordinate conversions, distances and spatial grid indexing on a spherical Earth."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")

_DECIMAL_PATTERN = r"^\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"

# Shifts and masks that spread a 31-bit integer across the even bit positions.
_BIT_INTERLEAVE_STEPS = (
    (16, 0x0000FFFF0000FFFF),
    (8, 0x00FF00FF00FF00FF),
    (4, 0x0F0F0F0F0F0F0F0F),
    (2, 0x3333333333333333),
    (1, 0x5555555555555555),
)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string to a double, or null. A plain cast would accept ``NaN`` or ``1d``."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def wrap_longitude(longitude: Column) -> Column:
    """Wrap longitudes of 180 and above, so the antimeridian is always -180."""
    return F.when(longitude >= 180, longitude - 360).otherwise(longitude)


def canonical_longitude(latitude: Column, longitude: Column) -> Column:
    """Normalize longitude to one value per location, including at the antimeridian and poles."""
    return F.when(F.abs(latitude) == 90, 0.0).otherwise(wrap_longitude(longitude))


def to_grid_cell(
    latitude: Column, longitude: Column, cells_per_degree: int
) -> list[Column]:
    """Return the ``cell_x`` and ``cell_y`` grid indices of a position at the given resolution."""
    return [
        F.floor(wrap_longitude(longitude) * cells_per_degree)
        .cast("int")
        .alias("cell_x"),
        F.floor(latitude * cells_per_degree).cast("int").alias("cell_y"),
    ]


def to_cartesian(latitude: Column, longitude: Column, radius: float = 1.0) -> Column:
    """Convert to a struct of ``x``, ``y`` and ``z``, avoiding antimeridian and pole edge cases."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    return F.struct(
        (F.cos(lat_rad) * F.cos(lon_rad) * radius).alias("x"),
        (F.cos(lat_rad) * F.sin(lon_rad) * radius).alias("y"),
        (F.sin(lat_rad) * radius).alias("z"),
    )


def to_lat_lon(x: Column, y: Column, z: Column) -> tuple[Column, Column]:
    """Convert a Cartesian vector to latitude and longitude in degrees."""
    return F.degrees(F.atan2(z, F.hypot(x, y))), wrap_longitude(
        F.degrees(F.atan2(y, x))
    )


def norm(x: Column, y: Column, z: Column) -> Column:
    """Return the Euclidean norm of a vector."""
    return F.sqrt(x * x + y * y + z * z)


def euclidean_distance(left: Column, right: Column) -> Column:
    """Return the Euclidean distance between two ``to_cartesian`` positions."""
    return norm(*(left[axis] - right[axis] for axis in AXES))


def great_circle_km(
    lat_1: Column, lon_1: Column, lat_2: Column, lon_2: Column
) -> Column:
    """Return the haversine distance in kilometres, exactly 0 for identical coordinates."""
    lat_term = F.pow(F.sin(F.radians(lat_2 - lat_1) / 2), 2)
    lon_term = F.pow(F.sin(F.radians(lon_2 - lon_1) / 2), 2)
    haversine = lat_term + F.cos(F.radians(lat_1)) * F.cos(F.radians(lat_2)) * lon_term
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )


def z_order(latitude: Column, longitude: Column) -> Column:
    """Return a locality-preserving Z-order (Morton) code with a resolution of about 2 cm."""

    def spread_bits(fraction: Column) -> Column:
        bits = (fraction * (2**31 - 1)).cast("long")
        for shift, mask in _BIT_INTERLEAVE_STEPS:
            bits = bits.bitwiseOR(F.shiftleft(bits, shift)).bitwiseAND(mask)
        return bits

    return spread_bits((latitude + 90) / 360) * 2 + spread_bits((longitude + 180) / 360)


def to_grid_cube(position: Column, edge_length: Column) -> Column:
    """Return the 3D grid cell of the given edge length containing a ``to_cartesian`` position."""
    cell_indices = [F.floor(position[axis] / edge_length).alias(axis) for axis in AXES]
    return F.struct(edge_length.alias("edge"), *cell_indices)
