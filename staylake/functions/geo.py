"""Coordinate and distance functions using a spherical Earth model."""

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, least, lit, radians, sin

EARTH_RADIUS_M = 6_371_000.0


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Return whether the latitude and longitude, in degrees, are within their valid ranges."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def to_cartesian(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert latitude and longitude to Cartesian `x`, `y` and `z`, in metres from the Earth's centre."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    return {
        "x": EARTH_RADIUS_M * cos(lat_rad) * cos(lon_rad),
        "y": EARTH_RADIUS_M * cos(lat_rad) * sin(lon_rad),
        "z": EARTH_RADIUS_M * sin(lat_rad),
    }


def chord_to_great_circle_m(chord_m: Column) -> Column:
    """Convert a straight-line chord length to a great-circle distance, both in metres."""
    return 2 * EARTH_RADIUS_M * asin(least(chord_m / (2 * EARTH_RADIUS_M), lit(1.0)))
