"""Geospatial helpers based on a spherical Earth model."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import cos, radians, sin

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(lat: Column, lon: Column) -> Column:
    """Check that the coordinates are in range and not (0, 0), the source placeholder for a missing location."""
    return lat.between(-90, 90) & lon.between(-180, 180) & ~((lat == 0) & (lon == 0))


def cartesian_km(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Convert to Earth-centred (x, y, z) in km, which avoids special cases at the poles and the antimeridian."""
    lat_rad, lon_rad = radians(lat), radians(lon)
    xy_radius = EARTH_RADIUS_KM * cos(lat_rad)
    return (
        xy_radius * cos(lon_rad),
        xy_radius * sin(lon_rad),
        EARTH_RADIUS_KM * sin(lat_rad),
    )


def chord_km(great_circle_km: float) -> float:
    """Convert a great-circle distance to the straight-line (chord) distance, both in km."""
    return (
        2
        * EARTH_RADIUS_KM
        * math.sin(min(great_circle_km / EARTH_RADIUS_KM, math.pi) / 2)
    )
