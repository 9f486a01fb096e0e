"""Coordinates and distances on a spherical Earth."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_METRES = 6_371_000.0


def has_valid_coordinates() -> Column:
    """Check that `latitude` and `longitude` are in range and not (0, 0), which means unknown."""
    return F.expr(
        "coalesce(abs(latitude) <= 90 AND abs(longitude) <= 180"
        " AND NOT (latitude = 0 AND longitude = 0), false)"
    )


def great_circle_metres(start: str, end: str) -> str:
    """Build SQL for the haversine distance between two `latitude`/`longitude` structs."""
    hav_lat, hav_lon = (
        f"pow(sin(radians({end}.{axis} - {start}.{axis}) / 2), 2)"
        for axis in ("latitude", "longitude")
    )
    lon_scale = f"cos(radians({start}.latitude)) * cos(radians({end}.latitude))"
    return f"{2 * EARTH_RADIUS_METRES}D * asin(least(sqrt({hav_lat} + {lon_scale} * {hav_lon}), 1D))"


def to_ecef() -> dict[str, Column]:
    """Return ECEF `x`, `y` and `z` in metres, which are continuous at the poles and date line."""
    xy_radius = f"{EARTH_RADIUS_METRES}D * cos(radians(latitude))"
    return {
        "x": F.expr(f"{xy_radius} * cos(radians(longitude))"),
        "y": F.expr(f"{xy_radius} * sin(radians(longitude))"),
        "z": F.expr(f"{EARTH_RADIUS_METRES}D * sin(radians(latitude))"),
    }


def chord_metres(arc_metres: float) -> float:
    """Convert a great-circle distance to the straight-line (chord) distance."""
    angle = min(arc_metres / EARTH_RADIUS_METRES, math.pi)
    return 2 * EARTH_RADIUS_METRES * math.sin(angle / 2)
