"""Geospatial functions based on a spherical Earth model.

Positions use 3D Cartesian coordinates, so the poles and the antimeridian need no special handling. The chord
(straight-line) distance between two points increases monotonically with their great-circle distance.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import asin, expr, when

from gristline.functions.literals import quoted

EARTH_RADIUS_M = 6_371_000


def to_cartesian(lat: str, lng: str) -> Column:
    """Convert latitude and longitude in degrees to Earth-centred Cartesian coordinates in metres."""
    lat = f"radians({quoted(lat)})"
    lng = f"radians({quoted(lng)})"
    axes = (f"cos({lat}) * cos({lng})", f"cos({lat}) * sin({lng})", f"sin({lat})")
    return expr(f"array({', '.join(f'{EARTH_RADIUS_M} * {axis}' for axis in axes)})")


def chord_to_great_circle_m(chord: Column) -> Column:
    """Convert a chord length to a great-circle distance, both in metres."""
    diameter = 2.0 * EARTH_RADIUS_M
    return diameter * asin(when(chord > diameter, 1.0).otherwise(chord / diameter))


def great_circle_to_chord_m(distance_m: float) -> float:
    """Convert a great-circle distance to a chord length, both in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(min(distance_m / EARTH_RADIUS_M, math.pi) / 2)
