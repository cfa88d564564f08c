"""Geospatial helpers: grid cells computed with exact decimals, and great-circle distances."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, floor, radians, sin

from milepost.functions.parsing import parse_number

EARTH_RADIUS_MI = 3958.8
CELLS_PER_DEGREE = 50

# Leaves room to multiply by CELLS_PER_DEGREE within Spark's 38-digit limit without losing precision.
_DEGREES_DECIMAL_TYPE = "decimal(33,30)"


def parse_degrees(text: Column | str) -> Column:
    """Parse a coordinate as an exact decimal, so boundary points are assigned to the correct cell."""
    return parse_number(text, _DEGREES_DECIMAL_TYPE)


def is_valid_coordinate(lat: Column | str, lng: Column | str) -> Column:
    """Return true if latitude and longitude are both within their valid ranges."""
    return (F.abs(lat) <= 90) & (F.abs(lng) <= 180)


def cell_index(degrees: Column) -> Column:
    """Return the grid row or column index of a coordinate."""
    return floor(degrees * CELLS_PER_DEGREE).cast("int")


def to_cartesian(lat: Column | str, lng: Column | str) -> dict[str, Column]:
    """Convert to geocentric ``x``, ``y`` and ``z`` in miles, avoiding special cases at the poles and date line."""
    lat_rad, lng_rad = radians(lat), radians(lng)
    axis_distance = cos(lat_rad) * EARTH_RADIUS_MI
    return {
        "x": axis_distance * cos(lng_rad),
        "y": axis_distance * sin(lng_rad),
        "z": sin(lat_rad) * EARTH_RADIUS_MI,
    }


def arc_to_chord(miles: float) -> float:
    """Convert a great-circle distance to a straight-line (chord) distance, in miles."""
    return 2 * EARTH_RADIUS_MI * math.sin(miles / (2 * EARTH_RADIUS_MI))


def chord_to_arc(chord: Column) -> Column:
    """Convert a straight-line (chord) distance to a great-circle distance, in miles."""
    return asin(chord / (2 * EARTH_RADIUS_MI)) * (2 * EARTH_RADIUS_MI)
