"""Geodesy and travel-direction expressions used to match crashes to sensors."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
METRES_PER_DEGREE = EARTH_RADIUS_M * math.pi / 180.0

# Sensor direction letters and the travel-direction words crash reports use.
DIRECTION_WORDS = {"N": "north", "S": "south", "E": "east", "W": "west"}
# Each travel direction and its opposite.
OPPOSITE_WORDS = {"north": "south", "south": "north", "east": "west", "west": "east"}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_m(lat1, lng1, lat2, lng2) -> Column:
    """Great-circle distance in metres between two points given in degrees.

    The root is clamped to 1 so rounding can never push ``asin`` out of its
    domain and turn a distance into NaN.
    """
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = (p2 - p1) / F.lit(2.0)
    dlmb = (F.radians(_col(lng2)) - F.radians(_col(lng1))) / F.lit(2.0)
    h = F.pow(F.sin(dphi), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb), 2)
    return F.lit(2.0 * EARTH_RADIUS_M) * F.asin(F.least(F.sqrt(h), F.lit(1.0)))


def direction_word(letter) -> Column:
    """north/south/east/west for exactly N/S/E/W, else null."""
    c = _col(letter)
    expr = None
    for k, v in DIRECTION_WORDS.items():
        expr = (F.when(c == k, F.lit(v)) if expr is None else expr.when(c == k, F.lit(v)))
    return expr


def opposite_word(word) -> Column:
    c = _col(word)
    expr = None
    for k, v in OPPOSITE_WORDS.items():
        expr = (F.when(c == k, F.lit(v)) if expr is None else expr.when(c == k, F.lit(v)))
    return expr


def is_upstream(direction, sensor_lat, sensor_lng, crash_lat, crash_lng) -> Column:
    """True when the sensor lies before the crash along the travel direction."""
    d = _col(direction)
    return (F.when(d == "north", _col(sensor_lat) < _col(crash_lat))
            .when(d == "south", _col(sensor_lat) > _col(crash_lat))
            .when(d == "east", _col(sensor_lng) < _col(crash_lng))
            .when(d == "west", _col(sensor_lng) > _col(crash_lng))
            .otherwise(F.lit(False)))


# Grid used to turn the distance join into an equi join.
#
# Any pair within ``max_m`` metres differs in latitude by at most
# max_m / R radians, so latitude cells of that height put matches in the same
# or a neighbouring row.  For longitude, haversine gives
# sin(d / 2R) >= cos(M) * sin(|dlng| / 2) with M the largest |latitude| of the
# two points, so within three neighbouring rows whose |latitude| is at most M,
# |dlng| <= 2 asin(sin(max_m / 2R) / cos M).  The crash-sensor box bounds
# |dlng| as well, so a cell is never wider than the box.

_GRID_SLACK = 1.0 + 1e-6


def grid_row_height(max_m: float, box_deg: float) -> float:
    return min(box_deg, math.degrees(max_m / EARTH_RADIUS_M)) * _GRID_SLACK


def grid_column_width(row, row_height: float, max_m: float, box_deg: float) -> Column:
    """Longitude cell width for grid row ``row`` (an integer column)."""
    r = _col(row).cast("double")
    lo = F.abs(r - F.lit(1.0)) * F.lit(row_height)
    hi = F.abs(r + F.lit(2.0)) * F.lit(row_height)
    max_abs_lat = F.least(F.greatest(lo, hi), F.lit(90.0))
    ratio = F.lit(math.sin(max_m / (2.0 * EARTH_RADIUS_M))) / F.cos(F.radians(max_abs_lat))
    width = F.degrees(F.asin(F.least(ratio, F.lit(1.0)))) * F.lit(2.0 * _GRID_SLACK)
    return F.when((max_abs_lat >= F.lit(89.999)) | (ratio >= F.lit(1.0)), F.lit(box_deg)) \
        .otherwise(F.least(width, F.lit(box_deg)))
