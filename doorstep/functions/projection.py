"""From UTM zone 32N (EPSG:32632) to WGS84 degrees.

Krüger's series in the third flattening stays accurate far outside the zone's nominal width; see
Karney (2011), "Transverse Mercator with an accuracy of a few nanometers".
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    atan2,
    cos,
    cosh,
    degrees,
    sin,
    sinh,
    struct,
    transform,
)

ColumnPair = tuple[Column, Column]

# The WGS84 ellipsoid and the parameters of the zone.
SEMI_MAJOR_AXIS = 6_378_137.0
FLATTENING = 1 / 298.257223563
CENTRAL_MERIDIAN = 9.0
SCALE_FACTOR = 0.9996
FALSE_EASTING = 500_000.0

# Coefficients of n, n², n³ and n⁴ for each term of the two series.
_TO_SPHERE_COEFFICIENTS = (
    (1 / 2, -2 / 3, 37 / 96, -1 / 360),
    (0, 1 / 48, 1 / 15, -437 / 1440),
    (0, 0, 17 / 480, -37 / 840),
    (0, 0, 0, 4397 / 161280),
)
_TO_ELLIPSOID_COEFFICIENTS = (
    (2, -2 / 3, -2, 116 / 45),
    (0, 7 / 3, -8 / 5, -227 / 45),
    (0, 0, 56 / 15, -136 / 35),
    (0, 0, 0, 4279 / 630),
)

_THIRD_FLATTENING = FLATTENING / (2 - FLATTENING)
_SCALED_RADIUS = (
    SCALE_FACTOR
    * SEMI_MAJOR_AXIS
    / (1 + _THIRD_FLATTENING)
    * (1 + _THIRD_FLATTENING**2 / 4 + _THIRD_FLATTENING**4 / 64)
)


def utm_to_lonlat(easting: Column, northing: Column) -> ColumnPair:
    """Columns ``longitude`` and ``latitude`` for a place given in metres."""
    pair = easting, northing
    for step in _PROJECTION_STEPS:
        pair = step(*pair)
    return pair[0].alias("longitude"), pair[1].alias("latitude")


def ring_to_lonlat(ring: Column) -> Column:
    """Convert an array of (x, y) vertices, one pass per step since lambdas share no results."""
    for step in _PROJECTION_STEPS:
        ring = transform(ring, _make_vertex_transform(step))
    return ring


def _make_vertex_transform(
    step: Callable[[Column, Column], ColumnPair],
) -> Callable[[Column], Column]:
    def apply(vertex: Column) -> Column:
        x, y = step(vertex["x"], vertex["y"])
        return struct(x.alias("x"), y.alias("y"))

    return apply


def _series_terms(series: tuple) -> list[tuple[int, float]]:
    return [
        (
            2 * term,
            sum(
                factor * _THIRD_FLATTENING**power
                for power, factor in enumerate(factors, 1)
            ),
        )
        for term, factors in enumerate(series, 1)
    ]


def _normalize_utm(easting: Column, northing: Column) -> ColumnPair:
    return (easting - FALSE_EASTING) / _SCALED_RADIUS, northing / _SCALED_RADIUS


def _to_conformal_sphere(eta: Column, xi: Column) -> ColumnPair:
    terms = _series_terms(_TO_SPHERE_COEFFICIENTS)
    return (
        eta - sum(weight * cos(k * xi) * sinh(k * eta) for k, weight in terms),
        xi - sum(weight * sin(k * xi) * cosh(k * eta) for k, weight in terms),
    )


def _to_spherical_angles(eta: Column, xi: Column) -> ColumnPair:
    return atan2(sinh(eta), cos(xi)), asin(sin(xi) / cosh(eta))


def _to_geodetic_degrees(east: Column, conformal: Column) -> ColumnPair:
    latitude = conformal + sum(
        weight * sin(k * conformal)
        for k, weight in _series_terms(_TO_ELLIPSOID_COEFFICIENTS)
    )
    return degrees(east) + CENTRAL_MERIDIAN, degrees(latitude)


_PROJECTION_STEPS = (
    _normalize_utm,
    _to_conformal_sphere,
    _to_spherical_angles,
    _to_geodetic_degrees,
)
