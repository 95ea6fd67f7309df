"""Reference UTM projection and WGS 84 distances, computed without series expansions."""

import math
from functools import cache

import numpy as np

from tests.support.planar import EARTH_RADIUS

SQUARED_ECCENTRICITY = 1 - (1 - 1 / 298.257223563) ** 2
NODES, WEIGHTS = np.polynomial.legendre.leggauss(24)


def utm_srid_at(lon, lat):
    return (32701 if lat < 0 else 32601) + int((lon + 180) // 6) % 60


@cache
def to_zone(zone, lon, lat):
    """Project lon/lat to a UTM zone by analytic continuation of the meridian arc length to complex latitudes."""
    e = math.sqrt(SQUARED_ECCENTRICITY)
    latitude = math.radians(lat)
    lon_offset = math.radians(math.remainder(lon - (zone % 100 * 6 - 183), 360))
    isometric_lat = complex(
        math.asinh(math.tan(latitude)) - e * math.atanh(e * math.sin(latitude)),
        lon_offset,
    )
    for _ in range(12):
        latitude = 2 * np.arctan(
            np.tanh((isometric_lat + e * np.arctanh(e * np.sin(latitude))) / 2)
        )
    curvature_radius = (1 - e * e) * (
        1 - e * e * np.sin(latitude * (NODES + 1) / 2) ** 2
    ) ** -1.5
    arc = complex(0.9996 * EARTH_RADIUS * latitude / 2 * (WEIGHTS @ curvature_radius))
    return 500_000 + arc.imag, 10_000_000 * (zone > 32700) + arc.real


def in_zone(shape, zone):
    return shape.mapped(lambda lon, lat: to_zone(zone, lon, lat))


def to_ecef(lon, lat):
    lon, lat = math.radians(lon), math.radians(lat)
    normal_radius = EARTH_RADIUS / math.sqrt(
        1 - SQUARED_ECCENTRICITY * math.sin(lat) ** 2
    )
    axis_distance = normal_radius * math.cos(lat)
    return (
        axis_distance * math.cos(lon),
        axis_distance * math.sin(lon),
        normal_radius * (1 - SQUARED_ECCENTRICITY) * math.sin(lat),
    )


def chord_distance(start, end):
    """Return the chord distance between two lon/lat points, which approximates the geodesic over a few kilometres."""
    return math.dist(to_ecef(*start), to_ecef(*end))
