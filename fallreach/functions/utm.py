"""Spark expressions for projecting to and from the 120 WGS 84 UTM zones.

Inside its zone, a UTM unit is a ground metre to within 0.1%. The projection uses Krüger's series
(1912; see Karney, 2011) to the fourth order, which is accurate to a micrometre within the zone and to a millimetre
over the supported range. The zone may be a column, so a layer spanning many zones is converted in one pass.

Functions take column names (or SQL fragments).
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from fallreach.functions import geometry as G

# A zone's EPSG code is the hemisphere's base code plus its longitude strip, numbered eastwards from 1 at 180°.
NORTH, SOUTH = 32600, 32700
STRIPS, STRIP_DEGREES = 60, 6
ZONES = frozenset(
    hemisphere + strip
    for hemisphere in (NORTH, SOUTH)
    for strip in range(1, STRIPS + 1)
)

# WGS 84 flattening; UTM central meridian scale factor, false easting and southern false northing.
_FLATTENING = 1 / 298.257223563
_SCALE = 0.9996
_EASTING = 500_000
_NORTHING = 10_000_000

# Coefficients of n, n², n³ and n⁴ in each term of the forward, inverse and geodetic latitude series.
_FORWARD_COEFFS = (
    (1 / 2, -2 / 3, 5 / 16, 41 / 180),
    (0, 13 / 48, -3 / 5, 557 / 1440),
    (0, 0, 61 / 240, -103 / 140),
    (0, 0, 0, 49561 / 161280),
)
_INVERSE_COEFFS = (
    (1 / 2, -2 / 3, 37 / 96, -1 / 360),
    (0, 1 / 48, 1 / 15, -437 / 1440),
    (0, 0, 17 / 480, -37 / 840),
    (0, 0, 0, 4397 / 161280),
)
_LATITUDE_COEFFS = (
    (2, -2 / 3, -2, 116 / 45),
    (0, 7 / 3, -8 / 5, -227 / 45),
    (0, 0, 56 / 15, -136 / 35),
    (0, 0, 0, 4279 / 630),
)

_N = _FLATTENING / (2 - _FLATTENING)
_ECCENTRICITY = math.sqrt(_FLATTENING * (2 - _FLATTENING))
_UNITS_PER_RADIAN = _SCALE * G.EARTH_RADIUS / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64)

# Beyond this offset from the central meridian the series break down and can produce arbitrary coordinates.
_MAX_MERIDIAN_OFFSET = math.radians(45)


def _series_sql(coeffs: Sequence[Sequence[float]], term: str) -> str:
    """Build SQL for the weighted sum of `term`, with 2, 4, 6 and 8 substituted for `{k}`."""
    weights = (
        sum(coeff * _N**power for power, coeff in enumerate(row, 1)) for row in coeffs
    )
    return f"({' + '.join(f'{weight}D * {term.format(k=2 * j)}' for j, weight in enumerate(weights, 1))})"


def _apply_series_correction(
    sign: str, coeffs: Sequence[Sequence[float]]
) -> tuple[str, str]:
    x_correction = _series_sql(coeffs, "cos({k} * v.y) * sinh({k} * v.x)")
    y_correction = _series_sql(coeffs, "sin({k} * v.y) * cosh({k} * v.x)")
    return f"(v.x {sign} {x_correction})", f"(v.y {sign} {y_correction})"


def _zone_origin_sql(zone: int | str) -> tuple[str, str]:
    """Build SQL for a zone's central meridian (in degrees) and its false northing."""
    return (
        f"(({zone} % 100 - 0.5D) * {STRIP_DEGREES} - 180)",
        f"if({zone} > {SOUTH}, {_NORTHING}D, 0D)",
    )


def _transform_vertices_sql(coords: str, *steps: tuple[str, str]) -> str:
    """Build SQL that applies `steps` to every vertex `v`. Each step is a separate pass to avoid recomputation."""
    ring = "ring"
    for x, y in steps:
        ring = f"transform({ring}, v -> named_struct('x', {x}, 'y', {y}))"
    return f"transform({coords}, m -> transform(m, ring -> {ring}))"


def longitude_strip(lon: str) -> str:
    """Build SQL for the zero-based strip index of a longitude, counted from 180° west."""
    return f"floor(({lon} + 180) / {STRIP_DEGREES})"


def zone_for_strip(strip: str, lat: str) -> str:
    """Build SQL for the zone of a `longitude_strip` and latitude. Ignores the Norway and Svalbard exceptions."""
    return f"int(if({lat} < 0, {SOUTH}, {NORTH}) + 1 + pmod({strip}, {STRIPS}))"


def is_zone(srid: Column) -> Column:
    """Return true if the SRID is one of the UTM `ZONES`."""
    return srid.between(NORTH + 1, NORTH + STRIPS) | srid.between(
        SOUTH + 1, SOUTH + STRIPS
    )


def from_lonlat(geom: str, zone: int | str) -> Column:
    """Project a geometry from EPSG:4326. A vertex over 45° of arc from the zone's central meridian fails the job."""
    (meridian, northing), e = _zone_origin_sql(zone), f"{_ECCENTRICITY}D"
    isometric_lat = f"sign(v.y) * asinh(tan(radians(abs(v.y)))) - {e} * atanh({e} * sin(radians(v.y)))"
    out_of_range = f"abs(v.x) > {math.atanh(math.sin(_MAX_MERIDIAN_OFFSET))}D OR abs(v.y) > {math.pi / 2 + _MAX_MERIDIAN_OFFSET}D"
    error_sql = f"raise_error('a shape lies too far from the UTM zone EPSG:' || {zone})"
    x_offset, y_offset = (
        f"{_UNITS_PER_RADIAN}D * {angle}"
        for angle in _apply_series_correction("+", _FORWARD_COEFFS)
    )
    coords = _transform_vertices_sql(
        f"{geom}.coords",
        (f"radians(v.x - {meridian})", isometric_lat),
        ("atanh(sin(v.x) / cosh(v.y))", "atan2(sinh(v.y), cos(v.x))"),
        (
            f"if({out_of_range}, {error_sql}, {_EASTING} + {x_offset})",
            f"{northing} + {y_offset}",
        ),
    )
    return when(expr(f"{geom} IS NOT NULL"), G.shape(f"{geom}.kind", zone, coords))


def to_lonlat(geom: str) -> Column:
    """Convert a geometry from the UTM zone given by its SRID to EPSG:4326.

    The first vertex is wrapped to ±180° longitude; the rest stay contiguous with it, even across the antimeridian.
    """
    meridian, northing = _zone_origin_sql(f"{geom}.srid")
    coords = _transform_vertices_sql(
        f"{geom}.coords",
        (
            f"(v.x - {_EASTING}) / {_UNITS_PER_RADIAN}D",
            f"(v.y - {northing}) / {_UNITS_PER_RADIAN}D",
        ),
        _apply_series_correction("-", _INVERSE_COEFFS),
        ("atan2(sinh(v.x), cos(v.y))", "atan2(sin(v.y), hypot(sinh(v.x), cos(v.y)))"),
        (
            f"{meridian} + degrees(v.x)",
            f"degrees(v.y + {_series_sql(_LATITUDE_COEFFS, 'sin({k} * v.y)')})",
        ),
    )
    first_lon = "try_element_at(flatten(flatten(whole)), 1).x"
    shifted = _transform_vertices_sql("whole", (f"v.x - 360 * sign({meridian})", "v.y"))
    wrapped = f"transform(array({coords}), whole -> if(abs({first_lon}) > 180, {shifted}, whole))[0]"
    return when(
        expr(f"{geom} IS NOT NULL"), G.shape(f"{geom}.kind", G.LON_LAT, wrapped)
    )
