"""Infer a layer's coordinate reference system (CRS) and reproject it to the one a join requires.

Every geometry carries its own SRID. A layer whose CRS was set or converted as a whole also declares it
in the metadata of its `geom` column, which survives filters, joins, checkpoints and Parquet.
A join can therefore usually be planned without scanning the rows, though it still validates their SRIDs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when

from fallreach.functions import geometry as G
from fallreach.functions import utm
from fallreach.operators.shapes import declared_crs, reproject

# SRIDs that can be reprojected to one another.
SUPPORTED_SRIDS = utm.ZONES.union(G.GLOBAL_SRIDS)


class CoordinateSystemError(ValueError):
    """Raised when comparing geometries whose coordinate systems are unknown or incompatible."""

    @classmethod
    def between(cls, actual: int, expected: int) -> "CoordinateSystemError":
        if min(actual, expected) <= 0:
            return cls(
                "a layer has shapes whose coordinate system is unknown; label it with set_crs"
            )
        return cls(
            f"shapes in EPSG:{actual} cannot be compared with those in EPSG:{expected}; reproject them first"
        )


def infer_srid(layer: DataFrame) -> int:
    """Return the layer's declared SRID, or else the one all its geometries share; EPSG:3857 if there are none."""
    if declared := declared_crs(layer):
        return declared
    row_srid = expr("coalesce(geom.srid, 0)")
    min_srid, max_srid = (
        layer.filter(G.has_geometry()).agg(F.min(row_srid), F.max(row_srid)).first()
    )
    if min_srid is None:
        return G.WEB_MERCATOR
    if min_srid != max_srid or min_srid <= 0:
        raise CoordinateSystemError.between(min_srid, max_srid)
    return min_srid


def mismatched_srid(srid: int, geom_col: str = "geom") -> Column:
    """Return a geometry's SRID (0 if unset) when it differs from `srid`; null if it matches or there is no geometry."""
    row_srid = expr(f"coalesce({geom_col}.srid, 0)")
    return when((row_srid != srid) & G.has_geometry(geom_col), row_srid)


def ensure_crs(layer: DataFrame, srid: int) -> DataFrame:
    """Like `reproject`, but a no-op if the layer already declares `srid`."""
    return layer if declared_crs(layer) == srid else reproject(layer, srid)


def try_reproject(layer: DataFrame, srid: int) -> DataFrame:
    """Reproject each geometry from its own SRID to `srid`, leaving any that cannot be converted unchanged."""
    if declared_crs(layer) == srid or srid not in SUPPORTED_SRIDS:
        return layer
    return reproject(layer, srid, strict=False)
