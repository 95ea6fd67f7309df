"""Spatially partition a layer so that bounding box queries scan only nearby data.

Rows are partitioned by coarse grid region and Z-ordered within each partition, with their bounding box
stored as top-level columns. Queries prune partitions by region and Parquet row groups by their statistics.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from fallreach.functions import geometry as G
from fallreach.functions.grid import cell_index, z_order
from fallreach.operators.shapes import with_struct_fields
from fallreach.sources.layers import Layer

# The width of a region, in EPSG:3857 units.
REGION_SIZE = 16384.0
_REGION_COLUMNS = ["region_x", "region_y"]


def write_by_location(df: DataFrame, target: Layer) -> int:
    """Overwrite `target` with EPSG:3857 rows, each stored once in the partition of its south-west corner.

    Rows that are wider than a region or have no geometry go to the null partition.
    """
    fits_region = f"greatest(xmax - xmin, ymax - ymin) <= {REGION_SIZE}D"
    indexed_df = with_struct_fields(df, G.bounds()).selectExpr(
        "*",
        *(
            f"if({fits_region}, {cell_index(f'{axis}min', REGION_SIZE)}, null) AS region_{axis}"
            for axis in "xy"
        ),
    )
    sort_columns = [*_REGION_COLUMNS, "_place"]
    sorted_df = (
        indexed_df.withColumn("_place", z_order("xmin", "ymin"))
        .repartitionByRange(*sort_columns, "id")
        .sortWithinPartitions(sort_columns)
        .drop("_place")
    )
    return target.write(sorted_df, "replace", partition_by=_REGION_COLUMNS)


def read_window(
    layer: Layer, xmin: float, ymin: float, xmax: float, ymax: float
) -> DataFrame:
    """Read the rows whose bounding box intersects the query window, including its boundary."""
    partition_filter = lit(True)
    bbox_filter = lit(True)
    for axis, low, high in (("x", xmin, xmax), ("y", ymin, ymax)):
        first = math.floor(low / REGION_SIZE) - 1
        last = math.floor(high / REGION_SIZE)
        partition_filter &= col(f"region_{axis}").between(first, last)
        bbox_filter &= (col(f"{axis}min") <= high) & (col(f"{axis}max") >= low)
    return (
        layer.read()
        .filter((partition_filter | col("region_x").isNull()) & bbox_filter)
        .drop(*_REGION_COLUMNS)
    )
