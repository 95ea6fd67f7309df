"""Hierarchical square grid index for spatial joins.

Each level is identified by a bit shift: at shift s, a cell is 2**s base cells wide. A geometry
is assigned to the finest level where it spans only a few cells, which bounds row replication
regardless of geometry size.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from fallreach.functions.geometry import LON_LAT, WEB_MERCATOR

# Base cell widths (about one city block), in map units and degrees respectively.
CELL_SIZE = {WEB_MERCATOR: 128.0, LON_LAT: 2.0**-10}

# Cell width grows by a factor of 2**3 per level.
LEVEL_BITS = 3

# A geometry spans at most about 2**5 cells per axis at its assigned level.
SPAN_BITS = 5


def cell_size_for(srid: int) -> float:
    """Return the base cell width in CRS units. EPSG codes 4000 to 4999 are treated as geographic (degrees)."""
    return CELL_SIZE[LON_LAT if 4000 <= srid < 5000 else WEB_MERCATOR]


def cell_index(coordinate: str, cell_size: float) -> str:
    """Build SQL for a coordinate's base grid column or row, clamping extreme values to the outermost cell."""
    return f"floor(least(greatest({coordinate} / {cell_size}D, -1e15D), 1e15D))"


def level_shift_for_span(span: str) -> str:
    """Build SQL for the level shift of a bounding box whose first and last base cells are `span` apart."""
    coarse_shift = (
        f"int({LEVEL_BITS} * ceil((log2({span} + 1) - {SPAN_BITS}) / {LEVEL_BITS}))"
    )
    return f"if({span} < {1 << SPAN_BITS}, 0, {coarse_shift})"


def cell_key(shift: str, column: str, row: str) -> str:
    """Build SQL for a cell's packed bigint key. Keys collide only for cells 2**29 apart, which no box spans."""
    mask = (1 << 29) - 1
    return (
        f"shiftleft(bigint({shift} DIV {LEVEL_BITS}), 58)"
        f" | shiftleft({column} & {mask}, 29) | ({row} & {mask})"
    )


def level_bitmask(shift: str) -> Column:
    """Aggregate the levels in use into a bitmask."""
    return expr(f"bit_or(shiftleft(1L, {shift}))")


def decode_level_bitmask(bitmask: int | None) -> list[int]:
    """Return the level shifts set in a bitmask, defaulting to the finest level if none are set."""
    return [shift for shift in range(63) if (bitmask or 1) >> shift & 1]


def _spread_bits(coordinate: str) -> str:
    """Build SQL that quantizes a coordinate to 21 bits in 32-unit steps and inserts a zero before each bit."""
    quantized = (
        f"int(least(greatest({coordinate} / 32 + {1 << 20}, 0), {(1 << 21) - 1}))"
    )
    lookup_table = ", ".join(f"{int(format(value, 'b'), 4)}L" for value in range(8))
    parts = (
        f"shiftleft(array({lookup_table})[shiftright({quantized}, {bit}) & 7], {2 * bit})"
        for bit in range(0, 21, 3)
    )
    return " | ".join(parts)


def z_order(x: str, y: str) -> Column:
    """Return a Z-order (Morton) sort key that approximately preserves the locality of EPSG:3857 coordinates."""
    return expr(f"({_spread_bits(x)}) | shiftleft({_spread_bits(y)}, 1)")
