"""Column expressions for heights, distances and names, shared by all analyses."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lower,
    regexp_replace,
    translate,
    trim,
    when,
)

# Setbacks are clamped to this minimum (in map units) to keep height ratios finite.
DISTANCE_FLOOR = 3.0


def is_finite(column: str) -> Column:
    """Return true if the value is neither infinite nor NaN."""
    return expr(f"abs({column}) < double('inf')")


def is_valid_height(column: str = "height") -> Column:
    """Return true if the height is finite and non-negative."""
    return expr(f"{column} >= 0 AND {column} < double('inf')")


def is_positive_height(column: str = "height") -> Column:
    """Return true if the height is finite and greater than 0."""
    return expr(f"{column} > 0 AND {column} < double('inf')")


def valid_height_or_null(column: str = "height") -> Column:
    """Return the height if it is valid, otherwise null."""
    return when(is_valid_height(column), col(column))


def clamp_distance(distance: str, floor: float = DISTANCE_FLOOR) -> Column:
    """Clamp the distance to a minimum of `floor`. Unlike `greatest`, this preserves nulls."""
    return expr(f"if({distance} < {floor}D, {floor}D, {distance})")


def height_ratio(
    height: str = "height",
    distance: str = "distance_to_road",
    floor: float = DISTANCE_FLOOR,
) -> Column:
    """Compute exposure as height divided by the clamped distance to the road."""
    return col(height) / clamp_distance(distance, floor)


def round_for_comparison(value: Column | str) -> Column:
    """Round to six decimals so that floating-point error does not affect thresholds or ties."""
    return F.round(value, 6)


def normalize_name(column: str) -> Column:
    """Lowercase a name and trim and collapse its whitespace. All four Turkish forms of the letter i become `i`."""
    lowercased = lower(translate(column, "İIı", "iii"))
    return trim(regexp_replace(lowercased, r"\s+", " "))
