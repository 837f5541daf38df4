"""Colours and line weights for map features."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ten categorical colours, assigned to layers round-robin.
PALETTE = (
    "#1f77b4",
    "#ff7f0e",
    "#2ca02c",
    "#d62728",
    "#9467bd",
    "#8c564b",
    "#e377c2",
    "#7f7f7f",
    "#bcbd22",
    "#17becf",
)

# Line weights range from 1 to 11 pixels.
MIN_WEIGHT = 1.0
WEIGHT_SPAN = 10.0


def palette_color(index: Column, palette: Sequence[str] = PALETTE) -> Column:
    """Return the colour for a 0-based category `index`, wrapping around at the end of the palette."""
    return F.get(F.lit(list(palette)), (index % len(palette)).cast("int"))


def scaled_weight(value: Column, low: Column, high: Column) -> Column:
    """Min-max scale `value` to a line weight, returning null if `low` equals `high`."""
    # Halve the values only if the range overflows, since halving would round subnormal numbers.
    scale = F.when(high - low < float("inf"), 1.0).otherwise(0.5)
    return (
        F.try_divide(value * scale - low * scale, high * scale - low * scale)
        * WEIGHT_SPAN
        + MIN_WEIGHT
    )


def feature_style(color: Column, weight: Column) -> Column:
    """Build the `{color, weight}` struct that web map libraries accept as a path style."""
    return F.struct(color.alias("color"), weight.alias("weight"))
