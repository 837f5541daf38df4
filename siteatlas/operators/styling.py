"""Styling operators that depend on table-wide aggregates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteatlas.functions.names import column
from siteatlas.functions.style import PALETTE, palette_color, scaled_weight
from siteatlas.operators.joins import attach_totals
from siteatlas.operators.ranking import categories_in_order


def column_range(df: DataFrame, name: str) -> DataFrame:
    """Return one row with the `min_value` and `max_value` of a numeric column. NaN is treated as null."""
    value = F.nanvl(column(name), F.lit(None))
    return df.agg(F.min(value).alias("min_value"), F.max(value).alias("max_value"))


def scale_min_max(
    df: DataFrame, name: str, range_of: DataFrame | None = None
) -> DataFrame:
    """Add `weight` by min-max scaling a numeric column to 1..11, using its range in `range_of` (default: `df`)."""
    with_range = attach_totals(
        df, column_range(df if range_of is None else range_of, name)
    )
    weight = scaled_weight(
        F.nanvl(column(name), F.lit(None)), F.col("min_value"), F.col("max_value")
    )
    return with_range.withColumn("weight", weight).drop("min_value", "max_value")


def assign_palette(
    df: DataFrame, category_col: str, order_by: str, palette: Sequence[str] = PALETTE
) -> DataFrame:
    """Return one row per non-null category, with its `layer_order` by first appearance and its `color`."""
    categories = categories_in_order(df, category_col, order_by, "layer_order")
    return categories.withColumn("color", palette_color(F.col("layer_order"), palette))
