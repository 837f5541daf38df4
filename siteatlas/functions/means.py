"""Overflow-safe means that stay finite for any finite input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sums of finite doubles can't overflow once scaled down by this factor. A power of two preserves precision.
OVERFLOW_SCALE = 2.0**64


def mean(value: Column) -> Column:
    """Return an aggregate expression for the mean that stays finite even if the sum overflows."""
    return overflow_safe_mean(F.avg(value), F.avg(value * (1 / OVERFLOW_SCALE)))


def overflow_safe_mean(unscaled_mean: Column, scaled_mean: Column) -> Column:
    """Return `unscaled_mean`, which keeps tiny values exact, or rescale `scaled_mean` on overflow."""
    return F.when(F.abs(unscaled_mean) < float("inf"), unscaled_mean).otherwise(
        scaled_mean * OVERFLOW_SCALE
    )
