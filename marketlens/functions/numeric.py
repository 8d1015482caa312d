"""Exact means and half-up rounding.

Floating-point sums depend on row order, so a mean that is rounded to two
places can flip at a tie depending on how the data was split. Means here are
taken over decimals with 18 fractional digits, which is exact enough that the
final half-up rounding never depends on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EXACT = "decimal(38,18)"


def decimal_of(c: Column) -> Column:
    """A number as an 18-place decimal; NaN and out-of-range values give NULL."""
    return F.when(~F.isnan(c.cast("double")), c.try_cast(_EXACT))


def round_half_up(c: Column, places: int = 2) -> Column:
    """Round half away from zero on the decimal value, returned as double."""
    return F.round(decimal_of(c), places).cast("double")


def rounded_mean(c: Column, places: int = 2) -> Column:
    """Aggregate: exact mean of non-NULL values, rounded half away from zero."""
    return F.round(F.avg(decimal_of(c)), places).cast("double")
