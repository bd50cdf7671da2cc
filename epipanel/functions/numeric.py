"""Arithmetic helpers that return null for undefined results, regardless of ANSI mode."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import nanvl, rint, try_divide, when

PER_CAPITA_SCALE = 100_000
REPORT_DECIMALS = 3

# Absolute tolerance for treating a rate or mean as zero.
TOLERANCE = 1e-9

# When counts cancel out, the floating-point error is far below this fraction of their magnitudes.
RELATIVE_TOLERANCE = 1e-14


def finite_or_null(value: Column) -> Column:
    """Replace infinite and NaN values with null. Spark orders NaN above infinity."""
    return when(F.abs(value) < math.inf, value)


def snap_to_zero(value: Column, tolerance: Column | float = TOLERANCE) -> Column:
    """Replace values within `tolerance` of zero with exactly zero."""
    return when(F.abs(value) <= tolerance, 0.0).otherwise(value)


def per_capita(
    count: Column, population: Column, scale: float = PER_CAPITA_SCALE
) -> Column:
    """Return the count per `scale` inhabitants, or null if the population is zero."""
    return finite_or_null(try_divide(count, population) * scale)


def ratio(value: Column, base: Column) -> Column:
    """Return `value / base`, or null if `base` is zero."""
    return finite_or_null(try_divide(value, base))


def guarded_ratio(value: Column, base: Column) -> Column:
    """Return `value / base` if `base` > 0, else null: growth from a negative base is meaningless."""
    return when(base > 0, ratio(value, base))


def round_half_even(value: Column, decimals: int = REPORT_DECIMALS) -> Column:
    """Scale, round half to even and scale back, so that results match NumPy and pandas.

    Spark's `round` and `bround` use a double's decimal representation and differ on values such as
    0.5015. Adding zero normalizes -0.0 to 0.0. Values too large to scale have no fractional part
    and are returned unchanged.
    """
    scale = 10.0**decimals
    return nanvl(rint(value * scale) % math.inf / scale + 0.0, value)
