"""Numeric column expressions. Missing and undefined values are always NULL, never NaN."""

import math
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

Scale = tuple[float, float]

# Compare scores at nine decimal places so floating-point summation order cannot affect rankings.
SCORE_UNIT = 1e-9
STEPS_PER_UNIT = 1e9
# Scaling by the next double above 1e9 makes exact halves round away from zero.
STEPS_PER_UNIT_UP = math.nextafter(STEPS_PER_UNIT, math.inf)


def round_score(value: Column) -> Column:
    """Round half away from zero to nine decimal places, avoiding the decimal arithmetic of ``round``."""
    return F.rint(value * STEPS_PER_UNIT_UP) / STEPS_PER_UNIT + 0.0


def clip(value: Column, scale: Scale | None) -> Column:
    """Clip a non-null value to the range ``scale``, or return it unchanged if ``scale`` is None."""
    if scale is None:
        return value
    return F.least(F.greatest(value, F.lit(float(scale[0]))), F.lit(float(scale[1])))


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinite values, and NULL for NULL. Supports Parquet predicate pushdown."""
    return value.between(-sys.float_info.max, sys.float_info.max)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with NULL."""
    return F.when(is_finite(value), value)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide, returning 0 if the denominator is 0 or either operand is NULL."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def has_weight(total_weight: Column, signed: bool | Column) -> Column:
    """Check that a weight sum is usable. For ``signed`` weights, magnitudes below 1e-9 count as rounding error."""
    return F.when(F.lit(signed), F.abs(total_weight) >= SCORE_UNIT).otherwise(
        total_weight > 0
    )


def weighted_mean(
    value: Column, weight: Column, signed: bool | Column = True
) -> Column:
    """Aggregate non-null values into a weighted mean, or NULL if their weights sum to zero."""
    total_weight = F.sum(F.when(value.isNotNull(), weight))
    return F.when(
        has_weight(total_weight, signed),
        F.try_divide(F.sum(value * weight), total_weight),
    )
