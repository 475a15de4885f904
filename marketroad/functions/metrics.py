"""Forecast error terms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Smallest positive double step above 1.0 (float64 machine epsilon); the
# denominator floor of the absolute percentage error, so an actual of 0
# yields a huge finite term instead of a division error.
EPSILON = 2.220446049250313e-16


def ape(actual: Column, predicted: Column) -> Column:
    """Absolute percentage error of one point, as a fraction."""
    return F.abs(actual - predicted) / F.greatest(F.abs(actual), F.lit(EPSILON))
