"""Missing-value handling for floating measures.

Spark's ``avg`` propagates NaN, while the traffic reports treat NaN like a
missing value; converting NaN to NULL first makes every aggregate skip both.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(column: Column) -> Column:
    return F.when(~F.isnan(column), column)


def is_missing(column: Column, floating: bool) -> Column:
    """NULL, or NaN for floating columns."""
    return (column.isNull() | F.isnan(column)) if floating else column.isNull()
