"""Tolerance hits, the building block of the hit-rate score."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def within_tolerance(actual: Column | str, predicted: Column | str, tolerance: float) -> Column:
    """1 when ``|predicted - actual| < tolerance`` strictly, in doubles; 0 otherwise, NULL and NaN included."""
    a = F.col(actual) if isinstance(actual, str) else actual
    p = F.col(predicted) if isinstance(predicted, str) else predicted
    diff = F.abs(p - a)
    return F.when(diff.isNotNull() & ~F.isnan(diff) & (diff < F.lit(float(tolerance))), 1).otherwise(0)
