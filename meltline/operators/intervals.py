"""Interval join: pair each timed reading with every interval of the same heat that contains it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meltline.config import KEY
from meltline.operators.joins import keyed_join


def interval_pairs(points: DataFrame, intervals: DataFrame, time_col: str, start_col: str, end_col: str,
                   key: str = KEY, how: str = "inner", **join_opts) -> DataFrame:
    """Readings joined to intervals with ``start <= time <= end``, both ends inclusive.

    Intervals with a NULL end are never matched. A reading inside two intervals, on a shared boundary or
    matching a repeated interval row forms one pair each time. ``how='left'`` keeps unpaired readings with
    NULL interval columns; ``how='left_semi'`` keeps each reading once if any interval contains it.
    """
    bounded = intervals.where(F.col(start_col).isNotNull() & F.col(end_col).isNotNull())
    return keyed_join(points, bounded, key, how,
                      condition=lambda f, d: (f[time_col] >= d[start_col]) & (f[time_col] <= d[end_col]),
                      **join_opts)
