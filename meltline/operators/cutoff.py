"""Point-in-time filtering: keep only the event rows recorded strictly before their heat's end."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meltline.config import KEY
from meltline.operators.joins import counted_rows, keyed_join

CUTOFF = "_cutoff"


def heat_cutoffs(header: DataFrame, key: str = KEY, end: str = "plavka_VR_KON") -> DataFrame:
    """One row per heat with a known end: ``(key, _cutoff)``.

    A heat with several header rows keeps the latest end, so "before the end of at least one header row" is
    one comparison and the cutoff join can never multiply event rows.
    """
    return header.where(F.col(end).isNotNull()).groupBy(key).agg(F.max(end).alias(CUTOFF))


def before_cutoff(events: DataFrame, header: DataFrame, time_col: str, key: str = KEY, **join_opts) -> DataFrame:
    """Rows of ``events`` whose ``time_col`` is non-null and strictly before their heat's end.

    Rows with a NULL time, rows of heats without a header or without an end, and rows on or after the end are
    dropped. Columns and repeated rows are kept as they are.
    """
    cutoffs = heat_cutoffs(header, key)
    timed = events.where(F.col(time_col).isNotNull())
    if events.isStreaming:
        # Stream-static join: each micro-batch probes the broadcast or shuffled cutoffs.
        return timed.join(cutoffs, (timed[key] == cutoffs[key]) & (timed[time_col] < cutoffs[CUTOFF]),
                          "left_semi")
    join_opts.setdefault("dim_rows_bound", counted_rows(header))
    return keyed_join(timed, cutoffs, key, "left_semi",
                      condition=lambda f, d: f[time_col] < d[CUTOFF], **join_opts)


def cutoff_classes(events: DataFrame, header: DataFrame, time_col: str, key: str = KEY) -> DataFrame:
    """Label each event row ``before``, ``at_or_after``, ``null_time`` or ``no_cutoff`` (column ``_class``)."""
    cutoffs = heat_cutoffs(header, key)
    joined = keyed_join(events.select(key, time_col), cutoffs, key, "left", dim_rows_bound=counted_rows(header))
    return joined.select(
        key,
        F.when(F.col(time_col).isNull(), "null_time")
        .when(F.col(CUTOFF).isNull(), "no_cutoff")
        .when(F.col(time_col) < F.col(CUTOFF), "before")
        .otherwise("at_or_after").alias("_class"),
    )
