"""Exact and approximate percentiles per group.

Spark's exact ``percentile`` keeps, per group, a map from each distinct value to its count; partial
aggregation builds those maps next to the data, but the final merge of one group happens in one task. When a
sketch shows that no group holds more than ``max_buffer_values`` distinct values, that one-pass aggregate is
used. Beyond the bound, each distinct (group, value) pair is counted (an even shuffle, since values vary
even inside a hot group), positions are computed with ``ordered_positions`` over the counts, and the two
neighbours of each requested rank are picked, so no task ever buffers a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meltline.operators.ordering import GROUP_N, POS, join_groups, ordered_positions
from meltline.session import int_setting

# Default bound on one group's distinct values for the one-pass percentile; ``spark.meltline.percentileBuffer``
# overrides it per session.
MAX_BUFFER_VALUES = 1_000_000


def buffer_limit(spark) -> int:
    return int_setting(spark, "percentileBuffer", MAX_BUFFER_VALUES)


def buffer_fits(df: DataFrame, group_cols: Sequence[str], value: str,
                max_buffer_values: int | None = None) -> bool:
    """Whether every group holds at most ``max_buffer_values`` distinct values.

    One sketch aggregate (HyperLogLog, partial aggregation, tiny shuffle) estimates each group's distinct
    count; the bound is compared with a margin for the estimate's error.
    """
    if max_buffer_values is None:
        max_buffer_values = buffer_limit(df.sparkSession)
    widest = (df.groupBy(*group_cols).agg(F.approx_count_distinct(value, 0.02).alias("_d"))
              .agg(F.max("_d")).first()[0])
    return widest is None or widest <= 0.8 * max_buffer_values


def percentile_agg(df: DataFrame, group_cols: Sequence[str], value: str, probs: Sequence[float],
                   names: Sequence[str], other_aggs: Sequence = (), method: str = "auto",
                   max_buffer_values: int | None = None, values_bound: int | None = None) -> DataFrame:
    """Per group: ``other_aggs`` and the exact percentiles of ``value`` (NULL values ignored).

    Percentile p is the value at 0-based position p(n-1) of the n sorted values, interpolated between the two
    neighbouring positions. With ``method='auto'`` the bounded one-pass aggregate is used when every group's
    distinct values fit the buffer bound, else the ranked plan. ``values_bound``, a known upper bound on the
    different values of any group (such as those of the source table), decides that without running ``df``.
    """
    group_cols = list(group_cols)
    if max_buffer_values is None:
        max_buffer_values = buffer_limit(df.sparkSession)
    if method == "auto":
        fits = (buffer_fits(df, group_cols, value, max_buffer_values) if values_bound is None
                else values_bound <= max_buffer_values)
        method = "buffered" if fits else "ranked"
    if method == "buffered":
        pct = F.percentile(F.col(value), [float(p) for p in probs])
        out = df.groupBy(*group_cols).agg(*other_aggs, pct.alias("_p"))
        others = [c for c in out.columns if c not in group_cols and c != "_p"]
        return out.select(*group_cols, *others, *[F.col("_p")[i].alias(n) for i, n in enumerate(names)])
    if method != "ranked":
        raise ValueError(f"unknown percentile method {method!r}")
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(*group_cols, value).agg(F.count(F.lit(1)).alias("_w")))
    pct = _ranked(counts, group_cols, value, probs, names)
    if not other_aggs:
        return pct
    return join_groups(df.groupBy(*group_cols).agg(*other_aggs), pct, group_cols, "left")


def exact_percentiles(df: DataFrame, group_cols: Sequence[str], value: str, probs: Sequence[float],
                      names: Sequence[str], max_buffer_values: int | None = None,
                      method: str = "auto") -> DataFrame:
    """Per group with at least one non-null ``value``: the interpolated percentile at each of ``probs``.

    ``method`` is 'auto', 'buffered' (Spark's exact ``percentile``, which buffers one group's distinct values
    in one task) or 'ranked' (positions from a range-partitioned ranking; no group is buffered whole).
    """
    kept = df.where(F.col(value).isNotNull())
    return percentile_agg(kept, group_cols, value, probs, names, (), method, max_buffer_values)


def _ranked(counts: DataFrame, group_cols: list[str], value: str, probs: Sequence[float],
            names: Sequence[str]) -> DataFrame:
    pos = ordered_positions(counts, group_cols, [value], weight="_w")
    last = F.col(POS) + F.col("_w") - 1
    picks, aggs = [], []
    for i, p in enumerate(probs):
        at = F.lit(float(p)) * (F.col(GROUP_N) - 1)
        lo, hi = F.floor(at), F.ceil(at)
        picks.append(((F.col(POS) <= lo) & (last >= lo)) | ((F.col(POS) <= hi) & (last >= hi)))
        aggs += [
            F.max(F.when((F.col(POS) <= lo) & (last >= lo), F.col(value))).alias(f"_lo{i}"),
            F.max(F.when((F.col(POS) <= hi) & (last >= hi), F.col(value))).alias(f"_hi{i}"),
            F.first(at).alias(f"_at{i}"),
        ]
    keep = picks[0]
    for c in picks[1:]:
        keep = keep | c
    chosen = pos.where(keep).groupBy(*group_cols).agg(*aggs)
    cols = []
    for i, n in enumerate(names):
        at, lo_v, hi_v = F.col(f"_at{i}"), F.col(f"_lo{i}"), F.col(f"_hi{i}")
        lo, hi = F.floor(at), F.ceil(at)
        cols.append(F.when(lo == hi, lo_v).otherwise((hi - at) * lo_v + (at - lo) * hi_v).alias(n))
    return chosen.select(*group_cols, *cols)


def approx_percentiles(df: DataFrame, group_cols: Sequence[str], value: str, probs: Sequence[float],
                       names: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Per group: a stored value within rank error 1/accuracy of each requested percentile.

    Uses Spark's mergeable quantile sketch, so the memory per group is bounded by ``accuracy`` whatever the
    group's size, and partial aggregation spreads a hot group's work over the map side.
    """
    pa = F.percentile_approx(F.col(value), [float(p) for p in probs], accuracy)
    out = df.where(F.col(value).isNotNull()).groupBy(*group_cols).agg(pa.alias("_p"))
    return out.select(*group_cols, *[F.col("_p")[i].alias(n) for i, n in enumerate(names)])
