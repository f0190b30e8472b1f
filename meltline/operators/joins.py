"""Joining a large per-heat fact table to a small per-heat dimension without a skewed shuffle.

A dimension (cutoffs, blows, operations) has a few rows per key. When its row count is below a checked bound
it is broadcast, so the fact table is never shuffled for the join. Beyond the bound the fact table's hot keys
(keys holding more than ``hot_key_rows`` rows, such as the logger's catch-all heat) are found with one
aggregate over the key column; their dimension rows are broadcast to the hot fact rows, and only the remaining
keys go through a shuffled join, where no task receives more than ``hot_key_rows`` fact rows of one key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meltline.session import int_setting

# Defaults of the two thresholds; ``spark.meltline.broadcastRows`` and ``spark.meltline.hotKeyRows`` override
# them per session.
BROADCAST_ROWS = 2_000_000
HOT_KEY_ROWS = 5_000_000

Condition = Callable[[DataFrame, DataFrame], Column]

_HOW = {"inner", "left", "left_semi", "left_anti"}


def _identity(df: DataFrame) -> tuple[int, int, int]:
    """What a remembered count belongs to: session, plan and planned size.

    The size comes from the files that the plan found, so it changes when a table grows or is replaced.
    """
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return id(df.sparkSession), df.semanticHash(), size


_ROW_COUNTS: dict[tuple[int, int, int], int] = {}


def counted_rows(df: DataFrame) -> int:
    """Row count of ``df``, remembered until its tables change, so repeated checks cost one job."""
    key = _identity(df)
    if key not in _ROW_COUNTS:
        _ROW_COUNTS[key] = df.count()
    return _ROW_COUNTS[key]


_KEY_MAXIMA: dict[tuple, int] = {}


def max_rows_per_key(df: DataFrame, keys: str | Sequence[str]) -> int:
    """The largest number of rows sharing one key, remembered until the tables change.

    Reads only the key columns and aggregates them next to the scan, so it is cheap even for the largest
    table. It bounds, for example, the distinct values any one heat can hold in a derived table.
    """
    keys = (keys,) if isinstance(keys, str) else tuple(keys)
    memo = (*_identity(df), keys)
    if memo not in _KEY_MAXIMA:
        widest = df.groupBy(*keys).count().agg(F.max("count")).first()[0]
        _KEY_MAXIMA[memo] = int(widest or 0)
    return _KEY_MAXIMA[memo]


def max_values_per_key(df: DataFrame, key: str, value: str) -> int:
    """An upper bound on the different values of ``value`` that rows of one key hold, remembered like row counts.

    Each key's values are estimated with an error of 2%, in a few kilobytes whatever its rows; five times that is added.
    """
    memo = (*_identity(df), (key, value))
    if memo not in _KEY_MAXIMA:
        most = df.groupBy(key).agg(F.approx_count_distinct(value, 0.02).alias("_n")).agg(F.max("_n")).first()[0]
        _KEY_MAXIMA[memo] = int(1.1 * (most or 0)) + 1
    return _KEY_MAXIMA[memo]


def _plain_join(fact: DataFrame, dim: DataFrame, keys: Sequence[str], how: str,
                condition: Condition | None) -> DataFrame:
    cond = None
    for k in keys:
        c = fact[k] == dim[k]
        cond = c if cond is None else cond & c
    if condition is not None:
        cond = cond & condition(fact, dim)
    joined = fact.join(dim, cond, how)
    if how in ("left_semi", "left_anti"):
        return joined
    return joined.select(*[fact[c] for c in fact.columns],
                         *[dim[c] for c in dim.columns if c not in keys])


def keyed_join(fact: DataFrame, dim: DataFrame, keys: str | Sequence[str], how: str = "inner",
               condition: Condition | None = None, broadcast_rows: int | None = None,
               hot_key_rows: int | None = None, dim_rows_bound: int | None = None) -> DataFrame:
    """Join ``fact`` to ``dim`` on equal ``keys`` plus an optional extra ``condition(fact, dim)``.

    ``how`` is one of inner, left, left_semi, left_anti; the fact table is always the preserved side. Output
    columns are the fact columns followed by the dimension's non-key columns (semi and anti joins: fact
    columns only). Dimension columns other than the keys must not clash with fact columns.
    ``dim_rows_bound``, a known upper bound on the dimension's rows (such as the row count of the table it is
    derived from), spares counting the dimension itself when it already proves the broadcast bound.
    """
    spark = fact.sparkSession
    if broadcast_rows is None:
        broadcast_rows = int_setting(spark, "broadcastRows", BROADCAST_ROWS)
    if hot_key_rows is None:
        hot_key_rows = int_setting(spark, "hotKeyRows", HOT_KEY_ROWS)
    keys = [keys] if isinstance(keys, str) else list(keys)
    if how not in _HOW:
        raise ValueError(f"unsupported join type {how!r}")
    clash = (set(dim.columns) - set(keys)) & set(fact.columns)
    if clash and how not in ("left_semi", "left_anti"):
        raise ValueError(f"dimension columns clash with fact columns: {sorted(clash)}")

    if dim_rows_bound is not None and dim_rows_bound <= broadcast_rows:
        return _plain_join(fact, F.broadcast(dim), keys, how, condition)
    dim_rows = counted_rows(dim)
    if dim_rows <= broadcast_rows:
        return _plain_join(fact, F.broadcast(dim), keys, how, condition)

    per_key = fact.groupBy(*keys).count().where(F.col("count") > hot_key_rows).drop("count")
    hot = per_key.limit(broadcast_rows + 1).collect()
    if not hot:
        return _plain_join(fact, dim, keys, how, condition)
    if len(hot) > broadcast_rows:
        # Too many hot keys to list: fall back to the shuffled join and let AQE split skewed partitions.
        return _plain_join(fact, dim, keys, how, condition)

    hot_keys = fact.sparkSession.createDataFrame(hot, per_key.schema)
    hot_dim = dim.join(F.broadcast(hot_keys), keys, "left_semi")
    if counted_rows(hot_dim) > broadcast_rows:
        return _plain_join(fact, dim, keys, how, condition)
    hot_fact = fact.join(F.broadcast(hot_keys), keys, "left_semi")
    cold_fact = fact.join(F.broadcast(hot_keys), keys, "left_anti")
    cold_dim = dim.join(F.broadcast(hot_keys), keys, "left_anti")
    return _plain_join(hot_fact, F.broadcast(hot_dim), keys, how, condition).unionByName(
        _plain_join(cold_fact, cold_dim, keys, how, condition))
