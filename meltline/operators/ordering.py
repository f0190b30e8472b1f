"""Positions of rows within ordered groups, without placing a whole group in one task.

``ordered_positions`` range-partitions the rows on (group, order) columns, so a hot group is spread over many
partitions. Per partition and group it sums the weights (a table with at most partitions + groups rows), turns
those sums into running offsets, and adds each row's running weight inside its own partition chunk. Every
window therefore sees at most one range partition's rows of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meltline.session import materialize

POS = "_pos"        # 0-based position of the row's first unit in its group
GROUP_N = "_group_n"  # total weight of the group
_PID, _W, _TIE = "_pid", "_unit_weight", "_row_id"


def join_groups(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on equal ``cols``, where NULL equals NULL as it does in ``groupBy``. They come first, and once."""
    own = {c: f"_group_{c}" for c in cols}
    on = F.lit(True)
    for c, other in own.items():
        on = on & F.col(c).eqNullSafe(F.col(other))
    rest = [c for c in [*left.columns, *right.columns] if c not in own]
    return left.join(right.withColumnsRenamed(own), on, how).select(*cols, *rest)


def range_chunks(df: DataFrame, group_cols: Sequence[str], orders: Sequence[Column],
                 weight: str | None = None, num_partitions: int | None = None) -> DataFrame:
    """``df`` range-partitioned on (group, order, row id), with its partition id frozen in ``_pid``.

    The row id as the last sort column lets the range partitioner split even a group of identical rows;
    such rows are interchangeable, so any order among them is a valid ranking. The partition id is
    nondeterministic, so the result is checkpointed: later reads agree with each other and survive the loss
    of an executor.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    ranged = (df.withColumn(_W, w).withColumn(_TIE, F.monotonically_increasing_id())
              .repartitionByRange(parts, *[F.col(c) for c in group_cols], *orders, F.col(_TIE))
              .withColumn(_PID, F.spark_partition_id()))
    return materialize(ranged)


def ordered_positions(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str],
                      weight: str | None = None, num_partitions: int | None = None) -> DataFrame:
    """Add ``_pos`` and ``_group_n`` to every row.

    With ``weight`` a row stands for that many units (units ``_pos`` .. ``_pos + weight - 1``); without it each
    row is one unit, so ``_pos + 1`` is the row number. Rows equal in every order column take consecutive
    positions in an arbitrary order among themselves.
    """
    group_cols = list(group_cols)
    orders = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    ranged = range_chunks(df, group_cols, orders, weight, num_partitions)
    orders = [*orders, F.col(_TIE)]

    chunks = ranged.groupBy(_PID, *group_cols).agg(F.sum(_W).alias("_chunk"))
    # With no group columns the whole table is one group; its chunk table has one row per partition.
    by_group = Window.partitionBy(*group_cols) if group_cols else Window.partitionBy(F.lit(0))
    chunks = chunks.select(
        _PID, *group_cols,
        (F.sum("_chunk").over(by_group.orderBy(_PID)) - F.col("_chunk")).alias("_offset"),
        F.sum("_chunk").over(by_group).alias(GROUP_N),
    )

    local = Window.partitionBy(_PID, *group_cols).orderBy(*orders).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    with_local = ranged.withColumn("_local_end", F.sum(_W).over(local))
    out = join_groups(with_local, chunks, [_PID, *group_cols])
    return out.withColumn(POS, F.col("_offset") + F.col("_local_end") - F.col(_W)).drop(
        "_offset", "_local_end", _PID, _W, _TIE)
