"""Repairing readings that a faulty sensor logged."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meltline.config import KEY
from meltline.functions.time import elapsed_micros
from meltline.operators.joins import BROADCAST_ROWS, counted_rows
from meltline.session import int_setting
from meltline.sources.tables import PlantTables

# What the gas temperature sensor logs while it drops out or is saturated, and values that are no finite number.
FAULTY_T = (0.0, 9999.0, math.inf, -math.inf, math.nan)


def repaired_gas_readings(tables: PlantTables, max_gap_s: int = 10) -> DataFrame:
    """Every gas row with ``faulty`` and ``T_repaired``, its temperature or a value from neighbouring readings.

    A faulty row takes the mean of the different sound temperatures read at its instant, else the value on the straight
    line between the heat's nearest sound instants before and after. It gets NULL without a time, without one of the
    two, or when they are more than ``max_gap_s`` seconds apart. Only readings within that distance of a fault are
    compared, in spans of time, so that neither a heat's size nor a long failure gathers its readings in one task.
    """
    gas, gap = tables.gas, max_gap_s * 1_000_000
    rows = gas.withColumn("faulty", F.coalesce(F.col("T").isin(*FAULTY_T), F.lit(True)))
    timed = rows.where(F.col("Time").isNotNull())

    since = elapsed_micros(F.lit("1970-01-01").cast("timestamp_ntz"), "Time")
    span = ((since - F.pmod(since, F.lit(gap))) / F.lit(gap)).cast("long")
    faults = timed.where("faulty").select(KEY, F.col("Time").alias("_at"), span.alias("_span")).distinct()
    small = counted_rows(faults) * 3 <= int_setting(tables.spark, "broadcastRows", BROADCAST_ROWS)
    near = faults.withColumn("_span", F.explode(F.array(*[F.col("_span") + i for i in (-1, 0, 1)])))
    sound = timed.where("NOT faulty").select(KEY, "Time", "T", span.alias("_span"))
    instants = (sound.join(F.broadcast(near) if small else near, [KEY, "_span"])
                .groupBy(KEY, "_at", "Time").agg(F.expr("avg(DISTINCT T)").alias("T")))
    reading = F.struct("Time", "T")
    values = instants.groupBy(KEY, "_at").agg(
        F.max(F.when(F.col("Time") <= F.col("_at"), reading)).alias("_before"),
        F.min(F.when(F.col("Time") >= F.col("_at"), reading)).alias("_after"),
    ).select(KEY, F.col("_at").alias("Time"), _between("_before", "_after", "Time", gap).alias("T_repaired"))

    return rows.where("NOT faulty").withColumn("T_repaired", F.col("T")).unionByName(
        rows.where("faulty").join(values, [KEY, "Time"], "left").select(*rows.columns, "T_repaired"))


def _between(before: str, after: str, at: str, gap: int) -> Column:
    """The value at a time between two readings at most ``gap`` microseconds apart, else NULL."""
    start, end = F.col(f"{before}.Time"), F.col(f"{after}.Time")
    rise = F.col(f"{after}.T") - F.col(f"{before}.T")
    width = elapsed_micros(start, end)
    return F.when(start == F.col(at), F.col(f"{before}.T")).when(
        width <= gap, F.col(f"{before}.T") + rise * elapsed_micros(start, at) / width)
