"""The course of a heat: its state minute by minute, and the oxygen each blow really got."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meltline.config import BLOW_LABEL, KEY
from meltline.functions.time import elapsed_micros
from meltline.operators.intervals import interval_pairs
from meltline.operators.joins import counted_rows, keyed_join
from meltline.plans.features import blows
from meltline.sources.tables import PlantTables

_MINUTE = 60_000_000


def _minute_of(time: str) -> Column:
    """Whole minutes since the heat's start, rounded down, so that the minute before it is -1."""
    us = elapsed_micros("_start", time)
    return ((us - F.pmod(us, F.lit(_MINUTE))) / F.lit(_MINUTE)).cast("long")


def heat_minute_states(tables: PlantTables) -> DataFrame:
    """Each heat's readings of a minute, and the material and oxygen it has had by the end of that minute.

    One row per heat and minute with a gas reading before the heat's end. A row depends only on events before its
    ``as_of``, the end of the minute or of the heat. Heats without a start or an end are absent. All logs are reduced to
    one row per heat and minute before running totals are taken, so a heat's share of a task grows with its duration
    and not with its number of readings.
    """
    heats = tables.plavki.groupBy(KEY).agg(
        F.min("plavka_VR_NACH").alias("_start"), F.max("plavka_VR_KON").alias("_end")).where(
        F.col("_start").isNotNull() & F.col("_end").isNotNull())
    bound = counted_rows(tables.plavki)
    measures = {"V": "v", "T": "t", "CO": "co", "CO2": "co2", "O2": "o2", "RAS": "ras", "POL": "pol"}
    sums = {"added_kg": "VSSYP", "oxygen": "O2"}

    def by_minute(events: DataFrame, time: str, means: tuple[str, ...] = (), total: str | None = None) -> DataFrame:
        taken = [*means, *([sums[total]] if total else [])]
        known = keyed_join(events.select(KEY, time, *taken), heats, KEY, condition=lambda f, d: f[time] < d["_end"],
                           dim_rows_bound=bound)
        return known.select(
            KEY, "_start", "_end", _minute_of(time).alias("minute"), F.lit(int(time == "Time")).alias("_gas"),
            *[(F.col(c) if c in means else F.lit(None).cast("double")).alias(f"_{n}") for c, n in measures.items()],
            *[(F.coalesce(F.col(c), F.lit(0.0)) if n == total else F.lit(0.0)).alias(n) for n, c in sums.items()])

    events = (by_minute(tables.gas, "Time", ("V", "T", "CO", "CO2", "O2"))
              .unionByName(by_minute(tables.produv, "SEC", ("RAS", "POL")))
              .unionByName(by_minute(tables.sip, "DAT_OTD", total="added_kg"))
              .unionByName(by_minute(tables.chronom, "VR_KON", total="oxygen")))
    minutes = events.groupBy(KEY, "_start", "_end", "minute").agg(
        F.sum("_gas").alias("readings"), *[F.avg(f"_{n}").alias(f"avg_{n}") for n in measures.values()],
        *[F.sum(n).alias(n) for n in sums])
    so_far = Window.partitionBy(KEY).orderBy("minute").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    minute_end = F.col("_start") + F.make_dt_interval(mins=(F.col("minute") + 1).cast("int"))
    return minutes.withColumns({n: F.sum(n).over(so_far) for n in sums}).where(F.col("readings") > 0).select(
        KEY, "minute", F.least(minute_end, F.col("_end")).alias("as_of"), "readings",
        *[f"avg_{n}" for n in measures.values()], *sums)


def _flow_steps(tables: PlantTables) -> DataFrame:
    """Every instant of the blow log (``counted`` 1) with its mean flow and the next instant and flow, if known.

    Neighbours are looked up within each hour of a heat; a second row (``counted`` 0) leads from an hour's last instant
    to the next hour's first. So one heat's readings spread over many tasks.
    """
    hour = [KEY, "_day", "_hour"]
    instants = tables.produv.where(F.col("SEC").isNotNull()).groupBy(KEY, "SEC").agg(F.avg("RAS").alias("RAS")).select(
        KEY, F.to_date("SEC").alias("_day"), F.hour("SEC").alias("_hour"), F.struct("SEC", "RAS").alias("_at"))
    within = instants.withColumn("_next", F.lead("_at").over(Window.partitionBy(*hour).orderBy("_at")))
    hours = instants.groupBy(*hour).agg(F.min("_at").alias("_first"), F.max("_at").alias("_at"))
    between = hours.withColumn("_next", F.lead("_first").over(Window.partitionBy(KEY).orderBy("_day", "_hour")))
    steps = within.select(KEY, "_at", "_next", F.lit(1).alias("counted")).unionByName(
        between.where(F.col("_next").isNotNull()).select(KEY, "_at", "_next", F.lit(0).alias("counted")))
    return steps.select(KEY, "counted", F.col("_at.SEC").alias("at"), F.col("_at.RAS").alias("flow"),
                        F.col("_next.SEC").alias("next_at"), F.col("_next.RAS").alias("next_flow"))


def blow_oxygen_check(tables: PlantTables) -> DataFrame:
    """Every blow with its logged oxygen, the oxygen that its flow readings add up to, and their ratio.

    The flow, in cubic metres a minute, runs in a straight line between neighbouring instants. ``measured_o2`` is NULL with
    fewer than two instants and can stand in for a missing logged amount. Repeated readings change nothing; repeated
    blows are kept.
    """
    logged = tables.chronom.select("a", KEY, "NOP", "VR_NACH", "VR_KON", "O2").where(
        (F.col("NOP") == F.lit(BLOW_LABEL)) & F.col("VR_NACH").isNotNull() & F.col("VR_KON").isNotNull()).drop("NOP")
    spans = blows(tables).select(KEY, "VR_NACH", "VR_KON").distinct()
    pairs = interval_pairs(_flow_steps(tables), spans, "at", "VR_NACH", "VR_KON",
                           dim_rows_bound=counted_rows(tables.chronom))
    step = (F.col("flow") + F.col("next_flow")) / 2 * elapsed_micros("at", "next_at") / F.lit(_MINUTE)
    measured = pairs.groupBy(KEY, "VR_NACH", "VR_KON").agg(
        F.sum("counted").alias("instants"),
        F.sum(F.when(F.col("next_at") <= F.col("VR_KON"), step)).alias("measured_o2"))
    ratio = F.when(F.col("O2") != 0, F.col("measured_o2") / F.col("O2"))
    return logged.join(measured, [KEY, "VR_NACH", "VR_KON"], "left").select(
        "a", KEY, "VR_NACH", "VR_KON", "O2", F.coalesce("instants", F.lit(0)).cast("long").alias("instants"),
        "measured_o2", ratio.alias("ratio"))
