"""Data-quality reports over the plant tables: late rows, orphans, repeats, duplicates, NULLs, activity."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meltline.config import KEY
from meltline.functions.time import elapsed_micros
from meltline.operators.cutoff import CUTOFF, cutoff_classes, heat_cutoffs
from meltline.operators.joins import counted_rows, keyed_join
from meltline.plans.spine import both_spines, spine_keys
from meltline.schemas import EVENT_TIME, OPTIONAL, PLANT_TABLES
from meltline.sources.tables import PlantTables

HEAT_TABLES = ("plavki", "chugun", "chronom", "sip", "gas", "produv", "lom")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def late_row_audit(tables: PlantTables) -> DataFrame:
    """Per event table: rows before their heat's end, on or after it, with NULL time, of heats with no end."""
    frames = []
    for name, time_col in EVENT_TIME.items():
        classes = cutoff_classes(tables[name], tables.plavki, time_col)
        frames.append(classes.agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.col("_class") == "before").alias("before"),
            F.count_if(F.col("_class") == "at_or_after").alias("at_or_after"),
            F.count_if(F.col("_class") == "null_time").alias("null_time"),
            F.count_if(F.col("_class") == "no_cutoff").alias("no_cutoff"),
        ).select(F.lit(name).alias("table"), "*"))
    return _union(frames)


def orphan_heat_rows(tables: PlantTables) -> DataFrame:
    """Per heat table: rows, rows of heats in neither spine, rows of heats without a header row."""
    in_spine = spine_keys(tables).withColumn("_in_spine", F.lit(True))
    has_header = tables.plavki.select(KEY).distinct().withColumn("_has_header", F.lit(True))
    frames = []
    for name in HEAT_TABLES:
        keys = tables[name].select(KEY)
        flagged = keyed_join(keyed_join(keys, in_spine, KEY, "left"), has_header, KEY, "left")
        no_header = (F.lit(0).cast("long") if name == "plavki"
                     else F.count_if(F.col("_has_header").isNull()))
        frames.append(flagged.agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.col("_in_spine").isNull()).alias("not_in_spine"),
            no_header.alias("no_header"),
        ).select(F.lit(name).alias("table"), "*"))
    return _union(frames)


def repeated_row_counts(tables: PlantTables) -> DataFrame:
    """Per plant table: rows, distinct rows over all columns (NULLs equal), and extra copies."""
    frames = []
    for name in PLANT_TABLES:
        df = tables[name]
        groups = df.groupBy(*df.columns).count()
        frames.append(groups.agg(
            F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_rows"),
        ).select(F.lit(name).alias("table"), "row_count", "distinct_rows",
                 (F.col("row_count") - F.col("distinct_rows")).alias("extra_copies")))
    return _union(frames)


def header_duplicates(tables: PlantTables) -> DataFrame:
    """Heats with two or more header or hot-metal rows, with their row and distinct-row counts."""
    frames = []
    for name in ("plavki", "chugun"):
        df = tables[name]
        per_heat = df.groupBy(*df.columns).count().groupBy(KEY).agg(
            F.sum("count").cast("long").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_rows"),
        )
        frames.append(per_heat.where(F.col("row_count") >= 2)
                      .select(F.lit(name).alias("table"), KEY, "row_count", "distinct_rows"))
    return _union(frames)


def validate_required_columns(tables: PlantTables) -> DataFrame:
    """NULL count of every column of every plant table, and violations in required columns.

    One aggregate per table counts all columns in a single scan.
    """
    frames = []
    for name in PLANT_TABLES:
        df = tables[name]
        cols = df.columns
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column"), F.lit(c not in OPTIONAL.get(name, ())).alias("required"),
                     F.col(f"_n{i}").alias("null_count"))
            for i, c in enumerate(cols)])).alias("r")).select("r.*")
        frames.append(stacked.select(
            F.lit(name).alias("table"), "column", "required", "null_count",
            F.when(F.col("required"), F.col("null_count")).otherwise(F.lit(0).cast("long")).alias("violations"),
        ))
    return _union(frames)


def heat_activity_summary(tables: PlantTables) -> DataFrame:
    """Per heat seen in any event log: rows per log, first and last event time, whether it has a header.

    Each log is reduced per heat first (partial aggregation), so only one small row per heat and log is
    unioned and merged.
    """
    per_log = []
    specs = {
        "operations": ("chronom", ["VR_NACH", "VR_KON"]),
        "additions": ("sip", ["DAT_OTD"]),
        "readings": ("gas", ["Time"]),
        "blow_rows": ("produv", ["SEC"]),
    }
    measures = list(specs)
    for measure, (name, times) in specs.items():
        df = tables[name]
        first = F.least(*[F.min(t) for t in times]) if len(times) > 1 else F.min(times[0])
        last = F.greatest(*[F.max(t) for t in times]) if len(times) > 1 else F.max(times[0])
        agg = df.groupBy(KEY).agg(F.count(F.lit(1)).alias("_n"), first.alias("_first"), last.alias("_last"))
        per_log.append(agg.select(KEY, *[(F.col("_n") if m == measure else F.lit(0).cast("long")).alias(m)
                                         for m in measures], "_first", "_last"))
    merged = _union(per_log).groupBy(KEY).agg(
        *[F.sum(m).alias(m) for m in measures],
        F.min("_first").alias("first_event"), F.max("_last").alias("last_event"))
    headers = tables.plavki.select(KEY).distinct().withColumn("has_header", F.lit(True))
    return (merged.join(headers, KEY, "left")
            .select(KEY, *measures, "first_event", "last_event",
                    F.coalesce(F.col("has_header"), F.lit(False)).alias("has_header")))


def label_summary(tables: PlantTables) -> DataFrame:
    """Per split, also an empty one: rows, NULL labels, and min, max, mean of each label."""
    found = both_spines(tables).groupBy("split").agg(
        F.count(F.lit(1)).alias("heats"),
        F.count_if(F.col("TST").isNull()).alias("tst_nulls"),
        F.count_if(F.col("C").isNull()).alias("c_nulls"),
        F.min("TST").alias("tst_min"), F.max("TST").alias("tst_max"), F.avg("TST").alias("tst_avg"),
        F.min("C").alias("c_min"), F.max("C").alias("c_max"), F.avg("C").alias("c_avg"),
    )
    splits = tables.spark.range(1).select(F.explode(F.array(F.lit("train"), F.lit("test"))).alias("split"))
    return splits.join(found, "split", "left").fillna(0, ["heats", "tst_nulls", "c_nulls"])


def heat_timeline_gaps(tables: PlantTables, threshold_s: float = 3.0) -> DataFrame:
    """Pauses of more than ``threshold_s`` seconds between neighbouring gas readings of a heat.

    Repeated readings and those with NULL time change nothing. ``before_end`` tells whether the gap starts before the
    heat's end and so touches the time that features use; it is false for heats without an end. Neighbours are
    looked up within each hour of a heat and then between its hours, so one heat's readings spread over many tasks.
    """
    hour = [KEY, "_day", "_hour"]
    times = tables.gas.where(F.col("Time").isNotNull()).select(
        KEY, F.to_date("Time").alias("_day"), F.hour("Time").alias("_hour"), F.col("Time").alias("gap_start"))
    within = times.withColumn("gap_end", F.lead("gap_start").over(Window.partitionBy(*hour).orderBy("gap_start")))
    hours = times.groupBy(*hour).agg(F.min("gap_start").alias("_first"), F.max("gap_start").alias("gap_start"))
    between = hours.withColumn("gap_end", F.lead("_first").over(Window.partitionBy(KEY).orderBy("_day", "_hour")))
    pairs = within.select(KEY, "gap_start", "gap_end").unionByName(between.select(KEY, "gap_start", "gap_end"))
    gaps = pairs.withColumn("gap_seconds", elapsed_micros("gap_start", "gap_end") / F.lit(1e6)).where(
        F.col("gap_seconds") > threshold_s)
    joined = keyed_join(gaps, heat_cutoffs(tables.plavki), KEY, "left", dim_rows_bound=counted_rows(tables.plavki))
    return joined.select(KEY, "gap_start", "gap_end", "gap_seconds",
                         F.coalesce(F.col("gap_start") < F.col(CUTOFF), F.lit(False)).alias("before_end"))
