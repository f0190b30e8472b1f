"""Per-label and per-material breakdowns, elapsed times, tracked-operation selection and event ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meltline.config import GAS_CHANNELS, KEY, TRACKED_LABELS, TRACKED_PREFIXES
from meltline.functions.labels import matched_rule
from meltline.functions.time import elapsed_minutes, elapsed_seconds, interval_parts
from meltline.operators.intervals import interval_pairs
from meltline.operators.joins import counted_rows
from meltline.operators.ordering import GROUP_N, POS, ordered_positions
from meltline.operators.quantiles import approx_percentiles, percentile_agg
from meltline.plans.features import (blows, pre_cutoff_additions, pre_cutoff_gas, pre_cutoff_operations,
                                     temperature_bound)
from meltline.sources.tables import PlantTables


def gas_temperature_by_operation(tables: PlantTables) -> DataFrame:
    """Per heat and operation label: pairs, mean, sample deviation, min, max, p10 and p90 of gas temperature
    read during that operation (ends inclusive) before the heat's end."""
    readings = pre_cutoff_gas(tables).select(KEY, "Time", "T")
    ops = tables.chronom.select(KEY, "NOP", "VR_NACH", "VR_KON")
    pairs = interval_pairs(readings, ops, "Time", "VR_NACH", "VR_KON",
                           dim_rows_bound=counted_rows(tables.chronom)).select(KEY, "NOP", "T")
    return percentile_agg(
        pairs, [KEY, "NOP"], "T", [0.1, 0.9], ["p10_t", "p90_t"],
        other_aggs=[F.count(F.lit(1)).alias("readings"), F.avg("T").alias("avg_t"),
                    F.stddev_samp("T").alias("std_t"), F.min("T").alias("min_t"), F.max("T").alias("max_t")],
        values_bound=temperature_bound(tables),
    ).select(KEY, "NOP", "readings", "avg_t", "std_t", "min_t", "max_t", "p10_t", "p90_t")


def downtime_by_label(tables: PlantTables) -> DataFrame:
    """Per heat and label: operations that ended before the heat's end, their total minutes and seconds."""
    kept = pre_cutoff_operations(tables)
    return kept.groupBy(KEY, "NOP").agg(
        F.count(F.lit(1)).alias("operations"),
        F.sum(elapsed_minutes("VR_NACH", "VR_KON")).alias("total_minutes"),
        F.sum(elapsed_seconds("VR_NACH", "VR_KON")).alias("total_seconds"),
    )


def material_usage_by_heat(tables: PlantTables) -> DataFrame:
    """Per heat and material name: additions before the heat's end, weight total, mean, deviation, times."""
    kept = pre_cutoff_additions(tables)
    return kept.groupBy(KEY, "NMSYP").agg(
        F.count(F.lit(1)).alias("additions"),
        F.sum("VSSYP").alias("total_kg"),
        F.avg("VSSYP").alias("avg_kg"),
        F.stddev_samp("VSSYP").alias("std_kg"),
        F.min("DAT_OTD").alias("first_at"),
        F.max("DAT_OTD").alias("last_at"),
    )


def operation_elapsed_time(tables: PlantTables) -> DataFrame:
    """Every operation with its elapsed minutes, rounded seconds and signed day/hour/minute/second parts."""
    parts = interval_parts("VR_NACH", "VR_KON")
    return tables.chronom.select(
        "a", KEY, "NOP", "VR_NACH", "VR_KON",
        elapsed_minutes("VR_NACH", "VR_KON").alias("elapsed_minutes"),
        elapsed_seconds("VR_NACH", "VR_KON").alias("elapsed_seconds"),
        *[c.alias(n) for n, c in parts.items()],
    )


def tracked_operations(tables: PlantTables) -> DataFrame:
    """Operations whose label equals a tracked label or starts with a tracked prefix, with the rule matched."""
    rule = matched_rule("NOP", TRACKED_LABELS, TRACKED_PREFIXES)
    return (tables.chronom.select("a", KEY, "NOP", "VR_NACH", "VR_KON", "O2", rule.alias("rule"))
            .where(F.col("rule").isNotNull()))


def addition_rank(tables: PlantTables) -> DataFrame:
    """Each pre-cutoff addition numbered from its heat's first and from its last.

    Order: time, material name (code point), weight, material code. Positions come from a range-partitioned
    ranking, so a heat with very many additions is spread over many tasks.
    """
    kept = pre_cutoff_additions(tables).select(KEY, "VDSYP", "NMSYP", "VSSYP", "DAT_OTD")
    ranked = ordered_positions(kept, [KEY], ["DAT_OTD", "NMSYP", "VSSYP", "VDSYP"])
    return ranked.select(
        KEY,
        (F.col(POS) + 1).cast("int").alias("rank_first"),
        (F.col(GROUP_N) - F.col(POS)).cast("int").alias("rank_last"),
        "VDSYP", "NMSYP", "VSSYP", "DAT_OTD",
    )


def approx_blow_percentiles(tables: PlantTables, accuracy: int = 10_000) -> DataFrame:
    """Approximate p10, p50, p90 of blow temperature pairs per heat (rank error 1/accuracy, bounded memory)."""
    readings = pre_cutoff_gas(tables).select(KEY, "Time", "T")
    pairs = interval_pairs(readings, blows(tables).select(KEY, "VR_NACH", "VR_KON"), "Time", "VR_NACH", "VR_KON",
                           dim_rows_bound=counted_rows(tables.chronom))
    return approx_percentiles(pairs, [KEY], "T", [0.1, 0.5, 0.9],
                              ["approx_p10", "approx_p50", "approx_p90"], accuracy)


def approx_gas_channel_medians(tables: PlantTables, accuracy: int = 10_000) -> DataFrame:
    """Approximate median of each off-gas channel per heat before its end, in one sketch aggregate."""
    kept = pre_cutoff_gas(tables)
    aggs = [F.percentile_approx(ch, 0.5, accuracy).alias(f"med_{ch.lower()}") for ch in GAS_CHANNELS]
    return kept.groupBy(KEY).agg(*aggs)
