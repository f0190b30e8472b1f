"""Feature blocks: each reduces one or two plant tables to one row per heat.

Every block applies the point-in-time cutoff first, then a single ``groupBy(NPLV).agg`` whose conditional
aggregates are built-in expressions, so partial aggregation runs next to the scan and only per-heat partial
results cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meltline.config import BLOW_LABEL, GAS_CHANNELS, KEY, MATERIALS, OPERATION_RULES
from meltline.functions.labels import label_match
from meltline.functions.time import elapsed_minutes, elapsed_seconds
from meltline.operators.cutoff import before_cutoff
from meltline.operators.intervals import interval_pairs
from meltline.operators.joins import counted_rows, keyed_join, max_rows_per_key, max_values_per_key
from meltline.operators.quantiles import buffer_limit, percentile_agg
from meltline.plans.spine import both_spines, spine_keys
from meltline.sources.tables import PlantTables


# ---------------------------------------------------------------------------------------------------------
# Point-in-time inputs


def pre_cutoff_gas(tables: PlantTables) -> DataFrame:
    """Gas readings strictly before their heat's end."""
    return before_cutoff(tables.gas, tables.plavki, "Time")


def pre_cutoff_operations(tables: PlantTables) -> DataFrame:
    """Operations that ended strictly before their heat's end; one straddling the end is dropped whole."""
    return before_cutoff(tables.chronom, tables.plavki, "VR_KON")


def pre_cutoff_additions(tables: PlantTables) -> DataFrame:
    return before_cutoff(tables.sip, tables.plavki, "DAT_OTD")


def pre_cutoff_blow_rows(tables: PlantTables) -> DataFrame:
    return before_cutoff(tables.produv, tables.plavki, "SEC")


def blows(tables: PlantTables) -> DataFrame:
    """Blow operations of every heat, not cut at the heat end: ``(NPLV, VR_NACH, VR_KON, O2)``."""
    return (tables.chronom.where(F.col("NOP") == F.lit(BLOW_LABEL))
            .select(KEY, "VR_NACH", "VR_KON", "O2"))


def blow_reading_pairs(tables: PlantTables) -> DataFrame:
    """Each pre-cutoff gas reading paired with every blow of its heat containing it (ends inclusive)."""
    readings = pre_cutoff_gas(tables).select(KEY, "Time", "T")
    return interval_pairs(readings, blows(tables), "Time", "VR_NACH", "VR_KON",
                          dim_rows_bound=counted_rows(tables.chronom))


# ---------------------------------------------------------------------------------------------------------
# Blocks


def static_features(tables: PlantTables, spine: DataFrame | None = None) -> DataFrame:
    """Spine rows left-joined to every header and hot-metal row of their heat, with no cutoff.

    Columns: NPLV, split, the header columns, then the hot-metal columns. Several header or hot-metal rows
    for one heat give several output rows (see ``header_duplicates``).
    """
    spine = both_spines(tables).select(KEY, "split") if spine is None else spine
    header = tables.plavki
    metal = tables.chugun
    out = spine.join(header, KEY, "left").join(metal, KEY, "left")
    rest = [c for c in spine.columns if c != KEY]
    return out.select(KEY, *rest, *[c for c in header.columns if c != KEY],
                      *[c for c in metal.columns if c != KEY])


def _rule_measure(kind: str, text: str, measure: str) -> Column:
    match = label_match("NOP", kind, text)
    if measure == "count":
        return F.count_if(match)
    per_row = (elapsed_minutes("VR_NACH", "VR_KON") if measure == "minutes"
               else elapsed_seconds("VR_NACH", "VR_KON"))
    return F.coalesce(F.sum(F.when(match, per_row)), F.lit(0).cast("long"))


def operation_features(tables: PlantTables, operations: DataFrame | None = None,
                       streaming: bool = False) -> DataFrame:
    """Oxygen total and per-label counts and durations of operations that ended before the heat's end.

    One row per spine heat with at least one such operation. Durations are whole minutes or rounded seconds
    per operation, summed afterwards; a label with no operation gives 0.
    """
    kept = pre_cutoff_operations(tables) if operations is None else operations
    keys = spine_keys(tables)
    if streaming or kept.isStreaming:
        kept = kept.join(keys, KEY, "left_semi")
    else:
        bound = counted_rows(tables.target_train) + counted_rows(tables.sample_submission)
        kept = keyed_join(kept, keys, KEY, "left_semi", dim_rows_bound=bound)
    aggs = [F.sum(F.coalesce(F.col("O2"), F.lit(0.0))).alias("sum_O2")]
    aggs += [_rule_measure(kind, text, measure).alias(name) for name, kind, text, measure in OPERATION_RULES]
    return kept.groupBy(KEY).agg(*aggs)


def addition_features(tables: PlantTables, additions: DataFrame | None = None) -> DataFrame:
    """Count, sum, mean and sample deviation of each tracked material, and the first and last material.

    One row per heat with an addition before its end. Untracked materials still count for first and last.
    Ties in time are broken by material name, in code-point order.
    """
    kept = pre_cutoff_additions(tables) if additions is None else additions
    aggs = []
    for prefix, name in MATERIALS:
        match = F.col("NMSYP") == F.lit(name)
        w = F.when(match, F.col("VSSYP"))
        aggs += [
            F.count_if(match).alias(f"{prefix}_cnt"),
            F.coalesce(F.sum(w), F.lit(0.0)).alias(f"{prefix}_sum"),
            F.coalesce(F.avg(w), F.lit(0.0)).alias(f"{prefix}_avg"),
            F.coalesce(F.stddev_samp(w), F.lit(0.0)).alias(f"{prefix}_std"),
        ]
    order = F.struct(F.col("DAT_OTD"), F.col("NMSYP").alias("_v"))
    aggs += [F.min(order)["_v"].alias("first_sip"), F.max(order)["_v"].alias("last_sip")]
    return kept.groupBy(KEY).agg(*aggs)


def gas_channel_features(tables: PlantTables, readings: DataFrame | None = None) -> DataFrame:
    """Minimum, maximum, mean and sample deviation (``srd_``) of eight off-gas channels before the end."""
    kept = pre_cutoff_gas(tables) if readings is None else readings
    return kept.select(KEY, *GAS_CHANNELS).groupBy(KEY).agg(*_channel_stats())


def _channel_stats(counted: Column | None = None) -> list[Column]:
    """The statistics of every channel, over the rows where ``counted`` holds."""
    aggs = []
    for ch in GAS_CHANNELS:
        n, v = ch.lower(), F.col(ch) if counted is None else F.when(counted, F.col(ch))
        aggs += [F.min(v).alias(f"min_{n}"), F.max(v).alias(f"max_{n}"),
                 F.avg(v).alias(f"avg_{n}"), F.stddev_samp(v).alias(f"srd_{n}")]
    return aggs


BLOW_T_COLUMNS = ("avg_t_produvka", "std_t_produvka", "min_t_produvka",
                  "percentile_10_produvka", "percentile_90_produvka")


def temperature_bound(tables: PlantTables) -> int:
    """An upper bound on the different gas temperatures of any one heat, from the gas table alone.

    The table's row count or its largest heat's decides when that is already small, else an estimate per heat.
    """
    limit = buffer_limit(tables.spark)
    rows = counted_rows(tables.gas)
    if rows > limit:
        rows = max_rows_per_key(tables.gas, KEY)
    return rows if rows <= limit else max_values_per_key(tables.gas, KEY, "T")


def _blow_stats(values: DataFrame, column: str, other_aggs: list[Column], values_bound: int | None) -> DataFrame:
    return percentile_agg(
        values, [KEY], column, [0.1, 0.9], ["percentile_10_produvka", "percentile_90_produvka"],
        other_aggs=[*other_aggs, F.avg(column).alias("avg_t_produvka"), F.stddev_samp(column).alias("std_t_produvka"),
                    F.min(column).alias("min_t_produvka")],
        values_bound=values_bound)


def temperature_stats(values: DataFrame, heats: DataFrame | None = None,
                      values_bound: int | None = None) -> DataFrame:
    """Blow temperature statistics per heat of ``values`` (NPLV, T), T NULL for a reading in no blow.

    One aggregate gives mean, sample deviation, minimum and the exact percentiles; heats whose T are all
    NULL get NULLs. With ``heats`` the result is one row per listed heat.
    """
    out = _blow_stats(values, "T", [], values_bound)
    if heats is not None:
        out = heats.join(out, KEY, "left")
    return out.select(KEY, *BLOW_T_COLUMNS)


def paired_temperatures(readings: DataFrame, spans: DataFrame, **join_opts) -> DataFrame:
    """``(NPLV, T)`` of each reading once per blow containing it, or once with a NULL T if none does."""
    joined = interval_pairs(readings, spans, "Time", "VR_NACH", "VR_KON", how="left", **join_opts)
    return joined.select(KEY, F.when(F.col("VR_NACH").isNotNull(), F.col("T")).alias("T"))


def blow_temperature_features(tables: PlantTables, once: bool = False) -> DataFrame:
    """Gas temperature during blows before the heat's end: mean, sample deviation, minimum, p10, p90.

    One row per heat with a pre-cutoff reading; NULLs when none of its readings lies in a blow. By default a
    reading counts once per blow row containing it (overlaps and shared boundaries count twice): readings are
    left-joined to the blows and a single aggregate keeps the T of matched rows. With ``once=True`` each
    reading row counts once however many blows contain it.
    """
    readings = pre_cutoff_gas(tables).select(KEY, "Time", "T")
    spans = blows(tables).select(KEY, "VR_NACH", "VR_KON")
    bound = temperature_bound(tables)
    if once:
        in_blow = interval_pairs(readings, spans, "Time", "VR_NACH", "VR_KON", how="left_semi",
                                 dim_rows_bound=counted_rows(tables.chronom))
        return temperature_stats(in_blow.select(KEY, "T"), readings.select(KEY).distinct(), bound)
    matched = paired_temperatures(readings, spans, dim_rows_bound=counted_rows(tables.chronom))
    return temperature_stats(matched, values_bound=bound)


def blow_counts(tables: PlantTables) -> DataFrame:
    """Each heat's time during blows in spans that don't overlap: ``(NPLV, _from, _until, _blows)``, end excluded.

    ``_blows`` is how many blow rows contain the span. Both ends of a blow belong to it, so it lasts a microsecond longer
    than its logged end.
    """
    whole = blows(tables).where(F.col("VR_NACH") <= F.col("VR_KON"))
    changes = whole.select(KEY, F.explode(F.array(
        F.struct(F.col("VR_NACH").alias("_from"), F.lit(1).alias("_change")),
        F.struct(F.expr("VR_KON + INTERVAL '0.000001' SECOND").alias("_from"), F.lit(-1).alias("_change")))).alias("_c"))
    in_order = Window.partitionBy(KEY).orderBy("_from")
    return (changes.groupBy(KEY, F.col("_c._from").alias("_from")).agg(F.sum("_c._change").alias("_change"))
            .select(KEY, "_from", F.lead("_from").over(in_order).alias("_until"),
                    F.sum("_change").over(in_order).alias("_blows"))
            .where(F.col("_blows") > 0))


def gas_and_blow_features(tables: PlantTables) -> DataFrame:
    """The columns of ``gas_channel_features`` and ``blow_temperature_features``, from one pass over the gas readings.

    Each reading meets at most one span of ``blow_counts``. One inside several blows is repeated for the blow statistics,
    and only its first copy counts for the channels.
    """
    readings = pre_cutoff_gas(tables).select(KEY, "Time", *GAS_CHANNELS)
    counted = keyed_join(readings, blow_counts(tables), KEY, "left",
                         condition=lambda f, d: (f["Time"] >= d["_from"]) & (f["Time"] < d["_until"]),
                         dim_rows_bound=2 * counted_rows(tables.chronom))
    copies = counted.select(KEY, *GAS_CHANNELS, F.when(F.col("_blows") > 0, F.col("T")).alias("_blow_t"),
                            F.explode(F.sequence(F.lit(1).cast("long"), F.coalesce("_blows", F.lit(1)))).alias("_copy"))
    out = _blow_stats(copies, "_blow_t", _channel_stats(F.col("_copy") == 1), temperature_bound(tables))
    return out.select(*[c for c in out.columns if c not in BLOW_T_COLUMNS], *BLOW_T_COLUMNS)


def blow_window_features(tables: PlantTables) -> DataFrame:
    """Readings during blows before the heat's end, and minimum, maximum, mean and sample deviation of CO, CO2, O2.

    One row per heat with a pre-cutoff reading; ``blow_readings`` is 0 and the rest NULL when none lies in a
    blow. A reading counts once per blow row containing it.
    """
    channels = ("CO", "CO2", "O2")
    readings = pre_cutoff_gas(tables).select(KEY, "Time", *channels)
    spans = blows(tables).select(KEY, "VR_NACH", "VR_KON")
    joined = interval_pairs(readings, spans, "Time", "VR_NACH", "VR_KON", how="left",
                            dim_rows_bound=counted_rows(tables.chronom))
    aggs = [F.count("VR_NACH").alias("blow_readings")]
    for ch in channels:
        n, v = ch.lower(), F.when(F.col("VR_NACH").isNotNull(), F.col(ch))
        aggs += [F.min(v).alias(f"min_{n}_produvka"), F.max(v).alias(f"max_{n}_produvka"),
                 F.avg(v).alias(f"avg_{n}_produvka"), F.stddev_samp(v).alias(f"std_{n}_produvka")]
    return joined.groupBy(KEY).agg(*aggs)


def blow_flow_features(tables: PlantTables) -> DataFrame:
    """Rows, and min, max, mean, sample deviation of oxygen flow and lance height before the heat's end."""
    kept = pre_cutoff_blow_rows(tables)
    aggs = [F.count(F.lit(1)).alias("blow_rows")]
    for ch in ("RAS", "POL"):
        n = ch.lower()
        aggs += [F.min(ch).alias(f"min_{n}"), F.max(ch).alias(f"max_{n}"),
                 F.avg(ch).alias(f"avg_{n}"), F.stddev_samp(ch).alias(f"std_{n}")]
    return kept.groupBy(KEY).agg(*aggs)


def blow_time_features(tables: PlantTables) -> DataFrame:
    """Per heat with a blow that ended before the heat's end: blows, their total seconds and oxygen.

    Seconds are rounded half to even per blow before summing; oxygen NULLs count as 0.
    """
    kept = pre_cutoff_operations(tables).where(F.col("NOP") == F.lit(BLOW_LABEL))
    return kept.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("blow_ops"),
        F.sum(elapsed_seconds("VR_NACH", "VR_KON")).alias("blow_sec"),
        F.sum(F.coalesce(F.col("O2"), F.lit(0.0))).alias("blow_o2"),
    )


def scrap_charge_features(tables: PlantTables) -> DataFrame:
    """Rows, total and largest weight, and number of distinct scrap kinds per heat (no cutoff)."""
    return tables.lom.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("lom_rows"),
        F.sum("VES").alias("lom_total_kg"),
        F.max("VES").alias("lom_max_kg"),
        F.count_distinct("NML").alias("lom_kinds"),
    )

