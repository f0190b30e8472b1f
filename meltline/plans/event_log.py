"""One clean log of operations and additions, with unusable rows kept apart."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meltline.config import KEY
from meltline.sources.tables import PlantTables

# Latin capitals and the Cyrillic ones that look the same.
LATIN, CYRILLIC = "ABCEHKMOPTX", "АВСЕНКМОРТХ"


def folded_label(spelling: Column) -> Column:
    """What all spellings of one label share: upper case, Cyrillic look-alikes, single spaces, none at the ends."""
    return F.trim(F.regexp_replace(F.translate(F.upper(spelling), LATIN, CYRILLIC), r"(?U)\s+", " "))


def clean_event_log(tables: PlantTables) -> DataFrame:
    """Distinct operations and additions with a common label per spelling, and what makes a row unusable.

    ``label`` is the spelling that most distinct rows of the source use, among equals the first by code point.
    ``problem`` is the first that applies of 'missing time', 'no header' and 'ends before start', else NULL.
    The joined tables hold one row per spelling and per heat; Spark broadcasts them when they turn out small and
    splits labels and heats with very many rows otherwise.
    """
    operations = tables.chronom.distinct().select(
        F.lit("operation").alias("source"), KEY, F.col("NOP").alias("spelling"), F.col("VR_NACH").alias("started_at"),
        F.col("VR_KON").alias("ended_at"), F.col("O2").alias("amount"))
    additions = tables.sip.distinct().select(
        F.lit("addition").alias("source"), KEY, F.col("NMSYP").alias("spelling"), F.col("DAT_OTD").alias("started_at"),
        F.lit(None).cast("timestamp_ntz").alias("ended_at"), F.col("VSSYP").alias("amount"))
    log = operations.unionByName(additions)

    spellings = log.groupBy("source", "spelling").count().withColumn("_folded", folded_label(F.col("spelling")))
    chosen = spellings.groupBy("source", "_folded").agg(
        F.min(F.struct(-F.col("count"), F.col("spelling").alias("label")))["label"].alias("label"))
    labels = spellings.join(chosen, ["source", "_folded"]).select("source", "spelling", "label")
    headers = tables.plavki.select(KEY).distinct().withColumn("_header", F.lit(True))

    missing = F.col("started_at").isNull() | ((F.col("source") == "operation") & F.col("ended_at").isNull())
    problem = (F.when(missing, "missing time").when(F.col("_header").isNull(), "no header")
               .when(F.col("ended_at") < F.col("started_at"), "ends before start"))
    return log.join(labels, ["source", "spelling"], "left").join(headers, KEY, "left").select(
        "source", KEY, "label", "spelling", "started_at", "ended_at", "amount", problem.alias("problem"))


def write_event_log(log: DataFrame, folder: str) -> tuple[str, str]:
    """Write usable rows to ``<folder>/clean`` and the others to ``<folder>/quarantine``; returns both paths.

    The folders must not exist yet. ``log`` is computed for each of them.
    """
    clean, quarantine = os.path.join(folder, "clean"), os.path.join(folder, "quarantine")
    log.where(F.col("problem").isNull()).drop("problem").write.parquet(clean)
    log.where(F.col("problem").isNotNull()).write.parquet(quarantine)
    return clean, quarantine
