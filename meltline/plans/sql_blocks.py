"""User SQL on the plant tables: named elapsed-time functions and feature blocks from SQL templates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meltline.functions.time import register_sql_functions
from meltline.plans.spine import SPLIT_TABLES
from meltline.schemas import PLANT_TABLES
from meltline.sources.tables import PlantTables

BLOW_TIME_SQL = """
SELECT NPLV,
       sum(elapsed_minutes(VR_KON, VR_NACH)) FILTER (WHERE NOP = 'Продувка') AS blow_minutes,
       sum(elapsed_seconds(VR_KON, VR_NACH)) FILTER (WHERE NOP = 'Продувка') AS blow_seconds
FROM {chronom}
GROUP BY NPLV
"""


def blow_time_by_sql(spark: SparkSession, chronom: DataFrame) -> DataFrame:
    """Per heat, total blow minutes and seconds, computed by SQL calling the registered functions."""
    register_sql_functions(spark)
    return spark.sql(BLOW_TIME_SQL, chronom=chronom)


def sql_block(spark: SparkSession, tables: PlantTables, template: str, split: str, cond: str = "") -> DataFrame:
    """Run a user's feature-block template for one split.

    The template names tables as ``{plavki}``, ``{gas}``, ... and the split's spine as ``{target}``; ``{mode}``
    is the split name and ``{cond}`` a trailing clause (for example ``LIMIT 500`` for a preview). Tables are
    passed as DataFrames, so the query joins the rest of the lazy plan and Catalyst optimises it as a whole.
    The elapsed-time functions are callable by name.
    """
    if split not in SPLIT_TABLES:
        raise ValueError(f"split must be 'train' or 'test', got {split!r}")
    register_sql_functions(spark)
    frames = {name: tables[name] for name in PLANT_TABLES}
    frames["target"] = tables[SPLIT_TABLES[split]]
    text = template.replace("{mode}", split).replace("{cond}", cond)
    return spark.sql(text, **frames)


# A small example block: scrap charge size and oxygen-blow time per spine heat.
SCRAP_AND_BLOW_TEMPLATE = """
WITH scrap AS (SELECT NPLV, sum(VES) AS scrap_kg, count(*) AS scrap_rows FROM {lom} GROUP BY NPLV),
     blow AS (SELECT NPLV, sum(elapsed_seconds(VR_KON, VR_NACH)) FILTER (WHERE NOP = 'Продувка') AS blow_sec
              FROM {chronom} GROUP BY NPLV)
SELECT t.NPLV, '{mode}' AS split, s.scrap_kg, s.scrap_rows, b.blow_sec
FROM {target} t LEFT JOIN scrap s ON s.NPLV = t.NPLV LEFT JOIN blow b ON b.NPLV = t.NPLV
{cond}
"""
