"""Builds small plant tables for tests. All rows are made up for the tests."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import SparkSession

from meltline.schemas import SCHEMAS


def ts(hms: str, day: int = 1) -> datetime:
    """A time on 2021-01-<day>; ``hms`` may carry a fraction of a second."""
    return datetime.fromisoformat(f"2021-01-{day:02d} {hms}")


def write_tables(spark: SparkSession, folder: str, rows: dict[str, list[dict]]) -> str:
    """Write every plant table (empty unless given) as ``<folder>/<table>.parquet``."""
    for name, schema in SCHEMAS.items():
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows.get(name, [])]
        spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder
