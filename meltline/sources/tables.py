"""Reading the plant tables from a folder of Parquet files (``<folder>/<table>.parquet``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from meltline.schemas import PLANT_TABLES


def table_path(data_dir: str, name: str) -> str:
    """Where a table lives: ``<folder>/<table>.parquet`` (a file or a folder of Parquet files)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One plant table; column pruning and filters reach the Parquet scan."""
    if name not in PLANT_TABLES:
        raise ValueError(f"unknown plant table {name!r}")
    return spark.read.parquet(table_path(data_dir, name))


class PlantTables:
    """Lazy access to the plant tables of one folder: ``tables.gas``, ``tables['sip']``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in PLANT_TABLES:
            raise AttributeError(name)
        return self[name]
