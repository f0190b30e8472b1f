"""Spines: the heats a feature matrix has rows for."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meltline.config import KEY, TARGETS
from meltline.sources.tables import PlantTables

SPLIT_TABLES = {"train": "target_train", "test": "sample_submission"}


def split_spine(tables: PlantTables, split: str) -> DataFrame:
    """``(split, NPLV, TST, C)`` for 'train' (labelled heats) or 'test' (placeholder labels), as stored.

    Any other split name raises ``ValueError``.
    """
    if split not in SPLIT_TABLES:
        raise ValueError(f"split must be 'train' or 'test', got {split!r}")
    return tables[SPLIT_TABLES[split]].select(F.lit(split).alias("split"), KEY, *TARGETS)


def both_spines(tables: PlantTables) -> DataFrame:
    return split_spine(tables, "train").unionByName(split_spine(tables, "test"))


def spine_keys(tables: PlantTables) -> DataFrame:
    """Distinct heat numbers listed in either spine."""
    return (tables.target_train.select(KEY).unionByName(tables.sample_submission.select(KEY))
            .distinct())


def exclude_heats(spine: DataFrame, heats: Iterable[int]) -> DataFrame:
    """Rows whose heat is not in ``heats`` (a short, fixed list given by the caller)."""
    heats = [int(h) for h in heats]
    return spine.where(~F.col(KEY).isin(heats)) if heats else spine


def drop_unlabeled(spine: DataFrame, targets: Iterable[str] = TARGETS) -> DataFrame:
    """Remove training rows missing any target; test rows stay whatever their values."""
    missing = None
    for t in targets:
        c = F.col(t).isNull()
        missing = c if missing is None else missing | c
    return spine.where((F.col("split") != "train") | ~missing)
