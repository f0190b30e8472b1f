"""Finding earlier heats with a similar charge."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meltline.config import EXCLUDED_HEATS, KEY, TARGETS
from meltline.plans.features import scrap_charge_features
from meltline.plans.spine import both_spines, drop_unlabeled, exclude_heats
from meltline.session import materialize
from meltline.sources.tables import PlantTables

METAL_TRAITS = ("VES", "T", "SI", "MN", "S", "P", "CR", "NI", "CU", "V", "TI")
BLOCK_HEATS = 20_000  # heats of either kind that one task compares at once
_SLICE = 100  # test heats per distance table, so that it stays below some 20 MB

_FOUND = f"{KEY} long, similar_heat long, distance double, TST double, C double"
_NONE_FOUND = pa.schema([(KEY, pa.int64()), ("similar_heat", pa.int64()), ("distance", pa.float64()),
                         *[(t, pa.float64()) for t in TARGETS]]).empty_table()


def charge_traits(tables: PlantTables) -> DataFrame:
    """Training and test heats with an array of their hot metal's means and their scrap weight.

    Hot-metal rows equal in all columns count once; no scrap counts as 0. Heats without hot metal, or with a trait
    that is no finite number, are absent.
    """
    heats = drop_unlabeled(exclude_heats(both_spines(tables), EXCLUDED_HEATS))
    metal = tables.chugun.distinct().groupBy(KEY).agg(*[F.avg(c).alias(f"_{c}") for c in METAL_TRAITS])
    scrap = scrap_charge_features(tables).select(KEY, "lom_total_kg")
    traits = F.array(*[f"_{c}" for c in METAL_TRAITS], F.coalesce("lom_total_kg", F.lit(0.0)))
    return heats.join(metal, KEY).join(scrap, KEY, "left").select("split", KEY, *TARGETS, traits.alias("traits")).where(
        F.forall("traits", lambda v: F.coalesce(F.abs(v) < F.lit(math.inf), F.lit(False))))


def similar_training_heats(tables: PlantTables, k: int = 10, block_heats: int = BLOCK_HEATS) -> DataFrame:
    """For each test heat the ``k`` training heats with the nearest traits, with their distance and labels.

    Traits are scaled by their sample variance over the training heats; those with a single value there are left out.
    Equal distances are ranked by heat number. Every test heat is compared with every training heat, in blocks of both:
    a task holds two blocks and passes on only ``k`` heats per test heat.
    """
    heats = materialize(charge_traits(tables))
    train, test = heats.where("split = 'train'"), heats.where("split = 'test'")
    of_trait = [F.col("traits")[i] for i in range(len(METAL_TRAITS) + 1)]
    scale = train.agg(F.count("*"), *[F.when(F.min(t) < F.max(t), F.var_samp(t)) for t in of_trait]).first()
    variances = [(i, v) for i, v in enumerate(scale[1:]) if v]
    blocks = {"_train": max(1, math.ceil(scale[0] / block_heats)), "_test": max(1, math.ceil(test.count() / block_heats))}

    def in_blocks(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in its own block, once for every block of the other kind."""
        others = F.sequence(F.lit(0).cast("long"), F.lit(blocks[other] - 1).cast("long"))
        return rows.withColumn(own, F.pmod(F.xxhash64(KEY), F.lit(blocks[own]))).withColumn(other, F.explode(others))

    def nearest(known: pa.Table, asked: pa.Table) -> pa.Table:
        if not known.num_rows or not asked.num_rows:
            return _NONE_FOUND
        known = known.sort_by(KEY)
        heat, own = known[KEY].to_numpy(), asked[KEY].to_numpy()
        values, wanted = (np.array(t["traits"].to_pylist(), float).reshape(t.num_rows, -1) for t in (known, asked))
        asking, found, distances = [], [], []
        for start in range(0, len(own), _SLICE):
            part = slice(start, start + _SLICE)
            square = np.zeros((len(own[part]), len(heat)))
            for i, variance in variances:
                square += (wanted[part, i, None] - values[:, i]) ** 2 / variance
            square[own[part, None] == heat] = np.inf
            for row, distance in enumerate(np.sqrt(square), start):
                last = np.partition(distance, k - 1)[k - 1] if k < len(distance) else np.inf
                near = np.flatnonzero((distance <= last) & (distance < np.inf))
                near = near[np.argsort(distance[near], kind="stable")[:k]]
                asking.append(np.full(len(near), own[row]))
                found.append(near)
                distances.append(distance[near])
        at = np.concatenate(found)
        labels = known.take(pa.array(at))
        return pa.table({KEY: np.concatenate(asking), "similar_heat": heat[at],
                         "distance": np.concatenate(distances), **{t: labels[t] for t in TARGETS}})

    pairs = (in_blocks(train, "_train", "_test").groupBy("_train", "_test")
             .cogroup(in_blocks(test, "_test", "_train").groupBy("_train", "_test")).applyInArrow(nearest, _FOUND))
    rank = F.row_number().over(Window.partitionBy(KEY).orderBy("distance", "similar_heat"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k).select(
        KEY, "rank", "similar_heat", "distance", *TARGETS)
