"""Fold assignment and tolerance hit-rate scoring, all as distributed DataFrame plans."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.evaluation import Evaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meltline.config import KEY, N_FOLDS, SEED, TOLERANCES
from meltline.functions.scoring import within_tolerance
from meltline.operators.ordering import POS, ordered_positions


def fold_hash(key: Column | str, seed: int = SEED) -> Column:
    """First 8 hex digits of md5('<seed>:<key>') as an unsigned integer."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def assign_folds(matrix: DataFrame, key: str = KEY, k: int = N_FOLDS, seed: int = SEED) -> DataFrame:
    """``(key, fold)`` for every distinct key: heats ordered by hash then key, fold = position mod k.

    Fold sizes differ by at most one and do not depend on row order or partitioning. Positions come from a
    range-partitioned ranking, not a single-task window.
    """
    heats = matrix.select(key).distinct().withColumn("_h", fold_hash(key, seed))
    ranked = ordered_positions(heats, [], ["_h", key])
    return ranked.select(key, (F.col(POS) % F.lit(k)).cast("int").alias("fold"))


def hit_columns(df: DataFrame, tolerances: Mapping[str, float] = TOLERANCES,
                suffix: str = "_pred") -> list[Column]:
    return [within_tolerance(t, f"{t}{suffix}", tol).alias(f"_{t}_hit") for t, tol in tolerances.items()]


def hit_rate_by(df: DataFrame, group_cols: list[str], tolerances: Mapping[str, float] = TOLERANCES,
                suffix: str = "_pred") -> DataFrame:
    """Per group: rows, hits per target, and (sum of hits) / (targets x rows). NULL predictions miss."""
    scored = df.select(*group_cols, *hit_columns(df, tolerances, suffix))
    targets = list(tolerances)
    hits = [F.sum(f"_{t}_hit").cast("long").alias(f"{t.lower()}_hits") for t in targets]
    out = scored.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("heats"), *hits)
    total = None
    for t in targets:
        c = F.col(f"{t.lower()}_hits")
        total = c if total is None else total + c
    return out.withColumn("hit_rate", F.when(F.col("heats") > 0,
                                             total / (F.lit(float(len(targets))) * F.col("heats"))))


def mean_predictor_folds(matrix: DataFrame, folds: DataFrame, targets: tuple[str, ...] = ("TST", "C"),
                         key: str = KEY) -> DataFrame:
    """Rows of ``matrix`` with their fold and, per target, the mean of that target over the other folds.

    The means come from whole-matrix and per-fold sums (one small aggregate), never from a cross product.
    """
    m = matrix.select(key, *targets).join(folds, key)
    sums = [F.sum(t).alias(f"_s_{t}") for t in targets] + [F.count(t).alias(f"_n_{t}") for t in targets]
    per_fold = m.groupBy("fold").agg(*sums).withColumn("_one", F.lit(1))
    total = per_fold.groupBy("_one").agg(*[F.sum(f"_s_{t}").alias(f"_tot_s_{t}") for t in targets],
                                         *[F.sum(f"_n_{t}").alias(f"_tot_n_{t}") for t in targets])
    means = per_fold.join(F.broadcast(total), "_one").select("fold", *[
        F.try_divide(F.col(f"_tot_s_{t}") - F.col(f"_s_{t}"), F.col(f"_tot_n_{t}") - F.col(f"_n_{t}")).alias(f"{t}_pred")
        for t in targets])
    return m.join(F.broadcast(means), "fold")


def baseline_cv_hit_rate(matrix: DataFrame, folds: DataFrame) -> DataFrame:
    """Hit rate per fold of predicting each target by its mean over the other folds."""
    preds = mean_predictor_folds(matrix, folds)
    return hit_rate_by(preds, ["fold"]).select("fold", "heats", "tst_hits", "c_hits", "hit_rate")


def persistence_hit_rate(labels: DataFrame, key: str = KEY, targets: tuple[str, ...] = ("TST", "C")) -> DataFrame:
    """Score predicting each row by the previous row's labels in key order (the first row has none).

    The previous row is found by position: rows are ranked with a range-partitioned ranking and joined to
    the row one position earlier, so no single task sees the whole table.
    """
    ranked = ordered_positions(labels.select(key, *targets), [], [key]).select(key, *targets, POS)
    prev = ranked.select((F.col(POS) + 1).alias(POS), *[F.col(t).alias(f"{t}_pred") for t in targets])
    joined = ranked.join(prev, POS, "left")
    out = hit_rate_by(joined.withColumn("_all", F.lit(1)), ["_all"])
    one = labels.sparkSession.range(1).select(F.lit(1).alias("_all"))
    return one.join(out, "_all", "left").select(
        F.coalesce(F.col("heats"), F.lit(0).cast("long")).alias("heats"),
        F.coalesce(F.col("tst_hits"), F.lit(0).cast("long")).alias("tst_hits"),
        F.coalesce(F.col("c_hits"), F.lit(0).cast("long")).alias("c_hits"),
        "hit_rate")



class HitRateEvaluator(Evaluator):
    """Spark ML evaluator of the tolerance hit rate over ``<target>`` and ``<target>_pred`` columns.

    Larger is better, so it can drive ``CrossValidator`` model selection directly.
    """

    def __init__(self, tolerances: Mapping[str, float] = TOLERANCES, suffix: str = "_pred"):
        super().__init__()
        self.tolerances = dict(tolerances)
        self.suffix = suffix

    def _evaluate(self, dataset: DataFrame) -> float:
        row = hit_rate_by(dataset.withColumn("_all", F.lit(1)), ["_all"], self.tolerances, self.suffix).first()
        return float("nan") if row is None or row["hit_rate"] is None else float(row["hit_rate"])

    def isLargerBetter(self) -> bool:
        return True
