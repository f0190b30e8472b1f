"""Cross-validation, out-of-fold prediction and feature selection.

The training matrix is materialised once and reused by every fold and target. Each fold's fit runs as
ordinary distributed Spark ML jobs; independent folds are submitted from a small thread pool so the cluster
works on several at once. Finished folds are written under the run folder and reused by a restarted run.
"""

from __future__ import annotations

import hashlib
import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meltline.config import KEY, N_FOLDS, TARGETS
from meltline.session import list_files, materialize, path_exists
from meltline.sources.tables import table_path
from meltline.models.regressors import (FEATURES_COL, BoostParams, OutcomeModel, fit_outcome_model,
                                        fit_preprocessing, gbt, max_categories)

FOLD_THREADS = 5


def fingerprint(*parts: str) -> str:
    return hashlib.sha1("|".join(parts).encode("utf-8")).hexdigest()[:16]


def data_fingerprint(spark: SparkSession, data_dir: str, tables: tuple[str, ...]) -> str:
    """Identity of the input tables: path, size and modification time of every file."""
    items = [data_dir]
    for t in tables:
        items += [f"{p}:{n}:{m}" for p, n, m in list_files(spark, table_path(data_dir, t))]
    return fingerprint(*items)


@dataclass
class FoldRun:
    """Out-of-fold predictions and the fold models of one cross-validation run."""

    run_dir: str
    folds: list[int]

    def predictions(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(*[os.path.join(self.run_dir, f"fold={f}", "pred") for f in self.folds])

    def model(self, spark: SparkSession, fold: int) -> OutcomeModel:
        return OutcomeModel.load(spark, os.path.join(self.run_dir, f"fold={fold}", "model"))

    def predict_mean(self, df: DataFrame, targets: tuple[str, ...] = TARGETS) -> DataFrame:
        """Predict new rows by the mean of the fold models; rows keep their own columns and key.

        Rows get a stable id from a checkpoint, so the fold predictions of one row meet again after the
        union, however the input is recomputed.
        """
        with_id = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
        parts = []
        for f in self.folds:
            p = self.model(df.sparkSession, f).transform(with_id)
            parts.append(p.select("_row", *[F.col(f"{t}_pred") for t in targets]))
        merged = parts[0]
        for p in parts[1:]:
            merged = merged.unionByName(p)
        means = merged.groupBy("_row").agg(*[F.avg(f"{t}_pred").alias(f"{t}_pred") for t in targets])
        return with_id.join(means, "_row").drop("_row")


def run_folds(matrix: DataFrame, folds: DataFrame, features: list[str], categorical: list[str],
              run_dir: str, params: BoostParams = BoostParams(), targets: tuple[str, ...] = TARGETS,
              k: int = N_FOLDS) -> FoldRun:
    """Fit one model pair per fold on the other folds and predict the fold's rows.

    Preprocessing is fitted inside each fold on its training rows only. Each fold writes its predictions and
    model under ``run_dir/fold=f`` and is skipped when a previous run already finished it.
    """
    spark = matrix.sparkSession
    m = matrix.join(folds, KEY)
    present = sorted(r[0] for r in folds.select("fold").distinct().collect())
    if present != list(range(k)):
        raise ValueError(f"expected folds 0..{k - 1} to be non-empty, got {present}")

    def one(f: int) -> int:
        out = os.path.join(run_dir, f"fold={f}")
        if path_exists(spark, os.path.join(out, "pred", "_SUCCESS")):
            return f
        train = m.where(F.col("fold") != f)
        held = m.where(F.col("fold") == f)
        model = fit_outcome_model(train, features, categorical, targets, params)
        model.save(os.path.join(out, "model"))
        pred = model.transform(held.select(KEY, "fold", *targets, *features))
        pred.select(KEY, "fold", *targets, *[f"{t}_pred" for t in targets]) \
            .write.mode("overwrite").parquet(os.path.join(out, "pred"))
        return f

    with ThreadPoolExecutor(max_workers=min(FOLD_THREADS, k)) as pool:
        done = list(pool.map(one, range(k)))
    return FoldRun(run_dir, sorted(done))


# ---------------------------------------------------------------------------------------------------------
# Feature selection


@dataclass
class SelectionStep:
    target: str
    step: int
    n_features: int
    holdout_mse: float
    selected: bool
    added: list[str]


def forward_selection(train: DataFrame, holdout: DataFrame, features: list[str], categorical: list[str],
                      target: str, params: BoostParams = BoostParams(), group: int = 12) -> list[SelectionStep]:
    """Importance-ranked forward selection: rank features by a full fit's importances, then add them in
    groups while the holdout mean squared error improves; the best subset is marked selected."""
    prep = fit_preprocessing(train, features, categorical)
    inputs = prep.stages[-1].getInputCols()
    tr, ho = [materialize(prep.transform(rows.where(F.col(target).isNotNull())).select(*inputs, FEATURES_COL, target))
              for rows in (train, holdout)]
    bins = max_categories(prep)
    full = gbt(target, params, bins).fit(tr)
    imp = full.featureImportances.toArray()
    ranked = [features[i] for i in sorted(range(len(features)), key=lambda i: (-imp[i], i))]
    col_of = dict(zip(features, inputs))
    ev = RegressionEvaluator(labelCol=target, predictionCol=f"{target}_pred", metricName="mse")
    steps: list[SelectionStep] = []
    best = float("inf")
    chosen: list[str] = []
    for s, lo in enumerate(range(0, len(ranked), group)):
        added = ranked[lo:lo + group]
        subset = chosen + added
        asm = VectorAssembler(inputCols=[col_of[c] for c in subset], outputCol="_subset", handleInvalid="keep")
        reg = gbt(target, params, bins).setFeaturesCol("_subset")
        model = reg.fit(asm.transform(tr.drop("_subset")))
        mse = ev.evaluate(model.transform(asm.transform(ho.drop("_subset"))))
        improved = mse < best
        steps.append(SelectionStep(target, s + 1, len(subset), mse, False, added))
        if not improved:
            break
        best, chosen = mse, subset
    best_step = min((st for st in steps), key=lambda st: (st.holdout_mse, st.step))
    best_step.selected = True
    return steps

