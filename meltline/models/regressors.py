"""Two-target outcome models: one boosted-tree regressor per target on a shared, train-fitted preprocessing.

Preprocessing is fitted on the training rows only and reused unchanged for every row predicted later:
categoricals get codes in code-point order with one extra code for NULL and unseen values, and each numeric
feature's NULLs are filled with a value below its training minimum (0 for a column that is all NULL in
training), so the trees can still split on absence.
"""

from __future__ import annotations

import json
import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meltline.config import SEED, TARGETS
from meltline.session import materialize

FEATURES_COL = "_features"


@dataclass(frozen=True)
class BoostParams:
    """Settings of one boosted-tree regressor (squared loss)."""

    max_iter: int = 20
    max_depth: int = 3
    step_size: float = 0.1
    min_instances_per_node: int = 1
    subsampling_rate: float = 1.0

    def label(self) -> str:
        return (f"trees={self.max_iter},depth={self.max_depth},step={self.step_size},"
                f"min_leaf={self.min_instances_per_node},subsample={self.subsampling_rate}")


def _q(name: str) -> str:
    return f"`{name}`"


def fit_preprocessing(train: DataFrame, features: list[str], categorical: list[str]) -> PipelineModel:
    """Codes for ``categorical``, NULL fills for the rest, and one feature vector in ``features`` order."""
    numeric = [c for c in features if c not in categorical]
    mins = train.agg(*[F.min(F.col(c).cast("double")).alias(f"_m{i}") for i, c in enumerate(numeric)]).first()
    fills = {}
    for i, c in enumerate(numeric):
        m = mins[f"_m{i}"]
        fills[c] = 0.0 if m is None else float(m) - 1.0 - abs(float(m))
    code = {c: f"{c}__code" for c in categorical}
    filled = {c: f"{c}__num" for c in numeric}
    select = ", ".join(
        f"coalesce(CAST({_q(c)} AS DOUBLE), CAST({fills[c]!r} AS DOUBLE)) AS {_q(filled[c])}" for c in numeric)
    stages = []
    if categorical:
        stages.append(StringIndexer(inputCols=categorical, outputCols=[code[c] for c in categorical],
                                    stringOrderType="alphabetAsc", handleInvalid="keep"))
    stages.append(SQLTransformer(statement=f"SELECT *, {select} FROM __THIS__" if numeric
                                 else "SELECT * FROM __THIS__"))
    stages.append(VectorAssembler(inputCols=[code.get(c) or filled[c] for c in features],
                                  outputCol=FEATURES_COL, handleInvalid="keep"))
    return Pipeline(stages=stages).fit(train)


def max_categories(prep: PipelineModel) -> int:
    sizes = [len(labels) + 1 for st in prep.stages if hasattr(st, "labelsArray") for labels in st.labelsArray]
    return max(sizes, default=0)


def gbt(target: str, params: BoostParams, max_bins: int) -> GBTRegressor:
    return GBTRegressor(
        featuresCol=FEATURES_COL, labelCol=target, predictionCol=f"{target}_pred", lossType="squared",
        maxIter=params.max_iter, maxDepth=params.max_depth, stepSize=params.step_size,
        minInstancesPerNode=params.min_instances_per_node, subsamplingRate=params.subsampling_rate,
        maxBins=max(32, max_bins), seed=SEED, featureSubsetStrategy="all",
    )


class OutcomeModel:
    """A fitted preprocessing and one regressor per target; ``transform`` adds ``<target>_pred`` columns."""

    def __init__(self, spark: SparkSession, prep: PipelineModel, models: dict[str, GBTRegressionModel],
                 features: list[str]):
        self.spark = spark
        self.prep = prep
        self.models = models
        self.features = features

    def transform(self, df: DataFrame) -> DataFrame:
        out = self.prep.transform(df)
        for model in self.models.values():
            out = model.transform(out)
        keep = [c for c in df.columns] + [f"{t}_pred" for t in self.models]
        return out.select(*keep)

    def save(self, path: str) -> None:
        self.prep.write().overwrite().save(os.path.join(path, "prep"))
        for t, m in self.models.items():
            m.write().overwrite().save(os.path.join(path, f"model_{t}"))
        meta = {"targets": list(self.models), "features": self.features}
        (self.spark.createDataFrame([(json.dumps(meta),)], "meta string")
         .coalesce(1).write.mode("overwrite").text(os.path.join(path, "meta")))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "OutcomeModel":
        meta = json.loads(spark.read.text(os.path.join(path, "meta")).first()[0])
        prep = PipelineModel.load(os.path.join(path, "prep"))
        models = {t: GBTRegressionModel.load(os.path.join(path, f"model_{t}")) for t in meta["targets"]}
        return cls(spark, prep, models, meta["features"])


def fit_outcome_model(train: DataFrame, features: list[str], categorical: list[str],
                      targets: tuple[str, ...] = TARGETS, params: BoostParams = BoostParams()) -> OutcomeModel:
    """Fit the shared preprocessing and one regressor per target; no target sees another target."""
    prep = fit_preprocessing(train, features, categorical)
    # Every fit reads its input several times. Stored vectors spare it preparing dozens of columns anew each time, in code
    # that differs from fit to fit and has to be compiled again.
    prepared = materialize(prep.transform(train.select(*features, *targets)).select(FEATURES_COL, *targets))
    bins = max_categories(prep)

    def fit(t: str) -> GBTRegressionModel:
        return gbt(t, params, bins).fit(prepared.where(F.col(t).isNotNull()))

    # The targets are independent fits; submitting them together keeps the cluster busy.
    with ThreadPoolExecutor(max_workers=len(targets)) as pool:
        models = dict(zip(targets, pool.map(fit, targets)))
    return OutcomeModel(train.sparkSession, prep, models, features)
