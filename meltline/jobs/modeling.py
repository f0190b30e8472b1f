"""Model jobs on the feature matrix: fit, predict, cross-validate, stop early, tune, select, submit.

The training matrix and its folds are materialised once per session and input fingerprint, then shared by
every job below. Fitted models and finished folds are written to the work folder, keyed by the input files, the
learner settings and the code that makes features and models, so prediction jobs reuse fitted models and a
restarted cross-validation reuses finished folds.
"""

from __future__ import annotations

import inspect
import json
import logging
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meltline import config
from meltline.config import KEY, N_FOLDS, TARGETS
from meltline.functions import labels, time
from meltline.models import boosting, evaluation, regressors, search
from meltline.models.boosting import FittedTrees, Matrix, Settings
from meltline.models.evaluation import assign_folds, hit_rate_by
from meltline.models.explanations import explain
from meltline.models.regressors import BoostParams, OutcomeModel, fit_outcome_model
from meltline.models.search import Choice, Fit
from meltline.models.validation import data_fingerprint, fingerprint, forward_selection, run_folds
from meltline.operators import cutoff, intervals, joins, ordering, quantiles
from meltline.plans import features, spine
from meltline.plans import matrix as mx
from meltline.session import materialize, path_exists, work_dir
from meltline.sources.sink import read_predictions_csv, write_predictions_csv
from meltline.sources.tables import PlantTables

log = logging.getLogger(__name__)

MATRIX_TABLES = ("target_train", "sample_submission", "plavki", "chugun", "chronom", "sip", "gas")
DEFAULT_PARAMS = BoostParams()

# Features, excluded heats, folds, seed and learners are set in these modules.
MODEL_CODE = (config, labels, time, cutoff, intervals, joins, ordering, quantiles, features, spine, mx, evaluation,
              regressors, boosting, search)


@dataclass
class Training:
    tables: PlantTables
    matrix: DataFrame
    folds: DataFrame
    features: list[str]
    categorical: list[str]
    fp: str


_SESSIONS: dict[tuple[int, str], Training] = {}

# Matrix variants: the 84-feature matrix, and the same plus scrap, blow-flow and blow-time blocks.
MATRICES = {"base": mx.feature_matrix, "extended": mx.extended_feature_matrix}
EXTENDED_TABLES = MATRIX_TABLES + ("lom", "produv")


def training(spark: SparkSession, data_dir: str, variant: str = "base") -> Training:
    """The materialised training matrix with folds, built once per session, input fingerprint and variant."""
    tables = EXTENDED_TABLES if variant == "extended" else MATRIX_TABLES
    code = fingerprint(*[inspect.getsource(module) for module in MODEL_CODE])
    fp = fingerprint(variant, code, data_fingerprint(spark, data_dir, tables))
    key = (id(spark), fp)
    if key not in _SESSIONS:
        t = PlantTables(spark, data_dir)
        matrix = materialize(MATRICES[variant](t, "train"))
        folds = materialize(assign_folds(matrix.select(KEY)))
        _SESSIONS[key] = Training(t, matrix, folds, mx.feature_columns(matrix.schema),
                                  mx.categorical_columns(matrix.schema), fp)
    return _SESSIONS[key]


def fitted_model(spark: SparkSession, data_dir: str, params: BoostParams = DEFAULT_PARAMS,
                 variant: str = "base") -> OutcomeModel:
    """Both target models fitted on every training row, saved once and loaded by later jobs."""
    tr = training(spark, data_dir, variant)
    path = work_dir(spark, os.path.join("models", fingerprint(tr.fp, params.label())))
    if path_exists(spark, os.path.join(path, "meta", "_SUCCESS")):
        return OutcomeModel.load(spark, path)
    model = fit_outcome_model(tr.matrix, tr.features, tr.categorical, TARGETS, params)
    model.save(path)
    return model


def two_target_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the TST and C models on every training row; return their predictions on those rows."""
    tr = training(spark, data_dir)
    model = fitted_model(spark, data_dir)
    return model.transform(tr.matrix).select(KEY, "TST", "C", "TST_pred", "C_pred")


def predict_test_heats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict TST and C for every test-matrix row with the saved full-data models."""
    model = fitted_model(spark, data_dir)
    test = mx.feature_matrix(training(spark, data_dir).tables, "test")
    return model.transform(test).select(KEY, "TST_pred", "C_pred")


def prediction_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each of the 84 features raised or lowered the two predictions of every test-matrix row.

    ``row`` tells apart the matrix rows of one heat.
    """
    model = fitted_model(spark, data_dir)
    test = mx.feature_matrix(training(spark, data_dir).tables, "test")
    numbered = test.withColumn("row", F.row_number().over(Window.partitionBy(KEY).orderBy(KEY)))
    return explain(model, materialize(numbered))


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of each of the 84 features in each target's model (sums to 1 per target)."""
    model = fitted_model(spark, data_dir)
    rows = []
    for t, m in model.models.items():
        imp = m.featureImportances.toArray()
        rows += [(t, f, float(imp[i])) for i, f in enumerate(model.features)]
    return spark.createDataFrame(rows, "target string, feature string, importance double")


def _fold_run(spark: SparkSession, data_dir: str, params: BoostParams = DEFAULT_PARAMS, variant: str = "base"):
    tr = training(spark, data_dir, variant)
    run_dir = work_dir(spark, os.path.join("cv", fingerprint(tr.fp, params.label())))
    return tr, run_folds(tr.matrix, tr.folds, tr.features, tr.categorical, run_dir, params)


def out_of_fold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every training row with the models fitted without its fold."""
    _, run = _fold_run(spark, data_dir)
    return run.predictions(spark).select(KEY, F.col("fold").cast("int"), "TST", "C", "TST_pred", "C_pred")


def fold_ensemble_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every test-matrix row by the mean of the five fold models of the cross-validation run."""
    tr, run = _fold_run(spark, data_dir)
    test = mx.feature_matrix(tr.tables, "test")
    return run.predict_mean(test.select(KEY, *tr.features)).select(KEY, "TST_pred", "C_pred")


def outcome_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tolerance hit rate per fold of the two-target model, from the out-of-fold predictions."""
    _, run = _fold_run(spark, data_dir)
    scores = hit_rate_by(run.predictions(spark), ["fold"])
    return scores.select(F.col("fold").cast("int"), "heats", "hit_rate")


def early_stopped_path(spark: SparkSession, data_dir: str, target: str) -> str:
    """Where the early-stopped model of a target is kept; ``FittedTrees.load`` reads it."""
    return work_dir(spark, os.path.join("early-stopped", training(spark, data_dir).fp, target))


def binned_matrix(tr: Training, left_out: list[frozenset[int]]) -> Matrix:
    """The training matrix ready for boosting; encoding k is learned without the folds ``left_out[k]``."""
    return Matrix(tr.matrix.join(tr.folds, KEY), tr.features, tr.categorical, left_out)


def early_stopped_boosting(spark: SparkSession, data_dir: str, patience: int = 10) -> DataFrame:
    """Grow trees per target until ten rounds bring no better holdout MAE (fold 0 held out), 1,000 at most.

    The models, cut at their best round, are kept at ``early_stopped_path``.
    """
    tr, holdout = training(spark, data_dir), frozenset([0])
    matrix = binned_matrix(tr, [holdout])
    members = [matrix.member(t, 0, holdout, 0, Settings(top=len(tr.features))) for t in range(len(TARGETS))]
    best, rows = search.grow_until_no_better(matrix, members, patience), []
    for member in members:
        rounds, target = best[member.target], TARGETS[member.target]
        fitted = FittedTrees.of(member, matrix)
        fitted._replace(trees=fitted.trees[:rounds]).save(spark, early_stopped_path(spark, data_dir, target))
        rows.append((target, len(member.trees), rounds, float(member.absolute[rounds])))
    return spark.createDataFrame(rows, "target string, rounds_grown int, best_round int, best_holdout_mae double")


def hyperparameter_search(spark: SparkSession, data_dir: str, tries: int = 12, budget_s: float = 600.0) -> DataFrame:
    """Cross-validated MSE of up to ``tries`` drawn settings per target, within a time budget; marks the best.

    Settings that fall behind stop growing early and keep the error they had.
    """
    matrix = binned_matrix(training(spark, data_dir), [frozenset([f]) for f in range(N_FOLDS)])
    trials = search.cross_validated_trials(matrix, N_FOLDS, tries, budget_s)
    best = {t: min((x for x in trials if x.target == t), key=lambda x: x.cv_mse) for t in TARGETS}
    return spark.createDataFrame([(*x, best[x.target] is x) for x in trials],
                                 "target string, candidate string, cv_mse double, chosen boolean")


TUNED = ("target string, fit string, settings string, features array<string>, train_rows long, scored_rows long, "
         "mse double, mean_mse double")


def tuned_fits(spark: SparkSession, tr: Training, run_dir: str, tries: int, budget_s: float) -> DataFrame:
    """Search, train and score six fits per target, and keep each finished one in ``run_dir``.

    Fits '0' to '4' never see that fold and are scored on it; 'all' trains on every row. Choices are kept too once the
    search is over, so a run that was stopped goes on from there.
    """
    names = {Fit(t, f, f if f < N_FOLDS else None, (f + 1) % N_FOLDS): f"{TARGETS[t]}-{f if f < N_FOLDS else 'all'}"
             for t in range(len(TARGETS)) for f in range(N_FOLDS + 1)}
    paths = {fit: os.path.join(run_dir, name) for fit, name in names.items()}
    missing = [fit for fit, path in paths.items() if not path_exists(spark, os.path.join(path, "result", "_SUCCESS"))]
    if missing:
        matrix = binned_matrix(tr, [frozenset([f]) for f in range(N_FOLDS)] + [frozenset()])
        kept = os.path.join(run_dir, "choices")
        if path_exists(spark, os.path.join(kept, "_SUCCESS")):
            choices = {Fit(*fit): Choice(Settings(*settings), rounds, ranked) for fit, settings, rounds, ranked in json.loads(
                spark.read.text(kept).first()[0])}
        else:
            choices = search.search_fits(matrix, list(names), tries, budget_s)
            text = json.dumps([(fit, *choice) for fit, choice in choices.items()])
            spark.createDataFrame([(text,)], "choices string").coalesce(1).write.mode("overwrite").text(kept)
        for fit, member in search.train_chosen(matrix, {fit: choices[fit] for fit in missing}).items():
            FittedTrees.of(member, matrix).save(spark, os.path.join(paths[fit], "model"))
            scored = fit.unseen is not None
            row = (TARGETS[fit.target], names[fit].split("-")[1], choices[fit].settings.label(choices[fit].rounds),
                   sorted(tr.features[f] for f in choices[fit].ranked), matrix.rows_in(fit.left_out()),
                   matrix.sums[fit.unseen]["n"] if scored else 0, float(member.squared[-1]) if scored else None,
                   float(member.squared[0]) if scored else None)
            spark.createDataFrame([row], TUNED).coalesce(1).write.mode("overwrite").parquet(os.path.join(paths[fit], "result"))
    return spark.read.schema(TUNED).parquet(*[os.path.join(path, "result") for path in paths.values()])


def tuned_outcome_models(spark: SparkSession, data_dir: str, folder: str | None = None, tries: int = 6,
                         budget_s: float = 600.0) -> DataFrame:
    """Tune, select features for and fit both final models, score that procedure, and predict the test heats.

    One row per target and fit, see ``tuned_fits``. The predictions of the models trained on all rows go to
    ``<folder>/tuned.csv``, by default in the work folder; the path is logged.
    """
    tr = training(spark, data_dir)
    run_dir = work_dir(spark, os.path.join("tuned", fingerprint(tr.fp, str(tries), str(budget_s))))
    scores = tuned_fits(spark, tr, run_dir, tries, budget_s)
    rows = mx.feature_matrix(tr.tables, "test")
    for t in TARGETS:
        rows = FittedTrees.load(spark, os.path.join(run_dir, f"{t}-all", "model")).predict(rows)
    path = write_predictions_csv(rows.select(KEY, *[F.col(f"{t}_pred").alias(t) for t in TARGETS]),
                                 os.path.join(folder or run_dir, "tuned.csv"))
    log.info("predictions written to %s", path)
    return scores


def forward_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance-ranked forward selection per target; the best subset is marked selected."""
    tr = training(spark, data_dir)
    m = tr.matrix.join(tr.folds, KEY)
    train, holdout = m.where(F.col("fold") != 0), m.where(F.col("fold") == 0)
    rows = []
    for t in TARGETS:
        for st in forward_selection(train, holdout, tr.features, tr.categorical, t, DEFAULT_PARAMS):
            rows.append((t, st.step, st.n_features, float(st.holdout_mse), st.selected, ",".join(st.added)))
    return spark.createDataFrame(
        rows, "target string, step int, n_features int, holdout_mse double, selected boolean, added string")


RUN_NAME_CONF = "spark.meltline.runName"


def outcome_submission(spark: SparkSession, data_dir: str, run_name: str | None = None,
                       folder: str | None = None) -> DataFrame:
    """Cross-validate, fit on all training heats, predict the test heats and write ``<folder>/<run name>.csv``.

    The run name comes from the argument, else from the ``spark.meltline.runName`` setting; a missing name is an
    error. Without ``folder`` the file goes to a folder of the work folder that belongs to these input files.
    Its path is logged. Fold scores are logged and kept beside the file.
    """
    name = (run_name or spark.conf.get(RUN_NAME_CONF, None) or "").strip()
    if not name:
        raise ValueError("a run name is required to name the submission file")
    scores = outcome_cross_validation(spark, data_dir)
    out_dir = folder or work_dir(spark, os.path.join("submissions", training(spark, data_dir).fp))
    scores.write.mode("overwrite").parquet(os.path.join(out_dir, f"{name}.cv"))
    for r in scores.orderBy("fold").collect():
        log.info("fold %s: %s heats, hit rate %.4f", r["fold"], r["heats"], r["hit_rate"])
    preds = predict_test_heats(spark, data_dir).select(
        KEY, F.col("TST_pred").alias("TST"), F.col("C_pred").alias("C"))
    path = write_predictions_csv(preds, os.path.join(out_dir, f"{name}.csv"))
    log.info("predictions written to %s", path)
    return read_predictions_csv(spark, path)


def extended_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hit rate per fold of the two-target model on the extended matrix (same folds as the base model)."""
    _, run = _fold_run(spark, data_dir, variant="extended")
    scores = hit_rate_by(run.predictions(spark), ["fold"])
    return scores.select(F.col("fold").cast("int"), "heats", "hit_rate")


def extended_predict_test_heats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every test heat with the two-target model fitted on the extended training matrix."""
    model = fitted_model(spark, data_dir, variant="extended")
    test = mx.extended_feature_matrix(training(spark, data_dir, "extended").tables, "test")
    return model.transform(test).select(KEY, "TST_pred", "C_pred")
