"""Laws of the fold, encoding and model jobs on the sf0.01 tables."""

import math

import pytest
from pyspark.sql import functions as F

from meltline.jobs import batch, modeling
from meltline.models.regressors import BoostParams, fit_outcome_model
from meltline.models.boosting import FittedTrees, Settings
from meltline.models import search
from meltline.session import list_files, work_dir


def test_folds_are_balanced_and_cover_every_heat(spark, sf001):
    folds = batch.fold_assignment(spark, sf001).collect()
    heats = batch.train_feature_matrix(spark, sf001).select("NPLV").distinct().count()
    assert len(folds) == heats == len({r["NPLV"] for r in folds})
    sizes = [sum(1 for r in folds if r["fold"] == f) for f in range(5)]
    assert max(sizes) - min(sizes) <= 1


def test_column_roles_order(spark, sf001):
    roles = batch.feature_column_roles(spark, sf001).collect()
    feats = sorted((r for r in roles if r["position"] is not None), key=lambda r: r["position"])
    assert len(feats) == 84 and [r["position"] for r in feats] == list(range(1, 85))
    assert {r["column"] for r in roles if r["role"] == "time"} == {"plavka_VR_NACH", "plavka_VR_KON", "DATA_ZAMERA"}
    assert sum(r["role"] == "categorical" for r in feats) == 6
    assert sum(r["role"] == "int" for r in feats) == 14
    blocks = ["static", "operations", "additions", "gas", "blow"]
    order = [(blocks.index(r["block"]), ["float", "int", "categorical"].index(r["role"]), r["column"]) for r in feats]
    assert order == sorted(order)


def test_categorical_codes(spark, sf001):
    codes = batch.categorical_codes(spark, sf001).collect()
    for col in {r["column"] for r in codes}:
        rows = [r for r in codes if r["column"] == col]
        seen = sorted((r for r in rows if r["seen_in_train"] and r["value"] is not None), key=lambda r: r["value"])
        k = len(seen)
        assert [r["code"] for r in seen] == list(range(k))
        assert all(r["code"] == k for r in rows if r["value"] is None or not r["seen_in_train"])


@pytest.fixture(scope="module")
def fit_rows(spark, sf001):
    return modeling.two_target_fit(spark, sf001).collect()


def test_fit_beats_mean_and_is_finite(fit_rows):
    for t in ("TST", "C"):
        ys = [r[t] for r in fit_rows]
        mean = sum(ys) / len(ys)
        mse = sum((r[t] - r[f"{t}_pred"]) ** 2 for r in fit_rows) / len(ys)
        base = sum((y - mean) ** 2 for y in ys) / len(ys)
        assert all(math.isfinite(r[f"{t}_pred"]) for r in fit_rows)
        assert mse < base


def test_targets_are_independent(spark, sf001, fit_rows):
    tr = modeling.training(spark, sf001)
    scrambled = tr.matrix.withColumn("C", F.rand(3))
    model = fit_outcome_model(scrambled, tr.features, tr.categorical, params=modeling.DEFAULT_PARAMS)
    again = {r["NPLV"]: r["TST_pred"] for r in model.transform(tr.matrix).select("NPLV", "TST_pred").collect()}
    for r in fit_rows:
        assert math.isclose(again[r["NPLV"]], r["TST_pred"], rel_tol=1e-12)


def test_fit_prepares_its_rows_once(spark):
    """Both targets' fits read stored vectors: each row is computed for the fills and for the vectors, not for every pass."""
    seen = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(x):
        seen.add(1)
        return float(x % 7)

    rows = spark.range(60).select(counted("id").alias("x"), F.col("id").cast("double").alias("TST"),
                                  (F.col("id") / 100).alias("C"))
    fit_outcome_model(rows, ["x"], [], params=BoostParams(max_iter=2))
    assert seen.value == 2 * 60


def test_test_predictions_cover_matrix_and_odd_rows(spark, sf001):
    preds = modeling.predict_test_heats(spark, sf001).collect()
    test = batch.test_feature_matrix(spark, sf001)
    assert sorted(r["NPLV"] for r in preds) == sorted(r["NPLV"] for r in test.select("NPLV").collect())
    model = modeling.fitted_model(spark, sf001)
    # A made-up heat whose features are all NULL, and one with categories never seen in training.
    blank = test.limit(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) if f.name not in ("NPLV",)
                                   else F.lit(-1).cast("long").alias("NPLV") for f in test.schema.fields])
    unseen = test.limit(1).withColumn("plavka_NMZ", F.lit("never seen")).withColumn("NPLV", F.lit(-2).cast("long"))
    odd = model.transform(blank.unionByName(unseen).unionByName(unseen)).collect()
    assert all(math.isfinite(r["TST_pred"]) and math.isfinite(r["C_pred"]) for r in odd)
    assert odd[1]["TST_pred"] == odd[2]["TST_pred"]


def test_importances(spark, sf001):
    rows = modeling.feature_importances(spark, sf001).collect()
    for t in ("TST", "C"):
        imp = [r["importance"] for r in rows if r["target"] == t]
        assert len(imp) == 84 and min(imp) >= 0
        assert math.isclose(sum(imp), 1.0, rel_tol=1e-9) or sum(imp) == 0


def test_out_of_fold_and_cross_validation(spark, sf001):
    oof = modeling.out_of_fold_predictions(spark, sf001).collect()
    matrix_rows = batch.train_feature_matrix(spark, sf001).count()
    assert len(oof) == matrix_rows
    folds = {r["NPLV"]: r["fold"] for r in batch.fold_assignment(spark, sf001).collect()}
    assert all(folds[r["NPLV"]] == r["fold"] for r in oof)
    assert all(math.isfinite(r["TST_pred"]) and math.isfinite(r["C_pred"]) for r in oof)
    cv = modeling.outcome_cross_validation(spark, sf001).collect()
    assert sum(r["heats"] for r in cv) == matrix_rows
    for r in cv:
        assert 0 <= r["hit_rate"] <= 1
        assert math.isclose(r["hit_rate"] * 2 * r["heats"], round(r["hit_rate"] * 2 * r["heats"]), abs_tol=1e-9)


def test_early_stopping_laws(spark, sf001):
    for r in modeling.early_stopped_boosting(spark, sf001).collect():
        assert 1 <= r["best_round"] <= r["rounds_grown"] == min(1000, r["best_round"] + 10)
        model = FittedTrees.load(spark, modeling.early_stopped_path(spark, sf001, r["target"]))
        assert len(model.trees) == r["best_round"]
        tr = modeling.training(spark, sf001)
        held = tr.matrix.join(tr.folds, "NPLV").where("fold = 0")
        mae = model.predict(held).selectExpr(f"avg(abs({r['target']} - {r['target']}_pred))").first()[0]
        assert mae == pytest.approx(r["best_holdout_mae"])


def test_search_chooses_lowest(spark, sf001):
    rows = modeling.hyperparameter_search(spark, sf001).collect()
    for t in ("TST", "C"):
        mine = [r for r in rows if r["target"] == t]
        chosen = [r for r in mine if r["chosen"]]
        assert len(chosen) == 1 and chosen[0]["cv_mse"] == min(r["cv_mse"] for r in mine)


def test_larger_search_tries_the_same_settings_and_more():
    few, many = search.drawn_settings(5, 84), search.drawn_settings(40, 84)
    assert many[:5] == few and len(set(many)) == 40


def test_one_tree_splits_as_an_exhaustive_search_does(spark, sf001):
    tr = modeling.training(spark, sf001)
    matrix = modeling.binned_matrix(tr, [frozenset([1])])
    member = matrix.keep([matrix.member(0, 0, frozenset([1]), 1, Settings(depth=1, rate=1.0, leaf=2))])[0]
    matrix.grow([member], 1)
    rows = [r for r in tr.matrix.join(tr.folds, "NPLV").where("fold != 1").toArrow().to_pylist()]
    y = [r["TST"] for r in rows]

    def spread(values):
        return sum((v - sum(values) / len(values)) ** 2 for v in values) if values else 0.0

    least = spread(y)
    for f in tr.features:
        if f in tr.categorical:
            continue
        low = [float("-inf") if r[f] is None else r[f] for r in rows]
        for cut in set(low):
            left, right = ([v for v, x in zip(y, low, strict=True) if (x <= cut) == side] for side in (True, False))
            if min(len(left), len(right)) >= 2:
                least = min(least, spread(left) + spread(right))
    left = FittedTrees.of(member, matrix).predict(tr.matrix.join(tr.folds, "NPLV").where("fold != 1"))
    assert left.selectExpr("sum(pow(TST - TST_pred, 2))").first()[0] <= least * (1 + 1e-9)


def test_growing_on_equals_growing_at_once(spark, sf001):
    matrix = modeling.binned_matrix(modeling.training(spark, sf001), [frozenset([0])])
    one, two = (matrix.member(0, 0, frozenset([0]), 0, Settings(depth=2)) for _ in range(2))
    matrix.keep([one])
    matrix.grow([one], 12)
    matrix.measure([one])
    matrix.keep([two])
    for rounds in (5, 7):
        matrix.grow([two], rounds)
        matrix.store()
        matrix.measure([two])
    assert len(one.trees) == 12 and one.squared == pytest.approx(two.squared)


def test_tuned_models_ignore_the_labels_they_are_scored_on(spark, sf001, tmp_path):
    from dataclasses import replace

    tr = modeling.training(spark, sf001)
    fold = tr.folds.where("fold = 2").select("NPLV")
    changed = tr.matrix.join(fold.withColumn("own", F.lit(1)), "NPLV", "left").withColumns(
        {t: F.when(F.col("own") == 1, F.lit(-77.0)).otherwise(F.col(t)) for t in ("TST", "C")}).drop("own")
    results = [modeling.tuned_fits(spark, x, str(tmp_path / name), 2, 600.0).where("fit = '2'").orderBy("target").collect()
               for name, x in (("given", tr), ("changed", replace(tr, matrix=changed)))]
    same = ["settings", "features", "train_rows", "scored_rows"]
    assert [[r[c] for c in same] for r in results[0]] == [[r[c] for c in same] for r in results[1]]
    for t in ("TST", "C"):
        given, again = (sorted(FittedTrees.load(spark, str(tmp_path / name / f"{t}-2" / "model")).predict(tr.matrix)
                               .select("NPLV", F.round(f"{t}_pred", 9)).collect()) for name in ("given", "changed"))
        assert given == again


def test_tuned_models_predict_and_are_reused(spark, sf001, tmp_path):
    rows = modeling.tuned_outcome_models(spark, sf001, str(tmp_path), tries=2).collect()
    assert {(r["target"], r["fit"]) for r in rows} == {(t, f) for t in ("TST", "C") for f in ("0", "1", "2", "3", "4", "all")}
    heats = batch.train_feature_matrix(spark, sf001).count()
    for r in rows:
        assert r["features"] == sorted(set(r["features"])) and r["features"]
        assert r["train_rows"] + r["scored_rows"] == heats
        assert (r["mse"] is None) == (r["mean_mse"] is None) == (r["fit"] == "all")
    lines = (tmp_path / "tuned.csv").read_text().splitlines()
    assert lines[0] == "NPLV,TST,C" and len(lines) == 1 + batch.test_feature_matrix(spark, sf001).count()
    kept = list_files(spark, work_dir(spark, "tuned"))
    assert sorted(modeling.tuned_outcome_models(spark, sf001, str(tmp_path), tries=2).collect()) == sorted(rows)
    models = [f for f in kept if "/model/" in f[0]]
    assert models and set(models) <= set(list_files(spark, work_dir(spark, "tuned")))


def test_forward_selection_keeps_the_best_step(spark, sf001):
    rows = modeling.forward_feature_selection(spark, sf001).collect()
    for t in ("TST", "C"):
        mine = sorted((r for r in rows if r["target"] == t), key=lambda r: r["step"])
        added = [f for r in mine for f in r["added"].split(",")]
        assert len(set(added)) == len(added) == mine[-1]["n_features"]
        chosen = [r for r in mine if r["selected"]]
        assert len(chosen) == 1 and chosen[0]["holdout_mse"] == min(r["holdout_mse"] for r in mine)


def test_params_label_names_settings():
    assert "depth=3" in BoostParams(max_depth=3).label()


def test_fold_ensemble_is_mean_of_fold_models(spark, sf001):
    ens = modeling.fold_ensemble_predictions(spark, sf001).collect()
    test = batch.test_feature_matrix(spark, sf001)
    assert sorted(r["NPLV"] for r in ens) == sorted(r["NPLV"] for r in test.select("NPLV").collect())
    tr, run = modeling._fold_run(spark, sf001)
    one = test.limit(1)
    key = one.first()["NPLV"]
    per_fold = [run.model(spark, f).transform(one).first()["TST_pred"] for f in range(5)]
    got = [r["TST_pred"] for r in ens if r["NPLV"] == key]
    assert any(math.isclose(g, sum(per_fold) / 5, rel_tol=1e-12) for g in got)


def test_submission_file(spark, sf001, tmp_path):
    import os
    df = modeling.outcome_submission(spark, sf001, run_name="unit-run", folder=str(tmp_path))
    rows = df.collect()
    keys = [r["NPLV"] for r in rows]
    assert keys == sorted(keys) and all(math.isfinite(r["TST"]) and math.isfinite(r["C"]) for r in rows)
    path = os.path.join(tmp_path, "unit-run.csv")
    lines = open(path, encoding="utf-8").read().splitlines()
    assert lines[0] == "NPLV,TST,C" and all(line.split(",")[0].isdigit() for line in lines[1:])
    with pytest.raises(ValueError):
        modeling.outcome_submission(spark, sf001, run_name="   ")
    with pytest.raises(ValueError):
        modeling.outcome_submission(spark, sf001)


FOLDS_IN_NEW_PROCESS = """
import sys
from meltline.jobs import modeling
from meltline.session import build_session, list_files, work_dir
spark = build_session("local[4]", **{"spark.sql.shuffle.partitions": "4", "spark.checkpoint.dir": sys.argv[2]})
print(sorted(map(tuple, modeling.outcome_cross_validation(spark, sys.argv[1]).collect())))
print(list_files(spark, work_dir(spark, "cv")))
"""


def test_second_process_reuses_finished_folds(sf001, tmp_path):
    import subprocess
    import sys
    run = [sys.executable, "-c", FOLDS_IN_NEW_PROCESS, sf001, str(tmp_path)]
    first, second = [subprocess.run(run, capture_output=True, text=True, check=True).stdout for _ in range(2)]
    assert "fold=4" in first and first == second  # the same scores from the same files, none written anew


def test_extended_matrix_and_model(spark, sf001):
    ext = batch.extended_train_feature_matrix(spark, sf001)
    base = batch.train_feature_matrix(spark, sf001)
    assert ext.columns[:90] == base.columns and len(ext.columns) == 106
    assert ext.count() == base.count()
    cv = modeling.extended_cross_validation(spark, sf001).collect()
    assert sum(r["heats"] for r in cv) == base.count() and all(0 <= r["hit_rate"] <= 1 for r in cv)
    preds = modeling.extended_predict_test_heats(spark, sf001).collect()
    assert len(preds) == batch.test_feature_matrix(spark, sf001).count()
    assert all(math.isfinite(r["TST_pred"]) and math.isfinite(r["C_pred"]) for r in preds)


def test_fold_predictions_ignore_their_own_labels(spark, sf001):
    import os
    from meltline.models.validation import run_folds
    from meltline.session import work_dir
    tr = modeling.training(spark, sf001)
    def preds(df):
        return sorted((r["NPLV"], round(r["TST_pred"], 9), round(r["C_pred"], 12)) for r in df.collect())

    base = preds(modeling.out_of_fold_predictions(spark, sf001).where("fold = 0"))
    m = tr.matrix.join(tr.folds, "NPLV")
    changed = m.withColumn("TST", F.when(F.col("fold") == 0, F.lit(9999.0)).otherwise(F.col("TST"))) \
               .withColumn("C", F.when(F.col("fold") == 0, F.lit(-1.0)).otherwise(F.col("C"))).drop("fold")
    run = run_folds(changed, tr.folds, tr.features, tr.categorical, work_dir(spark, "cv-changed-labels"),
                    modeling.DEFAULT_PARAMS)
    again = preds(run.predictions(spark).where("fold = 0"))
    assert again and again == base
    assert os.path.basename(run.run_dir) == "cv-changed-labels"
