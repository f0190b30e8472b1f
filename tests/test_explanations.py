"""Contributions of features to predictions, against every order of a few features. All rows are made up for the tests."""

import math
from itertools import permutations

import pytest

from meltline.jobs import modeling
from meltline.models.explanations import explain
from meltline.models.regressors import BoostParams, fit_outcome_model

FEATURES = ["a", "b", "kind"]


def walked(node, values, known):
    """A tree's prediction when only some values are known."""
    if node.getClass().getSimpleName() == "LeafNode":
        return node.prediction()
    split, children = node.split(), (node.leftChild(), node.rightChild())
    if split.featureIndex() in known:
        value = values[split.featureIndex()]
        left = (value in list(split.leftCategories()) if split.getClass().getSimpleName() == "CategoricalSplit"
                else value <= split.threshold())
        return walked(children[0 if left else 1], values, known)
    sizes = [c.impurityStats().count() for c in children]
    return sum(n * walked(c, values, known) for n, c in zip(sizes, children, strict=True)) / sum(sizes)


def test_contributions_equal_the_mean_over_all_orders(spark):
    train = spark.createDataFrame(
        [(i, float(i % 7), float(i * i % 11) if i % 5 else None, "xyz"[i % 3], float(i % 7 * (i * i % 11) + 20 * (i % 3 == 1)))
         for i in range(60)], "NPLV long, a double, b double, kind string, TST double")
    model = fit_outcome_model(train, FEATURES, ["kind"], ("TST",), BoostParams(max_iter=4))
    asked = spark.createDataFrame([(1, 1, 3.0, 9.0, "y"), (2, 1, 6.0, None, "new"), (2, 2, 0.0, 2.0, None)],
                                  "NPLV long, row int, a double, b double, kind string")
    got = {(r["NPLV"], r["row"], r["feature"]): r for r in explain(model, asked).collect()}
    assert len(got) == 9
    gbt, orders = model.models["TST"], list(permutations(range(3)))

    def value(values, known):
        return sum(w * walked(t._call_java("rootNode"), values, known) for t, w in zip(gbt.trees, gbt.treeWeights, strict=True))

    for r in gbt.transform(model.prep.transform(asked)).collect():
        values = r["_features"].toArray().tolist()
        for i, feature in enumerate(FEATURES):
            want = sum(value(values, {*o[:o.index(i) + 1]}) - value(values, {*o[:o.index(i)]}) for o in orders) / len(orders)
            row = got[r["NPLV"], r["row"], feature]
            assert row["contribution"] == pytest.approx(want, abs=1e-9)
            assert row["base"] == pytest.approx(value(values, set())) and row["prediction"] == r["TST_pred"]


def test_contributions_of_test_heats_add_up(spark, sf001):
    rows = modeling.prediction_explanations(spark, sf001).collect()
    by_row = {}
    for r in rows:
        by_row.setdefault((r["target"], r["NPLV"], r["row"]), []).append(r)
    assert by_row and all(len({r["feature"] for r in part}) == len(part) == 84 for part in by_row.values())
    for part in by_row.values():
        assert math.isclose(part[0]["base"] + sum(r["contribution"] for r in part), part[0]["prediction"], rel_tol=1e-9)
    used = {(r["target"], r["feature"]) for r in modeling.feature_importances(spark, sf001).collect() if r["importance"]}
    assert {(r["target"], r["feature"]) for r in rows if r["contribution"]} <= used
    assert len({(t, h) for t, h, _ in by_row}) == 2 * len(
        {r["NPLV"] for r in modeling.predict_test_heats(spark, sf001).collect()})
