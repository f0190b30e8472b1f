"""Explaining predictions: how much every feature raised or lowered each of them.

A feature's contribution is its Shapley value: the change in the prediction when its value becomes known, averaged over all
orders in which the values can become known. Where a tree asks for an unknown value, both branches count, by their
shares of the training rows. A leaf then depends on the few features along its path only, so its part of every
contribution has a closed form and no order is ever tried out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meltline.config import KEY
from meltline.models.regressors import FEATURES_COL, OutcomeModel


class Condition(NamedTuple):
    """The values of one feature that lead to a leaf, and the share of training rows that went the same way."""

    above: float = -math.inf
    up_to: float = math.inf
    codes: tuple[float, ...] | None = None  # of a categorical feature
    share: float = 1.0

    def holds(self, values: np.ndarray) -> np.ndarray:
        if self.codes is not None:
            return np.isin(values, self.codes).astype(float)
        values = np.where(np.isnan(values), np.inf, values)  # NaN goes right at every split
        return ((values > self.above) & (values <= self.up_to)).astype(float)


class Leaf(NamedTuple):
    value: float
    path: dict[int, Condition]  # by the feature's number


def _below(node: Any, weight: float, path: dict[int, Condition]) -> Iterator[Leaf]:
    if node.getClass().getSimpleName() == "LeafNode":
        yield Leaf(weight * node.prediction(), path)
        return
    split, rows = node.split(), node.impurityStats().count()
    feature = split.featureIndex()
    old = path.get(feature, Condition())
    for left, child in ((True, node.leftChild()), (False, node.rightChild())):
        if split.getClass().getSimpleName() == "CategoricalSplit":
            codes = tuple(split.leftCategories() if left else split.rightCategories())
            new = old._replace(codes=codes if old.codes is None else tuple(c for c in codes if c in old.codes))
        elif left:
            new = old._replace(up_to=min(old.up_to, split.threshold()))
        else:
            new = old._replace(above=max(old.above, split.threshold()))
        share = old.share * child.impurityStats().count() / rows
        yield from _below(child, weight, path | {feature: new._replace(share=share)})


def leaves(model: GBTRegressionModel) -> list[Leaf]:
    """All leaves of a model's trees, their values weighted as the model adds them up."""
    return [leaf for tree, weight in zip(model.trees, model.treeWeights, strict=True)
            for leaf in _below(tree._call_java("rootNode"), weight, {})]


def base_value(found: list[Leaf]) -> float:
    """The prediction when no value is known: the mean over the training rows."""
    return sum(leaf.value * math.prod(c.share for c in leaf.path.values()) for leaf in found)


def contributions(found: list[Leaf], rows: np.ndarray) -> np.ndarray:
    """The Shapley value of every feature (column) for every row."""
    out = np.zeros(rows.shape)
    for leaf in found:
        known = {f: c.holds(rows[:, f]) for f, c in leaf.path.items()}
        n = len(known)
        for feature, condition in leaf.path.items():
            reached = [np.ones(len(rows))]  # by number of other values known, summed over all choices of them
            for other in known.keys() - {feature}:
                without = [r * leaf.path[other].share for r in reached] + [0.0]
                reached = [w + r for w, r in zip(without, [0.0, *(r * known[other] for r in reached)], strict=True)]
            mean = sum(r / (n * math.comb(n - 1, size)) for size, r in enumerate(reached))
            out[:, feature] += leaf.value * (known[feature] - condition.share) * mean
    return out


def _explained(found: list[Leaf], features: Column) -> Column:
    @F.arrow_udf("array<double>")
    def explained(values: pa.Array) -> pa.Array:
        table = np.array(values.to_pylist(), float).reshape(len(values), -1)
        return pa.array(list(contributions(found, table)), pa.list_(pa.float64()))

    return explained(features)


def explain(model: OutcomeModel, rows: DataFrame) -> DataFrame:
    """One row per target, row of ``rows`` (by NPLV and ``row``) and feature, with its contribution.

    ``base`` and a row's contributions add up to its ``prediction``.
    """
    prepared = model.prep.transform(rows)
    names = F.array(*[F.lit(f) for f in model.features])
    parts = None
    for target, trees in model.models.items():
        found = leaves(trees)
        part = trees.transform(prepared).select(
            KEY, "row", F.col(f"{target}_pred").alias("prediction"),
            F.posexplode(_explained(found, vector_to_array(FEATURES_COL))).alias("_feature", "contribution")).select(
            F.lit(target).alias("target"), KEY, "row", names[F.col("_feature")].alias("feature"),
            F.lit(base_value(found)).alias("base"), "contribution", "prediction")
        parts = part if parts is None else parts.unionByName(part)
    return parts
