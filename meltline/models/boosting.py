"""Boosted regression trees that many models grow together, one pass over the rows for each level of their trees.

Searching for settings means fitting dozens of small variations on overlapping rows. Grown one by one, each would scan the
matrix again for every tree. Here all models share the scans: the rows lie in stored blocks with their features cut into
bins, every task adds up label sums per model, node and bin, and only those sums are shuffled. A model can grow further
at any time, as the next tree always fits what the earlier ones leave over. So a search can drop poor settings after a few
trees and go on with good ones, and a longer fit costs only its additional trees.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meltline.config import KEY, TARGETS
from meltline.session import materialize

BINS = 32
STORE_EVERY = 10  # rounds after which predictions are stored, so that tasks apply only the latest trees
NO_SPLIT = BINS  # every value lies at or below this bin, so all rows go left


class Settings(NamedTuple):
    """What a search may vary. ``top`` limits a model to the best-ranked features."""

    depth: int = 3
    rate: float = 0.1
    leaf: int = 1
    top: int = 84

    def label(self, rounds: int) -> str:
        return f"trees={rounds},depth={self.depth},rate={self.rate},min_leaf={self.leaf},features={self.top}"


class Tree(NamedTuple):
    """A complete tree: feature and last bin going left of each inner node, and the value of each leaf."""

    features: np.ndarray
    bins: np.ndarray
    values: np.ndarray

    def nodes(self, bins: np.ndarray, levels: int) -> np.ndarray:
        """Where each row (a column of ``bins``) stands after some levels, counted from the left."""
        node = np.zeros(bins.shape[1], np.int64)
        for level in range(levels):
            at = node + (1 << level) - 1
            node = 2 * node + (bins[self.features[at], np.arange(len(node))] > self.bins[at])
        return node


@dataclass
class Member:
    """One growing model: its target and encoding, the folds it is not trained on, and the one it is measured on."""

    target: int
    encoding: int
    left_out: frozenset[int]
    measured: int | None
    settings: Settings
    features: np.ndarray  # the numbers of those it may use, ascending
    base: float = 0.0
    trees: list[Tree] = field(default_factory=list)
    squared: list[float] = field(default_factory=list)  # mean squared error in the measured fold, by number of trees
    absolute: list[float] = field(default_factory=list)
    stored: int = 0  # trees that the stored predictions hold
    slot: int = -1  # its place among them

    def latest(self) -> Member:
        """What tasks need: the place of the stored predictions and the trees since."""
        return replace(self, trees=self.trees[self.stored:], squared=[], absolute=[])

    def best(self) -> tuple[float, int]:
        """The lowest mean squared error and the number of trees that gave it first."""
        return min((error, rounds) for rounds, error in enumerate(self.squared))


class Encoding(NamedTuple):
    """How features become bins, learned from the training rows of one fit.

    A number's bin is its place among ascending edges, a category's that of its code in code-point order. The first bin is
    for NULL numbers, the last also for NULL and unseen categories.
    """

    edges: dict[str, list[float]]
    labels: dict[str, list[str]]

    @classmethod
    def learned(cls, rows: DataFrame, features: list[str], categorical: list[str],
                left_out: list[frozenset[int]]) -> list[Encoding]:
        """One encoding for each set of folds to leave out, all in one pass."""
        own = F.array_compact(F.array(*[F.when(~F.col("fold").isin(*out) if out else F.lit(True), k)
                                        for k, out in enumerate(left_out)]))
        shares, numeric = [k / (BINS - 1) for k in range(1, BINS - 1)], [f for f in features if f not in categorical]
        found = rows.select(F.explode(own).alias("_encoding"), *features).groupBy("_encoding").agg(
            *[F.percentile_approx(F.col(f).cast("double"), shares, 2000).alias(f) for f in numeric],
            *[F.array_sort(F.collect_set(f)).alias(f) for f in categorical])
        learned = {r["_encoding"]: r for r in found.collect()}
        empty = dict.fromkeys(features)
        return [cls({f: learned.get(k, empty)[f] or [] for f in numeric}, {f: learned.get(k, empty)[f] or [] for f in categorical})
                for k in range(len(left_out))]

    def binned(self, columns: dict[str, pa.Array], features: list[str]) -> np.ndarray:
        """Bins (features x rows) of columns by name."""
        out = []
        for f in features:
            if f in self.labels:
                n = len(self.labels[f])
                code = pc.fill_null(pc.index_in(columns[f], pa.array(self.labels[f], pa.string())), n).to_numpy(zero_copy_only=False)
                out.append(code if n < BINS else code * (BINS - 1) // n)
            else:
                values = columns[f].cast(pa.float64()).to_numpy(zero_copy_only=False)
                out.append(np.where(np.isnan(values), 0, 1 + np.searchsorted(self.edges[f], values)))
        return np.array(out, np.uint8).reshape(len(features), -1)


_BLOCKS = "keys array<long>, folds binary, labels binary, bins binary, predictions binary"
_NAMES = [part.split()[0] for part in _BLOCKS.split(", ")]
_SUMS = "member int, task int, sums binary, errors array<double>"
_SPLITS = "member int, node int, feature int, bin int, below double, above double, errors array<double>"


class Block(NamedTuple):
    """Some rows: their folds, labels (targets x rows), bins (encodings x features x rows) and stored predictions."""

    folds: np.ndarray
    labels: np.ndarray
    bins: np.ndarray
    predictions: np.ndarray

    @classmethod
    def read(cls, batch: pa.RecordBatch, i: int) -> Block:
        raw = {name: batch.column(name)[i].as_py() for name in _NAMES[1:]}
        folds = np.frombuffer(raw["folds"], np.int8)
        labels = np.frombuffer(raw["labels"]).reshape(-1, len(folds))
        return cls(folds, labels, np.frombuffer(raw["bins"], np.uint8), np.frombuffer(raw["predictions"]).reshape(-1, len(folds)))

    def prediction(self, member: Member, bins: np.ndarray) -> np.ndarray:
        out = self.predictions[member.slot].copy() if member.slot >= 0 else np.full(len(self.folds), member.base)
        for tree in member.trees:
            out += tree.values[tree.nodes(bins, member.settings.depth)]
        return out


class Matrix:
    """The feature matrix in binned blocks, for one or more encodings, and the models that grow on it."""

    def __init__(self, rows: DataFrame, features: list[str], categorical: list[str], left_out: list[frozenset[int]]):
        """``rows`` have a fold, the targets and the features; encoding k is learned without the folds ``left_out[k]``."""

        self.features, self.kept = features, []
        self.encodings = encodings = Encoding.learned(rows, features, categorical, left_out)

        def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    columns = dict(zip(batch.schema.names, batch.columns, strict=True))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([columns[KEY].to_pylist()], pa.list_(pa.int64())), *[pa.array([x.tobytes()]) for x in (
                            columns["fold"].to_numpy(zero_copy_only=False).astype(np.int8),
                            np.array([columns[t].to_numpy(zero_copy_only=False) for t in TARGETS], float),
                            np.array([e.binned(columns, features) for e in encodings]), np.zeros(0))]], _NAMES)

        self.blocks = materialize(rows.select(KEY, "fold", *TARGETS, *features).mapInArrow(packed, _BLOCKS))
        self.sums = {r["fold"]: r for r in rows.groupBy("fold").agg(
            F.count("*").alias("n"), *[F.sum(t).alias(t) for t in TARGETS]).collect()}

    def member(self, target: int, encoding: int, left_out: frozenset[int], measured: int | None, settings: Settings,
               ranked: list[int] | None = None) -> Member:
        """A model without trees, which predicts its training rows' mean."""
        used = np.array(sorted((ranked or list(range(len(self.features))))[:settings.top]))
        own = [self.sums[f] for f in sorted(self.sums) if f not in left_out]
        base = sum(r[TARGETS[target]] for r in own) / max(1, sum(r["n"] for r in own))
        return Member(target, encoding, left_out, measured, settings, used, base)

    def rows_in(self, left_out: frozenset[int]) -> int:
        return sum(r["n"] for f, r in self.sums.items() if f not in left_out)

    def _pass(self, members: list[Member], growing: list[Tree | None], level: int) -> list[dict]:
        """The best split of every node on one level of all growing trees, with the errors before this round."""
        bins_of, members = _bins_of(len(self.features)), [m.latest() for m in members]

        def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals: dict[int, np.ndarray] = {}
            errors = np.zeros((len(members), 3))
            for batch in batches:
                for i in range(batch.num_rows):
                    block = Block.read(batch, i)
                    for m, (member, tree) in enumerate(zip(members, growing, strict=True)):
                        bins = bins_of(block, member.encoding)
                        off = block.labels[member.target] - block.prediction(member, bins)
                        if not level:
                            measured = off[block.folds == member.measured] if member.measured is not None else off[:0]
                            errors[m] += len(measured), measured @ measured, np.abs(measured).sum()
                        if tree is None:
                            continue
                        own = np.flatnonzero(~np.isin(block.folds, list(member.left_out)))
                        node = tree.nodes(bins[:, own], level)
                        used = member.features
                        cell = (node * len(used) + np.arange(len(used))[:, None]) * BINS + bins[used][:, own]
                        size = (1 << level) * len(used) * BINS
                        part = np.array([np.bincount(cell.reshape(-1), minlength=size),
                                         np.bincount(cell.reshape(-1), np.tile(off[own], len(used)), size)])
                        totals[m] = totals[m] + part if m in totals else part
            task = TaskContext.get().partitionId()
            for m in range(len(members)):
                if m in totals or errors[m, 0]:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([m], pa.int32()), pa.array([task], pa.int32()),
                         pa.array([totals[m].tobytes() if m in totals else None], pa.binary()), pa.array([errors[m]])],
                        [part.split()[0] for part in _SUMS.split(", ")])

        def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held: dict[int, list] = {}
            for batch in batches:  # in order of task, so that sums don't depend on which one ends first
                for m, _, sums, errors in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                    sums, errors = np.frombuffer(sums or b""), np.array(errors)
                    held[m] = [held[m][0] + sums, held[m][1] + errors] if m in held else [sums, errors]
            for m, (sums, errors) in held.items():
                member = members[m]
                found = _best_splits(sums, level, member.features, member.settings) if len(sums) else [(0, 0, 0, 0.0, 0.0)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([m] * len(found), pa.int32()), *[pa.array([f[i] for f in found], pa.int32()) for i in range(3)],
                     *[pa.array([f[i] for f in found], pa.float64()) for i in (3, 4)], pa.array([errors] * len(found))],
                    [part.split()[0] for part in _SPLITS.split(", ")])

        return (self.blocks.mapInArrow(summed, _SUMS).repartition("member").sortWithinPartitions("member", "task")
                .mapInArrow(chosen, _SPLITS).toArrow().to_pylist())

    def measure(self, members: list[Member]) -> None:
        """Add the errors of the models as they are now."""
        self._note(members, self._pass(members, [None] * len(members), 0))

    @staticmethod
    def _note(members: list[Member], rows: list[dict]) -> None:
        for m, (n, squared, absolute) in {r["member"]: r["errors"] for r in rows}.items():
            if n and len(members[m].squared) == len(members[m].trees):
                members[m].squared.append(squared / n)
                members[m].absolute.append(absolute / n)

    def grow(self, members: list[Member], rounds: int) -> None:
        """Add ``rounds`` trees to every model."""
        for _ in range(rounds):
            growing = [Tree(np.zeros((1 << m.settings.depth) - 1, np.int64), np.full((1 << m.settings.depth) - 1, NO_SPLIT),
                            np.zeros(1 << m.settings.depth)) for m in members]
            for level in range(max((m.settings.depth for m in members), default=0)):
                trees = [t if m.settings.depth > level else None for m, t in zip(members, growing, strict=True)]
                own = [i for i, t in enumerate(trees) if t is not None]
                rows = self._pass([members[i] for i in own], [trees[i] for i in own], level)
                if not level:
                    self._note(members, rows)
                for r in rows:
                    member, tree = members[own[r["member"]]], growing[own[r["member"]]]
                    at = r["node"] + (1 << level) - 1
                    tree.features[at], tree.bins[at] = r["feature"], r["bin"]
                    if level + 1 == member.settings.depth:
                        tree.values[2 * r["node"]:2 * r["node"] + 2] = (
                            member.settings.rate * r["below"], member.settings.rate * r["above"])
            for member, tree in zip(members, growing, strict=True):
                member.trees.append(tree)
            if max(len(m.trees) - m.stored for m in members) >= STORE_EVERY:
                self.store()

    def keep(self, members: list[Member]) -> list[Member]:
        """From now on only these models grow or are measured."""
        self.kept = members
        return members

    def store(self) -> None:
        """Store the predictions of all kept models with the rows."""
        bins_of, members = _bins_of(len(self.features)), [m.latest() for m in self.kept]

        def updated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values = []
                for i in range(batch.num_rows):
                    block = Block.read(batch, i)
                    values.append(np.array([block.prediction(m, bins_of(block, m.encoding)) for m in members]).tobytes())
                yield batch.set_column(4, "predictions", pa.array(values, pa.binary()))

        self.blocks = materialize(self.blocks.mapInArrow(updated, _BLOCKS))
        for slot, member in enumerate(self.kept):
            member.slot, member.stored = slot, len(member.trees)


def _bins_of(width: int):
    """A function from a block and an encoding's number to the bins, free of the session's objects."""
    return lambda block, encoding: block.bins.reshape(-1, width, len(block.folds))[encoding]


def _best_splits(sums: np.ndarray, level: int, features: np.ndarray, settings: Settings) -> list[tuple]:
    """Per node its number, feature, last bin on the left, and the mean label on both sides."""
    counts, totals = np.cumsum(sums.reshape(2, 1 << level, len(features), BINS), axis=3)
    n, total = counts[:, :1, -1:], totals[:, :1, -1:]
    right, rest = n - counts, total - totals
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = totals ** 2 / counts + rest ** 2 / right - total ** 2 / n
    gain[(counts < settings.leaf) | (right < settings.leaf) | ~np.isfinite(gain)] = 0
    out = []
    for node, best in enumerate(gain.reshape(1 << level, -1).argmax(axis=1).tolist()):
        f, b = divmod(best, BINS)
        if gain[node, f, b] > 1e-12 * max(1.0, abs(total[node, 0, 0])):
            out.append((node, int(features[f]), b, totals[node, f, b] / counts[node, f, b], rest[node, f, b] / right[node, f, b]))
        elif n[node, 0, 0]:
            mean = total[node, 0, 0] / n[node, 0, 0]
            out.append((node, 0, NO_SPLIT, mean, mean))
    return out


def ranked_features(member: Member, matrix: Matrix) -> list[int]:
    """Features by how often a model's trees split on them, splits near the root counting more; then by number."""
    weight = np.zeros(len(matrix.features))
    for tree in member.trees:
        for at, (f, b) in enumerate(zip(tree.features, tree.bins, strict=True)):
            if b != NO_SPLIT:
                weight[f] += 1 / (1 << (at + 1).bit_length() - 1)
    return sorted(range(len(weight)), key=lambda f: (-weight[f], f))


class FittedTrees(NamedTuple):
    """A finished model of one target, which a later session can load."""

    target: str
    features: list[str]
    encoding: Encoding
    base: float
    depth: int
    trees: list[Tree]

    @classmethod
    def of(cls, member: Member, matrix: Matrix) -> FittedTrees:
        return cls(TARGETS[member.target], matrix.features, matrix.encodings[member.encoding], member.base,
                   member.settings.depth, member.trees)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``<target>_pred``."""
        encoding, features, base, depth, trees = self.encoding, self.features, self.base, self.depth, self.trees

        @F.arrow_udf("double")
        def predicted(rows: pa.Array) -> pa.Array:
            bins = encoding.binned(dict(zip(features, rows.flatten(), strict=True)), features)
            return pa.array(base + sum((t.values[t.nodes(bins, depth)] for t in trees), np.zeros(len(rows))))

        return df.withColumn(f"{self.target}_pred", predicted(F.struct(*features)))

    def save(self, spark: SparkSession, path: str) -> None:
        text = json.dumps(self._asdict() | {"encoding": self.encoding, "trees": [[x.tolist() for x in t] for t in self.trees]})
        spark.createDataFrame([(text,)], "model string").coalesce(1).write.mode("overwrite").text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FittedTrees:
        parts = json.loads(spark.read.text(path).first()[0])
        return cls(**parts | {"encoding": Encoding(*parts["encoding"]), "trees": [Tree(*map(np.array, t)) for t in parts["trees"]]})
