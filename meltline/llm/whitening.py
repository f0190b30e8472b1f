"""Whitening embeddings with principal components from Golub-Kahan-Lanczos bidiagonalisation.

The centred vectors are the rows of a matrix X that stays distributed. Each step multiplies X by a right vector, makes the
result orthogonal to all earlier left vectors, and multiplies its transpose by that. In the two bases X is a small
bidiagonal matrix, whose singular values and vectors give the deviations and the components. A left vector has an entry
for each row of X, so it is never gathered: it is known by the combination of X's columns that gives it, and one pass over
the rows yields all sums of a step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meltline.llm.slices import rows_of
from meltline.llm.tables import read_corpus_table, stored

COMPONENTS = 8
SCALE, SHIFT = 1024, 100_000  # entries become whole numbers, so that sums are exact in any order
LARGEST = (1 << 31) / SCALE - SHIFT  # larger entries are as unusable as infinite ones
TOLERANCE = 1e-13
ZERO = 1e-11  # of the whole deviation; less is rounding
SEED = 11

_BLOCKS = "ids array<long>, entries binary"


def usable(vectors: DataFrame) -> DataFrame:
    """Rows (``vec_id``, ``vector``) whose entries are all finite and that have the most common length."""
    fine = vectors.where(F.col("vector").isNotNull() & F.forall(
        "vector", lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < LARGEST), F.lit(False))))
    lengths = fine.groupBy(F.size("vector").alias("length")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return fine.where(F.size("vector") == (common["length"] if common else 0)).where(F.size("vector") > 0)


def _whole_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            entries = np.floor(batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(float) * SCALE) + SHIFT
            yield pa.RecordBatch.from_arrays([pa.array([batch.column("vec_id").to_pylist()], pa.list_(pa.int64())),
                                              pa.array([entries.astype("<i4").tobytes()], pa.binary())], ["ids", "entries"])


class Rows(NamedTuple):
    """All usable vectors in stored blocks, their number, and the sums of their entries."""

    blocks: DataFrame
    n: int
    sums: np.ndarray

    @classmethod
    def of(cls, vectors: DataFrame) -> Rows:
        blocks = stored(usable(vectors).mapInArrow(_whole_numbers, _BLOCKS), "vectors")

        def summed(rows: Iterator[dict]) -> np.ndarray | None:
            parts = [np.append(len(row["ids"]), _entries(row).sum(axis=0, dtype=np.int64)) for row in rows]
            return np.sum(parts, axis=0) if parts else None

        totals = _totals(blocks, summed, "long")
        return cls(blocks, int(totals[0]) if len(totals) else 0, totals[1:])

    def centred(self) -> Callable[[dict], np.ndarray]:
        """A function from a stored row to its vectors less the mean, whose whole part is taken off exactly."""
        whole, rest = np.divmod(self.sums, self.n)
        part = rest / self.n
        return lambda row: _entries(row) - whole - part


def _entries(row: dict) -> np.ndarray:
    return np.frombuffer(row["entries"].as_py(), "<i4").reshape(len(row["ids"]), -1).astype(np.int64)


def _totals(blocks: DataFrame, sums: Callable[[Iterator[dict]], np.ndarray | None], kind: str = "double") -> np.ndarray:
    """Add up the array that ``sums`` makes of each partition's rows, place by place."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = sums(rows_of(batches))
        if found is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(found), dtype=np.int32)), pa.array(found)], ["place", "value"])

    rows = blocks.mapInArrow(partial, f"place int, value {kind}").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    return rows.column("value").to_numpy()[np.argsort(rows.column("place").to_numpy())]


class Components(NamedTuple):
    """Unit vectors in rows by falling variance, their variances, and the variance of all dimensions together."""

    vectors: np.ndarray
    variances: np.ndarray
    total: float


def _orthogonal(vector: np.ndarray, basis: list[np.ndarray]) -> np.ndarray:
    for _ in range(2 if basis else 0):
        vector = vector - np.array(basis).T @ (np.array(basis) @ vector)
    return vector


def principal_components(rows: Rows, count: int = COMPONENTS) -> Components:
    """The leading eigenvectors of the covariance, to double precision; those without variance are left out.

    Steps end when the wanted components no longer change, at the latest when there is one for each dimension.
    """
    size, centred = len(rows.sums), rows.centred()

    def product(combination: np.ndarray) -> np.ndarray:
        """The variance of everything, then the squared length of X times the argument, then X's transpose times that."""

        def sums(blocks: Iterator[dict]) -> np.ndarray | None:
            parts = [np.concatenate(([np.vdot(x, x), (image := x @ combination) @ image], image @ x))
                     for x in map(centred, blocks)]
            return np.sum(parts, axis=0) if parts else None

        return _totals(rows.blocks, sums)

    rng = np.random.default_rng(SEED)
    right: list[np.ndarray] = []
    left = np.zeros((0, size))  # combinations of columns
    images = np.zeros((0, size))  # products of the transpose with the left vectors
    small = np.zeros((size, size))
    link, broken, found = 0.0, False, Components(np.zeros((0, size)), np.zeros(0), 0.0)
    direction = rng.standard_normal(size)
    for step in range(size):
        right.append(direction / np.linalg.norm(direction))
        combination = right[-1].copy()
        if step:
            small[step - 1, step] = link
            combination -= link * left[-1]
        for _ in range(3):
            total, squared, *image = product(combination)
            overlaps = left @ image
            rest = squared - overlaps @ overlaps
            small[:step, step] += overlaps
            combination -= overlaps @ left
            if rest > squared / 2 or squared <= ZERO ** 2 * total:
                break  # otherwise too much was taken off for exact digits
        length = np.sqrt(max(0.0, rest))
        if length <= ZERO * np.sqrt(total):
            length, combination, image, overlaps = 0.0, np.zeros(size), np.zeros(size), np.zeros(step)
        small[step, step] = length
        left = np.vstack((left, combination / (length or 1.0)))
        images = np.vstack((images, (image - overlaps @ images) / (length or 1.0)))
        direction = _orthogonal(images[-1], right)
        link = np.linalg.norm(direction)
        outer, deviations, inner = np.linalg.svd(small[:step + 1, :step + 1])
        found = Components(inner[:count] @ np.array(right), deviations[:count] ** 2 / rows.n, total / rows.n)
        if link <= ZERO * np.sqrt(total):
            link, broken = 0.0, True  # what is left has to be searched from a new direction
            while step + 1 < size and np.linalg.norm(direction) < 1e-3:
                direction = _orthogonal(rng.standard_normal(size), right)
        elif not broken and step + 1 >= count and (link * np.abs(outer[-1, :count]) <= TOLERANCE * deviations[0]).all():
            break
    real = found.variances > ZERO * found.total
    return Components(found.vectors[real], found.variances[real], found.total)


def _deviations(row: dict, n: int, sums: np.ndarray) -> pa.Array:
    """Per vector the sum of ``(n * x - sum) ** 2`` over its entries, exactly."""
    apart = n * _entries(row) - sums
    if np.abs(apart).max() < np.sqrt((1 << 62) / len(sums)):
        return pa.array((apart * apart).sum(axis=1)).cast(pa.decimal128(38))
    return pa.array([int(x) for x in (apart.astype(object) ** 2).sum(axis=1)], pa.decimal128(38))


_WHITENED = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, "
             "identity_error double")


def whiten(vectors: DataFrame, count: int = COMPONENTS, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Every usable vector's coordinates along the first ``count`` components, each with variance one.

    ``explained`` is the component's share of the whole variance, ``deviation`` the vector's squared distance from the
    mean times n squared, and ``identity_error`` how far the covariance of all coordinates is from the identity at most.
    Rows are left out whose vector is null, has null, non-finite or huge entries, or another length than most. Repeated
    rows each count. An empty table and equal vectors have no components, so the result is empty.
    """
    spark = vectors.sparkSession
    rows = Rows.of(vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector")))
    if not rows.n:
        return spark.createDataFrame([], _WHITENED)
    found, centred = principal_components(rows, count), rows.centred()
    if not len(found.variances):
        return spark.createDataFrame([], _WHITENED)
    scaled = (found.vectors / np.sqrt(found.variances)[:, None]).T
    k = scaled.shape[1]

    def products(blocks: Iterator[dict]) -> np.ndarray | None:
        parts = [np.concatenate(((w := centred(block) @ scaled).sum(axis=0), (w.T @ w).reshape(-1))) for block in blocks]
        return np.sum(parts, axis=0) if parts else None

    sums = _totals(rows.blocks, products) / rows.n
    error = float(np.abs(sums[k:].reshape(k, k) - np.outer(sums[:k], sums[:k]) - np.eye(k)).max())
    shares, n, entry_sums = found.variances / found.total, rows.n, rows.sums

    def coordinates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            which = pa.array(np.repeat(np.arange(len(row["ids"])), k))
            each = len(row["ids"])
            yield pa.RecordBatch.from_arrays(
                [row["ids"].values.take(which), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), each)),
                 pa.array(np.full(each * k, n)), _deviations(row, n, entry_sums).take(which),
                 pa.array((centred(row) @ scaled).reshape(-1)), pa.array(np.tile(shares, each)),
                 pa.array(np.full(each * k, error))], [part.split()[0] for part in _WHITENED.split(", ")])

    return rows.blocks.mapInArrow(coordinates, _WHITENED)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings in whitened coordinates. ``deviation`` is null where it exceeds 64 bits."""
    return whiten(read_corpus_table(spark, data_dir, "embeddings")).withColumn("deviation", F.col("deviation").try_cast("long"))
