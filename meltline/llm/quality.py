"""Quality scores from supervised subword embeddings.

Every word, every run of three or four bytes of it and every pair of neighbouring words has a learned vector, found
by hashing. A document is the average of the vectors of all these features, and a softmax layer turns that average into the odds of good quality.
Vectors and layer are trained together by stochastic gradient descent on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meltline.llm.tables import id_and_text, read_corpus_table, split_runs, text_slices

BUCKETS = 1 << 18
DIMENSIONS = 12
GRAMS = (3, 4)
SAMPLE_ROWS = 6_000  # labelled documents that are learned from, at most
SAMPLE_CHARS = 20_000  # labelled documents longer than this are scored but not learned from
EPOCHS = 6
RATE = 0.5
SEED = 7

_SAME = np.arange(256, dtype=np.uint8)
_NO_SPACE = np.ones(256, bool)
_NO_SPACE[9:14] = _NO_SPACE[32] = False


def word_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all features of every word in order, and how many each word has."""
    if not len(words):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    whole = pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False)
    offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + len(words) + 1].astype(np.int64)
    sizes = np.diff(offsets) + 2  # with a mark before and after each word
    ends = np.cumsum(sizes)
    data = np.ones(ends[-1], np.uint64)
    inner = np.ones(ends[-1], bool)
    inner[ends - 1] = inner[ends - sizes] = False
    data[inner] = np.frombuffer(words.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    owner = np.repeat(np.arange(len(words)), sizes)
    owners, values = [np.arange(len(words))], [whole]
    for gram in GRAMS:
        if len(data) < gram:
            continue
        n = len(data) - gram + 1
        value = np.full(n, gram, np.uint64)
        for k in range(gram):
            value = value * np.uint64(0x100000001B3) + data[k:k + n]
        own = owner[:n] == owner[gram - 1:]
        owners.append(owner[:n][own])
        values.append((value * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(20))[own])
    owners, values = np.concatenate(owners), np.concatenate(values)
    order = np.argsort(owners, kind="stable")
    return (values[order] % np.uint64(BUCKETS)).astype(np.int64), np.bincount(owners, minlength=len(words))


def pair_features(words: pa.Array, codes: np.ndarray) -> np.ndarray:
    """The bucket of each word and the one before it. All repeated words share one, whatever the word.

    ``codes`` number the words in ``words``. The first word is paired with the last; callers leave it out.
    """
    if not len(codes):
        return np.zeros(0, np.int64)
    values = pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False)[codes]
    before = np.roll(values, 1)
    pairs = (before * np.uint64(0x9E3779B97F4A7C15) ^ values) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(20)
    return np.where(before == values, np.uint64(1), pairs % np.uint64(BUCKETS)).astype(np.int64)


class Embeddings(NamedTuple):
    """Feature vectors, and the softmax layer for quality 0 and 1."""

    vectors: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def folded(self) -> tuple[np.ndarray, float]:
        """Each feature's share in the log odds of quality 1, and the rest of them.

        The log odds are linear in the average vector, so averaging these shares gives the same score.
        """
        return self.vectors @ (self.weights[:, 1] - self.weights[:, 0]), float(self.biases[1] - self.biases[0])


def train_embeddings(texts: list[str], labels: list[int], epochs: int = EPOCHS, rate: float = RATE) -> Embeddings:
    """Fit vectors and layer; the learning rate falls to zero over the epochs. Repeatable for the same rows."""
    rng = np.random.default_rng(SEED)
    model = Embeddings(rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32),
                       np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32))
    bags = []
    for text in texts:
        words = split_runs(pa.array([text]), _SAME, _NO_SPACE)[0]
        features = np.concatenate((word_features(words)[0], pair_features(words, np.arange(len(words)))[1:]))
        found, counts = np.unique(features, return_counts=True)
        bags.append((found, (counts / max(1, len(features))).astype(np.float32)))
    steps, done = epochs * len(bags), 0
    for _ in range(epochs):
        for i in rng.permutation(len(bags)):
            found, shares = bags[i]
            vectors = model.vectors[found]
            mean = shares @ vectors
            odds = mean @ model.weights + model.biases
            slope = np.exp(odds - odds.max())
            slope /= slope.sum()
            slope[labels[i]] -= 1
            slope *= rate * (1 - done / steps)
            # Every feature occurs once in ``found``, so its vector is updated once. A feature's slope is
            # proportional to its share; the root keeps the rare ones learning.
            model.vectors[found] = vectors - np.sqrt(shares)[:, None] * (model.weights @ slope)
            model.weights[:] -= np.outer(mean, slope)
            model.biases[:] -= slope
            done += 1
    return model


def score_texts(texts: pa.Array, shares: np.ndarray, rest: float) -> np.ndarray:
    """Probability of quality 1 of each text; texts without words have the prior one."""
    words, counts = split_runs(texts, _SAME, _NO_SPACE)
    coded = words.dictionary_encode()
    features, sizes = word_features(coded.dictionary)
    totals = np.concatenate(([0.0], np.cumsum(shares[features], dtype=np.float64)))
    ends = np.cumsum(sizes)
    codes = coded.indices.to_numpy(zero_copy_only=False)

    last = np.cumsum(counts)
    pairs = shares[pair_features(coded.dictionary, codes)]
    pairs[(last - counts)[counts > 0]] = 0

    def per_text(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0.0], np.cumsum(values, dtype=np.float64)))
        return sums[last] - sums[last - counts]

    sums = per_text((totals[ends] - totals[ends - sizes])[codes] + pairs)
    mean = sums / np.maximum(1, per_text(sizes[codes]) + counts - 1)
    return 1 / (1 + np.exp(-np.clip(mean + rest, -500, 500)))


def held_out(id_col: str = "doc_id"):
    """Whether a document is kept out of training, by the checksum of its id; false without an id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train_on_labels(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """Learn from documents that ``labels`` (``doc_id``, ``quality``) marks 0 or 1 and that aren't held out.

    At most ``SAMPLE_ROWS`` documents of at most ``SAMPLE_CHARS`` characters are used, drawn by the hash of their id. They
    fit into one task, which trains the model and returns each feature's share in the log odds, see ``Embeddings.folded``.
    Without labels every score is one half.
    """
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out()).select(
        F.col("doc_id").alias("labelled_id"), "quality")
    short = docs.select("doc_id", "text").where(F.length("text") <= SAMPLE_CHARS)
    drawn = short.select("doc_id").join(known, F.col("doc_id") == F.col("labelled_id")).orderBy(
        F.xxhash64("doc_id"), "quality").limit(SAMPLE_ROWS).select("labelled_id", "quality")
    rows = short.join(F.broadcast(drawn), F.col("doc_id") == F.col("labelled_id"))
    rows = rows.orderBy(F.xxhash64("doc_id"), "quality", "text").limit(SAMPLE_ROWS).select("text", "quality").coalesce(1)

    def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, marks = [], []
        for batch in batches:
            texts += batch.column("text").to_pylist()
            marks += batch.column("quality").to_pylist()
        if texts:
            shares, rest = train_embeddings(texts, marks).folded()
            yield pa.RecordBatch.from_arrays([pa.array([shares.astype("<f4").tobytes()]), pa.array([rest])], ["shares", "rest"])

    found = rows.mapInArrow(trained, "shares binary, rest double").first()
    return (np.frombuffer(found["shares"], "<f4"), found["rest"]) if found else (np.zeros(BUCKETS, np.float32), 0.0)


def scored(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every row, by the result of ``train_on_labels``.

    A null text counts as empty. An empty table gives an empty result.
    """
    shares, rest = model

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            scores = score_texts(part.column("text"), shares, rest)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("held_out"), pa.array(scores),
                 pa.array((scores >= 0.5).astype(np.int32))], ["doc_id", "held_out", "score", "predicted"])

    rows = id_and_text(docs).select("doc_id", "text", held_out().alias("held_out"))
    return rows.mapInArrow(score, "doc_id long, held_out boolean, score double, predicted int")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels of documents that aren't held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return scored(docs, train_on_labels(docs, read_corpus_table(spark, data_dir, "labels")))


def drop_poor_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents whose predicted quality is 1."""
    shares, rest = train_on_labels(docs, read_corpus_table(spark, data_dir, "labels"))

    @F.arrow_udf("boolean")
    def good(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            parts = text_slices([pa.RecordBatch.from_arrays([batch], ["text"])])
            yield pa.array(np.concatenate([score_texts(p.column("text"), shares, rest) for p in parts] or [[]]) >= 0.5)

    return docs.where(good(F.coalesce("text", F.lit(""))))
