"""Corpus slices: bounded runs of documents that are stored once and meet small results again by their number.

Jobs that match pieces of all documents with each other send only hashes of those pieces to other tasks, cut into
blocks by ranges of the hash (shards). The answers come back per slice and block, so texts are never grouped.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meltline.llm.tables import stored, text_slices

SLICE_BYTES = 4 << 20
SHARDS_PER_PARTITION = 4

_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_HASHED_BYTES = 1 << 20  # bytes of words hashed at once


def pack(values: np.ndarray) -> bytes:
    """Numbers as compressed planes of their first, second and further bytes, which suits small values."""
    return pa.compress(np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes(),
                       codec="zstd", asbytes=True)


def unpack(data: bytes, count: int, kind: type) -> np.ndarray:
    """The inverse of ``pack`` for ``count`` numbers."""
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, count * size, codec="zstd"), np.uint8) if count else np.zeros(0, np.uint8)
    return np.ascontiguousarray(planes.reshape(size, count).T).reshape(-1).view(kind)


def mixed(values: np.ndarray) -> np.ndarray:
    """An invertible scrambling of 64-bit numbers."""
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(29)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.concatenate(([np.uint64(1)], np.cumprod(np.full(size, base, np.uint64)))) for base in (_BASE, _INVERSE))


def word_hashes(words: pa.StringArray) -> np.ndarray:
    """A 64-bit hash of every word, computed from running sums over the bytes of many words at once."""
    offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + len(words) + 1].astype(np.int64)
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)
    out, first = np.empty(len(words), np.uint64), 0
    while first < len(words):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + _HASHED_BYTES, "right")) - 1)
        span = data[offsets[first]:offsets[last]]
        powers, inverses = _powers(max(_HASHED_BYTES, 1 << int(len(span)).bit_length()))
        sums = np.concatenate(([np.uint64(0)], np.cumsum((span.astype(np.uint64) + np.uint64(1)) * powers[:len(span)])))
        at = offsets[first:last + 1] - offsets[first]
        out[first:last] = (sums[at[1:]] - sums[at[:-1]]) * inverses[at[:-1]]
        first = last
    return mixed(out)


def run_hashes(hashes: np.ndarray, length: int, factor: int) -> np.ndarray:
    """A hash of every ``length`` consecutive word hashes."""
    n = max(0, len(hashes) - length + 1)
    out = np.zeros(n, np.uint64)
    for k in range(length):
        out = out * np.uint64(factor) + hashes[k:k + n]
    return mixed(out)


def shard_edges(ascending: np.ndarray, shards: int) -> np.ndarray:
    """Where each shard's share of ascending 64-bit hashes begins, and the end of the last one."""
    bounds = np.array([(k << 64) // shards for k in range(1, shards)], np.uint64)
    return np.concatenate(([0], np.searchsorted(ascending, bounds), [len(ascending)]))


def shard_count(df: DataFrame) -> int:
    """Shards that keep every task's share small, from the session's number of shuffle partitions."""
    return SHARDS_PER_PARTITION * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


SLICE_SCHEMA = "slice long, doc_ids array<long>, lengths array<int>, n_bytes long, texts binary"


def stored_slices(docs: DataFrame, name: str) -> DataFrame:
    """Store ``doc_id`` and ``text`` (no nulls) of all rows in slices, texts compressed together."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        for rows in text_slices(batches, limit=SLICE_BYTES):
            texts = rows.column("text")
            offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
            data = (texts.buffers()[2] or pa.py_buffer(b"")).slice(offsets[0], offsets[-1] - offsets[0])
            yield pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.array([rows.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                 pa.array([np.diff(offsets)], pa.list_(pa.int32())), pa.array([data.size], pa.int64()),
                 pa.array([pa.compress(data, codec="zstd", asbytes=True)], pa.binary())],
                [part.split()[0] for part in SLICE_SCHEMA.split(", ")])
            number += 1

    return stored(docs.select("doc_id", "text").mapInArrow(cut, SLICE_SCHEMA), name)


def slice_texts(row: dict) -> tuple[pa.Array, pa.Array]:
    """Document ids and texts of one slice."""
    ends = np.concatenate(([0], np.cumsum(row["lengths"].values.to_numpy(zero_copy_only=False)))).astype(np.int32)
    data = pa.decompress(row["texts"].as_py(), row["n_bytes"].as_py(), codec="zstd")
    return row["doc_ids"].values, pa.StringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends), pa.py_buffer(data))


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The rows of all batches, one at a time, as Arrow values by column name."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch.column(name)[i] for name in batch.schema.names}
        pa.default_memory_pool().release_unused()


def by_slice(answers: DataFrame, *columns: str | Column) -> DataFrame:
    """All answers to one slice in one row, ``answer_slice`` and ``answers``, ordered by the given columns.

    A slice has one answer from each shard at most.
    """
    return answers.groupBy(F.col("slice").alias("answer_slice")).agg(
        F.array_sort(F.collect_list(F.struct(*columns))).alias("answers"))
