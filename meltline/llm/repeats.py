"""Removing passages that an earlier document already has, found by anchors at the positions of a difference cover.

Every ``PERIOD`` word positions, the runs of words that start at the positions in ``COVER`` are hashed. Any distance
between two positions is, modulo ``PERIOD``, also a distance within ``COVER``. So wherever a passage of
``PERIOD + ANCHOR - 1`` words occurs in two documents, both have hashed the same run inside it, although less than half
of all runs were. Around each anchor that occurs twice, the full windows are then compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meltline.llm.slices import (by_slice, pack, rows_of, run_hashes, shard_count, shard_edges, slice_texts,
                                 stored_slices, unpack, word_hashes)
from meltline.llm.tables import id_and_text, read_corpus_table, split_runs, stored

WINDOW_WORDS = 13
PERIOD = 7
COVER = (0, 1, 3)  # every distance modulo 7 is a difference of two of these

_SAME = np.arange(256, dtype=np.uint8)
_NO_SPACE = np.ones(256, bool)
_NO_SPACE[9:14] = _NO_SPACE[32] = False
_NO_ID = (1 << 63) - 1  # rows without an id count as last


class Words(NamedTuple):
    """The words of a slice: each word's document, its place in it, and its hash."""

    texts: pa.Array
    counts: np.ndarray
    owner: np.ndarray
    place: np.ndarray
    hashes: np.ndarray

    @classmethod
    def read(cls, texts: pa.Array) -> Words:
        words, counts = split_runs(texts, _SAME, _NO_SPACE)
        owner = np.repeat(np.arange(len(counts)), counts)
        return cls(words, counts, owner, np.arange(len(words)) - (np.cumsum(counts) - counts)[owner], word_hashes(words))

    def anchors(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Where anchors start, and their hashes, in documents of at least ``width`` words."""
        length = width - PERIOD + 1
        left = self.counts[self.owner] - self.place
        at = np.flatnonzero(np.isin(self.place % PERIOD, COVER) & (left >= length) & (self.counts[self.owner] >= width))
        return at, run_hashes(self.hashes, length, 0x9E3779B97F4A7C15)[at]

    def windows_around(self, anchors: np.ndarray, width: int) -> np.ndarray:
        """Where the windows start that hold one of the given anchors."""
        steps = np.zeros(len(self.hashes) + 1, np.int64)
        np.add.at(steps, np.maximum(anchors - PERIOD + 1, anchors - self.place[anchors]), 1)
        np.add.at(steps, anchors + 1, -1)
        return np.flatnonzero((np.cumsum(steps[:-1]) > 0) & (self.counts[self.owner] - self.place >= width))


def _repeated_anchors(words: Words, width: int, answers: list[dict]) -> np.ndarray:
    """Starts of anchors that occur twice in this slice or, by the shards' answers, in two slices."""
    at, hashes = words.anchors(width)
    _, which, times = np.unique(hashes, return_inverse=True, return_counts=True)
    twice = times > 1
    twice |= _joined_bits(answers, len(times))
    return at[twice[which]]


def _joined_bits(answers: list[dict], count: int) -> np.ndarray:
    """The answers of all shards, which hold one bit for each distinct hash in ascending order."""
    bits = [np.unpackbits(np.frombuffer(a["bits"], np.uint8), count=a["n"]) for a in answers]
    return np.concatenate(bits).astype(bool) if bits else np.zeros(count, bool)


class Windows(NamedTuple):
    """Distinct windows of a slice in ascending order of hash, each with the smallest document it starts in."""

    hashes: np.ndarray
    checks: np.ndarray
    first: np.ndarray
    at: np.ndarray  # all candidate windows,
    which: np.ndarray  # their number among the distinct ones
    later: np.ndarray  # and whether the slice itself has the window in a smaller document

    @classmethod
    def read(cls, words: Words, ids: np.ndarray, width: int, answers: list[dict]) -> Windows:
        at = words.windows_around(_repeated_anchors(words, width, answers), width)
        distinct, one, which = np.unique(run_hashes(words.hashes, width, 0xC2B2AE3D27D4EB4F)[at], return_index=True,
                                         return_inverse=True)
        checks = (run_hashes(words.hashes, width, 0x165667B19E3779F9)[at[one]] >> np.uint64(32)).astype(np.uint32)
        owners = ids[words.owner[at]]
        first = np.full(len(distinct), _NO_ID)
        np.minimum.at(first, which, owners)
        return cls(distinct, checks, first, at, which, owners > first[which])


_BLOCKS = "slice long, shard int, n int, hashes binary"
_WINDOW_BLOCKS = _BLOCKS + ", checks binary, first binary"
_ANSWERS = "slice long, shard int, n int, bits binary"


def _blocks(number: int, shards: int, hashes: np.ndarray, *more: np.ndarray) -> pa.RecordBatch:
    """One row for each shard that has some of the ascending hashes."""
    edges = shard_edges(hashes, shards)
    own = np.flatnonzero(np.diff(edges))
    names = [part.split()[0] for part in _WINDOW_BLOCKS.split(", ")][:4 + len(more)]
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(own), number)), pa.array(own.astype(np.int32)), pa.array(np.diff(edges)[own].astype(np.int32)),
         pa.array([hashes[edges[k]:edges[k + 1]].tobytes() for k in own], pa.binary()),
         *[pa.array([pack(m[edges[k]:edges[k + 1]]) for k in own], pa.binary()) for m in more]], names)


def _answered(blocks: pa.Table, bits: np.ndarray) -> pa.Table:
    ends = np.cumsum(blocks["n"].to_numpy())
    packed = [np.packbits(part).tobytes() for part in np.split(bits, ends[:-1])]
    return pa.table([blocks["slice"], blocks["shard"], blocks["n"], pa.array(packed, pa.binary())],
                    [part.split()[0] for part in _ANSWERS.split(", ")])


def _hashes(blocks: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(blocks["hashes"].to_pylist()), np.uint64)


def _in_two_slices(blocks: pa.Table) -> pa.Table:
    _, which, times = np.unique(_hashes(blocks), return_inverse=True, return_counts=True)
    return _answered(blocks, times[which] > 1)


def _in_smaller_document(blocks: pa.Table) -> pa.Table:
    hashes, sizes = _hashes(blocks), blocks["n"].to_pylist()
    checks = np.concatenate([unpack(b, n, np.uint32) for b, n in zip(blocks["checks"].to_pylist(), sizes, strict=True)])
    first = np.concatenate([unpack(b, n, np.int64) for b, n in zip(blocks["first"].to_pylist(), sizes, strict=True)])
    order = np.lexsort((first, checks, hashes))
    new = np.ones(len(order), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (checks[order][1:] != checks[order][:-1])
    smallest = first[order][new][np.cumsum(new) - 1]
    later = np.empty(len(order), bool)
    later[order] = first[order] > smallest
    return _answered(blocks, later)


def remove_repeats(docs: DataFrame, width: int = WINDOW_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the remaining ``text`` of every row, words joined by one space.

    A word goes if it lies in ``width`` consecutive words that also occur in a document with a smaller id. All documents
    are compared as they were, so a passage stays in its first document. ``width`` is ``PERIOD`` or more. Rows with equal
    ids count as one document and keep what only they repeat; rows without an id count as last. A null text has no words.
    Other columns are not read, and an empty table gives an empty result.
    """
    if width < PERIOD:
        raise ValueError(f"windows need {PERIOD} words or more")
    slices = stored_slices(id_and_text(docs, id_col, text_col), "text-slices")
    shards = shard_count(docs)

    def read(row: dict) -> tuple[pa.Array, Words]:
        ids, texts = slice_texts(row)
        return ids, Words.read(texts)

    def answers_of(row: dict, step: int) -> list[dict]:
        return [a for a in row["answers"].as_py() or [] if a["step"] == step]

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            yield _blocks(row["slice"].as_py(), shards, np.unique(read(row)[1].anchors(width)[1]))

    def windows_of(row: dict) -> tuple[pa.Array, Words, Windows]:
        ids, words = read(row)
        order = pc.fill_null(ids, _NO_ID).to_numpy(zero_copy_only=False)
        return ids, words, Windows.read(words, order, width, answers_of(row, 0))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            found = windows_of(row)[2]
            yield _blocks(row["slice"].as_py(), shards, found.hashes, found.checks, found.first)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            ids, words, found = windows_of(row)
            later = found.later | _joined_bits(answers_of(row, 1), len(found.hashes))[found.which]
            steps = np.zeros(len(words.hashes) + 1, np.int64)
            steps[found.at[later]] += 1
            steps[found.at[later] + width] -= 1
            stays = np.cumsum(steps[:-1]) == 0
            left = np.bincount(words.owner[stays], minlength=len(words.counts))
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(left))), pa.int32()),
                                             words.texts.filter(pa.array(stays)))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(words.counts.astype(np.int64)), pa.array((words.counts - left).astype(np.int64)),
                 pc.binary_join(lists, " ")], ["doc_id", "n_words", "n_removed", "text"])

    def answered(step: int, answers: DataFrame) -> DataFrame:
        return stored(answers.withColumn("step", F.lit(step)), "answers")

    def with_answers(answers: DataFrame) -> DataFrame:
        found = by_slice(answers, "step", "shard", "n", "bits")
        return slices.join(found, F.col("slice") == F.col("answer_slice"), "left").drop("answer_slice")

    first = answered(0, slices.mapInArrow(anchors, _BLOCKS).groupBy("shard").applyInArrow(_in_two_slices, _ANSWERS))
    second = answered(1, with_answers(first).mapInArrow(windows, _WINDOW_BLOCKS).groupBy("shard").applyInArrow(
        _in_smaller_document, _ANSWERS))
    return with_answers(first.unionByName(second)).mapInArrow(
        kept, "doc_id long, n_words long, n_removed long, text string")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat an earlier one, and a checksum of the rest."""
    return remove_repeats(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
