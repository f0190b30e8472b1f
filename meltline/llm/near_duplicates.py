"""SimHash near-duplicate detection with multi-index hashing.

A text's fingerprint has 64 bits, each the majority of that bit over the hashes of its word shingles. Two
fingerprints that differ in at most three bits differ in at most one bit of their upper or of their lower
half. So every half is stored as a table key, and every fingerprint looks up its own halves and those one bit
away; complete distances decide among the rows found. Only distinct fingerprints are compared, so exact
copies cost nothing, and links are merged into components by repeated star contractions, all as Spark joins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meltline.llm.tables import (id_and_text, merge_join, read_corpus_table, row_key, stored, text_slices,
                                 whole_rows)

SHINGLE_WORDS = 3
MAX_BITS = 3  # two halves with balls of one bit find every pair up to this distance
SEED = 42
_LONG_SHINGLE = 256  # bytes; longer ones are hashed one by one

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER[9:14] = 32

# Constants of the XXH64 hash function.
_P1, _P2, _P3, _P4, _P5 = (np.uint64(p) for p in (
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return x << np.uint64(bits) | x >> np.uint64(64 - bits)


def _lane(acc: np.ndarray, value: np.ndarray) -> np.ndarray:
    return _turn(acc + value * _P2, 31) * _P1


def hash_slices(data: np.ndarray, starts: np.ndarray, length: int, seed: int = SEED) -> np.ndarray:
    """XXH64 of ``data[s:s + length]`` for every start, all at once. ``data`` ends with 8 spare bytes."""
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    four = np.ndarray(len(data) - 7, "<u4", data, strides=(1,))
    at, left = starts.copy(), length
    with np.errstate(over="ignore"):
        seed = np.uint64(seed)
        if length >= 32:
            lanes = [np.full(len(starts), s, np.uint64) for s in (seed + _P1 + _P2, seed + _P2, seed, seed - _P1)]
            while left >= 32:
                lanes = [_lane(acc, eight[at + 8 * i]) for i, acc in enumerate(lanes)]
                at, left = at + 32, left - 32
            out = sum(_turn(acc, bits) for acc, bits in zip(lanes, (1, 7, 12, 18), strict=True))
            for acc in lanes:
                out = (out ^ _lane(np.zeros_like(acc), acc)) * _P1 + _P4
        else:
            out = np.full(len(starts), seed + _P5, np.uint64)
        out += np.uint64(length)
        while left >= 8:
            out = _turn(out ^ _lane(np.zeros_like(out), eight[at]), 27) * _P1 + _P4
            at, left = at + 8, left - 8
        if left >= 4:
            out = _turn(out ^ four[at].astype(np.uint64) * _P1, 23) * _P2 + _P3
            at, left = at + 4, left - 4
        while left:
            out = _turn(out ^ data[at].astype(np.uint64) * _P5, 11) * _P1
            at, left = at + 1, left - 1
        out = (out ^ out >> np.uint64(33)) * _P2
        out = (out ^ out >> np.uint64(29)) * _P3
        return out ^ out >> np.uint64(32)


def shingle_hashes(texts: pa.Array, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word shingles of all texts in order, and how many each text has.

    Words are runs without white space, A-Z lower-cased; a text of fewer than ``width`` words is one shingle.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    offsets = offsets - (base := offsets[0])
    if not offsets[-1]:
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    data = _LOWER[np.frombuffer(texts.buffers()[2], np.uint8)[base:base + offsets[-1]]]
    blank = data == 32
    keep = np.concatenate(([True], ~(blank[1:] & blank[:-1])))  # one space for each run of white space
    offsets = np.concatenate(([0], np.cumsum(keep)))[offsets]
    data, blank = data[keep], blank[keep]
    fresh = np.zeros(len(data) + 1, bool)
    fresh[offsets] = True
    begins = np.flatnonzero(~blank & (fresh[:-1] | np.concatenate(([True], blank[:-1]))))
    ends = np.flatnonzero(~blank & (fresh[1:] | np.concatenate((blank[1:], [True])))) + 1
    words = np.diff(np.searchsorted(begins, offsets))
    counts = np.where(words > 0, np.maximum(words - width + 1, 1), 0)
    first = np.repeat(np.cumsum(words) - words, counts) + np.arange(counts.sum()) - np.repeat(
        np.cumsum(counts) - counts, counts)
    starts = begins[first]
    lengths = ends[first + np.repeat(np.minimum(words, width), counts) - 1] - starts
    data = np.concatenate((data, np.zeros(8, np.uint8)))
    out = np.empty(len(starts), np.uint64)
    order = np.argsort(lengths, kind="stable")
    for same in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1) if len(order) else ():
        if (length := int(lengths[same[0]])) <= _LONG_SHINGLE:
            out[same] = hash_slices(data, starts[same], length)
        else:
            out[same] = [xxhash.xxh64_intdigest(data[s:s + length].tobytes(), SEED) for s in starts[same].tolist()]
    return out, counts


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Per group of ``counts`` hashes, the bits set in over half of them; zero for an empty group."""
    out = np.zeros(len(counts), np.uint64)
    full = np.flatnonzero(counts)
    if not len(full):
        return out
    # Eight counters share a 64-bit word, so at most 255 hashes are added up before they are widened.
    pieces = -(-counts[full] // 255)
    inner = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = np.repeat((np.cumsum(counts) - counts)[full], pieces) + 255 * inner
    for bit in range(8):
        sums = np.add.reduceat(hashes >> np.uint64(bit) & np.uint64(0x0101010101010101), starts)
        each = np.add.reduceat(sums.astype("<u8").view(np.uint8).reshape(-1, 8).astype(np.int64),
                               np.cumsum(pieces) - pieces, axis=0)
        for byte in range(8):
            out[full] |= (2 * each[:, byte] > counts[full]).astype(np.uint64) << np.uint64(8 * byte + bit)
    return out


def fingerprint_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``bits`` (the fingerprint as a signed long) and ``key`` of every row, stored."""

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            bits = majority_bits(*shingle_hashes(part.column("text")))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(bits.view(np.int64)), part.column("key")],
                                             ["doc_id", "bits", "key"])

    rows = id_and_text(docs, id_col, text_col).withColumn("key", row_key("doc_id", "text"))
    return stored(rows.mapInArrow(prints, "doc_id long, bits long, key long"), "fingerprints")


def linked_fingerprints(distinct: DataFrame) -> DataFrame:
    """Pairs (``node``, ``other``) of rows whose ``bits`` differ in one to ``MAX_BITS`` places.

    ``distinct`` has one row (``node``, ``bits``) per fingerprint. A ball is enumerated by setting one unset
    bit at a time: of two halves one bit apart, one always reaches the other.
    """
    low = F.lit(0xFFFFFFFF)
    halves = F.array(*[F.struct(F.lit(i).alias("half"), h.alias("value")) for i, h in enumerate((
        F.col("bits").bitwiseAND(low), F.shiftrightunsigned("bits", 32)))])
    table = distinct.select("node", "bits", F.inline(halves))
    ones = F.array(*[F.lit(1 << i) for i in range(32)])
    unset = F.filter(ones, lambda one: F.col("value").bitwiseAND(one) == 0)
    balls = F.concat(F.array(F.col("value")), F.transform(unset, lambda one: F.col("value").bitwiseOR(one)))
    probes = table.select(F.col("node").alias("other"), F.col("bits").alias("other_bits"), "half",
                          F.col("value").alias("own"), F.explode(balls).alias("value"))
    near = F.bit_count(F.col("bits").bitwiseXOR(F.col("other_bits"))) <= MAX_BITS
    once = (F.col("own") != F.col("value")) | (F.col("bits") < F.col("other_bits"))
    return merge_join(table, probes, ["half", "value"]).where(near & once).select("node", "other")


def _contracted(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star step on edges from a larger node ``high`` to a smaller ``low``.

    Smallest neighbours are stored before they are joined back, so that Spark can split the edges of a node
    with very many neighbours over several tasks.
    """
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = stored(both.groupBy("high").agg(F.min("low").alias("least")).select(
        F.col("high").alias("node"), F.least("high", "least").alias("least")), "smallest-neighbours")
    up = both.where(F.col("low") > F.col("high"))
    large = stored(merge_join(up, least, up["high"] == least["node"]).select(
        F.col("low").alias("high"), F.col("least").alias("low")).distinct(), "edges")
    least = stored(large.groupBy("high").agg(F.min("low").alias("least")).withColumnRenamed("high", "node"),
                   "smallest-neighbours")
    rest = merge_join(large, least, large["high"] == least["node"]).where(F.col("low") != F.col("least")).select(
        F.col("low").alias("high"), F.col("least").alias("low"))
    return stored(rest.unionByName(least.select(F.col("node").alias("high"), F.col("least").alias("low"))).distinct(),
                  "edges")


def connected_components(links: DataFrame) -> DataFrame:
    """For every node of the links but the smallest of its component: ``node`` and that smallest one, ``root``."""
    edges = stored(links.select(F.greatest("node", "other").alias("high"), F.least("node", "other").alias("low"))
                   .distinct(), "edges")
    state = None
    while True:
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
        state, edges = found, _contracted(edges)


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's fingerprint and component.

    ``component_id`` is the smallest id reachable over fingerprints that differ in at most ``MAX_BITS`` bits,
    the row's own included; it is null where no row of the component has an id. Null texts and texts without
    words have the fingerprint zero, which is linked like any other. Repeated rows each give a row.
    """
    prints = fingerprint_texts(docs, id_col, text_col)
    # A fingerprint is known by its smallest document, so the smallest node of a component names it.
    first = F.coalesce(F.min("doc_id"), F.lit((1 << 63) - 1))
    distinct = stored(prints.groupBy("bits").agg(first.alias("first")).select(
        F.struct("first", "bits").alias("node"), "bits"), "distinct-fingerprints")
    roots = connected_components(linked_fingerprints(distinct))
    groups = stored(merge_join(distinct, roots, "node", "left").select(
        F.col("bits").alias("group_bits"), F.coalesce("root", "node").alias("root")), "groups")
    return merge_join(prints, groups, prints["bits"] == groups["group_bits"]).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.nullif(F.col("root.first"), F.lit((1 << 63) - 1)).alias("component_id"), "key",
        F.col("root.bits").alias("component_bits"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id", "fingerprint", "component_id")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id.

    Rows without an id stay only where their group has none with one. Of repeated rows one stays.
    """
    groups = near_duplicate_groups(docs)
    order = F.struct(F.coalesce("doc_id", F.lit((1 << 63) - 1)), "key")
    kept = groups.groupBy("component_id", "component_bits").agg(F.min(order)["key"].alias("kept_key"))
    copies = groups.groupBy("key").count().where("count > 1").select(F.col("key").alias("copied_key"))
    chosen = merge_join(whole_rows(docs).withColumn("_row_key", row_key()), kept, F.col("_row_key") == F.col("kept_key"),
                        "left_semi")
    is_copy = F.col("_row_key") == F.col("copied_key")
    single = merge_join(chosen, copies, is_copy, "left_anti")
    repeated = merge_join(chosen, copies, is_copy, "left_semi").dropDuplicates(["_row_key"])
    return single.unionByName(repeated).select("row.*")
