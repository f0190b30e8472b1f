"""Mining word pairs and triples that occur together far more often than their parts would suggest.

Frequent words are numbered, and a phrase is the packed numbers of its two or three words. Phrases are counted in
counting quotient filters: an invertible permutation turns the packed numbers into a quotient, by which entries are
sorted and dealt to shards, and a remainder that is kept in full. No phrase is lost or confused with another, a counter
takes a few bytes, and filters of different tasks are merged as sorted lists.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meltline.llm.slices import (SLICE_BYTES, by_slice, mixed, pack, rows_of, shard_count, shard_edges, unpack,
                                 word_hashes)
from meltline.llm.tables import read_corpus_table, split_runs, stored, text_slices

MIN_COUNT = 10
TOP = 2000
CONTAINED_PERCENT = 50  # a phrase goes if a longer one around it has this share of its occurrences
HELD = 1 << 21  # phrase occurrences that a task counts together

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[[ord(c) for c in ".,;:!?"]] = _ENDS_PIECE[10:14] = True
_IN_WORD = ~_ENDS_PIECE
_IN_WORD[9] = _IN_WORD[32] = False
_HALF = np.uint64(32)


class CountingFilter(NamedTuple):
    """Counters of packed word numbers, ascending by quotient and remainder.

    ``first`` is the number of a phrase's first word and ``rest`` those of the second and third in 64 bits, with zero
    for a missing third. The quotient is the first word's number scrambled by the rest, which is the remainder.
    """

    quotients: np.ndarray
    remainders: np.ndarray
    counts: np.ndarray

    @classmethod
    def merged(cls, quotients: np.ndarray, remainders: np.ndarray, counts: np.ndarray) -> CountingFilter:
        """Sort entries and add up the counts of equal ones."""
        order = np.lexsort((remainders, quotients))
        quotients, remainders = quotients[order], remainders[order]
        new = np.ones(len(order), bool)
        new[1:] = (quotients[1:] != quotients[:-1]) | (remainders[1:] != remainders[:-1])
        starts = np.flatnonzero(new)
        sums = np.add.reduceat(counts[order], starts) if len(starts) else counts
        return cls(quotients[starts], remainders[starts], sums)

    @classmethod
    def of(cls, first: np.ndarray, rest: np.ndarray) -> CountingFilter:
        """Count phrases, one entry of the arguments for each occurrence."""
        quotients = first ^ (mixed(rest) >> _HALF).astype(np.uint32)
        return cls.merged(quotients, rest, np.ones(len(rest), np.int64))

    def first(self) -> np.ndarray:
        """The first words' numbers, by the inverse permutation."""
        return self.quotients ^ (mixed(self.remainders) >> _HALF).astype(np.uint32)

    def blocks(self, shards: int) -> pa.RecordBatch:
        """The filter in ranges of quotients, one row for each shard that has entries."""
        edges = shard_edges(self.quotients.astype(np.uint64) << _HALF, shards)
        own = np.flatnonzero(np.diff(edges))
        cut = [slice(edges[k], edges[k + 1]) for k in own]
        steps = np.diff(self.quotients, prepend=np.uint32(0))
        steps[edges[own]] = self.quotients[edges[own]]
        return pa.RecordBatch.from_arrays(
            [pa.array(own.astype(np.int32)), pa.array(np.diff(edges)[own].astype(np.int32)),
             *[pa.array([pack(values[c]) for c in cut], pa.binary()) for values in (steps, self.remainders, self.counts)]],
            [part.split()[0] for part in _FILTER.split(", ")])


_FILTER = "shard int, n int, steps binary, remainders binary, counts binary"
_PHRASES = "first long, second long, third long, a long"


def _merge_shard(blocks: pa.Table, least: int) -> pa.Table:
    sizes = blocks["n"].to_pylist()

    def joined(name: str, kind: type) -> list[np.ndarray]:
        return [unpack(data, n, kind) for data, n in zip(blocks[name].to_pylist(), sizes, strict=True)]

    quotients = np.concatenate([np.cumsum(steps, dtype=np.uint32) for steps in joined("steps", np.uint32)])
    found = CountingFilter.merged(quotients, np.concatenate(joined("remainders", np.uint64)),
                                  np.concatenate(joined("counts", np.int64)))
    often = found.counts >= least
    found = CountingFilter(*[values[often] for values in found])
    return pa.table([found.first().astype(np.int64), (found.remainders >> _HALF).astype(np.int64),
                     (found.remainders & np.uint64(0xFFFFFFFF)).astype(np.int64), found.counts],
                    [part.split()[0] for part in _PHRASES.split(", ")])


_SLICES = ("slice long, n_codes long, codes binary, keys array<string>, uses array<long>, edges array<long>, "
           "langs array<string>, lang_words array<long>")


def _coded_slice(number: int, langs: pa.Array, texts: pa.Array, shards: int) -> pa.RecordBatch:
    """The words of some texts as numbers into a list of their own, zero where a piece of text ends.

    Keys are language and word, parted by a tab. They are ordered by shard, whose shares ``edges`` tells.
    """
    words, counts = split_runs(texts, _LOWER, _IN_WORD)
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    inside = _IN_WORD[data]
    starts = inside & np.concatenate(([True], ~inside[:-1]))[:len(inside)]
    starts[offsets[:-1][offsets[:-1] < len(data)]] |= inside[offsets[:-1][offsets[:-1] < len(data)]]
    owner = np.repeat(np.arange(len(counts)), counts)
    piece = np.cumsum(_ENDS_PIECE[data])[starts] + owner
    coded, spoken = words.dictionary_encode(), langs.dictionary_encode()
    n_words = max(1, len(coded.dictionary))
    lang = spoken.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    distinct, which, uses = np.unique(lang[owner] * n_words + coded.indices.to_numpy(zero_copy_only=False),
                                      return_inverse=True, return_counts=True)
    keys = pc.binary_join_element_wise(spoken.dictionary.take(pa.array(distinct // n_words)),
                                       coded.dictionary.take(pa.array(distinct % n_words)), "\t")
    hashes = word_hashes(keys)
    order = np.argsort(hashes)
    rank = np.empty(len(order), np.uint32)
    rank[order] = np.arange(1, len(order) + 1)
    codes = np.insert(rank[which], np.flatnonzero(np.diff(piece)) + 1, 0)
    values = [number, len(codes), pack(codes.astype(np.uint32)), keys.take(pa.array(order)), uses[order],
              shard_edges(hashes[order], shards), spoken.dictionary,
              np.bincount(lang, counts, len(spoken.dictionary)).astype(np.int64)]
    types = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.string()), pa.list_(pa.int64()), pa.list_(pa.int64()),
             pa.list_(pa.string()), pa.list_(pa.int64())]
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types, strict=True)],
                                      [part.split()[0] for part in _SLICES.split(", ")])


_VOCABULARY = "slice long, shard int, keys array<string>, uses array<long>"
_NUMBERS = "slice long, shard int, n int, ids binary, keys array<string>, uses array<long>"


def _vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in rows_of(batches):
        edges = row["edges"].values.to_numpy()
        own = np.flatnonzero(np.diff(edges))
        bounds = pa.array(np.append(edges[own], edges[-1]).astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(own), row["slice"].as_py())), pa.array(own.astype(np.int32)),
             pa.ListArray.from_arrays(bounds, row["keys"].values), pa.ListArray.from_arrays(bounds, row["uses"].values)],
            [part.split()[0] for part in _VOCABULARY.split(", ")])


def _number_words(blocks: pa.Table, least: int, shards: int) -> pa.Table:
    """Number a shard's frequent words; one row answers each slice, and one without a slice lists the words."""
    keys = pc.list_flatten(blocks["keys"]).combine_chunks().dictionary_encode()
    which = keys.indices.to_numpy(zero_copy_only=False)
    totals = np.zeros(len(keys.dictionary), np.int64)
    np.add.at(totals, which, pc.list_flatten(blocks["uses"]).to_numpy())
    often = np.flatnonzero(totals >= least)
    ids = np.zeros(len(totals), np.int64)
    ids[often] = 1 + blocks["shard"][0].as_py() + shards * np.arange(len(often))
    if ids.max() >= 1 << 32:
        raise OverflowError("phrases can be packed for up to 2**32 frequent words")
    sizes = pc.list_value_length(blocks["keys"]).to_numpy()
    parts = np.split(ids[which].astype(np.uint32), np.cumsum(sizes)[:-1])
    nothing = [None] * len(parts)
    return pa.table([
        pa.array([*blocks["slice"].to_pylist(), None], pa.int64()), pa.array([*blocks["shard"].to_pylist(), None], pa.int32()),
        pa.array([*sizes.tolist(), len(often)], pa.int32()),
        pa.array([*map(pack, parts), ids[often].astype("<i8").tobytes()], pa.binary()),
        pa.array([*nothing, keys.dictionary.take(pa.array(often)).to_pylist()], pa.list_(pa.string())),
        pa.array([*nothing, totals[often]], pa.list_(pa.int64()))], [part.split()[0] for part in _NUMBERS.split(", ")])


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in rows_of(batches):
        yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(row["ids"].as_py(), "<i8")), row["keys"].values,
                                          row["uses"].values], ["id", "key", "uses"])


def count_phrases(docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Frequent words, frequent phrases and the number of words of each language, from ``lang`` and ``text``.

    Words are ``id``, ``lang``, ``word``, ``uses``; phrases are the ids of their words (``first``, ``second`` and
    ``third``, zero for pairs) and ``a``, how often they occur.
    """
    shards = shard_count(docs)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        for rows in text_slices(batches, limit=SLICE_BYTES):
            yield _coded_slice(number, rows.column("lang"), rows.column("text"), shards)
            number += 1

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for row in rows_of(batches):
            answers = row["answers"].as_py() or []
            ids = np.concatenate([np.zeros(1, np.uint32), *[unpack(a["ids"], a["n"], np.uint32) for a in answers]])
            ids = ids[unpack(row["codes"].as_py(), row["n_codes"].as_py(), np.uint32)]
            for start in range(0, len(ids), HELD // 2):  # a piece that is cut here goes on two words further
                part = np.concatenate((ids[start:start + HELD // 2 + 2], np.zeros(2, np.uint32)))
                one, two, three = (part[k:k + min(HELD // 2, len(ids) - start)] for k in range(3))
                pairs = (one > 0) & (two > 0)
                triples = pairs & (three > 0)
                second = two.astype(np.uint64) << _HALF
                held.append((np.concatenate((one[pairs], one[triples])),
                             np.concatenate((second[pairs], second[triples] | three[triples]))))
                if sum(len(first) for first, _ in held) >= HELD:
                    yield CountingFilter.of(*map(np.concatenate, zip(*held, strict=True))).blocks(shards)
                    held = []
        if held:
            yield CountingFilter.of(*map(np.concatenate, zip(*held, strict=True))).blocks(shards)

    slices = stored(docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
                    .mapInArrow(coded, _SLICES), "coded-slices")
    numbers = stored(slices.select("slice", "keys", "uses", "edges").mapInArrow(_vocabulary, _VOCABULARY).groupBy("shard")
                     .applyInArrow(lambda blocks: _number_words(blocks, least, shards), _NUMBERS), "word-numbers")
    words = numbers.where("slice IS NULL").select("ids", "keys", "uses").mapInArrow(_listed, "id long, key string, uses long")
    words = stored(words.select("id", F.regexp_extract("key", r"(?s)^(.*)\t", 1).alias("lang"),
                                F.substring_index("key", "\t", -1).alias("word"), "uses"), "frequent-words")
    found = by_slice(numbers.where("slice IS NOT NULL"), "shard", "n", "ids")
    blocks = slices.select("slice", "n_codes", "codes").join(found, F.col("slice") == F.col("answer_slice")).mapInArrow(
        counted, _FILTER)
    phrases = stored(blocks.groupBy("shard").applyInArrow(lambda b: _merge_shard(b, least), _PHRASES), "phrases")
    totals = slices.select(F.inline(F.arrays_zip("langs", "lang_words"))).groupBy(F.col("langs").alias("lang")).agg(
        F.sum("lang_words").alias("n"))
    return words, phrases, totals


def _cut(l: Column, r: Column, k: int) -> Column:
    """Score, place and counts of cutting a phrase after its first ``k`` words, in exact arithmetic."""
    a, whole = F.col("a").cast("decimal(16,0)"), "decimal(19,0)"
    score = F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * a * a, l.cast(whole) * r.cast(whole))
    return F.struct(score.alias("score"), F.lit(k).alias("k"), l.alias("l"), r.alias("r"))


def collocations(docs: DataFrame, least: int = MIN_COUNT, top: int = TOP, lang_col: str = "lang",
                 text_col: str = "text") -> DataFrame:
    """The best ``top`` phrases of two or three words in each language: ``lang``, ``rank``, ``phrase``, counts, ``score``.

    Pieces of text end at punctuation and line breaks. A phrase occurs ``a`` times (``least`` or more); its score is
    a * a / (l * r) in millionths, where ``l`` and ``r`` count its parts at the cut with the lowest score. ``n`` is the
    language's number of words. A phrase inside a longer one with half of its occurrences or more is left out. Rows
    without a language count as ``und``, null texts as empty; repeated rows each count. An empty table has no phrases.
    """
    words, phrases, totals = count_phrases(docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")), least)
    pairs = phrases.where("third = 0")
    triples = phrases.where("third > 0")

    def word(k: int) -> DataFrame:
        return words.select(F.col("id").alias(f"id{k}"), F.col("word").alias(f"word{k}"), F.col("uses").alias(f"uses{k}"),
                            *(["lang"] if k == 1 else []))

    longest = triples.select("first", "second", "a").unionAll(triples.select("second", "third", "a")).groupBy(
        F.col("first").alias("in1"), F.col("second").alias("in2")).agg(F.max("a").alias("longer"))
    best_pairs = pairs.join(longest, (F.col("first") == F.col("in1")) & (F.col("second") == F.col("in2")), "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < CONTAINED_PERCENT * F.col("a")))
    best_pairs = (best_pairs.join(word(1), F.col("first") == F.col("id1")).join(word(2), F.col("second") == F.col("id2"))
                  .select("lang", F.concat_ws(" ", "word1", "word2").alias("phrase"), "a",
                          _cut(F.col("uses1"), F.col("uses2"), 1).alias("cut")))
    head = pairs.select(F.col("first").alias("h1"), F.col("second").alias("h2"), F.col("a").alias("head"))
    tail = pairs.select(F.col("first").alias("t1"), F.col("second").alias("t2"), F.col("a").alias("tail"))
    best_triples = (triples.join(head, (F.col("first") == F.col("h1")) & (F.col("second") == F.col("h2")))
                    .join(tail, (F.col("second") == F.col("t1")) & (F.col("third") == F.col("t2")))
                    .join(word(1), F.col("first") == F.col("id1")).join(word(2), F.col("second") == F.col("id2"))
                    .join(word(3), F.col("third") == F.col("id3"))
                    .select("lang", F.concat_ws(" ", "word1", "word2", "word3").alias("phrase"), "a",
                            F.least(_cut(F.col("uses1"), F.col("tail"), 1), _cut(F.col("head"), F.col("uses3"), 2)).alias("cut")))
    scored = best_pairs.unionAll(best_triples).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # First the best of many parts of each language, so that no task sorts all phrases of a common one.
    part = F.pmod(F.xxhash64("phrase"), F.lit(shard_count(docs)))
    some = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(
        F.col("rank") <= top)
    ranked = some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(
        F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of each language in all documents."""
    return collocations(read_corpus_table(spark, data_dir, "documents"))
