"""Benchmark decontamination with a positional inverted index.

The documents are indexed in segments, one stored row each: the segment's terms and, per term, the ascending
positions where it occurs. A search takes the words of every test window, starts from the one with the
shortest position list of the segment, shifts that list by the word's offset in the window and intersects it
with the equally shifted lists of the other words, the next rarest first. Segments are searched where they
lie; only matches are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meltline.llm.tables import id_and_text, read_corpus_table, row_key, split_runs, stored, text_slices, whole_rows

WINDOW_WORDS = 10
NEAR = 2  # how far a word may lie from its place in a proximity match
GAP = 64  # unused positions between documents, over twice the widest allowance for near matches
SEGMENT_BYTES = 4 << 20
BLOCK_CHARS = 4 << 20  # test text searched for at once; it is sent to every executor
_CANDIDATES = 1 << 21  # start positions held at once while lists are intersected

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# Words are runs of digits, lower-case letters and everything outside ASCII.
_IN_WORD = np.zeros(256, bool)
_IN_WORD[48:58] = _IN_WORD[97:123] = _IN_WORD[128:] = True


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in order, A-Z lower-cased, and how many each text has."""
    return split_runs(texts, _LOWER, _IN_WORD)


INDEX_SCHEMA = ("rows array<long>, ids array<long>, keys array<long>, starts array<long>, n_words array<long>, "
                "terms array<string>, ends array<int>, positions binary")


def _index_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    row = TaskContext.get().partitionId() << 40
    for part in text_slices(batches, limit=SEGMENT_BYTES):
        words, counts = split_words(part.column("text"))
        coded = words.dictionary_encode()
        codes = coded.indices.to_numpy(zero_copy_only=False)
        # Unused positions between documents keep windows, also near ones, from matching across them.
        starts = np.cumsum(counts) - counts + GAP * np.arange(len(counts))
        places = np.arange(len(codes)) + np.repeat(GAP * np.arange(len(counts)), counts)
        positions = places[np.argsort(codes, kind="stable")].astype("<i4").tobytes()
        ends = np.cumsum(np.bincount(codes, minlength=len(coded.dictionary))).astype(np.int32)
        rows = np.arange(row, row + len(counts))
        row += len(counts)
        columns = [pa.array([rows]), pa.array([part.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                   pa.array([part.column("key").to_pylist()], pa.list_(pa.int64())), pa.array([starts]),
                   pa.array([counts]), pa.ListArray.from_arrays(pa.array([0, len(ends)], pa.int32()), coded.dictionary),
                   pa.array([ends]), pa.array([positions], pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in INDEX_SCHEMA.split(", ")])


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Index all words of all documents and store the segments; a null text has no words."""
    rows = id_and_text(docs, id_col, text_col).withColumn("key", row_key("doc_id", "text"))
    return stored(rows.mapInArrow(_index_segments, INDEX_SCHEMA), "word-index")


class Windows(NamedTuple):
    """Test windows of one length: the term number of each word, and each window's item."""

    words: np.ndarray
    items: np.ndarray


class TestBlock(NamedTuple):
    """A bounded part of the test items, ready to be searched for."""

    __test__ = False
    names: list
    terms: pa.Array
    windows: list[Windows]


def _test_block(items: list[tuple], width: int) -> TestBlock:
    words, counts = split_words(pa.array([text for _, text in items], pa.string()))
    coded = words.dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    lengths = np.minimum(counts, width)
    starts = np.cumsum(counts) - counts
    windows = []
    for length in np.unique(lengths[lengths > 0]).tolist():
        own = np.flatnonzero(lengths == length)
        n = counts[own] - length + 1
        first = np.repeat(starts[own], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        windows.append(Windows(codes[first[:, None] + np.arange(length)], np.repeat(own, n)))
    return TestBlock([name for name, _ in items], coded.dictionary, windows)


def _test_blocks(items: DataFrame, width: int) -> Iterator[TestBlock]:
    block, held = [], 0
    for name, text in items.toLocalIterator():
        block.append((name, text))
        held += len(text)
        if held >= BLOCK_CHARS:
            yield _test_block(block, width)
            block, held = [], 0
    if block:
        yield _test_block(block, width)


def _occurrences(windows: Windows, lists: np.ndarray, ends: np.ndarray, positions: np.ndarray,
                 slop: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Window numbers and start positions of all matches in one segment.

    ``lists`` gives the list number of each test term, -1 where the segment lacks it.
    """
    begins = np.concatenate(([0], ends[:-1]))
    sizes = np.where(lists < 0, 0, (ends - begins)[lists])
    alive = np.flatnonzero((sizes[windows.words] > 0).all(axis=1))
    if not len(alive):
        return
    words = windows.words[alive]
    rarest = np.argsort(sizes[words], axis=1, kind="stable")
    used = np.unique(lists[words])
    shift = np.int64(1) << 32
    spans = (ends - begins)[used]
    held = np.repeat(begins[used] - (np.cumsum(spans) - spans), spans) + np.arange(spans.sum())
    keys = np.repeat(used, spans) * shift + positions[held]  # ascending: by list, then by position

    def lists_of(rank: int, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        offset = rarest[which, rank]
        return lists[words[which, offset]], offset

    first, _ = lists_of(0, np.arange(len(words)))
    load = np.cumsum((ends - begins)[first])
    for part in np.split(np.arange(len(words)), np.flatnonzero(np.diff(load // _CANDIDATES)) + 1):
        found, offset = lists_of(0, part)
        n = (ends - begins)[found]
        window = np.repeat(part, n)
        inner = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        start = positions[np.repeat(begins[found], n) + inner] - np.repeat(offset, n)
        for rank in range(1, words.shape[1]):
            if not len(start):
                break
            found, offset = lists_of(rank, window)
            wanted = found * shift + start + offset
            at = np.searchsorted(keys, wanted - slop)
            near = keys[np.minimum(at, len(keys) - 1)]
            ok = (at < len(keys)) & (near <= wanted + slop) & (start + offset + slop >= 0)
            window, start = window[ok], start[ok]
        yield alive[window], start


def _merged(owner: np.ndarray, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join overlapping or touching spans of the same owner."""
    order = np.lexsort((first, owner))
    owner, first, end = owner[order], first[order], end[order]
    wide = np.int64(1) << 32
    reach = np.maximum.accumulate(owner * wide + end)
    opens = np.concatenate(([True], (owner * wide + first)[1:] > reach[:-1]))
    lasts = np.concatenate((np.flatnonzero(opens)[1:] - 1, [len(owner) - 1]))
    return owner[opens], first[opens], reach[lasts] - owner[opens] * wide


MATCH_SCHEMA = "row long, item string, exact boolean, first_word long, end_word long"


def find_matches(index: DataFrame, items: DataFrame, id_col: str = "item_id", text_col: str = "text",
                 width: int = WINDOW_WORDS, near: int = NEAR) -> DataFrame:
    """Where test items occur in the indexed documents.

    A window is ``width`` consecutive words of an item, or all words of a shorter one. Result rows are the
    maximal runs of document words (``first_word`` to ``end_word``, exclusive) that windows of one item cover:
    ``exact`` for windows that occur word for word, otherwise for those whose every word occurs within
    ``near`` words of its place. Items are searched for in blocks of bounded size, whatever their number.
    """
    if 2 * near >= GAP:
        raise ValueError(f"near matches may allow for less than {GAP // 2} words")
    test = items.select(F.col(id_col).cast("string"), F.coalesce(F.col(text_col), F.lit("")))
    spark, found = index.sparkSession, None
    for block in _test_blocks(test, width):
        shared = spark.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            test = shared.value
            for batch in batches:
                for i in range(batch.num_rows):
                    yield from _search_segment(test, {n: batch.column(n)[i] for n in batch.schema.names}, near)

        part = index.select("rows", "starts", "terms", "ends", "positions").mapInArrow(search, MATCH_SCHEMA)
        found = part if found is None else found.unionAll(part)
    return spark.createDataFrame([], MATCH_SCHEMA) if found is None else found


def _search_segment(test: TestBlock, segment: dict, near: int) -> Iterator[pa.RecordBatch]:
    lists = pc.fill_null(pc.index_in(test.terms, value_set=segment["terms"].values), -1).to_numpy(
        zero_copy_only=False).astype(np.int64)
    ends = segment["ends"].values.to_numpy(zero_copy_only=False).astype(np.int64)
    if not len(ends):
        return
    positions = np.frombuffer(segment["positions"].as_py(), "<i4").astype(np.int64)
    starts = segment["starts"].values.to_numpy(zero_copy_only=False)
    rows = segment["rows"].values.to_numpy(zero_copy_only=False)
    for slop in (0, near) if near else (0,):
        hits = [(windows.items[w], s, s + windows.words.shape[1]) for windows in test.windows
                for w, s in _occurrences(windows, lists, ends, positions, slop) if len(w)]
        if not hits:
            continue
        item, first, end = [np.concatenate(x) for x in zip(*hits, strict=True)]
        # A near match may begin or end in the gap beside its document.
        doc = np.clip(np.searchsorted(starts - GAP // 2, first, "right") - 1, 0, None)
        first = np.maximum(first, starts[doc])
        end = np.minimum(end, np.append(starts[1:] - GAP, positions.max() + 1)[doc])
        owner, first, end = _merged(item * len(rows) + doc, first, end)
        item, doc = np.divmod(owner, len(rows))
        yield pa.RecordBatch.from_arrays(
            [pa.array(rows[doc]), pa.array([test.names[i] for i in item.tolist()], pa.string()),
             pa.array(np.full(len(doc), slop == 0)), pa.array(first - starts[doc]), pa.array(end - starts[doc])],
            [c.split()[0] for c in MATCH_SCHEMA.split(", ")])


def _covered(spans: Column) -> Column:
    """How many words a set of ``(first_word, end_word)`` spans covers."""
    start = F.struct(F.lit(0).cast("long").alias("reach"), F.lit(0).cast("long").alias("total"))
    return F.aggregate(F.array_sort(spans), start, lambda acc, s: F.struct(
        F.greatest(acc["reach"], s["end_word"]).alias("reach"),
        (acc["total"] + F.greatest(F.lit(0).cast("long"), s["end_word"] - F.greatest(acc["reach"], s["first_word"])))
        .alias("total")), lambda acc: acc["total"])


def contamination(docs: DataFrame, items: DataFrame, near: int = NEAR) -> DataFrame:
    """Per document, how many words lie inside occurring test windows and which items they come from.

    Every row of ``docs`` gives one row, repeated rows included. A null text has no words. Items without an id
    count in ``n_hit`` but are not named or counted. ``n_near`` counts the items that match at least
    nearly, each word within a few words of its place. ``key`` is the row key of the document.
    """
    index = build_index(docs)
    matches = find_matches(index, items, near=near)
    exact = F.when(F.col("exact"), F.col("item"))
    found = matches.groupBy("row").agg(
        _covered(F.collect_set(F.when(F.col("exact"), F.struct("first_word", "end_word")))).alias("n_hit"),
        F.array_sort(F.collect_set(exact)).alias("items"), F.count_distinct("item").alias("n_near"))
    rows = index.select(F.inline(F.arrays_zip("rows", "ids", "keys", "n_words")))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    names = F.coalesce("items", F.array().cast("array<string>"))
    return rows.join(found, rows["rows"] == found["row"], "left").select(
        F.col("ids").alias("doc_id"), "n_words", n_hit.alias("n_hit"), F.size(names).cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.col("keys").alias("key"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each document repeats passages of the benchmark items."""
    return contamination(read_corpus_table(spark, data_dir, "documents"),
                         read_corpus_table(spark, data_dir, "benchmark")).drop("key")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents in which no benchmark window occurs."""
    hit = contamination(docs, read_corpus_table(spark, data_dir, "benchmark"), near=0).where("contaminated")
    hit = hit.select(F.col("key").alias("hit_key")).distinct()
    return whole_rows(docs).join(hit, row_key() == F.col("hit_key"), "left_anti").select("row.*")
