"""Token files: document ids packed into 64-bit words, in order of document id.

The format is Simple-8b. The top four bits of each word select how many ids share the other sixty, from sixty
of one bit to three of twenty; larger ids are marked by an escape and kept apart as 32-bit values. Every
``BLOCK`` ids start a new word, and the number of words and escapes of each block is stored, so that blocks are
written and read independently, all at once with array operations. Blocks lie in chunks, one Parquet row each,
beside the documents' ids and lengths; any reader of Parquet can find a document's ids without other files.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meltline.llm.bytepair import piece_encoder, read_tokenizer, tokenizer_path
from meltline.llm.tables import LARGE_ROWS, id_and_text, read_corpus_table, text_slices
from meltline.session import checkpoint_dir

END_ID = 2
BLOCK = 256

# How many ids share a word and how many bits each has, by selector.
SELECTORS = ((60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20))
ESCAPE = (1 << 20) - 1  # stands for the next value of the escapes
_BITS = np.repeat(np.arange(21, dtype=np.uint8), [1, *(1 << k for k in range(20))])  # how many a value needs


def _selectors(values: np.ndarray) -> np.ndarray:
    """The first selector that holds the values from each position on; ``values`` end with enough zeros."""
    needed = _BITS[values]
    widest, shorter = {1: needed}, 1  # bits needed by runs of so many values
    for count in (2, *sorted(c for c, _ in SELECTORS)):
        run, shift = widest[shorter].copy(), count - shorter  # two overlapping shorter runs cover this one
        np.maximum(run[:-shift], run[shift:].copy(), out=run[:-shift])
        widest[count], shorter = run, count
    choice = np.full(len(values), len(SELECTORS) - 1, np.int8)
    for i, (count, bits) in reversed(list(enumerate(SELECTORS[:-1]))):
        choice[widest[count] <= bits] = i
    return choice


def pack_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words, words per block, escapes and escapes per block of an array of ids below 2**32."""
    n_blocks = -(-len(ids) // BLOCK)
    if not n_blocks:
        return np.zeros(0, np.uint64), np.zeros(0, np.int32), np.zeros(0, np.uint32), np.zeros(0, np.int32)
    grid = np.zeros((n_blocks, BLOCK + 60), np.uint64)  # padded with zeros, which fit any selector
    padded = np.zeros(n_blocks * BLOCK, np.uint64)
    padded[:len(ids)] = ids
    large = padded >= ESCAPE
    escapes, n_escapes = padded[large].astype(np.uint32), large.reshape(n_blocks, BLOCK).sum(axis=1)
    grid[:, :BLOCK] = np.where(large, ESCAPE, padded).reshape(n_blocks, BLOCK)
    flat = grid.reshape(-1)
    choice = _selectors(flat)
    counts = np.array([c for c, _ in SELECTORS])
    at, ends = np.arange(n_blocks) * (BLOCK + 60), np.arange(n_blocks) * (BLOCK + 60) + BLOCK
    ends[-1] -= n_blocks * BLOCK - len(ids)
    block, found, used = np.arange(n_blocks), [], []
    while len(at):  # one word of every block that has ids left
        found.append(at)
        used.append(block)
        at = at + counts[choice[at]]
        left = at < ends[block]
        at, block = at[left], block[left]
    found = np.sort(np.concatenate(found))
    picked = choice[found]
    words = picked.astype(np.uint64) << np.uint64(60)
    for i, (count, bits) in enumerate(SELECTORS):
        own = np.flatnonzero(picked == i)
        for k in range(count if len(own) else 0):
            words[own] |= flat[found[own] + k] << np.uint64(k * bits)
    return words, np.bincount(np.concatenate(used), minlength=n_blocks).astype(np.int32), escapes, n_escapes.astype(
        np.int32)


def unpack_ids(words: np.ndarray, block_words: np.ndarray, escapes: np.ndarray, n_ids: int) -> np.ndarray:
    """The ids of consecutive whole blocks; ``n_ids`` is their number, as the last block may be short."""
    picked = (words >> np.uint64(60)).astype(np.int64)
    counts = np.array([c for c, _ in SELECTORS])[picked]
    ends = np.cumsum(counts)
    first_word = np.cumsum(block_words) - block_words
    block = np.repeat(np.arange(len(block_words)), block_words)
    inner = ends - counts - (ends - counts)[first_word][block] if len(words) else ends
    out = np.zeros(len(block_words) * BLOCK, np.uint32)
    for i, (count, bits) in enumerate(SELECTORS):
        own = np.flatnonzero(picked == i)
        for k in range(count if len(own) else 0):
            valid = own[inner[own] + k < BLOCK]
            out[block[valid] * BLOCK + inner[valid] + k] = words[valid] >> np.uint64(k * bits) & np.uint64(
                (1 << bits) - 1)
    out[out == ESCAPE] = escapes
    return out[:n_ids]


CHUNK_SCHEMA = ("part int, chunk int, ids_before long, n_ids long, doc_ids array<long>, doc_lengths array<long>, "
                "block_words array<int>, words binary, block_escapes array<int>, escapes binary")


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = END_ID,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode all texts and write them to ``path``, each followed by ``end_id``.

    Documents lie in ascending order of id over parts and chunks, those without an id first, equal ids by text.
    A null text is written as ``end_id`` alone.
    """
    kind, content = read_tokenizer(tokenizer or tokenizer_path())

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = piece_encoder(kind, content), TaskContext.get().partitionId(), 0
        for chunk, rows in enumerate(text_slices(batches)):
            ids, lengths = encoder.ids(rows.column("text"))
            ids = np.insert(ids, np.cumsum(lengths), end_id)
            words, block_words, escapes, block_escapes = pack_ids(ids)
            values = [part, chunk, before, len(ids), rows.column("doc_id").to_pylist(), lengths + 1, block_words,
                      words.astype("<u8").tobytes(), block_escapes, escapes.astype("<u4").tobytes()]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()),
                     pa.list_(pa.int32()), pa.binary(), pa.list_(pa.int32()), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types, strict=True)],
                                             [c.split()[0] for c in CHUNK_SCHEMA.split(", ")])
            before += len(ids)

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (id_and_text(docs, id_col, text_col).repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(packed, CHUNK_SCHEMA).write.options(**LARGE_ROWS).parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files at ``path``: where its ids start among all ids, their number and checksum."""
    chunks = spark.read.schema(CHUNK_SCHEMA).parquet(path)
    # One row per part, as many as the files have.
    parts = chunks.groupBy("part").agg(F.sum("n_ids").alias("part_ids")).select(
        "part", (F.sum("part_ids").over(Window.orderBy("part")) - F.col("part_ids")).alias("part_start"))

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                c = {name: batch.column(name)[row] for name in batch.schema.names}
                lengths = c["doc_lengths"].values.to_numpy()
                ids = unpack_ids(np.frombuffer(c["words"].as_py(), "<u8"), c["block_words"].values.to_numpy(),
                                 np.frombuffer(c["escapes"].as_py(), "<u4"), c["n_ids"].as_py()).astype("<u4")
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(ids[e - n:e]) for e, n in zip(ends.tolist(), lengths.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [c["doc_ids"].values, pa.array(ends - lengths + c["start"].as_py()), pa.array(lengths),
                     pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return chunks.join(F.broadcast(parts), "part").select(
        "doc_ids", "doc_lengths", "n_ids", "block_words", "words", "escapes",
        (F.col("part_start") + F.col("ids_before")).alias("start")).mapInArrow(
        unpacked, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenize_to_files(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the documents' token files to a fresh folder beside the session's checkpoints and read them back."""
    path = os.path.join(checkpoint_dir(spark), f"token-files-{uuid.uuid4().hex}")
    write_token_files(docs, path)
    return read_token_files(spark, path)


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token files of all documents, checked by reading every document's ids back."""
    return tokenize_to_files(spark, read_corpus_table(spark, data_dir, "documents"), data_dir)
