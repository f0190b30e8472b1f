"""Document fingerprints by winnowing.

Every run of ``GRAM`` characters is hashed with a rolling hash. From each window of ``WINDOW`` consecutive
hashes the smallest is kept, the rightmost one on ties, together with its position. Two texts that share a
passage of ``GRAM + WINDOW - 1`` characters or more therefore always share a kept hash, and the positions
say where the passage lies in each.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meltline.llm.tables import id_and_text, read_corpus_table, text_slices

# Together they find every shared passage of 10 characters, which is half of a text of 20.
GRAM = 6
WINDOW = 5

_POS_BITS = 28
_POS_MASK = (1 << _POS_BITS) - 1
_HASH_BITS = 64 - _POS_BITS
_BASE = 0x9E3779B97F4A7C15  # odd, so no character is lost modulo 2**64
_CHUNK = 1 << 20  # hashes computed at once, which bounds memory for very long texts


def _gram_hashes(points: np.ndarray, gram: int) -> np.ndarray:
    """Polynomial hash of every run of ``gram`` code points, by joining runs of doubling length."""
    n = len(points) - gram + 1
    block, size = points.astype(np.uint64) + np.uint64(1), 1
    out, done = np.zeros(n, np.uint64), 0
    while gram:
        power = np.uint64(pow(_BASE, size, 1 << 64))
        if gram & 1:
            out = out * power + block[done:done + n]
            done += size
        gram >>= 1
        if gram:
            block = block[:-size] * power + block[size:]
            size *= 2
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    return out >> np.uint64(_POS_BITS)


def _window_minima(values: np.ndarray, window: int) -> np.ndarray:
    """Minimum of every ``window`` consecutive values; of all values where there are fewer."""
    window = min(window, len(values))
    size = 1
    while size * 2 <= window:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = window - size
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def winnow(text: str, gram: int = GRAM, window: int = WINDOW) -> np.ndarray:
    """The kept hashes in order of position, each as ``hash << 28 | (2**28 - 1 - position)``.

    With the inverted position in the low bits the smallest value of a window is its smallest hash and, on
    ties, the rightmost. A text shorter than ``gram`` has the hash of the whole text; an empty one has none.
    """
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    if not len(points):
        return np.zeros(0, np.uint64)
    gram = min(gram, len(points))
    kept = []
    for start in range(0, max(1, len(points) - gram - window + 2), _CHUNK):
        hashes = _gram_hashes(points[start:start + _CHUNK + gram + window - 2], gram)
        places = np.arange(start, start + len(hashes), dtype=np.uint64) & np.uint64(_POS_MASK)
        minima = _window_minima(hashes << np.uint64(_POS_BITS) | np.uint64(_POS_MASK) - places, window)
        kept.append(minima[np.concatenate(([True], minima[1:] != minima[:-1]))])
    out = np.concatenate(kept)
    return out[np.concatenate(([True], out[1:] != out[:-1]))]


def kept_hashes(prints: np.ndarray) -> np.ndarray:
    """The distinct hashes of a fingerprint, without positions."""
    return np.unique(prints >> np.uint64(_POS_BITS))


def kept_positions(prints: np.ndarray) -> np.ndarray:
    """Where each kept run of characters starts (modulo 2**28)."""
    return (np.uint64(_POS_MASK) - (prints & np.uint64(_POS_MASK))).astype(np.int64)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Shared share of two texts' distinct kept hashes (Jaccard); two empty texts are alike."""
    if not len(a) and not len(b):
        return 1.0
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both)


def encode_prints(prints: np.ndarray) -> str:
    """A fingerprint as text, complete but compact: base64 of compressed records of a hash and the way to its position.

    That way is short, so a record takes 5 bytes, not 8. The first byte gives their width.
    """
    ways = np.diff(kept_positions(prints), prepend=0).astype(np.uint64) & np.uint64(_POS_MASK)
    records = (ways << np.uint64(_HASH_BITS) | prints >> np.uint64(_POS_BITS)).astype("<u8")
    width = -(-int(records.max(initial=1)).bit_length() // 8)
    data = records.view(np.uint8).reshape(-1, 8)[:, :width].tobytes()
    return base64.b64encode(bytes([width]) + zlib.compress(data)).decode() if data else ""


def decode_prints(value: str) -> np.ndarray:
    """The inverse of ``encode_prints``."""
    if not value:
        return np.zeros(0, np.uint64)
    data = base64.b64decode(value)
    records = np.frombuffer(zlib.decompress(data[1:]), np.uint8).reshape(-1, data[0])
    records = np.pad(records, ((0, 0), (0, 8 - data[0]))).view("<u8").reshape(-1)
    places = np.cumsum(records >> np.uint64(_HASH_BITS)) & np.uint64(_POS_MASK)
    return records << np.uint64(_POS_BITS) | np.uint64(_POS_MASK) - places


def with_successors(docs: DataFrame, buckets: int) -> DataFrame:
    """Deal documents into runs of neighbouring ids, each followed by a copy of the row that comes next.

    Columns: ``bucket``, ``ahead`` (true for the copy), ``doc_id``, ``text``; sorted within partitions. The
    last run is followed by the first row of the table. Texts are shuffled once, and a run holds about
    ``1 / buckets`` of the rows. Rows without an id have no place in the order; they get runs of their own.
    """
    place = F.col("doc_id").cast("double")
    found = docs.agg(F.min(place).alias("first"), F.percentile_approx(
        place, [i / buckets for i in range(1, buckets)], 10 * buckets).alias("cuts")).first()
    if found["first"] is None:
        cuts = [0.0]
    else:
        cuts = sorted({found["first"], *(found["cuts"] or [])})
    # The cuts are ids of the table, so the first row of each run is known without looking for it.
    runs = Bucketizer(splits=[*cuts, 1e300, float("inf")], inputCol="place", outputCol="run", handleInvalid="keep")
    placed = runs.transform(docs.withColumn("place", place)).withColumn("run", F.col("run").cast("int"))
    before = F.when(F.col("run") == 0, len(cuts) - 1).otherwise(F.col("run") - 1)
    own = F.struct(F.col("run").alias("bucket"), F.lit(False).alias("ahead"))
    copy = F.struct(before.alias("bucket"), F.lit(True).alias("ahead"))
    apart = F.struct((-1 - F.pmod(F.xxhash64("text"), F.lit(buckets))).cast("int").alias("bucket"),
                     F.lit(False).alias("ahead"))
    deals = (F.when(F.col("doc_id").isNull(), F.array(apart))
             .when(F.col("place").isin(cuts), F.array(own, copy))
             .otherwise(F.array(own)))
    return (placed.select(F.inline(deals), "doc_id", "text").repartition("bucket")
            .sortWithinPartitions("bucket", "ahead", "doc_id", "text"))


SCHEMA = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def _compared(doc: tuple, following: tuple) -> tuple:
    """One result row from ``(doc_id, text, prints, hashes)`` of a document and of the next one."""
    doc_id, text, prints, hashes = doc
    half = len(text) // 2
    edited = text[:len(text) - half] + following[1][:half]
    edited_prints = winnow(edited)
    return (doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), encode_prints(prints),
            encode_prints(edited_prints), likeness(hashes, kept_hashes(edited_prints)),
            likeness(hashes, following[3]))


def _compare_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    nothing = (None, "", np.zeros(0, np.uint64), np.zeros(0, np.uint64))
    names = [part.split()[0] for part in SCHEMA.split(", ")]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)

    waiting = run = None
    for part in text_slices(batches):
        rows = []
        for bucket, ahead, doc_id, text in zip(*[part.column(i).to_pylist() for i in range(4)], strict=True):
            if waiting and bucket != run:
                rows.append(_compared(waiting, nothing))
                waiting = None
            if ahead and not waiting:
                continue  # a further row with the id of the next run's first row
            prints = winnow(text)
            doc = (doc_id, text, prints, kept_hashes(prints))
            if waiting:
                rows.append(_compared(waiting, doc if doc_id is not None else nothing))
            waiting, run = (None if ahead else doc), bucket
        if rows:
            yield packed(rows)
    if waiting:
        yield packed([_compared(waiting, nothing)])


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text and compare it with an edited copy and with the next document.

    The edited copy ends with the beginning of the next document by ascending id (after the last: the first)
    in place of its last half. Equal texts have equal fingerprints. A null text counts as empty. Rows with
    equal ids follow each other by text, repeated rows included. A row without an id is compared with an
    empty text. An empty table gives an empty result.
    """
    rows = id_and_text(docs, id_col, text_col)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return with_successors(rows, 8 * parts).mapInArrow(_compare_runs, SCHEMA)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winnowing fingerprints of all documents and of their edited copies, with the likeness of both."""
    return fingerprint_documents(read_corpus_table(spark, data_dir, "documents"))
