"""Shared helpers of the corpus jobs: reading tables and walking Arrow batches in bounded slices."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meltline.session import checkpoint_dir
from meltline.sources.tables import table_path

# Text handled at once by vectorised code, whose temporary arrays take about 20 bytes per byte of text.
SLICE_BYTES = 2 << 20

# Text sent to a Python worker at once. Spark's own default lets long texts take several hundred MB per task.
BATCH_BYTES = "8m"
_BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# For files whose rows may hold megabytes each. By default Parquet looks at the size of what it has gathered only after
# 100 rows, and readers take up to 4,096 rows of a row group at once.
LARGE_ROWS = {"parquet.page.size.row.check.min": 1, "parquet.block.size": 16 << 20}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``<data_dir>/<name>.parquet``, from any file system Spark can read.

    Also lowers the session's limit on Arrow batches to ``BATCH_BYTES``, for the jobs that read the table.
    """
    spark.conf.set(_BATCH_CONF, BATCH_BYTES)
    return spark.read.parquet(table_path(data_dir, name))


def id_and_text(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the text, a null text as the empty one; other columns are never read."""
    return df.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """A key that only rows with the same id and text share; never null."""
    return F.xxhash64(F.col(id_col), F.col(text_col))


def whole_rows(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all columns together as ``row``, so that no name added later can clash with one.

    ``select("row.*")`` gives the columns back.
    """
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def merge_join(left: DataFrame, right: DataFrame, on: Column | str | list[str], how: str = "inner") -> DataFrame:
    """Join two tables that both grow with the corpus, without ever sending one of them to every executor.

    Spark guesses sizes from compressed files and doesn't foresee rows that ``explode`` adds, so by its own choice it
    may collect a table that the driver can't hold.
    """
    return left.join(right.hint("merge"), on, how)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows holding about ``limit`` bytes of text; a longer text comes alone.

    After each batch, memory that Arrow no longer uses goes back to the system, as workers outlive their tasks.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        start = held = 0
        for i, size in enumerate(sizes.tolist()):
            if held and held + size > limit:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if start < batch.num_rows:
            yield batch.slice(start)
        pa.default_memory_pool().release_unused()


def split_runs(texts: pa.Array, fold: np.ndarray, inside: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in order, and how many each text has.

    ``fold`` maps every byte to the one it counts as, ``inside`` tells which of those belong to words. All bytes
    outside ASCII must be kept and belong to words, so that characters stay whole. ``texts`` has no nulls.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    if offsets[0] == offsets[-1]:
        return pa.array([], pa.string()), np.zeros(len(texts), np.int64)
    data = fold[np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]]
    in_word = inside[data]
    begins = np.concatenate(([True], in_word[1:] != in_word[:-1], [True]))
    begins[offsets - offsets[0]] = True
    edges = np.flatnonzero(begins).astype(np.int32)
    is_word = in_word[edges[:-1]]
    runs = pa.StringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges), pa.py_buffer(data))
    counts = np.diff(np.searchsorted(edges[:-1][is_word], offsets - offsets[0]))
    return runs.filter(pa.array(is_word)), counts


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder beside the session's checkpoints and read it back.

    What follows reads the files instead of repeating the work, also after executors are lost.
    """
    path = os.path.join(checkpoint_dir(df.sparkSession), f"{name}-{uuid.uuid4().hex}")
    df.write.options(**LARGE_ROWS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
