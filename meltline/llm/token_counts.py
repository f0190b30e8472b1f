"""Token counts of whole documents, from pre-token frequencies instead of token ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from meltline.llm.bytepair import piece_encoder, read_tokenizer, tokenizer_path
from meltline.llm.tables import id_and_text, read_corpus_table, text_slices

CONTEXT_TOKENS = 512


def count_tokens(docs: DataFrame, tokenizer: str | None = None, limit: int = CONTEXT_TOKENS,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) per row.

    ``tokenizer`` is the path of a ``.json`` or ``.model`` file, by default one in TOKENIZER_DIR. Within a slice
    of documents every distinct pre-token is encoded once and its number of pieces is joined to the documents
    that hold it. Nothing is shuffled: a corpus-wide table of pre-tokens would move more data than the texts.
    A null text counts as empty and has no tokens.
    """
    kind, content = read_tokenizer(tokenizer or tokenizer_path())

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(kind, content)
        for part in text_slices(batches, limit=8 << 20):
            tokens = encoder.counts(part.column("text"))
            sizes = pc.binary_length(part.column("text")).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), sizes, pa.array(tokens.astype(np.int64)), pa.array(tokens > limit)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return id_and_text(docs, id_col, text_col).mapInArrow(
        counted, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    return count_tokens(read_corpus_table(spark, data_dir, "documents"))
