"""Token counts, ids and packed files against the tokenizer libraries themselves."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from meltline.llm import token_counts, token_files
from meltline.llm.bytepair import PieceEncoder, read_tokenizer, tokenizer_path

PARTS = ["a", "b", "'", "s", "t", "re", "ll", " ", "  ", "\n", "\t", "1", "2", "é", "ß", "!", "#", "　", "漢", "😀",
         "​", "ve", "'s", "½", "٣", "\r", "\x00", "\x85", "\x1c", "word", "<|endoftext|>", "<|"]


def odd_texts(n):
    rng = random.Random(1)
    return ["".join(rng.choices(PARTS, k=rng.randint(0, 14))) for _ in range(n)] + ["", "word " * 9000]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_equals_library(name):
    texts = odd_texts(4000)
    if name.endswith(".json"):
        want = [e.ids for e in Tokenizer.from_file(tokenizer_path(name)).encode_batch(texts, add_special_tokens=False)]
    else:
        want = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path(name)).encode(texts)
    encoder = PieceEncoder(*read_tokenizer(tokenizer_path(name)))
    array = pa.array(["skipped", *texts]).slice(1)
    ids, counts = encoder.ids(array)
    assert counts.tolist() == encoder.counts(array).tolist() == [len(w) for w in want]
    assert ids.tolist() == [i for w in want for i in w]


def test_packing_round_trip():
    rng = np.random.default_rng(1)
    for n in [0, 1, 59, 255, 256, 257, 5000]:
        for top in (1, 2, 9, 17, 300, 50_257, 1 << 20, 1 << 32):
            ids = (rng.integers(0, top, n) >> rng.integers(0, 20, n)).astype(np.uint32)
            words, block_words, escapes, block_escapes = token_files.pack_ids(ids)
            assert np.array_equal(token_files.unpack_ids(words, block_words, escapes, n), ids)
            assert block_words.sum() == len(words) and block_escapes.sum() == len(escapes)
            if n == 5000 and top <= 50_257:  # the second block alone
                a, b = block_words[0], block_words[:2].sum()
                assert np.array_equal(token_files.unpack_ids(words[a:b], block_words[1:2], escapes, 256), ids[256:512])


def rows():
    texts = odd_texts(150)
    return [(i * 7 % 152, t) for i, t in enumerate(texts)] + [(None, "x"), (500, None), (3, "again"), (3, "again")]


def test_files_keep_order_and_ids(spark, library):
    docs = spark.createDataFrame([(i, t, 5, 6) for i, t in rows()], "doc_id long, text string, start int, part int")
    got = token_files.tokenize_to_files(spark, docs.repartition(3), "").collect()
    want, start = [], 0
    for i, text in sorted(rows(), key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, got), key=lambda r: r[1]) == want


def test_counts(spark, library):
    docs = spark.createDataFrame([(i, t, 5) for i, t in rows()], "doc_id long, text string, n_tokens int")
    got = token_counts.count_tokens(docs).collect()
    want = [(str(i), len((t or "").encode()), n := len(library.encode(t or "", add_special_tokens=False).ids), n > 512)
            for i, t in rows()]
    assert sorted((str(r[0]), *r[1:]) for r in got) == sorted(want)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_counts.count_tokens(docs).count() == 0
    assert token_files.tokenize_to_files(spark, docs, "").count() == 0
