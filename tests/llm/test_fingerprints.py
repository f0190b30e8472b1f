"""Winnowing against its definition, and the order of neighbours against a plain loop."""

import hashlib
import random

import numpy as np
import pytest

from meltline.llm import fingerprints as fp


def slow_winnow(text, gram, window):
    """Hash and position of every window's smallest hash, the rightmost on ties."""
    points = np.array([ord(c) for c in text], np.uint32)
    hashes = fp._gram_hashes(points, min(gram, len(points))).tolist() if text else []
    kept = []
    for start in range(max(1, len(hashes) - window + 1) if hashes else 0):
        span = hashes[start:start + window]
        place = max(start + i for i, h in enumerate(span) if h == min(span))
        if not kept or kept[-1] != (hashes[place], place):
            kept.append((hashes[place], place))
    return kept


@pytest.mark.parametrize("chunk", [1 << 20, 7])
def test_winnow_equals_definition(monkeypatch, chunk):
    monkeypatch.setattr(fp, "_CHUNK", chunk)
    rng = random.Random(4)
    for _ in range(300):
        text = "".join(rng.choices("abé😀 ", k=rng.randint(0, 60)))
        got = fp.winnow(text, 3, 5)
        assert list(zip((got >> np.uint64(28)).tolist(), fp.kept_positions(got).tolist())) == slow_winnow(text, 3, 5)
        assert np.array_equal(fp.decode_prints(fp.encode_prints(got)), got)


def test_encoded_fingerprints_are_compact_and_complete():
    text = "".join(random.Random(6).choices("abcdefghijklmnop ", k=5000))
    for prints in (fp.winnow(text), fp.winnow(text, 6, 900), fp.winnow("a"), fp.winnow("")):
        assert np.array_equal(fp.decode_prints(fp.encode_prints(prints)), prints)
    assert len(fp.encode_prints(fp.winnow(text))) < 7 * len(fp.winnow(text))


def test_shared_passage_is_always_found():
    rng = random.Random(5)
    for _ in range(50):
        shared = "".join(rng.choices("abcdefgh ", k=fp.GRAM + fp.WINDOW - 1))
        a, b = ["".join(rng.choices("ijklmnop ", k=rng.randint(0, 300))) + shared
                + "".join(rng.choices("qrstuvw ", k=rng.randint(0, 300))) for _ in range(2)]
        assert fp.likeness(fp.kept_hashes(fp.winnow(a)), fp.kept_hashes(fp.winnow(b))) > 0


def test_short_texts_resemble_their_edited_copies(spark):
    rng = random.Random(7)
    rows = [(n, "".join(rng.choices("abcdefghijklmnop ", k=n))) for n in range(20, 111)]
    got = fp.fingerprint_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows) and min(r.near_edited for r in got) > 0


def expected(rows):
    """Edited text and next text by a loop over the sorted rows."""
    order = sorted((i, t or "") for i, t in rows if i is not None)
    out = [(i, t, order[(k + 1) % len(order)][1]) for k, (i, t) in enumerate(order)]
    out += [(None, t or "", "") for i, t in rows if i is None]
    found = []
    for i, text, nxt in out:
        half = len(text) // 2
        edited = text[:len(text) - half] + nxt[:half]
        found.append((i is None, i or 0, len(text), hashlib.sha256(edited.encode()).hexdigest(),
                      fp.encode_prints(fp.winnow(text)), fp.encode_prints(fp.winnow(edited)),
                      fp.likeness(fp.kept_hashes(fp.winnow(text)), fp.kept_hashes(fp.winnow(nxt)))))
    return sorted(found)


@pytest.mark.parametrize("rows", [
    [],
    [(5, "only one row")],
    [(None, "x"), (None, None)],
    [(i * 3 % 101, "word %d é " % i * (i % 40)) for i in range(101)] + [(None, "no id"), (7, "again"), (7, "again"),
                                                                       (200, None), (201, "z" * 30_000)],
])
def test_neighbours(spark, rows):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, place string, run int")
    got = fp.fingerprint_documents(docs.repartition(3)).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.n_chars, r.edited_sha256, r.fingerprint, r.edited_fingerprint,
                   r.near_next) for r in got) == expected(rows)
    assert all(0 <= r.near_edited <= 1 for r in got)
