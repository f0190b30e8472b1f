"""Removal of repeated passages against a search of all windows in plain Python."""

import random
import re

import pytest
from pyspark.sql import functions as F

from meltline.llm.repeats import COVER, PERIOD, remove_repeats


def slow_removal(rows, width):
    """``rows``: (id, text) pairs; per row its words, how many go, and the rest."""
    split = [(i if i is not None else 1 << 62, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text in rows]
    first = {}
    for i, words in split:
        for k in range(len(words) - width + 1):
            window = tuple(words[k:k + width])
            first[window] = min(first.get(window, i), i)
    out = []
    for i, words in split:
        gone = set()
        for k in range(len(words) - width + 1):
            if first[tuple(words[k:k + width])] < i:
                gone |= set(range(k, k + width))
        out.append((len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return out


def made_up_rows(rng):
    passages = [[rng.choice(["été", "x", "Y", "longer", "12"]) + str(rng.randrange(40)) for _ in range(n)]
                for n in (12, 13, 14, 20, 60)]
    rows = []
    for i in range(120):
        words = []
        for _ in range(rng.randint(0, 5)):
            words += rng.choice(passages) if rng.random() < 0.5 else [str(rng.randrange(10**6)) for _ in range(rng.randint(0, 30))]
        rows.append((i * 3, rng.choice([" ", "\n", " \t "]).join(words)))
    rows += [(5, None), (6, ""), (7, " \n "), (None, " ".join(passages[4])), (None, " ".join(passages[4]))]
    rows += [rows[3], rows[3], (rows[4][0], " ".join(passages[3] * 3)), (1000, "\x1c \x85 " * 50), (1001, "\x1c \x85 " * 50)]
    rng.shuffle(rows)
    return rows


def test_cover_has_every_distance():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@pytest.mark.parametrize("width", [7, 13])
def test_equal_to_slow_removal(spark, width):
    rows = made_up_rows(random.Random(width))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("slice", F.lit(1)).withColumn("answers", F.lit("x"))
    got = remove_repeats(docs.repartition(5), width).collect()
    wanted = slow_removal(rows, width)
    assert sorted(map(repr, (tuple(r) for r in got))) == sorted(repr((i, *w)) for (i, _), w in zip(rows, wanted, strict=True))
    assert any(w[1] for w in wanted)


def test_very_long_text_and_empty_table(spark):
    long = " ".join(str(k % 5000) for k in range(300_000)) + " " + "w" * 3_000_000
    docs = spark.createDataFrame([(1, long), (2, "new " + long)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in remove_repeats(docs).collect()}
    assert (got[1]["n_removed"], got[1]["text"]) == (0, long)
    assert (got[2]["n_words"], got[2]["n_removed"], got[2]["text"]) == (300_002, 300_001, "new")
    assert remove_repeats(docs.limit(0)).collect() == []
