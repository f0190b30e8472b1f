"""Collocations against counts of all phrases in plain Python."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from meltline.llm import collocations as co


def slow_collocations(rows, least, top):
    """``rows``: (lang, text) pairs."""
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, seen in counts.items():
        kept = {p: a for p, a in seen.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for p, a in kept.items():
            if len(p) == 3:
                for part in (p[:2], p[1:]):
                    inside[part] = max(inside[part], a)
        scored = []
        for p, a in kept.items():
            if len(p) == 2 and 100 * inside[p] >= 50 * a and inside[p]:
                continue
            score, _, l, r = min((10**6 * a * a // (seen[p[:k]] * seen[p[k:]]), k, seen[p[:k]], seen[p[k:]])
                                 for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top])]
    return sorted(out)


def made_up_rows(rng):
    words = ["The", "cat", "sat", "é", "on", "\x1c", "mat", "z" * 30, "x1"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", " ", "\t", "  ", ". ", ",", "\n", " \x0b"]) for _ in range(
        rng.randint(0, 60))) for _ in range(200)]
    rows = [(rng.choice(["en", "de", None, "und", "x\ty", ""]), t) for t in texts]
    return [*rows, rows[0], rows[0], ("en", None), (None, ""), ("en", "only"), ("fr", "never often enough")]


@pytest.mark.parametrize("top", [7, 2000])
def test_equal_to_slow_counts(spark, top, monkeypatch):
    rows = made_up_rows(random.Random(top))
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 AS slice", "2 AS a", "3 AS shard")
    got = co.collocations(docs.repartition(3), least=5, top=top).collect()
    assert sorted(map(tuple, got)) == slow_collocations(rows, 5, top)
    assert co.collocations(docs.limit(0)).collect() == []


def test_filter_keeps_every_phrase():
    rng = np.random.default_rng(1)
    first = rng.integers(1, 1 << 32, 5000, np.uint32)
    rest = rng.integers(0, 1 << 63, 5000, np.uint64)
    again = rng.integers(0, 5000, 9000)
    found = co.CountingFilter.of(first[again], rest[again])
    want = Counter(zip(first[again].tolist(), rest[again].tolist(), strict=True))
    assert dict(zip(zip(found.first().tolist(), found.remainders.tolist(), strict=True), found.counts.tolist(), strict=True)) == want


def test_very_long_text_is_counted_whole(spark, monkeypatch):
    text = "a b c " * 400_000 + "w" * 2_000_000
    got = co.collocations(spark.createDataFrame([("en", text)], "lang string, text string")).collect()
    assert [(r["phrase"], r["a"], r["n"]) for r in got] == [(p, n, 1_200_001) for p, n in (
        ("a b c", 400_000), ("b c a", 399_999), ("c a b", 399_999))]
