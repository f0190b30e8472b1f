"""The positional index against a plain search for every window."""

import hashlib
import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from meltline.llm import decontamination as dc
from meltline.llm.tables import stored

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, near=0):
    out = []
    for i, text in docs:
        own, hit, found = words(text), set(), set()
        for name, test in items:
            test = words(test)
            n = min(10, len(test))
            for k in range(len(test) - n + 1 if n else 0):
                for s in range(len(own) - n + 1):
                    if own[s:s + n] == test[k:k + n]:
                        hit.update(range(s, s + n))
                        found.update([] if name is None else [str(name)])
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out.append((i is None, i or 0, len(own), len(hit), len(found), digest, bool(hit)))
    return sorted(out)


def frames(spark, docs, items):
    return (spark.createDataFrame([(i, t, 1, "k") for i, t in docs], "doc_id long, text string, row int, key string"),
            spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, exact string"))


@pytest.mark.parametrize("block", [1 << 20, 40])
def test_equals_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(dc, "BLOCK_CHARS", block)
    monkeypatch.setattr(dc, "_CANDIDATES", 50)
    rng = random.Random(2)

    def text(n):
        return "".join(rng.choice(["a", "B", "ça", "9", "Éa", "x"]) + rng.choice([" ", "\n", "; ", "_"]) for _ in range(n))
    items = [(i, text(rng.randint(0, 14))) for i in range(25)] + [(None, text(12)), (3, text(11)), (40, None), (41, "!")]
    docs = [(i, text(rng.randint(0, 60))) for i in range(60)]
    docs += [(100 + i, text(5) + (t or "") + " " + text(4)) for i, (_, t) in enumerate(items)]
    docs += [(None, items[0][1]), (5, None), (5, ""), (7, "a a"), (7, "a a"), (300, "a " * 5000 + (items[2][1] or ""))]
    d, t = frames(spark, docs, items)
    got = dc.contamination(d.repartition(3), t).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, *r[1:6]) for r in got) == expected(docs, items)
    assert all(r.n_near >= r.n_items for r in got)


def test_near_matches(spark):
    items = [(1, "one two three four five six seven eight nine ten")]
    docs = [(1, items[0][1]), (2, "one two three very four five six seven eight nine ten"), (3, "ten nine eight one"),
            (4, "one two three a b c d four five six seven eight nine ten")]
    d, t = frames(spark, docs, items)
    got = {r.doc_id: (r.n_items, r.n_near) for r in dc.contamination(d, t).collect()}
    assert got == {1: (1, 1), 2: (0, 1), 3: (0, 0), 4: (0, 0)}


def test_empty_tables(spark):
    d, t = frames(spark, [(1, "a b")], [])
    assert [r.contaminated for r in dc.contamination(d, t).collect()] == [False]
    d, t = frames(spark, [], [(1, "a")])
    assert dc.contamination(d, t).count() == 0


def test_stage_keeps_clean_documents(spark, tmp_path):
    passage = "one two three four five six seven eight nine ten"
    d, t = frames(spark, [(1, f"so {passage} it"), (2, "clean"), (None, None), (None, passage), (2, "clean")],
                  [(1, passage)])
    t.write.parquet(str(tmp_path / "benchmark.parquet"))
    got = dc.drop_contaminated(spark, d, str(tmp_path))
    assert got.columns == d.columns
    assert sorted(map(str, (r.doc_id for r in got.collect()))) == ["2", "2", "None"]


def test_near_matches_stay_within_a_document(spark):
    docs = spark.createDataFrame([(1, "one two three four five"), (2, "six seven eight nine ten"),
                                  (3, "two one three four five six seven eight ten nine")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "one two three four five six seven eight nine ten")], "item_id string, text string")
    got = {r["doc_id"]: (r["n_near"], r["n_hit"]) for r in dc.contamination(docs.coalesce(1), items).collect()}
    assert got == {1: (0, 0), 2: (0, 0), 3: (1, 0)}
    spans = dc.find_matches(dc.build_index(docs.coalesce(1)), items).collect()
    # Places are counted from the rarest word, here the second of the document.
    assert [(r["exact"], r["first_word"], r["end_word"]) for r in spans] == [(False, 1, 10)]


def test_large_rows_are_stored_in_small_groups(spark):
    """Writers and readers hold a whole row group, so it may have only a few index segments of megabytes each."""
    noise = F.transform(F.sequence(F.lit(1), F.lit(8000)), lambda i: F.sha2(F.concat_ws("-", "id", i), 512))
    rows = stored(spark.range(0, 60, 1, 1).select("id", F.array_join(noise, "").alias("segment")), "segments")
    [file] = rows.inputFiles()
    groups = pq.ParquetFile(file.removeprefix("file:")).metadata
    assert groups.num_rows == 60 and max(groups.row_group(i).num_rows for i in range(groups.num_row_groups)) <= 20
