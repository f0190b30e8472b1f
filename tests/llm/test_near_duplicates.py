"""SimHash and its links against definitions in plain Python."""

import random

import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from meltline.llm import near_duplicates as nd


def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if words else 0


def slow_components(prints):
    """``prints``: (id, fingerprint) pairs; the smallest id reachable from each."""
    groups = [{i} for i in range(len(prints))]
    for i in range(len(prints)):
        for k in range(i):
            if (prints[i][1] ^ prints[k][1]).bit_count() <= 3 and groups[i] is not groups[k]:
                groups[i] |= groups[k]
                for j in groups[k]:
                    groups[j] = groups[i]
    return [min((prints[j][0] for j in g if prints[j][0] is not None), default=None) for g in groups]


def test_fingerprints_equal_definition():
    rng = random.Random(3)
    parts = ["a", "B", "é", " ", "  ", "\n", "longword", "\x0b", "x" * 40, "\x1c", "\x85", "z" * 300]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(500)] + ["", " ", "a", "a b " * 700]
    got = nd.majority_bits(*nd.shingle_hashes(pa.array(texts)))
    assert [int(x) for x in got] == [slow_fingerprint(t) for t in texts]


def texts(rng):
    base = [" ".join(rng.choices("abcdefghijklmnop", k=n)) for n in (3, 30, 200, 400)]
    out = [b.replace(" ", "  ", 1) if rng.random() < .3 else b for b in base for _ in range(5)]
    for b in base[2:]:
        for _ in range(40):
            words = b.split()
            words[rng.randrange(len(words))] = rng.choice("qrstuvw")
            out.append(" ".join(words))
    return [*out, "", None, " ", "one"]


def test_components_equal_brute_force(spark):
    rng = random.Random(8)
    rows = [(i, t) for i, t in enumerate(texts(rng))]
    rng.shuffle(rows)
    rows += [(None, "no id at all here"), (None, rows[0][1]), rows[1], rows[1]]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, key int, root int")
    got = nd.near_duplicate_groups(docs.repartition(3)).collect()
    prints = [(i, slow_fingerprint(t)) for i, t in rows]
    want = [(str(i), f"{p:016x}", c) for (i, p), c in zip(prints, slow_components(prints), strict=True)]
    assert sorted(str((str(r.doc_id), r.fingerprint, r.component_id)) for r in got) == sorted(map(str, want))
    kept = nd.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len({(c, None if c is not None else p) for _, p, c in want})
    assert sorted(i for i in ids if i is not None) == sorted({c for _, _, c in want if c is not None})


def test_links_are_complete(spark):
    """Random fingerprints with planted neighbours at every distance up to five."""
    rng = random.Random(9)
    prints = set()
    for _ in range(60):
        one = rng.getrandbits(64)
        prints.add(one)
        for bits in range(1, 6):
            prints.add(one ^ sum(1 << b for b in rng.sample(range(64), bits)))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    frame = spark.createDataFrame([(p,) for p in signed], "bits long").withColumn("node", F.col("bits"))
    got = {frozenset(r) for r in nd.linked_fingerprints(frame).collect()}
    mask = (1 << 64) - 1
    assert got == {frozenset((a, b)) for a in signed for b in signed if a < b and ((a ^ b) & mask).bit_count() <= 3}


def test_tables_of_fingerprints_are_not_broadcast(spark):
    """A table that grows with the corpus may not fit the driver, however small Spark takes it to be."""
    prints = spark.createDataFrame([(1, 7), (2, 6)], "node long, bits long")
    docs = spark.createDataFrame([(1, "one text")], "doc_id long, text string")
    for frame in (nd.linked_fingerprints(prints), nd.near_duplicate_groups(docs), nd.keep_one_of_each_group(spark, docs, "")):
        assert "Broadcast" not in frame._jdf.queryExecution().executedPlan().toString()


def test_long_chain_is_one_component(spark):
    links = spark.range(300).select(F.col("id").alias("node"), (F.col("id") + 1).alias("other"))
    got = nd.connected_components(links).collect()
    assert {r.node for r in got} == set(range(1, 301)) and {r.root for r in got} == {0}


@pytest.mark.parametrize("rows", [[], [(1, "a single row")]])
def test_small_tables(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert [r.component_id for r in nd.near_duplicate_groups(docs).collect()] == [i for i, _ in rows]
