"""Mixing rates: reached targets, the projection and unusual tables."""

import random

import pytest
from pyspark.sql import functions as F

from meltline.llm import mixing


def test_rates_reach_targets(spark):
    rng = random.Random(3)
    rows = []
    for _ in range(400):
        odds = [rng.random() ** 3 for _ in range(3)]
        rows.append((rng.randint(0, 50), [o / sum(odds) for o in odds]))
    members = spark.createDataFrame(rows, "_mix_tokens long, _mix_domains array<double>").coalesce(2)
    targets = {"a": .6, "b": .3, "c": .1}
    got = members.withColumn("rate", mixing.fit_rates(members, targets)).collect()
    held = sum(r._mix_tokens * r._mix_domains[0] for r in got)
    sums = [sum(r.rate * r._mix_tokens * r._mix_domains[i] for r in got) for i in range(3)]
    assert min(r.rate for r in got) >= 0
    assert [s / (held / .6) for s in sums] == pytest.approx([.6, .3, .1], abs=2e-3)
    most = members.withColumn("rate", mixing.fit_rates(members, targets, most=1.0)).agg(F.max("rate"), F.min("rate")).first()
    assert most[0] <= 1 and most[1] >= 0


def corpus(spark, n=300):
    rng = random.Random(4)
    docs, labels = [(None, None, "x"), (900, "", "x"), (900, "", "x")], [(None, 1, 0), (901, None, None), (0, 0, 1)]
    for i in range(n):
        kind = rng.choice(["plain"] * 5 + ["toxic", "poor"])
        extra = {"plain": "calm", "toxic": "awful", "poor": "###"}[kind]
        docs.append((i, " ".join(rng.choices(["the", "of", "and", "word", extra], k=rng.randint(20, 60))), kind))
        if i % 2:
            labels.append((i, int(kind != "poor"), int(kind == "toxic")))
    return (spark.createDataFrame(docs, "doc_id long, text string, domain string"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


def test_documents_are_mixed(spark, tmp_path):
    docs, labels = corpus(spark)
    rates = mixing.mixing_rates(docs, mixing.label_domains(labels))
    assert rates.count() == docs.count()
    whole = rates.agg(F.sum(F.expr("rate * n_tokens")), *[F.sum(F.expr(f"rate * n_tokens * p_{d}")) for d in mixing.TARGETS])
    total, *parts = whole.first()
    assert [p / total for p in parts] == pytest.approx(list(mixing.TARGETS.values()), abs=.01)
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    kept = mixing.mix_documents(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    before, after = [dict(d.groupBy("domain").count().collect()) for d in (docs, kept)]
    assert after["plain"] > .95 * before["plain"] and after.get("toxic", 0) < .5 * before["toxic"]


def test_few_toxic_documents_are_left_out(spark, tmp_path):
    rng = random.Random(5)
    docs = [(i, " ".join(rng.choices(["the", "of", "and", "word", "calm" if i % 100 else "awful"], k=40)),
             "plain" if i % 100 else "toxic") for i in range(600)]
    spark.createDataFrame([(i, 1, int(d == "toxic")) for i, _, d in docs], "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    kept = mixing.mix_documents(spark, spark.createDataFrame(docs, "doc_id long, text string, domain string"), str(tmp_path))
    assert dict(kept.groupBy("domain").count().collect()) == {"plain": 594}


def test_without_labels_or_rows(spark):
    docs, labels = corpus(spark, 5)
    none = mixing.label_domains(labels.limit(0))
    assert {r.rate for r in mixing.mixing_rates(docs, none).collect()} == {1.0}
    assert mixing.mixing_rates(docs.limit(0), none).count() == 0
