"""The quality classifier on made-up prose: folded scores, held-out accuracy and unusual rows."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from meltline.llm import quality


def prose(rng, good):
    words = ["".join(rng.choices(["th", "er", "an", "in", "ß", "é"], k=rng.randint(1, 4))) for _ in range(rng.randint(3, 80))]
    return " ".join(words) if good else " ".join(w + rng.choice(["***", "$$$"]) for w in words)


def test_folded_score_equals_softmax_of_average():
    rng = random.Random(1)
    texts = [prose(rng, i % 3) for i in range(60)]
    model = quality.train_embeddings(texts, [int(i % 3 > 0) for i in range(60)], epochs=2)
    for text in [*texts[:10], "", " ", "one"]:
        words = quality.split_runs(pa.array([text]), quality._SAME, quality._NO_SPACE)[0]
        features = np.concatenate((quality.word_features(words)[0],
                                   quality.pair_features(words, np.arange(len(words)))[1:]))
        mean = model.vectors[features].mean(axis=0) if len(features) else np.zeros(quality.DIMENSIONS)
        odds = np.exp(mean @ model.weights + model.biases)
        together = quality.score_texts(pa.array(["x y", text, "", "z"]), *model.folded())[1]
        assert together == pytest.approx(odds[1] / odds.sum(), abs=1e-5)


def test_held_out_accuracy_and_odd_rows(spark, tmp_path):
    rng = random.Random(2)
    truth = {i: int(rng.random() < .7) for i in range(600)}
    rows = [(i, prose(rng, good), "x") for i, good in truth.items()] + [(None, None, "x"), (700, "", "x"), (5, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    # Labels of held-out rows are wrong, so a score that used them would suffer.
    held = {i: zlib.crc32(str(i).encode()) % 3 == 1 for i in truth}
    labels = [(i, 1 - q if held[i] else q, None) for i, q in truth.items()] + [(None, 1, None), (5, None, None), (6, 7, 1)]
    marks = spark.createDataFrame(labels, "doc_id long, quality int, text string")
    got = quality.scored(docs, quality.train_on_labels(docs, marks)).collect()
    assert len(got) == len(rows)
    known = [r for r in got if r.doc_id in truth]
    assert all(r.held_out == held[r.doc_id] and r.predicted == (r.score >= .5) for r in known)
    assert np.mean([r.predicted == truth[r.doc_id] for r in known if r.held_out]) > .95
    marks.write.parquet(str(tmp_path / "labels.parquet"))
    kept = quality.drop_poor_documents(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert kept.count() == sum(r.predicted for r in got)


def test_no_labels(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    marks = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.scored(docs, quality.train_on_labels(docs, marks)).first().score == .5
    assert quality.scored(docs.limit(0), quality.train_on_labels(docs.limit(0), marks)).count() == 0
