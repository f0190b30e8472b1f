"""The whole pipeline on the small tables."""

import pytest

import corpus_pipeline

# Names that the stages use themselves.
OWN_NAMES = ("quality", "labelled_id", "hit_key", "kept_key", "copied_key", "key", "row", "_row_key", "_mix_words",
             "_mix_tokens", "_mix_domains", "_mix_odds", "_mix_label", "domain", "rate", "score", "held_out", "bits", "item")


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stages_keep_extra_columns(spark, root, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = spark.read.parquet(f"{root}/sf0.001/documents.parquet")
    plain = sorted(r["doc_id"] for r in stage(spark, docs, f"{root}/sf0.001").select("doc_id").collect())
    extra = docs.selectExpr("*", *[f"'{n}' AS {n}" for n in OWN_NAMES])
    got = stage(spark, extra, f"{root}/sf0.001")
    assert got.columns == extra.columns
    rows = got.select("doc_id", *OWN_NAMES).collect()
    assert sorted(r["doc_id"] for r in rows) == plain and {tuple(r)[1:] for r in rows} == {OWN_NAMES}


def test_pipeline_ends_with_token_files(spark, root):
    got = corpus_pipeline.run(spark, f"{root}/sf0.001").collect()
    docs = spark.read.parquet(f"{root}/sf0.001/documents.parquet").count()
    assert 0 < len(got) < docs
    order = sorted(got, key=lambda r: r.start)
    assert [r.doc_id for r in order] == sorted({r.doc_id for r in got})
    assert all(a.start + a.n_tokens == b.start for a, b in zip(order, order[1:], strict=False))
