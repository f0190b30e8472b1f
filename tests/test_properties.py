"""Properties of the feature blocks on the odd tables (nulls, repeated rows, repeated keys).

Rows added here are made up for the tests: late copies of real rows moved to or past their heat's end.
"""

import os

import pytest
from pyspark.sql import functions as F

from meltline.jobs import batch
from meltline.schemas import PLANT_TABLES
from tests.compare import rows_of

LATE = {"gas": "Time", "chronom": "VR_KON", "sip": "DAT_OTD"}


def bag(df):
    return rows_of(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def variants(spark, odd, tmp_path_factory):
    """Three copies of the odd tables: as they are, with late rows added, and shuffled into many files."""
    base = str(tmp_path_factory.mktemp("variants"))
    late, shuffled = os.path.join(base, "late"), os.path.join(base, "shuffled")
    ends = spark.read.parquet(os.path.join(odd, "plavki.parquet")).groupBy("NPLV").agg(
        F.max("plavka_VR_KON").alias("_end"))
    for name in PLANT_TABLES:
        src = os.path.join(odd, f"{name}.parquet")
        df = spark.read.parquet(src)
        if name in LATE:
            col = LATE[name]
            moved = (df.join(ends, "NPLV").where(F.col("_end").isNotNull())
                     .withColumn(col, F.col("_end") + F.expr("INTERVAL 1 SECOND") * (F.rand(5) > 0.5).cast("int")))
            if name == "chronom":
                # A late operation starts late too, so no earlier reading falls inside it.
                moved = moved.withColumn("VR_NACH", F.col("VR_KON"))
            moved = moved.select(*df.columns)
            df.unionByName(moved).write.parquet(os.path.join(late, f"{name}.parquet"))
        else:
            df.write.parquet(os.path.join(late, f"{name}.parquet"))
        df.orderBy(F.rand(11)).repartition(7).write.parquet(os.path.join(shuffled, f"{name}.parquet"))
    return odd, late, shuffled


@pytest.mark.parametrize("job", ["operation_features", "addition_features", "gas_channel_features",
                                 "blow_temperature_features", "blow_temperature_features_once"])
def test_rows_on_or_after_the_end_change_nothing(spark, variants, job):
    odd, late, _ = variants
    assert bag(getattr(batch, job)(spark, late)) == bag(getattr(batch, job)(spark, odd))


@pytest.mark.parametrize("job", ["train_feature_matrix", "addition_rank", "gas_temperature_by_operation",
                                 "fold_assignment", "heat_activity_summary"])
def test_row_order_and_partitions_change_nothing(spark, variants, job):
    odd, _, shuffled = variants
    assert bag(getattr(batch, job)(spark, shuffled)) == bag(getattr(batch, job)(spark, odd))


def test_matrix_rows_follow_the_spine(spark, variants):
    odd = variants[0]
    matrix = batch.train_feature_matrix(spark, odd)
    spine = batch.drop_unlabeled_job(spark, odd).where(F.col("split") == "train")
    header = spark.read.parquet(os.path.join(odd, "plavki.parquet")).groupBy("NPLV").count()
    metal = spark.read.parquet(os.path.join(odd, "chugun.parquet")).groupBy("NPLV").count()
    expected = {}
    for r in spine.collect():
        h = header.where(F.col("NPLV") == r["NPLV"]).first()
        m = metal.where(F.col("NPLV") == r["NPLV"]).first()
        expected[r["NPLV"]] = expected.get(r["NPLV"], 0) + (h["count"] if h else 1) * (m["count"] if m else 1)
    got = {}
    for r in matrix.select("NPLV").collect():
        got[r["NPLV"]] = got.get(r["NPLV"], 0) + 1
    assert got == expected
