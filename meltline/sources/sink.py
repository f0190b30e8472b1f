"""The prediction file: one CSV with header ``NPLV,TST,C``, integer keys, ascending key order."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meltline.config import KEY, TARGETS

PREDICTION_SCHEMA = "NPLV bigint, TST double, C double"


def write_predictions_csv(preds: DataFrame, path: str) -> str:
    """Write ``preds`` (NPLV, TST, C) as exactly one CSV file at ``path``.

    A single file has a single writer, so all rows go to one task, which sorts them by key and can spill. Doubles are written in their shortest round-trip form.
    """
    out = preds.select(F.col(KEY).cast("long").alias(KEY), *[F.col(t).cast("double") for t in TARGETS])
    staging = f"{path}.parts-{uuid.uuid4().hex}"
    (out.repartition(1).sortWithinPartitions(KEY).write.mode("overwrite")
     .option("header", True).option("nullValue", "").csv(staging))
    spark = preds.sparkSession
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path
    fs = hpath(staging).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    parts = [st.getPath() for st in fs.listStatus(hpath(staging))
             if st.getPath().getName().startswith("part-") and st.getPath().getName().endswith(".csv")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one CSV part, found {len(parts)}")
    target = hpath(path)
    if fs.exists(target):
        fs.delete(target, False)
    if not fs.rename(parts[0], target):
        raise RuntimeError(f"could not move the CSV part to {path}")
    fs.delete(hpath(staging), True)  # the staging folder was created above by this call
    return path


def read_predictions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a prediction file back with its declared types, in file order."""
    return spark.read.option("header", True).schema(PREDICTION_SCHEMA).csv(path)
