"""Feature blocks kept up to date while event rows arrive as streams.

The mergeable blocks (gas channels, operations, additions) are Structured Streaming aggregations: the
cutoff is a stream-static semi-join against the header table, Spark keeps per-heat partial aggregates in its
state store, and each micro-batch's updated heats are written to a results folder under the batch id. A
replayed batch overwrites its own folder, so a restart from the checkpoint neither loses nor double counts
rows. The current table is, per heat, the row of the latest batch that updated it.

Blow temperatures need exact percentiles over an interval join of two streams, which a state store cannot
merge. That job unions the kept readings and the blow operations into one stream, appends each micro-batch
to a row store partitioned by heat bucket, and recomputes only the heats the batch touched, reading only
their buckets.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meltline.config import BLOW_LABEL, KEY
from meltline.operators.cutoff import before_cutoff
from meltline.operators.joins import keyed_join, max_values_per_key
from meltline.plans import features as fe
from meltline.schemas import SCHEMAS
from meltline.session import path_exists
from meltline.sources.tables import PlantTables

BATCH = "batch_id"
BUCKETS = 64
FILES_PER_BATCH = 1_000  # new input files that one micro-batch takes at most


@dataclass
class StreamPaths:
    """Where a streaming job keeps its checkpoint, its per-batch results and (if any) its row store."""

    root: str

    @property
    def checkpoint(self) -> str:
        return os.path.join(self.root, "checkpoint")

    @property
    def results(self) -> str:
        return os.path.join(self.root, "results")

    @property
    def rows(self) -> str:
        return os.path.join(self.root, "rows")


def read_stream(spark: SparkSession, source_dir: str, table: str, files_per_batch: int) -> DataFrame:
    """A plant table arriving as Parquet files in ``source_dir``, read in file order."""
    return (spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_dir))


def _write_batch(results: str) -> Callable[[DataFrame, int], None]:
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(results, f"{BATCH}={batch_id}"))
    return sink


def latest_rows(spark: SparkSession, results: str, schema: T.StructType) -> DataFrame:
    """Per heat, the row written by the latest batch that updated it; no rows before the first batch."""
    if not path_exists(spark, results):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])).parquet(results)
    latest = df.groupBy(KEY).agg(F.max_by(F.struct(*[c for c in schema.names if c != KEY]), F.col(BATCH)).alias("_r"))
    return latest.select(KEY, "_r.*")


def run_aggregation_stream(kept: DataFrame, aggregate: Callable[[DataFrame], DataFrame],
                           paths: StreamPaths) -> None:
    """Run ``aggregate(kept)`` as an update-mode streaming aggregation over all available input."""
    agg = aggregate(kept)
    query = (agg.writeStream.outputMode("update").foreachBatch(_write_batch(paths.results))
             .option("checkpointLocation", paths.checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def streaming_gas_features(spark: SparkSession, gas_dir: str, tables: PlantTables, root: str,
                           files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    paths = StreamPaths(root)
    kept = before_cutoff(read_stream(spark, gas_dir, "gas", files_per_batch), tables.plavki, "Time")
    run_aggregation_stream(kept, lambda k: fe.gas_channel_features(tables, readings=k), paths)
    schema = fe.gas_channel_features(tables, readings=tables.gas.limit(0)).schema
    return latest_rows(spark, paths.results, schema)


def streaming_operation_features(spark: SparkSession, chronom_dir: str, tables: PlantTables, root: str,
                                 files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    paths = StreamPaths(root)
    kept = before_cutoff(read_stream(spark, chronom_dir, "chronom", files_per_batch), tables.plavki, "VR_KON")
    run_aggregation_stream(kept, lambda k: fe.operation_features(tables, operations=k, streaming=True), paths)
    schema = fe.operation_features(tables, operations=tables.chronom.limit(0)).schema
    return latest_rows(spark, paths.results, schema)


def streaming_addition_features(spark: SparkSession, sip_dir: str, tables: PlantTables, root: str,
                                files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    paths = StreamPaths(root)
    kept = before_cutoff(read_stream(spark, sip_dir, "sip", files_per_batch), tables.plavki, "DAT_OTD")
    run_aggregation_stream(kept, lambda k: fe.addition_features(tables, additions=k), paths)
    schema = fe.addition_features(tables, additions=tables.sip.limit(0)).schema
    return latest_rows(spark, paths.results, schema)


_EVENT = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField(KEY, T.LongType()),
    T.StructField("t1", T.TimestampNTZType()), T.StructField("t2", T.TimestampNTZType()),
    T.StructField("T", T.DoubleType()),
])


_STORED = T.StructType([*_EVENT.fields, T.StructField("bucket", T.IntegerType()),
                        T.StructField(BATCH, T.LongType())])


def _bucket(col: str = KEY):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(BUCKETS)).cast("int")


def streaming_blow_temperature_features(spark: SparkSession, gas_dir: str, chronom_dir: str,
                                        tables: PlantTables, root: str,
                                        files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    paths = StreamPaths(root)
    readings = before_cutoff(read_stream(spark, gas_dir, "gas", files_per_batch), tables.plavki, "Time").select(
        F.lit("reading").alias("kind"), KEY, F.col("Time").alias("t1"),
        F.lit(None).cast("timestamp_ntz").alias("t2"), "T")
    blow_rows = read_stream(spark, chronom_dir, "chronom", files_per_batch).where(F.col("NOP") == F.lit(BLOW_LABEL)).select(
        F.lit("blow").alias("kind"), KEY, F.col("VR_NACH").alias("t1"), F.col("VR_KON").alias("t2"),
        F.lit(None).cast("double").alias("T"))
    events = readings.unionByName(blow_rows)

    def recompute(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("bucket", _bucket()).withColumn(BATCH, F.lit(batch_id))
        (batch.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket", BATCH).parquet(paths.rows))
        # Only the bucket numbers (at most BUCKETS values) reach the driver; the touched heats stay a
        # distributed table that filters the store by a semi-join.
        stored = spark.read.schema(_STORED).parquet(paths.rows)
        written = stored.where(F.col(BATCH) == batch_id)
        buckets = sorted(r["bucket"] for r in written.select("bucket").distinct().collect())
        if not buckets:
            return
        heats = written.select(KEY).distinct()
        store = stored.where(F.col("bucket").isin(buckets) & (F.col(BATCH) <= batch_id))
        store = keyed_join(store, heats, KEY, "left_semi")
        kept = store.where(F.col("kind") == "reading").select(KEY, F.col("t1").alias("Time"), "T")
        blows = store.where(F.col("kind") == "blow").select(
            KEY, F.col("t1").alias("VR_NACH"), F.col("t2").alias("VR_KON"))
        # The readings alone bound a heat's different temperatures, so their join with the blows runs only once.
        result = fe.temperature_stats(fe.paired_temperatures(kept, blows), values_bound=max_values_per_key(kept, KEY, "T"))
        result.write.mode("overwrite").parquet(os.path.join(paths.results, f"{BATCH}={batch_id}"))

    query = (events.writeStream.foreachBatch(recompute).option("checkpointLocation", paths.checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    schema = T.StructType([T.StructField(KEY, T.LongType()),
                           *[T.StructField(c, T.DoubleType()) for c in fe.BLOW_T_COLUMNS]])
    return latest_rows(spark, paths.results, schema)
