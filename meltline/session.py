"""Session helpers: building a session, finding the shared checkpoint folder, cutting lineage."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
WORK_CONF = "spark.meltline.workDir"


def build_session(master: str | None = None, app_name: str = "meltline", **conf: str) -> SparkSession:
    """A session with the settings the jobs are tuned for (AQE on, UI off, UTC)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    defaults.update(conf)
    for k, v in defaults.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master with no setting, a fresh folder under the system temp directory is created and set, so
    tests and single-machine runs work. On a cluster the setting is required: a machine-local folder would
    not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not sc.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_CONF} to a shared folder before running this job on a cluster")
    local = tempfile.mkdtemp(prefix="meltline-ckpt-")
    sc.setCheckpointDir(local)
    spark.conf.set(CHECKPOINT_CONF, local)
    return sc.getCheckpointDir() or local


def work_dir(spark: SparkSession, name: str) -> str:
    """A folder for a job's own files (fitted models, folds, submissions), which later applications find again.

    It lies in the folder that ``spark.meltline.workDir`` names, else in the one that ``spark.checkpoint.dir``
    names. Spark's own checkpoints go to a new folder below the latter for each application.
    """
    own = checkpoint_dir(spark)
    base = spark.conf.get(WORK_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None) or own
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, name)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Spark can reach (local, HDFS, object stores)."""
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """``(path, size, modification time)`` of every file under ``path``, recursively, sorted by path."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    it = fs.listFiles(p, True)
    while it.hasNext():
        st = it.next()
        out.append((st.getPath().toString(), int(st.getLen()), int(st.getModificationTime())))
    return sorted(out)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the reliable checkpoint folder and return a DataFrame reading it back.

    Used before a plan is reused many times (model folds) and wherever a nondeterministic column such as a
    partition id must not change between two reads.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def int_setting(spark: SparkSession, name: str, default: int) -> int:
    """An integer tuning setting ``spark.meltline.<name>``, or ``default`` when it is not set."""
    value = spark.conf.get(f"spark.meltline.{name}", None)
    return default if value in (None, "") else int(value)
