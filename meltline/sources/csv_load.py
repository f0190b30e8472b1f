"""Loading plant CSV exports into typed Parquet tables.

Each CSV file holds one table (the file stem names it) with a header line. Columns bind by header name,
never by position; every value is read as text and cast to the declared type, with no type inference. A
file with an unparsable value, a NULL in a required column or a row of too few or too many fields is rejected
whole, before anything of it is written.

Tables live under ``<warehouse>/<table>/load_id=<file id>/``. A reload replaces the table; an append writes
only the new file's partition, with dynamic partition overwrite, and records the file in a ledger
afterwards. A rerun after a stop skips files that the ledger records and whose rows the table still holds, and
rewrites, rather than duplicates, a file whose write was interrupted.
"""

from __future__ import annotations

import hashlib
import logging
import os
import threading
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meltline.schemas import OPTIONAL, PLANT_TABLES, SCHEMAS

log = logging.getLogger(__name__)

LOAD_ID = "load_id"
LEDGER = "_ledger"
MALFORMED = "_malformed_row"
_LEDGER_SCHEMA = "table string, file string, load_id string, rows bigint"
TABLE_THREADS = len(PLANT_TABLES)  # tables whose Spark jobs are submitted together


@dataclass
class LoadResult:
    """What a load did: the per-column report, the files written and the files rejected with reasons."""

    report: DataFrame
    loaded: list[str] = field(default_factory=list)
    skipped: list[str] = field(default_factory=list)
    rejected: dict[str, str] = field(default_factory=dict)


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def list_csv_files(spark: SparkSession, csv_dir: str) -> dict[str, tuple[str, str]]:
    """``{table: (path, file id)}`` for the plant tables' CSV files in ``csv_dir``.

    The file id hashes the full path, size and modification time, so the same file is recognised on a
    rerun and a new batch with the same file names is not.
    """
    root, fs = _hadoop(spark, csv_dir)
    found = {}
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        stem, ext = os.path.splitext(name)
        if ext.lower() == ".csv" and stem in SCHEMAS:
            path = st.getPath().toString()
            ident = hashlib.sha1(f"{path}|{st.getLen()}|{st.getModificationTime()}".encode()).hexdigest()[:20]
            found[stem] = (path, ident)
    return found


def _spans_lines(spark: SparkSession, path: str) -> bool:
    """Whether some line has an odd number of quotes, so that a quoted value goes on in the next one."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def read_csv_typed(spark: SparkSession, path: str, table: str, multi_line: bool = False) -> tuple[DataFrame, dict[str, str]]:
    """The CSV file cast to the table's declared schema, and a description of any violations.

    Only a file whose rows seem broken is searched for line breaks inside quotes. If it has some it is read as
    ``multi_line``, by one task, as a reader that starts within a file can't tell which quotes open.
    """
    schema = SCHEMAS[table]
    # Without column pruning the reader compares each row's number of fields with the header's.
    reader = (spark.read.option("header", True).option("inferSchema", False).option("mode", "PERMISSIVE")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("escape", '"').option("columnPruning", False).option("multiLine", multi_line))
    header = reader.csv(path).schema
    missing = [f.name for f in schema.fields if f.name not in header.names]
    if missing:
        return reader.csv(path), {"missing columns": ", ".join(missing)}
    raw = reader.option("columnNameOfCorruptRecord", MALFORMED).schema(
        T.StructType([*header.fields, T.StructField(MALFORMED, T.StringType())])).csv(path)
    typed_cols, checks = [], [F.count_if(F.col(MALFORMED).isNotNull()).alias("_malformed")]
    for i, f in enumerate(schema.fields):
        src = F.col(f"`{f.name}`")
        typed = src if isinstance(f.dataType, T.StringType) else src.try_cast(f.dataType)
        typed_cols.append(typed.alias(f.name))
        checks.append(F.count_if(src.isNotNull() & typed.isNull()).alias(f"_bad{i}"))
        if f.name not in OPTIONAL[table]:
            checks.append(F.count_if(typed.isNull()).alias(f"_null{i}"))
    counts = raw.agg(*checks).first().asDict()
    if counts["_malformed"] and not multi_line and _spans_lines(spark, path):
        return read_csv_typed(spark, path, table, multi_line=True)
    problems = {}
    if counts["_malformed"]:
        problems["rows"] = f"{counts['_malformed']} with too few or too many fields"
    for i, f in enumerate(schema.fields):
        if counts.get(f"_bad{i}"):
            problems[f.name] = f"{counts[f'_bad{i}']} unparsable values"
        if counts.get(f"_null{i}"):
            problems[f.name] = f"{counts[f'_null{i}']} NULLs in a required column"
    return raw.select(*typed_cols), problems


def read_loaded(spark: SparkSession, warehouse: str, table: str) -> DataFrame:
    """A loaded table with its declared columns."""
    path = os.path.join(warehouse, table)
    return spark.read.parquet(path).select(*[f.name for f in SCHEMAS[table].fields])


def _is_loaded(spark: SparkSession, warehouse: str, table: str, ident: str) -> bool:
    """Whether the table holds all rows of a load that the ledger records.

    The ledger alone can't tell: a reload since then has removed the rows, or a later write was interrupted.
    """
    for name in (LEDGER, table):
        path, fs = _hadoop(spark, os.path.join(warehouse, name))
        if not fs.exists(path):
            return False
    own = F.col(LOAD_ID) == ident
    recorded = spark.read.schema(_LEDGER_SCHEMA).parquet(os.path.join(warehouse, LEDGER)).where(own).agg(
        F.max("rows")).first()[0]
    return recorded is not None and recorded == spark.read.parquet(os.path.join(warehouse, table)).where(own).count()


def load_plant_csv(spark: SparkSession, csv_dir: str, warehouse: str, mode: str = "reload",
                   tables: tuple[str, ...] = PLANT_TABLES) -> LoadResult:
    """Load every plant CSV file of ``csv_dir`` into ``warehouse``; ``mode`` is 'reload' or 'append'.

    The tables are loaded side by side, so that small ones don't leave the cluster idle.
    """
    if mode not in ("reload", "append"):
        raise ValueError(f"mode must be 'reload' or 'append', got {mode!r}")
    files = {t: v for t, v in sorted(list_csv_files(spark, csv_dir).items()) if t in tables}
    result = LoadResult(report=None)
    ledger = threading.Lock()  # two appends to one folder would remove each other's unfinished files

    def load(table: str) -> dict[str, str]:
        path, ident = files[table]
        typed, problems = read_csv_typed(spark, path, table)
        if problems:
            return problems
        target = os.path.join(warehouse, table)
        (typed.withColumn(LOAD_ID, F.lit(ident)).write.partitionBy(LOAD_ID).mode("overwrite")
         .option("partitionOverwriteMode", "static" if mode == "reload" else "dynamic").parquet(target))
        rows = spark.read.parquet(target).where(F.col(LOAD_ID) == ident).count()
        with ledger:
            spark.createDataFrame([(table, path, ident, rows)], _LEDGER_SCHEMA) \
                .write.mode("append").parquet(os.path.join(warehouse, LEDGER))
        return {}

    with ThreadPoolExecutor(TABLE_THREADS) as pool:
        done = pool.map(lambda t: mode == "append" and _is_loaded(spark, warehouse, t, files[t][1]), files)
        skipped = {t for t, is_loaded in zip(files, done, strict=True) if is_loaded}
        result.skipped = [files[t][0] for t in files if t in skipped]
        new = [t for t in files if t not in skipped]
        for table, problems in zip(new, pool.map(load, new), strict=True):
            path = files[table][0]
            if problems:
                result.rejected[path] = "; ".join(f"{c}: {m}" for c, m in problems.items())
                log.warning("rejected %s: %s", path, result.rejected[path])
            else:
                result.loaded.append(path)
    rejected = set(result.rejected)
    result.report = load_report(spark, warehouse, tables=[t for t in tables if t in files and files[t][0] not in rejected])
    return result


def _row_counts(spark: SparkSession, warehouse: str, tables: list[str]) -> dict[str, int]:
    """Row counts of those ``tables`` that are loaded."""
    def count(table: str) -> int | None:
        p, fs = _hadoop(spark, os.path.join(warehouse, table))
        return read_loaded(spark, warehouse, table).count() if fs.exists(p) else None

    with ThreadPoolExecutor(TABLE_THREADS) as pool:
        return {t: n for t, n in zip(tables, pool.map(count, tables), strict=True) if n is not None}


def load_report(spark: SparkSession, warehouse: str, tables: list[str]) -> DataFrame:
    """One row per loaded table and declared column: table, column, declared type, table row count."""
    frames = []
    for table, n in _row_counts(spark, warehouse, tables).items():
        rows = [(table, f.name, f.dataType.simpleString(), n) for f in SCHEMAS[table].fields]
        frames.append(spark.createDataFrame(rows, "table string, column string, type string, row_count bigint"))
    if not frames:
        return spark.createDataFrame([], "table string, column string, type string, row_count bigint")
    return reduce(DataFrame.unionByName, frames)


def table_row_counts(spark: SparkSession, warehouse: str, tables: list[str]) -> DataFrame:
    """``(table, row_count)`` of loaded tables."""
    return spark.createDataFrame(list(_row_counts(spark, warehouse, tables).items()), "table string, row_count bigint")
