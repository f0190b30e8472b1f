"""Stored tables whose groups of rows can be replaced, with one atomic switch from the old state to the new.

Rows lie in parts by the hash of their key. A version is a small file that names the folder of each part, and the version
with the highest number is the table. Replacing rows writes new folders for the parts concerned and then puts the next
version in place by a single rename. A job that stops before the rename leaves the old table, with some unused folders.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meltline.session import _fs

PARTS = 64
_PART = "_part"


class VersionedTable:
    """A table in ``path``. ``create`` makes one, and ``VersionedTable(spark, path)`` opens it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    @classmethod
    def create(cls, rows: DataFrame, path: str, key: str, parts: int = PARTS) -> VersionedTable:
        """Store ``rows`` as version 1. A table that exists already is an error."""
        table = cls(rows.sparkSession, path)
        if table.version():
            raise ValueError(f"{path} already holds a table")
        folders = table._write(rows, key, parts)
        table._switch(1, {"key": key, "parts": parts, "schema": rows.schema.jsonValue(), "folders": folders, "last": None})
        return table

    def version(self) -> int:
        """The number of the current version, 0 if there is none."""
        folder, fs = _fs(self.spark, os.path.join(self.path, "versions"))
        if not fs.exists(folder):
            return 0
        names = [status.getPath().getName() for status in fs.listStatus(folder)]
        return max((int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit()), default=0)

    def _state(self, version: int) -> dict:
        return json.loads(self.spark.read.text(self._file(version), wholetext=True).first()[0])

    def _file(self, version: int) -> str:
        return os.path.join(self.path, "versions", f"{version:012d}.json")

    def _part(self, key: str, parts: int):
        return F.pmod(F.xxhash64(F.col(key)), F.lit(parts)).cast("int")

    def _write(self, rows: DataFrame, key: str, parts: int) -> dict[str, str]:
        """Write rows to a new folder and name the subfolder of every part that has some."""
        folder = os.path.join("data", uuid.uuid4().hex)
        # A common key is dealt to several tasks by the rest of its rows.
        spread = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns]), F.lit(8))
        (rows.withColumn(_PART, self._part(key, parts)).repartition(F.col(_PART), spread)
         .write.partitionBy(_PART).parquet(os.path.join(self.path, folder)))
        root, fs = _fs(self.spark, os.path.join(self.path, folder))
        names = [status.getPath().getName() for status in fs.listStatus(root)]
        return {n.split("=")[1]: os.path.join(folder, n) for n in names if n.startswith(f"{_PART}=")}

    def _switch(self, version: int, state: dict) -> None:
        """Put a version in place. Fails if another job has done so meanwhile."""
        jvm, gateway = self.spark.sparkContext._jvm, self.spark.sparkContext._gateway
        draft, fs = _fs(self.spark, os.path.join(self.path, "versions", f".{uuid.uuid4().hex}"))
        out = fs.create(draft, False)
        out.write(json.dumps(state).encode())
        out.close()
        context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
            fs.getUri(), self.spark.sparkContext._jsc.hadoopConfiguration())
        # Without options a rename never overwrites.
        context.rename(fs.makeQualified(draft), fs.makeQualified(_fs(self.spark, self._file(version))[0]),
                       gateway.new_array(getattr(jvm, "org.apache.hadoop.fs.Options$Rename"), 0))

    def _rows(self, state: dict, parts: list[str]) -> DataFrame:
        schema, paths = StructType.fromJson(state["schema"]), [os.path.join(self.path, state["folders"][p]) for p in parts]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def read(self) -> DataFrame:
        """All rows of the current version; later versions don't change the result."""
        state = self._state(self.version())
        return self._rows(state, sorted(state["folders"]))

    def replace(self, keys: DataFrame, rows: DataFrame) -> bool:
        """Replace all rows of the given keys by ``rows``; a key without new rows loses all it has.

        ``keys`` has the key column, ``rows`` the table's columns, and every row's key must be among the keys. Only the
        parts of these keys are written anew. Returns False, and changes nothing, if the table is already in that state
        because this was the last replacement.
        """
        version = self.version()
        state = self._state(version)
        key, parts = state["key"], state["parts"]
        keys = keys.select(F.col(key).alias("_replaced")).distinct()
        rows = rows.select(*[F.col(f"`{f['name']}`") for f in state["schema"]["fields"]])
        if not rows.join(keys, F.col(key).eqNullSafe(F.col("_replaced")), "left_anti").isEmpty():
            raise ValueError("rows of keys that are not named to be replaced")

        def digest(df: DataFrame) -> str:
            found = df.agg(F.count("*"), F.sum(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]).cast("decimal(38,0)"))).first()
            return f"{found[0]}:{found[1]}"

        same = f"{digest(keys)}/{digest(rows)}"
        if same == state["last"]:
            return False
        touched = [str(r[0]) for r in keys.select(self._part("_replaced", parts)).distinct().collect()]
        before = self._rows(state, [p for p in touched if p in state["folders"]])
        left = before.join(keys, F.col(key).eqNullSafe(F.col("_replaced")), "left_anti")
        folders = {p: f for p, f in state["folders"].items() if p not in touched} | self._write(
            left.unionByName(rows), key, parts)
        self._switch(version + 1, state | {"folders": folders, "last": same})
        return True
