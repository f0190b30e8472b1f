"""Comparing a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import datetime

import duckdb

from meltline.schemas import PLANT_TABLES


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in PLANT_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v + 1e-9, 6) if abs(v) < 1e12 else float(f"{v:.12g}")
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return round(float(v) + 1e-9, 6)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(values) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in values)


def assert_same(spark_df, sql: str, data_dir: str, columns: list[str] | None = None):
    cols = columns or spark_df.columns
    got = rows_of(tuple(r[c] for c in cols) for r in spark_df.collect())
    con = duck(data_dir)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    lower = {n.lower(): i for i, n in enumerate(names)}
    idx = [lower[c.lower()] for c in cols]
    want = rows_of(tuple(row[i] for i in idx) for row in res.fetchall())
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}, extra e.g. {list(extra)[:3]}")
    return sum(want.values())
