"""Operators on generated rows: skew-split joins, ranked percentiles, ordered positions, elapsed times.

Every row here is made up for the tests.
"""

import math
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from meltline.functions.time import elapsed_minutes, elapsed_seconds, interval_parts
from meltline.operators.joins import keyed_join
from meltline.operators.ordering import GROUP_N, POS, ordered_positions
from meltline.operators.quantiles import exact_percentiles


@pytest.fixture(scope="module")
def skewed(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        key = 0 if i % 3 == 0 else rnd.randint(1, 40)  # key 0 holds a third of all rows
        rows.append((key, float(rnd.randint(0, 50)) + (0.5 if i % 7 == 0 else 0.0), i))
    rows += [(41, None, 9000), (42, 5.0, 9001)]
    return spark.createDataFrame(rows, "k long, v double, i long").repartition(6)


def test_ranked_percentiles_equal_buffered(skewed):
    probs = [0.0, 0.1, 0.5, 0.9, 1.0]
    names = [f"p{i}" for i in range(len(probs))]
    a = {r["k"]: r for r in exact_percentiles(skewed, ["k"], "v", probs, names, method="buffered").collect()}
    b = {r["k"]: r for r in exact_percentiles(skewed, ["k"], "v", probs, names, method="ranked").collect()}
    assert a.keys() == b.keys() and 41 not in a
    for k in a:
        for n in names:
            assert math.isclose(a[k][n], b[k][n], rel_tol=1e-12, abs_tol=1e-12), (k, n)


def test_ordered_positions_match_python_ranks(skewed):
    got = ordered_positions(skewed, ["k"], ["v", "i"], num_partitions=5).collect()
    by_key = {}
    for r in skewed.collect():
        by_key.setdefault(r["k"], []).append((r["v"] is None, r["v"] or 0.0, r["i"]))
    want = {}
    for k, vals in by_key.items():
        ordered = sorted(vals, key=lambda t: (not t[0], t[1], t[2]))  # NULLs first, as Spark sorts ascending
        for pos, t in enumerate(ordered):
            want[t[2]] = (pos, len(vals))
    assert {r["i"]: (r[POS], r[GROUP_N]) for r in got} == want


def test_keyed_join_split_path_equals_broadcast(spark, skewed):
    dim = spark.createDataFrame([(k, float(k) * 2) for k in range(0, 43)] + [(0, 1.0)], "k long, lim double")
    def cond(f, d):
        return f["v"] < d["lim"]

    expect = sorted(tuple(r) for r in keyed_join(skewed, dim, "k", "inner", cond).collect())
    split = keyed_join(skewed, dim, "k", "inner", cond, broadcast_rows=10, hot_key_rows=500)
    assert sorted(tuple(r) for r in split.collect()) == expect
    semi = keyed_join(skewed, dim, "k", "left_semi", cond, broadcast_rows=10, hot_key_rows=500)
    assert semi.count() == len({r[2] for r in expect})


def test_elapsed_time_rules(spark):
    base = datetime(2021, 1, 1, 10, 0, 0)
    cases = [(119, 1, 119), (-119, -1, -119), (2.5, 0, 2), (1.5, 0, 2), (-2.5, 0, -2), (93784.25, 1563, 93784)]
    rows = [(base, base + timedelta(seconds=s)) for s, _, _ in cases] + [(None, base)]
    df = spark.createDataFrame(rows, "s timestamp_ntz, e timestamp_ntz")
    parts = interval_parts("s", "e")
    out = df.select(elapsed_minutes("s", "e").alias("m"), elapsed_seconds("s", "e").alias("sec"),
                    *[c.alias(n) for n, c in parts.items()]).collect()
    for (_, m, sec), r in zip(cases, out):
        assert (r["m"], r["sec"]) == (m, sec)
        assert (r["part_days"] * 24 + r["part_hours"]) * 60 + r["part_minutes"] == r["m"]
    assert out[-1]["m"] is None and out[-1]["sec"] is None
    assert (out[-2]["part_days"], out[-2]["part_hours"], out[-2]["part_minutes"]) == (1, 2, 3)
    assert math.isclose(out[-2]["part_seconds"], 4.25)


def test_no_python_udf_or_cartesian_in_feature_plans(spark, sf001):
    from meltline.jobs import batch
    for job in (batch.train_feature_matrix, batch.blow_temperature_features_once,
                batch.gas_temperature_by_operation, batch.heat_activity_summary):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_percentile_agg_ranked_plan_keeps_other_aggregates(skewed):
    from meltline.operators.quantiles import percentile_agg
    values = skewed.withColumn("v", F.when(F.col("k") == 5, F.lit(None)).otherwise(F.col("v")))
    aggs = [F.count(F.lit(1)).alias("n"), F.avg("v").alias("mean")]
    a = {r["k"]: r for r in percentile_agg(values, ["k"], "v", [0.1, 0.9], ["p10", "p90"], aggs,
                                           method="buffered").collect()}
    b = {r["k"]: r for r in percentile_agg(values, ["k"], "v", [0.1, 0.9], ["p10", "p90"], aggs,
                                           method="ranked").collect()}
    assert a.keys() == b.keys() and a[5]["p10"] is None and b[5]["p10"] is None
    for k in a:
        assert a[k]["n"] == b[k]["n"]
        for c in ("p10", "p90"):
            assert (a[k][c] is None and b[k][c] is None) or math.isclose(a[k][c], b[k][c], rel_tol=1e-12)


def test_elapsed_time_ignores_session_zone(spark):
    # Made-up times across a daylight-saving change in New York (2021-03-14 02:00 local).
    df = spark.createDataFrame([(datetime(2021, 3, 14, 1, 30), datetime(2021, 3, 14, 3, 30))],
                               "s timestamp_ntz, e timestamp_ntz")
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        r = df.select(elapsed_minutes("s", "e").alias("m"), elapsed_seconds("s", "e").alias("s")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert (r["m"], r["s"]) == (120, 7200)


def test_max_rows_per_key(skewed):
    from meltline.operators.joins import max_rows_per_key
    want = max(sum(1 for r in skewed.collect() if r["k"] == k) for k in {r["k"] for r in skewed.collect()})
    assert max_rows_per_key(skewed, "k") == want == 1000


def test_ordered_positions_split_a_group_of_copies(spark):
    # A made-up group of 4,000 identical rows next to a few other rows.
    rows = [(1, 5.0)] * 4000 + [(1, 1.0), (1, 9.0), (2, 3.0)]
    df = spark.createDataFrame(rows, "k long, v double").repartition(4)
    from meltline.operators.ordering import range_chunks
    chunks = range_chunks(df, ["k"], [F.col("v")], num_partitions=8)
    assert chunks.where((F.col("k") == 1) & (F.col("v") == 5.0)).select("_pid").distinct().count() > 1
    out = ordered_positions(df, ["k"], ["v"], num_partitions=8)
    got = sorted((r["k"], r["v"], r[POS]) for r in out.collect())
    want = sorted([(1, 1.0, 0)] + [(1, 5.0, i) for i in range(1, 4001)] + [(1, 9.0, 4001), (2, 3.0, 0)])
    assert got == want


def test_row_count_follows_a_growing_table(spark, tmp_path):
    from meltline.operators.joins import counted_rows, max_rows_per_key
    path = str(tmp_path / "table")
    spark.range(5).write.parquet(path)
    assert counted_rows(spark.read.parquet(path)) == 5
    assert max_rows_per_key(spark.read.parquet(path), "id") == 1
    spark.range(5000).write.mode("append").parquet(path)
    assert counted_rows(spark.read.parquet(path)) == 5005
    assert max_rows_per_key(spark.read.parquet(path), "id") == 2


def test_both_percentile_plans_agree_on_null_groups(spark):
    from meltline.operators.quantiles import percentile_agg
    df = spark.createDataFrame([(None, 1.0), (None, 3.0), (1, 5.0), (1, None), (2, None)], "k int, v double")
    got = [sorted(percentile_agg(df, ["k"], "v", [0.5], ["p50"], [F.count("v").alias("n")], method=m).collect(), key=str)
           for m in ("buffered", "ranked")]
    assert got[0] == got[1]
    assert {(r["k"], r["n"], r["p50"]) for r in got[0]} == {(None, 2, 2.0), (1, 1, 5.0), (2, 0, None)}
