"""Merging feature blocks and previewing a matrix, on small made-up frames."""

import pytest

from meltline.plans import features as fe
from meltline.plans.matrix import feature_matrix, feature_shift, matrix_schema, merge_blocks, preview
from meltline.sources.tables import PlantTables
from tests.plant_builder import ts, write_tables


def test_merge_blocks_keeps_spine_rows_and_rejects_repeated_columns(spark):
    spine = spark.createDataFrame([(1, 10.0), (2, 20.0), (2, 20.0)], "NPLV long, TST double")
    a = spark.createDataFrame([(1, 5)], "NPLV long, x long")
    b = spark.createDataFrame([(2, 7)], "NPLV long, y long")
    out = sorted(tuple(r) for r in merge_blocks(spine, [a, b]).collect())
    assert out == [(1, 10.0, 5, None), (2, 20.0, None, 7), (2, 20.0, None, 7)]
    with pytest.raises(ValueError):
        merge_blocks(spine, [a, spark.createDataFrame([(1, 1)], "NPLV long, x long")])


def test_preview_is_repeatable(spark):
    df = spark.range(100).selectExpr("100 - id AS NPLV").repartition(7)
    assert [r["NPLV"] for r in preview(df, 5).collect()] == [1, 2, 3, 4, 5]


def test_declared_schema_is_that_of_the_matrix(spark, sf001):
    built = feature_matrix(PlantTables(spark, sf001), "train").schema
    assert [(f.name, f.dataType) for f in matrix_schema()] == [(f.name, f.dataType) for f in built]


def test_feature_shift_by_hand(spark):
    schema = "NPLV long, sum_O2 double, torcr_count long, garnisazh_cnt long, first_sip string"
    train = spark.createDataFrame([(1, 1.0, 2, None, "a"), (2, 3.0, 2, None, "b"), (3, None, 2, None, None)], schema)
    test = spark.createDataFrame([(4, 4.0, 5, 1, "a "), (5, 2.0, None, 2, "b"), (5, 2.0, None, 2, "c")], schema)
    rows = {r["feature"]: tuple(r)[1:] for r in feature_shift(train, test).collect()}
    mean, spread = 8 / 3, 2 ** 0.5
    assert rows == {
        "sum_O2": ("float", 1, 0, 1, 2.0, mean, pytest.approx((mean - 2) / spread)),
        "torcr_count": ("int", 0, 2, 1, 2.0, 5.0, None),
        "garnisazh_cnt": ("int", 3, 0, 3, None, pytest.approx(5 / 3), None),
        "first_sip": ("categorical", 1, 0, 2, None, None, None),
    }


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("buffered", ["1000000", "50"])
def test_one_pass_gives_both_gas_blocks(spark, request, which, buffered):
    tables = PlantTables(spark, request.getfixturevalue(which))
    spark.conf.set("spark.meltline.percentileBuffer", buffered)
    try:
        apart = fe.gas_channel_features(tables).join(fe.blow_temperature_features(tables), "NPLV")
        together = fe.gas_and_blow_features(tables)
        want, got = ({r["NPLV"]: r.asDict() for r in df.collect()} for df in (apart, together))
    finally:
        spark.conf.unset("spark.meltline.percentileBuffer")
    assert together.columns == apart.columns and got.keys() == want.keys()
    for heat, row in want.items():
        assert [got[heat][c] is None for c in row] == [v is None for v in row.values()], heat
        known = {c: v for c, v in row.items() if v is not None}
        assert {c: got[heat][c] for c in known} == pytest.approx(known, rel=1e-9, abs=1e-9, nan_ok=True), heat


def test_overlapping_blows_count_twice_in_spans(spark, tmp_path):
    blow = [("10:00:00", "10:10:00"), ("10:05:00", "10:20:00"), ("10:20:00", "10:30:00"), ("10:40:00", "10:35:00"),
            ("10:50:00", "10:50:00"), ("10:50:00", "10:50:00")]
    tables = PlantTables(spark, write_tables(spark, str(tmp_path), {"chronom": [
        dict(a=0, NPLV=1, TYPE_OPER="x", NOP="Продувка", VR_NACH=ts(a), VR_KON=ts(b)) for a, b in blow]}))
    spans = fe.blow_counts(tables).collect()
    inside = {t: sum(r["_blows"] for r in spans if r["_from"] <= ts(t) < r["_until"]) for t in (
        "09:59:59", "10:00:00", "10:05:00", "10:10:00", "10:10:01", "10:20:00", "10:30:00", "10:37:00", "10:50:00")}
    assert list(inside.values()) == [0, 1, 2, 2, 1, 2, 1, 0, 2]


def test_matrix_reads_the_gas_table_once(spark, sf001, capsys):
    feature_matrix(PlantTables(spark, sf001), "train").explain("simple")
    scans = [line for line in capsys.readouterr().out.splitlines() if "FileScan" in line and "gas.parquet" in line]
    assert len(scans) == 1
