"""CSV loading, the prediction file, SQL feature blocks and spine errors, on small made-up files."""

import os
import threading

import pytest
from pyspark.sql import functions as F

from meltline.jobs import batch
from meltline.plans.spine import split_spine
from meltline.plans.sql_blocks import sql_block
from meltline.sources import csv_load
from meltline.sources.csv_load import load_plant_csv, read_loaded
from meltline.sources.sink import read_predictions_csv, write_predictions_csv
from meltline.sources.tables import PlantTables

LOM_HEADER = "VES,NML,VDL,NPLV\n"  # columns bind by name, so any order works


def write(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_csv_binds_by_header_and_rejects_bad_files(spark, tmp_path):
    good = tmp_path / "good"
    good.mkdir()
    # Made-up rows: a repeated row, Cyrillic text with a trailing space, an empty optional time.
    write(good / "lom.csv", LOM_HEADER + "1.5,Лом 3А ,7,510001\n1.5,Лом 3А ,7,510001\n2.0,x,8,510002\n")
    write(good / "sip.csv", "NPLV,VDSYP,NMSYP,VSSYP,DAT_OTD\n510001,1,Уголь ТО,10.5,\n"
                            "510001,2,ФЛЮМАГ,1.25,2026-02-01 10:00:00.123456\n")
    wh = str(tmp_path / "wh")
    res = load_plant_csv(spark, str(good), wh, "reload")
    assert not res.rejected
    lom = sorted(tuple(r) for r in read_loaded(spark, wh, "lom").collect())
    assert lom == [(510001, 7, "Лом 3А ", 1.5), (510001, 7, "Лом 3А ", 1.5), (510002, 8, "x", 2.0)]
    sip = read_loaded(spark, wh, "sip").orderBy("VDSYP").collect()
    assert sip[0]["DAT_OTD"] is None and sip[1]["DAT_OTD"].microsecond == 123456
    report = {(r["table"], r["column"]): (r["type"], r["row_count"]) for r in res.report.collect()}
    assert report[("lom", "VDL")] == ("bigint", 3) and report[("sip", "DAT_OTD")] == ("timestamp_ntz", 2)

    bad = tmp_path / "bad"
    bad.mkdir()
    write(bad / "lom.csv", LOM_HEADER + "1.5,,7,510001\n")          # NULL in a required column
    write(bad / "sip.csv", "NPLV,VDSYP,NMSYP,VSSYP,DAT_OTD\n51x,1,a,1.0,\n")  # unparsable key
    res = load_plant_csv(spark, str(bad), wh, "reload")
    assert len(res.rejected) == 2 and not res.loaded
    assert read_loaded(spark, wh, "lom").count() == 3


def test_append_never_loads_a_file_twice(spark, tmp_path):
    one, two = tmp_path / "b1", tmp_path / "b2"
    one.mkdir()
    two.mkdir()
    write(one / "lom.csv", LOM_HEADER + "1.0,a,1,1\n")
    write(two / "lom.csv", LOM_HEADER + "2.0,b,2,2\n3.0,c,3,3\n")
    wh = str(tmp_path / "wh")
    load_plant_csv(spark, str(one), wh, "reload")
    first = load_plant_csv(spark, str(two), wh, "append")
    again = load_plant_csv(spark, str(two), wh, "append")
    assert len(first.loaded) == 1 and not again.loaded and len(again.skipped) == 1
    assert read_loaded(spark, wh, "lom").count() == 3


def test_tables_are_loaded_side_by_side(spark, tmp_path, monkeypatch):
    source, wh = tmp_path / "in", str(tmp_path / "wh")
    source.mkdir()
    write(source / "lom.csv", LOM_HEADER + "1.0,a,1,1\n")
    write(source / "target_train.csv", "NPLV,TST,C\n1,1600.0,0.1\n")
    both, read = threading.Barrier(2, timeout=60), csv_load.read_csv_typed

    def read_together(*args):
        both.wait()  # fails unless the other table is being loaded too
        return read(*args)

    monkeypatch.setattr(csv_load, "read_csv_typed", read_together)
    assert len(load_plant_csv(spark, str(source), wh, "append").loaded) == 2
    assert len(load_plant_csv(spark, str(source), wh, "append").skipped) == 2


def test_prediction_file_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(3, 1650.123456789, 0.1), (1, 1600.0, 1e-17), (2, None, 0.3)],
                               "NPLV long, TST double, C double").repartition(3)
    path = str(tmp_path / "run.csv")
    write_predictions_csv(df, path)
    lines = open(path, encoding="utf-8").read().splitlines()
    assert lines[0] == "NPLV,TST,C" and [line.split(",")[0] for line in lines[1:]] == ["1", "2", "3"]
    back = read_predictions_csv(spark, path).collect()
    assert [tuple(r) for r in back] == [(1, 1600.0, 1e-17), (2, None, 0.3), (3, 1650.123456789, 0.1)]


def test_unknown_split_raises(spark, sf001):
    with pytest.raises(ValueError):
        split_spine(PlantTables(spark, sf001), "valid")


def test_sql_block_template(spark, sf001):
    t = PlantTables(spark, sf001)
    df = sql_block(spark, t, "SELECT t.NPLV, '{mode}' AS split, count(g.NPLV) AS n FROM {target} t "
                             "LEFT JOIN {gas} g ON g.NPLV = t.NPLV GROUP BY t.NPLV {cond}", "test", "LIMIT 3")
    rows = df.collect()
    assert len(rows) == 3 and all(r["split"] == "test" for r in rows)
    full = batch.sql_feature_block(spark, sf001)
    assert full.count() == t.target_train.count()


def test_line_breaks_in_quoted_labels_are_kept(spark, tmp_path):
    source = tmp_path / "csv"
    source.mkdir()
    # Made-up labels.
    write(source / "lom.csv", LOM_HEADER + '1.5,"two\nlines, ""quoted""",7,510001\n2.0,"\n",8,510002\n2.5,plain,8,510003\n')
    result = load_plant_csv(spark, str(source), str(tmp_path / "wh"), "reload")
    assert not result.rejected
    rows = read_loaded(spark, str(tmp_path / "wh"), "lom").collect()
    assert {r["NPLV"]: r["NML"] for r in rows} == {510001: 'two\nlines, "quoted"', 510002: "\n", 510003: "plain"}
    write(source / "lom.csv", LOM_HEADER + '1.5,"two\nlines",7\n')
    assert load_plant_csv(spark, str(source), str(tmp_path / "wh"), "reload").rejected


def test_prediction_csv_job_reads_back_sorted(spark, sf001):
    rows = batch.prediction_csv_write(spark, sf001).collect()
    keys = [r["NPLV"] for r in rows]
    assert keys == sorted(keys)
    src = PlantTables(spark, sf001).sample_submission
    assert sorted(tuple(r) for r in rows) == sorted(tuple(r) for r in src.collect())
    assert os.path.basename(sf001) == "sf0.01"
    assert src.where(F.col("NPLV").isNull()).count() == 0


def test_prediction_files_of_two_folders_stay_apart(spark, sf001, odd):
    first, second = batch.prediction_csv_write(spark, sf001), batch.prediction_csv_write(spark, odd)
    assert first.count() == PlantTables(spark, sf001).sample_submission.count()
    assert second.count() == PlantTables(spark, odd).sample_submission.count()


def test_append_after_reload_loads_again(spark, tmp_path):
    """Reload, append, reload, append: the second append must bring back the rows the reload removed."""
    one, two, wh = tmp_path / "b1", tmp_path / "b2", str(tmp_path / "wh")
    one.mkdir()
    two.mkdir()
    write(one / "lom.csv", LOM_HEADER + "1.0,a,1,1\n")
    write(two / "lom.csv", LOM_HEADER + "2.0,b,2,2\n3.0,c,3,3\n")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        for _ in range(2):
            load_plant_csv(spark, str(one), wh, "reload")
            assert read_loaded(spark, wh, "lom").count() == 1
            load_plant_csv(spark, str(two), wh, "append")
            assert read_loaded(spark, wh, "lom").count() == 3
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


@pytest.mark.parametrize("rows,good", [('1.0,"a ""3"", b",1,1\n', True), ("1.0,a,1,1\n2.0,b,2\n", False),
                                       ("1.0,a,1,1\n2.0,b,2,2,9\n", False)])
def test_quotes_and_row_lengths(spark, tmp_path, rows, good):
    source, wh = tmp_path / "in", str(tmp_path / "wh")
    source.mkdir()
    write(source / "lom.csv", LOM_HEADER + rows)
    result = load_plant_csv(spark, str(source), wh, "reload")
    assert bool(result.loaded) == good and bool(result.rejected) != good
    if good:
        assert read_loaded(spark, wh, "lom").first()["NML"] == 'a "3", b'
    else:
        assert result.report.count() == 0


def test_sql_durations_equal_columns(spark):
    from meltline.functions.time import elapsed_minutes, elapsed_seconds, register_sql_functions
    register_sql_functions(spark)
    start = F.lit("2026-03-01 12:00:00").cast("timestamp_ntz")
    steps = spark.range(-2 * 1440, 2 * 1440, 7).select(
        start.alias("s"), (start + F.make_interval(mins=F.col("id").cast("int"), secs=F.lit(29.5))).alias("e"))
    wrong = steps.where((F.expr("elapsed_minutes(e, s)") != elapsed_minutes("s", "e"))
                        | (F.expr("elapsed_seconds(e, s)") != elapsed_seconds("s", "e")))
    assert wrong.count() == 0
