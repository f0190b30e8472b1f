"""Hand-computed cases for the boundary semantics of the feature blocks and the hit rate.

All heats, labels and values below are made up for the tests.
"""

import math

import pytest
from pyspark.sql import functions as F

from meltline.jobs import batch
from meltline.models.evaluation import hit_rate_by
from tests.plant_builder import ts, write_tables

HEADER = dict(plavka_NMZ="Ст3сп", plavka_NAPR_ZAD="МНЛЗ-1", plavka_STFUT=1.0, plavka_TIPE_FUR="a",
              plavka_ST_FURM=1.0, plavka_TIPE_GOL="b", plavka_ST_GOL=1.0)
METAL = dict(VES=1.0, T=1.0, SI=1.0, MN=1.0, S=1.0, P=1.0, CR=1.0, NI=1.0, CU=1.0, V=1.0, TI=1.0)


def op(heat, nop, start, end, o2=None, a=0):
    return dict(a=a, NPLV=heat, TYPE_OPER="x", NOP=nop, VR_NACH=start, VR_KON=end, O2=o2)


def gas(heat, t, temp):
    return dict(NPLV=heat, Time=t, V=1.0, T=temp, O2=1.0, N2=1.0, H2=1.0, CO2=1.0, CO=1.0, AR=1.0,
                T_furmy_1=1.0, T_furmy_2=1.0, O2_pressure=1.0)


def sip(heat, name, kg, t):
    return dict(NPLV=heat, VDSYP=1, NMSYP=name, VSSYP=kg, DAT_OTD=t)


@pytest.fixture(scope="module")
def plant(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("plant"))
    rows = {
        "plavki": [
            dict(NPLV=1, plavka_VR_NACH=ts("10:00:00"), plavka_VR_KON=ts("11:00:00"), **HEADER),
            dict(NPLV=2, plavka_VR_NACH=ts("10:00:00"), plavka_VR_KON=ts("09:00:00"), **HEADER),
            dict(NPLV=3, plavka_VR_NACH=ts("10:00:00"), plavka_VR_KON=ts("11:00:00"), **HEADER),
            dict(NPLV=4, plavka_VR_NACH=ts("10:00:00"), plavka_VR_KON=ts("11:00:00"), **HEADER),
            dict(NPLV=9, plavka_VR_NACH=ts("10:00:00"), plavka_VR_KON=ts("11:00:00"), **HEADER),
            dict(NPLV=511135, plavka_VR_NACH=ts("10:00:00"), plavka_VR_KON=ts("11:00:00"), **HEADER),
        ],
        "chugun": [dict(NPLV=h, DATA_ZAMERA=ts("10:00:00"), **METAL) for h in (1, 3, 4, 5, 9, 511135)],
        "chronom": [
            op(1, "Нагрев лома", ts("10:00:59"), ts("10:02:58"), 100.0),
            op(1, "Нагрев лома", ts("10:03:00"), ts("10:03:59")),
            op(1, "Отсутствие чугуна", ts("10:04:00"), ts("10:07:30")),
            op(1, "Неиспр. крана", ts("10:08:00"), ts("10:10:00")),
            op(1, "Продувка", ts("10:10:00"), ts("10:20:00"), 50.0),
            op(1, "Продувка", ts("10:20:00"), ts("10:30:00")),
            op(1, "Слив шлака", ts("10:40:00"), ts("10:40:02.5")),
            op(1, "Слив шлака", ts("10:41:00"), ts("10:41:01.5")),
            op(1, "Наведение гарнисажа", ts("10:45:00"), ts("10:46:00")),
            op(1, "Ожидание ковша", ts("10:50:00"), ts("11:00:00")),
            op(1, "Продувка", ts("10:55:00"), ts("11:05:00"), 999.0),
            op(2, "Продувка", ts("10:00:00"), ts("10:30:00"), 5.0),
            op(5, "Продувка", ts("10:00:00"), ts("10:30:00"), 5.0),
        ],
        "gas": [gas(1, ts(t), v) for t, v in [("10:05:00", 100.0), ("10:10:00", 200.0), ("10:20:00", 300.0),
                                              ("10:30:00", 400.0), ("10:56:00", 500.0), ("11:00:00", 9999.0)]]
        + [gas(2, ts("10:05:00"), 1.0), gas(3, ts("10:05:00"), 7.0), gas(5, ts("10:05:00"), 1.0)],
        "sip": [
            sip(1, "ФЛЮМАГ", 5.0, ts("10:01:00")),
            sip(1, "Уголь ТО", 10.0, ts("10:01:00")),
            sip(1, "Уголь ТО", 30.0, ts("10:15:00")),
            sip(1, "Агломерат", 7.0, ts("10:35:00")),
            sip(1, "изв_ЦОИ", 99.0, ts("11:00:00")),
        ],
        "target_train": [dict(NPLV=h, TST=1600.0, C=0.05) for h in (1, 2, 3, 5, 511135)]
        + [dict(NPLV=4, TST=1600.0, C=None)],
        "sample_submission": [],
    }
    return write_tables(spark, folder, rows)


def one(df, heat):
    rows = df.where(F.col("NPLV") == heat).collect()
    assert len(rows) == 1
    return rows[0].asDict()


def test_operation_durations(spark, plant):
    r = one(batch.operation_features(spark, plant), 1)
    assert r["sum_O2"] == 150.0
    assert r["lom_nagrev_total_minutes"] == 1
    assert r["ots_chugun_total_sec"] == 3
    assert r["neispr_total_min"] == 2
    assert r["sliv_shlaka_total_sec"] == 4
    assert r["garnisazh_cnt"] == 1
    for c in ("torcr_count", "obr_gorl_total_sec", "ots_02_total_sec", "ozhidanie_total_min",
              "zamer_furm_total_min"):
        assert r[c] == 0


def test_gas_and_blow_statistics(spark, plant):
    g = one(batch.gas_channel_features(spark, plant), 1)
    assert (g["min_t"], g["max_t"], g["avg_t"]) == (100.0, 500.0, 300.0)
    assert math.isclose(g["srd_t"], 158.113883, rel_tol=1e-8)
    b = one(batch.blow_temperature_features(spark, plant), 1)
    assert (b["min_t_produvka"], b["avg_t_produvka"]) == (200.0, 340.0)
    assert math.isclose(b["std_t_produvka"], 114.017543, rel_tol=1e-8)
    assert math.isclose(b["percentile_10_produvka"], 240.0) and math.isclose(b["percentile_90_produvka"], 460.0)
    once = one(batch.blow_temperature_features_once(spark, plant), 1)
    assert (once["min_t_produvka"], once["avg_t_produvka"]) == (200.0, 350.0)
    assert math.isclose(once["std_t_produvka"], 129.099445, rel_tol=1e-8)
    assert math.isclose(once["percentile_10_produvka"], 230.0)
    assert math.isclose(once["percentile_90_produvka"], 470.0)


def test_single_reading_and_no_blow(spark, plant):
    g = one(batch.gas_channel_features(spark, plant), 3)
    assert g["min_t"] == g["max_t"] == g["avg_t"] == 7.0 and g["srd_t"] is None
    b = one(batch.blow_temperature_features(spark, plant), 3)
    assert all(b[c] is None for c in b if c != "NPLV")


def test_additions(spark, plant):
    r = one(batch.addition_features(spark, plant), 1)
    assert (r["ugol_cnt"], r["ugol_sum"], r["ugol_avg"]) == (2, 40.0, 20.0)
    assert math.isclose(r["ugol_std"], 14.142136, rel_tol=1e-7)
    assert (r["flumag_cnt"], r["flumag_sum"], r["flumag_avg"], r["flumag_std"]) == (1, 5.0, 5.0, 0.0)
    assert (r["uzvcoi_cnt"], r["uzvcoi_sum"], r["flusfomi_cnt"]) == (0, 0.0, 0)
    assert r["first_sip"] == "Уголь ТО" and r["last_sip"] == "Агломерат"


def test_training_matrix_rows(spark, plant):
    m = batch.train_feature_matrix(spark, plant)
    assert len(m.columns) == 90
    heats = sorted(r["NPLV"] for r in m.select("NPLV").collect())
    assert heats == [1, 2, 3, 5]
    two = one(m, 2)
    assert two["VES"] is None and two["sum_O2"] is None and two["min_t"] is None
    five = one(m, 5)
    assert five["plavka_NMZ"] is None and five["sum_O2"] is None and five["VES"] == 1.0


def test_hit_rate_case(spark):
    rows = [(1650.0, 1660.0, 0.05, 0.06), (1650.0, 1670.0, 0.05, 0.05), (1650.0, None, 0.05, 0.10),
            (1650.0, 1631.0, 0.04, 0.06)]
    df = spark.createDataFrame(rows, "TST double, TST_pred double, C double, C_pred double")
    r = hit_rate_by(df.withColumn("g", F.lit(0)), ["g"]).first()
    assert (r["heats"], r["tst_hits"], r["c_hits"]) == (4, 2, 3)
    assert r["hit_rate"] == 0.625


def test_hit_rate_evaluator(spark):
    from meltline.models.evaluation import HitRateEvaluator
    rows = [(1650.0, 1660.0, 0.05, 0.06), (1650.0, 1670.0, 0.05, 0.05)]
    df = spark.createDataFrame(rows, "TST double, TST_pred double, C double, C_pred double")
    assert HitRateEvaluator().evaluate(df) == 0.75
