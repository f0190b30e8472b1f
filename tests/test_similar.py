"""Similar heats and repaired readings on small tables. All rows are made up for the tests."""

import math

from meltline.plans.repairs import repaired_gas_readings
from meltline.plans.similar import similar_training_heats
from meltline.sources.tables import PlantTables
from tests.plant_builder import ts, write_tables
from tests.test_hand_cases import METAL, gas


def neighbours(df):
    return sorted((r["NPLV"], r["rank"], r["similar_heat"], round(r["distance"], 6), r["TST"]) for r in df.collect())


def test_blocks_change_no_neighbour(spark, sf001):
    tables = PlantTables(spark, sf001)
    assert neighbours(similar_training_heats(tables, 4, block_heats=9)) == neighbours(similar_training_heats(tables, 4))


def test_nearest_charges_with_ties_and_missing_traits(spark, tmp_path):
    metal = {1: 10.0, 2: 12.0, 3: 12.0, 4: math.nan, 5: 20.0, 7: 12.0, 8: 19.0}
    tables = PlantTables(spark, write_tables(spark, str(tmp_path), {
        "target_train": [dict(NPLV=h, TST=float(h), C=0.1) for h in (1, 2, 3, 4, 5, 6)],
        "sample_submission": [dict(NPLV=h, TST=0.0, C=0.0) for h in (7, 8, 9)],
        # Heats 6 and 9 have no hot metal; heat 1 has the same row twice.
        "chugun": [dict(NPLV=h, DATA_ZAMERA=ts("10:00:00"), **METAL | {"T": t}) for h, t in [*metal.items(), (1, 10.0)]]}))
    found = neighbours(similar_training_heats(tables, 3))
    deviation = math.sqrt(sum((t - 13.5) ** 2 for t in (10, 12, 12, 20)) / 3)
    assert found == [(7, 1, 2, 0.0, 2.0), (7, 2, 3, 0.0, 3.0), (7, 3, 1, round(2 / deviation, 6), 1.0),
                     (8, 1, 5, round(1 / deviation, 6), 5.0), (8, 2, 2, round(7 / deviation, 6), 2.0),
                     (8, 3, 3, round(7 / deviation, 6), 3.0)]
    assert len(similar_training_heats(tables, 10).collect()) == 8


def test_no_training_heats_give_no_neighbours(spark, tmp_path):
    tables = PlantTables(spark, write_tables(spark, str(tmp_path), {
        "sample_submission": [dict(NPLV=7, TST=0.0, C=0.0)], "chugun": [dict(NPLV=7, **METAL)]}))
    assert similar_training_heats(tables).collect() == []


def test_faulty_temperatures_take_neighbouring_values(spark, tmp_path):
    rows = [gas(1, ts("10:00:00"), 100.0), gas(1, ts("10:00:00"), 100.0), gas(1, ts("10:00:00"), 200.0),
            gas(1, ts("10:00:00"), 0.0),  # the mean of 100 and 200 at the same instant
            gas(1, ts("10:00:02.5"), 9999.0),  # a quarter of the way from 150 to 250
            gas(1, ts("10:00:10"), 250.0),
            gas(1, ts("10:00:15"), math.nan),  # its neighbours are 10.001 s apart
            gas(1, ts("10:00:20.001"), 300.0),
            gas(1, ts("10:00:21"), 0.0),  # nothing after it
            gas(1, None, 0.0), gas(1, None, 5.0), gas(2, ts("10:00:05"), 0.0)]
    tables = PlantTables(spark, write_tables(spark, str(tmp_path), {"gas": rows}))
    got = repaired_gas_readings(tables)
    assert got.columns == [*tables.gas.columns, "faulty", "T_repaired"]
    faulty = {(r["NPLV"], r["Time"]): r["T_repaired"] for r in got.collect() if r["faulty"]}
    assert faulty == {(1, ts("10:00:00")): 150.0, (1, ts("10:00:02.5")): 175.0, (1, ts("10:00:15")): None,
                      (1, ts("10:00:21")): None, (1, None): None, (2, ts("10:00:05")): None}
    assert got.count() == len(rows) and got.where("NOT faulty AND T = T_repaired").count() == 6
