"""Streams over folders of arriving files, on small made-up tables."""

import shutil

import pytest

from meltline.operators import quantiles
from meltline.plans import features as fe
from meltline.sources.tables import PlantTables
from meltline.streaming import features as streams
from tests.plant_builder import ts, write_tables


@pytest.fixture
def plant(spark, tmp_path):
    readings = [{"NPLV": h, "Time": ts(f"10:0{m}:00"), "V": float(m), "T": 100.0 * h} for h in (1, 2) for m in range(4)]
    header = [{"NPLV": h, "plavka_VR_KON": ts("10:03:00")} for h in (1, 2)]
    blow = [{"NPLV": 1, "NOP": "Продувка", "VR_NACH": ts("10:00:30"), "VR_KON": ts("10:02:00")}]
    rows = {"plavki": header, "gas": readings, "chronom": blow}
    return write_tables(spark, str(tmp_path / "tables"), rows)


def test_no_input_gives_an_empty_table_and_later_files_are_taken(spark, plant, tmp_path):
    tables, source = PlantTables(spark, plant), tmp_path / "gas"
    source.mkdir()
    empty = streams.streaming_gas_features(spark, str(source), tables, str(tmp_path / "job"))
    batch = fe.gas_channel_features(tables)
    assert empty.columns == batch.columns and empty.count() == 0
    for file in (tmp_path / "tables" / "gas.parquet").glob("part-*.parquet"):
        shutil.copy(file, source)
    found = streams.streaming_gas_features(spark, str(source), tables, str(tmp_path / "job"))
    assert sorted(found.collect()) == sorted(batch.collect()) and found.count() == 2


def test_blow_stream_without_input(spark, plant, tmp_path):
    for name in ("gas", "chronom"):
        (tmp_path / name).mkdir()
    found = streams.streaming_blow_temperature_features(
        spark, str(tmp_path / "gas"), str(tmp_path / "chronom"), PlantTables(spark, plant), str(tmp_path / "job"))
    assert found.columns == ["NPLV", *fe.BLOW_T_COLUMNS] and found.count() == 0


def test_blow_stream_joins_readings_to_blows_once(spark, plant, tmp_path, monkeypatch):
    """It ends with the batch result, a heat without blows included, and runs no join only to size its groups."""
    def sized(*_):
        raise AssertionError("the joined rows were read to estimate their number")

    tables = PlantTables(spark, plant)
    want = sorted(fe.blow_temperature_features(tables).collect())
    monkeypatch.setattr(quantiles, "buffer_fits", sized)
    for name in ("gas", "chronom"):
        (tmp_path / name).mkdir()
        for file in (tmp_path / "tables" / f"{name}.parquet").glob("part-*.parquet"):
            shutil.copy(file, tmp_path / name)
    found = streams.streaming_blow_temperature_features(
        spark, str(tmp_path / "gas"), str(tmp_path / "chronom"), tables, str(tmp_path / "job"))
    rows = sorted(found.collect(), key=lambda r: r["NPLV"])
    assert rows == want and [r["min_t_produvka"] for r in rows] == [100.0, None]
