"""Replacing groups of rows in a stored table, also when the job stops on the way."""

import pytest

from meltline.sources.versioned import VersionedTable

ROWS = [(k, i, None if i == 2 else f"{k}-{i}") for k in range(20) for i in range(k % 4 + 1)] + [(None, 1, "x"), (3, 0, "3-0")]


def frame(spark, rows):
    return spark.createDataFrame(rows, "heat long, n int, label string")


def content(df):
    return sorted(map(repr, df.collect()))


def test_replaces_named_keys_only(spark, tmp_path):
    table = VersionedTable.create(frame(spark, ROWS), str(tmp_path), "heat", parts=4)
    assert content(table.read()) == content(frame(spark, ROWS))
    old = table.read()
    new = [(3, 7, "new"), (3, 7, "new"), (99, 1, "added"), (None, 5, "y")]
    keys = spark.createDataFrame([(3,), (4,), (99,), (None,), (3,)], "heat long")  # 4 has no new rows
    assert table.replace(keys, frame(spark, new))
    wanted = [r for r in ROWS if r[0] not in (3, 4, None)] + new
    assert content(table.read()) == content(frame(spark, wanted))
    assert content(old) == content(frame(spark, ROWS))  # a reader keeps its version
    assert not table.replace(keys, frame(spark, new)) and table.version() == 2
    with pytest.raises(ValueError):
        table.replace(keys, frame(spark, [(5, 1, "not named")]))
    with pytest.raises(ValueError):
        VersionedTable.create(frame(spark, ROWS), str(tmp_path), "heat")


@pytest.mark.parametrize("step", ["_write", "_switch"])
def test_a_stop_leaves_the_old_table_and_a_rerun_the_new(spark, tmp_path, monkeypatch, step):
    table = VersionedTable.create(frame(spark, ROWS), str(tmp_path), "heat", parts=4)
    keys, new = spark.createDataFrame([(3,), (8,)], "heat long"), frame(spark, [(8, 1, "new")])
    whole = getattr(VersionedTable, step)

    def stopped(self, *args):
        if step == "_write":
            whole(self, *args)  # the files are there, but no version names them
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(VersionedTable, step, stopped)
        with pytest.raises(KeyboardInterrupt):
            table.replace(keys, new)
    assert content(table.read()) == content(frame(spark, ROWS))
    assert table.replace(keys, new)
    assert content(table.read()) == content(frame(spark, [r for r in ROWS if r[0] not in (3, 8)] + [(8, 1, "new")]))


def test_two_writers_cannot_both_switch(spark, tmp_path):
    table = VersionedTable.create(frame(spark, ROWS), str(tmp_path), "heat", parts=4)
    state = table._state(1)
    table._switch(2, state)
    with pytest.raises(Exception, match="exist"):
        table._switch(2, state)
