"""Approximate percentiles checked against every value by brute force: each answer is one of the group's
values and lies within the allowed rank error."""

from collections import defaultdict

import pytest

from meltline.jobs import batch
from meltline.plans import sql as reference_sql
from tests.compare import duck


def rank_ok(values, v, p, slack):
    n = len(values)
    below = sum(1 for x in values if x <= v)
    above = sum(1 for x in values if x >= v)
    return v in values and below >= (p - slack) * n and above >= (1 - p - slack) * n


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_blow_percentiles(spark, request, which):
    data_dir = request.getfixturevalue(which)
    pairs = duck(data_dir).execute(reference_sql.load("blow_reading_pairs")).fetchall()
    by_heat = defaultdict(list)
    for heat, _, t, *_ in pairs:
        by_heat[heat].append(t)
    got = {r["NPLV"]: r for r in batch.approx_blow_percentiles(spark, data_dir).collect()}
    assert set(got) == set(by_heat)
    for heat, values in by_heat.items():
        for p, c in ((0.1, "approx_p10"), (0.5, "approx_p50"), (0.9, "approx_p90")):
            assert rank_ok(values, got[heat][c], p, 0.01), (heat, c)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_gas_channel_medians(spark, request, which):
    data_dir = request.getfixturevalue(which)
    kept = duck(data_dir).execute(reference_sql.load("pre_cutoff_gas")).fetchdf()
    got = {r["NPLV"]: r for r in batch.approx_gas_channel_medians(spark, data_dir).collect()}
    assert set(got) == set(kept["NPLV"].unique())
    for heat, rows in kept.groupby("NPLV"):
        for ch in ("V", "T", "AR", "CO", "CO2", "H2", "O2", "N2"):
            assert rank_ok(list(rows[ch]), got[heat][f"med_{ch.lower()}"], 0.5, 0.01), (heat, ch)
