"""Filling the gaps of the lab matrix, on made-up measurements."""

from __future__ import annotations

import numpy as np

from labgaps.operators import imputation
from labgaps.operators.imputation import lab_value_imputation

SCHEMA = "siteid string, patient_num long, days_since_admission int, severity string, A double, B double, C double"


def _filled(spark, rows):
    found = lab_value_imputation(spark.createDataFrame(rows, SCHEMA), ["A", "B", "C"]).collect()
    assert len(found) == len(rows)
    return {tuple(r)[:4]: tuple(r)[4:] for r in found}


def test_gaps_follow_the_best_evidence(spark):
    rng = np.random.default_rng(1)
    rows = []
    for patient in range(60):
        level = float(rng.uniform(1, 100))
        for day in range(4):
            b = float(rng.uniform(1, 100))
            # A is twice B, and C stays at the patient's level.
            rows.append(("S", patient, day, "severe", None if day == patient % 4 else 2 * b, b, None if day == 1 else level))
    rows.append(("S", None, 0, None, None, None, None))
    found = _filled(spark, rows)
    present = [r[4] for r in rows if r[4] is not None]
    assert all(np.isclose(found[r[:4]][0], np.clip(2 * r[5], min(present), max(present))) for r in rows if r[5] is not None)
    levels = {r[1]: r[6] for r in rows if r[6] is not None}
    assert all(found["S", p, 1, "severe"][2] == level for p, level in levels.items())
    assert all(found[r[:4]][i] == r[4 + i] for r in rows for i in range(3) if r[4 + i] is not None)
    assert None not in found["S", None, 0, None]


def test_few_values_no_values_and_null_keys(spark):
    rows = [
        ("S", 1, 0, None, 5.0, None, None),
        ("S", 1, 1, None, None, 0.0, None),
        ("S", 2, 1, None, 7.0, None, None),
        ("S", 3, 1, None, 6.0, None, None),
        (None, 1, 0, None, 1.0, None, None),
        (None, 1, None, None, None, None, None),
        ("T", 1, 0, "severe", None, None, None),
    ]
    found = _filled(spark, rows)
    assert found["S", 1, 1, None] == (6.0, 0.0, None)
    assert found["S", 2, 1, None] == (7.0, 0.0, None)
    assert found[None, 1, None, None] == (1.0, None, None)
    assert found["T", 1, 0, "severe"] == (None, None, None)


def test_empty_matrix(spark):
    assert lab_value_imputation(spark.createDataFrame([], SCHEMA), ["A", "B", "C"]).count() == 0


def test_parts_of_a_site_give_the_estimates_of_the_whole(spark, monkeypatch):
    rng = np.random.default_rng(2)
    rows = [("S", p, d, "severe", *(float(x) if x > 0.3 else None for x in rng.uniform(0, 1, 3))) for p in range(40) for d in range(5)]
    whole = _filled(spark, rows)
    monkeypatch.setattr(imputation, "PART_DAYS", 50)
    assert _filled(spark, rows) == whole
