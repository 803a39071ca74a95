"""Presence, breaks in the record, input faults and comparisons between sites, on small hand-built rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from labgaps.operators import cells as C
from labgaps.operators import gaps as G
from labgaps.operators import input_checks as I
from labgaps.operators import missingness as M
from labgaps.operators import presence as P
from labgaps.operators.order_statistics import cut_by_range, running_weight
from labgaps.operators.severity_model import INTERCEPT, missingness_severity_model
from labgaps.operators.site_shift import lab_value_site_shift
from tests.builders import BOUNDS_ROWS, lab, tables

@pytest.fixture
def many_parts(spark):
    """Keep range parts apart that are small enough to be merged."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")
    yield
    spark.conf.unset(key)


NAN = float("nan")


def _days(spark, obs, course, bounds=BOUNDS_ROWS):
    o, c, b = tables(spark, obs, course, bounds)
    names = C.dictionary_labs(b)
    return P.day_masks(C.lab_rows(o), C.severity_days(c), b, names), names


OBS = [
    lab("S", 1, 0, "1-1", 1.0),
    lab("S", 1, 0, "2-2", 2.0),
    lab("S", 1, 0, "2-2", None),
    lab("S", 1, 1, "1-1", 1.0),
    lab("S", 1, 1, "2-2", 1.0),
    lab("S", None, 3, "9-9", 1.0),
    lab("T", 1, 0, "1-1", NAN),
    lab(None, 1, 0, "1-1", 4.0),
]
COURSE = [("S", 1, 0, 1), ("S", 1, 0, 0), ("S", 1, 1, None), ("S", 1, 2, 1), ("S", 1, 2, 1), ("U", 7, 0, 0)]


def test_missingness_from_masks_equals_that_from_cells(spark):
    o, c, b = tables(spark, OBS, COURSE)
    cells = C.patient_day_cells(C.lab_rows(o), C.severity_days(c), b)
    days, names = _days(spark, OBS, COURSE)
    counts = P.site_lab_counts(P.presence_patterns(days), names)
    found = {(r.siteid, r.lab): tuple(r)[2:] for r in P.lab_missingness(counts).collect()}
    assert found == {(r.siteid, r.lab): tuple(r)[2:] for r in M.lab_missingness(cells).collect()}
    assert found["S", "Alpha"][0] == 3 and found["S", "Beta"][0] == 1 and found[None, "Alpha"][0] == 1


def test_patient_days_are_those_of_the_cells(spark):
    o, c, b = tables(spark, OBS, COURSE)
    labs, severities = C.lab_rows(o), C.severity_days(c)
    days = [tuple(r) for r in P.patient_days(labs, severities).collect()]
    cells = C.patient_day_cells(labs, severities, b).select("siteid", "patient_num", "days_since_admission", "severity")
    assert sorted(map(str, days)) == sorted({str(tuple(r)) for r in cells.collect()})


def test_dictionaries_larger_than_one_mask(spark):
    bounds = [(f"{i}-{i}", f"lab {i}", f"L{i:03}", "U", 0.0, 1.0, 0.0, 1.0) for i in range(130)]
    obs = [lab("S", 1, i % 2, f"{i}-{i}", 1.0 if i % 3 else None) for i in range(130)]
    days, names = _days(spark, obs, [], bounds)
    counts = {r.lab: (r.cells, r.value_existed) for r in P.site_lab_counts(P.presence_patterns(days), names).collect()}
    assert counts == {f"L{i:03}": (1, int(i % 3 > 0)) for i in range(130)} | {"NA": (0, 0)}


def test_pairs_of_labs_and_their_correlation(spark):
    days, names = _days(spark, OBS, COURSE)
    rows = {r.siteid: r for r in P.lab_missingness_correlation(P.presence_patterns(days), names).collect()}
    assert set(rows) == {"S", "T", "U", None}
    r = rows["S"]
    # Patient-days of S: day 0 twice, day 1, day 2, and the day without a patient number.
    assert (r.lab_a, r.lab_b, r.both_labs, r.only_a, r.only_b, r.neither) == ("Alpha", "Beta", 1, 2, 0, 2)
    assert r.phi == pytest.approx((1 * 2 - 2 * 0) / math.sqrt(3 * 2 * 1 * 4))
    assert (rows["T"].neither, rows["T"].phi, rows[None].only_a) == (1, None, 1)


def test_coverage_compares_each_site_with_all_others(spark):
    days, names = _days(spark, OBS, COURSE)
    counts = P.site_lab_counts(P.presence_patterns(days), names)
    rows = {(r.siteid, r.lab): r for r in P.network_lab_coverage(counts).collect()}
    assert len(rows) == 8
    assert [rows[s, "Alpha"].status for s in ("S", "T", "U", None)] == ["measured", "empty", "absent", "measured"]
    r = rows["S", "Alpha"]
    assert (r.value_existed, r.prop_existed, r.prop_elsewhere, r.sites_measuring) == (3, 3 / 5, 1 / 3, 2)
    alone = P.network_lab_coverage(counts.filter("siteid = 'S'")).first()
    assert alone.prop_elsewhere is None


def test_severity_model_is_the_minimum(spark):
    rng = np.random.default_rng(2)
    obs, course, x, y = [], [], [], []
    for day in range(400):
        severe = rng.random() < 0.3
        alpha, beta = rng.random() < (0.7 if severe else 0.3), rng.random() < 0.5
        obs += [lab("S", 1, day, "1-1", 1.0)] * alpha + [lab("S", 1, day, "2-2", 1.0)] * beta
        course.append(("S", 1, day, int(severe)))
        x.append([1.0, alpha, beta])
        y.append(1.0 if severe else -1.0)
    # A lab on every day, a site with one class only, and days of unknown severity.
    always = [lab("S", 1, day, "3-3", 1.0) for day in range(400)]
    bounds = [*BOUNDS_ROWS, ("3-3", "Gamma test", "Gamma", "U", 0.0, 1.0, 0.0, 1.0)]
    days, names = _days(spark, obs + always, [*course, ("T", 1, 0, 1), ("S", 2, 0, None)], bounds)
    rows = {r.term: r for r in missingness_severity_model(P.presence_patterns(days), names).collect()}
    assert set(rows) == {INTERCEPT, "Alpha", "Beta", "Gamma"} and rows[INTERCEPT].days_present == 400

    # Plain gradient descent on the stated loss.
    x, y, b = np.array(x, float), np.array(y), np.zeros(3)
    for _ in range(20_000):
        wrong = 1 / (1 + np.exp(y * (x @ b)))
        b -= 1.0 * (-(y * wrong) @ x / len(y) + 2 * 0.005 * b * [0, 1, 1])
    assert np.allclose([rows[t].odds_ratio for t in (INTERCEPT, "Alpha", "Beta")], np.exp(b), rtol=1e-6)
    assert rows["Gamma"].odds_ratio == pytest.approx(1, abs=1e-9) and rows["Alpha"].days_present == x[:, 1].sum()


def test_longest_break_and_first_of_equal_breaks(spark):
    obs = [lab("S", 1, d, "1-1", 1.0) for d in (0, 0, 3, 7)] + [lab("S", None, 5, "1-1", 1.0), lab("S", 2, 4, "1-1", 1.0)]
    course = [("S", 1, -1, 1), ("S", 1, 11, 0), ("S", 1, 11, 1), ("S", 2, 5, 0)]
    o, c, _ = tables(spark, obs, course)
    rows = {r.patient_num: tuple(r)[2:] for r in G.readmission_check(C.lab_rows(o), C.severity_days(c)).collect()}
    assert rows == {1: (-1, 11, 12, 5, 3, 7), 2: (4, 5, 1, 2, 0, None), None: (5, 5, 0, 1, 0, None)}


def test_remeasurement_curve(spark):
    # Waits of Alpha: patient 1: 2, 5, cut off at 3; patient 2: 2, cut off at 0; patient 3: cut off at 4.
    obs = [lab("S", 1, d, "1-1", 1.0) for d in (0, 2, 7)] + [lab("S", 2, d, "1-1", 1.0) for d in (1, 3)] + [lab("S", 3, 0, "1-1", 1.0)]
    course = [("S", 1, 10, 0), ("S", 1, 2, 0), ("S", 1, 2, 1), ("S", 3, 4, 1)]
    days, names = _days(spark, obs, course)
    rows = [tuple(r) for r in G.lab_remeasurement_time(days, names).orderBy("days").collect()]
    assert [r[:5] for r in rows] == [("S", "Alpha", 2, 5, 2), ("S", "Alpha", 5, 1, 1)]
    assert [r[5] for r in rows] == pytest.approx([3 / 5, 0.0])


def test_input_faults_per_site(spark):
    obs = [
        lab("S", 1, 0, "1-1", NAN),
        lab("S", 1, 0, "1-1", NAN),
        lab("S", 1, 0, "1-1", None),
        lab("S", None, 0, "1-1", 1.0),
        lab("S", 2, None, " 1-1", 1.0),
        ("S", 2, 1, " lab-Loinc\t", "2-2 ", 1.0),
        ("S", 2, 1, "DIAG", "x", 1.0),
        lab("T", 3, 0, "9-9", 1.0),
    ]
    course = [("S", 1, 0, 1), ("S", 1, 0, 1), ("S", 1, 0, 2), ("S", 9, 0, None), ("T", 3, 0, 0), ("U", 1, 0, 1)]
    rows = {}
    for r in I.input_quality_control(*tables(spark, obs, course)).collect():
        rows.setdefault(r.siteid, {})[r.rule] = r.violations
    assert rows["S"] == {
        "repeated_observation": 1, "no_patient_or_day": 2, "type_spelling": 1, "code_spelling": 2, "no_course": 1,
        "repeated_course": 1, "severe_flag": 2, "conflicting_day": 1, "no_observations": 1,
    }
    assert set(rows["T"].values()) == {0} and len(rows["T"]) == 9
    assert {k for k, v in rows["U"].items() if v} == {"no_observations"}


VALUES = "siteid string, patient_num bigint, days_since_admission int, severity string, lab string, value double"


def test_site_shift_equals_the_two_sample_distance(spark, many_parts):
    rng = np.random.default_rng(4)
    groups = {
        ("S", "Alpha"): np.round(rng.normal(5, 2, 301), 1),
        ("T", "Alpha"): np.round(rng.normal(6, 2, 200), 1),
        ("U", "Alpha"): [5.0],
        (None, "Alpha"): [1000.0, 1001.0],
        ("S", "Beta"): [1.0, 1.0, 2.0],
        ("S", "Gamma"): [1.0, 2.0],
        ("T", "Gamma"): [3.0, 3.0, 4.0],
    }
    rows = [(s, 1, 0, None, name, float(v)) for (s, name), vs in groups.items() for v in vs] + [("S", 1, 0, None, "NA", 1.0)]
    found = {(r.siteid, r.lab): r for r in lab_value_site_shift(spark.createDataFrame(rows, VALUES)).collect()}
    assert set(found) == set(groups)
    for (site, name), own in groups.items():
        others = np.array([v for (s, n), vs in groups.items() if n == name and s != site for v in vs])
        r, own = found[site, name], np.array(own)
        assert (r.values_here, r.values_elsewhere, r.median_here) == (len(own), len(others), np.median(own))
        if not len(others):
            assert r.median_elsewhere is None and r.distance is None
            continue
        at = np.concatenate([own, others])
        distance = max(abs((own <= v).mean() - (others <= v).mean()) for v in at)
        assert r.median_elsewhere == np.median(others) and r.distance == pytest.approx(distance, abs=1e-12)
    assert found["S", "Gamma"].distance == found["T", "Gamma"].distance == 1.0


def test_running_weights_over_several_parts(spark, many_parts):
    rows = [(g, v, 1 + v % 3) for g in ("a", None) for v in range(200)]
    df = spark.createDataFrame(rows, "g string, v int, w long")
    parts = cut_by_range(df.repartition(4), ["g", "v"])
    assert parts.select(F.count_distinct("__part")).first()[0] > 1
    for r in running_weight(parts, ["g"], "v", "w", "below", "upto").collect():
        assert r.below == sum(1 + v % 3 for v in range(r.v)) and r.upto == r.below + r.w
