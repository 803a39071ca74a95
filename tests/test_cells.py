"""Cells: the row filter, severity labels, the full join, names and the strict daily mean."""

from __future__ import annotations

import math

from labgaps.operators import cells as C
from labgaps.operators.missingness import lab_missingness
from labgaps.sources.dictionary import read_lab_bounds
from tests.builders import lab, tables


def _cells(spark, obs, course):
    o, c, b = tables(spark, obs, course)
    return C.patient_day_cells(C.lab_rows(o), C.severity_days(c), read_lab_bounds(b))


def _as_dict(df, *key):
    return {tuple(r[k] for k in key): r for r in df.collect()}


def test_lab_rows_keep_exact_type_and_days_from_admission(spark):
    obs = [
        lab("S", 1, 0, "1-1", 1.0),
        ("S", 1, 0, "lab-loinc", "1-1", 1.0),
        ("S", 1, 0, "LAB-LOINC ", "1-1", 1.0),
        lab("S", 1, -1, "1-1", 1.0),
        lab("S", 1, None, "1-1", 1.0),
        lab("S", 1, 3, "1-1", float("nan")),
        lab("S", 1, 3, "1-1", float("nan")),
    ]
    o, _, _ = tables(spark, obs, [])
    rows = C.lab_rows(o).collect()
    assert len(rows) == 3
    assert sum(1 for r in rows if r.value is not None and math.isnan(r.value)) == 2


def test_severity_labels(spark):
    _, c, _ = tables(spark, [], [("S", 1, d, f) for d, f in enumerate([1, 0, 2, -999, None])])
    labels = [r.severity for r in C.severity_days(c).orderBy("days_since_admission").collect()]
    assert labels == ["severe", "nonsevere", "nonsevere", "nonsevere", None]


def test_one_missing_repeat_voids_the_cell_and_repeats_change_nothing(spark):
    obs = [
        lab("S", 1, 0, "1-1", 2.0),
        lab("S", 1, 0, "1-1", 4.0),
        lab("S", 1, 0, "1-1", 4.0),
        lab("S", 1, 1, "1-1", 2.0),
        lab("S", 1, 1, "1-1", None),
        lab("S", 1, 2, "1-1", 2.0),
        lab("S", 1, 2, "1-1", float("nan")),
    ]
    cells = _as_dict(_cells(spark, obs, [("S", 1, 0, 0), ("S", 1, 1, 0), ("S", 1, 2, 0)]), "days_since_admission", "lab")
    assert abs(cells[(0, "Alpha")].value - 10.0 / 3) < 1e-12
    assert cells[(1, "Alpha")].value is None
    assert cells[(2, "Alpha")].value is None


def test_unmapped_codes_and_course_only_days_form_the_na_lab(spark):
    obs = [lab("S", 1, 0, "9-9", 1.0), lab("S", 1, 0, "8-8", 3.0), lab("S", 1, 0, " 1-1", 5.0)]
    course = [("S", 1, 0, 0), ("S", 1, -2, 1)]
    cells = _as_dict(_cells(spark, obs, course), "days_since_admission", "severity", "lab")
    assert cells[(0, "nonsevere", "NA")].value == 3.0
    assert cells[(-2, "severe", "NA")].value is None
    assert len(cells) == 2


def test_a_day_under_two_severities_is_two_patient_days(spark):
    obs = [lab("S", 1, 0, "1-1", 1.0)]
    course = [("S", 1, 0, 1), ("S", 1, 0, 0), ("S", 1, 0, 0)]
    cells = _cells(spark, obs, course)
    assert sorted(r.severity for r in cells.collect()) == ["nonsevere", "severe"]
    m = lab_missingness(cells).collect()
    assert [(r.lab, r.value_existed, r.prop_existed) for r in m] == [("Alpha", 2, 1.0)]


def test_lab_day_without_course_row_has_null_severity_and_null_patients_match(spark):
    obs = [lab("S", None, 0, "1-1", 1.0), lab("S", None, 0, "1-1", 3.0), lab("T", 1, 0, "2-2", 1.0)]
    cells = _as_dict(_cells(spark, obs, [("S", 1, 0, 1)]), "siteid", "patient_num", "severity", "lab")
    assert cells[("S", None, None, "Alpha")].value == 2.0
    assert cells[("S", 1, "severe", "NA")].value is None
    assert cells[("T", 1, None, "Beta")].value == 1.0


def test_patient_numbers_only_meet_within_a_site(spark):
    obs = [lab("S", 1, 0, "1-1", 1.0)]
    cells = _as_dict(_cells(spark, obs, [("T", 1, 0, 1)]), "siteid", "severity", "lab")
    assert set(cells) == {("S", None, "Alpha"), ("T", "severe", "NA")}


def test_missingness_keeps_all_null_labs_and_drops_unseen_ones(spark):
    obs = [lab("S", 1, 0, "1-1", None), lab("S", 1, 1, "1-1", 2.0)]
    course = [("S", 1, 0, 0), ("S", 1, 1, 0), ("S", 1, 2, 0), ("S", 1, 3, 0)]
    m = _as_dict(lab_missingness(_cells(spark, obs, course)), "lab")
    assert set(m) == {("Alpha",), ("NA",)}
    assert m[("Alpha",)].value_existed == 1 and m[("Alpha",)].prop_existed == 0.25
    assert m[("NA",)].value_existed == 0 and m[("NA",)].prop_na == 1.0


def test_row_level_join_repeats_a_lab_row_per_course_row(spark):
    o, c, b = tables(spark, [lab("S", 1, 0, "1-1", 1.0)], [("S", 1, 0, 1), ("S", 1, 0, 1), ("S", 1, 5, 0)])
    joined = C.observations_with_severity(C.lab_rows(o), C.severity_days(c))
    rows = joined.collect()
    assert len(rows) == 3
    assert sum(1 for r in rows if r.concept_code is None and r.days_since_admission == 5) == 1
    named = C.named_observations(joined, read_lab_bounds(b)).collect()
    assert sorted(r.lab for r in named) == ["Alpha", "Alpha", "NA"]


def test_wide_matrix_has_every_dictionary_lab_and_na(spark):
    o, c, b = tables(spark, [lab("S", 1, 0, "1-1", 1.0)], [("S", 1, 1, 0)])
    bounds = read_lab_bounds(b)
    cells = C.patient_day_cells(C.lab_rows(o), C.severity_days(c), bounds)
    labs = C.dictionary_labs(bounds)
    assert labs == ["Alpha", "Beta", "NA"]
    wide = C.daily_lab_matrix(cells, labs)
    presence = C.presence_matrix(wide, labs)
    assert presence.columns[-3:] == ["Alpha", "Beta", "NA"]
    rows = {r.days_since_admission: r for r in presence.collect()}
    assert rows[0]["Alpha"] is True and rows[0]["Beta"] is False and rows[0]["NA"] is False
    assert rows[1]["NA"] is False


def test_weekly_missingness_floors_negative_days(spark):
    from labgaps.operators import presence as P

    obs = [lab("S", 1, 0, "1-1", 1.0), lab("S", 1, 6, "1-1", None), lab("S", 1, 7, "1-1", 2.0)]
    course = [("S", 1, -1, 0), ("S", 1, -7, 0), ("S", 1, 6, 0)]
    o, c, b = tables(spark, obs, course)
    names = C.dictionary_labs(b)
    days = P.day_masks(C.lab_rows(o), C.severity_days(c), b, names)
    rows = {(r.week, r.lab): (r.value_existed, r.patient_days) for r in P.lab_missingness_by_week(days, names).collect()}
    assert rows == {(-1, "NA"): (0, 2), (0, "Alpha"): (1, 2), (1, "Alpha"): (1, 1)}


def test_the_mean_of_equal_repeats_is_the_value_itself(spark):
    cells = _cells(spark, [lab("S", 1, 0, "1-1", 0.1)] * 3, [("S", 1, 0, 1)]).collect()
    assert [c.value for c in cells] == [0.1]
