"""Reading sites' native CSV files: columns bound by header name, NA as null, padded headers."""

from __future__ import annotations

import os

from labgaps.sources.dictionary import read_lab_bounds_csv, read_lab_map_csv
from labgaps.sources.tables import read_clinical_course, read_observations


def _write(path, text, newline="\n"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as f:
        f.write(text.replace("\n", newline))


def test_observations_bind_by_name_whatever_the_order(spark, scratch_dir):
    # A made-up site file: columns out of order, an extra column, NA and blanks.
    path = f"{scratch_dir}/obs/LocalPatientObservations.csv"
    _write(
        path,
        "value,concept_code,units,days_since_admission,patient_num,concept_type\n"
        "1.5,1-1,mg, 0 ,7,LAB-LOINC\n"
        "NA,1-1,mg,1,7,LAB-LOINC\n"
        ",2-2,,2,8,LAB-LOINC\n"
        "abc,2-2,,x,8,LAB-LOINC\n",
    )
    rows = read_observations(spark, path, site_id="AAA").orderBy("patient_num", "days_since_admission").collect()
    got = [(r.siteid, r.patient_num, r.days_since_admission, r.concept_code, r.value) for r in rows]
    assert got == [("AAA", 7, 0, "1-1", 1.5), ("AAA", 7, 1, "1-1", None), ("AAA", 8, None, "2-2", None), ("AAA", 8, 2, "2-2", None)]


def test_course_keeps_only_the_columns_it_needs(spark, scratch_dir):
    path = f"{scratch_dir}/course/LocalPatientClinicalCourse.csv"
    _write(path, "siteid,severe,patient_num,in_icu,days_since_admission\nAAA,1,7,0,-1\nAAA,NA,7,0,0\n", newline="\r\n")
    rows = read_clinical_course(spark, path).orderBy("days_since_admission").collect()
    assert [(r.siteid, r.patient_num, r.days_since_admission, r.severe) for r in rows] == [("AAA", 7, -1, 1), ("AAA", 7, 0, None)]


def test_dictionary_csv_headers_are_normalised(spark, scratch_dir):
    # A made-up dictionary with the header spellings sites use.
    bounds = f"{scratch_dir}/dict/lab_bounds.csv"
    _write(bounds, "LOINC,Name,short_name,Units,LB,UB,Reference Low,Reference High\n1-1,Alpha test,Alpha,mg/L,0,100,1,10\n")
    lab_map = f"{scratch_dir}/dict/loinc-map.csv"
    _write(lab_map, "LOINC,Name,short_name,Units ,Reference Low,Reference High\n1-1,Alpha test,Alpha,U/L ,1,10\n", newline="\r\n")
    b = read_lab_bounds_csv(spark, bounds).collect()[0]
    assert (b.loinc, b.short_name, b.lb, b.ub, b.reference_low, b.reference_high) == ("1-1", "Alpha", 0.0, 100.0, 1.0, 10.0)
    m = read_lab_map_csv(spark, lab_map).collect()[0]
    assert (m.units, m.reference_high) == ("U/L", 10.0)
