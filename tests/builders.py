"""Small input tables built in the tests, with the input schemas."""

from __future__ import annotations

OBS_SCHEMA = "siteid string, patient_num bigint, days_since_admission int, concept_type string, concept_code string, value double"
COURSE_SCHEMA = "siteid string, patient_num bigint, days_since_admission int, severe int"
BOUNDS_SCHEMA = "loinc string, name string, short_name string, units string, lb double, ub double, reference_low double, reference_high double"

# A made-up two-lab dictionary.
BOUNDS_ROWS = [
    ("1-1", "Alpha test", "Alpha", "mg/L", 0.0, 100.0, 1.0, 10.0),
    ("2-2", "Beta test", "Beta", "U/L", 5.0, 50.0, 0.0, 4.0),
]


def tables(spark, obs, course, bounds=BOUNDS_ROWS):
    return (
        spark.createDataFrame(obs, OBS_SCHEMA),
        spark.createDataFrame(course, COURSE_SCHEMA),
        spark.createDataFrame(bounds, BOUNDS_SCHEMA),
    )


def lab(site, patient, day, code, value):
    return (site, patient, day, "LAB-LOINC", code, value)
