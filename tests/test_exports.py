"""Parsing raw export lines: headers by name, skipping, quarantine and the file summary."""

from __future__ import annotations

from labgaps.sources import exports as E

LINES = "file_name string, line_no bigint, line string"

# Made-up delivery files exercising each parsing rule.
OBS_FILE = "exports/AAA/observations_1.csv"
COURSE_FILE = "exports/AAA/course_1.csv"
ROWS = [
    (OBS_FILE, 1, " value ,siteid,patient_num,days_since_admission,concept_type,concept_code,units\r"),
    (OBS_FILE, 2, "1.5,AAA,7,0,LAB-LOINC,1-1,mg\r"),
    (OBS_FILE, 3, "NA,AAA,7,1,LAB-LOINC,1-1,mg"),
    (OBS_FILE, 4, "NaN,AAA, 7 ,2,LAB-LOINC,1-1,"),
    (OBS_FILE, 5, "1e2,AAA,7,3,LAB-LOINC,1-1,mg"),
    (OBS_FILE, 6, "<0.5,AAA,7,4,LAB-LOINC,1-1,mg"),
    (OBS_FILE, 7, "1.0,AAA,7,day3,LAB-LOINC,1-1,mg"),
    (OBS_FILE, 8, "1.0,AAA,7,5,LAB-LOINC"),
    (OBS_FILE, 9, ""),
    (OBS_FILE, 10, " value ,siteid,patient_num,days_since_admission,concept_type,concept_code,units"),
    (OBS_FILE, 11, ",AAA,,6,LAB-LOINC,1-1,mg,extra"),
    (COURSE_FILE, 1, "siteid,patient_num,days_since_admission,calendar_date,in_hospital,severe,in_icu,dead"),
    (COURSE_FILE, 2, "AAA,7,0,2020-03-01,1,NA,0,0"),
    (COURSE_FILE, 3, "AAA,7,1,2020/03/02,1,0,0,0"),
]


def test_observation_lines(spark):
    parsed = E.read_observation_exports(spark.createDataFrame(ROWS, LINES))
    rows = {r.line_no: r for r in parsed.rows.collect()}
    assert sorted(rows) == [2, 3, 4, 5]
    assert rows[2].value == 1.5 and rows[2].patient_num == 7 and rows[2].siteid == "AAA"
    assert rows[3].value is None and rows[4].value is None and rows[4].patient_num == 7
    assert rows[5].value == 100.0
    reasons = {r.line_no: r.reason for r in parsed.quarantine.collect()}
    assert reasons == {6: "parse_error", 7: "parse_error", 8: "field_count", 11: "field_count"}


def test_course_lines(spark):
    parsed = E.read_course_exports(spark.createDataFrame(ROWS, LINES))
    rows = parsed.rows.collect()
    assert [(r.line_no, r.severe, str(r.calendar_date)) for r in rows] == [(2, None, "2020-03-01")]
    assert [(r.line_no, r.reason) for r in parsed.quarantine.collect()] == [(3, "parse_error")]


def test_file_summary_law(spark):
    summary = {r.file_name: r for r in E.export_file_summary(spark.createDataFrame(ROWS, LINES)).collect()}
    obs = summary[OBS_FILE]
    assert (obs.siteid, obs.kind, obs.lines, obs.skipped, obs.parsed, obs.rejected) == ("AAA", "observations", 11, 2, 4, 4)
    assert obs.columns[0] == "value" and obs.columns[-1] == "units"
    for r in summary.values():
        assert r.lines == 1 + r.skipped + r.parsed + r.rejected
