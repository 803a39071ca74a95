"""Physical plans stay on the JVM and avoid pair-producing joins.

No job evaluates a Python function per row or per batch, and none plans a
cartesian product or a nested-loop join, which would emit all pairs.
"""

from __future__ import annotations

import pytest

from labgaps import jobs
from labgaps.operators.summary import lab_row_counts

JOBS = [
    "lab_missingness", "site_denominators", "voided_cells", "unmapped_code_counts", "course_conflicts",
    "daily_lab_matrix", "presence_matrix", "lab_count_histogram", "expand_histogram", "lab_count_ridgeline",
    "observation_spans", "segment_sizes", "days_with_data_distribution", "last_day_distribution",
    "severity_frequency_shares", "severity_frequency_series", "binned_frequency_counts", "binned_frequency_shares",
    "lab_row_counts", "lab_summary", "lab_totals", "lab_value_outliers", "lab_value_density",
    "lab_value_density_binned", "export_file_summary", "export_quarantine",
]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_python_or_pair_joins(spark, data_root, name):
    df = getattr(jobs, name)(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [op for op in FORBIDDEN if op in plan]


def test_lab_filter_reaches_the_scan_and_course_columns_are_pruned(spark, data_root):
    plan = jobs.lab_missingness(spark, f"{data_root}/sf0.001")
    text = jobs.patient_day_cells(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(concept_type), IsNotNull(days_since_admission), EqualTo(concept_type,LAB-LOINC)" in text
    course_scan = [line for line in text.splitlines() if "FileScan" in line and "clinical_course" in line][0]
    assert "ReadSchema: struct<siteid:string,patient_num:bigint,days_since_admission:int,severe:int>" in course_scan
    assert plan.columns == ["siteid", "lab", "value_existed", "prop_existed", "prop_na"]


def test_value_rows_are_shuffled_for_one_join_only(spark, scratch_dir):
    row = "siteid string, patient_num long, days_since_admission int, severity string, lab string, value double"
    spark.createDataFrame([("a", 1, 0, None, "CRP", 2.0)], row).write.parquet(f"{scratch_dir}/values")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found = lab_row_counts(spark.read.parquet(f"{scratch_dir}/values"))
        lines = found._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    at = next(i for i, line in enumerate(lines) if "FileScan" in line and "severity" in line)
    depth, above = len(lines[at]) - len(lines[at].lstrip(" :+-")), []
    for line in reversed(lines[:at]):
        indent = len(line) - len(line.lstrip(" :+-"))
        if indent < depth:
            depth = indent
            above.append(line)
    assert sum("Exchange" in line for line in above) == 1
