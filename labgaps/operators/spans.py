"""How long patients are observed: segments, their days and their last day.

A *segment* is a distinct ``(siteid, patient_num, severity)``: a patient who
changes severity has one segment per severity, and null severity is a
segment of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labgaps.functions.columns import DAY, PATIENT, PATIENT_DAY, SEVERITY, SITE, null_safe_join


def observation_spans(cells: DataFrame) -> DataFrame:
    """Per segment: distinct days, first and last day, and ``max_day - min_day`` (no +1).

    Counts every patient-day of the cell table, so course-only and negative
    course days are included.  Distinct days come from a first aggregate on
    the patient-day, then a second on the segment, rather than a distinct
    count, so the partial aggregates stay map-side.
    """
    days = cells.select(*PATIENT_DAY).distinct()
    spans = days.groupBy(SITE, PATIENT, SEVERITY).agg(
        F.count(F.lit(1)).alias("n_values"), F.min(DAY).alias("min_day"), F.max(DAY).alias("max_day")
    )
    return spans.withColumn("time_obs", F.col("max_day") - F.col("min_day"))


def _severity_sizes(spans: DataFrame) -> DataFrame:
    return spans.groupBy(SITE, SEVERITY).agg(F.count(F.lit(1)).alias("n_severity"))


def segment_sizes(spans: DataFrame) -> DataFrame:
    """Spans without the patient id, each with the number of segments of its site and severity.

    The group size is an aggregate joined back null-safely on severity; a
    window partitioned by severity would put a whole site's segments of one
    severity in one task.
    """
    body = spans.select(SITE, SEVERITY, "n_values", "min_day", "max_day", "time_obs")
    return null_safe_join(body, _severity_sizes(spans), [SITE, SEVERITY])


def _distribution(spans: DataFrame, column: str, count_name: str) -> DataFrame:
    counts = spans.groupBy(SITE, SEVERITY, column).agg(F.count(F.lit(1)).alias(count_name))
    joined = null_safe_join(counts, _severity_sizes(spans), [SITE, SEVERITY])
    return joined.select(SITE, SEVERITY, "n_severity", column, count_name)


def days_with_data_distribution(spans: DataFrame) -> DataFrame:
    """Per site and severity: segments with each number of observed days (saved as ``site_agg_n_values``)."""
    return _distribution(spans, "n_values", "n_nvals")


def last_day_distribution(spans: DataFrame) -> DataFrame:
    """Per site and severity: segments ending on each day (saved as ``site_agg_max_day``).

    Uses the last day itself, not the span length.
    """
    return _distribution(spans, "max_day", "n_maxday")


def severity_totals(spans: DataFrame) -> DataFrame:
    """Per site: severe, non-severe and all segments (null severity included in the last)."""
    return spans.groupBy(SITE).agg(
        F.count(F.when(F.col(SEVERITY) == "severe", 1)).alias("n_severe"),
        F.count(F.when(F.col(SEVERITY) == "nonsevere", 1)).alias("n_nonsevere"),
        F.count(F.lit(1)).alias("n_segments"),
    )
