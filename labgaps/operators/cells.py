"""From raw observations and the daily course to the study's cell table.

A *patient-day* is a distinct ``(siteid, patient_num, days_since_admission,
severity)``; a *cell* is one lab on one patient-day, holding the strict mean
of that day's values (null as soon as one same-day repeat is missing).

The row-level steps (``lab_rows`` ... ``named_observations``) follow the
study's definition literally: a full outer join of lab rows with course rows,
where a lab row on a day with two course rows appears twice.  The cell table
does not need that row multiplication: repeating every member of a group
leaves its strict mean unchanged.  ``cell_stats`` therefore maps codes to labs
and pre-aggregates lab rows per ``(siteid, patient_num, day, lab)`` *before*
the join (partial aggregation runs map-side, so a patient with a tenth of
all rows shrinks to one row per day and lab before any shuffle), and joins
the result with the *distinct* severities of each day.  The join then has at
most one row per lab on one side and three severities on the other for any
key, so no key can be hot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labgaps.functions.columns import (
    DAY,
    LAB,
    PATIENT,
    PATIENT_DAY,
    SEVERITY,
    SITE,
    UNMAPPED_LAB,
    nan_to_null,
    null_safe_join,
    severity_label,
)
from labgaps.functions.dictionary import code_to_lab, dictionary_labs

LAB_CONCEPT_TYPE = "LAB-LOINC"
DAY_KEY = (SITE, PATIENT, DAY)


def lab_rows(observations: DataFrame, concept_type: str = LAB_CONCEPT_TYPE, min_day: int = 0) -> DataFrame:
    """Lab measurements from the admission day on; every other row is dropped.

    ``concept_type`` must match exactly (case and spaces count), and a null day
    is dropped.  Repeats and NaN values are kept.  Both predicates reach the
    Parquet scan as pushed filters.
    """
    return observations.select(SITE, PATIENT, DAY, "concept_type", "concept_code", "value").filter(
        (F.col("concept_type") == F.lit(concept_type)) & (F.col(DAY) >= F.lit(min_day))
    )


def severity_days(course: DataFrame) -> DataFrame:
    """Course rows as ``(siteid, patient_num, day, severity)``, every row kept.

    ``severity`` is 'severe' where ``severe`` is 1, 'nonsevere' for any other
    non-null flag (0, 2, -999 ...) and null where the flag is null.  No day
    filter: course days before admission still count as patient-days.
    """
    return course.select(SITE, PATIENT, DAY, severity_label("severe").alias(SEVERITY))


def observations_with_severity(labs: DataFrame, severities: DataFrame) -> DataFrame:
    """Row-level full outer join of lab rows and severity days on site, patient and day.

    Null keys match null keys.  The full join is written as a left join of the
    lab rows (which adaptive execution can split when one day of one patient
    is hot) plus the course rows that match no lab row, which is the same set
    of rows.
    """
    matched = null_safe_join(labs, severities, DAY_KEY, how="left")
    course_only = null_safe_join(severities, labs.select(*DAY_KEY).distinct(), DAY_KEY, how="left_anti")
    course_only = course_only.select(
        *DAY_KEY,
        SEVERITY,
        F.lit(None).cast("string").alias("concept_type"),
        F.lit(None).cast("string").alias("concept_code"),
        F.lit(None).cast("double").alias("value"),
    )
    cols = [*DAY_KEY, SEVERITY, "concept_type", "concept_code", "value"]
    return matched.select(*cols).unionByName(course_only.select(*cols))


def named_observations(joined: DataFrame, bounds: DataFrame) -> DataFrame:
    """Replace ``concept_code`` by the dictionary's short name, or the string 'NA'.

    The code must equal a ``loinc`` exactly; unmatched codes and the null codes
    of course-only days become 'NA'.  NaN values become null.
    """
    return code_to_lab(joined, bounds).select(*PATIENT_DAY, LAB, nan_to_null("value").alias("value"))


def day_lab_partials(labs: DataFrame, bounds: DataFrame) -> DataFrame:
    """Lab rows summed per ``(siteid, patient_num, day, lab)``: ``n_rows, n_present, value_sum, low, high``.

    These are additive: partials of two sets of rows add up to the
    partials of their union, which lets a stream fold in late rows.
    """
    named = code_to_lab(labs, bounds).select(*DAY_KEY, LAB, nan_to_null("value").alias("value"))
    return named.groupBy(*DAY_KEY, LAB).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("value").alias("n_present"),
        F.sum("value").alias("value_sum"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )


def day_severities(severities: DataFrame) -> DataFrame:
    """The distinct severities filed for each ``(siteid, patient_num, day)``."""
    return severities.select(*DAY_KEY, SEVERITY).distinct()


def cells_from_partials(partials: DataFrame, day_severity: DataFrame) -> DataFrame:
    """Cells from additive day-lab partials and the distinct severities of each day.

    Full outer join on site, patient and day (null keys match): each lab of a
    day is filed under every severity of that day, or under null severity if
    the day has no course row; a course-only day gives one 'NA' cell with
    ``n_rows = 1, n_present = 0`` and a null value.
    """
    totals = partials.groupBy(*DAY_KEY, LAB).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_present").alias("n_present"),
        F.sum("value_sum").alias("value_sum"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )
    lab_side = totals.withColumnsRenamed({k: f"__l_{k}" for k in DAY_KEY})
    cond = [lab_side[f"__l_{k}"].eqNullSafe(day_severity[k]) for k in DAY_KEY]
    joined = lab_side.join(day_severity, on=cond, how="full")
    keys = [F.coalesce(F.col(f"__l_{k}"), day_severity[k]).alias(k) for k in DAY_KEY]
    n_rows = F.coalesce(F.col("n_rows"), F.lit(1)).cast("long")
    n_present = F.coalesce(F.col("n_present"), F.lit(0)).cast("long")
    # The mean of equal repeats is the value itself, which their sum can miss by a rounding error.
    mean = F.when(F.col("low") == F.col("high"), F.col("low")).otherwise(F.col("value_sum") / n_present)
    value = F.when(n_rows == n_present, mean)
    return joined.select(
        *keys,
        F.col(SEVERITY),
        F.coalesce(F.col(LAB), F.lit(UNMAPPED_LAB)).alias(LAB),
        n_rows.alias("n_rows"),
        n_present.alias("n_present"),
        value.alias("value"),
    )


def cell_stats(labs: DataFrame, severities: DataFrame, bounds: DataFrame) -> DataFrame:
    """Every cell with its member counts: ``K, lab, n_rows, n_present, value``.

    ``n_rows`` counts the lab rows of the day behind the cell and ``n_present``
    those with a value (NaN is missing); a course-only day has one 'NA' cell
    with ``n_rows = 1, n_present = 0``.  ``value`` is the strict mean.
    """
    return cells_from_partials(day_lab_partials(labs, bounds), day_severities(severities))


def patient_day_cells(labs: DataFrame, severities: DataFrame, bounds: DataFrame) -> DataFrame:
    """One row per patient-day and lab occurring on it: the strict daily mean.

    One missing repeat voids the cell; exact repeated rows change nothing;
    unmapped codes of one day are averaged together into lab 'NA'; a
    course-only day gives an 'NA' cell with a null value.
    """
    return cell_stats(labs, severities, bounds).select(*PATIENT_DAY, LAB, "value")


def daily_lab_values(cells: DataFrame) -> DataFrame:
    """The non-null cells: the daily values that every later count uses."""
    return cells.filter(F.col("value").isNotNull()).select(*PATIENT_DAY, LAB, "value")


def daily_lab_matrix(cells: DataFrame, labs: Sequence[str]) -> DataFrame:
    """Wide table: one row per patient-day, one double column per lab of ``labs``.

    Since a cell is unique per patient-day and lab, each column is a
    conditional pick of that lab's value; a lab that never occurs gives an
    all-null column.  ``labs`` is fixed by the caller (normally every
    dictionary short name plus 'NA'), so the schema never depends on the data.
    """
    picks = [F.max(F.when(F.col(LAB) == F.lit(lab), F.col("value"))).alias(lab) for lab in labs]
    return cells.groupBy(*PATIENT_DAY).agg(*picks)


def presence_matrix(matrix: DataFrame, labs: Sequence[str]) -> DataFrame:
    """Boolean version of ``daily_lab_matrix``: true where the cell holds a value."""
    return matrix.select(*PATIENT_DAY, *[F.col(f"`{lab}`").isNotNull().alias(lab) for lab in labs])


def unmapped_code_counts(labs: DataFrame, bounds: DataFrame) -> DataFrame:
    """Per site and raw code missing from the dictionary: rows, patients, values.

    Codes with stray spaces do not match and are listed as written.  A null
    ``patient_num`` counts as one patient; NaN is not a value.
    """
    dictionary = bounds.select(F.col("loinc").alias("concept_code"))
    unmapped = labs.join(dictionary, on="concept_code", how="left_anti")
    per_patient = unmapped.groupBy(SITE, "concept_code", PATIENT).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(nan_to_null("value")).alias("n_values")
    )
    return per_patient.groupBy(SITE, "concept_code").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_patients"),
        F.sum("n_values").alias("n_values"),
    )


def course_conflicts(severities: DataFrame) -> DataFrame:
    """Patient days with both a 'severe' and a 'nonsevere' course row.

    ``n_rows`` counts all of the day's course rows (repeats and null labels
    included) and ``n_severe`` its 'severe' rows.
    """
    per_day = severities.groupBy(*DAY_KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col(SEVERITY) == "severe", 1)).alias("n_severe"),
        F.count(F.when(F.col(SEVERITY) == "nonsevere", 1)).alias("n_nonsevere"),
    )
    return per_day.filter((F.col("n_severe") > 0) & (F.col("n_nonsevere") > 0)).select(
        *DAY_KEY, "n_rows", "n_severe"
    )


def voided_cells(stats: DataFrame) -> DataFrame:
    """Per site and lab: cells voided by one missing repeat, cells with no value, cells with one.

    Takes ``cell_stats``.  Law: ``voided + all_missing + present`` is the lab's
    number of cells, and ``present`` is its ``value_existed``.
    """
    return stats.groupBy(SITE, LAB).agg(
        F.count(F.when((F.col("n_present") > 0) & (F.col("n_present") < F.col("n_rows")), 1)).alias("voided"),
        F.count(F.when(F.col("n_present") == 0, 1)).alias("all_missing"),
        F.count(F.when(F.col("value").isNotNull(), 1)).alias("present"),
    )


def site_denominators(cells: DataFrame) -> DataFrame:
    """Per site: patients, patient-days, segments, cells and values.

    Built as a chain of aggregates on ever coarser keys (patient-day, segment,
    patient, site) instead of several distinct counts, so each step shrinks
    the data and a null patient or severity is simply one more group.
    """
    per_day = cells.groupBy(*PATIENT_DAY).agg(
        F.count(F.lit(1)).alias("cells"), F.count("value").alias("values")
    )
    per_segment = per_day.groupBy(SITE, PATIENT, SEVERITY).agg(
        F.count(F.lit(1)).alias("patient_days"), F.sum("cells").alias("cells"), F.sum("values").alias("values")
    )
    per_patient = per_segment.groupBy(SITE, PATIENT).agg(
        F.count(F.lit(1)).alias("segments"),
        F.sum("patient_days").alias("patient_days"),
        F.sum("cells").alias("cells"),
        F.sum("values").alias("values"),
    )
    return per_patient.groupBy(SITE).agg(
        F.count(F.lit(1)).alias("patients"),
        F.sum("patient_days").alias("patient_days"),
        F.sum("segments").alias("segments"),
        F.sum("cells").alias("cells"),
        F.sum("values").alias("values"),
    )


__all__ = [
    "LAB_CONCEPT_TYPE",
    "cell_stats",
    "cells_from_partials",
    "day_lab_partials",
    "day_severities",
    "course_conflicts",
    "daily_lab_matrix",
    "daily_lab_values",
    "dictionary_labs",
    "lab_rows",
    "named_observations",
    "observations_with_severity",
    "patient_day_cells",
    "presence_matrix",
    "severity_days",
    "site_denominators",
    "unmapped_code_counts",
    "voided_cells",
]
