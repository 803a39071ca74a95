"""Per-lab summary: value and patient totals, weighted median counts and counts above the median.

The medians are taken "over value rows": a patient with ``n`` values of a
lab enters the median ``n`` times.  Rather than materialising one row per
value with its patient's count (and a window per lab, which would put a
whole lab in one task), the counts are aggregated first and the median is an
exact ``percentile`` with a frequency weight, whose buffer holds one entry
per distinct count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labgaps.functions.columns import LAB, NONSEVERE, PATIENT, SEVERE, SEVERITY, SITE, null_safe_join, rank_labs
from labgaps.operators.frequency import segment_lab_counts
from labgaps.plans.storage import reuse


def lab_patient_totals(values: DataFrame) -> DataFrame:
    """Per site, lab, patient and severity: ``m`` (values under that severity) and ``n`` (values of the patient, all severities).

    The total is a window over the patient's severities, three rows at most.
    """
    return segment_lab_counts(values).withColumn("n", F.sum("m").over(Window.partitionBy(SITE, LAB, PATIENT)))


def lab_row_counts(values: DataFrame) -> DataFrame:
    """Each value row with ``total_obs``, ``total_patients`` and ``n_obs_patients``.

    ``total_obs`` counts the value rows of the site and lab, ``total_patients``
    its distinct patients (null is one) and ``n_obs_patients`` the rows of
    that lab and patient over all severities.  The aggregates are joined with
    each other first and then with the rows, which so are shuffled for one join only.
    """
    per_patient = values.groupBy(SITE, LAB, PATIENT).agg(F.count(F.lit(1)).alias("n_obs_patients"))
    per_lab = per_patient.groupBy(SITE, LAB).agg(
        F.sum("n_obs_patients").alias("total_obs"), F.count(F.lit(1)).alias("total_patients")
    )
    totals = null_safe_join(per_patient, per_lab, [SITE, LAB])
    rows = null_safe_join(values, totals, [SITE, LAB, PATIENT])
    return rows.select(*values.columns, "total_obs", "total_patients", "n_obs_patients")


def median_counts_by_lab(values: DataFrame) -> DataFrame:
    """Per site and lab: the median of patients' value counts, each patient weighted by its count.

    Counts 1, 1, 4 give 4; an even number of rows averages the middle two.
    Exact.
    """
    n = values.groupBy(SITE, LAB, PATIENT).agg(F.count(F.lit(1)).alias("n"))
    return n.groupBy(SITE, LAB).agg(F.percentile(F.col("n"), F.lit(0.5), F.col("n")).alias("median_obs"))


def median_counts_by_severity(values: DataFrame) -> DataFrame:
    """Per site and severity: the median of patients' per-lab counts over that severity's value rows, labs pooled.

    Each value row enters once with its patient's total for the lab over all
    severities.  Null severity is a group.  Exact.
    """
    totals = lab_patient_totals(values)
    return totals.groupBy(SITE, SEVERITY).agg(F.percentile(F.col("n"), F.lit(0.5), F.col("m")).alias("median_obs"))


def counts_of_totals(values: DataFrame) -> DataFrame:
    """``siteid, lab, severity, n, values, segments, patients``: equal patient totals counted together.

    This small table holds all that the medians and summaries need.  A patient is
    counted once per lab, in the row of one of the severities.
    """
    once = F.row_number().over(Window.partitionBy(SITE, LAB, PATIENT).orderBy(SEVERITY)) == 1
    return lab_patient_totals(values).withColumn("once", once).groupBy(SITE, LAB, SEVERITY, "n").agg(
        F.sum("m").alias("values"), F.count(F.lit(1)).alias("segments"), F.count_if("once").alias("patients")
    )


def _above_median(offsets: tuple[int, ...]) -> list[Column]:
    above = [F.when(F.col("n") > F.col("median_obs") + F.lit(k), F.col("segments")) for k in offsets]
    return [F.coalesce(F.sum(a), F.lit(0)).cast("long").alias(f"n_greater{k}") for a, k in zip(above, offsets)]


def above_median_counts(values: DataFrame, offsets: tuple[int, ...] = (0, 1, 2)) -> DataFrame:
    """Per site and lab: segments whose patient's count exceeds the lab median by more than each offset.

    Counted over distinct ``(lab, patient, severity)``, so a patient under two
    severities counts twice.
    """
    counts = reuse(counts_of_totals(values))
    # A value row enters the lab's median once, with its patient's total, whatever its severity.
    medians = counts.groupBy(SITE, LAB).agg(F.percentile(F.col("n"), F.lit(0.5), F.col("values")).alias("median_obs"))
    return null_safe_join(counts, medians, [SITE, LAB]).groupBy(SITE, LAB).agg(*_above_median(offsets))


def lab_summary(values: DataFrame) -> DataFrame:
    """One row per site and lab: totals, the weighted median count, the site's severity medians, counts above the median.

    The severity medians pool all labs, so every lab of a site shows the same
    number, but a lab with no value row of that severity shows null.  Everything is
    read from ``counts_of_totals``, written once.
    """
    counts = reuse(counts_of_totals(values))

    def median(weight: Column) -> Column:
        return F.percentile(F.col("n"), F.lit(0.5), weight)

    per_lab = counts.groupBy(SITE, LAB).agg(
        F.sum("values").alias("total_obs"),
        F.sum("patients").alias("total_patients"),
        median(F.col("values")).alias("median_obs"),
        F.bool_or(F.col(SEVERITY).eqNullSafe(SEVERE)).alias("has_severe"),
        F.bool_or(F.col(SEVERITY).eqNullSafe(NONSEVERE)).alias("has_nonsevere"),
    )
    site_medians = counts.groupBy(SITE).agg(
        median(F.when(F.col(SEVERITY) == NONSEVERE, F.col("values")).otherwise(0)).alias("__non"),
        median(F.when(F.col(SEVERITY) == SEVERE, F.col("values")).otherwise(0)).alias("__sev"),
    )
    above = null_safe_join(counts, per_lab.select(SITE, LAB, "median_obs"), [SITE, LAB]).groupBy(SITE, LAB).agg(*_above_median((0, 1, 2)))
    joined = null_safe_join(null_safe_join(per_lab, site_medians, [SITE]), above, [SITE, LAB])
    return joined.select(
        SITE,
        LAB,
        "total_obs",
        "total_patients",
        F.col("median_obs").alias("median_obs_per_patient"),
        F.when(F.col("has_nonsevere"), F.col("__non")).alias("median_obs_per_non_severe_patient"),
        F.when(F.col("has_severe"), F.col("__sev")).alias("median_obs_per_severe_patient"),
        "n_greater0",
        "n_greater1",
        "n_greater2",
    )


def lab_totals(summary: DataFrame) -> DataFrame:
    """Chart table: 'total_obs' and 'total_patients' per lab, labs ranked by the mean of the two."""
    ranks = rank_labs(
        summary.select(SITE, LAB, ((F.col("total_obs") + F.col("total_patients")) / 2).alias("__mid")), "__mid"
    ).drop("__mid")
    long = summary.select(SITE, LAB, "total_obs", "total_patients").unpivot(
        [SITE, LAB], ["total_obs", "total_patients"], "name", "value"
    )
    return null_safe_join(long, ranks, [SITE, LAB]).select(SITE, LAB, "name", "value", "lab_rank")
