"""One job per result table: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet``: ``observations``,
``clinical_course``, ``lab_bounds``, ``lab_map`` and ``export_lines``.  Jobs
build plans over full scans of those tables.  Where a result reads the cell
table, the daily values or a table derived from them along several branches
that run different plans, that table is computed once and written to the
session's checkpoint folder (``reuse``), so the scans, the full join and their
shuffles run once per job instead of once per branch.  Branches that share one
plan up to a shuffle need no such write, since adaptive execution reuses the
shuffle.  The rest stays lazy until the caller acts.  Jobs that save tables
(the analysis runs and the release) write them under a fresh folder of the
shared work folder and return a table that describes what was saved.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labgaps.functions.columns import SITE, UNMAPPED_LAB, null_safe_join
from labgaps.functions.dictionary import dictionary_labs
from labgaps.operators import cells as C
from labgaps.operators import frequency as FQ
from labgaps.operators import gaps as G
from labgaps.operators import histogram as H
from labgaps.operators import imputation as IM
from labgaps.operators import input_checks as I
from labgaps.operators import missingness as M
from labgaps.operators import presence as P
from labgaps.operators import severity_model as SM
from labgaps.operators import site_shift as K
from labgaps.operators import spans as S
from labgaps.operators import summary as SU
from labgaps.operators import values as V
from labgaps.plans import analysis as A
from labgaps.plans import delivery as D
from labgaps.plans import release as R
from labgaps.plans.storage import fresh_dir, reuse
from labgaps.sources import exports as E
from labgaps.sources.dictionary import read_lab_bounds as clean_lab_bounds
from labgaps.sources.dictionary import read_lab_map as clean_lab_map
from labgaps.sources.tables import read_table

# Small-count threshold of the released per-patient histogram.
RELEASE_THRESHOLD = 10


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "observations")


def clinical_course(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "clinical_course")


def lab_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_lab_bounds(read_table(spark, data_dir, "lab_bounds"))


def lab_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lab measurements from the admission day on."""
    return C.lab_rows(observations(spark, data_dir))


def severity_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every course row as site, patient, day and severity label."""
    return C.severity_days(clinical_course(spark, data_dir))


def observations_with_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-level full outer join of lab rows with severity days."""
    return C.observations_with_severity(lab_rows(spark, data_dir), severity_days(spark, data_dir))


def named_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The joined rows with codes replaced by dictionary short names or 'NA'."""
    return C.named_observations(observations_with_severity(spark, data_dir), lab_bounds(spark, data_dir))


def cell_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.cell_stats(lab_rows(spark, data_dir), severity_days(spark, data_dir), lab_bounds(spark, data_dir))


def patient_day_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """One strict-mean cell per patient-day and lab."""
    return C.patient_day_cells(lab_rows(spark, data_dir), severity_days(spark, data_dir), lab_bounds(spark, data_dir))


def daily_lab_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The non-null cells: the daily values."""
    return C.daily_lab_values(patient_day_cells(spark, data_dir))


def shared_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily values, written once for results that read them along several branches."""
    return reuse(daily_lab_values(spark, data_dir))


def daily_lab_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide patient-day by lab table, one column per dictionary lab plus 'NA'."""
    labs = dictionary_labs(lab_bounds(spark, data_dir))
    return C.daily_lab_matrix(patient_day_cells(spark, data_dir), labs)


def lab_value_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily lab matrix without 'NA' and without gaps, for models that cannot take missing values."""
    labs = [lab for lab in lab_names(spark, data_dir) if lab != UNMAPPED_LAB]
    return IM.lab_value_imputation(C.daily_lab_matrix(patient_day_cells(spark, data_dir), labs), labs)


def presence_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boolean patient-day by lab table of cells holding a value."""
    labs = dictionary_labs(lab_bounds(spark, data_dir))
    return C.presence_matrix(daily_lab_matrix(spark, data_dir), labs)


def unmapped_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, the lab codes that fall into the 'NA' pseudo-lab."""
    return C.unmapped_code_counts(lab_rows(spark, data_dir), lab_bounds(spark, data_dir))


def course_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient days filed under both severities."""
    return C.course_conflicts(severity_days(spark, data_dir))


def voided_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and lab: voided, all-missing and present cells."""
    return C.voided_cells(cell_stats(spark, data_dir))


def site_denominators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: patients, patient-days, segments, cells and values."""
    return C.site_denominators(patient_day_cells(spark, data_dir))


def lab_names(spark: SparkSession, data_dir: str) -> list[str]:
    """The dictionary's labs and 'NA', in the order of their columns and mask bits."""
    return dictionary_labs(lab_bounds(spark, data_dir))


def day_masks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per site, patient and day: which labs were seen and have a value."""
    labs, severities = lab_rows(spark, data_dir), severity_days(spark, data_dir)
    return P.day_masks(labs, severities, lab_bounds(spark, data_dir), lab_names(spark, data_dir))


def presence_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient-days per site and severity, counted by the labs present."""
    return P.presence_patterns(day_masks(spark, data_dir))


def site_lab_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells, values and patient-days of every site and lab."""
    return P.site_lab_counts(presence_patterns(spark, data_dir), lab_names(spark, data_dir))


def lab_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and lab: values and their share of the site's patient-days."""
    return P.lab_missingness(site_lab_counts(spark, data_dir))


def lab_missingness_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, week since admission and lab: the share of the week's patient-days with a value."""
    return P.lab_missingness_by_week(day_masks(spark, data_dir), lab_names(spark, data_dir))


def lab_missingness_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which labs are missing together: joint counts and correlation of every pair of labs per site."""
    return P.lab_missingness_correlation(reuse(presence_patterns(spark, data_dir)), lab_names(spark, data_dir))


def missingness_severity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: how strongly each lab's presence goes with severe patient-days, other labs held fixed."""
    return SM.missingness_severity_model(presence_patterns(spark, data_dir), lab_names(spark, data_dir))


def network_lab_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and dictionary lab: whether the site measures it, beside the share of all other sites."""
    return P.network_lab_coverage(site_lab_counts(spark, data_dir))


def readmission_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per patient: length of stay and the longest break in the record."""
    return G.readmission_check(lab_rows(spark, data_dir), severity_days(spark, data_dir))


def lab_remeasurement_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and lab: the share of values not yet followed by another one, by days waited."""
    return G.lab_remeasurement_time(day_masks(spark, data_dir), lab_names(spark, data_dir))


def input_quality_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and rule: faults in the input that distort or lose lab values."""
    return I.input_quality_control(observations(spark, data_dir), clinical_course(spark, data_dir), lab_bounds(spark, data_dir))


def missingness_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.missingness_shares(lab_missingness(spark, data_dir))


def missingness_lab_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.missingness_lab_order(lab_missingness(spark, data_dir))


def patient_lab_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.patient_lab_counts(daily_lab_values(spark, data_dir))


def lab_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.lab_count_histogram(patient_lab_counts(spark, data_dir))


def expand_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.expand_histogram(lab_count_histogram(spark, data_dir))


def lab_count_ridgeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.lab_count_ridgeline(lab_count_histogram(spark, data_dir))


def histogram_small_count_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-patient histogram with patient counts under 10 masked."""
    return R.mask_histogram(lab_count_histogram(spark, data_dir), RELEASE_THRESHOLD)


def observation_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days observed per patient and severity; labs do not matter here, so the cell table is not built."""
    return S.observation_spans(P.patient_days(lab_rows(spark, data_dir), severity_days(spark, data_dir)))


def segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.segment_sizes(observation_spans(spark, data_dir))


def days_with_data_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.days_with_data_distribution(observation_spans(spark, data_dir))


def last_day_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.last_day_distribution(observation_spans(spark, data_dir))


def severity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.severity_totals(observation_spans(spark, data_dir))


def severity_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return FQ.severity_frequency(daily_lab_values(spark, data_dir))


def severity_frequency_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment counts per lab and count over the site's severity totals."""
    return FQ.severity_frequency_shares(severity_frequency(spark, data_dir), severity_totals(spark, data_dir))


def severity_frequency_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return FQ.severity_frequency_series(severity_frequency(spark, data_dir))


def frequency_bin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return FQ.frequency_bin_edges(severity_frequency(spark, data_dir))


def binned_frequency_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heatmap counts; the frequency table, small next to the values, is written once for the bins and the sums."""
    return FQ.binned_frequency_counts(reuse(severity_frequency(spark, data_dir)))


def binned_frequency_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heatmap shares; the share table is written once for the bins and the sums."""
    return FQ.binned_frequency_shares(reuse(severity_frequency_shares(spark, data_dir)))


def values_with_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.values_with_ranges(daily_lab_values(spark, data_dir), lab_bounds(spark, data_dir))


def lab_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return SU.lab_row_counts(shared_values(spark, data_dir))


def median_counts_by_lab(spark: SparkSession, data_dir: str) -> DataFrame:
    return SU.median_counts_by_lab(daily_lab_values(spark, data_dir))


def median_counts_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    return SU.median_counts_by_severity(daily_lab_values(spark, data_dir))


def above_median_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return SU.above_median_counts(daily_lab_values(spark, data_dir))


def lab_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return SU.lab_summary(daily_lab_values(spark, data_dir))


def lab_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return SU.lab_totals(lab_summary(spark, data_dir))


def lab_value_site_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and lab: how far the site's values lie from those of all other sites."""
    return K.lab_value_site_shift(daily_lab_values(spark, data_dir))


def lab_value_bandwidth(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.lab_value_bandwidth(daily_lab_values(spark, data_dir))


def lab_value_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.lab_value_density(daily_lab_values(spark, data_dir), lab_bounds(spark, data_dir))


def lab_value_density_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.lab_value_density_binned(daily_lab_values(spark, data_dir), lab_bounds(spark, data_dir))


def lab_value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.lab_value_outliers(daily_lab_values(spark, data_dir), lab_bounds(spark, data_dir))


def read_lab_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The checked dictionary with outlier bounds."""
    return lab_bounds(spark, data_dir)


def read_lab_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The checked code map without bounds."""
    return clean_lab_map(read_table(spark, data_dir, "lab_map"))


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_lines")


def read_observation_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.read_observation_exports(export_lines(spark, data_dir)).rows


def read_course_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.read_course_exports(export_lines(spark, data_dir)).rows


def export_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.export_quarantine(export_lines(spark, data_dir))


def export_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.export_file_summary(export_lines(spark, data_dir))


def _run_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return observations(spark, data_dir), clinical_course(spark, data_dir), lab_bounds(spark, data_dir)


def site_analysis_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the study for every site and save its four tables; rows saved per site and table.

    ``out_dir`` is where the tables go and ``analysis.read_site_results`` finds
    them again; without it they go to a new folder among the intermediate tables.
    """
    results = A.run_analysis(*_run_inputs(spark, data_dir))
    return A.write_site_results(results, out_dir or fresh_dir(spark, "site-run"))


def study_results(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every result table of the study in one long table; the four site tables are also saved to ``out_dir``."""
    results = A.run_analysis(*_run_inputs(spark, data_dir))
    out_dir = out_dir or fresh_dir(spark, "study")
    A.write_site_results(results, out_dir)
    # The saved tables are read back, not computed again; the folder may also hold sites of other runs.
    saved = {name: null_safe_join(df, results.sites, [SITE], how="left_semi") for name, df in A.read_site_results(spark, out_dir).items()}
    return A.study_results(replace(results, tables=saved))


def export_sites_analysis_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The study run for sites delivering raw CSV lines: parse, quarantine, run and save under ``out_dir``."""
    lines = export_lines(spark, data_dir)
    obs = E.read_observation_exports(lines)
    course = E.read_course_exports(lines)
    out_dir = out_dir or fresh_dir(spark, "export-run")
    D.write_quarantine(obs.quarantine.unionByName(course.quarantine), out_dir)
    results = A.run_analysis(obs.rows.drop("file_name", "line_no"), course.rows.drop("file_name", "line_no"), lab_bounds(spark, data_dir))
    return A.write_site_results(results, out_dir)


def delivery_update_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add the delivered export files to the study under ``out_dir``: what changed per touched site and lab."""
    old = D.Inputs(observations(spark, data_dir), clinical_course(spark, data_dir))
    return D.update_with_delivery(old, export_lines(spark, data_dir), lab_bounds(spark, data_dir), out_dir or fresh_dir(spark, "delivery"))


def _saved_and_checked(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[A.SiteResults, dict[str, DataFrame], DataFrame]:
    """Run and save the study: the run, its tables as saved, and their validation."""
    results = A.run_analysis(*_run_inputs(spark, data_dir))
    A.write_site_results(results, out_dir)
    tables = A.read_site_results(spark, out_dir)
    return results, tables, R.validate_results(tables, results.sites)


def results_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and save the study, then check the saved tables rule by rule."""
    return _saved_and_checked(spark, data_dir, fresh_dir(spark, "validated-run"))[2]


def _publish(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[A.SiteResults, DataFrame, dict[str, DataFrame]]:
    """Run, validate, mask and publish: the run, its validation and the published tables."""
    results, tables, validation = _saved_and_checked(spark, data_dir, out_dir)
    validation = reuse(validation)
    published = {}
    for name, df in R.release_tables(tables, validation, RELEASE_THRESHOLD).items():
        df.write.mode("overwrite").partitionBy(A.SITE_ID).parquet(f"{out_dir}/release/{name}")
        published[name] = spark.read.schema(df.schema).parquet(f"{out_dir}/release/{name}")
    return results, validation, published


def site_release(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate, mask and publish each clean site's four tables; rows published per site and table.

    A site with any violation publishes nothing (``released`` false).  The tables
    are published under ``<out_dir>/release``.
    """
    results, validation, published = _publish(spark, data_dir, out_dir or fresh_dir(spark, "release-run"))
    blocked = R.blocked_sites(validation).select(SITE, F.lit(False).alias("released"))
    parts = []
    for name, df in published.items():
        per_site = df.groupBy(F.col(A.SITE_ID).alias(SITE)).agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(F.col("suppressed")).alias("suppressed")
        )
        joined = null_safe_join(null_safe_join(results.sites, per_site, [SITE], how="left"), blocked, [SITE], how="left")
        parts.append(
            joined.select(
                SITE,
                F.lit(name).alias("table_name"),
                F.coalesce("released", F.lit(True)).alias("released"),
                F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                F.coalesce("suppressed", F.lit(0)).cast("long").alias("suppressed"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def network_release_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All sites' published tables added up, with bounds for what masking hides."""
    published = _publish(spark, data_dir, out_dir or fresh_dir(spark, "network-release"))[2]
    return R.network_release_totals(published, RELEASE_THRESHOLD)
