"""Faults in a site's input that distort or lose lab values, counted before the study runs.

Equal rows are counted first, which shrinks repeats before the shuffle.  Every
rule about rows is a sum over these counts, and the sums are carried along ever
coarser keys (day, patient, site), so both tables are read once for all rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labgaps.functions.columns import DAY, PATIENT, SITE
from labgaps.operators.cells import LAB_CONCEPT_TYPE

WHITE_SPACE = " \t\n\r\f\v"
ROW_RULES = ("repeated_observation", "no_patient_or_day", "type_spelling", "code_spelling")
COURSE_RULES = ("repeated_course", "severe_flag", "conflicting_day")
PATIENT_RULES = ("no_course", "no_observations")


def _trimmed(c: str) -> Column:
    return F.btrim(F.col(c), F.lit(WHITE_SPACE))


def _observation_faults(observations: DataFrame, bounds: DataFrame) -> DataFrame:
    """Sums of the row rules per site and patient."""
    rows = observations.groupBy(*observations.columns).agg(F.count(F.lit(1)).alias("__n"))
    codes = bounds.select(F.col("loinc").alias("__loinc"))
    exact = codes.select(F.col("__loinc").alias("__exact"))
    coded = rows.join(codes, _trimmed("concept_code") == F.col("__loinc"), "left").join(exact, F.col("concept_code") == F.col("__exact"), "left")
    n = F.col("__n")
    misspelt_type = (F.col("concept_type") != LAB_CONCEPT_TYPE) & (F.upper(_trimmed("concept_type")) == LAB_CONCEPT_TYPE)
    faults = {
        "repeated_observation": n - 1,
        "no_patient_or_day": F.when(F.col(PATIENT).isNull() | F.col(DAY).isNull(), n),
        "type_spelling": F.when(misspelt_type, n),
        "code_spelling": F.when(F.col("__loinc").isNotNull() & F.col("__exact").isNull(), n),
    }
    return coded.groupBy(SITE, PATIENT).agg(*[F.sum(c).alias(name) for name, c in faults.items()]).withColumn("observed", F.lit(1))


def _course_faults(course: DataFrame) -> DataFrame:
    """Sums of the course rules per site and patient."""
    rows = course.groupBy(*course.columns).agg(F.count(F.lit(1)).alias("__n"))
    n, severe = F.col("__n"), F.col("severe")
    known = F.coalesce(severe.isin(0, 1), F.lit(False))
    per_day = rows.groupBy(SITE, PATIENT, DAY).agg(
        F.sum(n - 1).alias("repeated_course"),
        F.sum(F.when(~known, n)).alias("severe_flag"),
        (F.bool_or(severe == 1) & F.bool_or(severe != 1)).cast("long").alias("conflicting_day"),
    )
    return per_day.groupBy(SITE, PATIENT).agg(*[F.sum(r).alias(r) for r in COURSE_RULES]).withColumn("in_course", F.lit(1))


def input_quality_control(observations: DataFrame, course: DataFrame, bounds: DataFrame) -> DataFrame:
    """``siteid, rule, violations`` for every site of either table and every rule, 0 where it is clean.

    Repeats are rows beyond the first of rows equal in every column, null and NaN
    equal to themselves.  ``type_spelling`` and ``code_spelling`` count rows that
    would be a lab, or a known code, but for case or surrounding white space.
    ``severe_flag`` counts flags other than 0 and 1, ``conflicting_day`` the days
    filed as severe and as non-severe.  ``no_course`` and ``no_observations``
    count patients that only the other table has.  A row can break several rules.
    """
    both = _observation_faults(observations, bounds).unionByName(_course_faults(course), allowMissingColumns=True)
    sums = (*ROW_RULES, *COURSE_RULES)
    patients = both.groupBy(SITE, PATIENT).agg(*[F.sum(c).alias(c) for c in (*sums, "observed", "in_course")])
    named = F.col(PATIENT).isNotNull()
    per_site = patients.groupBy(SITE).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in sums],
        F.count_if(named & F.col("in_course").isNull()).alias("no_course"),
        F.count_if(named & F.col("observed").isNull()).alias("no_observations"),
    )
    return per_site.unpivot([SITE], [*sums, *PATIENT_RULES], "rule", "violations")
