"""Shared column names and expressions.

Everything here is a JVM-side Spark expression, so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SITE = "siteid"
PATIENT = "patient_num"
DAY = "days_since_admission"
SEVERITY = "severity"
LAB = "lab"

# A patient-day: patient numbers are local to a site, and a day filed under
# two severities is two patient-days.
PATIENT_DAY = (SITE, PATIENT, DAY, SEVERITY)
# A segment: the days of one patient under one severity.
SEGMENT = (SITE, PATIENT, SEVERITY)

SEVERE = "severe"
NONSEVERE = "nonsevere"
UNMAPPED_LAB = "NA"


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes null, so NaN and null are both 'missing'."""
    return F.nanvl(F.col(col) if isinstance(col, str) else col, F.lit(None).cast("double"))


def severity_label(severe: Column | str) -> Column:
    """1 is 'severe', any other non-null flag 'nonsevere', null stays null."""
    c = F.col(severe) if isinstance(severe, str) else severe
    return F.when(c == 1, F.lit(SEVERE)).when(c.isNotNull(), F.lit(NONSEVERE))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys`` where a null key matches a null key.

    The right side's key columns are dropped, so each key appears once.
    """
    r = right
    renamed = {k: f"__r_{k}" for k in keys}
    r = r.withColumnsRenamed(renamed)
    cond = [left[k].eqNullSafe(r[renamed[k]]) for k in keys]
    joined = left.join(r, on=cond, how=how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    return joined.drop(*renamed.values())


def rank_labs(
    per_lab: DataFrame,
    metric: str,
    *,
    descending: bool = False,
    partition: Sequence[str] = (SITE,),
    out: str = "lab_rank",
) -> DataFrame:
    """Add a dense 1..n rank of the labs within each site.

    ``per_lab`` must hold one row per site and lab, so each window partition
    holds at most one row per lab of the dictionary.  Ties are broken by the
    lab name in binary (code point) order; a null metric sorts last.
    """
    order = F.col(metric).desc_nulls_last() if descending else F.col(metric).asc_nulls_last()
    w = Window.partitionBy(*partition).orderBy(order, F.col(LAB).asc())
    return per_lab.withColumn(out, F.row_number().over(w).cast("int"))
