"""How complete each lab is: the share of a site's patient-days on which it has a value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labgaps.functions.columns import LAB, PATIENT_DAY, SITE, null_safe_join, rank_labs


def patient_days_per_site(cells: DataFrame) -> DataFrame:
    """``siteid, patient_days``: the distinct patient-days of each site, course-only days included."""
    per_day = cells.select(*PATIENT_DAY).distinct()
    return per_day.groupBy(SITE).agg(F.count(F.lit(1)).alias("patient_days"))


def lab_missingness(cells: DataFrame) -> DataFrame:
    """Per site and lab with at least one cell: values, and their share of the site's patient-days.

    ``value_existed`` counts the lab's non-null cells, ``prop_existed`` divides
    it by the site's patient-days and ``prop_na`` is one minus that.  A lab
    whose every value is missing is reported with 0; a dictionary lab never
    observed is absent; 'NA' is reported like any lab.  The per-site
    denominator is a small table joined back (never a window over the cells).
    """
    per_lab = cells.groupBy(SITE, LAB).agg(F.count("value").alias("value_existed"))
    share = F.col("value_existed") / F.col("patient_days")
    return null_safe_join(per_lab, patient_days_per_site(cells), [SITE]).select(
        SITE,
        LAB,
        "value_existed",
        share.alias("prop_existed"),
        (F.lit(1.0) - share).alias("prop_na"),
    )


def missingness_shares(missingness: DataFrame) -> DataFrame:
    """Chart table: 'Valid value' = ``prop_existed`` and 'NA' = ``prop_na``, two rows per lab."""
    return missingness.select(
        SITE, LAB, F.col("prop_existed").alias("Valid value"), F.col("prop_na").alias("NA")
    ).unpivot([SITE, LAB], ["Valid value", "NA"], "name", "value")


def missingness_lab_order(missingness: DataFrame) -> DataFrame:
    """Display order of the labs of each site: ascending by ``value_existed``, ties by lab name."""
    return rank_labs(missingness.select(SITE, LAB, "value_existed"), "value_existed")
