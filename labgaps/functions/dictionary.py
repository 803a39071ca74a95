"""Joins against the lab dictionary, a small table that never grows with the data.

The joins carry no hint: Spark broadcasts the dictionary by its measured size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labgaps.functions.columns import LAB, UNMAPPED_LAB


def dictionary_labs(bounds: DataFrame) -> list[str]:
    """Every short name of the dictionary, ordered by ``loinc``, followed by 'NA'.

    Used to fix the columns of the wide tables when planning.
    """
    names = [r["short_name"] for r in bounds.select("loinc", "short_name").orderBy("loinc").collect()]
    return [*names, UNMAPPED_LAB] if UNMAPPED_LAB not in names else names


def code_to_lab(df: DataFrame, bounds: DataFrame) -> DataFrame:
    """Add ``lab``: the short name whose ``loinc`` equals ``concept_code`` exactly, else 'NA'.

    A left join with the broadcast dictionary, so the row count is kept as
    long as ``loinc`` is unique (the dictionary readers check that).
    """
    names = bounds.select(F.col("loinc").alias("__loinc"), F.col("short_name").alias("__short"))
    joined = df.join(names, on=F.col("concept_code") == F.col("__loinc"), how="left")
    return joined.withColumn(LAB, F.coalesce(F.col("__short"), F.lit(UNMAPPED_LAB))).drop("__loinc", "__short")


def attach_lab_ranges(df: DataFrame, bounds: DataFrame) -> DataFrame:
    """Add the dictionary entry of each row's ``lab`` (left join on ``short_name``).

    Adds ``loinc, name, units, lb, ub, reference_low, reference_high``; all
    null for 'NA' and any other lab missing from the dictionary.  Bounds never
    filter rows.
    """
    entry = bounds.select(
            F.col("short_name").alias("__short"),
            "loinc",
            "name",
            "units",
            "lb",
            "ub",
            "reference_low",
            "reference_high",
        )
    return df.join(entry, on=F.col(LAB) == F.col("__short"), how="left").drop("__short")
