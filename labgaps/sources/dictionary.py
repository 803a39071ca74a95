"""The lab dictionary: codes, short names, units, outlier bounds, reference ranges.

The dictionary is small and never grows with the data, but the study joins
on it twice (code to short name, short name to ranges).  A repeated code or
short name would silently multiply rows, so the readers fail instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labgaps.sources.tables import read_csv_by_name

LAB_MAP_COLUMNS = {
    "loinc": "string",
    "name": "string",
    "short_name": "string",
    "units": "string",
    "reference_low": "double",
    "reference_high": "double",
}
LAB_BOUNDS_COLUMNS = {**LAB_MAP_COLUMNS, "lb": "double", "ub": "double"}
LAB_BOUNDS_ORDER = ["loinc", "name", "short_name", "units", "lb", "ub", "reference_low", "reference_high"]
LAB_MAP_ORDER = ["loinc", "name", "short_name", "units", "reference_low", "reference_high"]


def _clean(df: DataFrame, order: list[str], unique: list[str]) -> DataFrame:
    strings = {c for c, t in LAB_BOUNDS_COLUMNS.items() if t == "string"}
    cols = [F.trim(F.col(c)).alias(c) if c in strings else F.col(c).cast("double").alias(c) for c in order]
    out = df.select(*cols)
    # One aggregate over the small, fixed table checks every key before any
    # join can use it; a repeated key fails the read, so no row is returned.
    counts = out.agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_distinct(F.col(k)).alias(k) for k in unique]
    ).first()
    for key in unique:
        if counts[key] != counts["rows"]:
            raise ValueError(f"lab dictionary repeats {key}: {counts['rows']} rows, {counts[key]} distinct values")
    return out


def read_lab_bounds(bounds: DataFrame) -> DataFrame:
    """Trimmed dictionary with outlier bounds; fails if ``loinc`` or ``short_name`` repeats.

    ``lb``/``ub`` are quality-control bounds and need not enclose the reference
    range; they are reported, never used to filter.
    """
    return _clean(bounds, LAB_BOUNDS_ORDER, ["loinc", "short_name"])


def read_lab_map(lab_map: DataFrame) -> DataFrame:
    """Trimmed code map without bounds (a ``units`` of 'U/L ' becomes 'U/L'); fails if ``loinc`` repeats."""
    return _clean(lab_map, LAB_MAP_ORDER, ["loinc"])


def read_lab_bounds_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the dictionary from its CSV form (headers such as ``LOINC``, ``Reference Low``)."""
    return read_lab_bounds(read_csv_by_name(spark, path, LAB_BOUNDS_COLUMNS))


def read_lab_map_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the code map from its CSV form; a padded ``Units `` header still binds."""
    return read_lab_map(read_csv_by_name(spark, path, LAB_MAP_COLUMNS))
