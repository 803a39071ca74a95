"""Readers for the study's Parquet tables and the sites' native CSV files."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OBSERVATION_COLUMNS = {
    "siteid": "string",
    "patient_num": "bigint",
    "days_since_admission": "int",
    "concept_type": "string",
    "concept_code": "string",
    "value": "double",
}

COURSE_COLUMNS = {
    "siteid": "string",
    "patient_num": "bigint",
    "days_since_admission": "int",
    "calendar_date": "date",
    "in_hospital": "int",
    "severe": "int",
    "in_icu": "int",
    "dead": "int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; scans prune columns and push filters down."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def snake_case(name: str) -> str:
    """'Reference Low ' -> 'reference_low', 'LOINC' -> 'loinc'."""
    return re.sub(r"[^0-9a-z]+", "_", name.strip().lower()).strip("_")


def read_csv_by_name(
    spark: SparkSession, path: str, columns: dict[str, str], *, site_id: str | None = None
) -> DataFrame:
    """Read a headed CSV and bind ``columns`` by header name, not position.

    Header names are trimmed and snake-cased, so a padded ``Units `` header or
    ``Reference Low`` still binds.  Fields are trimmed and both an empty field
    and ``NA`` are null.  Extra columns and any column order are accepted; a
    field that does not parse as its type becomes null.  A missing ``siteid``
    column is filled from ``site_id`` when given.
    """
    raw = (
        spark.read.option("header", True)
        .option("nullValue", "NA")
        .option("ignoreLeadingWhiteSpace", True)
        .option("ignoreTrailingWhiteSpace", True)
        .option("inferSchema", False)
        .csv(path)
    )
    by_name = {snake_case(c): c for c in raw.columns}
    cols = []
    for name, dtype in columns.items():
        if name in by_name:
            cols.append(F.col(f"`{by_name[name]}`").try_cast(dtype).alias(name))
        elif name == "siteid" and site_id is not None:
            cols.append(F.lit(site_id).alias(name))
        else:
            raise ValueError(f"{path}: no column named {name!r} in header {raw.columns}")
    return raw.select(*cols)


def read_observations(spark: SparkSession, path: str, *, site_id: str | None = None) -> DataFrame:
    """Scan a site's measurement CSV into the ``observations`` schema."""
    return read_csv_by_name(spark, path, OBSERVATION_COLUMNS, site_id=site_id)


def read_clinical_course(
    spark: SparkSession, path: str, *, site_id: str | None = None
) -> DataFrame:
    """Scan a site's daily course CSV; only the columns the study uses are required."""
    needed = {k: COURSE_COLUMNS[k] for k in ("siteid", "patient_num", "days_since_admission", "severe")}
    return read_csv_by_name(spark, path, needed, site_id=site_id)
