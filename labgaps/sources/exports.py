"""Parse sites' raw CSV deliveries, stored one text line per row.

Each delivered file starts with a header naming its columns in any order,
sometimes with extra columns and padded names.  Lines are bound to columns
by the header of their own file, through one join of the lines with the
per-file headers (AQE broadcasts the headers when they are few and splits
the lines of a hot file when they are many).  Every non-header, non-blank
line becomes either a typed row or a quarantined line with a reason.

Rules:

* one trailing carriage return is dropped from each line;
* line 1 of a file is its header; its comma-separated names are trimmed;
* blank lines and lines equal to the header are skipped;
* a line whose comma-separated field count differs from the header's is
  rejected with reason ``field_count``;
* fields are trimmed; empty or ``NA`` is null; a non-null field that does
  not parse as its column's type rejects the line with ``parse_error``
  (``NaN`` is a null value, not an error);
* columns other than the target schema's are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OBSERVATION_FIELDS = [
    ("siteid", "string"),
    ("patient_num", "bigint"),
    ("days_since_admission", "int"),
    ("concept_type", "string"),
    ("concept_code", "string"),
    ("value", "double"),
]

COURSE_FIELDS = [
    ("siteid", "string"),
    ("patient_num", "bigint"),
    ("days_since_admission", "int"),
    ("calendar_date", "date"),
    ("in_hospital", "int"),
    ("severe", "int"),
    ("in_icu", "int"),
    ("dead", "int"),
]

KIND_FIELDS = {"observations": OBSERVATION_FIELDS, "course": COURSE_FIELDS}

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

HEADER, SKIPPED, PARSED, REJECTED = "header", "skipped", "parsed", "rejected"


def _drop_one_cr(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(line)


def _parse(raw: Column, dtype: str) -> Column:
    """Typed value of a trimmed, non-null field, or null when it does not parse."""
    if dtype == "string":
        return raw
    if dtype in ("bigint", "int"):
        return F.when(raw.rlike(INTEGER_PATTERN), raw.try_cast(dtype))
    if dtype == "double":
        return F.when(raw.rlike(NUMBER_PATTERN), raw.try_cast("double"))
    if dtype == "date":
        return F.when(raw.rlike(DATE_PATTERN), raw.try_cast("date"))
    raise ValueError(f"unsupported field type {dtype}")


def kind_of(file_name: Column) -> Column:
    """The word before the first underscore of the base name ('observations' or 'course')."""
    return F.regexp_extract(file_name, r"([^/_]+)_[^/]*$", 1)


def site_of(file_name: Column) -> Column:
    """The name of the folder holding the file."""
    return F.regexp_extract(file_name, r"([^/]+)/[^/]+$", 1)


def classify_export_lines(export_lines: DataFrame, kind: str) -> DataFrame:
    """Every line of the ``kind`` files with its status and, when parsed, its typed fields.

    Columns: ``file_name, line_no, line, status, reason, header`` and the
    target fields.  ``status`` is ``header``, ``skipped``, ``parsed`` or
    ``rejected``; ``reason`` is set for rejected lines only.
    """
    fields = KIND_FIELDS[kind]
    lines = export_lines.filter(F.col("file_name").contains(f"/{kind}_")).select(
        "file_name", "line_no", "line", _drop_one_cr(F.col("line")).alias("text")
    )
    headers = lines.filter(F.col("line_no") == 1).select(
        "file_name",
        F.col("text").alias("header_text"),
        F.transform(F.split(F.col("text"), ",", -1), lambda c: F.trim(c)).alias("header"),
    )
    values = F.split(F.col("text"), ",", -1)
    joined = lines.join(headers, on="file_name", how="left").withColumn("values", values)

    # Each step is a column of its own, so that no field is cut or parsed more than once.
    cut, raws, parsed, failures = {}, {}, {}, []
    for name, dtype in fields:
        pos = F.array_position(F.col("header"), name)
        cut[f"cut_{name}"] = F.trim(F.when(pos > 0, F.try_element_at("values", pos.cast("int"))))
        missing = ("", "NA", "NaN") if dtype == "double" else ("", "NA")
        raws[f"raw_{name}"] = F.when(~F.col(f"cut_{name}").isin(*missing), F.col(f"cut_{name}"))
        parsed[name] = _parse(F.col(f"raw_{name}"), dtype)
        failures.append(F.col(f"raw_{name}").isNotNull() & F.col(name).isNull())
    joined = joined.withColumns(cut).withColumns(raws).withColumns(parsed)
    # Without a header line no field count is right.
    miscounted = F.col("header").isNull() | (F.size("values") != F.size("header"))

    status = (
        F.when(F.col("line_no") == 1, F.lit(HEADER))
        .when(F.trim(F.col("text")) == "", F.lit(SKIPPED))
        .when(F.col("text") == F.col("header_text"), F.lit(SKIPPED))
        .when(miscounted, F.lit(REJECTED))
        .when(F.greatest(*[f.cast("int") for f in failures]) > 0, F.lit(REJECTED))
        .otherwise(F.lit(PARSED))
    )
    reason = F.when(miscounted, F.lit("field_count")).otherwise(F.lit("parse_error"))
    return joined.withColumn("status", status).select(
        "file_name",
        "line_no",
        "line",
        "status",
        F.when(F.col("status") == REJECTED, reason).alias("reason"),
        "header",
        *parsed,
    )


@dataclass
class ParsedExports:
    """The typed rows and the quarantined lines of one kind of export file."""

    rows: DataFrame
    quarantine: DataFrame


def parse_exports(export_lines: DataFrame, kind: str) -> ParsedExports:
    """Split the ``kind`` files into typed rows (with ``file_name, line_no``) and quarantined lines."""
    classified = classify_export_lines(export_lines, kind)
    fields = [n for n, _ in KIND_FIELDS[kind]]
    rows = classified.filter(F.col("status") == PARSED).select("file_name", "line_no", *fields)
    quarantine = classified.filter(F.col("status") == REJECTED).select("file_name", "line_no", "line", "reason")
    return ParsedExports(rows, quarantine)


def read_observation_exports(export_lines: DataFrame) -> ParsedExports:
    """Typed observation rows of the ``/observations_`` files, and their rejected lines."""
    return parse_exports(export_lines, "observations")


def read_course_exports(export_lines: DataFrame) -> ParsedExports:
    """Typed daily course rows of the ``/course_`` files, and their rejected lines."""
    return parse_exports(export_lines, "course")


def export_quarantine(export_lines: DataFrame) -> DataFrame:
    """Rejected lines of both kinds of file, exactly as stored, with the reason."""
    return read_observation_exports(export_lines).quarantine.unionByName(
        read_course_exports(export_lines).quarantine
    )


def export_file_summary(export_lines: DataFrame) -> DataFrame:
    """Per delivered file: site, kind, header columns and its line counts.

    Law: ``lines = 1 + skipped + parsed + rejected``.
    """
    parts = []
    for kind in KIND_FIELDS:
        c = classify_export_lines(export_lines, kind)
        parts.append(
            c.groupBy("file_name").agg(
                F.max(F.when(F.col("status") == HEADER, F.col("header"))).alias("columns"),
                F.count(F.lit(1)).alias("lines"),
                F.count_if(F.col("status") == SKIPPED).alias("skipped"),
                F.count_if(F.col("status") == PARSED).alias("parsed"),
                F.count_if(F.col("status") == REJECTED).alias("rejected"),
            )
        )
    summary = parts[0].unionByName(parts[1])
    return summary.select(
        "file_name",
        site_of(F.col("file_name")).alias("siteid"),
        kind_of(F.col("file_name")).alias("kind"),
        "columns",
        "lines",
        "skipped",
        "parsed",
        "rejected",
    )
