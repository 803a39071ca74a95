"""Continuous ingestion: raw export lines as they arrive, and a live missingness table.

Both streams use ``foreachBatch`` with writes keyed by the micro-batch id:
batch ``N`` writes only to folders named ``batch_id=N``, always in overwrite
mode.  Spark's checkpoint replays an unfinished batch with the same input
after a restart, so replaying it rewrites the same folders; nothing is lost
or written twice.

* Export lines: a line can only be parsed once its file's header (line 1)
  has arrived, and headers and lines may come in any batches.  Every line is
  staged; a line is parsed in the batch where both it and its header are
  present for the first time, so each ``(file_name, line_no)`` is emitted
  exactly once.
* Missingness: observation and course rows arrive in one unioned stream;
  both are folded in as one row of bit marks per patient and day, which merge
  with those of other batches.  A late repeat therefore still voids its cell,
  and a day that gains a lab later is counted once.  After each batch the table
  is recomputed for the sites that batch touched and written per site.

A batch takes all files that wait.  The refresh after it reads what the touched
sites have gathered so far, so catching up costs one refresh, not one per file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from labgaps.functions.columns import SITE
from labgaps.functions.dictionary import dictionary_labs
from labgaps.operators.cells import lab_rows, severity_days
from labgaps.operators.presence import day_marks, lab_missingness, masks_from_marks, merged_marks, presence_patterns, site_lab_counts
from labgaps.plans.storage import cache, fresh_dir
from labgaps.sources.exports import KIND_FIELDS, PARSED, REJECTED, classify_export_lines
from labgaps.sources.tables import read_table
from labgaps.sources.dictionary import read_lab_bounds

BATCH = "batch_id"
BUCKET = "file_bucket"
# Staged export lines are filed under this many hash buckets of the file name.
STAGE_BUCKETS = 64


def _file_bucket(file_name):
    return F.pmod(F.xxhash64(file_name), F.lit(STAGE_BUCKETS))


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")


def _read_upto(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    return spark.read.parquet(path).filter(F.col(BATCH) <= batch_id)


def table_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet table read as a stream; a micro-batch takes all waiting files, or at most ``files_per_batch``."""
    static = spark.read.parquet(path)
    reader = spark.readStream.schema(static.schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files = static.inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + path.rstrip("/").rsplit("/", 1)[-1]):
        # A table stored as one file: stream its folder, filtered to that file.
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def export_batch_writer(out_dir: str, kind: str = "observations"):
    """The ``foreachBatch`` function that stages, parses and appends one batch of export lines."""
    fields = [n for n, _ in KIND_FIELDS[kind]]

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines = batch.filter(F.col("file_name").contains(f"/{kind}_")).select(
            "file_name", "line_no", "line", _file_bucket(F.col("file_name")).alias(BUCKET)
        )
        # Rebalanced, each bucket is a file or a few, instead of one per task.
        lines.hint("rebalance", BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(f"{out_dir}/staged/{BATCH}={batch_id}")
        touched = lines.select("file_name", BUCKET).distinct()
        # The staged lines of the touched files only: the bucket list (at most
        # STAGE_BUCKETS values) prunes the staged folders before any file is read.
        buckets = [r[0] for r in touched.select(BUCKET).distinct().collect()]
        staged = (
            _read_upto(spark, f"{out_dir}/staged", batch_id)
            .filter(F.col(BUCKET).isin(buckets))
            .join(touched.drop(BUCKET), on="file_name", how="left_semi")
        )
        first = staged.groupBy("file_name", "line_no").agg(F.min(BATCH).alias("__b"), F.first("line").alias("line"))
        headers = first.filter(F.col("line_no") == 1).select("file_name", F.col("__b").alias("__hb"))
        # Headers go along with the due lines to name their fields; they are neither rows nor rejected.
        due = (F.greatest("__b", "__hb") == F.lit(batch_id)) | (F.col("line_no") == 1)
        classified = cache(classify_export_lines(first.join(headers, on="file_name").filter(due), kind))
        _write_batch(
            classified.filter(F.col("status") == PARSED).select("file_name", "line_no", *fields), f"{out_dir}/rows", batch_id
        )
        _write_batch(
            classified.filter(F.col("status") == REJECTED).select("file_name", "line_no", "line", "reason"),
            f"{out_dir}/quarantine",
            batch_id,
        )
        classified.unpersist()

    return write


def start_export_ingest(lines: DataFrame, out_dir: str, checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
    """Start ingesting a stream of export lines into ``<out_dir>/rows`` and ``<out_dir>/quarantine``."""
    writer = lines.writeStream.foreachBatch(export_batch_writer(out_dir)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def ingested_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The typed rows ingested so far, one per ``(file_name, line_no)``."""
    fields = [n for n, _ in KIND_FIELDS["observations"]]
    return spark.read.parquet(f"{out_dir}/rows").select("file_name", "line_no", *fields)


def observation_exports_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest ``export_lines`` as a stream until caught up; the observation rows ingested."""
    out_dir = fresh_dir(spark, "export-stream")
    query = start_export_ingest(table_stream(spark, f"{data_dir}/export_lines.parquet"), out_dir, f"{out_dir}/_checkpoint")
    query.awaitTermination()
    return ingested_rows(spark, out_dir)


# Observation and course rows travel in one stream, tagged by kind, so a
# single query (and a single writer) keeps the live table.
KIND = "__kind"
_MIXED_COLUMNS = {
    "siteid": "string",
    "patient_num": "bigint",
    "days_since_admission": "int",
    "concept_type": "string",
    "concept_code": "string",
    "value": "double",
    "severe": "int",
}


def _tagged(df: DataFrame, kind: str) -> DataFrame:
    cols = [
        (F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in _MIXED_COLUMNS.items()
    ]
    return df.select(F.lit(kind).alias(KIND), *cols)


def missingness_batch_writer(out_dir: str, bounds: DataFrame):
    """``foreachBatch`` function folding one mixed batch into the day marks, then refreshing its sites.

    The marks of a batch are written under its id.
    """
    names = dictionary_labs(bounds)

    def write(batch: DataFrame, batch_id: int) -> None:
        labs = lab_rows(batch.filter(F.col(KIND) == "observations"))
        days = severity_days(batch.filter(F.col(KIND) == "course"))
        _write_batch(day_marks(labs, days, bounds, names), f"{out_dir}/marks", batch_id)
        refresh_missingness(batch.sparkSession, out_dir, names, batch.select(SITE).distinct())

    return write


def current_missingness(spark: SparkSession, out_dir: str, names: Sequence[str], sites: DataFrame | None = None) -> DataFrame:
    """Lab missingness over everything ingested so far (for ``sites`` only, if given)."""
    marks = spark.read.parquet(f"{out_dir}/marks").drop(BATCH)
    if sites is not None:
        marks = marks.join(sites, on=SITE, how="left_semi")
    return lab_missingness(site_lab_counts(presence_patterns(masks_from_marks(merged_marks(marks), names)), names))


def refresh_missingness(spark: SparkSession, out_dir: str, names: Sequence[str], sites: DataFrame) -> None:
    """Rewrite the live table's partitions of ``sites`` from all marks ingested so far."""
    (
        current_missingness(spark, out_dir, names, sites)
        .withColumn("site", F.col(SITE))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("site")
        .parquet(f"{out_dir}/lab_missingness")
    )


def start_missingness_stream(
    observations: DataFrame, course: DataFrame, bounds: DataFrame, out_dir: str, *, available_now: bool = True
) -> StreamingQuery:
    """Start the query that keeps ``<out_dir>/lab_missingness`` current from both streams.

    The two streams are unioned into one, so batches may hold either kind of
    row in any mix and order, and only one writer ever refreshes the table.
    """
    mixed = _tagged(observations, "observations").unionByName(_tagged(course, "course"))
    w = mixed.writeStream.foreachBatch(missingness_batch_writer(out_dir, bounds)).option(
        "checkpointLocation", f"{out_dir}/_checkpoint"
    )
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


def live_missingness(spark: SparkSession, out_dir: str) -> DataFrame:
    """The live lab missingness table as last written."""
    return spark.read.parquet(f"{out_dir}/lab_missingness").select(
        "siteid", "lab", "value_existed", "prop_existed", "prop_na"
    )


def lab_missingness_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``observations`` and ``clinical_course`` together until caught up; the live missingness table."""
    out_dir = fresh_dir(spark, "missingness-stream")
    bounds = read_lab_bounds(read_table(spark, data_dir, "lab_bounds"))
    obs = table_stream(spark, f"{data_dir}/observations.parquet")
    course = table_stream(spark, f"{data_dir}/clinical_course.parquet")
    start_missingness_stream(obs, course, bounds, out_dir).awaitTermination()
    return live_missingness(spark, out_dir)
