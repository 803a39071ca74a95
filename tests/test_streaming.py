"""Streams give the batch result however the input is split, stopped and restarted."""

from __future__ import annotations

from pyspark.sql import functions as F

from labgaps.operators import cells as C
from labgaps.operators.missingness import lab_missingness
from labgaps.sources import exports as E
from labgaps.sources.dictionary import read_lab_bounds
from labgaps.streaming import streams as S
from tests.frames import assert_same_rows


def _split(df, folder, parts, key):
    """Write ``df`` as ``parts`` files, one per hash bucket of ``key``, in a shuffled order."""
    bucket = F.pmod(F.hash(*[F.col(k) for k in key]), F.lit(parts))
    for i in range(parts):
        df.filter(bucket == i).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part={i:03d}")
    return folder


def _run_until(query_factory, stop_after):
    q = query_factory()
    q.processAllAvailable() if stop_after is None else _wait_batches(q, stop_after)
    q.stop()


def _wait_batches(q, n):
    while q.lastProgress is None or q.lastProgress["batchId"] < n - 1:
        if not q.isActive:
            break
        q.awaitTermination(0.5)


def _stream_files(spark, folder):
    schema = spark.read.parquet(folder).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(folder)


def test_export_stream_equals_batch_reader(spark, data_root, scratch_dir):
    lines = spark.read.parquet(f"{data_root}/sf0.001/export_lines.parquet")
    src = _split(lines, f"{scratch_dir}/src", 7, ["file_name", "line_no"])
    out, chk = f"{scratch_dir}/out", f"{scratch_dir}/chk"
    _run_until(lambda: S.start_export_ingest(_stream_files(spark, src), out, chk, available_now=False), 3)
    # A copy of every line arrives again after the restart.
    lines.write.parquet(f"{src}/part=999")
    _run_until(lambda: S.start_export_ingest(_stream_files(spark, src), out, chk, available_now=False), None)
    expected = E.read_observation_exports(lines)
    assert_same_rows(S.ingested_rows(spark, out).toPandas(), expected.rows.toPandas())
    quarantine = spark.read.parquet(f"{out}/quarantine").select("file_name", "line_no", "line", "reason")
    assert_same_rows(quarantine.toPandas(), expected.quarantine.toPandas())


def test_missingness_stream_equals_batch(spark, data_root, scratch_dir):
    folder = f"{data_root}/odd"
    obs = spark.read.parquet(f"{folder}/observations.parquet")
    course = spark.read.parquet(f"{folder}/clinical_course.parquet")
    bounds = read_lab_bounds(spark.read.parquet(f"{folder}/lab_bounds.parquet"))
    obs_src = _split(obs, f"{scratch_dir}/obs", 5, ["siteid", "patient_num", "days_since_admission", "value"])
    course_src = _split(course, f"{scratch_dir}/course", 4, ["siteid", "patient_num", "days_since_admission"])
    out = f"{scratch_dir}/out"

    def start():
        return S.start_missingness_stream(_stream_files(spark, obs_src), _stream_files(spark, course_src), bounds, out, available_now=False)

    first = start()
    _wait_batches(first, 3)
    first.stop()
    second = start()
    second.processAllAvailable()
    second.stop()
    expected = lab_missingness(C.patient_day_cells(C.lab_rows(obs), C.severity_days(course), bounds))
    assert_same_rows(S.live_missingness(spark, out).toPandas(), expected.toPandas())


def test_missingness_catches_up_in_one_batch_however_many_files_wait(spark, data_root, scratch_dir):
    tables = {n: spark.read.parquet(f"{data_root}/sf0.001/{n}.parquet") for n in ("observations", "clinical_course", "lab_bounds")}
    for name in ("observations", "clinical_course"):
        tables[name].repartition(6).write.parquet(f"{scratch_dir}/{name}.parquet")
    obs, course = (S.table_stream(spark, f"{scratch_dir}/{n}.parquet") for n in ("observations", "clinical_course"))
    bounds = read_lab_bounds(tables["lab_bounds"])
    query = S.start_missingness_stream(obs, course, bounds, f"{scratch_dir}/out")
    query.awaitTermination()
    assert [p["numInputRows"] > 0 for p in query.recentProgress].count(True) == 1
    expected = lab_missingness(C.patient_day_cells(C.lab_rows(tables["observations"]), C.severity_days(tables["clinical_course"]), bounds))
    assert_same_rows(S.live_missingness(spark, f"{scratch_dir}/out").toPandas(), expected.toPandas())


def test_exports_catch_up_in_one_batch_however_many_files_wait(spark, data_root, scratch_dir):
    lines = spark.read.parquet(f"{data_root}/sf0.001/export_lines.parquet")
    lines.repartition(6).write.parquet(f"{scratch_dir}/export_lines.parquet")
    out = f"{scratch_dir}/out"
    query = S.start_export_ingest(S.table_stream(spark, f"{scratch_dir}/export_lines.parquet"), out, f"{scratch_dir}/chk")
    query.awaitTermination()
    assert [p["numInputRows"] > 0 for p in query.recentProgress].count(True) == 1
    assert_same_rows(S.ingested_rows(spark, out).toPandas(), E.read_observation_exports(lines).rows.toPandas())
