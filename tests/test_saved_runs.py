"""How runs over many sites move and reuse their rows, on made-up measurements."""

from __future__ import annotations

from labgaps import jobs
from labgaps.plans.delivery import Inputs
from tests.builders import lab, tables


def _inputs(spark):
    obs = [lab("A", 1, 0, "1-1", 2.0), lab("A", 1, 1, "2-2", 3.0), lab("B", 1, 0, "1-1", 4.0)]
    return tables(spark, obs, [("A", 1, 0, 1), ("B", 1, 0, 0)])


def test_rows_of_touched_sites_are_not_gathered_by_site(spark):
    observations, course, _ = _inputs(spark)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = Inputs(observations, course).of_sites(course.select("siteid").filter("siteid = 'A'")).observations
        plan = kept._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
        assert kept.count() == 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_study_results_read_the_saved_tables(spark, scratch_dir):
    for name, df in zip(("observations", "clinical_course", "lab_bounds"), _inputs(spark)):
        df.write.parquet(f"{scratch_dir}/{name}.parquet")
    found = jobs.study_results(spark, scratch_dir, f"{scratch_dir}/out")
    assert any("/out/site_na_df/" in f for f in found.inputFiles())
