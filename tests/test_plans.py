"""Whole runs: saving per site, replacing partitions, validation rules and release."""

from __future__ import annotations

from pyspark.sql import functions as F

from labgaps.plans import analysis as A
from labgaps.plans import release as R
from labgaps.sources.dictionary import read_lab_bounds


def _inputs(spark, folder):
    return (
        spark.read.parquet(f"{folder}/observations.parquet"),
        spark.read.parquet(f"{folder}/clinical_course.parquet"),
        read_lab_bounds(spark.read.parquet(f"{folder}/lab_bounds.parquet")),
    )


def _saved(spark, out):
    return A.read_site_results(spark, out)


def test_run_saves_each_site_and_rerun_replaces_only_its_sites(spark, data_root, scratch_dir):
    obs, course, bounds = _inputs(spark, f"{data_root}/sf0.001")
    out = f"{scratch_dir}/results"
    first = A.write_site_results(A.run_analysis(obs, course, bounds), out)
    counts = {(r.siteid, r.table_name): r.rows for r in first.collect()}
    sites = sorted({s for s, _ in counts})
    assert len(sites) > 2 and all(counts[(s, "site_na_df")] > 0 for s in sites)

    # Rerun one site with its observations removed: its tables shrink, its
    # histogram is cleared, and every other site keeps its rows.
    target = sites[0]
    obs2 = obs.filter(F.col("siteid") == target).limit(0)
    course2 = course.filter(F.col("siteid") == target)
    second = {(r.siteid, r.table_name): r.rows for r in A.write_site_results(A.run_analysis(obs2, course2, bounds), out).collect()}
    assert set(second) == {(target, t) for t in A.SAVED_TABLES}
    assert second[(target, "site_patient_lab")] == 0
    saved = _saved(spark, out)
    per_site = {
        (r.site_id, name): r["count"] for name, df in saved.items() for r in df.groupBy("site_id").count().collect()
    }
    assert (target, "site_patient_lab") not in per_site
    for s in sites[1:]:
        for t in A.SAVED_TABLES:
            assert per_site.get((s, t), 0) == counts[(s, t)]

    validation = R.validate_results(saved, spark.createDataFrame([(s,) for s in sites], "siteid string"))
    bad = {(r.siteid, r.table_name, r.rule): r.violations for r in validation.collect() if r.violations}
    assert bad == {(target, "site_patient_lab", "exists"): 1}


def test_validation_rules_fire_on_corrupted_tables(spark, data_root, scratch_dir):
    obs, course, bounds = _inputs(spark, f"{data_root}/sf0.001")
    results = A.run_analysis(obs, course, bounds)
    out = f"{scratch_dir}/results"
    A.write_site_results(results, out)
    saved = _saved(spark, out)
    clean = R.validate_results(saved, results.sites)
    assert clean.filter("violations > 0").count() == 0
    site = results.sites.orderBy("siteid").first().siteid
    mine = F.col("site_id") == site
    # Deliberately corrupted copies of the saved tables, made up for the test.
    corrupt = dict(saved)
    corrupt["site_na_df"] = saved["site_na_df"].withColumn("prop_na", F.when(mine, F.lit(1.5)).otherwise(F.col("prop_na")))
    corrupt["site_patient_lab"] = saved["site_patient_lab"].withColumn("counts", F.when(mine, F.col("counts") + 1).otherwise(F.col("counts")))
    corrupt["site_agg_max_day"] = saved["site_agg_max_day"].withColumn("siteid", F.when(mine, F.lit("ELSEWHERE")).otherwise(F.col("siteid")))
    corrupt["site_agg_n_values"] = saved["site_agg_n_values"].withColumn("n_nvals", F.when(mine, F.col("n_nvals") * 2).otherwise(F.col("n_nvals")))
    bad = {(r.table_name, r.rule) for r in R.validate_results(corrupt, results.sites).filter("violations > 0").collect() if r.siteid == site}
    assert bad == {
        ("site_na_df", "proportion_range"),
        ("site_na_df", "shares_sum"),
        ("site_patient_lab", "breaks_counts"),
        ("site_agg_max_day", "one_site"),
        ("site_agg_n_values", "severity_totals"),
    }
    released = R.release_tables(corrupt, R.validate_results(corrupt, results.sites), 10)
    assert released["site_na_df"].filter(mine).count() == 0
    assert released["site_na_df"].filter(~mine).count() == saved["site_na_df"].filter(~mine).count()
    hist = released["site_patient_lab"]
    assert hist.filter("suppressed and counts is not null").count() == 0


def test_site_release_publishes_clean_sites_with_small_counts_masked(spark, data_root):
    from labgaps import jobs

    folder = f"{data_root}/sf0.001"
    summary = {(r.siteid, r.table_name): r for r in jobs.site_release(spark, folder).collect()}
    hist = jobs.lab_count_histogram(spark, folder)
    small = {r.siteid: r["count"] for r in hist.filter("counts > 0 and counts < 10").groupBy("siteid").count().collect()}
    rows = {r.siteid: r["count"] for r in hist.groupBy("siteid").count().collect()}
    sites = {s for s, _ in summary}
    assert sites == set(rows) | {s for s, t in summary if t == "site_na_df"}
    for site in sites:
        assert all(summary[(site, t)].released for t in A.SAVED_TABLES)
        r = summary[(site, "site_patient_lab")]
        assert r.rows == rows.get(site, 0) and r.suppressed == small.get(site, 0)


def test_saved_runs_keep_any_site_name_and_clear_old_rows(spark, data_root, scratch_dir):
    obs, course, bounds = _inputs(spark, f"{data_root}/sf0.001")
    names = [r.siteid for r in obs.select("siteid").distinct().orderBy("siteid").limit(2).collect()]
    # Site names made up for the test: one reads as a number, one needs escaping in a path.
    rename = F.when(F.col("siteid") == names[0], "007").when(F.col("siteid") == names[1], "A:1")
    obs, course = (df.withColumn("siteid", rename).filter("siteid is not null") for df in (obs, course))
    out = f"{scratch_dir}/results"
    first = {(r.siteid, r.table_name): r.rows for r in A.write_site_results(A.run_analysis(obs, course, bounds), out).collect()}
    assert {s for s, _ in first} == {"007", "A:1"} and all(first.values())
    again = {(r.siteid, r.table_name): r.rows for r in A.write_site_results(A.run_analysis(obs.limit(0), course, bounds), out).collect()}
    assert again["A:1", "site_patient_lab"] == again["007", "site_patient_lab"] == 0
    assert _saved(spark, out)["site_patient_lab"].count() == 0


def test_release_masks_every_small_count_and_may_release_nothing(spark, data_root, scratch_dir):
    results = A.run_analysis(*_inputs(spark, f"{data_root}/sf0.001"))
    A.write_site_results(results, scratch_dir)
    saved = _saved(spark, scratch_dir)
    clean = R.validate_results(saved, results.sites)
    for name, df in R.release_tables(saved, clean, 10).items():
        for count in R.DISCLOSIVE[name]:
            assert df.filter(F.col(count).between(1, 9)).count() == 0
    blocked = clean.withColumn("violations", F.lit(1))
    assert all(df.count() == 0 for df in R.release_tables(saved, blocked, 10).values())


def test_every_result_table_in_one_long_table(spark, data_root, scratch_dir):
    from labgaps import jobs

    folder, out = f"{data_root}/sf0.001", f"{scratch_dir}/mine"
    long = jobs.study_results(spark, folder, out).cache()
    results = {
        "site_na_df": (jobs.lab_missingness, None, 3),
        "site_patient_lab": (jobs.lab_count_histogram, "breaks", 2),
        "site_agg_n_values": (jobs.days_with_data_distribution, "n_values", 2),
        "site_agg_max_day": (jobs.last_day_distribution, "max_day", 2),
        "per_lab": (jobs.severity_frequency_shares, "n_obs", 7),
        "lab_medians": (jobs.lab_summary, None, 8),
    }
    rows = {r.table_name: r["count"] for r in long.groupBy("table_name").count().collect()}
    assert rows == {name: job(spark, folder).count() * measures for name, (job, _, measures) in results.items()}
    keys = ["siteid", "table_name", "lab", "severity", "level", "measure"]
    assert long.select(keys).distinct().count() == long.count()
    one = long.filter("table_name = 'per_lab' and measure = 'prop_severe'").orderBy("siteid", "lab", "level").first()
    shares = jobs.severity_frequency_shares(spark, folder)
    same = shares.filter((F.col("siteid") == one.siteid) & (F.col("lab") == one.lab) & (F.col("n_obs") == one.level)).first()
    assert same.prop_severe == one.value
    # The saved tables are found where the caller put them.
    saved = _saved(spark, out)
    assert {name: df.count() * results[name][2] for name, df in saved.items()} == {n: rows[n] for n in A.SAVED_TABLES}


def test_network_totals_bound_the_masked_counts(spark):
    published = {
        "site_na_df": spark.createDataFrame([("S", "Alpha", 20), ("T", "Alpha", None), ("U", "Alpha", 0), ("S", "Beta", None)], "siteid string, lab string, value_existed long"),
        "site_agg_max_day": spark.createDataFrame(
            [("S", None, 4, 12), ("T", None, 4, None), ("S", "severe", 4, 11)], "siteid string, severity string, max_day int, n_maxday long"
        ),
    }
    rows = {tuple(r)[:4]: tuple(r)[4:] for r in R.network_release_totals(published, 10).collect()}
    assert rows == {
        ("site_na_df", "Alpha", None, None): (3, 1, 21, 29),
        ("site_na_df", "Beta", None, None): (1, 1, 1, 9),
        ("site_agg_max_day", None, None, 4): (2, 1, 13, 21),
        ("site_agg_max_day", None, "severe", 4): (1, 0, 11, 11),
    }


def test_true_network_totals_lie_within_the_bounds(spark, data_root):
    from labgaps import jobs

    folder = f"{data_root}/sf0.001"
    totals = {(r.lab, r.level): r for r in jobs.network_release_totals(spark, folder).filter("table_name = 'site_patient_lab'").collect()}
    true = jobs.lab_count_histogram(spark, folder).groupBy("lab", "breaks").agg(F.sum("counts").alias("n")).collect()
    assert len(true) == len(totals)
    assert all(totals[r.lab, r.breaks].count_low <= r.n <= totals[r.lab, r.breaks].count_high for r in true)


def test_rows_without_a_site_reach_every_saved_table(spark, scratch_dir):
    from tests.builders import lab, tables

    obs = [lab(None, 1, 0, "1-1", 1.0), lab("S", 1, 0, "1-1", 1.0)]
    saved = A.write_site_results(A.run_analysis(*tables(spark, obs, [(None, 1, 0, 1)])), scratch_dir)
    assert {(r.siteid, r.table_name): r.rows for r in saved.collect()} == {(s, t): 1 for s in (None, "S") for t in A.SAVED_TABLES}


def _delivery(spark, prefix, values):
    """A made-up delivery of one observation and one course file."""
    observations = ["siteid,patient_num,days_since_admission,concept_type,concept_code,value", *values, "S,1"]
    course = ["siteid,patient_num,days_since_admission,calendar_date,in_hospital,severe,in_icu,dead", "S,5,0,2021-01-01,1,1,0,0"]
    files = {f"exports/{prefix}/observations_1.csv": observations, f"exports/{prefix}/course_1.csv": course}
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_a_delivery_reruns_only_the_sites_it_touches(spark, scratch_dir):
    from labgaps.plans.delivery import Inputs, update_with_delivery
    from tests.builders import BOUNDS_ROWS, BOUNDS_SCHEMA, OBS_SCHEMA, lab

    obs = spark.createDataFrame([lab("S", 1, 0, "1-1", 1.0), lab("S", 1, 1, "1-1", 1.0), lab("T", 1, 0, "2-2", 1.0)], OBS_SCHEMA)
    course = spark.createDataFrame(
        [("S", 1, 0, None, 1, 1, 0, 0), ("T", 1, 0, None, 1, 0, 0, 0)],
        "siteid string, patient_num long, days_since_admission int, calendar_date date, in_hospital int, severe int, in_icu int, dead int",
    )
    bounds = spark.createDataFrame(BOUNDS_ROWS, BOUNDS_SCHEMA)
    A.write_site_results(A.run_analysis(obs, course, bounds), scratch_dir)
    kept = {n: sorted(map(str, df.filter("site_id = 'T'").collect())) for n, df in _saved(spark, scratch_dir).items()}
    # One new value voids an old one, one is new, and one site is new.
    values = ["S,1,0,LAB-LOINC,1-1,NA", "S,1,1,LAB-LOINC,2-2,3", "V,1,0,LAB-LOINC,2-2,3"]
    lines = _delivery(spark, "S", values)
    results = []
    for delivered in (lines, lines, lines.unionByName(_delivery(spark, "again", values))):
        changed = update_with_delivery(Inputs(obs, course), delivered, bounds, scratch_dir)
        saved = {n: sorted(map(str, df.collect())) for n, df in _saved(spark, scratch_dir).items()}
        results.append((sorted(map(str, changed.collect())), saved))
    # A restart and a repeated delivery change nothing.
    assert results[0] == results[1] == results[2]
    rows = {(r.siteid, r.lab): tuple(r)[2:] for r in changed.collect()}
    assert rows == {
        ("S", "Alpha"): (2, 1, 1.0, 1 / 3),
        ("S", "Beta"): (0, 1, 0.0, 1 / 3),
        ("S", "NA"): (0, 0, 0.0, 0.0),
        ("V", "Beta"): (0, 1, None, 1.0),
    }
    assert kept == {n: sorted(map(str, df.filter("site_id = 'T'").collect())) for n, df in _saved(spark, scratch_dir).items()}
    rejected = spark.read.parquet(f"{scratch_dir}/quarantine").collect()
    assert sorted((r.line_no, r.reason) for r in rejected) == [(5, "field_count")] * 2
