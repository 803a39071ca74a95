"""Counts of counts, medians, bins, ranks, masking and the dictionary check on hand-built rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from labgaps.operators import frequency as FQ
from labgaps.operators import histogram as H
from labgaps.operators import summary as SU
from labgaps.plans.release import suppress_small_counts
from labgaps.sources.dictionary import read_lab_bounds, read_lab_map
from tests.builders import BOUNDS_SCHEMA

VALUES = "siteid string, patient_num bigint, days_since_admission int, severity string, lab string, value double"


def _values(spark, spec):
    """``spec``: (patient, severity, lab, n) -> n value rows on days 0..n-1."""
    rows = []
    for patient, severity, lab, n in spec:
        rows += [("S", patient, d, severity, lab, 1.0) for d in range(n)]
    return spark.createDataFrame(rows, VALUES)


def test_weighted_median_over_value_rows(spark):
    vals = _values(spark, [(1, "severe", "A", 1), (2, "severe", "A", 1), (3, "severe", "A", 4)])
    med = SU.median_counts_by_lab(vals).collect()
    assert [(r.lab, r.median_obs) for r in med] == [("A", 4.0)]


def test_even_number_of_rows_averages_the_middle_two(spark):
    vals = _values(spark, [(1, "severe", "A", 1), (2, "nonsevere", "A", 3)])
    # rows: 1 (x1), 3 (x3) -> sorted 1,3,3,3 -> median 3; add a patient with 2 -> 1,2,2,3,3,3 -> 2.5
    vals = vals.unionByName(_values(spark, [(3, "nonsevere", "A", 2)]))
    assert SU.median_counts_by_lab(vals).collect()[0].median_obs == 2.5


def test_severity_medians_pool_labs_and_use_patient_totals(spark):
    vals = _values(spark, [(1, "severe", "A", 1), (1, "nonsevere", "A", 2), (2, "severe", "B", 5)])
    med = {r.severity: r.median_obs for r in SU.median_counts_by_severity(vals).collect()}
    # severe rows: patient 1 lab A (total 3) once, patient 2 lab B (total 5) five times
    assert med == {"severe": 5.0, "nonsevere": 3.0}


def test_above_median_counts_segments_not_patients(spark):
    vals = _values(spark, [(1, "severe", "A", 1), (1, "nonsevere", "A", 4), (2, "severe", "A", 1)])
    # n: patient 1 -> 5 (rows 5), patient 2 -> 1 (rows 1): median over 6 rows = 5
    row = SU.above_median_counts(vals).collect()[0]
    assert (row.n_greater0, row.n_greater1, row.n_greater2) == (0, 0, 0)
    vals = _values(spark, [(1, "severe", "A", 1), (1, "nonsevere", "A", 4)] + [(p, "severe", "A", 1) for p in range(2, 9)])
    row = SU.above_median_counts(vals).collect()[0]
    # rows: 5 (x5), 1 (x7) -> median 1; patient 1 counted once per severity
    assert (row.n_greater0, row.n_greater1, row.n_greater2) == (2, 2, 2)


def test_summary_shows_null_for_a_severity_the_lab_lacks(spark):
    vals = _values(spark, [(1, "severe", "A", 2), (2, "nonsevere", "B", 3)])
    rows = {r.lab: r for r in SU.lab_summary(vals).collect()}
    assert rows["A"].median_obs_per_non_severe_patient is None
    assert rows["A"].median_obs_per_severe_patient == 2.0
    assert rows["B"].median_obs_per_non_severe_patient == 3.0
    assert rows["B"].total_obs == 3 and rows["B"].total_patients == 1


def test_histogram_is_dense_from_one(spark):
    vals = _values(spark, [(1, "severe", "A", 1), (2, "severe", "A", 4), (2, "nonsevere", "A", 0)])
    hist = H.lab_count_histogram(H.patient_lab_counts(vals)).orderBy("breaks").collect()
    assert [(r.breaks, r.counts, r.density) for r in hist] == [(1, 1, 0.5), (2, 0, 0.0), (3, 0, 0.0), (4, 1, 0.5)]
    expanded = H.expand_histogram(H.lab_count_histogram(H.patient_lab_counts(vals)), chunk=1)
    assert expanded.count() == 2


def test_expand_histogram_splits_large_counts(spark):
    hist = spark.createDataFrame(
        [("S", "A", 1, 25_001, 1.0), ("S", "A", 2, 0, 0.0)], "siteid string, lab string, breaks bigint, counts bigint, density double"
    )
    out = H.expand_histogram(hist, chunk=1000)
    assert out.count() == 25_001
    assert out.filter("breaks = 2").count() == 0


def test_ridgeline_cap_and_rank(spark):
    hist = spark.createDataFrame(
        [("S", "A", 29, 3, 0.5), ("S", "A", 30, 9, 0.5), ("S", "B", 1, 5, 1.0), ("S", "C", 31, 2, 1.0), ("S", "D", 2, 5, 1.0)],
        "siteid string, lab string, breaks bigint, counts bigint, density double",
    )
    rows = {(r.lab, r.breaks): r.lab_rank for r in H.lab_count_ridgeline(hist).collect()}
    assert rows == {("A", 29): 3, ("B", 1): 1, ("D", 2): 2}


def test_frequency_zero_fill_and_unknown(spark):
    vals = _values(spark, [(1, None, "A", 2), (2, "severe", "A", 2), (3, "nonsevere", "A", 1)])
    freq = {r.n_obs: r for r in FQ.severity_frequency(vals).collect()}
    assert (freq[2].nonsevere, freq[2].severe, freq[2].unknown, freq[2].both_severities) == (0, 1, 1, 1)
    assert (freq[1].nonsevere, freq[1].severe, freq[1].unknown) == (1, 0, 0)


def test_shares_with_a_zero_denominator_are_null(spark):
    freq = FQ.severity_frequency(_values(spark, [(1, "nonsevere", "A", 2)]))
    totals = spark.createDataFrame([("S", 0, 1, 2)], "siteid string, n_severe bigint, n_nonsevere bigint, n_segments bigint")
    row = FQ.severity_frequency_shares(freq, totals).collect()[0]
    assert row.prop_severe is None and row.prop_nonsevere == 1.0 and row.prop_both == 0.5


def test_bin_edges_sort_the_site_maximum_in_and_drop_repeats(spark):
    def edges(top):
        freq = spark.createDataFrame([("S", "A", top, 1, 0, 0, 1)], "siteid string, lab string, n_obs bigint, nonsevere bigint, severe bigint, unknown bigint, both_severities bigint")
        return [r.obs_bin for r in FQ.frequency_bin_edges(freq).orderBy("bin_lo").collect()]

    assert edges(18)[-3:] == ["(15,18]", "(18,20]", "(20,30]"]
    assert edges(13)[-1] == "(20,30]" and len(edges(13)) == 17
    assert edges(1000)[-1] == "(30,1000]"


def test_binned_counts_keep_totals_and_label_rounds_half_to_even(spark):
    freq = spark.createDataFrame(
        [("S", "A", 1, 1, 2, 0, 3), ("S", "A", 16, 1, 0, 0, 1), ("S", "A", 17, 0, 1, 0, 1)],
        "siteid string, lab string, n_obs bigint, nonsevere bigint, severe bigint, unknown bigint, both_severities bigint",
    )
    rows = FQ.binned_frequency_counts(freq).collect()
    total = {n: sum(r.value for r in rows if r.name == n) for n in ("All patients", "Severe patients", "Non-severe patients")}
    assert total == {"All patients": 5, "Severe patients": 3, "Non-severe patients": 2}
    assert {r.obs_bin for r in rows} == {"(0,1]", "(15,17]"}
    shares = freq.withColumns({"prop_nonsevere": freq.nonsevere * 0.125, "prop_severe": freq.severe * 0.0, "prop_both": freq.both_severities * 0.0})
    labels = {(r.obs_bin, r.name): r.label for r in FQ.binned_frequency_shares(shares).collect()}
    assert labels[("(0,1]", "Compared to all non-severe patients")] == 0.12


def test_series_cap_keeps_90(spark):
    freq = spark.createDataFrame(
        [("S", "A", 90, 1, 2, 0, 3), ("S", "A", 91, 1, 0, 0, 1)],
        "siteid string, lab string, n_obs bigint, nonsevere bigint, severe bigint, unknown bigint, both_severities bigint",
    )
    rows = FQ.severity_frequency_series(freq).collect()
    assert {(r.n_obs, r.name, r.value) for r in rows} == {(90, "Severe patients", 2), (90, "Non-severe patients", 1)}


def test_small_count_mask(spark):
    hist = spark.createDataFrame([(c, c / 20) for c in (0, 1, 9, 10)], "counts bigint, density double")
    rows = suppress_small_counts(hist, "counts", 10, ("density",)).orderBy("suppressed", "density").collect()
    got = sorted((r.counts, r.suppressed) for r in rows if r.counts is not None) + [(r.counts, r.suppressed) for r in rows if r.counts is None]
    assert got == [(0, False), (10, False), (None, True), (None, True)]


def test_dictionary_readers_trim_and_reject_repeats(spark):
    ok = spark.createDataFrame([(" 1-1 ", "Alpha ", " Alpha", "U/L ", 0.0, 1.0, 0.0, 1.0)], BOUNDS_SCHEMA)
    row = read_lab_bounds(ok).collect()[0]
    assert (row.loinc, row.short_name, row.units) == ("1-1", "Alpha", "U/L")
    dup = spark.createDataFrame(
        [("1-1", "a", "A", "u", 0.0, 1.0, 0.0, 1.0), ("2-2", "b", "A", "u", 0.0, 1.0, 0.0, 1.0)], BOUNDS_SCHEMA
    )
    with pytest.raises(Exception, match="repeats short_name"):
        read_lab_bounds(dup).collect()
    lab_map = dup.drop("lb", "ub").withColumn("loinc", dup.loinc.substr(1, 0))
    with pytest.raises(Exception, match="repeats loinc"):
        read_lab_map(lab_map).collect()


def test_shares_are_rounded_by_their_stored_value(spark):
    from decimal import ROUND_HALF_EVEN, Decimal

    from labgaps.operators.frequency import two_places

    values = [k / 200 for k in range(0, 401)] + [0.125, 0.375, 0.165, 1.005, 0.1249999999999, 1 / 3, 2 / 3, 0.0, 1.0]
    rows = spark.createDataFrame([(v,) for v in [*values, None]], "v double").select("v", two_places(F.col("v")).alias("label")).collect()
    for r in rows:
        # Decimal takes the stored binary value exactly.
        assert r.label == (None if r.v is None else float(Decimal(r.v).quantize(Decimal("0.01"), ROUND_HALF_EVEN)))
