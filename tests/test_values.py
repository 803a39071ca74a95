"""Bandwidth, kernel density and outlier counts against a direct computation in numpy."""

from __future__ import annotations

import numpy as np

from labgaps.operators import values as V
from labgaps.sources.dictionary import read_lab_bounds
from tests.builders import BOUNDS_ROWS, BOUNDS_SCHEMA

VALUES = "siteid string, patient_num bigint, days_since_admission int, severity string, lab string, value double"


def _bandwidth(x):
    x = np.asarray(x, dtype=float)
    sd = x.std(ddof=1)
    q1, q3 = np.percentile(x, [25, 75])
    s = min(sd, (q3 - q1) / 1.34)
    if s == 0:
        s = sd or abs(x[0]) or 1.0
    return 0.9 * s * len(x) ** -0.2


def _density(x, h):
    x = np.asarray(x, dtype=float)
    grid = x.min() + np.arange(512) * (x.max() - x.min()) / 511
    z = (grid[:, None] - x[None, :]) / h
    return grid, np.exp(-0.5 * z * z).sum(axis=1) / (len(x) * h * np.sqrt(2 * np.pi))


def _frame(spark, groups):
    rows = []
    for (severity, lab), xs in groups.items():
        rows += [("S", i, i, severity, lab, float(v)) for i, v in enumerate(xs)]
    return spark.createDataFrame(rows, VALUES)


def test_density_matches_direct_sum(spark):
    rng = np.random.default_rng(7)
    groups = {
        ("severe", "Alpha"): np.round(rng.normal(5, 2, 300), 1),
        (None, "Alpha"): np.concatenate([rng.normal(1, 0.1, 50), [4000.0, -3.0]]),
        ("nonsevere", "Beta"): [2.0, 2.0, 2.0],
        ("nonsevere", "NA"): [0.0, 0.0],
        ("severe", "Beta"): [7.0],
    }
    bounds = read_lab_bounds(spark.createDataFrame(BOUNDS_ROWS, BOUNDS_SCHEMA))
    dens = V.lab_value_density(_frame(spark, groups), bounds).toPandas()
    assert len(dens) == 4 * 512
    for (severity, lab), xs in groups.items():
        if len(xs) < 2:
            continue
        h = _bandwidth(xs)
        grid, expected = _density(xs, h)
        got = dens[(dens.lab == lab) & (dens.severity.isna() if severity is None else dens.severity == severity)].sort_values("grid_index")
        assert np.allclose(got.bandwidth, h, rtol=1e-12)
        assert np.allclose(got.x, grid, rtol=1e-12)
        assert np.allclose(got.density, expected, rtol=1e-9, atol=1e-12)
    na = dens[dens.lab == "NA"]
    assert na.lb.isna().all() and (na.bandwidth == 0.9 * 2 ** -0.2).all()
    const = dens[dens.lab == "Beta"]
    assert np.allclose(const.bandwidth, 0.9 * 2.0 * 3 ** -0.2)
    alpha = dens[dens.lab == "Alpha"]
    assert abs(alpha.width.max() - 1.0) < 1e-12 and (alpha.lb == 0.0).all()


def test_binned_density_is_within_stated_error(spark):
    rng = np.random.default_rng(3)
    groups = {("severe", "Alpha"): rng.gamma(2.0, 3.0, 4000), ("nonsevere", "Alpha"): rng.normal(50, 5, 3000)}
    bounds = read_lab_bounds(spark.createDataFrame(BOUNDS_ROWS, BOUNDS_SCHEMA))
    values = _frame(spark, groups)
    exact = V.lab_value_density(values, bounds).toPandas().sort_values(["severity", "grid_index"]).reset_index(drop=True)
    binned = V.lab_value_density_binned(values, bounds).toPandas()
    binned = binned.sort_values(["severity", "grid_index"]).reset_index(drop=True)
    assert (exact.x == binned.x).all() and (exact.n == binned.n).all()
    assert np.allclose(binned.bandwidth, exact.bandwidth, rtol=0.02)
    for sev in ("severe", "nonsevere"):
        e, b = exact[exact.severity == sev], binned[binned.severity == sev]
        assert (np.abs(e.density.to_numpy() - b.density.to_numpy()) <= 0.01 * e.density.max()).all()
        step = (e.x.max() - e.x.min()) / 511
        assert abs(b.density.sum() * step - e.density.sum() * step) <= 0.05 * e.density.sum() * step
    assert (np.abs(exact.width - binned.width) <= 0.02).all()


def test_outliers_count_each_bound_independently(spark):
    groups = {("severe", "Beta"): [-1.0, 3.0, 6.0, 60.0], ("severe", "NA"): [1e9, 2e9]}
    bounds = read_lab_bounds(spark.createDataFrame(BOUNDS_ROWS, BOUNDS_SCHEMA))
    rows = V.lab_value_outliers(_frame(spark, groups), bounds).collect()
    assert [(r.lab, r.n_values, r.below_lb, r.above_ub, r.below_reference, r.above_reference) for r in rows] == [
        ("Beta", 4, 2, 1, 1, 2)
    ]


def test_binned_density_on_the_tables(spark, data_root):
    from labgaps import jobs

    folder = f"{data_root}/sf0.001"
    keys = ["siteid", "lab", "severity", "grid_index"]
    exact = jobs.lab_value_density(spark, folder).toPandas().sort_values(keys, na_position="first").reset_index(drop=True)
    binned = jobs.lab_value_density_binned(spark, folder).toPandas().sort_values(keys, na_position="first").reset_index(drop=True)
    assert len(exact) == len(binned)
    assert (exact[["siteid", "lab", "grid_index", "n"]].values == binned[["siteid", "lab", "grid_index", "n"]].values).all()
    assert np.allclose(exact.x, binned.x, rtol=1e-12)
    assert np.allclose(binned.bandwidth, exact.bandwidth, rtol=0.02)
    peak = exact.groupby(["siteid", "lab", exact.severity.fillna("<null>")]).density.transform("max")
    assert (np.abs(exact.density - binned.density) <= 0.01 * peak).all()
    assert (np.abs(exact.width - binned.width) <= 0.02).all()


def test_spread_and_quartiles_are_exact_at_any_size(spark):
    rng = np.random.default_rng(11)
    groups = {
        ("severe", "Alpha"): np.round(rng.normal(5, 2, 3000), 1),
        ("nonsevere", "Alpha"): np.concatenate([rng.exponential(2.0, 5000), [1e6, -50.0]]),
        (None, "Alpha"): [1.0, 2.0],
        (None, "Beta"): np.repeat([1.0, 2.0, 3.0, 10.0], [700, 10, 300, 5]),
        ("severe", "Beta"): [3.0, 1.0, 2.0],
    }
    got = {(r.severity, r.lab): r for r in V.lab_value_bandwidth(_frame(spark, groups)).collect()}
    assert set(got) == set(groups)
    for key, xs in groups.items():
        q1, q3 = np.percentile(np.asarray(xs, dtype=float), [25, 75])
        assert np.allclose([got[key].iqr, got[key].sd], [q3 - q1, np.std(xs, ddof=1)], rtol=1e-12, atol=1e-12)


def test_density_sums_terms_far_from_every_value(spark):
    # The gap between the two clusters is far wider than the bandwidth.
    xs = np.concatenate([np.linspace(0, 1, 40), np.linspace(30, 31, 20)])
    bounds = read_lab_bounds(spark.createDataFrame(BOUNDS_ROWS, BOUNDS_SCHEMA))
    got = V.lab_value_density(_frame(spark, {("severe", "Alpha"): xs}), bounds).toPandas().sort_values("grid_index")
    expected = _density(xs, _bandwidth(xs))[1]
    assert np.allclose(got.density, expected, rtol=1e-9, atol=0) and (got.density > 0).all()
