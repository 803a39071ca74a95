"""Whitening against a direct eigendecomposition, on vectors made up for these tests."""

from __future__ import annotations

import numpy as np
import pytest

from labgaps.llm import whitening as W

SCHEMA = "vec_id long, embedding array<float>, part long, n string"


@pytest.mark.parametrize("size, rank", [(1, 1), (2, 2), (6, 3), (20, 20)])
def test_updates_and_merges_equal_the_scatter(size, rank):
    rng = np.random.default_rng(size)
    rows = np.round(100 * rng.normal(size=(60, rank)) @ rng.normal(size=(rank, size)))
    rows[30:35] = rows[0]
    halves = []
    for part in (rows[:25], rows[25:]):
        spectrum = W.Spectrum(1, part[0])
        for row in part[1:]:
            spectrum.add(row)
        halves.append(spectrum)
    halves[0].merge(halves[1])
    away = rows - rows.mean(axis=0)
    values, vectors = halves[0].values, halves[0].vectors
    scale = np.abs(away.T @ away).max()
    assert np.abs(vectors @ np.diag(values) @ vectors.T - away.T @ away).max() < 1e-12 * scale
    assert np.abs(vectors.T @ vectors - np.eye(size)).max() < 1e-12


def test_components_equal_a_direct_decomposition(spark, monkeypatch):
    monkeypatch.setattr(W, "FIT_ROWS", 3)
    monkeypatch.setattr(W, "MERGED_AT_ONCE", 4)
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(120, 6)) * [3, 2, 1, 0.5, 0.2, 0.1]).astype("float32")
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000 + i, vectors[0].tolist()) for i in range(80)] + [(None, vectors[1].tolist())]
    odd = [(-1, None), (-2, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (-3, [float("nan")] * 6), (-4, [float("inf")] * 6), (-5, []), (-6, [1.0])]
    table = spark.createDataFrame([(i, v, 7, "clash") for i, v in rows + odd], SCHEMA)
    found = W.whiten(table).toPandas()
    assert len(found) == 4 * len(rows) and found["identity_error"].nunique() == 1 and found["identity_error"][0] < 1e-12

    whole = np.floor(256 * np.array([v for _, v in rows])).astype(int)
    fit = np.unique(whole, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh((fit - sums / n).T @ (fit - sums / n) / n)
    direct = (whole - sums / n) @ axes / np.sqrt(values)
    ids = np.array([-9 if i is None else i for i, _ in rows])
    for k in range(4):
        part = found[found["component"] == k + 1].assign(vec_id=lambda f: f["vec_id"].fillna(-9)).sort_values("vec_id")
        order = np.argsort(ids, kind="stable")
        expected = direct[order, -1 - k]
        sign = np.sign(expected[0] * part["whitened"].iloc[0])
        assert np.allclose(part["whitened"], sign * expected, atol=1e-10)
        assert list(part["deviation"]) == list(((n * whole - sums) ** 2).sum(axis=1)[order])
        assert np.isclose(part["explained"].iloc[0], values[-1 - k] / values.sum(), rtol=1e-10)


def test_tables_without_variance_give_no_rows(spark):
    assert W.whiten(spark.createDataFrame([], SCHEMA)).collect() == []
    assert W.whiten(spark.createDataFrame([(1, [1.0, 2.0], 1, ""), (2, [1.0, 2.0], 1, "")], SCHEMA)).collect() == []
    line = spark.createDataFrame([(i, [float(i), 1.0], 1, "") for i in range(3)], SCHEMA)
    assert sorted(r.component for r in W.whiten(line).collect()) == [1, 1, 1]
