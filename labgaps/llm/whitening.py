"""Whitens embeddings along their principal components, found incrementally.

Each task keeps the eigenvalues and eigenvectors of the scatter of the vectors
it has seen.  A new vector changes the scatter by a centred rank-one term, whose
new eigenvalues are the roots of the secular equation; directions that the term
does not touch are deflated.  Spectra of two sets of vectors are combined by the
same update, once per eigenvector of the second and once for the distance of
their means.  The combined eigenvectors are a nearly exact basis, in which one
last pass over all vectors measures the scatter anew (Rayleigh-Ritz); its small
dense eigenproblem removes the rounding of all earlier steps.

Embeddings enter as whole numbers, 256 steps to one, so equal vectors are found
exactly and a frequent vector counts once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labgaps.llm.text import stored

STEPS = 256
COMPONENTS = 4
FIT_ROWS = 4_000
MERGED_AT_ONCE = 32
ROOT_STEPS = 40
# Components whose variance is below this share of the largest one are rounding only.
LEAST_VARIANCE = 1e-12
SPECTRUM = "part long, n long, mean array<double>, values array<double>, vectors array<double>"
EPS = np.finfo(float).eps


def secular_roots(d: np.ndarray, z2: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of ``1 + sum(z2 / (d - x)) = 0``, one above each of the increasing poles ``d``.

    Each root is returned as its nearest pole's index and its distance from that
    pole, which keeps small distances exact.  All roots are sought at once, each
    within its own shrinking bracket.
    """
    k = len(d)
    gap = np.append(np.diff(d), z2.sum())
    below = np.tri(k)
    middle = gap / 2
    above = 1 + (z2 / (d - (d + middle)[:, None])).sum(axis=1) < 0
    above[-1] = False
    pole = np.arange(k) + above
    delta = d - d[pole][:, None]
    lo, hi = np.where(above, -middle, 0.0), np.where(above, 0.0, middle)
    hi[-1] = gap[-1]
    left, right = np.where(above, -gap, 0.0), np.where(above, 0.0, gap)
    right[-1] = 2 * gap[-1]  # no pole, but outside the bracket
    x = (lo + hi) / 2
    for _ in range(ROOT_STEPS):
        inverse = 1 / (delta - x[:, None])
        term = z2 * inverse
        slope = term * inverse
        f = 1 + term.sum(axis=1)
        lo, hi = np.where(f < 0, x, lo), np.where(f < 0, hi, x)
        # The poles on either side of the root are modelled by the nearest one, with the sum's value and slope.
        near = np.einsum("ij,ij->i", slope, below)
        far = slope.sum(axis=1) - near
        to_left, to_right = left - x, right - x
        a, b = near * to_left**2, far * to_right**2
        c = f - near * to_left - far * to_right
        # With y = x + step: c + a / (to_left - step) + b / (to_right - step) = 0.
        q, s = -(c * (to_left + to_right) + a + b), f * to_left * to_right
        big = -(q + np.copysign(np.sqrt(np.maximum(q * q - 4 * c * s, 0)), q)) / 2
        with np.errstate(divide="ignore", invalid="ignore"):
            first, second = x + s / big, x + big / c
        y = np.where((first >= lo) & (first <= hi), first, np.where((second >= lo) & (second <= hi), second, (lo + hi) / 2))
        y = np.where((y == left) | (y == right), (lo + hi) / 2, y)
        done = (np.abs(y - x) <= 1e-9 * np.abs(y)).all()  # the error squares from step to step
        x = y
        if done:
            break
    return pole, x


def rank_one_update(values: np.ndarray, vectors: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, increasing, and eigenvectors of ``vectors @ diag(values) @ vectors.T + v v.T``."""
    z = v @ vectors
    tolerance = 8 * EPS * max(values[-1], z @ z)
    # Equal eigenvalues: turn their eigenvectors so that a single one meets the update.
    edges = np.concatenate([[0], np.flatnonzero(np.diff(values) > tolerance) + 1, [len(values)]])
    wide = np.diff(edges) > 1
    for start, end in zip(edges[:-1][wide], edges[1:][wide]):
        norm = np.sqrt(z[start:end] @ z[start:end])
        if norm > 0:
            mirror = z[start:end].copy()
            sign = np.copysign(1.0, mirror[-1])
            mirror[-1] += sign * norm
            mirror /= np.sqrt(mirror @ mirror)
            block = vectors[:, start:end]
            vectors[:, start:end] = block - 2 * np.outer(block @ mirror, mirror)
            z[start:end] = 0
            z[end - 1] = -sign * norm
    active = np.flatnonzero(np.abs(z) * np.sqrt(z @ z) > tolerance)
    if not len(active):
        return values, vectors
    d, w = values[active], z[active]
    pole, x = secular_roots(d, w * w)
    away = (d - d[pole][:, None]) - x[:, None]  # d_i - root_j, by root
    # The weights that have exactly these roots give orthogonal eigenvectors.
    k = len(d)
    between = d[:, None] - d
    ratio = np.abs(away / np.where(np.eye(k, dtype=bool), 1.0, between.T))
    w = np.copysign(np.sqrt(np.prod(ratio, axis=0)), w)
    turned = (w / away).T
    turned /= np.linalg.norm(turned, axis=0)
    values = values.copy()
    values[active] = d[pole] + x
    vectors[:, active] = vectors[:, active] @ turned
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


class Spectrum:
    """Number, mean and scatter (as eigenvalues and eigenvectors) of a set of vectors."""

    def __init__(self, n: int, mean: np.ndarray, values: np.ndarray | None = None, vectors: np.ndarray | None = None):
        self.n, self.mean = n, mean
        self.values = np.zeros(len(mean)) if values is None else values
        self.vectors = np.eye(len(mean)) if vectors is None else vectors.reshape(len(mean), -1)

    def add(self, vector: np.ndarray) -> None:
        self.merge_mean(1, vector)

    def merge_mean(self, n: int, mean: np.ndarray) -> None:
        """Take in ``n`` vectors that all equal ``mean``."""
        away, total = mean - self.mean, self.n + n
        if away.any():
            self.values, self.vectors = rank_one_update(self.values, self.vectors, away * np.sqrt(self.n * n / total))
        self.n, self.mean = total, self.mean + away * (n / total)

    def merge(self, other: Spectrum) -> None:
        for value, vector in zip(other.values, other.vectors.T):
            if value > 0:
                self.values, self.vectors = rank_one_update(self.values, self.vectors, np.sqrt(value) * vector)
        self.merge_mean(other.n, other.mean)

    def table(self, part: int) -> pa.RecordBatch:
        lists = [pa.array([a.ravel().tolist()]) for a in (self.mean, self.values, self.vectors)]
        return pa.record_batch([pa.array([part], "int64"), pa.array([self.n], "int64"), *lists], ["part", "n", "mean", "values", "vectors"])


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id, x``: usable embeddings as whole numbers, ``floor(256 * c)``.

    Null vectors and those with a null or non-finite entry are dropped, and so are
    those of another length than most, since no common axis exists for them.
    """
    sound = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    rows = embeddings.filter(sound & (F.size("embedding") > 0)).select("vec_id", "embedding")
    usual = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    kept = rows.filter(F.size("embedding") == (usual["n"] if usual else 0))
    return kept.select(F.col("vec_id").cast("long").alias("vec_id"), F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS)).alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def combined_spectrum(vectors: DataFrame, n: int) -> Spectrum:
    """The spectrum of all ``x`` vectors, merged level by level so that no task sees more than a few."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum = None
        for batch in batches:
            for x in _matrix(batch["x"]).astype(float):
                if spectrum is None:
                    spectrum = Spectrum(1, x)
                else:
                    spectrum.add(x)
        if spectrum is not None:
            yield spectrum.table(TaskContext.get().partitionId() % parts)

    def merge(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: (r["part"], r["n"], r["mean"]))
        spectra = [Spectrum(r["n"], *(np.array(r[c]) for c in ("mean", "values", "vectors"))) for r in rows]
        for other in spectra[1:]:
            spectra[0].merge(other)
        return pa.Table.from_batches([spectra[0].table(rows[0]["part"] // MERGED_AT_ONCE)])

    parts = max(1, n // FIT_ROWS)
    spectra = vectors.select("x").repartition(parts, "x").mapInArrow(fit, SPECTRUM)
    left = parts
    while True:
        spectra = spectra.groupBy(F.floor(F.col("part") / MERGED_AT_ONCE)).applyInArrow(merge, SPECTRUM)
        left = -(-left // MERGED_AT_ONCE)
        if left <= 1:
            break
    only = spectra.first()
    return Spectrum(only["n"], *(np.array(only[c]) for c in ("mean", "values", "vectors")))


def scatter(vectors: DataFrame, mean: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Sum over all vectors of the outer product of their centred coordinates in ``basis``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((basis.shape[1], basis.shape[1]))
        for batch in batches:
            y = (_matrix(batch["x"]) - mean) @ basis
            total += y.T @ y
        yield pa.record_batch([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "part"])

    sums = vectors.select("x").mapInArrow(add, "place long, part double").groupBy("place").agg(F.sum("part").alias("total"))
    return np.array([r["total"] for r in sums.orderBy("place").collect()]).reshape(basis.shape[1], -1)


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Per usable embedding and component: ``vec_id, component, n, deviation, whitened, explained, identity_error``.

    ``embeddings`` has ``vec_id, embedding``; see ``whole_vectors`` for the rows
    left out.  The fit uses each distinct vector once: ``n`` of them.
    ``deviation`` is the sum over dimensions of ``(n x - sum)^2``, null where it
    exceeds 64 bits.  ``whitened`` has unit variance over the fit,
    ``explained`` is the component's share of the variance, and
    ``identity_error`` the largest error of the whitened covariance.

    Components without variance are left out, so an empty table, or one with a
    single distinct vector, gives no rows.  Repeated rows and null ids are kept.
    """
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    rows = stored(whole_vectors(embeddings), "whole-vectors")
    vectors = stored(rows.select("x").distinct(), "distinct-vectors")
    n = vectors.count()
    if n < 2:
        return embeddings.sparkSession.createDataFrame([], schema)
    sums = vectors.select(F.posexplode("x").alias("i", "c")).groupBy("i").agg(F.sum("c").alias("total")).orderBy("i").collect()
    sums = [r["total"] for r in sums]
    mean = np.array([s / n for s in sums])

    basis = np.linalg.qr(combined_spectrum(vectors, n).vectors)[0]
    variances, turned = np.linalg.eigh(scatter(vectors, mean, basis) / n)
    order = np.argsort(-variances, kind="stable")[:components]
    order = order[variances[order] > LEAST_VARIANCE * variances.max()]
    axes = basis @ turned[:, order] / np.sqrt(variances[order])
    explained = variances[order] / variances.sum()
    error = float(np.abs(scatter(vectors, mean, axes) / n - np.eye(len(order))).max())

    def deviations(x: np.ndarray) -> pa.Array:
        away = n * x - np.array(sums)
        # Whole numbers wrap around at 64 bits, so the sum is exact wherever it fits at all.
        exact, rough = (away**2).sum(axis=1), (away.astype(float) ** 2).sum(axis=1)
        return pa.array(exact, mask=(exact < 0) | (rough > 1.5 * 2.0**63))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch["x"])
            whitened, deviation = (x - mean) @ axes, deviations(x)
            for i in range(len(order)):
                fixed = [pa.array(np.full(len(x), v)) for v in (n, explained[i], error)]
                columns = [batch["vec_id"], pa.array(np.full(len(x), i + 1, np.int32)), fixed[0], deviation, pa.array(whitened[:, i]), *fixed[1:]]
                yield pa.record_batch(columns, ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema)
