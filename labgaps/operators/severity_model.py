"""How strongly the presence of each lab goes with a severe patient-day.

Each site has its own penalised logistic regression of severity on the presence
of the labs.  It is fitted over counted presence patterns by Newton's method:
every step is one pass in which tasks add up gradients and curvatures per site,
and only these sums, a small matrix per site, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labgaps.functions.columns import SEVERE, SEVERITY, SITE, UNMAPPED_LAB
from labgaps.operators.presence import WORD_BITS
from labgaps.plans.storage import reuse

PENALTY = 0.005
STEPS = 60
TOLERANCE = 1e-10
INTERCEPT = "(intercept)"


def site_sums(x: np.ndarray, y: np.ndarray, weight: np.ndarray, beta: np.ndarray) -> np.ndarray:
    """Loss, gradient and curvature of the unpenalised model over some rows, as one flat array."""
    margin = y * (x @ beta)
    loss = weight @ np.logaddexp(0, -margin)
    wrong = 1 / (1 + np.exp(np.clip(margin, -700, 700)))
    gradient = -(weight * y * wrong) @ x
    curvature = (x * (weight * wrong * (1 - wrong))[:, None]).T @ x
    return np.concatenate([[loss], gradient, curvature.ravel()])


class SiteFit:
    """Newton's method for one site, with steps halved until the loss falls."""

    def __init__(self, size: int, days: float, penalty: float):
        self.days, self.penalty = days, np.r_[0.0, np.full(size - 1, penalty)]
        self.beta = self.accepted = np.zeros(size)
        self.step, self.loss, self.done = np.zeros(size), np.inf, False

    def advance(self, sums: np.ndarray) -> None:
        """Take in the sums at ``beta`` and move on."""
        size = len(self.beta)
        loss = sums[0] / self.days + self.penalty @ self.beta**2
        if loss > self.loss + 1e-14 * abs(self.loss):
            self.step = self.step / 2
        else:
            gradient = sums[1 : size + 1] / self.days + 2 * self.penalty * self.beta
            curvature = sums[size + 1 :].reshape(size, size) / self.days + np.diag(2 * self.penalty)
            self.accepted, self.loss = self.beta, loss
            self.step = -np.linalg.lstsq(curvature, gradient, rcond=None)[0]
        self.done = bool(np.abs(self.step).max() < TOLERANCE)
        self.beta = self.accepted + self.step


def missingness_severity_model(patterns: DataFrame, names: Sequence[str], penalty: float = PENALTY) -> DataFrame:
    """``siteid, term, odds_ratio, days_present`` per site with both severe and non-severe patient-days.

    The fit minimises the mean logistic loss plus ``penalty`` times the squared
    coefficients, intercept excluded.  Patient-days of unknown severity are left
    out.  A lab present on all or no day has an odds ratio of 1; 'NA' is not a term.
    """
    labs = [n for n in names if n != UNMAPPED_LAB]
    places = [names.index(n) for n in labs]
    masks = sorted((c for c in patterns.columns if c.startswith("present_")), key=lambda c: int(c.split("_")[1]))
    rows = patterns.filter(F.col(SEVERITY).isNotNull()).groupBy(SITE, SEVERITY, *masks).agg(F.sum("days").alias("days"))
    rows = reuse(rows)
    counted = rows.groupBy(SITE).agg(F.sum("days").alias("n"), F.count_distinct(SEVERITY).alias("classes")).filter("classes = 2")
    size = len(labs) + 1
    fits = {r[SITE]: SiteFit(size, r["n"], penalty) for r in counted.collect()}

    def matrix(frame: pd.DataFrame) -> np.ndarray:
        bits = [frame[f"present_{p // WORD_BITS}"].to_numpy() >> (p % WORD_BITS) & 1 for p in places]
        return np.column_stack([np.ones(len(frame)), *bits]).astype(float)

    def passed(betas: dict) -> dict:
        """One pass over the patterns: the sums of every site in ``betas``."""

        def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            totals: dict = {}
            for frame in frames:
                for site, part in frame.groupby(SITE, dropna=False):
                    site = None if pd.isna(site) else site
                    if site in betas:
                        y = np.where(part[SEVERITY] == SEVERE, 1.0, -1.0)
                        sums = site_sums(matrix(part), y, part["days"].to_numpy(float), betas[site])
                        totals[site] = totals.get(site, 0) + sums
            yield pd.DataFrame({SITE: list(totals), "sums": list(totals.values())})

        partial = rows.mapInPandas(add, f"{SITE} string, sums array<double>").select(SITE, F.posexplode("sums").alias("i", "part"))
        totals = partial.groupBy(SITE, "i").agg(F.sum("part").alias("total")).groupBy(SITE)
        found = totals.agg(F.array_sort(F.collect_list(F.struct("i", "total"))).alias("sums")).select(SITE, "sums.total")
        return {r[SITE]: np.array(r["total"]) for r in found.collect()}

    for _ in range(STEPS):
        open_fits = {s: f.beta for s, f in fits.items() if not f.done}
        if not open_fits:
            break
        for site, sums in passed(open_fits).items():
            fits[site].advance(sums)

    present = [F.sum(F.when(F.getbit(F.col(f"present_{p // WORD_BITS}"), F.lit(p % WORD_BITS)) == 1, F.col("days")).otherwise(0)) for p in places]
    days = rows.groupBy(SITE).agg(F.array(F.sum("days"), *present).alias("present")).collect()
    terms = [INTERCEPT, *labs]
    out = [
        (r[SITE], term, float(np.exp(beta)), n)
        for r in days
        if r[SITE] in fits
        for term, beta, n in zip(terms, fits[r[SITE]].accepted, r["present"])
    ]
    return patterns.sparkSession.createDataFrame(out, f"{SITE} string, term string, odds_ratio double, days_present long")


