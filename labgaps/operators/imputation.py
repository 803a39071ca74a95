"""Estimates for the gaps of the daily lab matrix, learned from the same site's values.

Every estimate is a multiple of some evidence at hand: another lab of that day,
the patient's nearest values of the same lab on other days, or simply 1, which
gives the site's median.  Factors are medians of ratios, so the units of the labs
do not matter and single values that are a thousand times too large do no harm.
How far each kind of evidence misses the present values decides which is used.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labgaps.functions.columns import DAY, PATIENT, PATIENT_DAY, SITE, null_safe_join
from labgaps.plans.storage import reuse

# Evidence replaces the site's median only where its median error is this much smaller, over at least so many values.
BETTER = 0.9
LEAST_VALUES = 30
# A site of more patient-days is measured in parts; each part sends at most so many points of a distribution.
PART_DAYS = 100_000
PART_POINTS = 2000
MEDIANS = "siteid string, lab int, source int, n long, low double, high double"


def _with_evidence(matrix: DataFrame, labs: Sequence[str]) -> DataFrame:
    """One row per patient-day: its values (``own``) and the patient's nearest ones of other days (``near``)."""
    patient = Window.partitionBy(SITE, PATIENT)
    earlier = patient.orderBy(DAY).rangeBetween(Window.unboundedPreceding, -1)
    later = patient.orderBy(F.desc(DAY)).rangeBetween(Window.unboundedPreceding, -1)
    near = []
    for lab in labs:
        before, after = (F.last(f"`{lab}`", ignorenulls=True).over(w) for w in (earlier, later))
        near.append(F.coalesce((before + after) / 2, before, after))
    return matrix.select(*PATIENT_DAY, F.array(*[F.col(f"`{lab}`") for lab in labs]).alias("own"), F.array(*near).alias("near"))


def _evidence(near):
    """What may stand for a missing value: each lab of the day, the ``near`` value, and 1."""
    return F.concat("own", F.array(near, F.lit(1.0)))


def _points(x: np.ndarray, count: int) -> np.ndarray:
    """``x`` by ``count`` of its values that stand for equal shares of it; a single one is the lower median."""
    count = min(len(x), count)
    ranks = ((2 * np.arange(count) + 1) * len(x) - 1) // (2 * count)
    return np.partition(x, ranks[0])[ranks] if count == 1 else np.sort(x)[ranks]


def _measured(table: pa.Table, n_labs: int, factors: dict[tuple[int, int], float] | None) -> pa.Table:
    """For each lab and evidence in a part of a site: points of the ratios, or with ``factors`` of the errors they leave."""
    own, near = (table[c].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, n_labs) for c in ("own", "near"))
    points = PART_POINTS if len(table) and table["parts"][0].as_py() > 1 else 1
    found = []
    for lab in range(n_labs):
        here = np.flatnonzero(~np.isnan(own[:, lab]))
        evidence = np.column_stack([own[here], near[here, lab], np.ones(len(here))])
        usable = ~np.isnan(evidence) & (evidence != 0)
        for source in np.flatnonzero(usable.any(axis=0)):
            if source != lab:
                chosen = usable[:, source]
                value, x = own[here[chosen], lab], evidence[chosen, source]
                measure = value / x if factors is None else np.abs(value - factors[lab, source] * x)
                found.append((lab, int(source), len(value), value.min(), value.max(), _points(measure, points)))
    schema = pa.schema([("lab", pa.int32()), ("source", pa.int32()), ("n", pa.int64()), ("low", pa.float64()), ("high", pa.float64()), ("points", pa.list_(pa.float64()))])
    out = pa.table([[row[i] for row in found] for i in range(len(schema))], schema=schema)
    return out.add_column(0, "siteid", pa.array([table[SITE][0].as_py()] * len(found), pa.string()))


def _merged_medians(table: pa.Table) -> pa.Table:
    """The median of each evidence from the points of all parts, for one lab of a site."""
    source, n, low, high = (table[c].to_numpy() for c in ("source", "n", "low", "high"))
    points = [np.array(p) for p in table["points"].to_pylist()]
    found = []
    for each in np.unique(source):
        parts = np.flatnonzero(source == each)
        values = np.concatenate([points[i] for i in parts])
        weights = np.concatenate([np.full(len(points[i]), n[i] / len(points[i])) for i in parts])
        order = np.argsort(values)
        reached = np.cumsum(weights[order])
        median = values[order[np.searchsorted(reached, reached[-1] / 2 * (1 - 1e-12))]]
        found.append((each, n[parts].sum(), low[parts].min(), high[parts].max(), median))
    columns = [pa.array(c) for c in zip(*found)]
    keys = [table[c].combine_chunks().take(pa.array([0] * len(found))) for c in (SITE, "lab")]
    return pa.table([*keys, columns[0].cast(pa.int32()), *columns[1:]], names=[SITE, "lab", "source", "n", "low", "high", "median"])


def _site_estimators(rows: DataFrame, n_labs: int) -> DataFrame:
    """Per site: an array with, for each lab, its value range and its useful evidence, the best first.

    Ratios and errors are measured where the patient-days are, in parts of a site, and
    only points of their distributions move on.  The medians of a site with one part are exact.
    """
    parts = reuse(rows.groupBy(SITE).agg(F.ceil(F.count(F.lit(1)) / PART_DAYS).cast("int").alias("parts")))
    dealt = null_safe_join(rows, F.broadcast(parts), [SITE])
    dealt = dealt.select(SITE, F.pmod(F.xxhash64(PATIENT, DAY), "parts").cast("int").alias("part"), "parts", "own", "near")
    points = f"{MEDIANS}, points array<double>"

    def merged(measured: DataFrame) -> DataFrame:
        return measured.groupBy(SITE, "lab").applyInArrow(_merged_medians, f"{MEDIANS}, median double")

    def errors_of_part(days: pa.Table, known: pa.Table) -> pa.Table:
        factors = dict(zip(zip(known["lab"].to_pylist(), known["source"].to_pylist()), known["factor"].to_pylist()))
        return _measured(days, n_labs, factors)

    by_part = dealt.groupBy(SITE, "part")
    factors = reuse(merged(by_part.applyInArrow(lambda days: _measured(days, n_labs, None), points)).withColumnRenamed("median", "factor"))
    each_part = parts.select(SITE, F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    known = null_safe_join(each_part, factors.select(SITE, "lab", "source", "factor"), [SITE])
    errors = merged(by_part.cogroup(known.groupBy(SITE, "part")).applyInArrow(errors_of_part, points))
    errors = null_safe_join(errors.withColumnRenamed("median", "error"), factors.select(SITE, "lab", "source", "factor"), [SITE, "lab", "source"])
    median = F.col("source") == n_labs + 1
    each = F.struct("error", "source", "factor", "n")
    per_lab = errors.groupBy(SITE, "lab").agg(
        F.max(F.when(median, F.struct("low", "high", "error", "factor"))).alias("median"), F.collect_list(F.when(~median, each)).alias("others")
    )
    useful = F.filter("others", lambda e: (e["n"] >= LEAST_VALUES) & (e["error"] < BETTER * F.col("median.error")))
    ranked = F.transform(F.array_sort(useful), lambda e: F.struct(e["source"].alias("source"), e["factor"].alias("factor")))
    last = F.struct(F.lit(n_labs + 1).alias("source"), F.col("median.factor").alias("factor"))
    model = per_lab.select(
        SITE, "lab", F.struct(F.col("median.low").alias("low"), F.col("median.high").alias("high"), F.array_append(ranked, last).alias("ranked")).alias("model")
    )
    return model.groupBy(SITE).agg(F.array(*[F.max(F.when(F.col("lab") == i, F.col("model"))) for i in range(n_labs)]).alias("models"))


def lab_value_imputation(matrix: DataFrame, labs: Sequence[str]) -> DataFrame:
    """``matrix`` with every gap of ``labs`` filled, other columns dropped.

    Present values stay.  An estimate lies between the site's smallest and
    largest value of the lab; a lab without any value at the site stays null.
    """
    rows = reuse(_with_evidence(matrix, labs))
    models = _site_estimators(rows, len(labs))
    joined = null_safe_join(rows, models, [SITE], how="left")

    def filled(i: int):
        model, evidence = F.get("models", F.lit(i)), _evidence(F.get("near", F.lit(i)))
        estimates = F.transform(model["ranked"], lambda e: e["factor"] * F.get(evidence, e["source"]))
        best = F.get(F.filter(estimates, lambda x: x.isNotNull()), F.lit(0))
        return F.coalesce(F.get("own", F.lit(i)), F.greatest(model["low"], F.least(model["high"], best)))

    return joined.select(*PATIENT_DAY, *[filled(i).alias(lab) for i, lab in enumerate(labs)])
