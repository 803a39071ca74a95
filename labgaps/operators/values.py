"""How daily values are distributed: kernel bandwidths, violin densities and outlier counts.

A *value group* is one ``(siteid, lab, severity)`` with at least two daily
values.  Its violin is a Gaussian kernel density on 512 equally spaced points
from the group's smallest to its largest value, with Silverman's rule-of-thumb
bandwidth (Silverman, *Density Estimation*, 1986).

Equal values are counted first and cut into parts by range, so that neighbouring
values of a group share a task and a large group is spread over several.  Ranks
add up over the parts, which gives exact quartiles at any size.  For the density,
each task sums every kernel term of its values into one array of 512 numbers per
group, and only these arrays are shuffled.

``lab_value_density_binned`` is the large-input form: values are first
linearly binned onto a sparse grid whose step is a fixed fraction of the
bandwidth (Wand, *Fast Computation of Multivariate Kernel Estimators*, 1994), so
the kernel step costs the same however many rows a group holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labgaps.functions.columns import LAB, SEVERITY, SITE, UNMAPPED_LAB, null_safe_join
from labgaps.functions.dictionary import attach_lab_ranges
from labgaps.operators.order_statistics import cut_by_range, holds_rank, running_weight
from labgaps.plans.storage import reuse

GROUP = (SITE, LAB, SEVERITY)
GRID_POINTS = 512
# The binned density: bin step as a fraction of the bandwidth.
BIN_FRACTION = 1.0 / 8.0
# Kernel terms are computed for this many values at a time, and sums of this many groups are held.
BLOCK_VALUES = 1024
HELD_GROUPS = 10_000
_INV_SQRT_2PI = 0.3989422804014327
GUIDE_LINES = ("lb", "ub", "reference_low", "reference_high")


def silverman_bandwidth(n: Column, sd: Column, iqr: Column, first_value: Column) -> Column:
    """``0.9 * s * n^-0.2`` with ``s = min(sd, iqr / 1.34)``; a zero ``s`` falls back to sd, then |x|, then 1."""
    s = F.least(sd, iqr / F.lit(1.34))
    s = F.when(s != 0, s).when(sd != 0, sd).when(F.abs(first_value) != 0, F.abs(first_value)).otherwise(F.lit(1.0))
    return F.lit(0.9) * s * F.pow(n.cast("double"), F.lit(-0.2))


def weighted_parts(values: DataFrame) -> DataFrame:
    """``GROUP, value, w``: each distinct value of a group with its number of rows, cut into range parts."""
    counted = values.groupBy(*GROUP, "value").agg(F.count(F.lit(1)).alias("w"))
    return cut_by_range(counted, [*GROUP, "value"])


def group_stats(parts: DataFrame) -> DataFrame:
    """``GROUP, n, sd, iqr, min, max, bandwidth`` of each group with at least two values, exactly.

    The standard deviation is taken around the group mean in a second pass, since
    the one-pass sum of squares loses digits on values far from zero.
    """
    w, value = F.col("w"), F.col("value")
    first = parts.groupBy(*GROUP).agg(
        F.sum("w").alias("n"), (F.sum(value * w) / F.sum("w")).alias("__mean"), F.min("value").alias("min"), F.max("value").alias("max")
    )
    ranked = running_weight(parts, list(GROUP), "value", "w", "below", "upto")
    located = null_safe_join(ranked, first.filter("n >= 2"), list(GROUP))
    n = F.col("n")

    def at_rank(rank: Column) -> Column:
        return F.max(F.when(holds_rank(rank), value))

    def quartile(p: float) -> Column:
        place = F.lit(1.0) + F.lit(p) * (n - 1)
        low, high = at_rank(F.floor(place)), at_rank(F.ceil(place))
        return low + (place - F.floor(place)) * (high - low)

    stats = located.groupBy(*GROUP, "n", "min", "max").agg(
        F.sum(F.pow(value - F.col("__mean"), 2) * w).alias("__ss"), (quartile(0.75) - quartile(0.25)).alias("iqr")
    )
    # The mean of equal values can be off by a rounding error, their spread is exactly 0.
    sd = F.when(F.col("min") == F.col("max"), 0.0).otherwise(F.sqrt(F.col("__ss") / (n - 1)))
    stats = stats.select(*GROUP, "n", sd.alias("sd"), "iqr", "min", "max")
    return reuse(stats.withColumn("bandwidth", silverman_bandwidth(n, F.col("sd"), F.col("iqr"), F.col("min"))))


def lab_value_bandwidth(values: DataFrame) -> DataFrame:
    """Per site, lab and severity with at least two values: ``n, sd, iqr, bandwidth``.

    ``sd`` is the sample standard deviation; the quartiles of ``iqr`` are
    exact and linearly interpolated at positions ``1 + p(n - 1)`` of the
    sorted values.  Groups with one value are absent.
    """
    return group_stats(weighted_parts(values)).select(*GROUP, "n", "sd", "iqr", "bandwidth")


def _kernel_sums(points: DataFrame, stats: DataFrame) -> DataFrame:
    """Kernel sum at every grid point of every group; ``points`` holds ``GROUP, value, w``, near values in one task."""
    located = null_safe_join(points.select(*GROUP, "value", "w"), stats.select(*GROUP, "min", "max", "bandwidth"), list(GROUP))
    steps = np.arange(GRID_POINTS)

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[tuple, np.ndarray] = {}

        def sums() -> pd.DataFrame:
            out = pd.DataFrame(list(held), columns=list(GROUP)).assign(sums=list(held.values()))
            held.clear()
            return out

        for frame in frames:
            for at in range(0, len(frame), BLOCK_VALUES):
                block = frame.iloc[at : at + BLOCK_VALUES]
                block = block.assign(group=block.groupby(list(GROUP), dropna=False, sort=False).ngroup()).sort_values("group")
                low, high, h, value, w = (block[c].to_numpy(float)[:, None] for c in ("min", "max", "bandwidth", "value", "w"))
                terms = w * np.exp(-0.5 * ((low + steps * (high - low) / (GRID_POINTS - 1) - value) / h) ** 2)
                starts = np.flatnonzero(np.diff(block["group"], prepend=-1))
                keys = block.iloc[starts][list(GROUP)].itertuples(index=False, name=None)
                for key, total in zip(keys, np.add.reduceat(terms, starts)):
                    key = tuple(None if pd.isna(k) else k for k in key)
                    held[key] = held[key] + total if key in held else total
            if len(held) > HELD_GROUPS:
                yield sums()
        if held:
            yield sums()

    partial = located.mapInPandas(add, f"{SITE} string, {LAB} string, {SEVERITY} string, sums array<double>")
    return partial.select(*GROUP, F.posexplode("sums").alias("grid_index", "k")).groupBy(*GROUP, "grid_index").agg(F.sum("k").alias("__k"))


def _density_table(stats: DataFrame, sums: DataFrame, bounds: DataFrame) -> DataFrame:
    table = null_safe_join(sums, stats, list(GROUP))
    density = F.col("__k") * F.lit(_INV_SQRT_2PI) / (F.col("n") * F.col("bandwidth"))
    rows = table.select(
        *GROUP,
        F.col("grid_index").cast("int").alias("grid_index"),
        (F.col("min") + F.col("grid_index") * (F.col("max") - F.col("min")) / F.lit(GRID_POINTS - 1)).alias("x"),
        density.alias("density"),
        "n",
        "bandwidth",
    )
    # A site and lab hold at most 3 x GRID_POINTS rows, so a window gives the
    # peak without evaluating the kernel sums a second time for a self-join.
    site_lab = Window.partitionBy(SITE, LAB)
    with_width = rows.withColumn("width", F.try_divide(F.col("density"), F.max("density").over(site_lab)))
    guides = attach_lab_ranges(with_width, bounds)
    return guides.select(
        *GROUP, "grid_index", "x", "density", "width", "n", "bandwidth", *GUIDE_LINES
    )


def lab_value_density(values: DataFrame, bounds: DataFrame) -> DataFrame:
    """Violin table: Gaussian kernel density of daily values per site, lab and severity.

    512 rows per group of ``lab_value_bandwidth``: ``x`` runs from the group's
    minimum to its maximum, ``density = sum(phi((x - xi) / h)) / (n h)`` over
    all values (repeats included), ``width`` is density over the largest
    density of the site and lab, and the dictionary's outlier bounds and
    reference range are the guide lines (null for 'NA').
    """
    parts = weighted_parts(values)
    stats = group_stats(parts)
    return _density_table(stats, _kernel_sums(parts, stats), bounds)


def lab_value_density_binned(values: DataFrame, bounds: DataFrame) -> DataFrame:
    """``lab_value_density`` for large inputs, within a stated error.

    Each value's weight is split linearly between the two nearest points of a grid
    with step ``bandwidth * BIN_FRACTION`` anchored at the group minimum, and the
    kernel runs over the occupied grid points.  Binning at an eighth of the
    bandwidth moves each density by well under 0.5% of the group's peak, and the
    kernel work per group no longer grows with its rows.
    """
    parts = weighted_parts(values)
    stats = group_stats(parts)
    located = null_safe_join(parts, stats.select(*GROUP, "min", "bandwidth"), list(GROUP))
    step = F.col("bandwidth") * BIN_FRACTION
    place = (F.col("value") - F.col("min")) / step
    share = place - F.floor(place)
    ends = F.array(
        F.struct(F.floor(place).alias("j"), (F.col("w") * (1 - share)).alias("w")),
        F.struct((F.floor(place) + 1).alias("j"), (F.col("w") * share).alias("w")),
    )
    binned = located.select(*GROUP, "min", step.alias("step"), F.inline(ends)).groupBy(*GROUP, "min", "step", "j").agg(F.sum("w").alias("w"))
    points = binned.filter("w > 0").select(*GROUP, (F.col("min") + F.col("j") * F.col("step")).alias("value"), "w")
    return _density_table(stats, _kernel_sums(points.repartitionByRange(*GROUP, "value"), stats), bounds)


def values_with_ranges(values: DataFrame, bounds: DataFrame) -> DataFrame:
    """Each daily value with its lab's dictionary entry (code, names, units, bounds, range); null for 'NA'."""
    return attach_lab_ranges(values, bounds)


def lab_value_outliers(values: DataFrame, bounds: DataFrame) -> DataFrame:
    """Per site, lab and severity: daily values below/above the outlier bounds and the reference range.

    Dictionary labs only; each count is independent of the others, and
    bounds never remove a value.
    """
    ranged = values_with_ranges(values.filter(F.col(LAB) != F.lit(UNMAPPED_LAB)), bounds).filter(
        F.col("loinc").isNotNull()
    )
    v = F.col("value")
    return ranged.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("n_values"),
        F.count(F.when(v < F.col("lb"), 1)).alias("below_lb"),
        F.count(F.when(v > F.col("ub"), 1)).alias("above_ub"),
        F.count(F.when(v < F.col("reference_low"), 1)).alias("below_reference"),
        F.count(F.when(v > F.col("reference_high"), 1)).alias("above_reference"),
    )
