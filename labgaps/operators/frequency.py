"""How often segments are measured: counts of counts per lab, by severity, and their heatmap bins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labgaps.functions.columns import LAB, PATIENT, SEVERITY, SITE, null_safe_join, rank_labs

# Fixed edges of the frequency heatmap bins: 0 to 15, then 20 and 30; each
# site's largest count is added as the last edge.
BIN_EDGES = (*range(0, 16), 20, 30)


def segment_lab_counts(values: DataFrame) -> DataFrame:
    """Per site, lab, patient and severity with a value: ``m``, its number of value rows."""
    return values.groupBy(SITE, LAB, PATIENT, SEVERITY).agg(F.count(F.lit(1)).alias("m"))


def severity_frequency(values: DataFrame) -> DataFrame:
    """Per site, lab and ``n_obs``: segments of each severity with exactly ``n_obs`` values of the lab.

    Sparse in ``n_obs``; ``unknown`` counts null-severity segments and is left
    out of ``both_severities``.  Missing combinations are 0.
    """
    m = segment_lab_counts(values)
    counts = m.groupBy(SITE, LAB, F.col("m").alias("n_obs")).agg(
        F.count(F.when(F.col(SEVERITY) == "nonsevere", 1)).alias("nonsevere"),
        F.count(F.when(F.col(SEVERITY) == "severe", 1)).alias("severe"),
        F.count(F.when(F.col(SEVERITY).isNull(), 1)).alias("unknown"),
    )
    return counts.withColumn("both_severities", F.col("nonsevere") + F.col("severe"))


def severity_frequency_shares(frequency: DataFrame, totals: DataFrame) -> DataFrame:
    """Adds ``prop_nonsevere``, ``prop_severe`` and ``prop_both``; a zero denominator gives null.

    ``prop_both`` divides by all segments, null severity included, although
    ``both_severities`` leaves those out.
    """
    joined = null_safe_join(frequency, totals, [SITE])
    return joined.select(
        *frequency.columns,
        F.try_divide(F.col("nonsevere").cast("double"), F.col("n_nonsevere")).alias("prop_nonsevere"),
        F.try_divide(F.col("severe").cast("double"), F.col("n_severe")).alias("prop_severe"),
        F.try_divide(F.col("both_severities").cast("double"), F.col("n_segments")).alias("prop_both"),
    )


def rank_labs_by_median(df: DataFrame, metric: str) -> DataFrame:
    """Add ``lab_rank``: labs of each site ascending by the exact median of ``metric``, ties by name.

    The median is taken per lab (a few hundred rows at most in the chart
    tables this serves) and the ranks are joined back.
    """
    medians = df.groupBy(SITE, LAB).agg(F.median(metric).alias("__median"))
    return null_safe_join(df, rank_labs(medians, "__median").drop("__median"), [SITE, LAB])


def severity_frequency_series(frequency: DataFrame, max_obs: int = 90) -> DataFrame:
    """Chart table: 'Severe patients' and 'Non-severe patients' per lab for ``n_obs <= max_obs``.

    Labs are ranked by the median of their kept ``n_obs`` values.
    """
    kept = frequency.filter(F.col("n_obs") <= max_obs)
    ranked = rank_labs_by_median(kept.select(SITE, LAB, "n_obs", "severe", "nonsevere"), "n_obs")
    return ranked.select(
        SITE,
        LAB,
        "n_obs",
        F.col("severe").alias("Severe patients"),
        F.col("nonsevere").alias("Non-severe patients"),
        "lab_rank",
    ).unpivot([SITE, LAB, "n_obs", "lab_rank"], ["Severe patients", "Non-severe patients"], "name", "value").select(
        SITE, LAB, "n_obs", "name", "value", "lab_rank"
    )


def _site_edges(frequency: DataFrame, edges: Sequence[int]) -> DataFrame:
    """``siteid, edges``: the sorted, distinct fixed edges plus the site's largest ``n_obs``."""
    fixed = F.array(*[F.lit(e).cast("long") for e in edges])
    top = frequency.groupBy(SITE).agg(F.max("n_obs").cast("long").alias("__top"))
    return top.select(SITE, F.array_sort(F.array_distinct(F.concat(fixed, F.array("__top")))).alias("edges"))


def _bin_label(lo: Column, hi: Column) -> Column:
    return F.concat(F.lit("("), lo.cast("string"), F.lit(","), hi.cast("string"), F.lit("]"))


def frequency_bin_edges(frequency: DataFrame, edges: Sequence[int] = BIN_EDGES) -> DataFrame:
    """Per site: the right-closed bins ``(lo,hi]`` between consecutive edges.

    Edges are ``edges`` plus the site's largest ``n_obs``, sorted with repeats
    removed; labels print plain integers.
    """
    site_edges = _site_edges(frequency, edges)
    pairs = site_edges.select(
        SITE, F.posexplode(F.slice("edges", 1, F.size("edges") - 1)).alias("i", "bin_lo"), "edges"
    )
    bins = pairs.select(SITE, "bin_lo", F.element_at("edges", F.col("i") + 2).alias("bin_hi"))
    return bins.select(SITE, _bin_label(F.col("bin_lo"), F.col("bin_hi")).alias("obs_bin"), "bin_lo", "bin_hi")


def _with_bins(df: DataFrame, frequency: DataFrame, edges: Sequence[int]) -> DataFrame:
    """Tag each row with its bin: the largest edge below ``n_obs`` and the smallest at or above it."""
    site_edges = _site_edges(frequency, edges)
    tagged = null_safe_join(df, site_edges, [SITE])
    lo = F.array_max(F.filter("edges", lambda e: e < F.col("n_obs")))
    hi = F.array_min(F.filter("edges", lambda e: e >= F.col("n_obs")))
    return tagged.withColumns({"bin_lo": lo, "bin_hi": hi}).drop("edges")


def binned_frequency_counts(frequency: DataFrame, edges: Sequence[int] = BIN_EDGES) -> DataFrame:
    """Heatmap table: segment counts summed within each occupied bin, three series per bin.

    Series: 'All patients' (``both_severities``), 'Severe patients' and
    'Non-severe patients'.  Labs are ranked by the median of all their output
    values, series pooled.
    """
    tagged = _with_bins(frequency, frequency, edges)
    sums = tagged.groupBy(SITE, LAB, "bin_lo", "bin_hi").agg(
        F.sum("both_severities").alias("All patients"),
        F.sum("severe").alias("Severe patients"),
        F.sum("nonsevere").alias("Non-severe patients"),
    )
    long = sums.unpivot(
        [SITE, LAB, "bin_lo", "bin_hi"], ["All patients", "Severe patients", "Non-severe patients"], "name", "value"
    )
    ranked = rank_labs_by_median(long, "value")
    return ranked.select(
        SITE,
        LAB,
        _bin_label(F.col("bin_lo"), F.col("bin_hi")).alias("obs_bin"),
        "bin_lo",
        "bin_hi",
        "name",
        F.col("value").cast("long").alias("value"),
        "lab_rank",
    )


def two_places(value: Column) -> Column:
    """A share rounded to two decimal places by its stored value, exact ties to even.

    0.125 is a tie and gives 0.12; 0.165 is stored slightly above the tie and gives 0.17.
    """
    hundredths = F.floor(value * 100)
    # 200 * value - (2 * hundredths + 1), free of rounding near 0, since each term is a power of two times the value.
    beyond = ((value * 128 - (2 * hundredths + 1)) + value * 64) + value * 8
    up = F.when(beyond > 0, 1).when(beyond < 0, 0).otherwise(hundredths % 2)
    return (hundredths + up) / 100


def binned_frequency_shares(shares: DataFrame, edges: Sequence[int] = BIN_EDGES) -> DataFrame:
    """Heatmap table: segment shares summed within each occupied bin, with a two-place label.

    Series: 'Compared to all patients' (``prop_both``), 'Compared to all
    severe patients' and 'Compared to all non-severe patients'.  Null shares
    are skipped (an all-null bin gives null).  ``label`` rounds half to even
    (0.125 gives 0.12); ``value`` stays unrounded.
    """
    tagged = _with_bins(shares, shares, edges)
    sums = tagged.groupBy(SITE, LAB, "bin_lo", "bin_hi").agg(
        F.sum("prop_both").alias("Compared to all patients"),
        F.sum("prop_severe").alias("Compared to all severe patients"),
        F.sum("prop_nonsevere").alias("Compared to all non-severe patients"),
    )
    long = sums.unpivot(
        [SITE, LAB, "bin_lo", "bin_hi"],
        ["Compared to all patients", "Compared to all severe patients", "Compared to all non-severe patients"],
        "name",
        "value",
    )
    ranked = rank_labs_by_median(long, "value")
    return ranked.select(
        SITE,
        LAB,
        _bin_label(F.col("bin_lo"), F.col("bin_hi")).alias("obs_bin"),
        "bin_lo",
        "bin_hi",
        "name",
        "value",
        two_places(F.col("value")).alias("label"),
        "lab_rank",
    )
