"""Checks and small-count masking of saved results before they leave a site.

Validation comes first: masking nulls counts, which breaks the sum rules the
validator checks.  Masking is not anonymisation: totals published in other
tables (patients per lab, values per lab) can reveal a masked count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labgaps.functions.columns import LAB, SEVERITY, SITE, null_safe_join
from labgaps.plans.analysis import SAVED_TABLES, SITE_ID

TOLERANCE = 1e-9


def _rule(sites: DataFrame, table: str, rule: str, per_site: DataFrame) -> DataFrame:
    """Rows ``siteid, table_name, rule, violations`` for every run site (0 where ``per_site`` has none)."""
    joined = null_safe_join(sites, per_site, [SITE], how="left")
    return joined.select(
        SITE,
        F.lit(table).alias("table_name"),
        F.lit(rule).alias("rule"),
        F.coalesce(F.col("violations"), F.lit(0)).cast("long").alias("violations"),
    )


def outside(c: str) -> Column:
    """True where the share ``c`` is null or outside [0, 1]."""
    return F.col(c).isNull() | (F.col(c) < 0) | (F.col(c) > 1)


def _count_where(df: DataFrame, cond: Column) -> DataFrame:
    return df.groupBy(F.col(SITE_ID).alias(SITE)).agg(F.count(F.when(cond, 1)).alias("violations"))


def validate_results(tables: dict[str, DataFrame], sites: DataFrame) -> DataFrame:
    """One row per run site, saved table and rule, with the number of violations (0 when clean).

    Every table: ``exists`` (1 if the site has no row) and ``one_site``
    (rows of the site's partition whose ``siteid`` differs from ``site_id``).
    ``site_na_df``: ``proportion_range`` and ``shares_sum``.
    ``site_patient_lab``: ``proportion_range`` on density, ``density_sum`` and
    ``breaks_counts`` (against ``site_na_df``'s ``value_existed``).
    The two distributions: ``severity_totals``.
    """
    sites = sites.select(SITE).distinct()
    rules = []
    for name in SAVED_TABLES:
        df = tables[name]
        present = df.groupBy(F.col(SITE_ID).alias(SITE)).agg(F.lit(0).alias("violations"))
        missing = null_safe_join(sites, present, [SITE], how="left").select(
            SITE, F.when(F.col("violations").isNull(), 1).otherwise(0).alias("violations")
        )
        rules.append(_rule(sites, name, "exists", missing))
        rules.append(_rule(sites, name, "one_site", _count_where(df, ~F.col(SITE).eqNullSafe(F.col(SITE_ID)))))

    na = tables["site_na_df"]
    rules.append(_rule(sites, "site_na_df", "proportion_range", _count_where(na, outside("prop_existed") | outside("prop_na"))))
    rules.append(
        _rule(
            sites,
            "site_na_df",
            "shares_sum",
            _count_where(na, F.abs(F.col("prop_existed") + F.col("prop_na") - 1) > TOLERANCE),
        )
    )

    hist = tables["site_patient_lab"]
    rules.append(_rule(sites, "site_patient_lab", "proportion_range", _count_where(hist, outside("density"))))
    per_lab = hist.groupBy(SITE_ID, LAB).agg(
        F.sum("density").alias("density_sum"), F.sum(F.col("breaks") * F.col("counts")).alias("weighted")
    )
    rules.append(
        _rule(
            sites,
            "site_patient_lab",
            "density_sum",
            _count_where(per_lab, F.abs(F.col("density_sum") - 1) > TOLERANCE),
        )
    )
    existed = na.select(SITE_ID, LAB, "value_existed").filter(F.col("value_existed") > 0)
    checked = per_lab.join(existed, on=[SITE_ID, LAB], how="full")
    rules.append(
        _rule(
            sites,
            "site_patient_lab",
            "breaks_counts",
            _count_where(checked, ~F.coalesce(F.col("weighted"), F.lit(0)).eqNullSafe(F.coalesce(F.col("value_existed"), F.lit(0)))),
        )
    )

    for name, count in (("site_agg_n_values", "n_nvals"), ("site_agg_max_day", "n_maxday")):
        per_sev = tables[name].groupBy(SITE_ID, SEVERITY).agg(
            F.sum(count).alias("total"), F.min("n_severity").alias("lo"), F.max("n_severity").alias("hi")
        )
        bad = (F.col("total") != F.col("hi")) | (F.col("lo") != F.col("hi"))
        rules.append(_rule(sites, name, "severity_totals", _count_where(per_sev, bad)))

    out = rules[0]
    for r in rules[1:]:
        out = out.unionByName(r)
    return out


def suppress_small_counts(df: DataFrame, count_col: str, threshold: int, derived: tuple[str, ...] = ()) -> DataFrame:
    """Null ``count_col`` and the ``derived`` columns where ``0 < count < threshold``; add ``suppressed``.

    Zero counts and counts of at least ``threshold`` are unchanged.  There is
    no default threshold: the caller states the disclosure rule.
    """
    small = F.coalesce((F.col(count_col) > 0) & (F.col(count_col) < F.lit(threshold)), F.lit(False))
    flagged = df.withColumn("suppressed", small)
    return flagged.withColumns({c: F.when(~F.col("suppressed"), F.col(c)) for c in (count_col, *derived)})


def mask_histogram(histogram: DataFrame, threshold: int) -> DataFrame:
    """Per-patient histogram with small patient counts (and their density) masked."""
    return suppress_small_counts(histogram, "counts", threshold, ("density",))


def blocked_sites(validation: DataFrame) -> DataFrame:
    """Sites with any violation in any table: ``siteid, violations``."""
    return (
        validation.groupBy(SITE)
        .agg(F.sum("violations").alias("violations"))
        .filter(F.col("violations") > 0)
    )


# The patient and value counts of each saved table, with the columns from which they could be worked out.
DISCLOSIVE = {
    "site_na_df": {"value_existed": ("prop_existed", "prop_na")},
    "site_patient_lab": {"counts": ("density",)},
    "site_agg_n_values": {"n_nvals": (), "n_severity": ()},
    "site_agg_max_day": {"n_maxday": (), "n_severity": ()},
}


# What each published table counts, and the column that tells its rows apart besides lab and severity.
PUBLISHED_COUNTS = {
    "site_na_df": ("value_existed", None),
    "site_patient_lab": ("counts", "breaks"),
    "site_agg_n_values": ("n_nvals", "n_values"),
    "site_agg_max_day": ("n_maxday", "max_day"),
}


def network_release_totals(published: dict[str, DataFrame], threshold: int) -> DataFrame:
    """The published tables of all sites added up: ``table_name, lab, severity, level, sites, masked, count_low, count_high``.

    A masked count hides some number from 1 to ``threshold - 1``, so the true total
    lies between ``count_low`` and ``count_high``.  ``lab`` and ``severity`` are null
    where a table has no such column; a null severity is also a group of its own.
    """
    parts = []
    for name, df in published.items():
        count, level = PUBLISHED_COUNTS[name]
        parts.append(
            df.select(
                F.lit(name).alias("table_name"),
                (F.col(LAB) if LAB in df.columns else F.lit(None).cast("string")).alias(LAB),
                (F.col(SEVERITY) if SEVERITY in df.columns else F.lit(None).cast("string")).alias(SEVERITY),
                (F.col(level) if level else F.lit(None)).cast("long").alias("level"),
                F.col(count).alias("count"),
            )
        )
    masked, visible = F.count_if(F.col("count").isNull()), F.coalesce(F.sum("count"), F.lit(0))
    return reduce(DataFrame.unionByName, parts).groupBy("table_name", LAB, SEVERITY, "level").agg(
        F.count(F.lit(1)).alias("sites"),
        masked.alias("masked"),
        (visible + masked).alias("count_low"),
        (visible + masked * (threshold - 1)).alias("count_high"),
    )


def release_tables(tables: dict[str, DataFrame], validation: DataFrame, threshold: int) -> dict[str, DataFrame]:
    """The saved tables of the sites that passed every rule, with all counts masked below ``threshold``.

    ``suppressed`` marks the rows in which a count was masked.
    """
    blocked = blocked_sites(validation).select(F.col(SITE).alias(SITE_ID))
    out = {}
    for name, df in tables.items():
        kept = null_safe_join(df, blocked, [SITE_ID], how="left_anti").withColumn("masked", F.lit(False))
        for count, derived in DISCLOSIVE[name].items():
            kept = suppress_small_counts(kept, count, threshold, derived)
            kept = kept.withColumn("masked", F.col("masked") | F.col("suppressed"))
        out[name] = kept.withColumn("suppressed", F.col("masked")).drop("masked")
    return out


__all__ = [
    "blocked_sites",
    "mask_histogram",
    "network_release_totals",
    "release_tables",
    "suppress_small_counts",
    "validate_results",
]
