"""How far a site's values of a lab lie from those of all other sites, to find unit and coding errors.

The distance is that of Kolmogorov and Smirnov.  Between two neighbouring values
of a site its own share is constant and the others' only rises, so the largest
difference stands at one of the site's own values or just below it.  It is thus
enough to know, at each of a site's values, its rank at the site and in the whole
network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labgaps.functions.columns import LAB, SITE, UNMAPPED_LAB, null_safe_join
from labgaps.operators.order_statistics import PART, cut_by_range, holds_rank, running_weight
from labgaps.plans.storage import reuse

DECIMALS = 9


def _middle(n: Column) -> list[Column]:
    """The ranks of the one or two middle values of ``n``."""
    return [F.floor((n + 1) / 2).cast("long"), F.floor((n + 2) / 2).cast("long")]


def lab_value_site_shift(values: DataFrame) -> DataFrame:
    """``siteid, lab, values_here, values_elsewhere, median_here, median_elsewhere, distance``.

    Takes the daily values; 'NA' is left out.  Values are rounded to nine places,
    so that the order of averaging does not matter.  Without a value at another
    site, ``median_elsewhere`` and ``distance`` are null.
    """
    rounded = values.filter(F.col(LAB) != UNMAPPED_LAB).select(SITE, LAB, F.round("value", DECIMALS).alias("value"))
    counted = rounded.groupBy(SITE, LAB, "value").agg(F.count(F.lit(1)).alias("w"))
    parts = cut_by_range(counted, [LAB, "value"])
    ranked = running_weight(parts, [LAB], "value", "w", "all_below", "all_upto")
    ranked = reuse(running_weight(ranked, [SITE, LAB], "value", "w", "own_below", "own_upto"))

    here = ranked.groupBy(SITE, LAB).agg(F.sum("w").alias("values_here"))
    everywhere = here.groupBy(LAB).agg(F.sum("values_here").alias("__all"))
    sizes = here.join(everywhere, LAB).select(SITE, LAB, "values_here", (F.col("__all") - F.col("values_here")).alias("values_elsewhere"))

    located = null_safe_join(ranked, sizes, [SITE, LAB])
    n, m = F.col("values_here"), F.col("values_elsewhere")
    others_below, others_upto = F.col("all_below") - F.col("own_below"), F.col("all_upto") - F.col("own_upto")

    def apart(own: Column, others: Column) -> Column:
        return F.abs(own / n - F.try_divide(others.cast("double"), m))

    middle_here = [F.max(F.when(holds_rank(r, "own_below", "own_upto"), F.col("value"))) for r in _middle(n)]
    # Of the site's values below the others' k-th one, all stand before it in the network too.
    own_before = [F.max(F.when(others_upto < r, F.col("own_upto"))) for r in _middle(m)]
    found = located.groupBy(SITE, LAB, n, m).agg(
        F.max(F.greatest(apart(F.col("own_upto"), others_upto), apart(F.col("own_below"), others_below))).alias("distance"),
        ((middle_here[0] + middle_here[1]) / 2).alias("median_here"),
        F.array(*[r + F.coalesce(b, F.lit(0)) for r, b in zip(_middle(m), own_before)]).alias("ranks"),
    )
    found = reuse(found)

    # The network's value at a rank is looked up in the one part that holds it.
    wanted = found.filter("values_elsewhere > 0").select(SITE, LAB, F.explode(F.array_distinct("ranks")).alias("rank"))
    spans = ranked.groupBy(LAB, PART).agg(F.min("all_below").alias("__low"), F.max("all_upto").alias("__high"))
    placed = wanted.join(spans, LAB).filter((F.col("__low") < F.col("rank")) & (F.col("rank") <= F.col("__high")))
    network = ranked.groupBy(LAB, PART, "value").agg(F.min("all_below").alias("all_below"), F.max("all_upto").alias("all_upto"))
    middle = placed.join(network, [LAB, PART]).filter(holds_rank(F.col("rank"), "all_below", "all_upto"))
    medians = middle.groupBy(SITE, LAB).agg(((F.min("value") + F.max("value")) / 2).alias("median_elsewhere"))
    return null_safe_join(found, medians, [SITE, LAB], how="left").select(
        SITE, LAB, "values_here", "values_elsewhere", "median_here", "median_elsewhere", F.when(m > 0, F.col("distance")).alias("distance")
    )
