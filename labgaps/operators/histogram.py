"""Per-patient value counts and their histogram per lab.

These count people, not segments: a patient's values of a lab are summed
over severities, and a day filed under two severities counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labgaps.functions.columns import LAB, PATIENT, SITE, null_safe_join, rank_labs

# Largest number of copies made from one row in a single explode; bigger
# counts are first split into chunks of this size so no task holds them all.
EXPAND_CHUNK = 10_000


def patient_lab_counts(values: DataFrame) -> DataFrame:
    """Per site, lab and patient with a value: ``n``, the number of value rows (a null patient is one patient)."""
    return values.groupBy(SITE, LAB, PATIENT).agg(F.count(F.lit(1)).alias("n"))


def lab_count_histogram(counts: DataFrame) -> DataFrame:
    """Per site and lab: patients with exactly ``breaks`` values, for every ``breaks`` from 1 to the largest.

    The histogram is dense (empty bins give 0) and has no zero bin; patients
    without the lab are not counted.  Occupied bins come from one aggregate;
    the dense grid is exploded from a one-row-per-lab table and left-joined
    to them, so the grid never passes through a single task.
    """
    occupied = counts.groupBy(SITE, LAB, "n").agg(F.count(F.lit(1)).alias("counts"))
    per_lab = occupied.groupBy(SITE, LAB).agg(
        F.max("n").alias("max_n"), F.sum("counts").alias("patients")
    )
    grid = per_lab.select(SITE, LAB, "patients", F.explode(F.sequence(F.lit(1).cast("long"), F.col("max_n"))).alias("breaks"))
    joined = null_safe_join(grid, occupied.withColumnRenamed("n", "breaks"), [SITE, LAB, "breaks"], how="left")
    filled = F.coalesce(F.col("counts"), F.lit(0)).cast("long")
    return joined.select(
        SITE,
        LAB,
        F.col("breaks").cast("long").alias("breaks"),
        filled.alias("counts"),
        (filled / F.col("patients")).alias("density"),
    )


def expand_histogram(histogram: DataFrame, chunk: int = EXPAND_CHUNK) -> DataFrame:
    """Repeat each histogram row ``counts`` times; rows with ``counts`` 0 vanish.

    A count is first cut into chunks of at most ``chunk`` copies, the chunks
    are spread over tasks, and each chunk is then exploded, so one large
    count never sits in a single task.
    """
    nonzero = histogram.filter(F.col("counts") > 0)
    n_chunks = F.ceil(F.col("counts") / F.lit(chunk)).cast("long")
    chunks = nonzero.select(
        "*", F.explode(F.sequence(F.lit(0).cast("long"), n_chunks - 1)).alias("__chunk")
    )
    size = F.least(F.lit(chunk).cast("long"), F.col("counts") - F.col("__chunk") * chunk)
    spread = chunks.repartition(SITE, LAB, "breaks", "__chunk")
    copies = spread.select("*", F.explode(F.array_repeat(F.lit(True), size.cast("int"))).alias("__copy"))
    return copies.select(SITE, LAB, "breaks", "counts", "density")


def lab_count_ridgeline(histogram: DataFrame, below: int = 30) -> DataFrame:
    """Chart table: histogram rows with ``breaks < below``, labs ranked by the patients left.

    Zero bins stay; a lab whose kept counts sum to 0 is dropped; rank 1 has
    the most patients, ties broken by lab name.
    """
    kept = histogram.filter(F.col("breaks") < below).select(SITE, LAB, "breaks", "counts")
    totals = kept.groupBy(SITE, LAB).agg(F.sum("counts").alias("__left")).filter(F.col("__left") > 0)
    ranks = rank_labs(totals, "__left", descending=True).drop("__left")
    return null_safe_join(kept, ranks, [SITE, LAB])
