"""Breaks in patients' records: missing days, and the wait until a lab is measured again.

A patient is a distinct ``(siteid, patient_num)``, null being one patient per
site, and a day counts once whatever its severities.  All windows run over one
patient's distinct days, a few hundred at most however many rows the patient has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labgaps.functions.columns import DAY, LAB, PATIENT, SITE, UNMAPPED_LAB
from labgaps.operators.presence import DAY_KEY, bit_set


def readmission_check(labs: DataFrame, severities: DataFrame) -> DataFrame:
    """Per patient: first and last day, length of stay, observed days and the longest break between them.

    ``longest_gap`` counts the days without any record between two observed days,
    and ``resumed_day`` is the observed day that ends it: the earliest one if
    several breaks are equally long, null without a break.
    """
    days = labs.select(*DAY_KEY).unionByName(severities.select(*DAY_KEY)).distinct()
    in_order = Window.partitionBy(SITE, PATIENT).orderBy(DAY)
    gap = F.coalesce(F.col(DAY) - F.lag(DAY).over(in_order) - 1, F.lit(0))
    longest = F.max(F.struct(F.col("gap"), (-F.col(DAY)).alias("before")))
    per_patient = days.withColumn("gap", gap).groupBy(SITE, PATIENT).agg(
        F.min(DAY).alias("first_day"), F.max(DAY).alias("last_day"), F.count(F.lit(1)).alias("observed_days"), longest.alias("longest")
    )
    return per_patient.select(
        SITE,
        PATIENT,
        "first_day",
        "last_day",
        (F.col("last_day") - F.col("first_day")).alias("length_of_stay"),
        "observed_days",
        F.col("longest.gap").alias("longest_gap"),
        F.when(F.col("longest.gap") > 0, -F.col("longest.before")).alias("resumed_day"),
    )


def lab_remeasurement_time(days: DataFrame, names: Sequence[str]) -> DataFrame:
    """Per site, lab and length of wait: waits at risk, waits that ended, and the share still waiting.

    Takes ``presence.day_masks``.  Each day with a value starts a wait for the
    patient's next value of that lab.  A wait without one is cut off at the
    patient's last recorded day: it counts as at risk up to there and never as
    ended (the product-limit estimate of Kaplan and Meier, 1958).
    """
    present = F.array(*[F.when(bit_set("present", i), F.lit(n)) for i, n in enumerate(names) if n != UNMAPPED_LAB])
    last = F.max(DAY).over(Window.partitionBy(SITE, PATIENT))
    rows = days.select(*DAY_KEY, last.alias("last_day"), F.filter(present, lambda n: n.isNotNull()).alias("labs"))
    values = rows.select(*DAY_KEY, "last_day", F.explode("labs").alias(LAB))
    following = F.lead(DAY).over(Window.partitionBy(SITE, PATIENT, LAB).orderBy(DAY))
    waits = values.select(SITE, LAB, (F.coalesce(following, "last_day") - F.col(DAY)).alias("days"), following.isNotNull().alias("ended"))
    lengths = waits.groupBy(SITE, LAB, "days").agg(F.count(F.lit(1)).alias("waits"), F.count_if("ended").alias("remeasured"))
    curve = Window.partitionBy(SITE, LAB)
    at_least = F.sum("waits").over(curve.orderBy(F.desc("days")))
    ended = lengths.withColumn("at_risk", at_least).filter("remeasured > 0")
    still = F.product(1 - F.col("remeasured") / F.col("at_risk")).over(curve.orderBy("days"))
    return ended.select(SITE, LAB, "days", "at_risk", "remeasured", still.alias("still_waiting"))
