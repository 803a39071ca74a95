"""Ranks of values within groups of any size.

Weighted values are dealt into parts by range, written once, and added up in two
steps: inside each part, and over the totals of the parts before it.  No task
orders a whole group, so one method serves groups of two and of a billion values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labgaps.functions.columns import null_safe_join
from labgaps.plans.storage import reuse

PART = "__part"


def cut_by_range(values: DataFrame, order: Sequence[str]) -> DataFrame:
    """``values`` with the number of the range part each row fell into, in ``order``; equal keys share a part."""
    return reuse(values.repartitionByRange(*order).withColumn(PART, F.spark_partition_id()))


def running_weight(parts: DataFrame, group: Sequence[str], value: str, weight: str, below: str, upto: str) -> DataFrame:
    """Add the ``weight`` of the group's smaller values (``below``) and of those not larger (``upto``).

    ``parts`` comes from ``cut_by_range``, in an order in which each group's values rise.
    """
    totals = parts.groupBy(*group, PART).agg(F.sum(weight).alias("__total"))
    earlier = Window.partitionBy(*group).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group, PART, F.coalesce(F.sum("__total").over(earlier), F.lit(0)).alias("__before"))
    inside = Window.partitionBy(*group, PART).orderBy(value)
    equal = Window.partitionBy(*group, PART, value)
    rows = parts.withColumns({"__upto": F.sum(weight).over(inside), "__equal": F.sum(weight).over(equal)})
    joined = null_safe_join(rows, offsets, [*group, PART])
    last = F.col("__before") + F.col("__upto")
    return joined.withColumns({below: last - F.col("__equal"), upto: last}).drop("__before", "__upto", "__equal")


def holds_rank(rank, below: str = "below", upto: str = "upto"):
    """Whether the value of this row stands at ``rank``, counted from 1, of its group."""
    return (F.col(below) < rank) & (rank <= F.col(upto))
