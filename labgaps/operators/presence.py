"""Which labs have a value on which patient-day, as bit masks.

Labs and course rows are united and grouped once per site, patient and day.
Each lab is a bit: a day *has* a lab's bit if some measurement has a value, and
*lacks* it if some measurement has none, so the strict mean of that lab exists
exactly where the first is set and the second is not.  Both combine before the
shuffle, however many rows a patient has.  Counting equal masks then shrinks
the days to a small table of patterns, from which every share, pair count and
model of presence is computed without going back to the rows.

A dictionary of more labs than a number has bits takes further mask columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labgaps.functions.columns import DAY, LAB, NONSEVERE, PATIENT, SEVERE, SEVERITY, SITE, UNMAPPED_LAB, nan_to_null, null_safe_join

DAY_KEY = (SITE, PATIENT, DAY)
WORD_BITS = 62
_SEVERE, _NONSEVERE, _UNKNOWN = 1, 2, 4


def _words(names: Sequence[str]) -> range:
    return range(-(-len(names) // WORD_BITS))


def bit_set(mask: str, place: int) -> Column:
    """Whether lab ``place`` is set in the columns ``mask_0``, ``mask_1`` ..."""
    return F.getbit(F.col(f"{mask}_{place // WORD_BITS}"), F.lit(place % WORD_BITS)) == 1


def _severity_flag() -> Column:
    return F.when(F.col(SEVERITY) == SEVERE, _SEVERE).when(F.col(SEVERITY) == NONSEVERE, _NONSEVERE).otherwise(_UNKNOWN)


def _filed_severities() -> Column:
    """The severities behind the flags of a day; a day without a course row has a null one."""
    flags = F.col("severities")
    known = F.array(F.when(flags.bitwiseAND(_SEVERE) != 0, SEVERE), F.when(flags.bitwiseAND(_NONSEVERE) != 0, NONSEVERE))
    unknown = (flags.bitwiseAND(_UNKNOWN) != 0) | (flags == 0)
    none = F.array().cast("array<string>")
    return F.concat(F.filter(known, lambda s: s.isNotNull()), F.when(unknown, F.array(F.lit(None).cast("string"))).otherwise(none))


def patient_days(labs: DataFrame, severities: DataFrame) -> DataFrame:
    """The distinct patient-days of lab and course rows: those of the cell table, without its labs, in one shuffle."""
    rows = labs.select(*DAY_KEY, F.lit(0).alias("severities")).unionByName(severities.select(*DAY_KEY, _severity_flag().alias("severities")))
    return rows.groupBy(*DAY_KEY).agg(F.bit_or("severities").alias("severities")).select(*DAY_KEY, F.explode(_filed_severities()).alias(SEVERITY))


def merged_marks(marks: DataFrame) -> DataFrame:
    """One row per site, patient and day with all bits of its ``has_*``, ``lacks_*`` and ``severities``."""
    return marks.groupBy(*DAY_KEY).agg(*[F.bit_or(c).alias(c) for c in marks.columns if c not in DAY_KEY])


def day_marks(labs: DataFrame, severities: DataFrame, bounds: DataFrame, names: Sequence[str]) -> DataFrame:
    """One row per site, patient and day with a lab or course row: ``has_*``, ``lacks_*`` and ``severities``.

    ``names`` are the dictionary's labs and 'NA', in the order of their bits.
    ``severities`` holds a flag for severe, non-severe and unknown course rows.
    The marks of two sets of rows merge into those of their union
    (``merged_marks``), which lets a stream fold in late rows.
    """
    place = F.array_position(F.array(*[F.lit(n) for n in names]), F.col("short_name")) - 1
    entries = bounds.select(F.col("loinc").alias("__loinc"), place.cast("int").alias("__place"))
    unmapped = names.index(UNMAPPED_LAB)
    coded = labs.join(entries, F.col("concept_code") == F.col("__loinc"), "left")
    coded = coded.select(*DAY_KEY, F.coalesce("__place", F.lit(unmapped)).alias("__place"), nan_to_null("value").isNotNull().alias("__value"))

    def mask(word: int, has_value: bool) -> Column:
        here = (F.floor(F.col("__place") / WORD_BITS) == word) & (F.col("__value") == has_value)
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("__place") % WORD_BITS).cast("int"))
        return F.when(here, bit).otherwise(F.lit(0).cast("long"))

    masks = {f"has_{w}": mask(w, True) for w in _words(names)} | {f"lacks_{w}": mask(w, False) for w in _words(names)}
    lab_part = coded.select(*DAY_KEY, *[m.alias(n) for n, m in masks.items()], F.lit(0).alias("severities"))
    course_part = severities.select(*DAY_KEY, *[F.lit(0).cast("long").alias(n) for n in masks], _severity_flag().alias("severities"))
    return merged_marks(lab_part.unionByName(course_part))


def masks_from_marks(days: DataFrame, names: Sequence[str]) -> DataFrame:
    """``seen_*``, ``present_*`` and ``severities`` from the merged marks of each day.

    A day without any lab row has the 'NA' lab without a value.
    """
    unmapped = names.index(UNMAPPED_LAB)
    seen = {w: F.col(f"has_{w}").bitwiseOR(F.col(f"lacks_{w}")) for w in _words(names)}
    no_lab = F.greatest(F.lit(0), *seen.values()) == 0
    filler = {w: (1 << unmapped % WORD_BITS) if unmapped // WORD_BITS == w else 0 for w in _words(names)}
    return days.select(
        *DAY_KEY,
        "severities",
        *[F.when(no_lab, F.lit(filler[w]).cast("long")).otherwise(seen[w]).alias(f"seen_{w}") for w in _words(names)],
        *[F.col(f"has_{w}").bitwiseAND(F.bitwise_not(F.col(f"lacks_{w}"))).alias(f"present_{w}") for w in _words(names)],
    )


def day_masks(labs: DataFrame, severities: DataFrame, bounds: DataFrame, names: Sequence[str]) -> DataFrame:
    """One row per site, patient and day with a lab or course row: ``seen_*``, ``present_*`` and ``severities``, in one shuffle."""
    return masks_from_marks(day_marks(labs, severities, bounds, names), names)


def presence_patterns(days: DataFrame, keys: Sequence[str] = (SITE,)) -> DataFrame:
    """``keys, severity, seen_*, present_*, days``: the patient-days of each site, counted by equal masks.

    A day filed under several severities is one patient-day for each of them; a
    day without a course row has a null severity.
    """
    masks = [c for c in days.columns if c.startswith(("seen_", "present_"))]
    rows = days.select(*keys, *masks, F.explode(_filed_severities()).alias(SEVERITY))
    return rows.groupBy(*keys, SEVERITY, *masks).agg(F.count(F.lit(1)).alias("days"))


def site_lab_counts(patterns: DataFrame, names: Sequence[str], keys: Sequence[str] = (SITE,)) -> DataFrame:
    """``keys, lab, cells, value_existed, patient_days`` for every site and every lab of ``names``, seen there or not."""
    days = F.col("days")
    sums = [F.sum("days").alias("patient_days")]
    for i in range(len(names)):
        sums += [F.sum(F.when(bit_set("seen", i), days).otherwise(0)).alias(f"cells_{i}")]
        sums += [F.sum(F.when(bit_set("present", i), days).otherwise(0)).alias(f"values_{i}")]
    rows = F.array(
        *[
            F.struct(F.lit(n).alias(LAB), F.col(f"cells_{i}").alias("cells"), F.col(f"values_{i}").alias("value_existed"))
            for i, n in enumerate(names)
        ]
    )
    return patterns.groupBy(*keys).agg(*sums).select(*keys, "patient_days", F.inline(rows)).select(
        *keys, LAB, "cells", "value_existed", "patient_days"
    )


def lab_missingness(counts: DataFrame) -> DataFrame:
    """Per site and lab with at least one cell: values, and their share of the site's patient-days.

    Takes ``site_lab_counts``.  ``prop_existed`` divides by all patient-days and
    ``prop_na`` is one minus that.  A lab whose every value is missing is
    reported with 0; a lab never observed is absent; 'NA' is reported like any lab.
    """
    share = F.col("value_existed") / F.col("patient_days")
    return counts.filter("cells > 0").select(
        SITE, LAB, "value_existed", share.alias("prop_existed"), (F.lit(1.0) - share).alias("prop_na")
    )


def lab_missingness_by_week(days: DataFrame, names: Sequence[str]) -> DataFrame:
    """Per site, week since admission and lab: values, the week's patient-days, and their share.

    Takes ``day_masks``.  ``week`` is ``floor(days_since_admission / 7)``, so days -7
    to -1 are week -1 and days 0 to 6 week 0.  A lab appears in a week where it has
    at least one cell; course-only days count as patient-days.
    """
    keys = (SITE, "week")
    weekly = days.withColumn("week", F.floor(F.col(DAY) / 7).cast("int"))
    counts = site_lab_counts(presence_patterns(weekly, keys), names, keys).filter("cells > 0")
    return counts.select(*keys, LAB, "value_existed", "patient_days", (F.col("value_existed") / F.col("patient_days")).alias("prop_existed"))


def lab_missingness_correlation(patterns: DataFrame, names: Sequence[str]) -> DataFrame:
    """Per site and pair of dictionary labs: patient-days with both, one or none of them, and their correlation.

    Only pairs present together are counted from the patterns; the other counts
    follow from each lab's own.  ``phi`` is null where a lab is always or never
    present.  Labs never seen are included, 'NA' is not.
    """
    labs = sorted(n for n in names if n != UNMAPPED_LAB)
    on_day = F.filter(F.array(*[F.when(bit_set("present", names.index(n)), F.lit(n)) for n in labs]), lambda n: n.isNotNull())

    def pairs(present: Column) -> Column:
        return F.flatten(F.transform(present, lambda a: F.transform(F.filter(present, lambda b: a < b), lambda b: F.struct(a.alias("a"), b.alias("b")))))

    together = patterns.select(SITE, "days", on_day.alias("labs")).select(SITE, "days", F.inline(pairs(F.col("labs"))))
    together = together.groupBy(SITE, F.col("a").alias("lab_a"), F.col("b").alias("lab_b")).agg(F.sum("days").alias("both_labs"))

    counts = site_lab_counts(patterns, names).filter(F.col(LAB) != UNMAPPED_LAB)
    per_site = counts.groupBy(SITE, "patient_days").agg(F.array_sort(F.collect_list(F.struct(F.col(LAB).alias("lab"), "value_existed"))).alias("labs"))

    def grid(all_labs: Column) -> Column:
        def with_later(a: Column) -> Column:
            later = F.filter(all_labs, lambda b: a["lab"] < b["lab"])
            return F.transform(
                later,
                lambda b: F.struct(a["lab"].alias("lab_a"), b["lab"].alias("lab_b"), a["value_existed"].alias("a"), b["value_existed"].alias("b")),
            )

        return F.flatten(F.transform(all_labs, with_later))

    every = per_site.select(SITE, "patient_days", F.inline(grid(F.col("labs"))))
    both = F.coalesce("both_labs", F.lit(0))
    joined = null_safe_join(every, together, [SITE, "lab_a", "lab_b"], how="left").select(
        SITE,
        "lab_a",
        "lab_b",
        both.alias("both_labs"),
        (F.col("a") - both).alias("only_a"),
        (F.col("b") - both).alias("only_b"),
        (F.col("patient_days") - F.col("a") - F.col("b") + both).alias("neither"),
    )
    n11, n10, n01, n00 = (F.col(c).cast("double") for c in ("both_labs", "only_a", "only_b", "neither"))
    root = F.sqrt((n11 + n10) * (n01 + n00)) * F.sqrt((n11 + n01) * (n10 + n00))
    phi = F.try_divide(n11 * n00 - n10 * n01, root)
    # Rounding must not carry a perfect correlation beyond 1.
    return joined.withColumn("phi", F.when(F.abs(phi) > 1, F.signum(phi)).otherwise(phi))


def network_lab_coverage(counts: DataFrame) -> DataFrame:
    """Per site and dictionary lab: whether the site measures it, and its share beside that of all other sites.

    Takes ``site_lab_counts``.  A lab is 'absent' without any cell, 'empty' with
    cells but no value, else 'measured'.  The other sites' share is the network's
    total less the site's own, so no site is compared with another one by one.
    """
    labs = counts.filter(F.col(LAB) != UNMAPPED_LAB)
    status = F.when(F.col("cells") == 0, "absent").when(F.col("value_existed") == 0, "empty").otherwise("measured")
    network = labs.groupBy(LAB).agg(
        F.sum("value_existed").alias("__values"), F.sum("patient_days").alias("__days"), F.count_if(F.col("value_existed") > 0).alias("sites_measuring")
    )
    return labs.join(network, LAB).select(
        SITE,
        LAB,
        status.alias("status"),
        "value_existed",
        (F.col("value_existed") / F.col("patient_days")).alias("prop_existed"),
        F.try_divide((F.col("__values") - F.col("value_existed")).cast("double"), F.col("__days") - F.col("patient_days")).alias("prop_elsewhere"),
        "sites_measuring",
    )
