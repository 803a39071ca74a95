"""Adds newly delivered export files to a study that has already run.

Only the sites that the new rows name are run again, on their old and new rows
together.  Their partitions of the saved tables are replaced and all others stay
as they are, so a run that stopped half-way is simply started again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labgaps.functions.columns import LAB, SITE, null_safe_join
from labgaps.functions.dictionary import dictionary_labs
from labgaps.operators.cells import lab_rows, severity_days
from labgaps.operators.presence import day_masks, presence_patterns, site_lab_counts
from labgaps.plans.analysis import run_analysis, write_site_results
from labgaps.plans.storage import reuse
from labgaps.sources.exports import read_course_exports, read_observation_exports


@dataclass
class Inputs:
    """Observation and course rows of some sites."""

    observations: DataFrame
    course: DataFrame

    def of_sites(self, sites: DataFrame) -> Inputs:
        """The rows of ``sites``, a short list that goes to the rows, so that no task gathers all rows of a site."""
        return Inputs(*(null_safe_join(df, F.broadcast(sites), [SITE], how="left_semi") for df in (self.observations, self.course)))

    def with_rows(self, other: Inputs) -> Inputs:
        return Inputs(self.observations.unionByName(other.observations), self.course.unionByName(other.course))


def write_quarantine(quarantine: DataFrame, out_dir: str) -> None:
    """Save rejected lines with their reason under ``<out_dir>/quarantine``, replacing those of the same files only."""
    writer = quarantine.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("file_name").parquet(f"{out_dir.rstrip('/')}/quarantine")


def update_with_delivery(old: Inputs, export_lines: DataFrame, bounds: DataFrame, out_dir: str) -> DataFrame:
    """Run the touched sites again and save their tables to ``out_dir``; what changed per site and lab.

    Returns ``siteid, lab, value_existed_before, value_existed_after,
    prop_existed_before, prop_existed_after`` for every lab with a cell before or
    after.  A share is null where the site had no patient-day.  Rows without a site
    are a site of their own.
    """
    observations, course = read_observation_exports(export_lines), read_course_exports(export_lines)
    write_quarantine(observations.quarantine.unionByName(course.quarantine), out_dir)
    columns = [[c for c in parsed.rows.columns if c not in ("file_name", "line_no")] for parsed in (observations, course)]
    new = Inputs(reuse(observations.rows.select(columns[0])), reuse(course.rows.select(columns[1])))
    touched = reuse(new.observations.select(SITE).unionByName(new.course.select(SITE)).distinct())
    before = Inputs(old.observations.select(columns[0]), old.course.select(columns[1])).of_sites(touched)
    after = before.with_rows(new)
    write_site_results(run_analysis(after.observations, after.course, bounds), out_dir)

    names = dictionary_labs(bounds)

    def counts(inputs: Inputs, when: str) -> DataFrame:
        days = day_masks(lab_rows(inputs.observations), severity_days(inputs.course), bounds, names)
        found = site_lab_counts(presence_patterns(days), names)
        return found.select(SITE, LAB, *[F.col(c).alias(f"{c}_{when}") for c in ("cells", "value_existed", "patient_days")])

    both = counts(before, "before").unionByName(counts(after, "after"), allowMissingColumns=True)
    sums = [F.sum(c).alias(c) for c in both.columns if c not in (SITE, LAB)]
    joined = both.groupBy(SITE, LAB).agg(*sums).filter("cells_before > 0 or cells_after > 0")
    existed = {when: F.coalesce(f"value_existed_{when}", F.lit(0)).cast("long") for when in ("before", "after")}
    return joined.select(
        SITE,
        LAB,
        *[c.alias(f"value_existed_{when}") for when, c in existed.items()],
        *[F.try_divide(c.cast("double"), F.col(f"patient_days_{when}")).alias(f"prop_existed_{when}") for when, c in existed.items()],
    )
