"""The whole study of every site at once, and the four result tables each site saves.

All sites run in one set of Spark jobs.  Every key of every grouping and
join starts with ``siteid``, so a site's results are computed from its own
rows only, and patient numbers only meet within a site.  The cell table is
built once, written to the shared checkpoint folder, and every result reads
it from there.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labgaps.functions.columns import LAB, SEVERITY, SITE, null_safe_join
from labgaps.operators.cells import cell_stats, daily_lab_values, lab_rows, severity_days
from labgaps.operators.frequency import severity_frequency, severity_frequency_shares
from labgaps.operators.histogram import lab_count_histogram, patient_lab_counts
from labgaps.operators.missingness import lab_missingness
from labgaps.operators.spans import days_with_data_distribution, last_day_distribution, observation_spans, severity_totals
from labgaps.operators.summary import lab_summary
from labgaps.plans.storage import cache, reuse

SITE_ID = "site_id"
# The four tables each site saves, and their columns.
SAVED_COLUMNS = {
    "site_na_df": "siteid string, lab string, value_existed long, prop_existed double, prop_na double",
    "site_patient_lab": "siteid string, lab string, breaks long, counts long, density double",
    "site_agg_n_values": "siteid string, severity string, n_severity long, n_values long, n_nvals long",
    "site_agg_max_day": "siteid string, severity string, n_severity long, max_day int, n_maxday long",
}
SAVED_TABLES = tuple(SAVED_COLUMNS)


@dataclass
class SiteResults:
    """The saved tables of a run, the sites it covered (those with a patient-day), and what its reports read."""

    tables: dict[str, DataFrame]
    sites: DataFrame
    values: DataFrame
    spans: DataFrame

    def all_tables(self) -> dict[str, DataFrame]:
        """Every result table of the run under its own name, saved or not.

        Besides the saved ones: ``per_lab``, the counts per lab and severity with
        their shares, and ``lab_medians``, the summary of each lab.
        """
        saved = {name: df.drop(SITE_ID) for name, df in self.tables.items()}
        per_lab = severity_frequency_shares(severity_frequency(self.values), severity_totals(self.spans))
        return saved | {"per_lab": per_lab, "lab_medians": lab_summary(self.values)}


def run_analysis(observations: DataFrame, course: DataFrame, bounds: DataFrame) -> SiteResults:
    """Compute the four saved tables of every site from the raw inputs.

    ``site_na_df`` is the lab missingness, ``site_patient_lab`` the per-patient
    count histogram, ``site_agg_n_values`` and ``site_agg_max_day`` the
    distributions of days observed and of last days per severity.  Each table
    gains ``site_id``, equal to ``siteid``.
    """
    stats = reuse(cell_stats(lab_rows(observations), severity_days(course), bounds))
    cells = stats.select(*[c for c in stats.columns if c not in ("n_rows", "n_present")])
    values = daily_lab_values(cells)
    spans = reuse(observation_spans(cells))
    tables = {
        "site_na_df": lab_missingness(cells),
        "site_patient_lab": lab_count_histogram(patient_lab_counts(values)),
        "site_agg_n_values": days_with_data_distribution(spans),
        "site_agg_max_day": last_day_distribution(spans),
    }
    tables = {name: df.withColumn(SITE_ID, F.col(SITE)) for name, df in tables.items()}
    return SiteResults(tables, reuse(spans.select(SITE).distinct()), values, spans)


# The column that tells the rows of a lab or severity apart, per result table.
LEVELS = {"site_patient_lab": "breaks", "site_agg_n_values": "n_values", "site_agg_max_day": "max_day", "per_lab": "n_obs"}


def study_results(results: SiteResults) -> DataFrame:
    """Every result table in one long form: ``siteid, table_name, lab, severity, level, measure, value``.

    Each row of a table gives one row per measure, null values included.  ``lab``
    and ``severity`` are null where a table has no such column, and ``level`` is
    the count or day that its rows are about.
    """
    parts = []
    for name, df in results.all_tables().items():
        level = LEVELS.get(name)
        keys = {
            SITE: F.col(SITE),
            "table_name": F.lit(name),
            LAB: F.col(LAB) if LAB in df.columns else F.lit(None).cast("string"),
            SEVERITY: F.col(SEVERITY) if SEVERITY in df.columns else F.lit(None).cast("string"),
            "level": (F.col(level) if level else F.lit(None)).cast("long"),
        }
        measures = [c for c in df.columns if c not in (SITE, LAB, SEVERITY, level)]
        wide = df.select(*[c.alias(k) for k, c in keys.items()], *[F.col(m).cast("double").alias(m) for m in measures])
        parts.append(wide.unpivot(list(keys), measures, "measure", "value"))
    return reduce(DataFrame.unionByName, parts)


def write_site_results(results: SiteResults, out_dir: str) -> DataFrame:
    """Save each table under ``<out_dir>/<table>``, partitioned by ``site_id``; return rows saved.

    Each run site's partition is replaced wholly (dynamic partition
    overwrite).  A site whose table is empty gets one row marked ``no_rows``,
    so nothing of an earlier run survives; ``read_site_results`` leaves these
    rows out.  Partitions of sites outside the run stay as they are.
    Rerunning after a stop writes the same tables, since every write
    replaces, never appends.
    Returns ``siteid, table_name, rows`` read back from what was saved.
    """
    spark = results.sites.sparkSession
    sites = results.sites.select(SITE).distinct()
    for name in SAVED_TABLES:
        df = cache(results.tables[name])
        absent = null_safe_join(sites, df.select(SITE).distinct(), [SITE], how="left_anti")
        marks = absent.select(F.col(SITE).alias(SITE_ID), F.lit(True).alias("no_rows"))
        rows = df.withColumn("no_rows", F.lit(False)).unionByName(marks, allowMissingColumns=True)
        (
            rows.repartition(SITE_ID)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(SITE_ID)
            .parquet(f"{out_dir.rstrip('/')}/{name}")
        )
        df.unpersist()
    counts = []
    for name, saved in read_site_results(spark, out_dir).items():
        per_site = saved.groupBy(F.col(SITE_ID).alias(SITE)).agg(F.count(F.lit(1)).alias("rows"))
        rows = null_safe_join(sites, per_site, [SITE], how="left")
        counts.append(rows.select(SITE, F.lit(name).alias("table_name"), F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def read_site_results(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """The saved tables of ``out_dir`` by name; ``site_id`` is the site's name as text, such as '007'."""
    found = {}
    for name, columns in SAVED_COLUMNS.items():
        saved = spark.read.schema(f"{columns}, no_rows boolean, {SITE_ID} string").parquet(f"{out_dir.rstrip('/')}/{name}")
        found[name] = saved.filter(~F.col("no_rows")).drop("no_rows")
    return found
