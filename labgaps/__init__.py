"""Missing-data and measurement-frequency profiling of longitudinal lab records on Spark.

The library turns three inputs -- lab observations, the daily clinical course
and a lab dictionary -- into the tables of a missingness study: how complete
each lab is per site, how often and for how long patients are measured, how
that differs by severity, and how values sit against reference ranges and
outlier bounds.  Every step is a DataFrame-to-DataFrame function built from
Spark's own expressions, so Catalyst plans the whole study and nothing is
pulled through the driver.

Modules:

* ``labgaps.sources``    -- readers for the tables, the dictionary and raw CSV exports
* ``labgaps.operators``  -- the study's operators (cells, missingness, spans,
  frequencies, medians, value densities)
* ``labgaps.functions``  -- shared column expressions
* ``labgaps.plans``      -- whole runs: analysis, saving, validation and release
* ``labgaps.streaming``  -- continuous ingestion of exports and a live missingness table
* ``labgaps.jobs``       -- one function per result, taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"
