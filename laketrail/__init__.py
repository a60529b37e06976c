"""laketrail: batch analytics on a data lake, written as plain PySpark jobs.

The library reads landed CSV, JSON and Parquet files; cleans, enriches,
joins and aggregates trip records; keeps versioned tables with history,
time travel, constraints, updates and merges; and refreshes layered
bronze/silver/gold datasets under data-quality rules.  Every operator is a
DataFrame -> DataFrame function or a thin job around Spark's own readers,
writers and catalog, so Catalyst plans the work and the cluster runs it.

Subpackages:

* ``functions``  reusable column expressions (durations, date parts, codes)
* ``operators``  cleaning, profiling, joins, quality rules, row changes
* ``sources``    file and table readers (CSV modes, landed lines, inventory)
* ``sinks``      file writers (CSV, Parquet, partitioned layouts)
* ``plans``      catalog lifecycle, versioned tables, materialized views
* ``streaming``  incremental file ingestion, streaming aggregates, merges
* ``taxi``       the worked example: trip schemas, jobs, pipeline, reports
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming", "taxi"]
