"""popframe: monthly population-by-age statistics on Apache Spark.

The library ingests landed monthly CSV files (stored one physical line per
row), repairs and normalises them, resolves re-deliveries, and serves the
snapshot, trend, age-structure and data-quality reports of a population
dashboard.  Every job is a chain of DataFrame transformations built from
Spark's own functions, so Catalyst can prune, push down and plan them.

Sub-packages:

* ``functions`` – column expressions (text trimming, CSV field splitting,
  count parsing, ROC month dates, exact rounding, URL decoding).
* ``sources``   – table readers and the raw monthly-file scan.
* ``operators`` – DataFrame -> DataFrame operators: wide-table arithmetic,
  latest-month reports, trends, file repair and cleaning, quality checks,
  catalogue-page link handling.
* ``sinks``     – writers: file backup, insert-if-absent load, CSV and JDBC.
* ``streaming`` – incremental monthly totals over landing files.
* ``plans``     – ready-to-run jobs taking ``(spark, table_dir)``.
"""

__version__ = "0.1.0"
