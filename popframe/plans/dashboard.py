"""The dashboard home page as one job.

The page needs the newest snapshot (wide rows), the region selector, the
region-by-month trend matrix and the trend's date bounds.  They are
returned together as one DataFrame of sections:

* ``section`` – 'snapshot', 'regions', 'trend' or 'bounds'
* ``item``    – display position within the section (1, 2, …); snapshot rows
  are numbered within their region
* ``region``  – the region the row is about (NULL for 'bounds')
* ``payload`` – JSON: the snapshot row, the trend's month -> total map
  (months oldest first), or the two bounds

Each section is a small aggregate of the published table; the trend is
aggregated once and feeds both the matrix and the bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from popframe.operators import latest, trends
from popframe.operators.wide import ages_array, row_total
from popframe.sources.tables import published_population


def home_sections(pub: DataFrame, n: int = 12) -> DataFrame:
    snap = latest.latest_snapshot(pub)
    snapshot = snap.select(
        F.lit("snapshot").alias("section"),
        F.row_number().over(Window.partitionBy("region").orderBy("gender")).cast("int").alias("item"),
        "region",
        F.to_json(F.struct(
            F.date_format("date", "yyyy-MM-dd").alias("date"), "gender",
            row_total().alias("total_population"),
            ages_array().alias("ages"),
        )).alias("payload"),
    )
    regions = pub.select("region").distinct().select(
        F.lit("regions").alias("section"),
        F.row_number().over(Window.orderBy(F.col("region").desc())).cast("int").alias("item"),
        "region", F.lit(None).cast("string").alias("payload"),
    )
    trend = trends.last_12_by_region(pub, n).withColumn("month", F.date_format("date", "yyyy-MM"))
    matrix = trend.groupBy("region").agg(
        F.to_json(F.map_from_entries(F.array_sort(F.collect_list(F.struct("month", "monthly_total")))))
        .alias("payload"))
    matrix = matrix.select(
        F.lit("trend").alias("section"),
        F.row_number().over(Window.orderBy("region")).cast("int").alias("item"),
        "region", "payload",
    )
    bounds = trend.agg(F.min("date").alias("oldest_date"), F.max("date").alias("latest_date")).select(
        F.lit("bounds").alias("section"), F.lit(1).alias("item"),
        F.lit(None).cast("string").alias("region"),
        F.to_json(F.struct(F.date_format("oldest_date", "yyyy-MM-dd").alias("oldest_date"),
                           F.date_format("latest_date", "yyyy-MM-dd").alias("latest_date")))
        .alias("payload"),
    )
    return snapshot.unionByName(regions).unionByName(matrix).unionByName(bounds)


def dashboard_home(spark: SparkSession, table_dir: str) -> DataFrame:
    """Everything the home page needs: snapshot, regions, trend matrix, bounds."""
    return home_sections(published_population(spark, table_dir))
