"""Dashboard and analysis reports over the published wide table.

Each job reads ``published_population`` from ``table_dir`` and returns a
lazy DataFrame with the report's columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popframe.operators import catalog, completeness, latest, trends
from popframe.operators.wide import ages_array, explode_ages
from popframe.schema import KEY
from popframe.sources.tables import published_population


def _pub(spark: SparkSession, table_dir: str) -> DataFrame:
    return published_population(spark, table_dir)


# --- latest-month snapshot reports -------------------------------------------

def newest_month(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest month of the table, anchor of every latest-month report."""
    return latest.newest_month(_pub(spark, table_dir))


def latest_snapshot(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every wide row of the newest month."""
    return latest.latest_snapshot(_pub(spark, table_dir))


def latest_for_gender(spark: SparkSession, table_dir: str, gender: str | None = None) -> DataFrame:
    """Newest month's rows of one gender (default: the first in selector order)."""
    pub = _pub(spark, table_dir)
    if gender is None:
        return latest.latest_rows(pub).where(F.col("gender") == pub.select(F.max("gender")).scalar())
    return latest.latest_for_gender(pub, gender)


def latest_for_region(spark: SparkSession, table_dir: str, region: str | None = None) -> DataFrame:
    """Newest month's rows of one region (default: the region with most rows)."""
    pub = _pub(spark, table_dir)
    if region is None:
        return latest.latest_rows(pub).where(F.col("region") == busiest_region(pub))
    return latest.latest_for_region(pub, region)


def exclude_months(spark: SparkSession, table_dir: str, months: Sequence[str] = completeness.UNUSABLE_MONTHS) -> DataFrame:
    """The published rows outside the given ROC months, counts as one list."""
    kept = completeness.exclude_months(_pub(spark, table_dir), completeness.roc_months(months))
    return kept.select(*KEY, ages_array().alias("counts"))


def fill_missing_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """The table with each observed month's region x gender grid completed."""
    return completeness.fill_missing_rows(_pub(spark, table_dir))


def row_total_population(spark: SparkSession, table_dir: str) -> DataFrame:
    """Total population of every stored row."""
    return latest.row_total_population(_pub(spark, table_dir))


def age_band_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Child, working-age, elderly and total population of every stored row."""
    return latest.age_band_counts(_pub(spark, table_dir))


def region_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Newest month's population per region (the region bar chart)."""
    return latest.region_totals(_pub(spark, table_dir)).select(
        "region", F.col("total_population").cast("bigint"))


def age_profile_by_gender(spark: SparkSession, table_dir: str) -> DataFrame:
    """Newest month's per-age sums per gender, wide."""
    return latest.age_profile_by(_pub(spark, table_dir), "gender")


def age_profile_by_region(spark: SparkSession, table_dir: str) -> DataFrame:
    """Newest month's per-age sums per region, wide."""
    return latest.age_profile_by(_pub(spark, table_dir), "region")


def age_curve_by_gender(spark: SparkSession, table_dir: str) -> DataFrame:
    """Newest month's population per gender and single age (the age line chart)."""
    return latest.age_curve_by_gender(_pub(spark, table_dir))


def unpivot_published(spark: SparkSession, table_dir: str) -> DataFrame:
    """The wide table as one row per key and age with a non-NULL count."""
    pub = _pub(spark, table_dir)
    long = explode_ages(pub, ["date", "region", "gender"], drop_nulls=True)
    return long.select("date", "region", "gender", "age", F.col("population").cast("bigint"))


def age_band_rates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Newest month's band percentages of each region's population."""
    return latest.age_band_rates(_pub(spark, table_dir))


def age_structure_shares(spark: SparkSession, table_dir: str) -> DataFrame:
    """Flagship: each region's band rate relative to all regions' rates."""
    return latest.age_structure_shares(_pub(spark, table_dir))


def sex_ratio_by_region(spark: SparkSession, table_dir: str) -> DataFrame:
    return latest.sex_ratio_by_region(_pub(spark, table_dir))


def aging_index_by_region(spark: SparkSession, table_dir: str) -> DataFrame:
    return latest.aging_index_by_region(_pub(spark, table_dir))


def dependency_ratio_by_region(spark: SparkSession, table_dir: str) -> DataFrame:
    return latest.dependency_ratio_by_region(_pub(spark, table_dir))


def median_age_by_region(spark: SparkSession, table_dir: str) -> DataFrame:
    return latest.median_age_by_region(_pub(spark, table_dir))


def gender_gap_by_age(spark: SparkSession, table_dir: str) -> DataFrame:
    return latest.gender_gap_by_age(_pub(spark, table_dir))


def region_rank_latest(spark: SparkSession, table_dir: str) -> DataFrame:
    return latest.region_rank_latest(_pub(spark, table_dir))


# --- monthly trends -------------------------------------------------------------

def monthly_totals_by_region(spark: SparkSession, table_dir: str) -> DataFrame:
    return trends.monthly_totals(_pub(spark, table_dir), ["region"])


def monthly_totals_by_gender(spark: SparkSession, table_dir: str) -> DataFrame:
    return trends.monthly_totals(_pub(spark, table_dir), ["gender"])


def monthly_totals_overall(spark: SparkSession, table_dir: str) -> DataFrame:
    return trends.monthly_totals(_pub(spark, table_dir))


def last_12_by_region(spark: SparkSession, table_dir: str) -> DataFrame:
    return trends.last_12_by_region(_pub(spark, table_dir))


def last_12_by_gender(spark: SparkSession, table_dir: str) -> DataFrame:
    return trends.last_12_by_gender(_pub(spark, table_dir))


def last_12_overall(spark: SparkSession, table_dir: str) -> DataFrame:
    return trends.last_12_overall(_pub(spark, table_dir))


def busiest_region(pub: DataFrame):
    """The region with the most rows (ties: smallest name), as a scalar subquery.

    Evaluated inside the job's own plan (a top-1 over per-region counts),
    so building the job runs nothing on the cluster.
    """
    return (pub.groupBy("region").count()
            .orderBy(F.col("count").desc(), F.col("region")).limit(1)
            .select("region").scalar())


def region_trend_series(spark: SparkSession, table_dir: str, region: str | None = None) -> DataFrame:
    """One region's recent totals, oldest first (default: the region with most rows)."""
    pub = _pub(spark, table_dir)
    return trends.region_trend_series(pub, busiest_region(pub) if region is None else region)


def region_month_pivot(spark: SparkSession, table_dir: str) -> DataFrame:
    return trends.region_month_pivot(_pub(spark, table_dir))


def trend_date_bounds(spark: SparkSession, table_dir: str) -> DataFrame:
    return trends.trend_date_bounds(_pub(spark, table_dir))


def month_over_month_change(spark: SparkSession, table_dir: str) -> DataFrame:
    return trends.month_over_month_change(_pub(spark, table_dir))


def year_over_year_change(spark: SparkSession, table_dir: str) -> DataFrame:
    return trends.year_over_year_change(_pub(spark, table_dir))


def mean_age_trend(spark: SparkSession, table_dir: str) -> DataFrame:
    return trends.mean_age_trend(_pub(spark, table_dir))


def approx_median_age_by_month(spark: SparkSession, table_dir: str) -> DataFrame:
    return trends.approx_median_age_by_month(_pub(spark, table_dir))


def cohort_net_change(spark: SparkSession, table_dir: str) -> DataFrame:
    return trends.cohort_net_change(_pub(spark, table_dir))


def age_band_trend(spark: SparkSession, table_dir: str) -> DataFrame:
    return trends.age_band_trend(_pub(spark, table_dir))


def fastest_growing_regions(spark: SparkSession, table_dir: str) -> DataFrame:
    return trends.fastest_growing_regions(_pub(spark, table_dir))


def forecast_next_month_by_region(spark: SparkSession, table_dir: str) -> DataFrame:
    return trends.forecast_next_month_by_region(_pub(spark, table_dir))


# --- selectors and profiles -----------------------------------------------------

def distinct_genders(spark: SparkSession, table_dir: str) -> DataFrame:
    return catalog.distinct_values(_pub(spark, table_dir), "gender")


def distinct_regions(spark: SparkSession, table_dir: str) -> DataFrame:
    return catalog.distinct_values(_pub(spark, table_dir), "region")


def distinct_dates(spark: SparkSession, table_dir: str) -> DataFrame:
    return catalog.distinct_dates(_pub(spark, table_dir))


def published_null_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    return catalog.published_null_profile(_pub(spark, table_dir))


def month_coverage(spark: SparkSession, table_dir: str) -> DataFrame:
    return catalog.month_coverage(_pub(spark, table_dir))
