"""Month-by-month reports over the wide published table.

Months are stock snapshots: totals are summed over rows of one date, never
across dates.  "The n newest months" of a group are the n greatest dates on
which the group has rows, so a missing month pulls in an older one.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from popframe.functions.dates import month_index
from popframe.functions.numbers import ratio_half_up
from popframe.operators.latest import median_age_from_counts
from popframe.operators.wide import (
    age_sums_by,
    ages_array,
    band_columns,
    row_total,
    weighted_age_sum,
)
from popframe.schema import BANDS, REGION_NAME_HEADER
from popframe.sinks.tables import written_once


def monthly_totals(pub: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Total population per date (and per ``keys``), summing each row's 101 counts."""
    keys = list(keys)
    return (pub.groupBy("date", *keys)
            .agg(F.sum(row_total()).cast("bigint").alias("monthly_total")))


def last_n(totals: DataFrame, key: str | None, n: int = 12) -> DataFrame:
    """Each group's ``n`` newest observed dates (all of them when fewer)."""
    if key is None:
        return totals.orderBy(F.col("date").desc()).limit(n)
    w = Window.partitionBy(key).orderBy(F.col("date").desc())
    return (totals.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") <= n).drop("_rn"))


def newest_dates(pub: DataFrame, key: str | None, n: int = 12) -> DataFrame:
    """The dates that ``last_n`` keeps, found from the key columns alone."""
    return last_n(pub.select("date", *([key] if key else [])).distinct(), key, n)


def recent_totals(pub: DataFrame, key: str | None, n: int = 12, n_rows: str | None = None) -> DataFrame:
    """Monthly totals of each group's ``n`` newest dates.

    The oldest of these dates bounds the scan, and a group's own older months
    leave before anything is summed, so long histories cost only their keys.
    With a key, ``n_rows`` names a column for the number of rows in each total.
    """
    # Rows without a date or key meet none of these dates.  Leaving them out here makes the bound
    # and the join ask for the same dates, so that Spark finds them once.
    known = F.col("date").isNotNull() & (F.col(key).isNotNull() if key else F.lit(True))
    shown = newest_dates(pub.where(known), key, n)
    recent = pub.where(F.col("date") >= shown.agg(F.min("date")).scalar())
    if key is None:
        return monthly_totals(recent)
    # Rows are one number wide when they meet the dates, whichever way they are joined.
    totals = recent.select("date", key, row_total().alias("total")).join(shown, ["date", key], "left_semi")
    counted = [F.count(F.lit(1)).alias(n_rows)] if n_rows else []
    return totals.groupBy("date", key).agg(F.sum("total").cast("bigint").alias("monthly_total"), *counted)


def last_12_by_region(pub: DataFrame, n: int = 12, n_rows: str | None = None) -> DataFrame:
    return recent_totals(pub, "region", n, n_rows)


def last_12_by_gender(pub: DataFrame, n: int = 12) -> DataFrame:
    return recent_totals(pub, "gender", n)


def last_12_overall(pub: DataFrame, n: int = 12) -> DataFrame:
    return recent_totals(pub, None, n)


def region_trend_series(pub: DataFrame, region, n: int = 12) -> DataFrame:
    """One region's rows of last_12_by_region, numbered oldest first.

    ``region`` is a name or a Column (such as a scalar subquery).  A
    literal region filter is pushed below the window and the aggregate down
    to the scan, so only that region's rows are read.
    """
    target = region if isinstance(region, Column) else F.lit(region)
    series = last_12_by_region(pub, n).where(F.col("region") == target)
    w = Window.partitionBy("region").orderBy("date")
    return series.withColumn("ordinal", F.row_number().over(w).cast("int"))


def trend_date_bounds(pub: DataFrame, n: int = 12) -> DataFrame:
    """Oldest and newest date shown by the region trend (one row, NULLs if empty)."""
    # A total exists for every date a region has, so no counts are read.
    return newest_dates(pub, "region", n).agg(
        F.min("date").alias("oldest_date"), F.max("date").alias("latest_date"))


def region_month_pivot(pub: DataFrame, n: int = 12) -> DataFrame:
    """Region-by-month matrix of the region trend, one column per ``YYYY-MM``.

    The first column is 區域名 (region name); month columns run oldest to
    newest; a region without a month has NULL there.  Only the short list of
    month labels is collected to fix the output schema; labels and matrix come
    from one stored copy of the trend.
    """
    trend = written_once(last_12_by_region(pub, n).withColumn("month", F.date_format("date", "yyyy-MM")), "region_trend")
    months = sorted(r[0] for r in trend.select("month").distinct().collect())
    matrix = trend.groupBy("region").pivot("month", months).agg(F.first("monthly_total"))
    return matrix.select(F.col("region").alias(REGION_NAME_HEADER),
                         *[F.col(f"`{m}`") for m in months]).orderBy(REGION_NAME_HEADER)


def month_over_month_change(pub: DataFrame) -> DataFrame:
    """Each region's total against its previous observed month."""
    totals = monthly_totals(pub, ["region"])
    w = Window.partitionBy("region").orderBy("date")
    t = (totals.withColumn("prev_date", F.lag("date").over(w))
         .withColumn("prev_total", F.lag("monthly_total").over(w)))
    change = F.col("monthly_total") - F.col("prev_total")
    return t.select(
        "date", "region", "monthly_total", "prev_date", "prev_total",
        change.alias("change"),
        ratio_half_up(change, F.col("prev_total"), 2, factor=100).alias("pct_change"),
    )


def year_over_year_change(pub: DataFrame) -> DataFrame:
    """Each region's total against the same month one year earlier (if present)."""
    totals = monthly_totals(pub, ["region"])
    before = totals.select(
        "region",
        F.last_day(F.add_months("date", 12)).alias("date"),
        F.col("monthly_total").alias("prev_total"),
    )
    j = totals.join(before, ["date", "region"], "inner")
    change = F.col("monthly_total") - F.col("prev_total")
    return j.select(
        "date", "region", "monthly_total", "prev_total", change.alias("change"),
        ratio_half_up(change, F.col("prev_total"), 2, factor=100).alias("pct_change"),
    )


def mean_age_trend(pub: DataFrame) -> DataFrame:
    """Mean single age of the whole population in every month."""
    agg = pub.groupBy("date").agg(
        F.sum(row_total()).cast("bigint").alias("population"),
        F.sum(weighted_age_sum()).alias("weighted"),
    )
    return agg.select(
        "date", "population",
        F.when(F.col("population") != 0,
               F.col("weighted").cast("double") / F.col("population").cast("double"))
        .alias("mean_age"),
    )


def approx_median_age_by_month(pub: DataFrame) -> DataFrame:
    """Median age of the whole population in every month.

    The per-age distribution of a month is 101 sums, so the median is taken
    exactly from it (well inside the 1% rank tolerance) at the cost of one
    aggregation pass with map-side partial sums.
    """
    sums = age_sums_by(pub, ["date"])
    counts = ages_array()
    total = F.aggregate(counts, F.lit(0).cast("bigint"), lambda a, y: a + y)
    return sums.select(
        "date", total.alias("population"),
        median_age_from_counts(counts, total).alias("approx_median_age"),
    )


def cohort_net_change(pub: DataFrame) -> DataFrame:
    """Net change of each birth cohort per region over twelve months.

    The cohort aged a-1 twelve months before date d is aged a at d.  Age 100
    is "100 and over", so it gains both the 99 and the 100 cohorts.
    """
    sums = age_sums_by(pub, ["region", "date"])
    counts = ages_array()
    now = sums.select("region", "date", counts.alias("now"))
    before = sums.select(
        "region",
        F.last_day(F.add_months("date", 12)).alias("date"),
        counts.alias("before"),
    )
    j = now.join(before, ["region", "date"], "inner")
    per_age = F.transform(
        F.sequence(F.lit(1), F.lit(100)),
        lambda a: F.struct(
            a.alias("age"),
            F.element_at("now", a + 1).alias("count_now"),
            F.when(a == 100, F.element_at("before", a) + F.element_at("before", a + 1))
            .otherwise(F.element_at("before", a)).alias("count_before"),
        ),
    )
    return j.select("region", "date", F.inline(per_age)).select(
        "region", "date", F.col("age").cast("int"),
        F.col("count_now").cast("bigint"), F.col("count_before").cast("bigint"),
        (F.col("count_now") - F.col("count_before")).cast("bigint").alias("net_change"),
    )


def age_band_trend(pub: DataFrame, bands: Sequence = BANDS) -> DataFrame:
    """Population of each life-stage band in every month (three rows per date)."""
    cols = band_columns(bands)
    sums = pub.groupBy("date").agg(*[F.sum(c).alias(name) for name, c in cols.items()])
    return sums.select(
        "date",
        F.inline(F.array(*[
            F.struct(F.lit(label).alias("age_group"), F.col(short).cast("bigint").alias("population"))
            for label, short, _, _ in bands
        ])),
    )


def fastest_growing_regions(pub: DataFrame, top: int = 10, n: int = 12) -> DataFrame:
    """Regions with the largest percent growth across their ``n`` newest months."""
    trend = last_12_by_region(pub, n)
    per_region = trend.groupBy("region").agg(
        F.count(F.lit(1)).alias("n_dates"),
        F.min("date").alias("oldest_date"),
        F.max("date").alias("newest_date"),
        F.min_by("monthly_total", "date").alias("oldest_total"),
        F.max_by("monthly_total", "date").alias("newest_total"),
    ).where((F.col("n_dates") >= 2) & (F.col("oldest_total") != 0))
    growth = per_region.select(
        "region", "oldest_date", "newest_date",
        ratio_half_up(F.col("newest_total") - F.col("oldest_total"), F.col("oldest_total"), 2,
                      factor=100).alias("growth_pct"),
    )
    best = growth.orderBy(F.col("growth_pct").desc(), F.col("region")).limit(top)
    w = Window.orderBy(F.col("growth_pct").desc(), F.col("region"))
    return best.select(F.row_number().over(w).cast("int").alias("rank"),
                       "region", "oldest_date", "newest_date", "growth_pct")


def forecast_next_month_by_region(pub: DataFrame, n: int = 12, min_points: int = 3) -> DataFrame:
    """Straight-line fit of each region's recent totals, projected one month ahead.

    x counts months since 2011-01, y is the monthly total; ordinary least
    squares over the region's ``n`` newest observed months.
    """
    trend = last_12_by_region(pub, n).withColumn("x", month_index("date").cast("double"))
    y = F.col("monthly_total").cast("double")
    fit = trend.groupBy("region").agg(
        F.count(F.lit(1)).cast("int").alias("n_points"),
        F.regr_slope(y, F.col("x")).alias("slope"),
        F.regr_intercept(y, F.col("x")).alias("intercept"),
        F.max("date").alias("newest_date"),
    ).where(F.col("n_points") >= min_points)
    return fit.select(
        "region", "n_points", "slope",
        F.last_day(F.add_months("newest_date", 1)).alias("forecast_date"),
        (F.col("intercept") + F.col("slope") * (month_index("newest_date").cast("double") + 1.0))
        .alias("forecast"),
    )
