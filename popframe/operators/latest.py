"""Latest-month reports over the wide published table.

"Latest" is the greatest date of the whole table (M).  It is applied as an
uncorrelated scalar subquery, so the scan can skip every other month, and a
region or gender absent from M returns nothing.  Each report aggregates M's
rows per group first; the small per-group result is then reshaped.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from popframe.functions.numbers import ratio_half_up, rounded_int_ratio
from popframe.operators.wide import (
    age_group_label,
    age_sums_by,
    ages_array,
    band_columns,
    bands_cover_all_ages,
    explode_ages,
    row_total,
)
from popframe.schema import AGES, BANDS, FEMALE, MALE


def newest_month(pub: DataFrame) -> DataFrame:
    """One row holding M, the newest date; no rows for an empty table."""
    return pub.agg(F.max("date").alias("date")).where(F.col("date").isNotNull())


def latest_rows(pub: DataFrame) -> DataFrame:
    """Rows dated M (``date = (SELECT max(date) …)``)."""
    m = pub.select(F.max("date")).scalar()
    return pub.where(F.col("date") == m)


def latest_snapshot(pub: DataFrame) -> DataFrame:
    """Every stored row of the newest month, wide."""
    return latest_rows(pub)


def latest_for_gender(pub: DataFrame, gender: str) -> DataFrame:
    """Newest month's rows of one gender; M is taken over the whole table."""
    return latest_rows(pub).where(F.col("gender") == F.lit(gender))


def latest_for_region(pub: DataFrame, region: str) -> DataFrame:
    """Newest month's rows of one region; M is taken over the whole table."""
    return latest_rows(pub).where(F.col("region") == F.lit(region))


def row_total_population(pub: DataFrame) -> DataFrame:
    """Total of every stored row (all months), NULL counts as 0."""
    return pub.select("date", "region", "gender", row_total().alias("total_population"))


def age_band_counts(pub: DataFrame, bands: Sequence = BANDS) -> DataFrame:
    """Band sums and total of every stored row."""
    cols = band_columns(bands)
    out = pub.select("date", "region", "gender", *[c.alias(name) for name, c in cols.items()])
    if bands_cover_all_ages(bands):
        total = sum((F.col(name) for name in cols), F.lit(0).cast("bigint"))
        return out.withColumn("all", total)
    return out.withColumn("all", row_total())


def region_totals(pub: DataFrame) -> DataFrame:
    """Newest month's total population per region."""
    return (latest_rows(pub)
            .groupBy("region")
            .agg(F.sum(row_total()).alias("total_population")))


def age_profile_by(pub: DataFrame, key: str) -> DataFrame:
    """Newest month's per-age sums per value of ``key`` (wide, NULL as 0)."""
    return age_sums_by(latest_rows(pub), [key])


def age_curve_by_gender(pub: DataFrame) -> DataFrame:
    """Newest month's population per gender and single age, with its band label."""
    profile = age_profile_by(pub, "gender")
    return (explode_ages(profile, ["gender"])
            .withColumn("age_group", age_group_label(F.col("age")))
            .select("gender", "age", "age_group", F.col("population").cast("bigint")))


def latest_band_sums(pub: DataFrame, bands: Sequence = BANDS) -> DataFrame:
    """Per region of M: child, adult, elder and all, summed over its M rows."""
    cols = band_columns(bands)
    aggs = [F.sum(c).alias(name) for name, c in cols.items()]
    if bands_cover_all_ages(bands):
        sums = latest_rows(pub).groupBy("region").agg(*aggs)
        return sums.withColumn("all", sum((F.col(name) for name in cols), F.lit(0).cast("bigint")))
    return latest_rows(pub).groupBy("region").agg(*aggs, F.sum(row_total()).alias("all"))


def _rate_scaled(band: str) -> F.Column:
    # band * 100 / all rounded half up to 5 decimals, times 10^5, exact.
    return rounded_int_ratio(F.col(band) * F.lit(100), F.col("all"), 5)


def age_band_rates(pub: DataFrame, bands: Sequence = BANDS) -> DataFrame:
    """Newest month's percentage of each region's population in each band."""
    sums = latest_band_sums(pub, bands)
    return sums.select(
        "region",
        *[ratio_half_up(F.col(short), F.col("all"), 5, factor=100).alias(f"{short}_rate")
          for _, short, _, _ in bands],
    )


def age_structure_shares(pub: DataFrame, bands: Sequence = BANDS) -> DataFrame:
    """Flagship report: each region's band rate as a share of all regions' rates.

    rate is the 5-decimal band rate of age_band_rates; for each band,
    percentage = rate * 100 / (sum of the band's rates over M's regions),
    rounded half up to 2 decimals.  Region size is ignored, so each band's
    percentages add up to about 100.  ``ordinal`` is the display order:
    bands in life-stage order, then percentage descending with NULL last,
    then region.
    """
    sums = latest_band_sums(pub, bands)
    labels = [label for label, _, _, _ in bands]
    long = sums.select(
        "region",
        F.explode(F.array(*[
            F.struct(F.lit(label).alias("age_group"), _rate_scaled(short).alias("rate"))
            for label, short, _, _ in bands
        ])).alias("b"),
    ).select(F.col("b.age_group").alias("age_group"), "region", F.col("b.rate").alias("rate"))
    # Three rows (one per band): a proven size bound, so broadcasting is safe.
    band_sums = long.groupBy("age_group").agg(F.sum("rate").alias("rate_sum"))
    shares = long.join(F.broadcast(band_sums), "age_group", "left").select(
        "age_group", "region",
        (rounded_int_ratio(F.col("rate") * F.lit(100), F.col("rate_sum"), 2).cast("double")
         / F.lit(100.0)).alias("percentage"),
    )
    order = F.array_position(F.array(*[F.lit(x) for x in labels]), F.col("age_group"))
    w = Window.orderBy(order, F.col("percentage").desc_nulls_last(), F.col("region"))
    return shares.withColumn("ordinal", F.row_number().over(w).cast("int"))


def sex_ratio_by_region(pub: DataFrame) -> DataFrame:
    """Newest month's males per hundred females per region."""
    g = F.col("gender")
    sums = latest_rows(pub).groupBy("region").agg(
        F.sum(F.when(g == F.lit(MALE), row_total()).otherwise(F.lit(0))).alias("male"),
        F.sum(F.when(g == F.lit(FEMALE), row_total()).otherwise(F.lit(0))).alias("female"),
    )
    return sums.select(
        "region", F.col("male").cast("bigint"), F.col("female").cast("bigint"),
        ratio_half_up(F.col("male"), F.col("female"), 2, factor=100).alias("sex_ratio"),
    )


def aging_index_by_region(pub: DataFrame) -> DataFrame:
    """Newest month's elderly per hundred children per region."""
    sums = latest_band_sums(pub)
    return sums.select(
        "region", F.col("child").cast("bigint"), F.col("elder").cast("bigint"),
        ratio_half_up(F.col("elder"), F.col("child"), 2, factor=100).alias("aging_index"),
    )


def dependency_ratio_by_region(pub: DataFrame) -> DataFrame:
    """Newest month's children and elderly per hundred working-age people per region."""
    sums = latest_band_sums(pub)
    return sums.select(
        "region", F.col("child").cast("bigint"), F.col("adult").cast("bigint"),
        F.col("elder").cast("bigint"),
        ratio_half_up(F.col("child") + F.col("elder"), F.col("adult"), 2, factor=100)
        .alias("dependency_ratio"),
    )


def median_age_from_counts(counts: F.Column, total: F.Column) -> F.Column:
    """Smallest age a with 2 * (c(0) + … + c(a)) >= T; NULL when T <= 0.

    ``counts`` is the ARRAY<BIGINT> of per-age counts (index = age).
    """
    cum = F.transform(
        counts,
        lambda _, i: F.aggregate(F.slice(counts, 1, i + 1), F.lit(0).cast("bigint"),
                                 lambda acc, y: acc + y),
    )
    hit = F.array_position(F.transform(cum, lambda c: c * 2 >= total), True)
    return F.when(total > 0, (hit - 1).cast("int"))


def median_age_by_region(pub: DataFrame) -> DataFrame:
    """Newest month's median single age of each region's population."""
    profile = age_profile_by(pub, "region")
    counts = ages_array()
    total = F.aggregate(counts, F.lit(0).cast("bigint"), lambda a, y: a + y)
    return profile.select(
        "region",
        total.alias("total_population"),
        median_age_from_counts(counts, total).alias("median_age"),
    )


def gender_gap_by_age(pub: DataFrame) -> DataFrame:
    """Newest month's male and female population at each age, and the gap.

    The per-gender age sums (one small row per gender) are aggregated
    first; other gender values are ignored.  101 rows whenever M exists.
    """
    profile = age_profile_by(pub, "gender").where(F.col("gender").isin(MALE, FEMALE))
    long = explode_ages(profile, ["gender"])
    per_age = long.groupBy("age").agg(
        F.sum(F.when(F.col("gender") == F.lit(MALE), F.col("population")).otherwise(F.lit(0))).alias("male"),
        F.sum(F.when(F.col("gender") == F.lit(FEMALE), F.col("population")).otherwise(F.lit(0))).alias("female"),
    )
    # Ages come from the newest month's rows; with M present but no 男 or 女
    # rows, every age still appears with zeros.
    ages = newest_month(pub).select(F.explode(F.sequence(F.lit(AGES[0]), F.lit(AGES[-1]))).alias("age"))
    full = ages.join(per_age, "age", "left")
    return full.select(
        F.col("age").cast("int"),
        F.coalesce(F.col("male"), F.lit(0)).cast("bigint").alias("male"),
        F.coalesce(F.col("female"), F.lit(0)).cast("bigint").alias("female"),
        (F.coalesce(F.col("male"), F.lit(0)) - F.coalesce(F.col("female"), F.lit(0))).cast("bigint").alias("gap"),
    )


def region_rank_latest(pub: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` most populous regions of the newest month, ranked 1, 2, …"""
    totals = region_totals(pub)
    best = totals.orderBy(F.col("total_population").desc(), F.col("region")).limit(top)
    w = Window.orderBy(F.col("total_population").desc(), F.col("region"))
    return best.select(
        F.row_number().over(w).cast("int").alias("rank"), "region",
        F.col("total_population").cast("bigint"),
    )
