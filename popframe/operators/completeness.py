"""Month-level completeness of the published table.

Two repairs for known publication problems: dropping months known to be
unusable (leaving absent months as gaps, never as zeros), and completing
each observed month's region x gender grid with explicit, flagged rows.
"""

from __future__ import annotations

import datetime as dt
from typing import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from popframe.schema import AGE_COLUMNS, FEMALE, KEY, MALE, ROC_YEAR_OFFSET


# ROC months whose publication is known to be wrong.
UNUSABLE_MONTHS = ("11006",)


def exclude_months(df: DataFrame, months: Iterable[dt.date]) -> DataFrame:
    """Drop the rows of the given month-end dates (unusable publications).

    An absent month stays absent: trends skip it instead of showing zero.
    The filter is a literal IN list, pushed into the Parquet scan.
    """
    months = list(months)
    if not months:
        return df
    return df.where(~F.col("date").isin(months))


def roc_months(months: Iterable[str]) -> list[dt.date]:
    """Month ends of ROC months written YYYMM."""
    starts = [dt.date(int(m[:-2]) + ROC_YEAR_OFFSET, int(m[-2:]), 1) for m in months]
    return [(s + dt.timedelta(days=31)).replace(day=1) - dt.timedelta(days=1) for s in starts]


def fill_missing_rows(pub: DataFrame, genders: Iterable[str] = (MALE, FEMALE)) -> DataFrame:
    """Complete every region's months with a row for each gender.

    A region's months are those between its first and its last one in which
    any region was published; months that nobody published stay gaps.
    Missing rows get zero counts and ``imputed = true``; stored rows are
    kept unchanged with ``imputed = false``.  Only keys are joined, so the
    wide payload is never shuffled.
    """
    genders = list(genders)
    published = pub.select("date").distinct()
    spans = pub.groupBy("region").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    months = spans.select("region", F.explode(F.expr(
        "transform(sequence(trunc(first, 'MM'), trunc(last, 'MM'), interval 1 month), m -> last_day(m))")).alias("date"))
    grid = (months.join(published, "date", "left_semi").unionByName(pub.select("region", "date")).distinct()
            .select("date", "region", F.explode(F.array(*[F.lit(g) for g in genders])).alias("gender")))
    missing = grid.join(pub.select(*KEY), list(KEY), "left_anti")
    zero = F.lit(0).cast(pub.schema[AGE_COLUMNS[0]].dataType)
    imputed = missing.select(*KEY, *[zero.alias(c) for c in AGE_COLUMNS], F.lit(True).alias("imputed"))
    stored = pub.select(*KEY, *AGE_COLUMNS, F.lit(False).alias("imputed"))
    return stored.unionByName(imputed)


def fill_between(rows: DataFrame) -> DataFrame:
    """Series (region, gender) completed with every date between their first and last that others have.

    An added row's counts are the means, age by age, of the series' nearest
    earlier and later rows, halves rounded away from zero.  ``filled`` marks it;
    its other columns are those of the earlier row.  Dates nobody has stay
    gaps.  Only the list of months is collected.
    """
    series = Window.partitionBy("region", "gender").orderBy("date")
    dates = F.array(*(F.lit(r["date"]) for r in rows.select("date").distinct().collect())).cast("array<date>")
    around = rows.withColumn("next_date", F.lead("date").over(series)).withColumn("next_counts", F.lead("counts").over(series))
    means = F.zip_with("counts", "next_counts", lambda a, b: F.round((a + b) / 2).cast("bigint"))
    absent = F.filter(dates, lambda date: (date > F.col("date")) & (date < F.col("next_date")))
    added = around.withColumn("counts", means).withColumn("date", F.explode(absent)).drop("next_date", "next_counts")
    return rows.withColumn("filled", F.lit(False)).unionByName(added.withColumn("filled", F.lit(True)))
