"""Selector lists and table profiles of the published table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from popframe.schema import AGE_COLUMNS, FEMALE, MALE


def distinct_values(pub: DataFrame, column: str) -> DataFrame:
    """Every distinct value of ``column`` over all months, compared exactly.

    Display order (descending code point) is the caller's ``orderBy``; the
    set itself is what the selector needs.
    """
    return pub.select(column).distinct()


def distinct_dates(pub: DataFrame) -> DataFrame:
    """Every month present, newest first, with a gap-free ordinal."""
    dates = pub.select("date").distinct()
    w = Window.orderBy(F.col("date").desc())
    return dates.withColumn("ordinal", F.row_number().over(w).cast("int"))


def published_null_profile(pub: DataFrame) -> DataFrame:
    """Number of rows and of NULL values for each age column."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [F.expr(f"count_if(`{c}` IS NULL) AS `{c}`") for c in AGE_COLUMNS]
    one = pub.agg(*aggs)
    pairs = ", ".join(
        f"named_struct('column', '{c}', 'n_rows', cast(n_rows AS bigint), 'n_null', cast(`{c}` AS bigint))"
        for c in AGE_COLUMNS)
    return one.select(F.expr(f"inline(array({pairs}))"))


def month_coverage(pub: DataFrame) -> DataFrame:
    """Per month: regions, rows, and regions lacking a 男 or a 女 row."""
    g = F.col("gender")
    per_region = pub.groupBy("date", "region").agg(
        F.count(F.lit(1)).alias("n"),
        F.max((g == F.lit(MALE)).cast("int")).alias("has_m"),
        F.max((g == F.lit(FEMALE)).cast("int")).alias("has_f"),
    )
    return per_region.groupBy("date").agg(
        F.count(F.lit(1)).cast("int").alias("n_regions"),
        F.sum("n").cast("int").alias("n_rows"),
        F.count_if((F.col("has_m") == 0) | (F.col("has_f") == 0)).cast("int").alias("n_incomplete"),
    )
