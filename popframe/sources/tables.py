"""Readers for the stored Parquet tables.

Every table lives at ``<table_dir>/<name>.parquet``.  Readers return lazy
DataFrames, so column pruning and filter push-down reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from popframe.session import tune


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{table_dir.rstrip('/')}/{name}.parquet")


def published_population(spark: SparkSession, table_dir: str) -> DataFrame:
    """The keyed wide table: date, region, gender, age_0 .. age_100."""
    tune(spark)
    return read_table(spark, table_dir, "published_population")


def census_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Landed monthly CSV files, one row per physical line."""
    return read_table(spark, table_dir, "census_lines")


def portal_pages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Crawls of the catalogue pages that list the published files."""
    return read_table(spark, table_dir, "portal_pages")


def download_log(spark: SparkSession, table_dir: str) -> DataFrame:
    """HTTP requests for download links, with response headers."""
    return read_table(spark, table_dir, "download_log")
