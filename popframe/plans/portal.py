"""Jobs over crawled catalogue pages and the download log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from popframe.operators import portal as ops
from popframe.sources.tables import census_lines, download_log, portal_pages


def extract_resource_links(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every download link on every crawled catalogue page, in page order."""
    return ops.resource_links(portal_pages(spark, table_dir))


def download_manifest(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each crawl's newest link and the file name its download announced."""
    return ops.download_manifest(portal_pages(spark, table_dir), download_log(spark, table_dir))


def download_failures(spark: SparkSession, table_dir: str) -> DataFrame:
    """Links that never returned a successful response."""
    return ops.download_failures(download_log(spark, table_dir))


def page_link_changes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Crawls at which a page's newest link changed (a new file was published)."""
    return ops.page_link_changes(portal_pages(spark, table_dir))


def pending_downloads(spark: SparkSession, table_dir: str) -> DataFrame:
    """Links of each page's latest crawl whose file has not landed yet."""
    landed = census_lines(spark, table_dir).select("source_id", "file_name").distinct()
    return ops.pending_downloads(portal_pages(spark, table_dir), download_log(spark, table_dir), landed)
