"""Catalogue pages and download responses: what was published, fetched, landed.

A catalogue page lists its published files as JSON-LD ``contentUrl``
values, oldest first, so the last link of a crawl is the newest file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from popframe.functions.links import (
    disposition_file_name,
    extract_content_urls,
    unescape_slashes,
)


def resource_links(pages: DataFrame) -> DataFrame:
    """Every link of every crawl, numbered 1, 2, … in page order, as written."""
    return pages.select(
        "page_id", "dataset_id",
        F.posexplode(extract_content_urls("html")).alias("pos", "link"),
    ).select("page_id", "dataset_id", (F.col("pos") + 1).cast("int").alias("pos"), "link")


def newest_links(pages: DataFrame) -> DataFrame:
    """Each crawl with its newest (last) link, unescaped; NULL without links."""
    last = F.try_element_at(extract_content_urls("html"), F.lit(-1))
    return pages.select("page_id", "dataset_id", "url", "fetched_at",
                        unescape_slashes(last).alias("newest_link"))


def announced_names(log: DataFrame) -> DataFrame:
    """Per link, the file name of its latest successful response.

    Latest is the greatest requested_at; ties take the least decoded name.
    Two small grouped aggregations, so the choice is deterministic.
    """
    ok = log.where(F.col("status") == 200).select(
        "url", "requested_at", disposition_file_name("content_disposition").alias("name"))
    per_time = ok.groupBy("url", "requested_at").agg(F.min("name").alias("name"))
    return per_time.groupBy("url").agg(F.max_by("name", "requested_at").alias("file_name"))


def download_manifest(pages: DataFrame, log: DataFrame) -> DataFrame:
    """Every crawl with its newest link and the file name its download announced."""
    newest = newest_links(pages)
    names = announced_names(log)
    j = newest.join(names, newest["newest_link"] == names["url"], "left")
    return j.select("page_id", "dataset_id", "fetched_at", "newest_link", "file_name")


def download_failures(log: DataFrame) -> DataFrame:
    """Links none of whose requests succeeded, with attempts and last status.

    Of requests at the same time the greatest status counts; a missing status
    ranks lowest and stays NULL.
    """
    last = F.struct("requested_at", F.coalesce("status", F.lit(-1)).alias("status"))
    per = log.groupBy("url").agg(
        F.count(F.lit(1)).cast("int").alias("n_attempts"),
        F.count_if(F.col("status") == 200).alias("n_ok"),
        F.max(last).alias("last"),
    )
    return per.where(F.col("n_ok") == 0).select(
        "url", "n_attempts", F.nullif(F.col("last.status"), F.lit(-1)).cast("int").alias("last_status"),
        F.col("last.requested_at").alias("last_requested_at"))


def page_link_changes(pages: DataFrame) -> DataFrame:
    """Crawls at which a page's newest link differs from its previous crawl's."""
    newest = newest_links(pages).where(F.col("newest_link").isNotNull())
    w = Window.partitionBy("url").orderBy("fetched_at", "page_id")
    t = newest.withColumn("previous_link", F.lag("newest_link").over(w))
    return (t.where(F.col("previous_link").isNotNull() & (F.col("previous_link") != F.col("newest_link")))
            .select("url", "page_id", "fetched_at", "previous_link", "newest_link"))


def latest_crawls(pages: DataFrame) -> DataFrame:
    """Each page url's latest crawl (greatest fetched_at, ties: greater page_id).

    The choice is an aggregate over the small (url, fetched_at, page_id)
    columns, partially aggregated before the shuffle, so a page crawled
    very often costs one candidate per task; only the chosen crawls' HTML
    is then read, through a semi-join on page_id.
    """
    chosen = (pages.groupBy("url")
              .agg(F.max(F.struct("fetched_at", "page_id")).alias("m"))
              .select(F.col("m.page_id").alias("page_id")))
    return pages.join(chosen, "page_id", "left_semi")


def pending_downloads(pages: DataFrame, log: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Links of each page's latest crawl whose file has not landed yet.

    ``landed_files`` holds (source_id, file_name) of the landed files.  A
    link has landed when one of its successful responses announced a file
    name that landed under the page's dataset.
    """
    latest = latest_crawls(pages)
    links = latest.select(
        "url", "page_id", "dataset_id",
        F.posexplode(extract_content_urls("html")).alias("pos", "raw"),
    ).select("url", "page_id", "dataset_id", (F.col("pos") + 1).cast("int").alias("pos"),
             unescape_slashes("raw").alias("link"))
    ok = log.where(F.col("status") == 200).select(
        F.col("url").alias("link"), disposition_file_name("content_disposition").alias("file_name"))
    # Datasets may use the same file names, so name and dataset are matched together.
    landed = (links.select("link", "dataset_id").distinct().join(ok, "link")
              .join(landed_files.withColumnRenamed("source_id", "dataset_id"), ["dataset_id", "file_name"], "left_semi")
              .select("link", "dataset_id"))
    succeeded = ok.select("link").distinct().withColumn("has_success", F.lit(True))
    pending = links.join(landed, ["link", "dataset_id"], "left_anti")
    return (pending.join(succeeded, "link", "left")
            .select("url", "page_id", "dataset_id", "pos", "link",
                    F.coalesce(F.col("has_success"), F.lit(False)).alias("has_success")))


def file_downloads(pages: DataFrame, log: DataFrame) -> DataFrame:
    """Successful downloads of files that a dataset's pages link to: source_id, file_name, link, downloaded_at."""
    links = pages.select(
        F.col("dataset_id").alias("source_id"), F.explode(extract_content_urls("html")).alias("raw"),
    ).select("source_id", unescape_slashes("raw").alias("link")).distinct()
    ok = log.where(F.col("status") == 200).select(
        F.col("url").alias("link"), F.col("requested_at").alias("downloaded_at"),
        disposition_file_name("content_disposition").alias("file_name"))
    return links.join(ok, "link").select("source_id", "file_name", "link", "downloaded_at")
