"""Download-log rules on a few made-up requests."""

import datetime as dt

from popframe.operators.portal import download_failures
from popframe.plans import portal

T1 = dt.datetime(2025, 6, 5, 17, 6, 40, 969260)
T2 = dt.datetime(2025, 6, 6, 1, 2, 3, 4)


def test_download_failures_last_status_and_ties(spark):
    # Made-up request log: link a fails twice (tie at T2 between 404 and 503),
    # link b succeeds once after a failure, link c has one failure.
    log = spark.createDataFrame([
        ("https://x.test/a", T1, 500), ("https://x.test/a", T2, 404), ("https://x.test/a", T2, 503),
        ("https://x.test/b", T1, 502), ("https://x.test/b", T2, 200),
        ("https://x.test/c", T1, 404),
    ], "url string, requested_at timestamp, status int")
    got = {r.url: (r.n_attempts, r.last_status, r.last_requested_at) for r in download_failures(log).collect()}
    assert got == {"https://x.test/a": (3, 503, T2), "https://x.test/c": (1, 404, T1)}


def test_links_names_and_changes_of_crawled_pages(spark, tmp_path):
    # Made-up pages: an escaped link, a page without links, and one whose newest link changes at the third crawl.
    page = lambda *links: "<html>" + ", ".join(f'{{"contentUrl":"{link}"}}' for link in links) + '<a href="https://x.test/z">'
    spark.createDataFrame([
        (1, 7, "https://x.test/p", T1, page(r"https:\/\/x.test\/a", r"https:\/\/x.test\/b")),
        (2, 7, "https://x.test/p", T2, page("https://x.test/a", "https://x.test/b")),
        (3, 7, "https://x.test/p", T2, page("https://x.test/b", "https://x.test/c")),
        (4, 8, "https://x.test/q", T1, "<html>Not found"),
    ], "page_id long, dataset_id long, url string, fetched_at timestamp, html string").write.parquet(str(tmp_path / "portal_pages.parquet"))
    named = "attachment; filename*=UTF-8''"
    spark.createDataFrame([
        ("https://x.test/b", T1, 200, f"{named}old.csv"), ("https://x.test/b", T2, 200, f"{named}11408%20a+%E7%94%B7.csv"),
        ("https://x.test/c", T1, 404, None),
    ], "url string, requested_at timestamp, status int, content_disposition string").write.parquet(str(tmp_path / "download_log.parquet"))

    links = portal.extract_resource_links(spark, str(tmp_path)).select("page_id", "pos", "link").orderBy("page_id", "pos").collect()
    assert [tuple(r) for r in links] == [
        (1, 1, r"https:\/\/x.test\/a"), (1, 2, r"https:\/\/x.test\/b"), (2, 1, "https://x.test/a"), (2, 2, "https://x.test/b"),
        (3, 1, "https://x.test/b"), (3, 2, "https://x.test/c")]
    manifest = portal.download_manifest(spark, str(tmp_path)).orderBy("page_id").collect()
    assert [(r.page_id, r.newest_link, r.file_name) for r in manifest] == [
        (1, "https://x.test/b", "11408 a+男.csv"), (2, "https://x.test/b", "11408 a+男.csv"), (3, "https://x.test/c", None), (4, None, None)]
    changes = portal.page_link_changes(spark, str(tmp_path)).collect()
    assert [(r.page_id, r.previous_link, r.newest_link) for r in changes] == [(3, "https://x.test/b", "https://x.test/c")]
