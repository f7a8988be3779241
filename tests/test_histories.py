"""Versioned and completed histories on a few rows worked out by hand."""

import datetime as dt

from popframe.operators import completeness, files
from popframe.plans import census, loads

DAY = [dt.datetime(2025, 1, d) for d in range(1, 8)]
MONTH = [dt.date(2025, 1, 31), dt.date(2025, 2, 28), dt.date(2025, 3, 31), dt.date(2025, 5, 31)]


def test_versions_follow_changes_of_the_counts(spark):
    """Counts 1, 1, 2, 1 make three versions; of two files that landed together the greater name counts."""
    rows = [(DAY[0], "a", [1]), (DAY[1], "b", [1]), (DAY[2], "d", [2]), (DAY[2], "c", [9]), (DAY[4], "e", [1])]
    cands = spark.createDataFrame(
        [(MONTH[0], "桃園區", "男", at, name, 2, 1, counts) for at, name, counts in rows] + [(MONTH[1], "桃園區", "男", DAY[3], "f", 2, 1, [0])],
        "date date, region string, gender string, landed_at timestamp, file_name string, line_no int, source_id long, counts array<long>")
    got = files.delivered_versions(cands).orderBy("date", "version").collect()
    assert [(r.date, r.version, r.valid_from, r.valid_to, r.counts) for r in got] == [
        (MONTH[0], 1, DAY[0], DAY[2], [1]), (MONTH[0], 2, DAY[2], DAY[4], [2]), (MONTH[0], 3, DAY[4], None, [1]), (MONTH[1], 1, DAY[3], None, [0])]


def test_series_are_filled_between_their_ends(spark):
    """April is nobody's month; the second series starts in February and lacks March."""
    rows = [(date, "桃園區", "男", [10, 0]) for date in MONTH] + [(MONTH[1], "桃園區", "女", [1, -3]), (MONTH[3], "桃園區", "女", [4, -4])]
    filled = completeness.fill_between(spark.createDataFrame(rows, "date date, region string, gender string, counts array<long>"))
    assert filled.count() == 7
    assert [(r.date, r.gender, r.counts) for r in filled.where("filled").collect()] == [(MONTH[2], "女", [3, -4])]


def test_every_past_state_can_be_reproduced(spark, sf001):
    versions = census.versioned_history(spark, sf001).cache()
    newest = files.newest_delivery(files.candidates(census.cleaned_wide(spark, sf001)))
    current = versions.where("valid_to IS NULL").select("date", "region", "gender", "counts")
    assert current.count() == newest.count() and current.exceptAll(newest.select(current.columns)).isEmpty()
    assert versions.where("valid_to <= valid_from").isEmpty()


def test_trusted_history_has_no_holes(spark, sf001):
    history = loads.trusted_history(spark, sf001)
    assert history.columns == ["date", "region", "gender", "counts", "n_replaced", "filled"]
    assert history.count() == history.select("date", "region", "gender").distinct().count()
    assert history.where("date = DATE'2021-06-30' OR gender NOT IN ('男', '女') OR filled AND n_replaced > 0").isEmpty()
    everyone = {r[0] for r in history.select("date").distinct().collect()}
    spans = history.groupBy("region", "gender").agg({"date": "collect_list"}).collect()
    assert all(set(dates) == {d for d in everyone if min(dates) <= d <= max(dates)} for *_, dates in spans)
