"""A tiny published table worked out by hand.

July is missing, 大溪區 has no population and 八德區 is absent from the
newest month; the listed ages cover every band boundary.  Unlisted ages
are NULL.
"""

import datetime as dt

import pytest

from popframe.plans import reports
from popframe.schema import AGE_COLUMNS

AUG, JUN = dt.date(2025, 8, 31), dt.date(2025, 6, 30)
ROWS = [
    (AUG, "桃園區", "男", {0: 10, 14: 10, 15: 20, 65: 10}),
    (AUG, "桃園區", "女", {0: 10, 64: 30, 100: 10}),
    (AUG, "復興區", "男", {14: 1, 15: 3}),
    (AUG, "復興區", "女", {64: 3, 65: 3}),
    (AUG, "大溪區", "男", {0: 0}),
    (JUN, "桃園區", "男", {0: 90}),
    (JUN, "八德區", "女", {15: 7}),
]


@pytest.fixture(scope="module")
def golden_dir(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("golden")
    schema = "date date, region string, gender string, " + ", ".join(f"{c} int" for c in AGE_COLUMNS)
    data = [(d, r, g, *[ages.get(a) for a in range(101)]) for d, r, g, ages in ROWS]
    spark.createDataFrame(data, schema).write.parquet(str(path / "published_population.parquet"))
    return str(path)


def test_age_structure_shares(spark, golden_dir):
    rows = reports.age_structure_shares(spark, golden_dir).orderBy("ordinal").collect()
    assert [(r.age_group, r.region, r.percentage, r.ordinal) for r in rows] == [
        ("幼年期", "桃園區", 75.0, 1), ("幼年期", "復興區", 25.0, 2), ("幼年期", "大溪區", None, 3),
        ("青壯年期", "復興區", 54.55, 4), ("青壯年期", "桃園區", 45.45, 5), ("青壯年期", "大溪區", None, 6),
        ("老年期", "復興區", 60.0, 7), ("老年期", "桃園區", 40.0, 8), ("老年期", "大溪區", None, 9),
    ]


def test_age_band_rates(spark, golden_dir):
    got = {r.region: (r.child_rate, r.adult_rate, r.elder_rate)
           for r in reports.age_band_rates(spark, golden_dir).collect()}
    assert got == {"桃園區": (30.0, 50.0, 20.0), "復興區": (10.0, 60.0, 30.0), "大溪區": (None, None, None)}


def test_latest_snapshot_and_selectors(spark, golden_dir):
    assert reports.latest_snapshot(spark, golden_dir).count() == 5
    regions = [r[0] for r in reports.distinct_regions(spark, golden_dir).orderBy("region", ascending=False).collect()]
    assert regions == ["桃園區", "復興區", "大溪區", "八德區"]
    assert reports.newest_month(spark, golden_dir).collect()[0][0] == AUG


def test_trends(spark, golden_dir):
    from popframe.operators import trends
    from popframe.sources.tables import published_population

    pub = published_population(spark, golden_dir)
    w1 = {(r.region, r.date): r.monthly_total for r in trends.last_12_by_region(pub, n=1).collect()}
    assert w1 == {("桃園區", AUG): 100, ("復興區", AUG): 10, ("大溪區", AUG): 0, ("八德區", JUN): 7}
    w2 = {(r.gender, r.date): r.monthly_total for r in trends.last_12_by_gender(pub).collect()}
    assert w2 == {("女", AUG): 56, ("女", JUN): 7, ("男", AUG): 54, ("男", JUN): 90}
    w3 = [(r.date, r.monthly_total) for r in trends.last_12_overall(pub, n=2).orderBy("date").collect()]
    assert w3 == [(JUN, 97), (AUG, 110)]
    bounds = reports.trend_date_bounds(spark, golden_dir).first()
    assert (bounds.oldest_date, bounds.latest_date) == (JUN, AUG)


def test_region_month_pivot(spark, golden_dir):
    df = reports.region_month_pivot(spark, golden_dir)
    assert df.columns == ["區域名", "2025-06", "2025-08"]
    assert [tuple(r) for r in df.collect()] == [
        ("八德區", 7, None), ("大溪區", None, 0), ("復興區", None, 10), ("桃園區", 90, 100)]


def test_region_absent_from_newest_month_has_no_rows(spark, golden_dir):
    from popframe.operators import latest
    from popframe.sources.tables import published_population

    pub = published_population(spark, golden_dir)
    assert latest.latest_for_region(pub, "八德區").count() == 0
    assert latest.latest_for_gender(pub, "女").count() == 2


def test_region_trend_series_oldest_first(spark, golden_dir):
    rows = reports.region_trend_series(spark, golden_dir, "桃園區").collect()
    assert [(r.date, r.monthly_total, r.ordinal) for r in rows] == [(JUN, 90, 1), (AUG, 100, 2)]
    assert reports.region_trend_series(spark, golden_dir, "不存在區").count() == 0


def test_empty_table(spark, tmp_path):
    schema = "date date, region string, gender string, " + ", ".join(f"{c} int" for c in AGE_COLUMNS)
    spark.createDataFrame([], schema).write.parquet(str(tmp_path / "published_population.parquet"))
    d = str(tmp_path)
    assert reports.newest_month(spark, d).count() == 0
    assert reports.gender_gap_by_age(spark, d).count() == 0
    assert reports.age_structure_shares(spark, d).count() == 0
    assert [tuple(r) for r in reports.trend_date_bounds(spark, d).collect()] == [(None, None)]


def by(df, *keys):
    """Rows as {key: the other columns}."""
    rest = [c for c in df.columns if c not in keys]
    return {(r[keys[0]] if len(keys) == 1 else tuple(r[k] for k in keys)): tuple(r[c] for c in rest) for r in df.collect()}


def counted(df, key):
    """Wide age profiles as {key: {age: count}}, zeros left out."""
    return {r[key]: {a: r[c] for a, c in enumerate(AGE_COLUMNS) if r[c]} for r in df.collect()}


def test_row_totals_and_bands(spark, golden_dir):
    assert by(reports.row_total_population(spark, golden_dir), "date", "region", "gender") == {
        (AUG, "桃園區", "男"): (50,), (AUG, "桃園區", "女"): (50,), (AUG, "復興區", "男"): (4,), (AUG, "復興區", "女"): (6,),
        (AUG, "大溪區", "男"): (0,), (JUN, "桃園區", "男"): (90,), (JUN, "八德區", "女"): (7,)}
    bands = reports.age_band_counts(spark, golden_dir).select("date", "region", "gender", "child", "adult", "elder", "all")
    assert by(bands, "date", "region", "gender") == {
        (AUG, "桃園區", "男"): (20, 20, 10, 50), (AUG, "桃園區", "女"): (10, 30, 10, 50), (AUG, "復興區", "男"): (1, 3, 0, 4),
        (AUG, "復興區", "女"): (0, 3, 3, 6), (AUG, "大溪區", "男"): (0, 0, 0, 0), (JUN, "桃園區", "男"): (90, 0, 0, 90),
        (JUN, "八德區", "女"): (0, 7, 0, 7)}


def test_age_profiles(spark, golden_dir):
    assert counted(reports.age_profile_by_gender(spark, golden_dir), "gender") == {
        "男": {0: 10, 14: 11, 15: 23, 65: 10}, "女": {0: 10, 64: 33, 65: 3, 100: 10}}
    assert counted(reports.age_profile_by_region(spark, golden_dir), "region") == {
        "桃園區": {0: 20, 14: 10, 15: 20, 64: 30, 65: 10, 100: 10}, "復興區": {14: 1, 15: 3, 64: 3, 65: 3}, "大溪區": {}}
    curve = reports.age_curve_by_gender(spark, golden_dir)
    assert curve.count() == 202
    assert by(curve.where("population > 0").select("gender", "age", "age_group", "population"), "gender", "age") == {
        ("男", 0): ("幼年期", 10), ("男", 14): ("幼年期", 11), ("男", 15): ("青壯年期", 23), ("男", 65): ("老年期", 10),
        ("女", 0): ("幼年期", 10), ("女", 64): ("青壯年期", 33), ("女", 65): ("老年期", 3), ("女", 100): ("老年期", 10)}


def test_selectors_and_region_totals(spark, golden_dir):
    assert {r[0] for r in reports.distinct_genders(spark, golden_dir).collect()} == {"男", "女"}
    assert by(reports.distinct_dates(spark, golden_dir), "date") == {AUG: (1,), JUN: (2,)}
    assert by(reports.region_totals(spark, golden_dir), "region") == {"桃園區": (100,), "復興區": (10,), "大溪區": (0,)}
    assert by(reports.region_rank_latest(spark, golden_dir).select("rank", "region", "total_population"), "rank") == {
        1: ("桃園區", 100), 2: ("復興區", 10), 3: ("大溪區", 0)}


def test_latest_ratios(spark, golden_dir):
    pick = lambda job, *columns: by(job(spark, golden_dir).select("region", *columns), "region")
    assert pick(reports.sex_ratio_by_region, "male", "female", "sex_ratio") == {
        "桃園區": (50, 50, 100.0), "復興區": (4, 6, 66.67), "大溪區": (0, 0, None)}
    assert pick(reports.aging_index_by_region, "child", "elder", "aging_index") == {
        "桃園區": (30, 20, 66.67), "復興區": (1, 3, 300.0), "大溪區": (0, 0, None)}
    assert pick(reports.dependency_ratio_by_region, "dependency_ratio") == {"桃園區": (100.0,), "復興區": (66.67,), "大溪區": (None,)}
    assert pick(reports.median_age_by_region, "median_age") == {"桃園區": (15,), "復興區": (64,), "大溪區": (None,)}
    gaps = reports.gender_gap_by_age(spark, golden_dir)
    assert gaps.count() == 101 and by(gaps.where("male <> 0 OR female <> 0").select("age", "male", "female", "gap"), "age") == {
        0: (10, 10, 0), 14: (11, 0, 11), 15: (23, 0, 23), 64: (0, 33, -33), 65: (10, 3, 7), 100: (0, 10, -10)}


def test_whole_population_trends(spark, golden_dir):
    ages = by(reports.mean_age_trend(spark, golden_dir).select("date", "population", "mean_age"), "date")
    assert ages == {AUG: (110, pytest.approx(4456 / 110)), JUN: (97, pytest.approx(105 / 97))}
    assert by(reports.approx_median_age_by_month(spark, golden_dir).select("date", "approx_median_age"), "date") == {AUG: (64,), JUN: (0,)}
    assert by(reports.age_band_trend(spark, golden_dir), "date", "age_group") == {
        (AUG, "幼年期"): (31,), (AUG, "青壯年期"): (56,), (AUG, "老年期"): (23,),
        (JUN, "幼年期"): (90,), (JUN, "青壯年期"): (7,), (JUN, "老年期"): (0,)}
    changes = reports.month_over_month_change(spark, golden_dir).select("date", "region", "prev_date", "prev_total", "change", "pct_change")
    assert by(changes, "date", "region") == {
        (AUG, "桃園區"): (JUN, 90, 10, 11.11), (JUN, "桃園區"): (None,) * 4, (AUG, "復興區"): (None,) * 4,
        (AUG, "大溪區"): (None,) * 4, (JUN, "八德區"): (None,) * 4}


def test_table_profiles(spark, golden_dir):
    nulls = by(reports.published_null_profile(spark, golden_dir).select("column", "n_rows", "n_null"), "column")
    assert len(nulls) == 101 and (nulls["age_0"], nulls["age_1"], nulls["age_15"]) == ((7, 3), (7, 7), (7, 4))
    assert by(reports.month_coverage(spark, golden_dir).select("date", "n_regions", "n_rows", "n_incomplete"), "date") == {
        AUG: (3, 5, 1), JUN: (2, 2, 2)}
    long = reports.unpivot_published(spark, golden_dir)
    assert long.count() == 14 and long.where("region = '大溪區'").select("age", "population").collect() == [(0, 0)]


def test_changes_over_a_year(spark, tmp_path):
    """Three months of one region: 107 people, eleven months later 130, then 146."""
    before, july = dt.date(2024, 8, 31), dt.date(2025, 7, 31)
    rows = [(before, {0: 100, 99: 5, 100: 2}), (july, {0: 130}), (AUG, {0: 50, 1: 90, 100: 6})]
    schema = "date date, region string, gender string, " + ", ".join(f"{c} int" for c in AGE_COLUMNS)
    spark.createDataFrame([(d, "桃園區", "男", *[ages.get(a) for a in range(101)]) for d, ages in rows], schema).write.parquet(
        str(tmp_path / "published_population.parquet"))
    folder = str(tmp_path)
    assert by(reports.year_over_year_change(spark, folder).select("date", "monthly_total", "prev_total", "change", "pct_change"), "date") == {
        AUG: (146, 107, 39, 36.45)}
    cohorts = reports.cohort_net_change(spark, folder)
    assert cohorts.count() == 100 and by(
        cohorts.where("net_change <> 0").select("age", "count_now", "count_before", "net_change"), "age") == {1: (90, 100, -10), 100: (6, 7, -1)}
    assert reports.fastest_growing_regions(spark, folder).select("rank", "oldest_date", "newest_date", "growth_pct").collect() == [
        (1, before, AUG, 36.45)]
    fit = reports.forecast_next_month_by_region(spark, folder).first()
    assert (fit.n_points, fit.forecast_date) == (3, dt.date(2025, 9, 30)) and fit.forecast == pytest.approx(142.443609, abs=1e-5)


def test_old_months_are_not_summed(spark, golden_dir):
    """The date bound of the trend reaches the scan."""
    from popframe.operators import trends
    from popframe.sources.tables import published_population

    pub = published_population(spark, golden_dir)
    for recent in (trends.last_12_overall(pub, 1), trends.last_12_by_gender(pub, 1)):
        plan = recent._jdf.queryExecution().executedPlan().toString()
        assert "GreaterThanOrEqual(date,ScalarSubquery" in plan.replace(" ", "")
