"""Loads, exports and repairs on a small set of hand-written files."""

import datetime as dt
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from popframe.functions import ratio_half_up, split_csv_fields
from popframe.functions.text import clean_line
from popframe.operators import completeness, files, portal, trends
from popframe.plans import census, dashboard, loads, reports
from popframe.schema import AGE_COLUMNS, KEY
from popframe.sinks import backup
from popframe.sinks.tables import write_by

AGES = [f"{a}歲" for a in range(100)] + ["100歲以上"]
MAY, JUNE, JULY = dt.date(2021, 5, 31), dt.date(2021, 6, 30), dt.date(2021, 7, 31)


def csv_file(source, name, day, rows, header=None):
    """Lines of a file whose rows have all counts equal: (region, gender, count[, total])."""
    lines = [",".join(header or ["區域別", "性別", "總計", *AGES])]
    for region, gender, count, *total in rows:
        lines.append(",".join([region, gender, str(total[0] if total else 101 * count + 300000), *[str(count)] * 101]))
    return [(source, name, n, line, dt.datetime(2021, 9, day)) for n, line in enumerate(lines, 1)]


def save_tables(spark, folder, lines, published=()):
    spark.createDataFrame(lines, "source_id long, file_name string, line_no int, line string, landed_at timestamp").write.parquet(
        f"{folder}/census_lines.parquet")
    ages = ", ".join(f"{c} int" for c in AGE_COLUMNS)
    spark.createDataFrame([(*key, *[count] * 101) for *key, count in published], f"date date, region string, gender string, {ages}").write.parquet(
        f"{folder}/published_population.parquet")
    return str(folder)


@pytest.fixture
def tables(spark, tmp_path):
    lines = (
        csv_file(1, "11005a.csv", 1, [("甲區", "男", 4000, 404000), ("甲區", "女", 5000, 505000)])
        + csv_file(1, "11005b.csv", 9, [("甲區", "男", 4001, 404000)])  # a revision whose total is stale
        + csv_file(1, "11006a.csv", 2, [("甲區", "男", 6000, 606000)])
        + csv_file(1, "11007a.csv", 3, [("甲區", "男", 7000, 707000), ("", "男", 1)]))
    return save_tables(spark, tmp_path, lines, [(MAY, "甲區", "男", 3999), (MAY, "乙區", "女", 1)])


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_fields_of_awkward_lines(spark):
    long = "x" * 100_000
    lines = [",a,b", ",,x", "", f'{long},"1,2"', 'a"b,c', "a,", '"a,b'.replace('"a', '"a"')]
    df = spark.createDataFrame([(n, x) for n, x in enumerate(lines)], "n int, x string")
    got = [r[0] for r in df.orderBy("n").select(split_csv_fields("x")).collect()]
    assert got == [["", "a", "b"], ["", "", "x"], [""], [long, "1,2"], ["ab", "c"], ["a", ""], ["a", "b"]]


def test_one_carriage_return_goes(spark):
    df = spark.createDataFrame([("a\r\r",), ("b\r",), ("c",)], "x string")
    assert [r[0] for r in df.select(clean_line("x")).collect()] == ["a\r", "b", "c"]


def test_ratios_just_below_a_half(spark):
    df = spark.createDataFrame([(150, 3_000_001), (15_000, 3_000_000), (15_000, 300_000_001)], "a long, b long")
    assert [r[0] for r in df.select(ratio_half_up(F.col("a"), F.col("b"), 2, factor=100)).collect()] == [0.0, 0.5, 0.0]


def test_truncated_file_does_not_win(spark, tmp_path):
    short = [(1, "11005a.csv", 1, "區域別,性別", dt.datetime(2021, 9, 1)), (1, "11005a.csv", 2, "甲區,男", dt.datetime(2021, 9, 1))]
    path = save_tables(spark, tmp_path, short + csv_file(1, "11005b.csv", 2, [("甲區", "男", 4000), ("", "女", 4000)]))
    assert [r.age_7 for r in census.ingest_monthly_files(spark, path).collect()] == [4000]
    assert {(r.file_name, r.reason) for r in census.quarantine_bad_files(spark, path).collect()} == {
        ("11005a.csv", "bad_width"), ("11005b.csv", "bad_key")}


def test_insert_if_absent(spark, tables):
    assert rows(loads.insert_if_absent(spark, tables)) == [
        (MAY, 2, 1, 101 * (3999 + 1 + 5000)), (JUNE, 0, 1, 101 * 6000), (JULY, 0, 1, 101 * 7000)]


def test_a_repeated_load_writes_nothing(spark, tables, tmp_path):
    pub = spark.read.parquet(f"{tables}/published_population.parquet")
    delivered = census.ingest_monthly_files(spark, tables)
    assert loads.load_months(spark, pub, delivered, str(tmp_path / "one")) == 3
    loaded = spark.read.schema(pub.schema).parquet(str(tmp_path / "one"))
    assert loads.load_months(spark, loaded, delivered, str(tmp_path / "two")) == 0
    assert rows(spark.read.schema(pub.schema).parquet(str(tmp_path / "two"))) == rows(loaded)


def test_monthly_refresh(spark, tables):
    assert rows(loads.monthly_refresh(spark, tables)) == [
        (MAY, "乙區", 101, 0), (MAY, "甲區", 101 * (3999 + 5000), 1), (JULY, "甲區", 101 * 7000, 1)]


def test_apply_revisions(spark, tables):
    got = {(r.date, r.region, r.gender): (r.change, set(r.counts)) for r in loads.apply_revisions(spark, tables).collect()}
    assert got == {
        (MAY, "甲區", "男"): ("revised", {4001}), (MAY, "甲區", "女"): ("inserted", {5000}), (MAY, "乙區", "女"): ("unchanged", {1}),
        (JUNE, "甲區", "男"): ("inserted", {6000}), (JULY, "甲區", "男"): ("inserted", {7000})}


def test_replace_table_keeps_every_row_once(spark, tables):
    first = rows(loads.replace_table(spark, tables))
    assert len(first) == 6 and ("", "男") in {r[1:3] for r in first}
    assert rows(loads.replace_table(spark, tables)) == first


def test_written_csv_reads_back(spark, tmp_path):
    odd = ['"甲,區"', " 丙 x\\區", "007", ""]
    path = save_tables(spark, tmp_path, csv_file(1, "11005.csv", 1, [(r, "男", k) for k, r in enumerate(odd)]) + csv_file(2, "11005.csv", 1, [("甲區", "女", 9)]))
    wide = census.cleaned_wide(spark, path).select("source_id", "file_name", "date", "region", "gender", "counts")
    got = rows(loads.write_clean_csv(spark, path))
    assert got == rows(wide) and {r[3] for r in got} == {"甲,區", "丙 x\\區", "007", "", "甲區"}


def test_create_table_if_absent(spark, tables):
    got = rows(loads.create_table_if_absent(spark, tables))
    assert got[:4] == [(1, "date", "date"), (2, "region", "string"), (3, "gender", "string"), (4, "age_0", "int")] and len(got) == 104


def test_month_error_rates(spark, tables):
    got = {r.date: tuple(r)[2:] for r in census.month_error_rates(spark, tables).collect()}
    assert got == {MAY: (3, 0, 1, pytest.approx(100 / 3)), JUNE: (1, 0, 0, 0.0), JULY: (2, 0, 1, 50.0)}


def test_row_lineage(spark, tables):
    links = '{"contentUrl":"http:\\/\\/x\\/5"}'
    spark.createDataFrame([(1, 1, "p", dt.datetime(2021, 9, 1), links)], "page_id long, dataset_id long, url string, fetched_at timestamp, html string").write.parquet(
        f"{tables}/portal_pages.parquet")
    name = "attachment; filename*=UTF-8''11005a.csv"
    log = [("http://x/5", dt.datetime(2021, 8, d), s, name) for d, s in ((1, 200), (2, 200), (3, 500))] + [("http://x/5", dt.datetime(2021, 9, 5), 200, name)]
    spark.createDataFrame(log, "url string, requested_at timestamp, status int, content_disposition string").write.parquet(f"{tables}/download_log.parquet")
    assert {tuple(r)[1:] for r in census.published_row_lineage(spark, tables).collect()} == {
        ("甲區", "男", 1, "11005a.csv", 2, dt.datetime(2021, 9, 1), False, "http://x/5", dt.datetime(2021, 8, 2)),
        ("乙區", "女", None, None, None, None, None, None, None)}


def test_exclude_months(spark, tmp_path):
    path = save_tables(spark, tmp_path, csv_file(1, "11005.csv", 1, []), [(d, "甲區", "男", None if d == MAY else 5) for d in (MAY, JUNE, JULY)])
    assert {(r.date, *set(r.counts)) for r in reports.exclude_months(spark, path).collect()} == {(MAY, None), (JULY, 5)}
    assert reports.exclude_months(spark, path, months=[]).count() == 3
    assert completeness.roc_months(["11012", "10902"]) == [dt.date(2021, 12, 31), dt.date(2020, 2, 29)]


def test_missing_months_of_a_region_are_filled(spark, tmp_path):
    path = save_tables(spark, tmp_path, csv_file(1, "11005.csv", 1, []), [
        (MAY, "甲區", "男", 1), (MAY, "甲區", "女", 1), (JULY, "甲區", "男", 1), (JUNE, "乙區", "男", 1)])
    got = reports.fill_missing_rows(spark, path).where("imputed")
    assert rows(got.select(*KEY, "age_0")) == [(JUNE, "乙區", "女", 0), (JUNE, "甲區", "女", 0), (JUNE, "甲區", "男", 0), (JULY, "甲區", "女", 0)]


def test_files_of_two_datasets_with_one_name(spark):
    page = lambda n, link: (n, n, f"p{n}", dt.datetime(2021, 9, 1), f'"contentUrl":"{link}"')
    pages = spark.createDataFrame([page(1, "a"), page(2, "b")], "page_id long, dataset_id long, url string, fetched_at timestamp, html string")
    log = spark.createDataFrame([(u, dt.datetime(2021, 9, 1), 200, "attachment; filename*=UTF-8''x.csv") for u in "ab"],
                                "url string, requested_at timestamp, status int, content_disposition string")
    landed = spark.createDataFrame([(1, "x.csv")], "source_id long, file_name string")
    assert [(r.dataset_id, r.link, r.has_success) for r in portal.pending_downloads(pages, log, landed).collect()] == [(2, "b", True)]


def test_last_request_without_a_status(spark):
    log = spark.createDataFrame([("a", dt.datetime(2021, 9, 1), 500), ("a", dt.datetime(2021, 9, 2), None)], "url string, requested_at timestamp, status int")
    assert rows(portal.download_failures(log)) == [("a", 2, None, dt.datetime(2021, 9, 2))]


def test_home_page_sections(spark, tables):
    got = dashboard.dashboard_home(spark, tables).collect()
    assert {(r.section, r.item, r.region) for r in got} == {
        ("snapshot", 1, "乙區"), ("snapshot", 1, "甲區"), ("regions", 1, "甲區"), ("regions", 2, "乙區"),
        ("trend", 1, "乙區"), ("trend", 2, "甲區"), ("bounds", 1, None)}
    assert {r.payload for r in got if r.section == "trend"} == {'{"2021-05":101}', '{"2021-05":403899}'}
    assert {r.payload for r in got if r.section == "bounds"} == {'{"oldest_date":"2021-05-31","latest_date":"2021-05-31"}'}


def test_stream_reads_a_folder_of_part_files(spark, tables, tmp_path):
    from popframe.streaming import monthly_totals

    lines = spark.read.parquet(f"{tables}/census_lines.parquet")
    lines.repartition(5, "line_no", "file_name").write.parquet(str(tmp_path / "split" / "census_lines.parquet"))
    assert rows(monthly_totals.stream_monthly_totals(spark, str(tmp_path / "split"))) == [
        (MAY, "甲區", 101 * 9000), (JUNE, "甲區", 101 * 6000), (JULY, "甲區", 101 * 7000)]


def test_a_month_is_written_by_one_task(spark, scratch_dir):
    rows = spark.range(0, 600, numPartitions=6).selectExpr("id % 3 AS month", "id")
    path = f"{scratch_dir}/months-{uuid4().hex}"
    write_by(rows, path, ["month"])
    assert len(list(Path(path).glob("month=*/*.parquet"))) == 3
    assert spark.read.parquet(path).count() == 600


def test_files_are_cleaned_once(spark, tables, monkeypatch):
    cleaned, calls = census.cleaned_wide, []
    monkeypatch.setattr(census, "cleaned_wide", lambda *args: calls.append(args) or cleaned(*args))
    loads.monthly_refresh(spark, tables)
    assert len(calls) == 1


def save_empty_portal(spark, tables):
    spark.createDataFrame([], "page_id long, dataset_id long, url string, fetched_at timestamp, html string").write.parquet(f"{tables}/portal_pages.parquet")
    spark.createDataFrame([], "url string, requested_at timestamp, status int, content_disposition string").write.parquet(f"{tables}/download_log.parquet")


def test_lineage_resolves_deliveries_once(spark, tables):
    save_empty_portal(spark, tables)
    plan = census.published_row_lineage(spark, tables)._jdf.queryExecution().analyzed().toString()
    assert plan.count("min_by(") == 1


def test_lineage_moves_lines_once_and_no_counts_to_the_downloads(spark, tables):
    save_empty_portal(spark, tables)
    lineage = census.published_row_lineage(spark, tables)
    last_join = lineage._jdf.queryExecution().optimizedPlan()
    while last_join.nodeName() != "Join":
        last_join = last_join.children().head()
    columns = last_join.left().output().mkString(" ")
    assert "counts_match" in columns and "stored" not in columns and "counts#" not in columns
    lineage.collect()
    assert "ReusedExchange" in lineage._jdf.queryExecution().executedPlan().toString()


def test_newest_dates_of_a_trend_are_found_once(spark):
    rows_in = [(MAY, "甲區", 1), (JUNE, "甲區", 2), (JUNE, "甲區", 3), (JULY, None, 4), (None, "甲區", 5), (MAY, "乙區", 6), (None, None, 7)]
    pub = spark.createDataFrame([(d, r, *[n] * 101) for d, r, n in rows_in], f"date date, region string, {', '.join(f'{c} int' for c in AGE_COLUMNS)}")
    trend = trends.last_12_by_region(pub, n=1, n_rows="rows")
    assert rows(trend) == [(MAY, "乙區", 606, 1), (JUNE, "甲區", 505, 2)]
    plan = trend._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in plan


def test_refresh_backs_up_repaired_files_from_the_same_pass(spark, tmp_path, monkeypatch):
    # Made-up files: two whose totals were left out, one of them with a byte-order mark, quotes and a note, and one in order.
    shifted = [list(x) for x in csv_file(1, "11005a.csv", 1, [("甲區", "男", 7, 7), ("乙區", "女", 8, 8)])]
    shifted[0][3], shifted[2][3] = "\ufeff" + shifted[0][3], shifted[2][3].replace("乙區", '"乙區"') + "\r"
    shifted.append([1, "11005a.csv", 4, "註", shifted[0][4]])
    undated = csv_file(2, "x.csv", 3, [("甲區", "男", 9, 9)])
    path = save_tables(spark, tmp_path, [tuple(x) for x in shifted + shifted[:2]] + undated + csv_file(1, "11007.csv", 2, [("甲區", "男", 4000)]))
    reads, read = [], census.census_lines
    for plans in (census, loads):
        monkeypatch.setattr(plans, "census_lines", lambda *args: reads.append(args) or read(*args))
    assert rows(loads.monthly_refresh(spark, path)) == [(MAY, "乙區", 808, 1), (MAY, "甲區", 707, 1), (JULY, "甲區", 404000, 1)]
    assert len(reads) == 1
    kept = backup.read_backup(spark, loads.backup_path(spark, path))
    assert rows(kept.select("file_name", "line_no", "reason", "line")) == [(name, n, "shift", line) for _, name, n, line, _ in shifted + undated]


def test_only_files_sharing_keys_are_cleaned_for_duplicates(spark, tmp_path, monkeypatch):
    again = csv_file(1, "11007a.csv", 3, [("丙區", "男", 3000), ("", "男", 3000)])
    lines = (csv_file(1, "11005a.csv", 1, [("甲市", "1", 4000), ("乙區", "女", 5000)]) + csv_file(2, "11005b.csv", 9, [("甲區", "男", 4001)])
             + csv_file(1, "11006a.csv", 2, [("甲區", "男", 4000)]) + again + again + csv_file(2, "11007b.csv", 4, [("", "男", 3000)])
             + csv_file(1, "x.csv", 5, [("甲區", "男", 4000)]) + csv_file(2, "y.csv", 5, [("甲區", "男", 4000)]))
    flags, looked_at = files.file_flags, []
    monkeypatch.setattr(files, "file_flags", lambda parsed: looked_at.append(parsed) or flags(parsed))
    got = rows(census.duplicate_deliveries(spark, save_tables(spark, tmp_path, lines)))
    assert got == [(MAY, "甲區", "男", 2, 2, dt.datetime(2021, 9, 1), dt.datetime(2021, 9, 9))]
    assert rows(looked_at[0].select("source_id", "file_name").distinct()) == [(1, "11005a.csv"), (2, "11005b.csv")]
