"""Writers: insert-if-absent, repair backup, CSV export."""

import datetime as dt

from pyspark.sql import functions as F

from popframe.operators import census_quality as q
from popframe.operators import files
from popframe.plans import census, loads
from popframe.schema import AGE_COLUMNS
from popframe.sinks.csv_export import read_clean_csv, write_clean_csv
from popframe.sinks.tables import append_absent

SCHEMA = "date date, region string, gender string, " + ", ".join(f"{c} int" for c in AGE_COLUMNS)


def wide(spark, rows):
    return spark.createDataFrame([(d, r, g, *([v] * 101)) for d, r, g, v in rows], SCHEMA)


def test_insert_if_absent_first_write_wins(spark, tmp_path):
    path = str(tmp_path / "published")
    aug = dt.date(2025, 8, 31)
    key = ["date", "region", "gender"]
    assert append_absent(wide(spark, [(aug, "桃園區", "男", 1), (aug, "桃園區", "女", 2)]), path, key) == 2
    assert append_absent(wide(spark, [(aug, "桃園區", "男", 1), (aug, "桃園區", "女", 2)]), path, key) == 0
    # A revised count for a stored key is ignored; a new key is added.
    assert append_absent(wide(spark, [(aug, "桃園區", "男", 99), (aug, "復興區", "男", 3)]), path, key) == 1
    stored = {(r.region, r.gender): r.age_0 for r in spark.read.parquet(path).collect()}
    assert stored == {("桃園區", "男"): 1, ("桃園區", "女"): 2, ("復興區", "男"): 3}


def test_backup_rerun_adds_nothing(spark, sf001, tmp_path):
    spark.conf.set("popframe.output.dir", str(tmp_path))
    try:
        first = loads.backup_repaired_files(spark, sf001).count()
        again = loads.backup_repaired_files(spark, sf001)
        assert again.count() == first
        lines = spark.read.parquet(f"{sf001}/census_lines.parquet")
        parsed = files.parse_lines(lines)
        expected = q.original_lines(parsed, q.repaired_files(files.file_flags(parsed)))
        got_rows = sorted(tuple(r) for r in again.collect())
        assert got_rows == sorted(tuple(r) for r in expected.collect())
        assert len(set(r[:3] for r in got_rows)) == len(got_rows)
    finally:
        spark.conf.unset("popframe.output.dir")


def test_backup_keeps_lines_exactly(spark, sf001, tmp_path):
    spark.conf.set("popframe.output.dir", str(tmp_path))
    try:
        backup = loads.backup_repaired_files(spark, sf001)
        raw = spark.read.parquet(f"{sf001}/census_lines.parquet").select(
            "source_id", "file_name", "line_no", "line").distinct()
        raw_rows = set(tuple(r) for r in raw.collect())
        assert all(tuple(r) in raw_rows for r in backup.select("source_id", "file_name", "line_no", "line").collect())
        assert set(r[0] for r in backup.select("reason").distinct().collect()) <= {"subtotal", "shift", "subtotal+shift"}
    finally:
        spark.conf.unset("popframe.output.dir")


def test_clean_csv_round_trip(spark, sf001, tmp_path):
    cleaned = census.cleaned_wide(spark, sf001)
    out = str(tmp_path / "csv")
    write_clean_csv(cleaned, out)
    back = spark.read.option("header", True).csv(out)
    assert back.count() == cleaned.count()
    age_sum = sum(F.col(f"{a}歲").cast("bigint") for a in range(101))
    got = back.agg(F.sum(age_sum), F.sum(F.col("總計").cast("bigint"))).first()
    want = cleaned.agg(F.sum(F.aggregate("counts", F.lit(0).cast("bigint"), lambda a, x: a + x))).first()[0]
    assert got[0] == want and got[1] == want


def test_backup_matches_reference_sql(spark, sf001, tmp_path):
    from popframe.plans import reference_sql
    from tests.compare import assert_same, duck, rows_of_duck, rows_of_spark

    spark.conf.set("popframe.output.dir", str(tmp_path))
    try:
        got = rows_of_spark(loads.backup_repaired_files(spark, sf001))
    finally:
        spark.conf.unset("popframe.output.dir")
    assert_same(got, rows_of_duck(duck(sf001), reference_sql.load("backup_repaired_files")))


def test_clean_csv_writes_nothing_beside_each_file(spark, tmp_path):
    # File names and regions made up for the test.
    names = ["11406 a=b:c%d.csv", "11406+'x'#[1].csv"]
    rows = [(7, name, n, dt.date(2025, 6, 30), region, "男", [n] * 101)
            for name in names for n, region in ((3, ' a,"b"\\\n'), (2, ""), (2, "桃園區"))]
    cleaned = spark.createDataFrame(
        rows, "source_id bigint, file_name string, line_no int, date date, region string, gender string, counts array<bigint>")
    write_clean_csv(cleaned, str(tmp_path / "csv"))
    folders = list((tmp_path / "csv" / "source_id=7").iterdir())
    assert [len(list(folder.iterdir())) for folder in folders] == [1, 1]
    back = [tuple(r) for r in read_clean_csv(spark, str(tmp_path / "csv")).collect()]
    assert sorted(back) == sorted((s, f, d, r, g, c) for s, f, _, d, r, g, c in rows)
