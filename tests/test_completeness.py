"""Month exclusion, grid completion and table sinks on small made-up tables."""

import datetime as dt

from popframe.operators.completeness import exclude_months, fill_missing_rows
from popframe.schema import AGE_COLUMNS, KEY
from popframe.sinks.tables import create_table_if_absent, newest_version, replace_table

SCHEMA = "date date, region string, gender string, " + ", ".join(f"{c} int" for c in AGE_COLUMNS)
JUN, JUL, AUG = dt.date(2021, 6, 30), dt.date(2021, 7, 31), dt.date(2021, 8, 31)


def table(spark, rows):
    return spark.createDataFrame([(d, r, g, *([v] * 101)) for d, r, g, v in rows], SCHEMA)


def test_exclude_months_leaves_a_gap(spark):
    pub = table(spark, [(JUN, "甲區", "男", 1), (JUL, "甲區", "男", 2), (AUG, "甲區", "男", 3)])
    kept = sorted(r.date for r in exclude_months(pub, [JUL]).collect())
    assert kept == [JUN, AUG]
    assert exclude_months(pub, []).count() == 3


def test_fill_missing_rows(spark):
    pub = table(spark, [(JUN, "甲區", "男", 5), (JUN, "乙區", "女", 7), (AUG, "甲區", "男", 1),
                        (AUG, "甲區", "女", 2), (AUG, "甲區", "計", 3)])
    out = {(r.date, r.region, r.gender): (r.age_0, r.imputed) for r in fill_missing_rows(pub).collect()}
    assert out == {
        (JUN, "甲區", "男"): (5, False), (JUN, "甲區", "女"): (0, True),
        (JUN, "乙區", "女"): (7, False), (JUN, "乙區", "男"): (0, True),
        (AUG, "甲區", "男"): (1, False), (AUG, "甲區", "女"): (2, False),
        (AUG, "甲區", "計"): (3, False),
    }


def test_create_table_leaves_an_existing_one(spark, tmp_path):
    new, old = str(tmp_path / "new"), str(tmp_path / "old")
    create_table_if_absent(spark, new, SCHEMA)
    assert spark.read.parquet(new).count() == 0 and spark.read.parquet(new).columns == [*KEY, *AGE_COLUMNS]
    spark.range(3).write.parquet(old)
    create_table_if_absent(spark, old, SCHEMA)
    assert sorted(r.id for r in spark.read.parquet(old).collect()) == [0, 1, 2]


def test_replaced_table_holds_only_the_new_rows(spark, tmp_path):
    path = str(tmp_path / "population")
    assert newest_version(spark, path) is None
    first = replace_table(table(spark, [(JUN, "甲區", "男", 5), (AUG, "甲區", "男", 1)]), path)
    earlier = spark.read.parquet(first)
    # The new rows may come from the table they replace.
    second = replace_table(earlier.where(earlier.date == AUG), path)
    assert newest_version(spark, path) == second
    assert [r.date for r in spark.read.parquet(second).collect()] == [AUG]
    assert sorted(r.date for r in earlier.collect()) == [JUN, AUG]
    # What a failed run leaves behind is not the table.
    (tmp_path / "population" / "version-000000009-cut").mkdir()
    assert newest_version(spark, path) == second
