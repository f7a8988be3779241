"""Column functions on hand-written cells, including awkward ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from popframe.functions import (
    clean_line,
    disposition_file_name,
    normalize_gender,
    normalize_region,
    parse_count,
    ratio_half_up,
    roc_month_end,
    split_csv_fields,
    strip_ws,
)


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_count_valid_numbers(spark):
    cells = ["203,455", " 12 ", "　7", "\t9\t", "12.7", "1e3", "-5", "+4", ".5", "5.", "-12.9", "203455.0"]
    assert one_col(spark, cells, parse_count) == [203455, 12, 7, 9, 12, 1000, -5, 4, 0, 5, -12, 203455]


def test_parse_count_junk_is_zero(spark):
    cells = ["-", "", None, "NaN", "abc", "12d", "…", "N/A", "Infinity", "1e400", "１２", "1,2,3x"]
    assert one_col(spark, cells, parse_count) == [0] * len(cells)


def test_strip_ws_unicode(spark):
    cells = ["　a b　", "\t x \r", " y", "z"]
    assert one_col(spark, cells, strip_ws) == ["a b", "x", "y", "z"]


def test_normalize_gender(spark):
    cells = ["女 ", "男 ", "1", "2", " 1", "計", "女　", "3"]
    assert one_col(spark, cells, normalize_gender) == ["女", "男", "男", "女", "男", "計", "女", "3"]


def test_normalize_region(spark):
    cells = ["八德市", "大溪鎮", "蘆竹鄉", "平鎮市", "平鎮區", " 桃園市 ", "市中區"]
    assert one_col(spark, cells, normalize_region) == ["八德區", "大溪區", "蘆竹區", "平鎮區", "平鎮區", "桃園區", "市中區"]


def test_roc_month_end(spark):
    names = ["11408.csv", "10902_x.csv", "08401", "11413a.csv", "abcde", "v11408.csv", "1148_x.csv", "1140"]
    assert one_col(spark, names, roc_month_end) == [
        dt.date(2025, 8, 31), dt.date(2020, 2, 29), dt.date(1995, 1, 31), None, None, None, None, None]


def test_split_csv_fields(spark):
    lines = ['a,b,,c', 'a,"203,455",b', '', 'x,', '"q"', 'a,"1,2","3,4",5']
    assert one_col(spark, lines, split_csv_fields) == [
        ["a", "b", "", "c"], ["a", "203,455", "b"], [""], ["x", ""], ["q"], ["a", "1,2", "3,4", "5"]]


def test_disposition_file_name(spark):
    headers = [
        "attachment; filename*=UTF-8''11408%20a+b.csv",
        "attachment; filename*=UTF-8''%E4%BA%BA%E5%8F%A3.csv",
        'attachment; filename="11408.csv"',
        None,
        "attachment; filename*=UTF-8''bad%zz.csv",
    ]
    assert one_col(spark, headers, disposition_file_name) == ["11408 a+b.csv", "人口.csv", None, None, None]


@pytest.mark.parametrize("num,den,scale,factor,expected", [
    (1, 8, 2, 1, 0.13),          # 0.125 rounds half up
    (-1, 8, 2, 1, -0.13),        # and away from zero when negative
    (2, 3, 5, 100, 66.66667),
    (1, 3, 2, 100, 33.33),
    (5, 0, 2, 100, None),
    (0, 7, 2, 100, 0.0),
    (100005, 1000000, 5, 1, 0.10001),  # exact half, below it as a double
])
def test_ratio_half_up(spark, num, den, scale, factor, expected):
    df = spark.createDataFrame([(num, den)], "n bigint, d bigint")
    got = df.select(ratio_half_up(F.col("n"), F.col("d"), scale, factor=factor)).first()[0]
    assert got == expected


# Awkward count cells (made up for the test) and the value each must parse to.
AWKWARD_CELLS = [
    ("203,455", 203455), (" 12 ", 12), ("　7", 7), ("12.7", 12), ("1e3", 1000), ("-5", -5),
    ("-", 0), ("", 0), ("NaN", 0), ("abc", 0), ("12d", 0), ("１２", 0), ("1 2", 0),
    ("\x0212", 0), ("1e30", 0), ("+.5", 0), ("5.", 5), ("Infinity", 0), ("…", 0),
    ("N/A", 0), (" 1,234 ", 1234), ("\t-12.9\t", -12), ("0", 0),
]


@pytest.mark.parametrize("has_total", [True, False])
def test_array_parse_matches_cell_rule(spark, has_total):
    from popframe.operators.files import counts_array

    cells = [c for c, _ in AWKWARD_CELLS]
    expected = [v for _, v in AWKWARD_CELLS] + [0] * (101 - len(AWKWARD_CELLS))
    fields = ["桃園區", "男"] + (["999"] if has_total else []) + cells
    df = spark.createDataFrame(
        [(fields, has_total, False, len(fields))],
        "fields array<string>, has_total boolean, shifted boolean, header_width int")
    assert df.select(counts_array()).first()[0] == expected


def test_cells_holding_the_join_character_take_the_cell_rule(spark):
    from popframe.operators.files import counts_array

    fields = ["桃園區", "男", "1\x012", "7"]
    df = spark.createDataFrame([(fields, False, False, 4)],
                               "fields array<string>, has_total boolean, shifted boolean, header_width int")
    assert df.select(counts_array()).first()[0] == [0, 7] + [0] * 99


def test_clean_line_needs_no_regular_expression(spark):
    df = spark.createDataFrame([("\ufeff\ufeffa\r\r",), ("\r",), ("",), ("a\r\n",), (None,)], "line string")
    assert [r[0] for r in df.select(clean_line("line")).collect()] == ["\ufeffa\r", "", "", "a\r\n", None]
    assert "regexp" not in str(clean_line("line"))
