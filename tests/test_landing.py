"""Landing-folder reader: files written from stored lines read back unchanged."""

import os

from pyspark.sql import functions as F

from popframe.plans import census
from popframe.sources.landing import read_landing_folder


def test_landing_folder_round_trip(spark, sf001, tmp_path):
    lines = spark.read.parquet(f"{sf001}/census_lines.parquet")
    stored = (lines.select("source_id", "file_name", "line_no", "line").distinct()
              .orderBy("source_id", "file_name", "line_no").collect())
    files = {}
    for r in stored:
        files.setdefault((r.source_id, r.file_name), []).append(r.line)
    # Re-create the landed files (their names hold spaces, '+' and CJK text).
    for (sid, name), text in files.items():
        folder = tmp_path / str(sid)
        folder.mkdir(exist_ok=True)
        with open(folder / name, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(text) + "\n")
    back = read_landing_folder(spark, str(tmp_path))
    got = sorted((r.source_id, r.file_name, r.line_no, r.line)
                 for r in back.select("source_id", "file_name", "line_no", "line").collect())
    assert got == sorted((r.source_id, r.file_name, r.line_no, r.line) for r in stored)
    assert back.where(F.col("landed_at").isNull()).count() == 0


def test_jobs_run_on_a_landing_folder(spark, tmp_path):
    folder = tmp_path / "7"
    os.makedirs(folder)
    # A tiny made-up monthly file: BOM, total header, one quoted count.
    header = "﻿區域別,性別,總計," + ",".join(f"{a}歲" for a in range(100)) + ",100歲以上"
    row_m = "甲區,男,\"203,455\",1000," + ",".join(["0"] * 99) + ",10"
    row_f = "甲區,2,5,5," + ",".join(["0"] * 100)
    with open(folder / "11408 測試.csv", "w", encoding="utf-8", newline="") as fh:
        fh.write("\r\n".join([header, row_m, row_f]) + "\r\n")
    from popframe.operators import files as ops

    lines = read_landing_folder(spark, str(tmp_path))
    wide = ops.cleaned(lines).collect()
    got = {(r.region, r.gender): (r.counts[0], r.counts[100]) for r in wide}
    assert got == {("甲區", "男"): (1000, 10), ("甲區", "女"): (5, 0)}
    assert {r.date.isoformat() for r in wide} == {"2025-08-31"}


def test_line_endings(spark, tmp_path):
    folder = tmp_path / "9"
    os.makedirs(folder)
    # Made-up file contents: CRLF endings, and one file without a final newline.
    with open(folder / "a.csv", "w", encoding="utf-8", newline="") as fh:
        fh.write("h\r\nx,1\r\n")
    with open(folder / "b.csv", "w", encoding="utf-8", newline="") as fh:
        fh.write("h\ny,2")
    got = sorted((r.file_name, r.line_no, r.line)
                 for r in read_landing_folder(spark, str(tmp_path)).collect())
    assert got == [("a.csv", 1, "h\r"), ("a.csv", 2, "x,1\r"), ("b.csv", 1, "h"), ("b.csv", 2, "y,2")]
