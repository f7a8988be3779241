"""Streaming monthly totals: landing in drops, restarting, replaying."""

import os

import pytest
from pyspark.sql import functions as F

from popframe.operators import files
from popframe.streaming import monthly_totals as mt


def expected_totals(lines):
    resolved = files.resolve_first_delivery(files.candidates(files.cleaned(lines)))
    return {(r.date, r.region): r.t for r in resolved.groupBy("date", "region").agg(
        F.sum(F.aggregate("counts", F.lit(0).cast("bigint"), lambda a, x: a + x)).alias("t")).collect()}


def land_in_drops(spark, lines, folder, n_drops):
    """Write whole files, in landing order, as ``n_drops`` Parquet files."""
    order = (lines.select("source_id", "file_name", "landed_at").distinct()
             .orderBy("landed_at", "file_name").collect())
    per_drop = -(-len(order) // n_drops)
    paths = []
    for k in range(n_drops):
        chunk = order[k * per_drop:(k + 1) * per_drop]
        keys = spark.createDataFrame([(r.source_id, r.file_name) for r in chunk], "source_id bigint, file_name string")
        staging = os.path.join(folder, f"_staging{k}")
        lines.join(keys, ["source_id", "file_name"], "left_semi").coalesce(1).write.parquet(staging)
        part = [p for p in os.listdir(staging) if p.endswith(".parquet")][0]
        paths.append((os.path.join(staging, part), os.path.join(folder, "landing", f"census_lines-{k:04d}.parquet")))
    return paths


def test_stream_resumes_without_double_counting(spark, sf001, tmp_path):
    lines = spark.read.parquet(f"{sf001}/census_lines.parquet")
    os.makedirs(tmp_path / "landing")
    drops = land_in_drops(spark, lines, str(tmp_path), 4)
    state = str(tmp_path / "state")

    def land(i):
        src, dst = drops[i]
        os.link(src, dst)
        os.utime(dst, (1_700_000_000 + i, 1_700_000_000 + i))

    land(0)
    land(1)
    mt.start(spark, str(tmp_path / "landing"), state, max_files_per_trigger=1).awaitTermination()
    first = {(r.date, r.region): r.monthly_total for r in mt.totals(spark, state).collect()}
    assert first == expected_totals(spark.read.parquet(drops[0][1], drops[1][1]))

    land(2)
    land(3)
    mt.start(spark, str(tmp_path / "landing"), state, max_files_per_trigger=1).awaitTermination()
    final = {(r.date, r.region): r.monthly_total for r in mt.totals(spark, state).collect()}
    assert final == expected_totals(lines)

    # A replayed batch appends rows that are there already: nothing is counted twice.
    mt.process_batch(spark.read.parquet(drops[3][1]), 3, state)
    mt.process_batch(spark.read.parquet(drops[1][1]), 1, state)
    replayed = {(r.date, r.region): r.monthly_total for r in mt.totals(spark, state).collect()}
    assert replayed == final


def test_stream_over_table_folder_matches_batch_resolution(spark, sf001):
    got = {(r.date, r.region): r.monthly_total
           for r in mt.stream_monthly_totals(spark, sf001).collect()}
    assert got == expected_totals(spark.read.parquet(f"{sf001}/census_lines.parquet"))


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_stream_result_matches_reference_sql(spark, request, tables):
    from popframe.plans import reference_sql
    from tests.compare import assert_same, duck, rows_of_duck, rows_of_spark

    table_dir = request.getfixturevalue(tables)
    got = rows_of_spark(mt.stream_monthly_totals(spark, table_dir))
    assert_same(got, rows_of_duck(duck(table_dir), reference_sql.load("stream_monthly_totals")))
