"""The command-line runner finds jobs by name and writes their output."""

import pytest

from popframe import cli


def test_cli_writes_a_job(spark, sf001, tmp_path):
    out = str(tmp_path / "shares")
    df = cli.run(spark, "age_structure_shares", sf001, out, "parquet")
    back = spark.read.parquet(out)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_cli_rejects_unknown_jobs():
    with pytest.raises(SystemExit):
        cli.find_job("no_such_job")
    with pytest.raises(SystemExit):
        cli.find_job("_pub")
    with pytest.raises(SystemExit):
        cli.find_job("busiest_region")
