"""Backup of the original lines of every file that needed a repair.

Raw input is never modified: repairs happen in the cleaned output, and the
original lines of repaired files are copied to a backup once.  A ledger with one
row for each file backed up tells later runs what is there, so they add only new
files and read none of the saved lines.

Every run writes its lines to a folder of its own and enters its files in the
ledger afterwards.  Lines of a run that failed between the two are in no ledger
entry and are never read.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popframe.sinks.tables import table_exists

FILE_KEY = ["source_id", "file_name"]


def not_backed_up(files: DataFrame, backup_path: str) -> DataFrame:
    """The rows of ``files`` whose file is not in the ledger yet."""
    ledger = f"{backup_path}/files"
    if not table_exists(files.sparkSession, ledger):
        return files
    return files.join(files.sparkSession.read.parquet(ledger).select(*FILE_KEY), FILE_KEY, "left_anti")


def add_to_backup(lines: DataFrame, backup_path: str) -> None:
    """Save ``lines`` (source_id, file_name, line_no, reason, line) of new files and enter the files in the ledger."""
    spark, run = lines.sparkSession, f"run-{uuid4().hex}"
    folder = f"{backup_path}/lines/run={run}"
    lines.write.parquet(folder)
    entries = spark.read.schema(lines.schema).parquet(folder).groupBy(*FILE_KEY, "reason").agg(F.count(F.lit(1)).alias("n_lines"))
    entries.withColumn("run", F.lit(run)).write.mode("append").parquet(f"{backup_path}/files")


def read_backup(spark: SparkSession, backup_path: str) -> DataFrame:
    """All lines of the files in the ledger."""
    runs = [r["run"] for r in spark.read.parquet(f"{backup_path}/files").select("run").distinct().collect()]
    return spark.read.parquet(f"{backup_path}/lines").where(F.col("run").isin(runs)).drop("run")
