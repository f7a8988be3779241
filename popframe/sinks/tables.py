"""Parquet table sinks with insert-if-absent semantics.

Parquet has no primary key, so the key is enforced by the writer: rows
are anti-joined against the stored keys before an append.  Appending new
files after reading the same folder is safe (the read is planned from the
folder listing taken before the write).  No writer here overwrites or deletes:
a table that is replaced gets a new version beside the earlier ones.
"""

from __future__ import annotations

from typing import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from popframe.session import checkpoint_root


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds committed data (a visible file or partition folder)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return False
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if not name.startswith("_") and not name.startswith("."):
            return True
    return False


def gathered(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """``df`` with the rows of each ``partition_by`` folder brought together for writing.

    Otherwise every task would leave a small file in every folder.  Folders
    with many rows still get several files.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def write_by(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write ``df`` as a new table at ``path`` with a folder for each value of ``partition_by``."""
    gathered(df, partition_by).write.partitionBy(*partition_by).parquet(path)


def append_absent(rows: DataFrame, path: str, key: Sequence[str],
                  partition_by: Sequence[str] = ()) -> int:
    """Append the rows of ``rows`` whose ``key`` is not stored at ``path`` yet.

    Returns the number of rows written, counted while writing.  ``rows``
    must hold at most one row per key (resolve duplicates first).  With
    ``partition_by``, only partitions that ``rows`` has values of are read; it
    is then read twice, so it should be a stored table.
    """
    spark = rows.sparkSession
    key = list(key)
    new = rows
    if table_exists(spark, path):
        stored = spark.read.parquet(path)
        for column in partition_by:
            touched = [r[0] for r in rows.select(column).distinct().collect()]
            stored = stored.where(F.col(column).isin([value for value in touched if value is not None]))
        new = rows.join(stored.select(*key), key, "left_anti")
    seen = Observation("append_absent")
    # Counted after the rows are gathered: Spark drops the count with an empty shuffle.
    observed = gathered(new, partition_by).observe(seen, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(seen.get.get("rows", 0))


def written_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table of its own in the session's shared folder, for results that are used more than once.

    A session without such a folder gets ``df`` itself, which is then computed
    at each use.
    """
    try:
        root = checkpoint_root(df.sparkSession)
    except RuntimeError:
        return df
    path = f"{root}/popframe/{name}/{uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_table_if_absent(spark: SparkSession, path: str, schema: str) -> None:
    """Create an empty Parquet table with ``schema`` unless one exists."""
    if not table_exists(spark, path):
        spark.createDataFrame([], schema).write.mode("ignore").parquet(path)


def _versions(spark: SparkSession, path: str) -> list[str]:
    """Names of the complete versions of the table at ``path``, oldest first."""
    files = spark.sparkContext._jvm.org.apache.hadoop.fs
    root = files.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(root)] if fs.exists(root) else []
    return sorted(n for n in names if n.startswith("version-") and fs.exists(files.Path(f"{path}/{n}/_SUCCESS")))


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ("date",)) -> str:
    """Write ``df`` as the new version of the whole table at ``path``; returns that version's folder.

    Nothing is deleted: whoever reads an earlier version can finish, and
    ``df`` may itself come from one.  A run that fails leaves the table as it was.
    """
    spark = df.sparkSession
    earlier = _versions(spark, path)
    number = int(earlier[-1].split("-")[1]) + 1 if earlier else 1
    version = f"{path}/version-{number:09d}-{uuid4().hex[:8]}"
    write_by(df, version, partition_by)
    return version


def newest_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the table that the last ``replace_table`` left at ``path``."""
    versions = _versions(spark, path)
    return f"{path}/{versions[-1]}" if versions else None
