"""CSV export of repaired files, one folder per source file."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popframe.schema import AGES


# Quotes are doubled, not escaped by backslashes; padding and empty text stay.
CSV_FORM = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
            "dateFormat": "yyyy-MM-dd", "nullValue": "\0"}


def read_clean_csv(spark: SparkSession, out_dir: str) -> DataFrame:
    """The exported rows: source_id, file_name, date, region, gender, counts ARRAY<BIGINT>."""
    ages = ", ".join(f"`{a}歲` BIGINT" for a in AGES)
    schema = f"date DATE, region STRING, gender STRING, `總計` BIGINT, {ages}, source_id BIGINT, file_name STRING"
    rows = spark.read.schema(schema).options(**CSV_FORM, multiLine=True).csv(out_dir)
    counts = F.expr("array(" + ", ".join(f"`{a}歲`" for a in AGES) + ")")
    return rows.select("source_id", "file_name", "date", "region", "gender", counts.alias("counts"))


def _write_files(rows: DataFrame, header: str, root: str) -> None:
    """Write ``rows`` (source_id, file_name, line), those of a file together, into a mounted folder.

    A file gets its name when it is complete, so a task that is repeated or
    stopped leaves no half of one.
    """

    def folder_name(column: str, value: object) -> str:
        """Name of the folder that Spark reads back as ``value`` of ``column``."""
        escaped = re.sub(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""", lambda c: f"%{ord(c[0]):02X}", "" if value is None else str(value))
        return f"{column}={escaped or '__HIVE_DEFAULT_PARTITION__'}"

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns)) for batch in batches)
        files = 0
        for (source_id, file_name), own in groupby(lines, itemgetter(0, 1)):
            folder = os.path.join(root, folder_name("source_id", source_id), folder_name("file_name", file_name))
            os.makedirs(folder, exist_ok=True)
            unfinished = os.path.join(folder, f"_{uuid4().hex}")
            with open(unfinished, "wb") as out:
                out.write(f"{header}\n".encode())
                out.writelines(line + b"\n" for _, _, line in own)
            os.replace(unfinished, os.path.join(folder, "rows.csv"))
            files += 1
        yield pa.RecordBatch.from_pydict({"files": pa.array([files], pa.int64())})

    os.makedirs(root)
    rows.mapInArrow(written, "files bigint").agg(F.sum("files")).collect()
    open(os.path.join(root, "_SUCCESS"), "wb").close()


def write_clean_csv(cleaned_wide: DataFrame, out_dir: str) -> None:
    """Write cleaned rows as CSV with a header, partitioned by source file.

    Columns are date, region, gender, 總計 (recomputed row total) and the 101
    age counts, so the output is a well-formed file that can be read back
    without any repair.  Written as plain UTF-8 to a new location, the rows in
    the source's order.

    In mounted folders the tasks write the files themselves: Hadoop starts
    several processes for each file there, which takes far longer than writing
    a small file.  Other storage is written by Spark.
    """
    total = F.aggregate("counts", F.lit(0).cast("bigint"), lambda a, x: a + x)
    columns = ["date", "region", "gender", total.alias("總計"), *[F.expr(f"counts[{a}] AS `{a}歲`") for a in AGES]]
    spark, file_key = cleaned_wide.sparkSession, ["source_id", "file_name"]

    def in_order(rows: DataFrame) -> DataFrame:
        return rows.repartition(*file_key).sortWithinPartitions(*file_key, "line_no").drop("line_no")

    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(out_dir)
    place = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toUri()
    if place.getScheme() == "file":
        line = F.to_csv(F.struct(*columns), CSV_FORM).cast("binary").alias("line")
        header = ",".join(["date", "region", "gender", "總計", *(f"{a}歲" for a in AGES)])
        _write_files(in_order(cleaned_wide.select(*file_key, "line_no", line)), header, place.getPath())
    else:
        (in_order(cleaned_wide.select(*file_key, "line_no", *columns))
         .write.mode("errorifexists").options(**CSV_FORM).partitionBy(*file_key).csv(out_dir))
