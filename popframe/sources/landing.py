"""Reader for a landing folder of raw monthly CSV files.

Produces the stored line table's shape: one row per physical line with
(source_id, file_name, line_no, line, landed_at), so every job that reads
``census_lines`` runs unchanged on freshly landed files.

Each file is read whole (monthly files are small) and numbered line by
line, keeping file identity, row order and each file's own header, which
a CSV reader with one shared header would lose.  Files are spread over
tasks by Spark's file scan, so the reader scales with the number of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_landing_folder(spark: SparkSession, folder: str, source_id: int | None = None,
                        glob: str = "*.csv") -> DataFrame:
    """All ``glob`` files under ``folder`` as census lines.

    ``source_id`` is taken from the name of each file's parent folder when
    that is a number (``<folder>/<source_id>/<file>``), else from the
    argument.  ``landed_at`` is the file's modification time.  A newline
    ends a line; a carriage return before it stays part of the line, and a
    final newline does not open an empty last line.
    """
    # The options go through text()'s own keywords, which would otherwise
    # reset them to their defaults.
    raw = (spark.read.text(folder, wholetext=True, pathGlobFilter=glob, recursiveFileLookup=True)
           .select("value",
                   F.col("_metadata.file_path").alias("path"),
                   F.col("_metadata.file_name").alias("encoded_name"),
                   F.col("_metadata.file_modification_time").alias("landed_at")))
    parent = F.regexp_extract("path", r"/([0-9]+)/[^/]+$", 1)
    sid = F.when(parent != "", parent.cast("bigint")).otherwise(F.lit(source_id).cast("bigint"))
    # File names arrive percent-encoded; a literal '+' must stay a plus.
    name = F.coalesce(F.try_url_decode(F.replace("encoded_name", F.lit("+"), F.lit("%2B"))),
                      F.col("encoded_name"))
    body = F.when(F.col("value").endswith("\n"), F.expr("substring(value, 1, length(value) - 1)")) \
        .otherwise(F.col("value"))
    lines = raw.select(sid.alias("source_id"), name.alias("file_name"), "landed_at",
                       F.posexplode(F.split(body, "\n")).alias("pos", "line"))
    return lines.select("source_id", "file_name", (F.col("pos") + 1).cast("int").alias("line_no"),
                        "line", "landed_at")
