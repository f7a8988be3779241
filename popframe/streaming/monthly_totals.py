"""Per-region monthly totals kept up to date as monthly files land.

Landed lines arrive as a file stream (Parquet files of census lines, each
holding whole CSV files).  Every micro-batch is cleaned with the same
operators as the batch jobs, its keys are resolved (earliest-landed file
first), and only keys never counted before are appended to a ``resolved``
table: once a (date, region, gender) has been counted, a later delivery
changes nothing.  Totals are read from that table.

Exactly once: progress lives in the stream's checkpoint, and each batch
compares its keys only with those of earlier batches.  A batch replayed after
a failure therefore appends the same rows again, and the totals take each key
once.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from popframe.operators import files
from popframe.session import checkpoint_root
from popframe.sinks.tables import table_exists

KEY = ["date", "region", "gender"]


def _resolved_path(state_dir: str) -> str:
    return f"{state_dir.rstrip('/')}/resolved"


def _checkpoint_path(state_dir: str) -> str:
    return f"{state_dir.rstrip('/')}/checkpoint"


def process_batch(batch: DataFrame, batch_id: int, state_dir: str) -> None:
    """Resolve one micro-batch and append its first-seen keys."""
    spark = batch.sparkSession
    resolved = files.resolve_first_delivery(files.candidates(files.cleaned(batch)))
    path = _resolved_path(state_dir)
    fresh = resolved
    if table_exists(spark, path):
        earlier = spark.read.parquet(path).where(F.col("batch_id") < batch_id).select(*KEY)
        # Keys of this batch that earlier batches already counted: the batch's
        # keys are the small side, so adaptive execution can broadcast them
        # against the stored keys.
        seen = earlier.join(resolved.select(*KEY), KEY, "left_semi")
        fresh = resolved.join(seen, KEY, "left_anti")
    out = fresh.select(
        *KEY, "source_id", "file_name", "line_no", "landed_at",
        F.aggregate("counts", F.lit(0).cast("bigint"), lambda a, x: a + x).alias("row_total"),
        F.lit(batch_id).cast("long").alias("batch_id"),
    )
    out.write.mode("append").partitionBy("batch_id").parquet(path)


LANDING_GLOB = "census_lines*.parquet"


def start(spark: SparkSession, landing_dir: str, state_dir: str, schema=None,
          glob: str = LANDING_GLOB, max_files_per_trigger: int | None = None,
          available_now: bool = True) -> StreamingQuery:
    """Start the stream over the census-line Parquet files in ``landing_dir``.

    ``glob`` selects Parquet files, or folders of part files, by name.  By
    default everything that has landed since the last run is one batch, in
    which the earliest landing wins whatever the order of the part files.
    With ``max_files_per_trigger`` files are taken in modification order, and
    each must hold whole CSV files.
    """
    source = f"{landing_dir.rstrip('/')}/{glob}"
    reader = spark.readStream.schema(schema or spark.read.parquet(source).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(source)
    writer = (stream.writeStream
              .foreachBatch(lambda df, bid: process_batch(df, bid, state_dir))
              .option("checkpointLocation", _checkpoint_path(state_dir)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def totals(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current per-(date, region) totals over all counted keys."""
    path = _resolved_path(state_dir)
    if not table_exists(spark, path):
        return spark.createDataFrame([], "date date, region string, monthly_total bigint")
    counted = spark.read.parquet(path).groupBy(*KEY).agg(F.min("row_total").alias("row_total"))
    return (counted.groupBy("date", "region")
            .agg(F.sum("row_total").cast("bigint").alias("monthly_total")))


def state_dir_for(spark: SparkSession, source: str) -> str:
    """State folder of the stream over ``source``, under spark.checkpoint.dir."""
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/popframe/stream_monthly_totals/{digest}"


def stream_monthly_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Run the landing stream over ``census_lines`` to the end; return the totals.

    The stream resumes from its checkpoint, so calling this again only
    processes files that landed since the last run.
    """
    source = table_dir.rstrip("/")
    state = state_dir_for(spark, f"{source}/{LANDING_GLOB}")
    query = start(spark, source, state)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return totals(spark, state)
