"""Session settings the jobs rely on."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# The published table is 104 columns wide.  Spark turns whole-stage code
# generation and the vectorised Parquet reader off for plans wider than
# ``spark.sql.codegen.maxFields`` (default 100), so wide scans need a higher
# limit to stay columnar.
WIDE_FIELDS = 256


def tune(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the wide-table jobs need.

    Only raises limits that are lower than required; never lowers a setting
    the caller chose.
    """
    current = spark.conf.get("spark.sql.codegen.maxFields", "100")
    try:
        if int(current) < WIDE_FIELDS:
            spark.conf.set("spark.sql.codegen.maxFields", str(WIDE_FIELDS))
    except ValueError:
        spark.conf.set("spark.sql.codegen.maxFields", str(WIDE_FIELDS))
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job state, from ``spark.checkpoint.dir``.

    On a cluster this must be shared storage that every executor can reach;
    it is read from the session and never invented here.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running "
            "stateful jobs"
        )
    return root.rstrip("/")


def local_session(app_name: str = "popframe", cores: int | str = "*",
                  shuffle_partitions: int = 8, checkpoint_dir: str | None = None
                  ) -> SparkSession:
    """A local session for development runs and tests."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.codegen.maxFields", str(WIDE_FIELDS))
        .config("spark.driver.memory", os.environ.get("POPFRAME_DRIVER_MEMORY", "8g"))
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
