"""Intermediate tables on the shared storage of the session."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame

from popframe.session import checkpoint_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under ``spark.checkpoint.dir`` and read it back.

    Cuts the lineage, so that neither a lost executor nor a second use
    repeats the work behind it.  Every call gets a folder of its own.
    """
    path = f"{checkpoint_root(df.sparkSession)}/popframe/{name}-{uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fresh_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` does not use yet."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base = f"_{base}"
    return base
