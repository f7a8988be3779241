"""Publishing new keys of the wide table to an external SQL database.

The target table has the key (date, region, gender) as its primary key.
New rows are first written to a staging table through Spark's JDBC
writer in batches (idempotent: the staging table is replaced), then one
set-based ``INSERT … SELECT … WHERE NOT EXISTS`` moves the rows whose key
is absent into the target.  That last statement runs inside the database
as a single transaction, so a retried job never duplicates or overwrites
a published row (first write wins).
"""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popframe.schema import AGE_COLUMNS, KEY


def _column_types() -> str:
    cols = ["date DATE", "region VARCHAR(20)", "gender VARCHAR(5)"]
    cols += [f"{c} INT" for c in AGE_COLUMNS]
    return ", ".join(cols)


def _execute(spark: SparkSession, url: str, props: Mapping[str, str], statement: str) -> int:
    """Run one statement on the database through the JVM's JDBC driver."""
    jvm = spark.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        stmt = conn.createStatement()
        try:
            return int(stmt.executeUpdate(statement))
        finally:
            stmt.close()
    finally:
        conn.close()


def create_table_if_absent(spark: SparkSession, url: str, table: str, props: Mapping[str, str]) -> None:
    key = ", ".join(KEY)
    _execute(spark, url, props,
             f"CREATE TABLE IF NOT EXISTS {table} ({_column_types()}, PRIMARY KEY ({key}))")


def publish_new_keys(rows: DataFrame, url: str, table: str, props: Mapping[str, str],
                     batch_size: int = 10000, staging_table: str | None = None) -> int:
    """Insert-if-absent of wide rows into ``table``; returns rows inserted.

    ``rows`` must hold one row per key (resolve deliveries first).
    """
    spark = rows.sparkSession
    staging = staging_table or f"{table}_staging"
    create_table_if_absent(spark, url, table, props)
    wide = rows.select("date", "region", "gender",
                       *[F.col(c).cast("int").alias(c) for c in AGE_COLUMNS])
    (wide.write.format("jdbc").mode("overwrite")
        .option("url", url).option("dbtable", staging)
        .option("batchsize", str(batch_size))
        .option("truncate", "true")
        .option("createTableColumnTypes", "region VARCHAR(20), gender VARCHAR(5)")
        .options(**dict(props)).save())
    cols = ", ".join(["date", "region", "gender", *AGE_COLUMNS])
    on = " AND ".join(f"t.{k} = s.{k}" for k in KEY)
    return _execute(spark, url, props,
                    f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging} s "
                    f"WHERE NOT EXISTS (SELECT 1 FROM {table} t WHERE {on})")
