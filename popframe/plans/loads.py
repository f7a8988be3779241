"""Jobs that write: backups, the staged table, the monthly load and exports.

None changes its input.  A load works on a target of its own that starts as a
copy of the published table.

Outputs go under ``popframe.output.dir`` when the session sets it, else
under ``<spark.checkpoint.dir>/popframe/output`` (shared storage on a
cluster), one folder per input table folder.
"""

from __future__ import annotations

import hashlib
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popframe.operators import census_quality as q
from popframe.operators import completeness, files, trends
from popframe.operators.wide import ages_array, row_total
from popframe.plans import census
from popframe.schema import FEMALE, KEY, MALE
from popframe.session import checkpoint_root
from popframe.sinks import backup, csv_export
from popframe.sinks.tables import append_absent
from popframe.sinks.tables import create_table_if_absent as create_table
from popframe.sinks.tables import replace_table as write_table
from popframe.sinks.tables import write_by, written_once
from popframe.sources.tables import census_lines, published_population


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get("popframe.output.dir", None)
    return (root or f"{checkpoint_root(spark)}/popframe/output").rstrip("/")


def _folder_for(table_dir: str) -> str:
    return hashlib.sha1(table_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]


def backup_path(spark: SparkSession, table_dir: str) -> str:
    return f"{output_root(spark)}/backup_repaired_files/{_folder_for(table_dir)}"


def backup_repaired_files(spark: SparkSession, table_dir: str, landed: DataFrame | None = None) -> DataFrame:
    """Back up the original lines of files needing a subtotal or shift repair.

    Adds only files not backed up before and returns the whole backup.  A
    caller that has the landed lines of these files already passes them.
    """
    lines = census_lines(spark, table_dir) if landed is None else landed
    parsed, path = files.parse_lines(lines), backup_path(spark, table_dir)
    new = backup.not_backed_up(q.repaired_files(files.file_flags(parsed)), path)
    backup.add_to_backup(q.original_lines(parsed, new), path)
    return backup.read_backup(spark, path).select("source_id", "file_name", "line_no", "reason", "line")


def _new_folder(spark: SparkSession, job: str) -> str:
    return f"{output_root(spark)}/{job}/{uuid4().hex}"


def _resolved(spark: SparkSession, table_dir: str) -> DataFrame:
    return files.to_published_shape(census.resolved_facts(spark, table_dir))


def load_months(spark: SparkSession, pub: DataFrame, delivered: DataFrame, target: str) -> int:
    """Start ``target`` as a copy of ``pub``, append the delivered rows whose key it lacks, and return their number.

    The delivered rows are stored beside the target first, so the files are
    cleaned once for the dates they touch and for the rows themselves.
    """
    write_by(pub, target, ["date"])
    typed = delivered.select(*(F.col(f.name).cast(f.dataType) for f in pub.schema))
    typed.write.parquet(f"{target}-delivered")
    return append_absent(spark.read.schema(typed.schema).parquet(f"{target}-delivered"), target, KEY, partition_by=["date"])


def _rows_by(table: DataFrame, keys: list[str], name: str) -> DataFrame:
    return table.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def insert_if_absent(spark: SparkSession, table_dir: str) -> DataFrame:
    """Load the newly delivered rows; per date, the rows stored before, those written and the population after."""
    pub = published_population(spark, table_dir)
    target = _new_folder(spark, "insert_if_absent")
    load_months(spark, pub, _resolved(spark, table_dir), target)
    after = spark.read.schema(pub.schema).parquet(target).groupBy("date").agg(
        F.count(F.lit(1)).alias("n"), F.sum(row_total()).cast("bigint").alias("population_after"))
    before = F.coalesce("before", F.lit(0).cast("bigint"))
    return after.join(_rows_by(pub, ["date"], "before"), "date", "left").select(
        "date", before.alias("rows_before"), (F.col("n") - before).alias("rows_written"), "population_after")


def apply_revisions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write the published table with every key's newest delivered counts, and tell what changed."""
    pub = published_population(spark, table_dir).select(*KEY, ages_array().cast("array<bigint>").alias("stored"))
    newest = files.newest_delivery(files.candidates(census.cleaned_wide(spark, table_dir)))
    met = pub.join(newest, list(KEY), "full")
    change = (F.when(F.col("stored").isNull(), "inserted")
              .when(F.col("counts").isNotNull() & ~F.col("stored").eqNullSafe(F.col("counts")), "revised").otherwise("unchanged"))
    revised = met.select(*KEY, change.alias("change"), F.coalesce("counts", "stored").alias("counts"))
    target = _new_folder(spark, "apply_revisions")
    write_by(files.to_published_shape(revised, "change"), target, ["date"])
    back = spark.read.schema(files.to_published_shape(revised, "change").schema).parquet(target)
    return back.select(*KEY, "change", ages_array().alias("counts"))


def _replace_staged(spark: SparkSession, table_dir: str, cleaned: DataFrame) -> DataFrame:
    """Replace the staged table of ``cleaned`` rows, one folder for each table folder, and read it back."""
    rows = files.to_published_shape(cleaned)
    version = write_table(rows, f"{output_root(spark)}/staged/{_folder_for(table_dir)}")
    return spark.read.schema(rows.schema).parquet(version)


def replace_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rebuild the staged table from all landed files; its rows with the counts as one list."""
    return _replace_staged(spark, table_dir, census.cleaned_wide(spark, table_dir)).select(*KEY, ages_array().alias("counts"))


def create_table_if_absent(spark: SparkSession, table_dir: str) -> DataFrame:
    """Create an empty population table; its columns as read back."""
    target = _new_folder(spark, "create_table_if_absent")
    create_table(spark, target, published_population(spark, table_dir).schema)
    columns = spark.read.parquet(target).dtypes
    return spark.createDataFrame([(k, *c) for k, c in enumerate(columns, 1)], "position int, column_name string, data_type string")


def write_clean_csv(spark: SparkSession, table_dir: str) -> DataFrame:
    """Export the cleaned rows as one CSV file for each landed file; the rows as read back."""
    target = _new_folder(spark, "clean_csv")
    csv_export.write_clean_csv(census.cleaned_wide(spark, table_dir), target)
    return csv_export.read_clean_csv(spark, target)


def monthly_refresh(spark: SparkSession, table_dir: str) -> DataFrame:
    """Back up, stage, load, and renew the region trend from the loaded table; unusable months are left out."""
    unusable = completeness.roc_months(completeness.UNUSABLE_MONTHS)
    checked = written_once(census.cleaned_wide(spark, table_dir, True), "cleaned_files")
    backup_repaired_files(spark, table_dir, files.repaired_originals(checked))
    cleaned = files.loadable_rows(checked)
    _replace_staged(spark, table_dir, cleaned)
    delivered = files.to_published_shape(files.resolve_first_delivery(files.candidates(cleaned)))
    pub = published_population(spark, table_dir)
    target = _new_folder(spark, "monthly_refresh")
    load_months(spark, pub, completeness.exclude_months(delivered, unusable), target)
    loaded = completeness.exclude_months(spark.read.schema(pub.schema).parquet(target), unusable)
    keys = ["date", "region"]
    return (trends.last_12_by_region(loaded, n_rows="after").join(_rows_by(pub, keys, "before"), keys, "left")
            .select(*keys, "monthly_total", (F.col("after") - F.coalesce("before", F.lit(0))).alias("new_rows")))


def trusted_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """The whole cleaning in one run, written as a table of its own: what analysts can take as the history.

    The newest delivery of every row counts, mistyped jumps become the mean of
    their neighbours, months missing from a series are filled from those
    around them, and months known to be unusable are left out.
    """
    backup_repaired_files(spark, table_dir)
    newest = files.newest_delivery(files.candidates(census.cleaned_wide(spark, table_dir))).where(F.col("gender").isin(MALE, FEMALE))
    usable = completeness.exclude_months(newest, completeness.roc_months(completeness.UNUSABLE_MONTHS))
    mended = written_once(q.repair_spikes(usable).withColumnRenamed("n_repaired", "n_replaced"), "mended_history")
    history = completeness.fill_between(mended)
    replaced = F.when(F.col("filled"), F.lit(0)).otherwise(F.col("n_replaced")).alias("n_replaced")
    finished = history.select(*KEY, "counts", replaced, "filled")
    version = write_table(finished, f"{output_root(spark)}/trusted_history/{_folder_for(table_dir)}")
    return spark.read.schema(finished.schema).parquet(version).select(finished.columns)
