"""Jobs over the landed monthly files (``census_lines``).

Each job parses the stored lines once, computes the per-file repair flags
with one aggregation, and derives its report from the flagged lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popframe.operators import census_quality as q
from popframe.operators import files, portal
from popframe.sinks.tables import written_once
from popframe.sources.tables import census_lines, download_log, portal_pages, published_population


def _parsed(spark: SparkSession, table_dir: str, of_files: DataFrame | None = None) -> DataFrame:
    lines = census_lines(spark, table_dir)
    return files.parse_lines(lines if of_files is None else lines.join(of_files, files.FILE_KEY, "left_semi"))


def _parsed_and_flags(spark: SparkSession, table_dir: str, only_dated: bool = False, of_files: DataFrame | None = None):
    parsed = _parsed(spark, table_dir, of_files)
    parsed = files.dated_files(parsed) if only_dated else parsed
    return parsed, files.file_flags(parsed)


def _status(spark: SparkSession, table_dir: str, only_dated: bool = False, of_files: DataFrame | None = None) -> DataFrame:
    parsed, flags = _parsed_and_flags(spark, table_dir, only_dated, of_files)
    return files.line_status(files.with_flags(parsed, flags))


def cleaned_wide(spark: SparkSession, table_dir: str, with_originals: bool = False, of_files: DataFrame | None = None) -> DataFrame:
    """Cleaned wide rows (one per loadable line, counts as an array), on request with the lines of repaired files.

    ``of_files`` (source_id, file_name) limits them to these files.
    """
    # A repaired file is backed up whatever its name.
    return files.clean_rows(_status(spark, table_dir, not with_originals, of_files), with_originals)


def scan_monthly_csv(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every landed file's data rows with file identity, order and own layout."""
    return q.scan_rows(_status(spark, table_dir))


def file_repair_flags(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per landed file: layout, subtotal and shift flags, ROC month."""
    _, flags = _parsed_and_flags(spark, table_dir)
    return flags.drop("header_width")


def clean_monthly_files(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every landed file repaired and normalised into long rows."""
    return files.explode_counts(cleaned_wide(spark, table_dir))


def quarantine_bad_files(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every raw data line that cannot be loaded, with the reason."""
    return q.quarantine(_status(spark, table_dir))


def repair_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Files changed by the subtotal pass and by the shift pass."""
    _, flags = _parsed_and_flags(spark, table_dir)
    return q.repair_report(flags)


def audit_domains(spark: SparkSession, table_dir: str) -> DataFrame:
    """Cleaned region and gender values with their row counts."""
    return q.audit_domains(cleaned_wide(spark, table_dir))


def audit_value_types(spark: SparkSession, table_dir: str) -> DataFrame:
    """Kinds of raw values in the count cells."""
    return q.audit_value_types(_parsed(spark, table_dir))


def late_files(spark: SparkSession, table_dir: str) -> DataFrame:
    """Files that landed more than 45 days after their month end."""
    _, flags = _parsed_and_flags(spark, table_dir)
    return q.late_files(flags)


def source_freshness(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per dataset: newest month, last landing and gaps in its history."""
    _, flags = _parsed_and_flags(spark, table_dir)
    return q.source_freshness(flags)


def _candidates(spark: SparkSession, table_dir: str, of_files: DataFrame | None = None) -> DataFrame:
    return files.candidates(cleaned_wide(spark, table_dir, of_files=of_files))


def duplicate_deliveries(spark: SparkSession, table_dir: str) -> DataFrame:
    """Keys delivered by several files and whether the deliveries agree.

    Most files repeat no key of another and need not be cleaned.  The list of
    the others is stored first, so that Spark knows its size: while it is short,
    the remaining lines leave before they are shuffled.
    """
    shared = written_once(files.files_sharing_keys(census_lines(spark, table_dir)), "files_sharing_keys")
    return q.duplicate_deliveries(_candidates(spark, table_dir, shared))


def revision_conflicts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Delivered rows that disagree with the already published row."""
    return q.revision_conflicts(_candidates(spark, table_dir),
                                published_population(spark, table_dir))


def resolved_facts(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per key from its earliest-landed delivery (counts as an array)."""
    return files.resolve_first_delivery(_candidates(spark, table_dir))


def versioned_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every delivered version of each monthly row and when it was the newest, to reproduce any past state."""
    return files.delivered_versions(_candidates(spark, table_dir))


def month_error_rates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Share of each dataset-month's rows that are misaligned or contradict their own total."""
    return q.month_error_rates(_status(spark, table_dir))


def published_row_lineage(spark: SparkSession, table_dir: str) -> DataFrame:
    """The file line and the download behind every published row."""
    downloads = portal.file_downloads(portal_pages(spark, table_dir), download_log(spark, table_dir))
    return q.row_lineage(published_population(spark, table_dir), resolved_facts(spark, table_dir),
                         census_lines(spark, table_dir), downloads)


def detect_spikes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mistyped counts far from both neighbouring months, with a replacement."""
    return q.detect_spikes(resolved_facts(spark, table_dir))


def ingest_monthly_files(spark: SparkSession, table_dir: str) -> DataFrame:
    """The resolved deliveries in the published table's wide shape."""
    return files.to_published_shape(resolved_facts(spark, table_dir))


def ingest_spike_repaired(spark: SparkSession, table_dir: str) -> DataFrame:
    """Resolved deliveries in the published shape, mistyped spikes repaired.

    ``n_repaired`` counts the ages of each row that were replaced by the
    rounded mean of the neighbouring months.
    """
    return files.to_published_shape(q.repair_spikes(resolved_facts(spark, table_dir)), "n_repaired")


def new_published_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Resolved rows whose key is not yet published: what the next load appends.

    The anti-join on the whole key accepts or ignores a row as a unit, so a
    revision of a stored row never overwrites it (first write wins).
    """
    stored_keys = published_population(spark, table_dir).select("date", "region", "gender")
    new = resolved_facts(spark, table_dir).join(stored_keys, ["date", "region", "gender"], "left_anti")
    return files.to_published_shape(new)
