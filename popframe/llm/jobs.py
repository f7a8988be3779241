"""Corpus jobs as functions of (spark, table_dir), each over its whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popframe.llm import (
    bpe, decontaminate, fluency, license_scan, line_dedup, quality_rules, repeated_text, secret_scan, sharding, simhash)
from popframe.sources.tables import read_table


def fluency_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Perplexity of every document under a model of trusted text, and whether its language's limit keeps it."""
    return fluency.perplexities(read_table(spark, table_dir, "documents"), read_table(spark, table_dir, "labels"))


def simhash_groups(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's fingerprint (16 hex digits) and the smallest doc_id of its near-duplicate group."""
    found = simhash.near_duplicates(read_table(spark, table_dir, "documents"), shingle_words=3, max_bits=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_shards(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's shard among eight equal ones, its slot there, and its shard if a ninth joins."""
    placed = sharding.shard_documents(read_table(spark, table_dir, "documents"), weights=[1.0] * 8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def quality_rule_verdicts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the rules keep it."""
    judged = quality_rules.judge(read_table(spark, table_dir, "documents"), read_table(spark, table_dir, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lang", "n_lines")


def line_dedup_texts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's text without repeated or almost repeated lines, with counts of what went."""
    rest, counts = line_dedup.dedup_lines(read_table(spark, table_dir, "documents").select("doc_id", "text"))
    return rest.select("doc_id", f"{counts}.*", "text")


def benchmark_leaks(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its retrieval score and overlaps."""
    return decontaminate.benchmark_leaks(read_table(spark, table_dir, "documents"), read_table(spark, table_dir, "benchmark"))


def bpe_round_trip(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's number of byte-level BPE tokens and digests of its ids and its decoded text."""
    return bpe.encode_documents(read_table(spark, table_dir, "documents"), with_ids=False)


def license_notices(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every licence notice in a document, with its family."""
    return license_scan.license_notices(read_table(spark, table_dir, "documents"))


def secret_spans(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's secrets: counts by kind, and where they stand."""
    found = secret_scan.scan_secrets(read_table(spark, table_dir, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_entropy")


def unrepeated_texts(spark: SparkSession, table_dir: str) -> DataFrame:
    """How many bytes of every document stand in long strings found elsewhere too, and a digest of the rest."""
    docs, name = repeated_text.cut_repeats(read_table(spark, table_dir, "documents").select("doc_id", "text"))
    removed = F.col(f"{name}.removed")
    return docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        F.aggregate(removed, F.lit(0).cast("bigint"), lambda total, span: total + span["end"] - span["start"]).alias("n_removed"),
        F.size(removed).cast("bigint").alias("n_spans"), F.sha2(f"{name}.kept", 256).alias("kept_sha256"))
