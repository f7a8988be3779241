"""From raw documents to token ids, one written table after each stage.

Stages: drop text that a model of trusted text finds unlikely, drop repeated
lines, keep one document of each near-duplicate group, drop documents that hold
benchmark items, and encode the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popframe.llm import bpe, decontaminate, fluency, line_dedup, simhash
from popframe.llm.scratch import stored
from popframe.sources.tables import read_table


def likely_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose perplexity is usual for trusted text of their language."""
    return fluency.drop_unlikely(docs, read_table(spark, sf_dir, "labels"))


def new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines seen before; n_chars follows the new text."""
    rest = line_dedup.drop_repeated_lines(docs)
    return rest.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else rest


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def unleaked_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return decontaminate.drop_leaked(docs, read_table(spark, sf_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's token ids, with digests that prove the round trip."""
    return bpe.encode_documents(docs)


STAGES = [
    ("quality classifier", likely_text),
    ("line dedup", new_lines),
    ("near-duplicate removal", distinct_documents),
    ("benchmark decontamination", unleaked_documents),
    ("BPE encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each reads what the one before wrote."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
