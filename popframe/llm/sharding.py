"""Stable weighted sharding by rendezvous hashing, in column expressions only.

Every shard draws a score from the record's key; the highest score wins.  A new
shard can therefore only take records for itself, and removing one only moves
its own.  A shard's chance is proportional to its weight.

A null key is a key like any other.  Equal keys share a shard.  Null text
counts as no bytes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOT_ROWS = 250_000


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Number of the winning shard; shard k has the weight ``weights[k]``, above 0."""
    def score(shard: int, weight: float) -> Column:
        # The hash's upper 53 bits as a fraction strictly between 0 and 1.
        drawn = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((F.lit(-float(weight)) / F.ln(drawn)).alias("score"), F.lit(shard).alias("shard"))

    scores = [score(k, w) for k, w in enumerate(weights)]
    return (F.greatest(*scores) if len(scores) > 1 else scores[0])["shard"]


def with_slots(rows: DataFrame, group: str, order: Sequence[str], slot: str = "slot") -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps, ordered within hashed blocks.

    Blocks of about ``SLOT_ROWS`` rows are numbered in parallel and then moved
    up by the sizes of the blocks before them, so no task holds a whole group.
    """
    blocks = max(1, math.ceil(rows.count() / SLOT_ROWS))
    dealt = rows.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    sizes = dealt.groupBy(group, "_block").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(group, "_block", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy(group, "_block").orderBy(*order)
    return (dealt.withColumn("_place", F.row_number().over(within) - 1).join(starts, [group, "_block"])
            .withColumn(slot, F.col("_start") + F.col("_place")).select(*rows.columns, slot))


def shard_documents(docs: DataFrame, weights: Sequence[float], next_weight: float = 1.0) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot, grown_shard) of every document.

    size is the text's UTF-8 bytes and one more; grown_shard is the shard once
    another one of weight ``next_weight`` has joined.
    """
    text = F.coalesce("text", F.lit(""))
    placed = docs.select(
        "doc_id", (F.octet_length(text).cast("bigint") + 1).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        rendezvous_shard(docs["doc_id"], weights).alias("shard"),
        rendezvous_shard(docs["doc_id"], [*weights, next_weight]).alias("grown_shard"))
    return with_slots(placed, "shard", ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", "shard", "slot", "grown_shard")
