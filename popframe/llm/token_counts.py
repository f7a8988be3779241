"""Document lengths in flat token files that have no index.

A token file is one long row of ids in which a separator ends each document; it
is read in blocks that take no notice of documents.  Each block is searched for
separators in one vectorised comparison and reports the lengths between them.
How many documents end before a block is a running sum over the blocks of its
file; with it, the pieces of a document that crosses blocks get the same number
and are added up.

A document may be empty (two separators in a row).  Tokens after a file's last
separator form a last, unclosed document.  Null or empty blocks hold no tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from popframe.llm.scratch import stored


def scan_blocks(blocks: DataFrame, separator: int, dtype: str = "<u2") -> DataFrame:
    """(file, block, lengths): tokens before, between and after the separators of each block."""

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = []
            for ids in batch["ids"]:
                tokens = np.frombuffer(ids.as_buffer() if ids.is_valid else b"", dtype)
                ends = np.flatnonzero(tokens == separator)
                lengths.append(np.diff(ends, prepend=-1, append=len(tokens)) - 1)
            yield pa.RecordBatch.from_arrays(
                [batch["file"], batch["block"], pa.array(lengths, pa.list_(pa.int64()))], ["file", "block", "lengths"])

    return blocks.select(F.col("file").cast("string"), F.col("block").cast("bigint"), "ids").mapInArrow(
        searched, "file string, block bigint, lengths array<bigint>")


def document_lengths(blocks: DataFrame, separator: int, dtype: str = "<u2") -> DataFrame:
    """(file, document, n_tokens, closed): every document of every file, numbered from 0.

    ``blocks`` has (file, block, ids BINARY), blocks numbered in file order.
    """
    scanned = stored(scan_blocks(blocks, separator, dtype), "token-blocks")
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    ended = scanned.select("file", "block", (F.size("lengths") - 1).cast("bigint").alias("ends"))
    before = ended.select("file", "block", F.coalesce(F.sum("ends").over(earlier), F.lit(0)).alias("before"))
    pieces = scanned.join(before, ["file", "block"]).select(
        "file", "before", F.size("lengths").alias("pieces"), F.posexplode("lengths").alias("place", "length"))
    documents = pieces.groupBy("file", (F.col("before") + F.col("place")).alias("document")).agg(
        F.sum("length").alias("n_tokens"), F.max(F.col("place") < F.col("pieces") - 1).alias("closed"))
    return documents.where("closed OR n_tokens > 0")
