"""SimHash near-duplicate documents through a Gray-order hierarchical index.

Documents get a 64-bit fingerprint; fingerprints that differ in few bits are
linked, and linked documents form a component named by its smallest doc_id.

The search never compares all fingerprints: distinct ones are dealt into cells
by bands of their bits (two that differ in d bits agree on one of d + 1 bands),
and inside a cell a tree over the Gray order drops whole groups whose shared
bits already differ too much.  Cells beyond a fixed size are split into parts
that meet pairwise, so no task holds an unbounded group.

Empty or null text has fingerprint 0 and is linked like any other.  Equal texts
share a fingerprint.  Rows with a null doc_id are fingerprinted and can connect
others, but never name a component.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from popframe.llm.components import connected_components
from popframe.llm.scratch import stored

HASH_SEED = 42
CELL_PRINTS = 16_384
FAN = 8
# Query-leaf pairs looked at together; bounds a task's memory when a whole
# cell lies within the limit.
FRONTIER = 1 << 22
SHINGLES_AT_ONCE = 1 << 18


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of a text's word shingles, repeats included.

    A-Z are lower-cased and words end at ASCII white space, which is what the
    bytes methods do.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    total = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, total, SHINGLES_AT_ONCE):
        part = words[start:start + SHINGLES_AT_ONCE + shingle_words - 1]
        shingles = zip(*(part[k:] for k in range(shingle_words))) if len(words) >= shingle_words else [words]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint BIGINT holding the 64 bits) for every document."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle_words) for t in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(bits.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(hashed, "doc_id bigint, fingerprint bigint")


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """Place of each value in the Gray order, where neighbours differ in one bit."""
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Tree over Gray-sorted fingerprints; a node holds the bits all its leaves share."""

    def __init__(self, prints: np.ndarray):
        self.order = np.argsort(gray_rank(prints))
        pattern, shared = prints[self.order], np.full(len(prints), ~np.uint64(0))
        self.levels = []
        while len(pattern) > FAN:
            starts = np.arange(0, len(pattern), FAN)
            every = np.bitwise_and.reduceat(pattern, starts)
            some = np.bitwise_or.reduceat(pattern, starts)
            common = np.bitwise_and.reduceat(shared, starts) & ~(every ^ some)
            # A child keeps only the bits its parent has not compared yet.
            self.levels.append((pattern, shared & ~np.repeat(common, FAN)[:len(pattern)]))
            pattern, shared = every & common, common
        self.levels.append((pattern, shared))

    def within(self, queries: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query position, fingerprint position) at ``limit`` or fewer differing bits."""
        top = len(self.levels[-1][0])
        query, node = np.repeat(np.arange(len(queries)), top), np.tile(np.arange(top), len(queries))
        differing = np.zeros(len(query), np.uint8)
        for depth, (pattern, mask) in enumerate(reversed(self.levels)):
            if depth:
                node = (node[:, None] * FAN + np.arange(FAN)).ravel()
                real = node < len(pattern)
                node, query, differing = node[real], np.repeat(query, FAN)[real], np.repeat(differing, FAN)[real]
            differing = differing + np.bitwise_count((queries[query] ^ pattern[node]) & mask[node])
            near = differing <= limit
            query, node, differing = query[near], node[near], differing[near]
        return query, self.order[node]


def _join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the trees of ``root`` linked by the pairs (a, b); the smaller root wins."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return root
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (up := root[root]).tobytes() != root.tobytes():
            root = up


def _cell_edges(cell: pd.DataFrame, limit: int) -> pd.DataFrame:
    """A spanning forest of the links in one cell, not every pair."""
    cell = cell.sort_values("fingerprint")
    prints = cell["fingerprint"].to_numpy().view(np.uint64)
    first, second = cell["part"].to_numpy() == cell["low"].to_numpy(), cell["part"].to_numpy() == cell["high"].to_numpy()
    asked, held = np.flatnonzero(first), np.flatnonzero(second)
    root = np.arange(len(prints))
    if len(asked) and len(held):
        index = GrayIndex(prints[held])
        step = max(1, FRONTIER // len(held))
        for start in range(0, len(asked), step):
            some = asked[start:start + step]
            a, b = index.within(prints[some], limit)
            root = _join_roots(root, some[a], held[b])
    moved = np.flatnonzero(root != np.arange(len(root)))
    signed = cell["fingerprint"].to_numpy()
    return pd.DataFrame({"a": signed[moved], "b": signed[root[moved]]})


def fingerprint_links(prints: DataFrame, limit: int) -> DataFrame:
    """Edges (a, b) that connect all distinct fingerprints within ``limit`` bits.

    Only enough edges to keep each group connected are returned, at most one
    for each fingerprint and cell.
    """
    width = 64 // (limit + 1)
    bits = min(width, 16, max(0, math.ceil(math.log2(max(1, prints.count()) / CELL_PRINTS))))
    bands = limit + 1 if bits else 1
    low_bits = (1 << bits) - 1
    cells = F.array(*(
        F.shiftrightunsigned("fingerprint", k * width).bitwiseAND(F.lit(low_bits)) + F.lit(k << 16) for k in range(bands)))
    dealt = prints.select("fingerprint", F.explode(cells).alias("cell"))
    # At most bands * 2^16 rows, whatever the input.
    parts = F.broadcast(dealt.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / CELL_PRINTS).cast("int").alias("parts")))
    met = (
        dealt.join(parts, "cell")
        .withColumn("part", F.pmod(F.xxhash64("fingerprint"), "parts").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("cell", "fingerprint", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    )
    return met.groupBy("cell", "low", "high").applyInPandas(lambda cell: _cell_edges(cell, limit), "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint BIGINT, component_id) for every document.

    component_id is the smallest doc_id that can be reached over links of at
    most ``max_bits`` differing bits, the document itself included.
    """
    marked = stored(fingerprints(docs, shingle_words), "fingerprints")
    prints = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")), "distinct-fingerprints")
    groups = connected_components(fingerprint_links(prints, max_bits), "fingerprint-stars")
    placed = prints.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "least_id", F.coalesce("component", "fingerprint").alias("component"))
    named = placed.groupBy("component").agg(F.min("least_id").alias("component_id"))
    # Stored, so that the join with the documents can split a fingerprint many share.
    of_print = stored(placed.join(named, "component").select("fingerprint", "component_id"), "fingerprint-groups")
    return marked.join(of_print, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One document of each component, that of the smallest doc_id; null ids stay.

    Where several rows of a component share that doc_id, one row of each text stays.
    """
    groups = stored(near_duplicates(docs, shingle_words, max_bits).where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.min(F.col("doc_id") == F.col("component_id")).alias("first"), F.count(F.lit(1)).alias("n"),
    ).where("n > 1 OR NOT first"), "repeated-documents")
    alone = docs.join(groups.select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    several = docs.join(groups.where("first").select("doc_id"), "doc_id", "left_semi").select(docs.columns)
    return alone.union(several.dropDuplicates(["doc_id", "text"]))
