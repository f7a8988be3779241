"""Removal of long strings that occur more than once, by a logarithmic family of suffix arrays.

Texts are taken as UTF-8.  Every byte covered by a ``size``-byte string that also
starts anywhere else, in the same text or another, is removed; all occurrences
go, and strings never cross documents.

A suffix array of every byte would be many times the text.  Each string of
``size`` bytes is therefore represented by the least hash of the ``head``-byte
strings in it: equal strings have the same one, and neighbouring strings mostly
share theirs, so a text gives one entry for each run of them.  Entries are kept
in the order of these hashes, with their places in the texts.

New batches get an array of their own, which is scanned together with those of
the existing levels for heads that occur twice.  Before a batch is added, levels
of equal size are merged, so an entry is rewritten only as often as the
collection doubles.

A run that equals another one is repeated as a whole.  Of the others with a head
in common, the strings are compared again by longer heads, and at last by all
their bytes.

Null text counts as empty.  Rows with equal texts are each other's copies,
whatever their ids, so a null or repeated doc_id changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from popframe.llm.scratch import fresh_name, stored

SIZE = 400
BATCHES = 4
# Hashes of 8 bytes that may be sent to every executor; more are joined by a shuffle.
SENT_ROWS = 1_000_000
# Entries that a task holds before it passes them on.
ENTRIES_AT_ONCE = 10_000
_ENTRY = "head bigint, run bigint, times int, text_hash bigint, first int, last int"
_MIX, _STIR = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def string_hashes(data: bytes, size: int) -> np.ndarray:
    """64-bit hash of the ``size`` bytes from every place; ``size`` is 8 at least."""
    hashes = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).copy()
    known = 8
    while known < size:
        # The second half may overlap the first.
        step = min(known, size - known)
        one, other = hashes[:-step], hashes[step:]
        hashes = (one * _MIX) ^ ((other + (one >> np.uint64(32))) * _STIR)
        hashes ^= hashes >> np.uint64(29)
        known += step
    return hashes


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Least of every ``width`` neighbouring values, from running minima of blocks."""
    blocks = np.append(values, np.full(-len(values) % width, ~np.uint64(0))).reshape(-1, width)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[:len(values) - width + 1], before[width - 1:len(values)])


def string_runs(data: bytes, size: int, head: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(least hash, how often it occurs here, first place, last place) of each run of ``size``-byte strings."""
    hashes, width = string_hashes(data, head), size - head + 1
    least = sliding_min(hashes, width)
    first = np.append(0, np.flatnonzero(least[1:] != least[:-1]) + 1)
    last = np.append(first[1:], len(least)) - 1
    # A place counts if its hash is the least of a string around it.
    around = np.pad(~least, width - 1, constant_values=~np.uint64(0))
    chosen, times = np.unique(hashes[~sliding_min(around, width) >= hashes], return_counts=True)
    return least[first], times[np.searchsorted(chosen, least[first])], first, last


def suffix_entries(texts: DataFrame, size: int, head: int) -> DataFrame:
    """Entries (head, run, times, text_hash, first, last) of texts (text_hash, text, places ARRAY<BIGINT>).

    places packs the first and last places of the strings to look at; null: all of them.
    """

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = [np.concatenate(values) for values in zip(*rows)] if rows else [np.empty(0)] * 6
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int32()]
        return pa.RecordBatch.from_arrays(
            [pa.array(values.astype(t.to_pandas_dtype())) for values, t in zip(columns, types)],
            ["head", "run", "times", "text_hash", "first", "last"])

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for key, text, places in zip(*(batch[k] for k in range(3))):
                data = text.as_py().encode("utf-8", "replace")
                for start, end in joined_places(places.values.to_numpy()) if places.is_valid else [(0, len(data) - size)]:
                    part = data[start:end + size]
                    if len(part) < size:
                        continue
                    least, times, first, last = string_runs(part, size, head)
                    run = np.array([xxhash.xxh64_intdigest(part[a:b]) for a, b in zip(first.tolist(), (last + size).tolist())], np.uint64)
                    rows.append((least.view(np.int64), run.view(np.int64), np.minimum(times, 2), np.full(len(first), key.as_py()), first + start, last + start))
                    held += len(first)
                    if held >= ENTRIES_AT_ONCE:
                        yield batch_of(rows)
                        rows, held = [], 0
        yield batch_of(rows)

    return texts.select("text_hash", "text", "places").mapInArrow(entries, _ENTRY)


def packed(first: Column, last: Column) -> Column:
    return F.shiftleft(first.cast("bigint"), 32).bitwiseOR(last.cast("bigint"))


def joined_places(places: np.ndarray) -> list[tuple[int, int]]:
    """Packed ranges of places in order, those that touch or overlap as one."""
    places = np.sort(places)
    first, last = places >> 32, np.maximum.accumulate(places & 0xFFFFFFFF)
    opens = np.append(True, first[1:] > last[:-1] + 1)
    return list(zip(first[opens].tolist(), last[np.append(opens[1:], True)].tolist()))


class SuffixArrays:
    """Sorted entry tables of geometrically growing size."""

    def __init__(self) -> None:
        self.levels: list[tuple[int, DataFrame]] = []

    def append(self, entries: DataFrame) -> DataFrame:
        """Add a batch; returns the heads that it shares with itself or with what was there."""
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (size, newer), (_, older) = self.levels.pop(), self.levels.pop()
            # The other columns spread a head that many entries have.
            self.levels.append((2 * size, stored(older.union(newer).orderBy("head", "text_hash", "first"), "merged-suffixes")))
        new = stored(entries.sortWithinPartitions("head"), "suffixes")
        scanned = [new.select("head", "times", F.lit(True).alias("new"))]
        scanned += [level.select("head", "times", F.lit(False).alias("new")) for _, level in self.levels]
        self.levels.append((1, new))
        met = reduce(DataFrame.union, scanned).groupBy("head").agg(F.sum("times").alias("times"), F.max("new").alias("new"))
        return stored(met.where("new AND times > 1").select("head"), "shared-heads")

    def entries(self) -> DataFrame:
        return reduce(DataFrame.union, (level for _, level in self.levels))


def _sent(few: DataFrame) -> DataFrame:
    """``few`` marked for broadcast if it is small enough, else as it is."""
    return F.broadcast(few) if few.count() <= SENT_ROWS else few


def _judged(entries: DataFrame, shared: DataFrame) -> DataFrame:
    """(text_hash, place BIGINT, run, whole, open) of runs with a shared head.

    whole: an equal run exists, so all its strings are repeated.  open: a run of
    the same head has no equal, and may share some strings with this one.
    """
    runs = stored(entries.groupBy("run").agg(F.min("head").alias("head"), F.count(F.lit(1)).alias("n")).join(
        shared.distinct(), "head", "left_semi"), "shared-runs")
    alone = runs.where("n = 1").select("head").distinct().withColumn("open", F.lit(True))
    fates = runs.join(alone, "head", "left").select("run", (F.col("n") > 1).alias("whole"), F.coalesce("open", F.lit(False)).alias("open"))
    return stored(entries.join(fates, "run").select(
        "text_hash", packed(F.col("first"), F.col("last")).alias("place"), "run", "whole", "open"), "judged-runs")


def repeated_places(docs: DataFrame, size: int = SIZE, batches: int = BATCHES) -> DataFrame:
    """(text_hash, places ARRAY<BIGINT>): where repeated strings start in each text that has any, as packed ranges."""
    texts = docs.where(F.octet_length("text") >= size).select(F.xxhash64("text").alias("text_hash"), "text")
    heads = [size // 2, size - size // 8, size]
    index, shared = SuffixArrays(), []
    for k in range(batches):
        batch = texts.where(F.pmod("text_hash", F.lit(batches)) == k).withColumn("places", F.lit(None).cast("array<bigint>"))
        shared.append(index.append(suffix_entries(batch, size, heads[0])))
    judged = _judged(index.entries(), reduce(DataFrame.union, shared))
    found = [judged.where("whole")]
    for head in heads[1:]:
        # One of several equal runs is enough to compare others with.
        left = stored(judged.where("open").dropDuplicates(["run"]).groupBy("text_hash").agg(F.collect_list("place").alias("places")), "open-places")
        again = texts.join(_sent(left.select("text_hash")), "text_hash", "left_semi").dropDuplicates(["text_hash"]).join(left, "text_hash")
        entries = stored(suffix_entries(again, size, head), "finer-suffixes")
        judged = _judged(entries, entries.groupBy("head").agg(F.sum("times").alias("times")).where("times > 1").select("head"))
        found.append(judged if head == size else judged.where("whole"))
    places = reduce(DataFrame.union, (part.select("text_hash", "place") for part in found)).distinct()
    return places.groupBy("text_hash").agg(F.collect_list("place").alias("places"))


_SPANS = T.ArrayType(T.StructType().add("start", "integer").add("end", "integer"))


@F.pandas_udf(T.StructType().add("removed", _SPANS).add("kept", "binary"))
def _without(texts: pd.Series, places: pd.Series, sizes: pd.Series) -> pd.DataFrame:
    removed, kept = [], []
    for text, ranges, size in zip(texts, places, sizes):
        data, spans = text.encode("utf-8", "replace"), []
        for first, last in joined_places(ranges):
            if spans and first <= spans[-1]["end"]:
                spans[-1]["end"] = last + size
            else:
                spans.append({"start": first, "end": last + size})
        edges = [0, *(edge for span in spans for edge in span.values()), len(data)]
        removed.append(spans)
        kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
    return pd.DataFrame({"removed": removed, "kept": kept})


def cut_repeats(docs: DataFrame, size: int = SIZE, batches: int = BATCHES) -> tuple[DataFrame, str]:
    """``docs`` with an added column, and its name.

    It is a STRUCT<removed ARRAY<STRUCT<start, end>>, kept BINARY>: the removed
    bytes as maximal runs, and the rest.  A cut may split a character, so the
    rest need not be valid UTF-8.
    """
    name, key = fresh_name(docs, "repeats"), fresh_name(docs, "text_hash")
    found = stored(repeated_places(docs, size, batches).withColumnsRenamed({"text_hash": key, "places": f"{key}_places"}), "repeated-places")
    marked, touched = docs.withColumn(key, F.xxhash64("text")), _sent(found.select(key))
    cut = marked.join(touched, key, "left_semi").join(found, key).withColumn(name, _without("text", f"{key}_places", F.lit(size)))
    whole = F.struct(
        F.array().cast(_SPANS).alias("removed"),
        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("kept"))
    rest = marked.join(touched, key, "left_anti").withColumn(name, whole)
    columns = [*docs.columns, name]
    return cut.select(columns).union(rest.select(columns)), name
