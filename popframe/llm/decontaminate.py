"""Benchmark leaks in training text: BM25 retrieval, then an overlap check.

The benchmark is the indexed side.  Its BM25 postings are computed as tables
and sent out in blocks of bounded size; every document is cut into overlapping
passages, and each passage queries the index for all items whose score reaches
a fixed share of what the item scores against itself.

As in block-max WAND, upper bounds spare most of the scoring.  First only an
item's heavy terms are looked up; a passage goes on if their weights and all of
the item's light ones together could reach the threshold.  For those passages,
whole blocks of items are dropped when the sum of the terms' largest weights in
the block is too low, and only the others are scored.  Both tests are exact.

A retrieved item counts as leaked when its question and its answer (its last
line, or last sentence) each have at least 80 % of their five-word shingles in
the text around the passage; parts under five words must occur whole.

Null or empty documents and items never match.  Repeated benchmark rows are
reported once, and equal texts under several ids once for each id.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from popframe.llm.scratch import stored

PASSAGE_WORDS = 128
STRIDE_WORDS = 64
SHINGLE_WORDS = 5
ITEM_BLOCK = 32
# Postings sent to the executors at once; more are searched in further passes.
POSTINGS_AT_ONCE = 1_000_000
K1, B = 1.2, 0.75

# Share of the threshold that an item's most common terms may add up to
# without being looked for first.
LIGHT = 0.4

# Everything in ASCII but letters and digits separates words.
_SPACED = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
_LAST_PART = re.compile(r"\s*\n\s*|(?<=[.!?])\s+")


def words(text: str | None) -> list[str]:
    """Words in lower case, without ASCII punctuation."""
    return (text or "").lower().encode("utf-8", "replace").translate(_SPACED).decode("utf-8").split()


def question_and_answer(text: str) -> tuple[list[str], list[str]]:
    """Words before the last line (or else sentence) of an item, and of that last part."""
    text = text.strip()
    breaks = [m for m in _LAST_PART.finditer(text)]
    lines = [m for m in breaks if "\n" in m[0]] or breaks
    cut = lines[-1] if lines else None
    question, answer = (words(text[:cut.start()]), words(text[cut.end():])) if cut else ([], words(text))
    return question or answer, answer or question


def _shingles(of: list[str], size: int) -> set[tuple[str, ...]]:
    return set(zip(*(of[k:] for k in range(size))))


def overlap(part: list[str], text: list[str]) -> float:
    """Share of the part's five-word shingles (all its words, if fewer) that ``text`` has."""
    size = min(SHINGLE_WORDS, len(part))
    wanted = _shingles(part, size)
    return len(wanted & _shingles(text, size)) / len(wanted)


def postings(benchmark: DataFrame) -> DataFrame:
    """(item, term, weight): BM25 weights, divided by the item's score against itself.

    For items longer than a passage's stride the divisor shrinks in
    proportion, because a passage can only hold a part of them.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(item, term, n, len(found)) for item, text in zip(batch["item"].to_pylist(), batch["text"].to_pylist())
                    for found in [words(text)] for term, n in Counter(found).items()]
            yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=["item", "term", "n", "length"]).astype(
                {"item": "int64", "term": "object", "n": "int64", "length": "int64"}), preserve_index=False)

    terms = stored(benchmark.mapInArrow(counted, "item bigint, term string, n bigint, length bigint"), "benchmark-terms")
    size = terms.select("item", "length").distinct().agg(F.count(F.lit(1)).alias("items"), F.avg("length").alias("mean")).first()
    rarity = terms.groupBy("term").agg(F.log1p((size["items"] - F.count(F.lit(1)) + 0.5) / (F.count(F.lit(1)) + 0.5)).alias("idf"))
    norm = F.col("n") + K1 * (1 - B + B * F.col("length") / F.lit(size["mean"] or 1.0))
    weighed = terms.join(rarity, "term").withColumn("weight", F.col("idf") * F.col("n") * (K1 + 1) / norm)
    own = weighed.groupBy("item").agg((F.sum("weight") * F.least(F.lit(1.0), STRIDE_WORDS / F.max("length"))).alias("own"))
    return weighed.join(own, "item").select("item", "term", (F.col("weight") / F.col("own")).alias("weight"))


class PassageIndex:
    """Inverted index of benchmark items with block maxima."""

    def __init__(self, items: list[tuple[int, str]], weights: pd.DataFrame, threshold: float):
        self.threshold = threshold
        self.items = [(item, *question_and_answer(text)) for item, text in items]
        place = {item: k for k, (item, _) in enumerate(items)}
        weights = weights.assign(place=weights["item"].map(place).astype("int64")).sort_values(["term", "place"])
        self.lists = {
            term: (rows["place"].to_numpy(), rows["weight"].to_numpy()) for term, rows in weights.groupby("term", sort=False)}
        self.blocks = {}
        for term, (where, weight) in self.lists.items():
            block, first = np.unique(where // ITEM_BLOCK, return_index=True)
            self.blocks[term] = block, np.maximum.reduceat(weight, first)
        lightest = weights.sort_values(["place", "weight"])
        light = lightest.groupby("place")["weight"].cumsum() < LIGHT * threshold
        self.light = np.bincount(lightest["place"][light], lightest["weight"][light], len(items))
        heavy = lightest[~light].sort_values("term")
        terms, self.first, self.sizes = np.unique(heavy["term"].to_numpy(str), return_index=True, return_counts=True)
        self.heavy = {str(term): k for k, term in enumerate(terms)}
        self.heavy_place, self.heavy_weight = heavy["place"].to_numpy(), heavy["weight"].to_numpy()

    def promising(self, found: list[str]) -> np.ndarray:
        """Numbers of the passages in which some item's upper bound reaches the threshold."""
        codes = np.array([self.heavy.get(w, -1) for w in found], np.int64)
        at = np.flatnonzero(codes >= 0)
        stride = at // STRIDE_WORDS
        passage, term = np.concatenate([stride, np.maximum(stride - 1, 0)]), np.tile(codes[at], 2)
        passage, term = np.divmod(np.unique(passage * len(self.heavy) + term), max(1, len(self.heavy)))
        sizes = self.sizes[term]
        posting = np.arange(sizes.sum()) + np.repeat(self.first[term] - np.cumsum(sizes) + sizes, sizes)
        pair, of = np.unique(np.repeat(passage, sizes) * len(self.items) + self.heavy_place[posting], return_inverse=True)
        most = np.bincount(of, self.heavy_weight[posting], len(pair)) + self.light[pair % len(self.items)]
        return np.unique(pair[most >= self.threshold - 1e-9] // len(self.items))

    def retrieve(self, passage: list[str]) -> list[tuple[int, float]]:
        """All (item place, score) that reach the threshold."""
        terms = [t for t in set(passage) if t in self.lists]
        block, most = (np.concatenate(x) for x in zip(*(self.blocks[t] for t in terms)))
        live = np.bincount(block, most, len(self.items) // ITEM_BLOCK + 1) >= self.threshold - 1e-9
        if not live.any():
            return []
        where, weight = (np.concatenate(x) for x in zip(*(self.lists[t] for t in terms)))
        scored = live[where // ITEM_BLOCK]
        score = np.bincount(where[scored], weight[scored], len(self.items))
        return [(int(k), float(score[k])) for k in np.flatnonzero(score >= self.threshold)]

    def leaks(self, text: str | None, share: float) -> Iterator[tuple[int, float, float, float]]:
        """(item, score, question overlap, answer overlap) of every item that leaked into ``text``."""
        found = words(text)
        if self.heavy.keys().isdisjoint(found):
            return
        best: dict[int, tuple[float, float, float]] = {}
        for start in (self.promising(found) * STRIDE_WORDS).tolist():
            for place, score in self.retrieve(found[start:start + PASSAGE_WORDS]):
                _, question, answer = self.items[place]
                around = len(question) + len(answer)
                text_near = found[max(0, start - around):start + PASSAGE_WORDS + around]
                both = overlap(question, text_near), overlap(answer, text_near)
                if min(both) >= share:
                    best[place] = max(best.get(place, (0.0, 0.0, 0.0)), (score, *both))
        for place, values in best.items():
            yield self.items[place][0], *values


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.5, share: float = 0.8) -> DataFrame:
    """(doc_id, item_id, score, question_overlap, answer_overlap), one row for each leaked item of a document."""
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, item bigint, score double, question_overlap double, answer_overlap double"
    items = stored(benchmark.select("item_id", "text", F.xxhash64("text").alias("item")).distinct(), "benchmark-items")
    weights = stored(postings(items.select("item", "text").distinct()), "benchmark-postings")
    blocks = max(1, -(-weights.count() // POSTINGS_AT_ONCE))

    def search(block: int) -> DataFrame:
        own = F.pmod("item", F.lit(blocks)) == block
        held = items.where(own).where("text IS NOT NULL").select("item", "text").distinct().join(weights, "item", "left_semi")
        index = spark.sparkContext.broadcast(
            PassageIndex([tuple(r) for r in held.orderBy("item").collect()], weights.where(own).toArrow().to_pandas(), threshold))

        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(k, *leak) for k, text in enumerate(batch["text"]) for leak in index.value.leaks(text.as_py(), share)]
                if rows:
                    at, *columns = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [batch["doc_id"].take(pa.array(at)), *map(pa.array, columns)],
                        ["doc_id", "item", "score", "question_overlap", "answer_overlap"])

        return texts.mapInArrow(found, schema)

    matched = reduce(DataFrame.union, map(search, range(blocks)))
    return matched.join(items.select("item", "item_id"), "item").select(
        "doc_id", "item_id", "score", "question_overlap", "answer_overlap")


def drop_leaked(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.5, share: float = 0.8) -> DataFrame:
    """The documents into which no benchmark item leaked, columns unchanged; null ids stay."""
    leaked = stored(benchmark_leaks(docs, benchmark, threshold, share).select("doc_id").distinct(), "leaked-documents")
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)
