"""Grouping of spelling variants: words one letter apart, and the form that prevails.

Letters are hashed to a few symbols, so that many words share a reduced one.
Each word generates the reduced words one edit away from its own and meets the
words that have them; only those pairs are compared letter by letter.  A pair is
generated from one side: from the longer word, or, of equally long ones, from
that with the smaller symbol at the changed place.

Words are runs of letters (A-Z, a-z and U+00C0 to U+00FF) of a whole text, with
A-Z in lower case.  Null and empty texts have none.  Repeated rows count each
time, and columns other than the text are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from popframe.llm.scratch import stored

SYMBOLS = 8
LETTERS = "".join(map(chr, [*range(97, 123), *range(0xC0, 0x100)]))
LOWER = {upper: upper + 32 for upper in range(65, 91)}
# Distinct words that a task counts before it passes them on.
COUNTED_AT_ONCE = 500_000


def word_counts(docs: DataFrame, min_chars: int = 7, min_count: int = 2) -> DataFrame:
    """(word, n) of all words of at least ``min_chars`` characters that occur at least ``min_count`` times."""
    run = re.compile(f"[A-Za-zÀ-ÿ]{{{min_chars},}}")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        some = lambda: pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])
        for batch in batches:
            for text in batch[0]:
                seen.update(run.findall((text.as_py() or "").translate(LOWER)))
                if len(seen) >= COUNTED_AT_ONCE:
                    yield some()
                    seen.clear()
        yield some()

    return docs.select("text").mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(
        F.col("n") >= min_count)


def reduced(word: Column, symbols: int = SYMBOLS) -> Column:
    """The word with every letter replaced by one of a few digits."""
    return F.translate(word, LETTERS, "".join(str(ord(letter) % symbols) for letter in LETTERS))


def reduced_neighbours(short: Column, symbols: int = SYMBOLS) -> Column:
    """Reduced words that equal ``short``, lack one of its symbols, or have a greater one at one place."""
    places = F.sequence(F.lit(1), F.length(short))

    def with_symbol(new: str, where: Column) -> Column:
        return F.transform(where, lambda at: F.concat(F.substring(short, F.lit(1), at - 1), F.lit(new), F.substring(short, at + 1, F.length(short))))

    def less_than(new: str) -> Column:
        return F.filter(places, lambda at: F.substring(short, at, F.lit(1)) < new)

    greater = [with_symbol(str(s), less_than(str(s))) for s in range(1, symbols)]
    return F.array_distinct(F.concat(F.array(short), with_symbol("", places), *greater))


def near_words(words: DataFrame, symbols: int = SYMBOLS) -> DataFrame:
    """(word, n, near, near_n): every two words that differ by one inserted, deleted or replaced character, both ways round."""
    keyed = words.select("word", "n", reduced(F.col("word"), symbols).alias("short"))
    held = keyed.select("short", F.col("word").alias("near"), F.col("n").alias("near_n"))
    asking = keyed.select("word", "n", F.explode(reduced_neighbours(F.col("short"), symbols)).alias("short"))
    fewer = F.length("word") - F.length("near")
    # Where letters are hashed alike, both words generate the other.
    once = (fewer == 1) | ((fewer == 0) & ((F.col("short") != reduced(F.col("word"), symbols)) | (F.col("word") < F.col("near"))))
    met = stored(asking.join(held, "short").where(once & (F.levenshtein("word", "near", 1) == 1)).drop("short"), "near-words")
    return met.select("word", "n", "near", "near_n").union(met.select("near", "near_n", "word", "n"))


def spelling_forms(words: DataFrame, ratio: int = 10, symbols: int = SYMBOLS) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for distinct words (word, n).

    form is the most frequent near word (ties: the first in code-point order) if
    it is at least ``ratio`` times as frequent, else null.  root follows forms to
    the last; it is the word itself if it has none.
    """
    words = stored(words.select("word", "n"), "words")
    near = near_words(words, symbols).groupBy("word", "n").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best"))
    found = stored(near.select("word", "n_near", *(
        F.when(-F.col("best.less") >= ratio * F.col("n"), value).alias(name)
        for name, value in (("form", F.col("best.form")), ("form_n", -F.col("best.less"))))), "forms")
    roots, moved = found.where("form IS NOT NULL").select("word", F.col("form").alias("root")), True
    while moved:  # each round doubles the steps taken; a chain has few, as counts multiply by ratio
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = stored(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots, moved = stepped.drop("moved"), not stepped.where("moved").isEmpty()
    return words.join(found, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"), "form_n")
