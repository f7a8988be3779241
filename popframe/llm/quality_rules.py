"""Rule-based quality filter whose cutoffs are proved on labelled documents.

Fixed base rules reject texts that are too short or repeat themselves.  Further
rules compare a rate (symbols, repeated words, repeated lines, word length)
with a cutoff for each language.  The cutoffs of all rules tighten together, in
the levels of ``CUTOFFS``.  A level is used only if labelled good documents prove
that it rejects few of them: the exact binomial probability of seeing so few false
rejections by any of its rules, were the true rate ``FALSE_REJECTION``, must be
below the error level.  Levels are tried from lenient to strict and the first
failure ends the series, which needs no correction; the error level is divided by
the number of languages.  With ``CONFIDENCE`` for all languages together, the rules
reject at most ``FALSE_REJECTION`` of the good documents of any.

Everything is column expressions, aggregations and joins.  Null text has no
words.  A null language is one of its own; a language with too few labelled
documents gets no cutoffs, so only the base rules apply to it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from popframe.llm.scratch import stored

FALSE_REJECTION = 0.02
CONFIDENCE = 0.95
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
_SPACE = r"[\x20\x09-\x0D]+"
_SYMBOL = "[#*$%&|<>]"

# Rates and their cutoffs, one for each level from lenient to strict.
CUTOFFS = {
    "symbols_per_100_words": (400, 300, 200, 150, 100, 75, 50, 35, 25, 15, 10, 5),
    "repeated_words_percent": (48, 45, 43, 40, 38, 35, 30, 28, 25, 20, 15, 10),
    "repeated_lines_percent": (80, 75, 70, 65, 60, 55, 50, 45, 40, 35, 30, 20),
    "chars_per_word": (40, 35, 30, 25, 20, 18, 16, 14, 13, 12, 11, 10),
}


def measures(docs: DataFrame) -> DataFrame:
    """(doc_id, lang, n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words), counts as BIGINT."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select(
        "doc_id", "lang", F.array_remove(F.split(text, _SPACE), "").alias("words"), lines.alias("lines"),
        F.regexp_count(text, F.lit(_SYMBOL)).alias("n_symbols"))
    # A three-word window is known by its 64-bit hash; only one text's windows are compared with each other.
    hashed = split.select(
        "doc_id", "lang", "n_symbols", F.size("words").alias("n_words"), F.length(F.array_join("words", "")).alias("word_chars"),
        F.size("lines").alias("n_lines"), (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.when(F.size("words") >= 3, F.transform(F.sequence(F.lit(0), F.size("words") - 3), lambda k: F.xxhash64(
            F.get("words", k), F.get("words", k + 1), F.get("words", k + 2)))).alias("windows"))
    some = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = hashed.withColumn("windows", F.when(some, F.array_sort(
        F.transform("windows", lambda h, k: F.struct(h.alias("hash"), k.alias("place"))))))
    same = lambda window, k: window["hash"] == F.get("windows", k)["hash"]
    repeated = ordered.withColumn("windows", F.array_sort(F.transform(F.filter(
        "windows", lambda w, k: F.coalesce(same(w, k - 1), F.lit(False)) | F.coalesce(same(w, k + 1), F.lit(False))),
        lambda w: w["place"])))
    # Each repeated window adds the words that the next one doesn't start with.
    covered = F.aggregate(F.transform("windows", lambda place, k: F.least(
        F.lit(3), F.coalesce(F.get("windows", k + 1) - place, F.lit(3)))), F.lit(0), lambda total, n: total + n)
    counts = {c: F.col(c) for c in ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines")}
    counts["n_repeat_words"] = F.coalesce(covered, F.lit(0))
    return repeated.select("doc_id", "lang", *(v.cast("bigint").alias(c) for c, v in counts.items()))


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def rates() -> dict[str, Column]:
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return {
        "symbols_per_100_words": 100 * share("n_symbols", "n_words"),
        "repeated_words_percent": 100 * share("n_repeat_words", "n_words"),
        "repeated_lines_percent": 100 * share("n_dup_lines", "n_lines"),
        "chars_per_word": share("word_chars", "n_words"),
    }


def _above(cutoffs: dict[str, object]) -> Column:
    """Whether any rate is above its cutoff."""
    return reduce(Column.__or__, (rate > cutoffs[rule] for rule, rate in rates().items()))


def log_binomial_tail(k: Column, n: Column, rate: float) -> Column:
    """Natural log of the probability of at most ``k`` hits in ``n`` trials at ``rate``."""
    start = n * F.log1p(F.lit(-rate))
    more = lambda a, b: F.greatest(a, b) + F.log1p(F.exp(-F.abs(a - b)))

    def add(state: Column, hits: Column) -> Column:
        term = state["term"] + F.ln((n - hits + 1) / hits * F.lit(rate / (1 - rate)))
        return F.struct(term.alias("term"), more(state["total"], term).alias("total"))

    steps = F.when(k > 0, F.sequence(F.lit(1).cast("bigint"), k.cast("bigint"))).otherwise(F.array().cast("array<bigint>"))
    return F.aggregate(steps, F.struct(start.alias("term"), start.alias("total")), add)["total"]


def proved_cutoffs(good: DataFrame, false_rejection: float = FALSE_REJECTION, confidence: float = CONFIDENCE) -> DataFrame:
    """(lang, one column for each rule): the cutoffs of the strictest proved level; no row for a language without one.

    ``good`` has the measures of labelled good documents that pass the base rules.
    """
    levels = [dict(zip(CUTOFFS, level)) for level in zip(*CUTOFFS.values())]
    hits = [F.count(F.when(_above(level), 1)).alias(f"hits_{k}") for k, level in enumerate(levels)]
    counted = stored(good.groupBy("lang").agg(F.count(F.lit(1)).alias("n"), *hits), "cutoff-trials")
    tried = counted.select("lang", "n", F.explode(F.array(*(
        F.struct(F.lit(k).alias("level"), F.col(f"hits_{k}").alias("k"), *(F.lit(cutoff).alias(rule) for rule, cutoff in level.items()))
        for k, level in enumerate(levels)))).alias("t")).select("lang", "n", "t.*")
    error = F.ln(F.lit((1 - confidence) / max(1, counted.count())))
    # More hits than the allowed rate gives on average prove nothing; that also bounds the sum.
    proved = F.when(F.col("k") <= false_rejection * F.col("n"), log_binomial_tail(F.col("k"), F.col("n"), false_rejection) <= error)
    lenient_first = Window.partitionBy("lang").orderBy("level")
    usable = tried.withColumn("proved", F.min(F.coalesce(proved, F.lit(False))).over(lenient_first)).where("proved")
    return usable.groupBy("lang").agg(F.max(F.struct("level", *CUTOFFS)).alias("last")).select("lang", *(f"last.{rule}" for rule in CUTOFFS))


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The measures of every document with base_failed and kept."""
    measured = stored(measures(docs), "quality-measures").withColumn("base_failed", base_failed())
    good = labels.where("quality = 1").select("doc_id").distinct()
    cutoffs = stored(proved_cutoffs(measured.where("NOT base_failed").join(good, "doc_id", "left_semi")), "cutoffs")
    limits = cutoffs.select(F.col("lang").alias("of_lang"), F.struct(*CUTOFFS).alias("most"))
    rejected = F.coalesce(_above({rule: F.col(f"most.{rule}") for rule in CUTOFFS}), F.lit(False))
    met = measured.join(limits, F.col("lang").eqNullSafe(F.col("of_lang")), "left")
    return met.select(*measured.columns, (~F.col("base_failed") & ~rejected).alias("kept"))
