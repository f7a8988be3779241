"""Perplexity filter: a modified Kneser-Ney model trained on trusted text.

The model counts strings of five bytes, so it needs no word list and works for
every script.  It is a set of sharded tables that grow with the trusted text:
every order's counts meet their context's totals and the next lower order's
probabilities by joins, and none is collected or sent to all executors.

The documents are counted in the same way, and each string found in them is
joined with the model once.  Neighbouring documents form blocks of bounded size,
which travel compressed; each block meets the losses of its own strings, and its
texts are summed up there.

A document is rejected when its score exceeds its language's limit, a quantile
of held-out trusted documents.  The score is the mean negative log probability
a byte, drawn towards the language's typical value as if ``PRIOR_BYTES`` more
bytes had been read; without that, very short texts would be judged on chance.

Null or empty text has no perplexity and is kept.  A language without held-out
documents uses the limit of all languages; a null language is one of its own.
Without any trusted document nothing is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from popframe.llm.scratch import fresh_name, stored

ORDER = 5  # bytes a gram
SLICE_BYTES = 1 << 20
# Text that is scored together, with the losses of the grams in it; each document counts as some bytes more.
BLOCK_BYTES, ROW_BYTES = 32 << 20, 100
# Counts that a task holds before it adds up those of equal grams.
HELD_GRAMS = 1 << 20
PRIOR_BYTES = 300
REJECT_ABOVE = 0.995
HOLDOUT = 5  # one trusted document in so many sets limits instead of counts
# Ids of trusted documents that may be sent to every executor; more are joined by a shuffle.
SENT_IDS = 2_000_000


def byte_grams(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of (text number of each piece, start of each piece, grams), at most ``SLICE_BYTES`` of text each.

    Zero bytes stand before each text, so that every byte ends a gram.  Each
    piece ends in ``ORDER - 1`` entries of -1, which belong to no text.  The
    column's UTF-8 bytes are read in place.
    """
    owners, pieces, size = [], [], 0
    for number, text in enumerate(texts):
        data = memoryview(text.as_buffer() if text.is_valid else b"")
        for start in range(0, len(data), SLICE_BYTES):
            piece = data[start:start + SLICE_BYTES]
            if size + len(piece) > SLICE_BYTES:
                yield _grams(owners, pieces)
                owners, pieces, size = [], [], 0
            owners.append(number)
            pieces.append((bytes(data[start - ORDER + 1:start]) if start else bytes(ORDER - 1)) + piece)
            size += len(piece)
    if pieces:
        yield _grams(owners, pieces)


def _grams(owners: list[int], pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ends = np.cumsum([len(p) for p in pieces])
    data = np.frombuffer(b"".join([*pieces, bytes(ORDER - 1)]), np.uint8)
    grams = np.zeros(ends[-1], np.int64)
    for k in range(ORDER):
        grams <<= 8
        grams |= data[k:k + len(grams)]
    for k in range(1, ORDER):
        grams[ends - k] = -1
    return np.array(owners), np.concatenate([[0], ends[:-1]]), grams


def task_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(gram, n) of a task's texts, with equal grams added up unless there are more than ``HELD_GRAMS``."""

    def summed() -> pa.Table:
        return pa.concat_tables(parts).group_by("gram", use_threads=False).aggregate([("n", "sum")]).rename_columns(["gram", "n"])

    parts, held = [], 0
    for batch in batches:
        for _, _, grams in byte_grams(batch["text"]):
            gram, n = np.unique(grams[grams >= 0], return_counts=True)
            parts.append(pa.table({"gram": gram, "n": n.astype(np.int64)}))
            held += len(gram)
            if held > HELD_GRAMS:
                parts = [summed()]
                held = parts[0].num_rows
            if held > HELD_GRAMS // 2 and len(parts) == 1:
                yield from parts[0].to_batches()
                parts, held = [], 0
    if parts:
        yield from summed().to_batches()


def count_grams(docs: DataFrame) -> DataFrame:
    """(gram BIGINT, n BIGINT): how often each string of ``ORDER`` bytes occurs in ``docs.text``."""
    return docs.select("text").mapInArrow(task_counts, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))


def _discount(counts: DataFrame) -> F.Column:
    """The three Kneser-Ney discounts, from how many grams occur once to four times."""
    once = dict(counts.where("n <= 4").groupBy("n").count().collect())
    n1, n2, n3, n4 = (once.get(k, 0) for k in (1, 2, 3, 4))
    if min(n1, n2, n3, n4) == 0:
        found = (0.5, 1.0, 1.5)
    else:
        y = n1 / (n1 + 2 * n2)
        found = tuple(min(max(k - (k + 1) * y * more / less, 0.05), k - 0.05)
                      for k, more, less in ((1, n2, n1), (2, n3, n2), (3, n4, n3)))
    return F.when(F.col("n") == 1, found[0]).when(F.col("n") == 2, found[1]).otherwise(found[2])


def _interpolated(counts: DataFrame, lower: DataFrame, bits: int) -> tuple[DataFrame, DataFrame]:
    """Probabilities of one order's grams, and the weight each context leaves to the next lower order.

    ``lower`` has the probability of every gram without its first byte.
    """
    sized = counts.withColumn("less", _discount(counts)).withColumn("context", F.shiftright("gram", 8))
    contexts = sized.groupBy("context").agg(F.sum("n").alias("total"), (F.sum("less") / F.sum("n")).alias("rest"))
    shorter = lower.select(F.col("gram").alias("tail"), F.col("p").alias("lower_p"))
    grams = (
        sized.withColumn("tail", F.col("gram").bitwiseAND(F.lit((1 << bits) - 1)))
        .join(contexts, "context").join(shorter, "tail")
        .select("gram", ((F.col("n") - F.col("less")) / F.col("total") + F.col("rest") * F.col("lower_p")).alias("p"))
    )
    return grams, contexts.select("context", "rest")


class Order(NamedTuple):
    """One order of a model: (gram, p), and (context, rest) with the weight that each context leaves to the next lower order."""

    grams: DataFrame
    contexts: DataFrame


def _last_bytes(count: int) -> F.Column:
    return F.col("gram").bitwiseAND(F.lit((1 << 8 * count) - 1))


def train(counts: DataFrame) -> list[Order]:
    """Model of the gram counts (gram BIGINT, n BIGINT): its orders from one byte to ``ORDER``.

    Lower orders count in how many different longer grams each of theirs occurs.
    """
    by_order = [counts]
    for size in range(ORDER - 1, 0, -1):
        by_order.append(stored(by_order[-1].groupBy(_last_bytes(size).alias("gram")).agg(F.count(F.lit(1)).alias("n")), "gram-counts"))
    lower, orders = counts.sparkSession.createDataFrame([(0, 1 / 256)], "gram bigint, p double"), []
    for order, grams in enumerate(reversed(by_order)):
        found, contexts = _interpolated(grams, lower, 8 * order)
        lower = stored(found, "gram-model")
        orders.append(Order(lower, stored(contexts, "gram-contexts")))
    return orders


def gram_losses(grams: DataFrame, model: list[Order]) -> DataFrame:
    """(gram, loss DOUBLE): the negative log probability of the last byte of each distinct gram after the others."""
    p = grams.select(F.lit(0).cast("bigint").alias("gram")).distinct().withColumn("p", F.lit(1 / 256))
    for order, (known, contexts) in enumerate(model):
        wanted = grams.select(_last_bytes(order + 1).alias("gram")).distinct()
        parts = wanted.withColumn("tail", _last_bytes(order)).withColumn("context", F.shiftright("gram", 8))
        # Unseen grams have what their context leaves; a context never seen leaves all.
        left = F.coalesce("rest", F.lit(1.0)) * F.col("lower_p")
        p = (parts.join(p.select(F.col("gram").alias("tail"), F.col("p").alias("lower_p")), "tail")
             .join(contexts, "context", "left").join(known, "gram", "left")
             .select("gram", F.coalesce("p", left).alias("p")))
        p = stored(p, "gram-probabilities")
    return p.select("gram", (-F.log("p")).alias("loss"))


def text_blocks(batches: Iterator[pa.RecordBatch], task: int) -> Iterator[tuple[int, pa.Table]]:
    """(block, documents) for each ``BLOCK_BYTES`` of a task's documents, in their order.

    A document belongs where its text begins, so blocks do not depend on how rows arrive in batches.
    """
    first, block, held, seen = task << 32, 0, [], 0
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy().astype(np.int64) + ROW_BYTES
        ends = seen + np.cumsum(sizes)
        blocks = (ends - sizes) // BLOCK_BYTES
        opens = np.flatnonzero(np.diff(blocks, prepend=-1)).tolist()
        for start, end in zip(opens, [*opens[1:], len(blocks)]):
            if held and blocks[start] != block:
                yield first + block, pa.Table.from_batches(held)
                held = []
            block = int(blocks[start])
            held.append(batch.slice(start, end - start))
        seen = int(ends[-1]) if len(ends) else seen
    if held:
        yield first + block, pa.Table.from_batches(held)


def scored(docs: DataFrame, losses: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a column STRUCT<loss DOUBLE, bytes BIGINT>, and that column's name.

    loss is the negative log probability of the whole text.  ``losses`` has
    (gram, loss) for every gram in the texts.  ``docs`` is read twice and must
    give the same rows in the same order, as stored tables do.
    """
    name, columns = fresh_name(docs, "fluency"), docs.columns

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, texts in text_blocks(batches, TaskContext.get().partitionId()):
            found = [pc.unique(pa.array(grams[grams >= 0])) for _, _, grams in byte_grams(texts["text"])]
            # In order, neighbours differ little and take less space on their way.
            gram = np.sort(pc.unique(pa.chunked_array(found, pa.int64())).to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(gram), block)), pa.array(gram)], ["block", "gram"])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, texts in text_blocks(batches, TaskContext.get().partitionId()):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, texts.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))) as out:
                out.write_table(texts.combine_chunks())
            yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([sink.getvalue().to_pybytes()])], ["block", "texts"])

    def measured(block: pa.Table, known: pa.Table) -> pa.Table:
        texts = pa.ipc.open_stream(block["texts"][0].as_buffer()).read_all()
        gram, lost = known["gram"].combine_chunks(), known["loss"].to_numpy()
        loss, length = np.zeros(texts.num_rows), np.zeros(texts.num_rows, np.int64)
        for owners, starts, grams in byte_grams(texts["text"]):
            places = pc.index_in(pa.array(grams), value_set=gram)
            if places.null_count > np.count_nonzero(grams < 0):
                raise ValueError("the documents changed between two reads; store them first")
            each = lost[places.fill_null(0).to_numpy()]
            each[grams < 0] = 0
            np.add.at(loss, owners, np.add.reduceat(each, starts))
            np.add.at(length, owners, np.diff(np.append(starts, len(grams))) - (ORDER - 1))
        found = pa.StructArray.from_arrays([pa.array(loss), pa.array(length)], ["loss", "bytes"])
        return texts.select(columns).append_column(name, found)

    wanted = docs.select("text").mapInArrow(distinct, "block bigint, gram bigint")
    kind = T.StructType([T.StructField("loss", T.DoubleType()), T.StructField("bytes", T.LongType())])
    met = docs.mapInArrow(packed, "block bigint, texts binary").groupBy("block").cogroup(wanted.join(losses, "gram").groupBy("block"))
    return met.applyInArrow(measured, T.StructType([*docs.schema.fields, T.StructField(name, kind)])), name


def _drawn(loss: F.Column, size: F.Column, typical: F.Column) -> F.Column:
    return (loss + PRIOR_BYTES * typical) / (size + PRIOR_BYTES)


def language_limits(heldout: DataFrame, losses: DataFrame, quantile: float = REJECT_ABOVE) -> DataFrame:
    """(lang, typical, most): typical loss a byte and the highest score kept; the row with ``every`` is for all languages."""
    docs, name = scored(heldout, losses)
    each = stored(docs.select("lang", f"{name}.*").where("bytes > 0"), "heldout-losses")
    both = each.withColumn("every", F.explode(F.array(F.lit(False), F.lit(True)))).withColumn(
        "lang", F.when(~F.col("every"), F.col("lang")))
    keys = F.col("every"), F.col("lang")
    typical = both.groupBy(*keys).agg(F.percentile_approx(F.col("loss") / F.col("bytes"), 0.5, 10_000).alias("typical"))
    met = both.alias("l").join(typical.alias("t"), F.expr("l.every = t.every AND l.lang <=> t.lang"))
    return met.groupBy("l.every", "l.lang").agg(
        F.max("typical").alias("typical"),
        F.percentile_approx(_drawn(F.col("loss"), F.col("bytes"), F.col("typical")), quantile, 10_000).alias("most"))


def trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, lang, text) of all documents labelled good and not toxic."""
    good = labels.where("quality = 1 AND coalesce(toxic, 0) = 0 AND doc_id IS NOT NULL").select("doc_id").distinct()
    few = good.count() <= SENT_IDS
    return docs.join(F.broadcast(good) if few else good, "doc_id", "left_semi").select("doc_id", "lang", "text")


def judge(docs: DataFrame, labels: DataFrame, quantile: float = REJECT_ABOVE) -> tuple[DataFrame, str]:
    """``docs`` with a column STRUCT<bytes, perplexity, score, most, kept>, and that column's name."""
    trusted = trusted_documents(docs, labels)
    held = F.pmod(F.xxhash64("doc_id", F.lit("holdout")), F.lit(HOLDOUT)) == 0
    model = train(stored(count_grams(trusted.where(~held)), "gram-counts"))
    losses = gram_losses(stored(count_grams(docs).select("gram"), "document-grams"), model)
    limits = stored(language_limits(stored(trusted.where(held), "heldout-documents"), losses, quantile), "language-limits")
    own = limits.where("NOT every").select(F.struct("lang", "typical", "most").alias("own"))
    every = limits.where("every").first()
    measured, name = scored(docs, losses)
    loss, size = F.col(f"{name}.loss"), F.col(f"{name}.bytes")
    typical, most = (F.coalesce(F.col(f"own.{c}"), F.lit(every and every[c]).cast("double")) for c in ("typical", "most"))
    score = _drawn(loss, size, typical)
    verdict = F.struct(
        size.alias("bytes"), F.when(size > 0, F.exp(loss / size)).alias("perplexity"), score.alias("score"),
        most.alias("most"), F.coalesce(score <= most, F.lit(True)).alias("kept"))
    met = measured.join(own, measured["lang"].eqNullSafe(F.col("own.lang")), "left")
    return met.withColumn(name, verdict).select(*docs.columns, name), name


def perplexities(docs: DataFrame, labels: DataFrame, quantile: float = REJECT_ABOVE) -> DataFrame:
    """(doc_id, lang, bytes, perplexity, score, most, kept) for every document."""
    judged, name = judge(docs.select("doc_id", "lang", "text"), labels, quantile)
    return judged.select("doc_id", "lang", f"{name}.*")


def drop_unlikely(docs: DataFrame, labels: DataFrame, quantile: float = REJECT_ABOVE) -> DataFrame:
    """The documents whose text the model of trusted text finds likely enough, columns unchanged."""
    judged, name = judge(docs, labels, quantile)
    return judged.where(f"{name}.kept").select(docs.columns)
