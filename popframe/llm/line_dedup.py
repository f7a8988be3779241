"""Removal of repeated and almost repeated lines across documents.

A line goes if an equal one stands earlier in the same document or in a
document with a smaller doc_id, or if it almost equals a line that first appears
before it, in the order of doc_id and place.  Of the lines that stay, no two are
almost equal.  Lines without a word (blank lines) always stay.

Lines are almost equal if few of their words were replaced, added or left out:
one in ``WORDS_PER_EDIT``, and one at least if there are ``LEAST_WORDS``.  Lines of
fewer than twice ``LEAST_WORDS`` are also almost equal within ``max_edits``
character edits, unless they are shorter than ``MIN_CHARS``: one edit makes another
word of those.

Where one word or ``max_edits`` characters may change, lines are cut into one
segment more than that, of equal size.  At least one survives the edits unchanged
and lies within a few places of where it was.  Each distinct line is indexed by the
hashes of its segments and looked up by those of its own substrings at the possible
places and lengths; what they find is compared with an edit distance that keeps a
band as wide as the limit in the bits of a few integers.

Longer lines would need a lookup for every place and length.  They are cut where
their own words say so instead, which makes segments the same wherever they stand.
A changed word touches two segments at most, so lines with more than twice as many
segments as changes share some; a line with too few is also cut into finer ones, and
where these are still too few, every single word with its number among equal words counts as one.
With each line's segments in one order, rare and long ones first, two such lines
share one among the first, so these alone are looked up.  Lines that share one are
compared by a banded edit distance over their words.  Where many lines share a segment, each
is first compared with the earliest alone; most of them go by that, and only meet
those that are little farther from it.

Many short lines may share a segment, such as all that begin "Posted by".  They are
not compared with each other: what is left of them without the segment is again
within the limit, so it is cut into segments of its own, until few lines share
all that was matched.

All steps are column expressions and joins.  Lines travel as 64-bit hashes;
texts move once for the comparison of candidates and once for the rewriting.

Null text stays null.  A null doc_id counts as the smallest.  Of documents that
share a doc_id, none is earlier than the other, so both keep their lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from popframe.llm.scratch import fresh_name, stored

MAX_EDITS = 1
MIN_CHARS = 24
WORDS_PER_EDIT = 20
LEAST_WORDS = 10
# Lines that may share a segment and still be compared with each other.
CROWD = 100
# The same for segments of words; beyond it, lines are compared with the earliest one for so many rounds.
WORD_CROWD, LEADER_ROUNDS = 20, 4
# How often lines whose first segments are common choose again; any number finds the same lines.
REORDER_ROUNDS = 2
# Hashes of 8 bytes that may be sent to every executor; more are joined by a shuffle.
SENT_ROWS = 1_000_000
# A segment ends with a word that ends with one of these: about every fourth word, and every second one.
_SEGMENT_END, _FINE_END = "[.,;:!?dlmry] ", "[.,;:!?0-9a-m] "
_BLANK = "\n"  # cannot occur inside a line, so it marks blank ones


def _lines(text: Column) -> Column:
    """Lines of a text without later copies; blank ones carry a mark and their number, so that all stay."""
    has_word = lambda line: F.ltrim(line, F.lit(" \t\n\v\f\r")) != ""
    marked = F.transform(F.split(text, "\n"), lambda line, k: F.when(has_word(line), line).otherwise(
        F.concat(F.lit(_BLANK), k.cast("string"), F.lit(_BLANK), line)))
    return F.array_distinct(marked)


def _segments(length: Column, count: int) -> list[tuple[Column, Column]]:
    """(first place from 0, size) of ``count`` segments of almost equal size."""
    base, longer = F.floor(length / count), length % count
    return [((base * k + F.greatest(F.lit(0), k - (count - longer))).cast("int"),
             (base + F.when(F.lit(k) >= count - longer, 1).otherwise(0)).cast("int")) for k in range(count)]


def segment_keys(line: Column, less: int, max_edits: int, matched: Column | None = None) -> list[Column]:
    """STRUCT<key BIGINT, indexed BOOLEAN> for every place where a line can meet one that is ``less`` characters shorter.

    It is indexed where it looks for equally long lines at the segments' own
    places.  With ``matched``, the key of what was matched before, ``line`` is the
    rest without that, and the struct also has ``less``, and as ``rest`` what
    remains without the new segment.
    """
    keys, length = [], F.length(line) - less
    for k, (start, size) in enumerate(_segments(length, max_edits + 1)):
        for shift in range(-max_edits, max_edits + less + 1):
            # Edits before the segment and edits after it must both fit the limit.
            if abs(shift) <= k and abs(shift - less) <= max_edits - k:
                part = F.substring(line, start + shift + 1, size)
                hashed = [part, length, F.lit(k)]
                fields = [F.lit(less == 0 and shift == 0).alias("indexed")]
                if matched is not None:
                    hashed.append(matched)
                    rest = F.concat(F.substring(line, F.lit(1), start + shift), F.substring(line, start + shift + size + 1, F.length(line)))
                    fields += [F.lit(less).alias("less"), rest.alias("rest")]
                keys.append(F.struct(F.xxhash64(*hashed).alias("key"), *fields))
    return keys


def within_edits(one: Column, other: Column, max_edits: int) -> Column:
    """Whether two texts are at most ``max_edits`` edits apart.

    Row e of the state has a bit for each diagonal of the band: whether the
    characters read so far can be matched up to there with e edits.  One
    character of ``one`` moves all diagonals at once.
    """
    width = 2 * max_edits + 1
    full = F.lit((1 << width) - 1)

    def equal(char: Column, at: Column, chars: Column) -> Column:
        bits = [F.when(F.get(chars, at + (d - max_edits)).eqNullSafe(char), 1 << d).otherwise(0) for d in range(width)]
        return reduce(Column.bitwiseOR, bits)

    def read(rows: Column, same: Column) -> Column:
        new = [rows["e0"].bitwiseAND(same)]
        for e in range(1, max_edits + 1):
            before = rows[f"e{e - 1}"]
            moved = before.bitwiseOR(F.shiftright(before, 1)).bitwiseOR(F.shiftleft(new[-1], 1))
            new.append(rows[f"e{e}"].bitwiseAND(same).bitwiseOR(moved).bitwiseAND(full))
        return F.struct(*(row.alias(f"e{e}") for e, row in enumerate(new)))

    begin = F.struct(*(F.lit(sum(1 << max_edits + k for k in range(e + 1))).alias(f"e{e}") for e in range(max_edits + 1)))
    longer = F.length(other) - F.length(one)
    # The one-element array has both texts split once, not for every character.
    both = F.array(F.struct(*(F.array_remove(F.split(text, ""), "").alias(name) for name, text in (("one", one), ("other", other)))))
    last = F.transform(both, lambda t: F.aggregate(
        F.transform(t["one"], lambda char, at: equal(char, at, t["other"])), begin, read)[f"e{max_edits}"])
    return F.when(F.abs(longer) <= max_edits, F.getbit(F.get(last, 0), longer + max_edits) == 1).otherwise(False)


def _sent(few: DataFrame) -> DataFrame:
    """``few`` marked for broadcast if it is small enough, else as it is."""
    return F.broadcast(few) if few.count() <= SENT_ROWS else few


def _later_lines(met: DataFrame, known: DataFrame, max_edits: int) -> DataFrame:
    """(line_hash) of the later line of each almost equal pair among those that share a key in ``met``."""
    placed = met.select("line_hash", "key", "indexed").join(known, "line_hash")
    held = placed.where("indexed").select("key", *(F.col(c).alias(f"held_{c}") for c in known.columns))
    pairs = placed.join(held, "key").where(
        (F.col("line_hash") != F.col("held_line_hash")) & within_edits(F.col("line"), F.col("held_line"), max_edits))
    later = F.when(F.col("first") > F.col("held_first"), F.col("line_hash")).otherwise(F.col("held_line_hash"))
    return pairs.select(later.alias("line_hash"))


def _crowded(met: DataFrame) -> DataFrame:
    """(key) of more than ``CROWD`` lines."""
    return stored(met.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > CROWD).select("key"), "crowded-segments")


def _texts(lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """(line_hash, line, first STRUCT<doc_id, place>) of the lines in ``wanted``, with where each appears first."""
    return lines.join(_sent(wanted), "line_hash", "left_semi").groupBy("line_hash").agg(
        F.first("line").alias("line"), F.min(F.struct("doc_id", "place")).alias("first"))


def _meeting(keyed: DataFrame, name: str) -> DataFrame:
    """The rows (line_hash, key, indexed) of keys that an indexed line shares with another line."""
    shared = stored(keyed.groupBy("key").agg(
        F.min("line_hash").alias("one"), F.max("line_hash").alias("other"), F.max("indexed").alias("indexed"),
    ).where("one <> other AND indexed").select("key"), f"shared-{name}")
    return stored(keyed.join(_sent(shared), "key", "left_semi").distinct(), f"meeting-{name}")


def _near_earlier(met: DataFrame, known: DataFrame, max_edits: int) -> DataFrame:
    """(line_hash) of lines that are at most ``max_edits`` characters from one that appears before them.

    ``met`` has (line_hash, key, indexed) and ``known`` (line_hash, line, first).
    """
    every = range(max_edits + 1)
    crowded = _crowded(met)
    later = [_later_lines(met.join(crowded, "key", "left_anti"), known, max_edits)]
    # Lines of crowded segments start again, now with what remains beside each segment.
    rows = known.join(met.join(crowded, "key", "left_semi").select("line_hash").distinct(), "line_hash", "left_semi").select(
        "line_hash", F.explode(F.array(*(F.lit(less) for less in every))).alias("less"), F.col("line").alias("rest"),
        F.lit(0).cast("bigint").alias("key"), F.lit(True).alias("indexed"))
    while not crowded.isEmpty():
        finer = reduce(
            lambda made, less: made.when(F.col("less") == less, F.array(*segment_keys(F.col("rest"), less, max_edits, F.col("key")))),
            every, F)
        met = stored(rows.select("line_hash", F.col("indexed").alias("was_indexed"), F.explode(finer).alias("at")).select(
            "line_hash", "at.key", (F.col("was_indexed") & F.col("at.indexed")).alias("indexed"), "at.less", "at.rest"), "finer-segments")
        # Where no more than the edits themselves remains, there is nothing left to cut.
        divisible = F.length("rest") - F.col("less") > max_edits
        crowded = _crowded(met.where(divisible))
        later.append(_later_lines(met.join(crowded, "key", "left_anti"), known, max_edits))
        rows = met.join(crowded, "key", "left_semi")
    return reduce(DataFrame.union, later).distinct()


def word_count(line: Column) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1


def changed_words(name: str) -> Column:
    """How many words may differ in a line that has as many as column ``name`` says."""
    words = F.col(name)
    return F.when(words >= LEAST_WORDS, F.greatest(F.floor(words / WORDS_PER_EDIT), F.lit(1))).otherwise(0).cast("int")


def word_letters(line: Column) -> Column:
    """The line with one character for every word, by its hash, so that edits of words are edits of characters."""
    codes = F.transform(F.split(line, " "), lambda word: F.hex(F.pmod(F.xxhash64(word), F.lit(0x5000)) + 0x4E00))
    return F.decode(F.unhex(F.array_join(codes, "")), "UTF-16BE")


def _segment_keys_of_words(line: Column, end: str, *mark: Column) -> Column:
    """Keys of a line's segments, longest segment first: few lines share a long one by chance."""
    bits = 53
    key = lambda segment: F.shiftleft(F.least(F.length(segment), F.lit(1023)).cast("bigint"), bits).bitwiseOR(
        F.xxhash64(segment, *mark).bitwiseAND(F.lit((1 << bits) - 1)))
    return F.sort_array(F.array_distinct(F.transform(F.split(line, end), key)), asc=False)


def _reworded_pairs(pairs: DataFrame, known: DataFrame) -> DataFrame:
    """(line_hash, held, distance, near) of those ``pairs`` (line_hash, held, leads) that are almost equal.

    Where ``held`` leads, pairs up to both lines' limits together are returned too, with ``near`` false.
    """
    held = known.select(F.col("line_hash").alias("held"), F.col("words").alias("held_words"), F.col("limit").alias("held_limit"))
    both = pairs.distinct().join(known, "line_hash").join(held, "held")
    most = F.least("limit", "held_limit")
    distance = F.call_function("levenshtein", F.col("words"), F.col("held_words"), F.when(F.col("leads"), F.col("limit") + F.col("held_limit")).otherwise(most))
    return both.select("line_hash", "held", distance.alias("distance"), most.alias("most")).where("distance >= 0").select(
        "line_hash", "held", "distance", (F.col("distance") <= F.col("most")).alias("near"))


def _with_word_segments(lines: DataFrame, long: Column) -> DataFrame:
    """``lines`` with ``limit`` and the segment keys of ``long`` lines, ``coarse`` and, if there are few, also ``fine``.

    If these are few too, ``single`` has the hash of each word.  An almost equal line has as many segments,
    give or take the changes, so one of the ways serves both.
    """
    line = F.col("line")
    return lines.withColumn("limit", changed_words("n_words")).withColumn(
        "coarse", F.when(long, _segment_keys_of_words(line, _SEGMENT_END))).withColumn(
        "fine", F.when(F.size("coarse") <= 3 * F.col("limit") + 1, _segment_keys_of_words(line, _FINE_END, F.lit(1)))).withColumn(
        "single", F.when(F.col("fine").isNotNull() & (F.size("fine") <= 3 * F.col("limit") + 1), F.transform(F.split(line, " "), lambda word: F.xxhash64(word))))


def _numbered_words(slim: DataFrame) -> DataFrame:
    """(line_hash, limit, way, segments) of lines with ``single``: a key for each word and its number among equal ones.

    A change takes one of them from a line at most, so there are always enough, however often words repeat.
    """
    words = slim.where("coarse IS NOT NULL AND single IS NOT NULL").dropDuplicates(["line_hash"]).select("line_hash", "limit", F.explode("single").alias("word"))
    numbered = words.groupBy("line_hash", "limit", "word").agg(F.count(F.lit(1)).alias("n")).select(
        "line_hash", "limit", "word", F.explode(F.sequence(F.lit(1).cast("bigint"), "n")).alias("number"))
    return numbered.groupBy("line_hash", "limit").agg(
        F.sort_array(F.collect_list(F.xxhash64("word", "number", F.lit(2))), asc=False).alias("segments")).select(
        "line_hash", "limit", F.lit(2).alias("way"), "segments")


def _first_segments(slim: DataFrame) -> DataFrame:
    """(line_hash, key) under which long lines can meet those with few other words.

    The changes touch twice as many segments at most.  With each line's segments in
    one order, the first that two lines share has no more before it in either.  The
    order is the longest first, but those that many lines look up come last, so that
    lines which only hold the same passage do not meet by it.
    """
    ways = slim.where("coarse IS NOT NULL").select("line_hash", "limit", F.posexplode(F.array("coarse", "fine")).alias("way", "segments")).where(
        "size(segments) > 2 * limit").union(_numbered_words(slim))
    first = lambda segments: F.explode(F.slice(segments, 1, 2 * F.col("limit") + 1)).alias("key")
    plain = ways.select("line_hash", first(F.col("segments")))
    crowded = lambda keys: keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > WORD_CROWD).select("key")
    common, keys = stored(crowded(plain), "common-segments"), plain
    for left in range(REORDER_ROUNDS - 1, -1, -1):
        marked = _sent(common)
        moved = _sent(stored(plain.join(marked, "key", "left_semi").select("line_hash").distinct(), "reordered-lines"))
        each = ways.join(moved, "line_hash", "left_semi").dropDuplicates(["line_hash", "way"]).select(
            "line_hash", "limit", "way", F.explode("segments").alias("key")).join(marked.withColumn("common", F.lit(True)), "key", "left")
        rare_first = F.sort_array(F.collect_list(F.struct(F.col("common").isNull().alias("rare"), "key")), asc=False)
        again = stored(each.groupBy("line_hash", "way", "limit").agg(rare_first.alias("segments")).select(
            "line_hash", first(F.col("segments.key"))), "reordered-segments")
        keys = plain.join(moved, "line_hash", "left_anti").union(again)
        if left:
            common = stored(common.union(crowded(again)).distinct(), "common-segments")
    return keys


def _reworded(rare: DataFrame, known: DataFrame) -> DataFrame:
    """(line_hash) of lines that may have two words changed or more, and equal one that appears before them but for these.

    ``rare`` has (line_hash, key) and ``known`` (line_hash, words, first, limit).
    """
    rows, gone = rare.join(known.select("line_hash", "first", F.length("words").alias("size"), "limit"), "line_hash"), []
    columns = rows.columns
    # Lengths alone rule most pairs out before any words move.
    possible = F.expr("first > held_first AND abs(size - held_size) <= limit")
    as_held = lambda some, *more: some.select("key", *(F.col(c).alias(f"held_{c}") for c in ("line_hash", "first", "size", *more)))
    pair = lambda held, leads: ("line_hash", F.col(held).alias("held"), F.lit(leads).alias("leads"))
    for left in range(LEADER_ROUNDS, -1, -1):
        groups = rows.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("first", "line_hash")).alias("leader"))
        rows = stored(rows.join(groups.where("n > 1"), "key"), "word-groups")
        crowded = (F.col("n") > WORD_CROWD) & F.lit(left > 0)
        few = rows.where(~crowded)
        pairs = few.join(as_held(few), "key").where(possible)
        followers = rows.where(crowded & (F.col("line_hash") != F.col("leader.line_hash"))).select(*columns, F.col("leader.line_hash").alias("held"))
        compared = stored(_reworded_pairs(pairs.select(*pair("held_line_hash", False)).union(followers.select(*pair("held", True))), known), "reworded-lines")
        gone.append(compared.where("near").select("line_hash"))
        if followers.isEmpty():
            break
        # A line that goes by its leader may itself have near ones.  Those are no farther from the
        # leader than both limits, and about as far as the line that goes.
        led = followers.join(compared, ["line_hash", "held"])
        beside = led.where("NOT near").drop("held").join(as_held(led.where("near"), "distance"), "key").where(
            possible & F.expr("abs(distance - held_distance) <= limit"))
        gone.append(stored(_reworded_pairs(beside.select(*pair("held_line_hash", False)), known).where("near").select("line_hash"), "reworded-lines"))
        rows = followers.join(compared.where("near"), ["line_hash", "held"], "left_anti").select(columns)
    return reduce(DataFrame.union, gone)


def _identity(docs: DataFrame) -> list[Column]:
    """What tells documents apart: the doc_id (null: the smallest), and the text in case ids repeat."""
    return [F.coalesce(docs["doc_id"].cast("bigint"), F.lit(-(1 << 63))).alias("doc_id"), F.xxhash64(docs["text"]).alias("text_hash")]


def repeated_lines(docs: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """(doc_id, text_hash, copies, near_copies, gone ARRAY<INT>): lines to remove from each document that has any.

    gone numbers the document's distinct lines from 0.
    """
    lines = docs.select(*_identity(docs), F.posexplode(_lines(docs["text"])).alias("place", "line")).where(
        ~F.col("line").startswith(_BLANK)).withColumn("line_hash", F.xxhash64("line"))
    line, words, n_words = F.col("line"), F.col("words"), F.col("n_words")
    # The ranges overlap, since an edit may take a line from one to the next.
    by_letter = (n_words < 2 * LEAST_WORDS) & (F.length(line) >= MIN_CHARS)
    by_word, by_part = n_words.between(LEAST_WORDS, 2 * WORDS_PER_EDIT), n_words >= 2 * WORDS_PER_EDIT
    keys = lambda text, edits: F.array(*(key for less in range(edits + 1) for key in segment_keys(text, less, edits)))
    # One look at the texts makes the keys of all three ways.
    counted = lines.withColumn("n_words", word_count(line)).withColumn("words", F.when(by_word, word_letters(line)))
    slim = stored(_with_word_segments(counted, by_part).select(
        "doc_id", "text_hash", "place", "line_hash",
        F.when(by_letter, keys(line, max_edits)).alias("by_letter"), F.when(by_word, keys(words, 1)).alias("by_word"),
        "limit", "coarse", "fine", "single"), "lines")
    first = stored(slim.groupBy("line_hash").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n")), "first-lines")

    alike, one_word = (_meeting(slim.select("line_hash", F.explode(way).alias("at")).select("line_hash", "at.*"), way) for way in ("by_letter", "by_word"))
    reworded = _meeting(_first_segments(slim).withColumn("indexed", F.lit(True)), "word-segments")
    wanted = reduce(DataFrame.union, (met.select("line_hash") for met in (alike, one_word, reworded))).distinct()
    known = stored(_texts(lines, wanted).withColumn("n_words", word_count(line)).select(
        "line_hash", "first", F.when(by_letter, line).alias("line"), F.when(n_words >= LEAST_WORDS, word_letters(line)).alias("words"),
        changed_words("n_words").alias("limit")), "candidate-lines")
    near = _near_earlier(alike, known.select("line_hash", "line", "first"), max_edits).union(
        _near_earlier(one_word, known.select("line_hash", words.alias("line"), "first"), 1)).union(
        _reworded(reworded.select("line_hash", "key"), known.drop("line"))).distinct().withColumn("near", F.lit(True))
    # Only lines that go somewhere are joined back.
    fate = stored(first.join(near, "line_hash", "left").where("near OR n > 1").select("line_hash", "first_id", "near"), "line-fates")
    gone = slim.select("doc_id", "text_hash", "place", "line_hash").join(fate, "line_hash").where("near OR doc_id > first_id")
    return gone.groupBy("doc_id", "text_hash").agg(
        F.count(F.when(F.col("doc_id") > F.col("first_id"), 1)).alias("copies"),
        F.count(F.when(F.col("doc_id") == F.col("first_id"), 1)).alias("near_copies"),
        F.collect_list("place").alias("gone"))


def dedup_lines(docs: DataFrame, max_edits: int = MAX_EDITS) -> tuple[DataFrame, str]:
    """``docs`` with only the lines that stay as text, and the name of an added column.

    It is a STRUCT<lines, own_copies, copies, near_copies, emptied>: lines
    before, how many went as copies within the document, of earlier documents,
    or as almost equal to theirs, and whether no line with a word is left of
    those there were.
    """
    name, lines_name, id_name, hash_name, gone_name = (
        fresh_name(docs, base) for base in ("line_counts", "distinct_lines", "gone_id", "gone_hash", "gone_lines"))
    found = repeated_lines(docs, max_edits).select(
        F.col("doc_id").alias(id_name), F.col("text_hash").alias(hash_name), F.struct("copies", "near_copies", "gone").alias(gone_name))
    of_id, of_text = _identity(docs)
    met = docs.join(found, (of_id == F.col(id_name)) & (of_text == F.col(hash_name)), "left").withColumn(lines_name, _lines(docs["text"]))
    lines, gone = F.col(lines_name), F.col(gone_name)
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.coalesce(gone["gone"], F.array().cast("array<int>")))
    unmarked = lambda line: F.when(line.startswith(_BLANK), F.regexp_replace(line, "^\n[0-9]+\n", "")).otherwise(line)
    rest = F.array_join(F.transform(kept, lambda k: unmarked(F.get(lines, k))), "\n")
    total = F.size(F.split("text", "\n"))
    has_word = lambda text: text.rlike(r"[^\x20\x09-\x0D]")
    counts = F.struct(
        total.alias("lines"), (total - F.size(lines)).alias("own_copies"),
        *(F.coalesce(gone[c], F.lit(0)).alias(c) for c in ("copies", "near_copies")),
        F.coalesce(has_word(F.col("text")) & ~has_word(rest), F.lit(False)).alias("emptied"))
    return met.select(
        *(F.when(F.col("text").isNotNull(), rest).alias(c) if c == "text" else docs[c] for c in docs.columns), counts.alias(name)), name


def drop_repeated_lines(docs: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """``docs`` without repeated lines, columns unchanged; documents that consisted of nothing else go."""
    rest, name = dedup_lines(docs, max_edits)
    return rest.where(~F.col(f"{name}.emptied")).select(docs.columns)
