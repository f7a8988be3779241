"""Raw monthly files: parsing, per-file repair flags, cleaning and resolution.

Landed CSV files are stored one physical line per row (source_id,
file_name, line_no, line, landed_at).  A file is one (source_id,
file_name).  Every repair is a set-based step over all files at once:

1. ``parse_lines``   – drop exact re-listings, strip BOM/CR, split fields.
2. ``file_flags``    – one aggregation per file: header layout, row and
   region counts, the subtotal and shifted-columns flags, the ROC month.
3. ``clean_rows``    – per data line: apply the file's repairs, map codes,
   parse the 101 counts into an array (the wide form of a line).
4. ``resolve_first_delivery`` – one row per key from the earliest-landed
   file, as a first-write-wins load would keep it.

Per-file facts are computed with aggregates (partial aggregation map-side)
and joined back, so no file or key is ever gathered into a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from popframe.functions.dates import roc_month_end
from popframe.functions.names import normalize_gender, normalize_region
from popframe.functions.numbers import NUMBER_PATTERN, parse_count
from popframe.functions.text import WHITESPACE, clean_line, computed_once, split_csv_fields, strip_ws
from popframe.schema import (
    AGE_COLUMNS,
    AGES,
    MAX_GENDER_LENGTH,
    MAX_REGION_LENGTH,
    SHIFT_THRESHOLD,
    SUBTOTAL,
    TOTAL_HEADER,
)

FILE_KEY = ["source_id", "file_name"]
LINE_KEY = ["source_id", "file_name", "line_no"]


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Drop exact re-listings of a file: one row per (source_id, file_name, line_no).

    Rows sharing that key are exact copies, so a plain ``distinct`` over the
    stored columns is the same as keeping one per key, and runs as a hash
    aggregate.  Lines are first dealt out by file: this one shuffle also
    serves the per-file flags and their join back to the lines.
    """
    return lines.select(*LINE_KEY, "line", "landed_at").repartition(*FILE_KEY).distinct()


def parse_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines with their CSV fields.

    Adds ``fields`` (ARRAY<STRING>, quotes dropped, nothing trimmed) and
    ``n_fields``.
    """
    fields = computed_once(clean_line(F.col("line")), split_csv_fields)
    return (distinct_lines(lines)
            .select(*LINE_KEY, "landed_at", "line", fields.alias("fields"))
            .withColumn("n_fields", F.size("fields")))


def dated_files(parsed: DataFrame) -> DataFrame:
    """Lines of the files whose name opens with a month; lines of others are never loadable.

    Spark applies this to the stored lines, before they are dealt out.
    """
    return parsed.where(roc_month_end(F.col("file_name")).isNotNull())


def files_sharing_keys(lines: DataFrame) -> DataFrame:
    """Files (source_id, file_name) with a (date, region, gender) that another file may deliver too.

    The keys are read from the stored lines whatever the file's flags, so some
    of these rows may turn out not to be loadable; no file is missed.
    """
    key = ["date", "region", "gender"]
    fields = computed_once(clean_line(F.col("line")), split_csv_fields)
    # As generated rows, the names are worked out once for each line, not again in every test of them.
    names = F.transform(F.array(fields), lambda f: F.struct(
        normalize_region(F.get(f, 0)).alias("region"), normalize_gender(F.get(f, 1)).alias("gender")))
    usable = F.col("region").isNotNull() & F.col("gender").isNotNull() & ~key_is_bad(F.col("region"), F.col("gender"))
    delivered = (dated_files(lines.where(F.col("line_no") >= 2))
                 .select(*FILE_KEY, roc_month_end(F.col("file_name")).alias("date"), F.inline(names))
                 .where(usable).distinct())
    shared = delivered.groupBy(*key).agg(F.count(F.lit(1)).alias("n_files")).where(F.col("n_files") > 1)
    # Looked up in a hash table of shared keys, the deliveries of a very common key need not be sorted in one task.
    return delivered.join(shared.hint("shuffle_hash"), key, "left_semi").select(*FILE_KEY).distinct()


def _is_data() -> Column:
    """Data rows: line 2 onward with at least three fields."""
    return (F.col("line_no") >= 2) & (F.col("n_fields") >= 3)


def _number_below(text: Column, threshold: int) -> Column:
    """True when trimmed, comma-free text is a number below threshold; else false."""
    t = F.replace(strip_ws(text), F.lit(","), F.lit(""))
    value = F.when(t.rlike(NUMBER_PATTERN), t.try_cast("decimal(38,18)"))
    return F.coalesce(value < F.lit(threshold), F.lit(False))


def _first_with(flag: Column, where: Column) -> Column:
    """Per file, ``flag`` of the lowest line_no among rows matching ``where``.

    Packs (line_no, flag) into one BIGINT and takes the minimum, so the
    aggregate keeps a fixed-width buffer (hash aggregation, map-side
    partial aggregation) instead of sorting rows to find the first.
    """
    packed = F.col("line_no").cast("bigint") * F.lit(2) + F.coalesce(flag, F.lit(False)).cast("bigint")
    return F.min(F.when(where, packed))


def file_flags(parsed: DataFrame, shift_threshold: int = SHIFT_THRESHOLD) -> DataFrame:
    """One row per file with its layout and repair flags.

    * has_total – the header's third field, trimmed, is 總計.
    * n_rows, n_regions – data rows (line 2 on, at least 3 fields) and their
      distinct trimmed first fields.
    * subtotal – the first data row's trimmed gender is 計 and n_rows is not
      twice n_regions (subtotal rows were published with the detail rows).
    * shifted – has_total, and the first data row left after dropping the
      計 rows of a subtotal file holds a number below ``shift_threshold`` in
      its total position: the totals were left out and every count sits one
      column to the left.  An unparseable cell does not flag.
    * month – last day of the ROC month opening the file name, else NULL.

    Every aggregate has a fixed-width buffer, so this is one hash
    aggregation with partial aggregation before the shuffle.
    """
    data = _is_data()
    header = F.col("line_no") == 1
    gender = strip_ws(F.get(F.col("fields"), 1))
    is_subtotal_row = F.coalesce(gender == F.lit(SUBTOTAL), F.lit(False))
    small_third = _number_below(F.get(F.col("fields"), 2), shift_threshold)
    per_file = parsed.groupBy(*FILE_KEY).agg(
        F.max("landed_at").alias("landed_at"),
        F.max(F.when(header, strip_ws(F.get(F.col("fields"), 2)) == F.lit(TOTAL_HEADER))).alias("has_total"),
        F.max(F.when(header, F.col("n_fields"))).alias("header_width"),
        F.count_if(data).cast("int").alias("n_rows"),
        F.count_distinct(F.when(data, strip_ws(F.get(F.col("fields"), 0)))).cast("int").alias("n_regions"),
        _first_with(is_subtotal_row, data).alias("first_is_subtotal"),
        _first_with(small_third, data).alias("first_small_third"),
        _first_with(small_third, data & ~is_subtotal_row).alias("detail_small_third"),
    )

    def odd(name: str) -> Column:
        return F.coalesce(F.col(name) % 2 == 1, F.lit(False))

    subtotal = odd("first_is_subtotal") & (F.col("n_rows") != F.col("n_regions") * 2)
    probe = F.when(F.col("subtotal"), odd("detail_small_third")).otherwise(odd("first_small_third"))
    return (per_file
            .withColumn("has_total", F.coalesce(F.col("has_total"), F.lit(False)))
            .withColumn("subtotal", subtotal)
            .withColumn("shifted", F.col("has_total") & probe)
            .select(*FILE_KEY, "landed_at", "has_total", "n_rows", "n_regions", "subtotal",
                    "shifted", roc_month_end(F.col("file_name")).alias("month"),
                    F.coalesce(F.col("header_width"), F.lit(0)).cast("int").alias("header_width")))


def with_flags(parsed: DataFrame, flags: DataFrame) -> DataFrame:
    """Attach each line's file flags (one equi-join on the file key).

    Lines and flags are dealt out by file already, so each task looks its
    lines up in a hash table of its own files, one short row for each, and
    need not sort the lines.  ``landed_at`` is the file's then,
    ``line_landed_at`` the line's.
    """
    return parsed.withColumnRenamed("landed_at", "line_landed_at").join(flags.hint("shuffle_hash"), FILE_KEY, "inner")


def _width_ok() -> Column:
    # Lines under three fields are notes or truncated, whatever their header has.
    hw = F.col("header_width")
    return (F.col("n_fields") >= 3) & ((F.col("n_fields") == hw) | (F.col("shifted") & (F.col("n_fields") == hw - 1)))


def _is_dropped_subtotal() -> Column:
    g = strip_ws(F.get(F.col("fields"), 1))
    return F.col("subtotal") & F.coalesce(g == F.lit(SUBTOTAL), F.lit(False))


def line_status(flagged: DataFrame) -> DataFrame:
    """Classify every line of the flagged lines.

    status is 'header' for line 1; data lines get 'bad_month',
    'bad_width', 'subtotal_dropped' or 'ok', the first that applies in that
    order.  Consumers select by status.  The header test is part of the
    status rather than a filter on line_no: such a filter would be pushed
    into one branch's scan, and the line-level and the per-file branches
    would then no longer share one shuffle of the de-duplicated lines.
    """
    status = (F.when(F.col("line_no") < 2, F.lit("header"))
              .when(F.col("month").isNull(), F.lit("bad_month"))
              .when(~_width_ok(), F.lit("bad_width"))
              .when(_is_dropped_subtotal(), F.lit("subtotal_dropped"))
              .otherwise(F.lit("ok")))
    return flagged.withColumn("status", status)


def repaired_cell(age: Column) -> Column:
    """The raw cell holding ``age`` after the file's repairs (STRING or NULL).

    Count cells follow gender.  Where the header has a total, the total cell
    comes first and is skipped.  In shifted files the totals were left out,
    so the cells are read one place further left: the total position holds
    age 0, a cell containing '-' counts as 0, and a cell at or beyond the
    header's last position is dropped.  Missing cells are NULL.
    """
    skip_total = F.when(F.col("has_total") & ~F.col("shifted"), F.lit(1)).otherwise(F.lit(0))
    idx = age + F.lit(2) + skip_total
    raw = F.get(F.col("fields"), idx)
    in_shifted = (F.when(idx >= F.col("header_width") - 1, F.lit(None).cast("string"))
                  .when(raw.contains("-"), F.lit("0"))
                  .otherwise(raw))
    return F.when(F.col("shifted"), in_shifted).otherwise(raw)


# Joins the count cells of a line so that they are treated together; a control
# character that cannot be part of a number.
_CELL_SEP = "\u0001"
# Control characters other than the joining one: the decimal cast would
# silently trim them, while a cell holding one is not a number.
_CONTROLS = "".join(chr(c) for c in range(32) if c != 1)
_PADDED_SEP = f"[{WHITESPACE}]*+{_CELL_SEP}[{WHITESPACE}]*+"


def _counts_by_cell() -> Column:
    """Counts for ages 0 .. 100, parsing each repaired cell on its own."""
    return F.transform(F.sequence(F.lit(AGES[0]), F.lit(AGES[-1])),
                       lambda a: parse_count(repaired_cell(a)))


def counts_array() -> Column:
    """ARRAY<BIGINT> of the counts for ages 0 .. 100 (missing or invalid as 0).

    All cells of a line are repaired as one string.  In shifted files the
    slice starts at the total's position and ends before the header's last.
    Where only digits and thousands separators stand in the cells, as in most
    lines, they are cast at once.

    In other lines a dash spoils its cell in shifted files.  Padding around the
    separators is cut off, and whatever else is no printable ASCII character
    becomes a letter: the element-wise DECIMAL cast then accepts exactly the
    finite decimal numbers and leaves other cells NULL (then 0).

    Only a cell that holds the separator itself, or a line without count cells,
    takes the cell-by-cell rule, which states all this directly.
    """
    shifted = F.col("shifted")
    start = F.when(F.col("has_total") & ~shifted, F.lit(4)).otherwise(F.lit(3))
    length = F.when(shifted, F.least(F.greatest(F.col("header_width") - 3, F.lit(0)), F.lit(len(AGES)))).otherwise(F.lit(len(AGES)))
    zero = F.lit(0).cast("bigint")

    def parsed(joined: Column) -> Column:
        plain = ((F.length(F.translate(joined, WHITESPACE + _CONTROLS, "")) == F.length(joined))
                 & (F.length(joined) == F.octet_length(joined)))
        trimmed = F.btrim(F.regexp_replace(joined, _PADDED_SEP, _CELL_SEP), F.lit(WHITESPACE))
        tidy = F.when(plain, joined).otherwise(F.regexp_replace(trimmed, r"[^\x01\x21-\x7E]", "x"))
        numbers_only = F.when(shifted, F.translate(tidy, "-,", "x")).otherwise(F.translate(tidy, ",", ""))
        decimals = F.split(numbers_only, _CELL_SEP).try_cast("array<decimal(38,18)>").try_cast("array<bigint>")
        whole_numbers = F.split(F.replace(joined, F.lit(","), F.lit("")), _CELL_SEP).try_cast("array<bigint>")
        return F.when(joined.rlike(r"[^0-9,\x01]"), decimals).otherwise(whole_numbers)

    def filled(numbers: Column) -> Column:
        zeros = F.transform(numbers, lambda x: F.coalesce(x, zero))
        return F.concat(zeros, F.array_repeat(zero, F.greatest(F.lit(len(AGES)) - F.size(numbers), F.lit(0))))

    def counts(cells: Column) -> Column:
        numbers = computed_once(F.array_join(cells, _CELL_SEP), parsed)
        whole = lambda n: F.when((F.size(cells) > 0) & (F.size(n) == F.size(cells)), filled(n))
        return computed_once(numbers, whole)

    return F.coalesce(computed_once(F.slice(F.col("fields"), start, length), counts), _counts_by_cell())


def key_is_bad(region: Column, gender: Column) -> Column:
    """Region empty or over 20 characters, or gender empty or over 5."""
    return ((F.coalesce(F.length(region), F.lit(0)) == 0) | (F.length(region) > MAX_REGION_LENGTH)
            | (F.coalesce(F.length(gender), F.lit(0)) == 0) | (F.length(gender) > MAX_GENDER_LENGTH))


def clean_rows(flagged_status: DataFrame, with_originals: bool = False) -> DataFrame:
    """Loadable lines as wide rows: key columns plus ``counts`` ARRAY<BIGINT>.

    Keeps lines with status 'ok'; adds ``bad_key`` (region empty or longer
    than 20 characters, gender empty or longer than 5).

    ``with_originals`` keeps all lines of repaired files too and adds each as
    it landed, so that one pass serves the load and the backup;
    ``loadable_rows`` and ``repaired_originals`` take the result apart.
    """
    loadable, repaired = F.col("status") == "ok", F.col("subtotal") | F.col("shifted")
    kept, counts, original = loadable, counts_array(), []
    if with_originals:
        kept, counts = loadable | repaired, F.when(loadable, counts)
        original = [F.when(repaired, F.struct("line", F.col("line_landed_at").alias("landed_at"))).alias("original")]
    # All loadable lines have a month.  Asking for it keeps tests of the key behind the join with the
    # flags; Spark would otherwise move them before the shuffle and split every line again for each.
    region, gender = (F.when(F.col("month").isNotNull(), F.get(F.col("fields"), k)) for k in (0, 1))
    region, gender = normalize_region(region), normalize_gender(gender)
    out = flagged_status.where(kept).select(
        *LINE_KEY, "landed_at", F.col("month").alias("date"),
        region.alias("region"), gender.alias("gender"),
        counts.alias("counts"), *original,
    )
    return out.withColumn("bad_key", key_is_bad(F.col("region"), F.col("gender")))


def loadable_rows(with_originals: DataFrame) -> DataFrame:
    """The rows that ``clean_rows`` gives without the originals; other lines have no counts."""
    return with_originals.where(F.col("counts").isNotNull()).drop("original")


def repaired_originals(with_originals: DataFrame) -> DataFrame:
    """All lines of the repaired files as they landed."""
    return with_originals.where(F.col("original").isNotNull()).select(*LINE_KEY, "original.*")


def cleaned(lines: DataFrame, shift_threshold: int = SHIFT_THRESHOLD) -> DataFrame:
    """Raw census lines to cleaned wide rows (bad_key rows flagged, not removed)."""
    parsed = parse_lines(lines)
    flags = file_flags(parsed, shift_threshold)
    return clean_rows(line_status(with_flags(parsed, flags)))


def explode_counts(wide: DataFrame) -> DataFrame:
    """Cleaned wide rows to long rows: one per line and age 0 .. 100.

    ``inline`` over the zipped (age, count) arrays generates the rows; here
    it ran about twice as fast as ``posexplode`` of the computed counts.
    """
    pairs = F.arrays_zip(F.sequence(F.lit(AGES[0]), F.lit(AGES[-1])).alias("age"),
                         F.col("counts").alias("population"))
    return wide.select(
        "source_id", "file_name", "line_no", "date", "region", "gender", F.inline(pairs),
    ).select("source_id", "file_name", "line_no", "date", "region", "gender",
             F.col("age").cast("int"), F.col("population").cast("bigint"))


def candidates(wide: DataFrame) -> DataFrame:
    """Cleaned rows that can be loaded: bad_key rows removed."""
    return wide.where(~F.col("bad_key"))


def resolve_first_delivery(cands: DataFrame) -> DataFrame:
    """One row per (date, region, gender): the earliest-landed delivery.

    Ties go to the lower file_name, line_no, then source_id.  A grouped
    ``min_by`` keeps only one partial candidate per key and task before the
    shuffle, so a key delivered many times costs no more than one.
    """
    order = F.struct("landed_at", "file_name", "line_no", "source_id")
    picked = F.struct("source_id", "file_name", "line_no", "landed_at", "counts")
    return (cands.groupBy("date", "region", "gender")
            .agg(F.min_by(picked, order).alias("r"))
            .select("date", "region", "gender", "r.*"))


def newest_delivery(cands: DataFrame) -> DataFrame:
    """One row per (date, region, gender): the latest-landed delivery (ties: greatest file_name, line_no, source_id)."""
    order = F.struct("landed_at", "file_name", "line_no", "source_id")
    return cands.groupBy("date", "region", "gender").agg(F.max_by("counts", order).alias("counts"))


def delivered_versions(cands: DataFrame) -> DataFrame:
    """Every version of each (date, region, gender) with the time span in which it was the newest.

    Of deliveries that landed together the greatest file_name, line_no, then
    source_id counts.  A delivery that repeats the counts before it opens no
    version; counts that come back after a change do.  ``valid_to`` is NULL for
    the newest version.
    """
    key = ["date", "region", "gender"]
    landed = cands.groupBy(*key, "landed_at").agg(
        F.max_by("counts", F.struct("file_name", "line_no", "source_id")).alias("counts"))
    in_order = Window.partitionBy(*key).orderBy("landed_at")
    changed = landed.withColumn("before", F.lag("counts").over(in_order)).where(~F.col("before").eqNullSafe(F.col("counts")))
    return changed.select(
        *key, F.row_number().over(in_order).cast("int").alias("version"), F.col("landed_at").alias("valid_from"),
        F.lead("landed_at").over(in_order).alias("valid_to"), "counts")


def to_published_shape(resolved: DataFrame, *more: str) -> DataFrame:
    """Resolved rows in the published table's wide shape (age_0 .. age_100), then the columns ``more``."""
    return resolved.select(
        "date", "region", "gender",
        *[F.expr(f"counts[{a}] AS {c}") for a, c in zip(AGES, AGE_COLUMNS)], *more,
    )
