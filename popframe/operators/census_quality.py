"""Data-quality reports over landed files and their cleaned rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from popframe.functions.names import normalize_gender, normalize_region
from popframe.functions.numbers import NUMBER_PATTERN, parse_count
from popframe.functions.text import strip_ws
from popframe.operators.files import FILE_KEY, LINE_KEY, counts_array, key_is_bad
from popframe.operators.wide import ages_array
from popframe.schema import AGES


def scan_rows(status: DataFrame) -> DataFrame:
    """Raw data rows with file identity, row order and the file's own layout.

    ``status`` is ``files.line_status`` output.  One row per distinct line
    from line 2 on; region and gender exactly as written (NULL when
    absent); ``cells`` holds the fields after gender, padded with NULL to
    the header's width minus two and never truncated.
    """
    j = status.where(F.col("status") != "header")
    cells = F.slice(F.col("fields"), 3, F.greatest(F.col("n_fields") - 2, F.lit(0)))
    pad = F.greatest(F.col("header_width") - 2 - F.size(cells), F.lit(0))
    padded = F.concat(cells, F.array_repeat(F.lit(None).cast("string"), pad))
    return j.select(
        "source_id", "file_name", (F.col("line_no") - 1).cast("int").alias("row_no"),
        F.get(F.col("fields"), 0).alias("region"), F.get(F.col("fields"), 1).alias("gender"),
        "has_total", padded.alias("cells"),
    )


def quarantine(status: DataFrame) -> DataFrame:
    """Every data line that yields no loadable row, with the first reason.

    bad_month (file month unknown), bad_width (field count rejected),
    bad_key (cleaned region or gender unusable).  Dropped subtotal rows are
    a repair, not a loss, and do not appear.
    """
    region = normalize_region(F.get(F.col("fields"), 0))
    gender = normalize_gender(F.get(F.col("fields"), 1))
    reason = (F.when(F.col("status") == "bad_month", F.lit("bad_month"))
              .when(F.col("status") == "bad_width", F.lit("bad_width"))
              .when((F.col("status") == "ok") & key_is_bad(region, gender), F.lit("bad_key")))
    return (status.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select(*LINE_KEY, "reason", "line"))


def repaired_files(flags: DataFrame) -> DataFrame:
    """(source_id, file_name, reason) of every file needing a repair."""
    return flags.where(F.col("subtotal") | F.col("shifted")).select(
        *FILE_KEY,
        F.when(F.col("subtotal") & F.col("shifted"), F.lit("subtotal+shift"))
        .when(F.col("subtotal"), F.lit("subtotal"))
        .otherwise(F.lit("shift")).alias("reason"),
    )


def original_lines(parsed: DataFrame, repaired: DataFrame) -> DataFrame:
    """All distinct lines (header included) of the files in ``repaired``, as stored."""
    return parsed.join(repaired, FILE_KEY, "inner").select(*LINE_KEY, "reason", "line")


def repair_report(flags: DataFrame) -> DataFrame:
    """Files changed by each repair pass: count and sorted names."""
    one = flags.agg(
        F.count_if("subtotal").alias("n_sub"),
        F.array_sort(F.collect_set(F.when(F.col("subtotal"), F.col("file_name")))).alias("f_sub"),
        F.count_if("shifted").alias("n_shift"),
        F.array_sort(F.collect_set(F.when(F.col("shifted"), F.col("file_name")))).alias("f_shift"),
    )
    return one.select(F.inline(F.array(
        F.struct(F.lit("subtotal").alias("pass"), F.col("n_sub").cast("bigint").alias("n_files"),
                 F.col("f_sub").alias("files")),
        F.struct(F.lit("shift").alias("pass"), F.col("n_shift").cast("bigint").alias("n_files"),
                 F.col("f_shift").alias("files")),
    )))


def audit_domains(wide: DataFrame) -> DataFrame:
    """Distinct cleaned region and gender values with their row counts."""
    long = wide.select(F.inline(F.array(
        F.struct(F.lit("region").alias("column"), F.col("region").alias("value")),
        F.struct(F.lit("gender").alias("column"), F.col("gender").alias("value")),
    )))
    return long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n_rows"))


def _kind(cell):
    t = F.replace(strip_ws(cell), F.lit(","), F.lit(""))
    return (F.when(t == "", F.lit("blank"))
            .when(t == "-", F.lit("dash"))
            .when(t.rlike(r"^[+-]?[0-9]+$"), F.lit("integer"))
            .when(t.rlike(NUMBER_PATTERN), F.lit("decimal"))
            .otherwise(F.lit("text")))


def audit_value_types(parsed: DataFrame) -> DataFrame:
    """How many count cells (totals included) of each kind the raw data holds.

    Equal cells are counted first, within each task before the shuffle, so
    that each distinct text is looked at once.
    """
    cells = F.slice(F.col("fields"), 3, F.greatest(F.col("n_fields") - 2, F.lit(0)))
    texts = parsed.where(F.col("line_no") >= 2).select(F.explode(cells).alias("cell")).groupBy("cell").agg(
        F.count(F.lit(1)).alias("n"))
    return texts.groupBy(_kind(F.col("cell")).alias("kind")).agg(F.sum("n").alias("n_cells"))


def late_files(flags: DataFrame, max_days: int = 45) -> DataFrame:
    """Files that landed more than ``max_days`` whole days after their month end."""
    day_us = 86400 * 1000000
    days = F.floor((F.unix_micros("landed_at") - F.unix_date("month").cast("bigint") * F.lit(day_us))
                   / F.lit(day_us)).cast("int")
    return (flags.where(F.col("month").isNotNull())
            .select(*FILE_KEY, "month", "landed_at", days.alias("days_late"))
            .where(F.col("days_late") > max_days))


def source_freshness(flags: DataFrame) -> DataFrame:
    """Per dataset: files, months, newest month, last landing, months missing."""
    per = flags.groupBy("source_id").agg(
        F.count_distinct("file_name").cast("int").alias("n_files"),
        F.count_distinct("month").cast("int").alias("n_months"),
        F.max("month").alias("newest_month"),
        F.min("month").alias("oldest_month"),
        F.max("landed_at").alias("last_landed"),
    )
    span = (F.year("newest_month") * 12 + F.month("newest_month")
            - F.year("oldest_month") * 12 - F.month("oldest_month") + 1)
    missing = F.when(F.col("n_months") > 0, span - F.col("n_months")).otherwise(F.lit(0))
    return per.select("source_id", "n_files", "n_months", "newest_month", "last_landed",
                      missing.cast("int").alias("missing_months"))


def duplicate_deliveries(cands: DataFrame) -> DataFrame:
    """Keys delivered by more than one file, and how many distinct versions.

    Counts are compared by their SHA-256, so one pass over narrow rows finds
    both numbers.
    """
    key = ["date", "region", "gender"]
    version = F.sha2(F.array_join(F.col("counts").cast("array<string>"), ","), 256)
    return cands.select(*key, *FILE_KEY, "landed_at", version.alias("version")).groupBy(*key).agg(
        F.count_distinct(*FILE_KEY).cast("int").alias("n_files"),
        F.count_distinct("version").cast("int").alias("n_versions"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    ).where(F.col("n_files") >= 2)


def revision_conflicts(cands: DataFrame, pub: DataFrame) -> DataFrame:
    """Delivered rows whose counts differ from the stored row of the same key.

    Ages stored as NULL are not compared.  Only the stored key and counts
    cross the join, as one array per row.
    """
    stored = pub.select("date", "region", "gender",
                        F.expr("array(" + ", ".join(f"cast(age_{a} AS bigint)" for a in AGES) + ")")
                        .alias("stored"))
    j = cands.join(stored, ["date", "region", "gender"], "inner")
    diffs = F.zip_with("counts", "stored",
                       lambda c, s: F.when(s.isNotNull() & (c != s), F.abs(c - s)))
    d = j.select(*LINE_KEY, "date", "region", "gender", diffs.alias("d"))
    return d.select(
        *LINE_KEY, "date", "region", "gender",
        F.size(F.filter("d", lambda x: x.isNotNull())).cast("int").alias("n_diff_ages"),
        F.aggregate("d", F.lit(0).cast("bigint"),
                    lambda acc, x: acc + F.coalesce(x, F.lit(0).cast("bigint"))).alias("abs_diff"),
    ).where(F.col("n_diff_ages") > 0)


def _neighbours(resolved: DataFrame) -> DataFrame:
    w = Window.partitionBy("region", "gender").orderBy("date")
    return resolved.withColumn("prev", F.lag("counts").over(w)).withColumn("next", F.lead("counts").over(w))


def _spike_test(v, p, n, k: int, min_jump: int):
    high = v > F.lit(k) * F.greatest(p, n)
    low = F.lit(k) * v < F.least(p, n)
    far = F.abs(v * 2 - (p + n)) >= F.lit(2 * min_jump)
    return p.isNotNull() & n.isNotNull() & (p > 0) & (n > 0) & (high | low) & far


def repair_spikes(resolved: DataFrame, k: int = 5, min_jump: int = 50) -> DataFrame:
    """Resolved rows with every spike replaced by the mean of its neighbours.

    The mean is rounded half up to a whole count.  ``n_repaired`` tells
    how many ages of the row were replaced.  Same window as
    ``detect_spikes``: one pass over each (region, gender) series.
    """
    t = _neighbours(resolved)
    fixed = F.transform(
        F.arrays_zip(F.col("counts").alias("v"), F.col("prev").alias("p"), F.col("next").alias("n")),
        lambda z: F.when(
            _spike_test(z["v"], z["p"], z["n"], k, min_jump),
            F.floor((z["p"] + z["n"] + F.lit(1)) / F.lit(2)).cast("bigint"),
        ).otherwise(z["v"]),
    )
    # A row without both neighbours has no zipped ages and stays as it is.
    out = t.withColumn("repaired", F.coalesce(fixed, "counts"))
    n_fixed = F.size(F.filter(F.arrays_zip("counts", "repaired"),
                              lambda z: z["counts"] != z["repaired"]))
    cols = [c for c in resolved.columns if c != "counts"]
    return out.select(*cols, F.col("repaired").alias("counts"), n_fixed.cast("int").alias("n_repaired"))


def detect_spikes(resolved: DataFrame, k: int = 5, min_jump: int = 50) -> DataFrame:
    """Counts far above or below both neighbouring months of their series.

    A series is one (region, gender, age).  Every resolved row carries all
    101 ages, so the neighbours of all ages of a row come from one window
    over (region, gender) by date, which moves whole count arrays.  Ages become
    rows only after it, for the test.
    """
    t = _neighbours(resolved).where(F.col("prev").isNotNull() & F.col("next").isNotNull())
    ages = F.arrays_zip(
        F.sequence(F.lit(AGES[0]), F.lit(AGES[-1])).alias("age"), F.col("counts").alias("value"),
        F.col("prev").alias("prev_value"), F.col("next").alias("next_value"))
    spikes = t.select("date", "region", "gender", F.inline(ages)).where(
        _spike_test(F.col("value"), F.col("prev_value"), F.col("next_value"), k, min_jump))
    return spikes.select(
        "date", "region", "gender", F.col("age").cast("int"),
        F.col("value").cast("bigint"), F.col("prev_value").cast("bigint"),
        F.col("next_value").cast("bigint"),
        ((F.col("prev_value") + F.col("next_value")).cast("double") / F.lit(2.0)).alias("replacement"),
    )


def month_error_rates(status: DataFrame) -> DataFrame:
    """Per dataset and month: kept rows, shifted ones, and those whose total isn't the sum of their counts.

    error_rate is the share of the latter two in percent.
    """
    rows = status.where(F.col("status") == "ok").select(
        "source_id", F.col("month").alias("date"), "shifted", "has_total",
        parse_count(F.get(F.col("fields"), 2)).alias("total"), counts_array().alias("counts"))
    summed = F.aggregate("counts", F.lit(0).cast("bigint"), lambda total, n: total + n)
    contradicts = F.col("has_total") & ~F.col("shifted") & (F.col("total") != summed)
    per = rows.groupBy("source_id", "date").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if("shifted").alias("n_shifted"),
        F.count_if(contradicts).alias("n_contradictory"))
    return per.withColumn("error_rate", (F.col("n_shifted") + F.col("n_contradictory")) * 100.0 / F.col("n_rows"))


def row_lineage(pub: DataFrame, resolved: DataFrame, lines: DataFrame, downloads: DataFrame) -> DataFrame:
    """Published rows with the delivery that first brought their key and the latest download before it landed.

    counts_match tells whether every stored count agrees with that delivery.
    When each file landed is read from the stored ``lines``, so that the files
    are cleaned only once.
    """
    key = ["date", "region", "gender"]
    delivered = lines.groupBy(*FILE_KEY).agg(F.max("landed_at").alias("landed_at"))
    before = delivered.join(downloads, FILE_KEY).where(F.col("downloaded_at") <= F.col("landed_at"))
    # The latest download, and of several at that time the lowest link.
    fetched = before.groupBy(*FILE_KEY, "downloaded_at").agg(F.min("link").alias("link")).groupBy(*FILE_KEY).agg(
        F.max_by("link", "downloaded_at").alias("link"), F.max("downloaded_at").alias("downloaded_at"))
    stored = pub.select(*key, ages_array().alias("stored"))
    agree = F.forall(F.zip_with("stored", "counts", lambda s, c: s.isNull() | (s == c)), lambda same: same)
    # Compared at once, so that no counts go through the join with the downloads.
    traced = stored.join(resolved, key, "left").select(
        *key, *LINE_KEY, "landed_at", F.when(F.col("counts").isNotNull(), agree).alias("counts_match"))
    return traced.join(fetched, FILE_KEY, "left").select(*traced.columns, "link", "downloaded_at")
