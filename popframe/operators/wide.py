"""Arithmetic on the wide published table (date, region, gender, age_0 .. age_100).

Sums over ages are written as one column expression per row, and sums over
rows as one aggregate per age column, so the wide table is never exploded
before it is aggregated: partial aggregation runs map-side and only one row
per group crosses the shuffle.  Per-age results are turned into rows at the
end, from the already small aggregate.
"""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from popframe.schema import AGE_COLUMNS, AGES, BANDS


def age_col(age: int) -> str:
    return AGE_COLUMNS[age]


def _zero_sql(name: str) -> str:
    return f"coalesce(cast(`{name}` as bigint), 0L)"


def count_or_zero(name: str) -> Column:
    """A stored count as BIGINT with NULL as 0 (INT addition would overflow)."""
    return F.expr(_zero_sql(name))


def age_range_sum_sql(lo: int, hi: int) -> str:
    return "(" + " + ".join(_zero_sql(age_col(a)) for a in range(lo, hi + 1)) + ")"


def age_range_sum(lo: int, hi: int) -> Column:
    """Sum of a row's counts for ages lo .. hi inclusive, NULL as 0.

    Built as one SQL expression string: a single call into the JVM instead
    of hundreds of small Column operations.
    """
    return F.expr(age_range_sum_sql(lo, hi))


def row_total() -> Column:
    """Sum of a row's 101 counts, NULL as 0."""
    return age_range_sum(AGES[0], AGES[-1])


def band_columns(bands: Sequence = BANDS) -> dict[str, Column]:
    """Band sums of one row keyed by short band name (child, adult, elder)."""
    return {short: age_range_sum(lo, hi) for _, short, lo, hi in bands}


def bands_cover_all_ages(bands: Sequence = BANDS) -> bool:
    """True when the bands tile ages 0 .. 100 without gap or overlap."""
    spans = sorted((lo, hi) for _, _, lo, hi in bands)
    return (spans[0][0] == AGES[0] and spans[-1][1] == AGES[-1]
            and all(a[1] + 1 == b[0] for a, b in zip(spans, spans[1:])))


def weighted_age_sum() -> Column:
    """Sum over ages a of a * count(a) for one row (age 100 counts as 100)."""
    return F.expr(" + ".join(f"{a}L * {_zero_sql(age_col(a))}" for a in AGES if a > 0))


def age_sums_by(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """One row per group with the per-age sums, NULL as 0, named age_0 .. age_100."""
    keys = list(keys)
    aggs = [F.expr(f"sum({_zero_sql(c)}) AS `{c}`") for c in AGE_COLUMNS]
    return df.groupBy(*keys).agg(*aggs)


def ages_array(cols: Sequence[str] = AGE_COLUMNS) -> Column:
    return F.expr("array(" + ", ".join(f"`{c}`" for c in cols) + ")")


def explode_ages(df: DataFrame, keys: Sequence[str], value: str = "population",
                 drop_nulls: bool = False) -> DataFrame:
    """Turn age_0 .. age_100 into rows (keys..., age, value).

    ``posexplode`` of the count array gives the age directly as the position.
    """
    out = df.select(*keys, F.posexplode(ages_array()).alias("age", value))
    if drop_nulls:
        out = out.where(F.col(value).isNotNull())
    return out.withColumn("age", F.col("age").cast("int"))


def age_group_label(age: Column, bands: Sequence = BANDS) -> Column:
    """Life-stage label of an age."""
    expr = None
    for label, _, lo, hi in bands:
        cond = age.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
