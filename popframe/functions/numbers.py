"""Count parsing and exact decimal rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from popframe.functions.text import strip_ws

# A finite decimal number written in ASCII: optional sign, digits with an
# optional fraction (or a bare fraction), optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_count(col: Column | str) -> Column:
    """Parse a raw count cell into BIGINT.

    Strip white space, remove thousands separators, read the text as a
    finite decimal number and truncate toward zero.  Anything else (blank,
    dash, NaN, units, junk, NULL, out of range) becomes 0.
    """
    c = F.col(col) if isinstance(col, str) else col
    text = F.replace(strip_ws(c), F.lit(","), F.lit(""))
    exact = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("decimal(38,18)"))
    return F.coalesce(exact.try_cast("bigint"), F.lit(0).cast("bigint"))


def _dec(c: Column) -> Column:
    return c.cast("decimal(38,0)")


def rounded_int_ratio(num: Column, den: Column, scale: int) -> Column:
    """Exact ``round_half_up(num / den, scale) * 10**scale`` as DECIMAL(38,0).

    ``num`` and ``den`` are integral.  Halves round away from zero, as SQL
    ROUND does.  NULL when ``den`` is 0 or either side is NULL.
    """
    n, d = _dec(num), _dec(den)
    # Whole-number division; a decimal quotient would be rounded before the floor.
    mag = F.call_function("div", F.abs(n) * F.lit(2 * 10**scale) + F.abs(d), F.abs(d) * F.lit(2))
    sign = F.signum(n) * F.signum(d)
    return F.when(d != 0, _dec(mag) * _dec(sign))


def ratio_half_up(num: Column, den: Column, scale: int, factor: int = 1) -> Column:
    """``round_half_up(num * factor / den, scale)`` from the exact quotient, as DOUBLE.

    NULL when ``den`` is 0.  The scaled integer is exact, and the final
    division by a power of ten yields the double nearest to the decimal.
    """
    scaled = rounded_int_ratio(_dec(num) * F.lit(factor), den, scale)
    return (scaled.cast("double") / F.lit(float(10**scale))).cast("double")
