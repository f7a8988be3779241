"""Normalisation of the key columns of raw monthly files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from popframe.functions.text import strip_ws
from popframe.schema import GENDER_CODES, OLD_REGION_SUFFIXES, REGION_SUFFIX


def normalize_gender(col: Column | str) -> Column:
    """Trim, then map the numeric codes '1' and '2' to 男 and 女."""
    g = strip_ws(col)
    expr = g
    for code, value in GENDER_CODES.items():
        expr = F.when(g == F.lit(code), F.lit(value)).otherwise(expr)
    return expr


def normalize_region(col: Column | str) -> Column:
    """Trim, then turn one trailing 市, 鎮 or 鄉 into 區 (平鎮市 -> 平鎮區)."""
    suffixes = "".join(OLD_REGION_SUFFIXES)
    return F.regexp_replace(strip_ws(col), f"[{suffixes}]$", REGION_SUFFIX)
