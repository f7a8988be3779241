"""Column expressions used by the operators (all built from Spark functions)."""

from popframe.functions.text import strip_ws, split_csv_fields, clean_line, WHITESPACE
from popframe.functions.numbers import parse_count, ratio_half_up, rounded_int_ratio
from popframe.functions.dates import roc_month_end, month_index
from popframe.functions.names import normalize_gender, normalize_region
from popframe.functions.links import (
    extract_content_urls,
    unescape_slashes,
    disposition_file_name,
)

__all__ = [
    "WHITESPACE",
    "strip_ws",
    "split_csv_fields",
    "clean_line",
    "parse_count",
    "ratio_half_up",
    "rounded_int_ratio",
    "roc_month_end",
    "month_index",
    "normalize_gender",
    "normalize_region",
    "extract_content_urls",
    "unescape_slashes",
    "disposition_file_name",
]
