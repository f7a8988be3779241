"""Readers for the stored tables and the raw monthly files."""

from popframe.sources.tables import (
    read_table,
    published_population,
    census_lines,
    portal_pages,
    download_log,
)

__all__ = [
    "read_table",
    "published_population",
    "census_lines",
    "portal_pages",
    "download_log",
]
