"""Reference SQL of the reports, for cross-checking with an independent engine.

Each ``sql/<report>.sql`` states in plain SQL (DuckDB dialect, tables as
views under their own names) what the report of the same name returns.
They compute through a long, unpivoted form, a different route from the
wide aggregations the Spark jobs use, so agreement is a meaningful check.
"""

from __future__ import annotations

from importlib import resources

# Stands in a report's file for the shared statement of the cleaning rules.
_CLEANED = "-- {cleaned_lines}"


def names() -> list[str]:
    folder = resources.files("popframe.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    folder = resources.files("popframe.plans") / "sql"
    text = (folder / f"{name}.sql").read_text(encoding="utf-8")
    if _CLEANED in text:
        text = text.replace(_CLEANED, (folder / "shared" / "cleaned_lines.sql").read_text(encoding="utf-8").rstrip())
    return text
