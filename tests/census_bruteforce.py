"""A plain-Python, line-by-line statement of the raw-file rules.

Used only by the tests, as an independent check of the Spark jobs on
small tables: every rule is written out directly, file by file.
"""

from __future__ import annotations

import calendar
import datetime as dt
import re
from collections import defaultdict
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq

SPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace() and ch not in "\x1c\x1d\x1e\x1f")
NUMBER = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def strip(s):
    return s.strip(SPACE)


def split_line(line: str) -> list[str]:
    if line.startswith("﻿"):
        line = line[1:]
    if line.endswith("\r"):
        line = line[:-1]
    fields, cur, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
        elif ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return fields


def number(text):
    t = strip(text).replace(",", "")
    if not NUMBER.match(t):
        return None
    try:
        return Decimal(t)
    except InvalidOperation:
        return None


def parse_count(text):
    if text is None:
        return 0
    v = number(text)
    if v is None:
        return 0
    n = int(v)
    return n if -(2**63) <= n < 2**63 else 0


def month_of(name):
    head = name[:5]
    if len(head) < 5 or not all("0" <= c <= "9" for c in head):
        return None
    y, m = int(head[:3]) + 1911, int(head[3:5])
    if not 1 <= m <= 12:
        return None
    return dt.date(y, m, calendar.monthrange(y, m)[1])


def load(table_dir):
    rows = pq.read_table(f"{table_dir}/census_lines.parquet").to_pylist()
    lines = {}
    for r in rows:
        lines[(r["source_id"], r["file_name"], r["line_no"])] = r
    files = defaultdict(dict)
    for (s, f, n), r in lines.items():
        files[(s, f)][n] = r
    return files


def flags(files):
    out = {}
    for key, lines in files.items():
        header = split_line(lines[1]["line"]) if 1 in lines else []
        has_total = len(header) >= 3 and strip(header[2]) == "總計"
        data = [(n, split_line(lines[n]["line"])) for n in sorted(lines) if n >= 2]
        data = [(n, f) for n, f in data if len(f) >= 3]
        n_rows = len(data)
        n_regions = len({strip(f[0]) for _, f in data})
        subtotal = bool(data) and strip(data[0][1][1]) == "計" and n_rows != 2 * n_regions
        rest = [f for _, f in data if not (subtotal and strip(f[1]) == "計")]
        shifted = False
        if has_total and rest:
            v = number(rest[0][2])
            shifted = v is not None and v < 200000
        landed = max(r["landed_at"] for r in lines.values())
        out[key] = dict(source_id=key[0], file_name=key[1], landed_at=landed, has_total=has_total,
                        n_rows=n_rows, n_regions=n_regions, subtotal=subtotal, shifted=shifted,
                        month=month_of(key[1]), header_width=len(header))
    return out


def classify(files, fl):
    """Yield (file flags, line_no, fields, raw line, status) for every line 2 onward."""
    for key, lines in files.items():
        f = fl[key]
        hw = f["header_width"]
        for n in sorted(lines):
            if n < 2:
                continue
            fields = split_line(lines[n]["line"])
            if f["month"] is None:
                status = "bad_month"
            elif len(fields) < 3 or not (len(fields) == hw or (f["shifted"] and len(fields) == hw - 1)):
                status = "bad_width"
            elif f["subtotal"] and strip(fields[1]) == "計":
                status = "dropped"
            else:
                status = "ok"
            yield f, n, fields, lines[n]["line"], status


def clean_row(f, fields):
    hw = f["header_width"]
    cells = fields[2:]
    if f["shifted"]:
        cells = ["0" if "-" in c else c for c in cells]
        cells = (["0"] + cells)[: max(hw - 2, 0)]
    if f["has_total"]:
        cells = cells[1:]
    counts = tuple(parse_count(cells[a]) if a < len(cells) else 0 for a in range(101))
    gender = strip(fields[1])
    gender = {"1": "男", "2": "女"}.get(gender, gender)
    region = re.sub("[市鎮鄉]$", "區", strip(fields[0]))
    bad = not region or len(region) > 20 or not gender or len(gender) > 5
    return region, gender, counts, bad


def cleaned(files, fl):
    out = []
    for f, n, fields, _, status in classify(files, fl):
        if status != "ok":
            continue
        region, gender, counts, bad = clean_row(f, fields)
        out.append(dict(source_id=f["source_id"], file_name=f["file_name"], line_no=n,
                        landed_at=f["landed_at"], date=f["month"], region=region, gender=gender,
                        counts=counts, bad_key=bad))
    return out


def quarantine(files, fl):
    out = []
    for f, n, fields, raw, status in classify(files, fl):
        if status in ("bad_month", "bad_width"):
            out.append((f["source_id"], f["file_name"], n, status, raw))
        elif status == "ok" and clean_row(f, fields)[3]:
            out.append((f["source_id"], f["file_name"], n, "bad_key", raw))
    return out


def resolved(rows):
    best = {}
    for r in rows:
        if r["bad_key"]:
            continue
        k = (r["date"], r["region"], r["gender"])
        order = (r["landed_at"], r["file_name"], r["line_no"])
        if k not in best or order < best[k][0]:
            best[k] = (order, r)
    return {k: v[1] for k, v in best.items()}
