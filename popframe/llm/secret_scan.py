"""Secrets in text: known key formats, and strings that look random.

Known formats are assignments to password-like names, access key ids and long
hexadecimal strings.  Other secrets are found by entropy: a window slides over
every long unbroken string, and where the Shannon entropy of its characters
reaches the limit of its character class, the string is random rather than
written.  Names and paths may stand before a secret without a space, so the runs
between ``=``, ``/`` and ``_`` are judged by their own classes, and the string as a
whole too, as those characters also occur in base64.  The counts change by two characters a step, so a string costs time in
proportion to its length.  Strings on the allow-list, and those within a span
already found, are not reported again.

Spans count code points, end exclusive.  Null or empty text has none.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

KINDS = ("assign", "access", "hex", "entropy")
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
# re.ASCII keeps letters beyond A-Z from matching by case folding.
_ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
MIN_ASSIGNED, MIN_ACCESS = 8, 16

WINDOW = 20
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % WINDOW)
_RUN = re.compile(r"[A-Za-z0-9+-]{%d,}" % WINDOW)
# Least entropy in bits a character of a random-looking window, by class; 99 of 100 random windows reach it.
LIMITS = ((re.compile(r"[0-9a-fA-F]+"), 2.9), (re.compile(r"[a-z0-9+-]+|[A-Z0-9+-]+"), 3.34), (re.compile(r"[A-Za-z0-9+/_=-]+"), 3.64))
# Words reach those limits as well, so strings made of words and numbers must exceed what words have.
WORDS_LIMIT = 3.9
_PART = re.compile(r"[A-Za-z0-9]+")
_SWITCH = re.compile(r"[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])")
ALLOWED = re.compile(
    r"[0-9_=/+-]+"  # numbers, dates, rules
    r"|[A-Za-z_=/+-]+"  # words, paths and identifiers without a digit
    r"|([A-Za-z_/]*[=/_])?[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"  # UUIDs, also after a name
    r"|(?i:.*(example|placeholder|changeme|xxxx).*)")
_SHARE = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]


def random_spans(text: str, limit: float) -> Iterator[tuple[int, int]]:
    """Merged windows of ``text`` whose entropy is at least ``limit`` bits a character."""
    counts = Counter(text[:WINDOW])
    # Entropy is log2(WINDOW) minus the mean of n * log2(n) over the counts.
    most = (math.log2(WINDOW) - limit) * WINDOW + 1e-9
    total = sum(_SHARE[n] for n in counts.values())
    start = end = None
    for at in range(len(text) - WINDOW + 1):
        if at:
            gone, new = text[at - 1], text[at + WINDOW - 1]
            if gone != new:
                total += _SHARE[counts[gone] - 1] - _SHARE[counts[gone]] + _SHARE[counts[new] + 1] - _SHARE[counts[new]]
                counts[gone] -= 1
                counts[new] += 1
        if total <= most:
            if end is not None and at > end:
                yield start, end
                start = None
            start, end = at if start is None else start, at + WINDOW
    if start is not None:
        yield start, end


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of the known formats, sorted."""
    spans = [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= MIN_ACCESS]
    lowered = text.lower()  # only to skip texts without any of the names
    if any(name in lowered for name in NAMES):
        spans += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    return sorted(spans)


def least_entropy(string: str) -> float:
    """Limit for a string: its class's, or that of words if no part changes between letters and digits more than twice."""
    found = next(limit for kind, limit in LIMITS if kind.fullmatch(string))
    if found == LIMITS[0][1] or any(len(_SWITCH.findall(part)) > 2 for run in re.split("[=/_]", string) if not ALLOWED.fullmatch(run)
                                    for part in _PART.findall(run)):
        return found
    return WORDS_LIMIT


def entropy_spans(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of random-looking strings outside the known spans."""
    spans, ends = [], []
    for _, _, end in known:  # the furthest end of a known span so far, so one look tells whether any overlaps
        ends.append(max(end, ends[-1]) if ends else end)
    for found in _CANDIDATE.finditer(text):
        string = found[0]
        if ALLOWED.fullmatch(string):
            continue
        runs = [(m.start(), m[0]) for m in _RUN.finditer(string) if not ALLOWED.fullmatch(m[0])]
        random = []
        for offset, part in {(0, string), *runs}:
            for start, end in random_spans(part, least_entropy(part)):
                start, end = start + offset + found.start(), end + offset + found.start()
                before = bisect_left(known, (end,))
                if not before or ends[before - 1] <= start:
                    random.append((start, end))
        last = None
        for start, end in sorted(random):
            if last is not None and start <= last:
                last = max(last, end)
                spans[-1] = (spans[-1][0], 3, last)
            else:
                last = end
                spans.append((start, 3, end))
    return spans


def _written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, n_entropy, base_sha256, spans) of every document.

    spans lists kind:start:end by start; base_sha256 digests the list of known formats alone.
    """
    counts = [f"n_{kind}" for kind in KINDS]

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, digests, lists = [], [], []
            for value in batch["text"]:
                text = value.as_py() or ""
                known = known_spans(text)
                spans = sorted(known + entropy_spans(text, known))
                number = Counter(kind for _, kind, _ in spans)
                found.append([number[k] for k in range(len(KINDS))])
                digests.append(hashlib.sha256(_written(known).encode()).hexdigest())
                lists.append(_written(spans))
            columns = [pa.array(list(c), pa.int64()) for c in zip(*found)] or [pa.array([], pa.int64())] * len(KINDS)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *columns, pa.array(digests, pa.string()), pa.array(lists, pa.string())],
                ["doc_id", *counts, "base_sha256", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, {', '.join(f'{c} bigint' for c in counts)}, base_sha256 string, spans string"
    return docs.select("doc_id", "text").mapInArrow(scanned, schema)
