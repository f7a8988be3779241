"""Licence notices in documents, by a trained paragraph classifier.

A logistic regression on word pairs and triples tells the licence families and
ordinary text apart.  It is trained here: the notices' wording, varied by
cutting and dropping words, stands for the families, and paragraphs of the
corpus for ordinary text.  Its weights are sparse, so a paragraph without any
of the known pairs is ordinary text at no further cost.

A temperature fitted on held-out examples calibrates the probabilities.  A
paragraph counts as a notice if its family is more likely than not and the
family's wording confirms it: most of the paragraph's pairs come from the
notices, or most of one notice's pairs stand in the paragraph.

Other licences have no wording here.  What says that something is licensed, but
confirms no family, is a notice of an unknown licence.

Paragraphs are lines.  One may hold several notices, so its sentences, and
windows of long sentences, are classified as well as the whole; each family is
reported once a paragraph.  Null or empty texts have none.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from popframe.llm.license_notices import NOTICES

# Paragraphs of the corpus that the classifier may learn ordinary text from.
ORDINARY_PARAGRAPHS = 5_000
VARIANTS = 60
CONFIRMED = 0.6
ORDINARY, UNKNOWN = "ordinary", "unknown"
# Words of a window; the longest notice fits into one, and every window overlaps the next by half.
WINDOW = 100

_WORD = re.compile(r"\w+")
_SENTENCE = re.compile(r"(?<=[.!?;])\s+(?=\W?[A-Z])")
_HINT = re.compile(r"licen[cs]e|permi(?:ssion|tted)", re.IGNORECASE)
_LICENSED = re.compile(
    r"\b(?:licen[cs]ed|released|distributed|published|(?:made )?available|covered|governed)\s(?:[^\s.]+\s){0,4}?(?:under|by)\s(?:[^\s]+\s){0,8}?[^\s]*licen[cs]e\b"
    r"|\bSPDX-License-Identifier:\s*\w"
    r"|\bpermission\s(?:is\s(?:hereby\s)?granted|to\suse,\scopy)"
    r"|\b(?:redistribution|copying and distribution)\s(?:[^\s.]+\s){0,12}?permitted\b", re.IGNORECASE)


def grams(text: str) -> set[tuple[str, ...]]:
    """Word pairs and triples of a paragraph, in lower case."""
    words = _WORD.findall(text.lower())
    return {*zip(words, words[1:]), *zip(words, words[1:], words[2:])}


def _pairs(found: set[tuple[str, ...]]) -> set[tuple[str, ...]]:
    return {g for g in found if len(g) == 2}


def windows(sentence: str) -> list[str]:
    """A sentence, or its overlapping windows if it is longer than one."""
    words = sentence.split()
    if len(words) <= WINDOW:
        return [sentence]
    return [" ".join(words[k:k + WINDOW]) for k in range(0, len(words) - WINDOW // 2, WINDOW // 2)]


def _notices() -> dict[str, list[str]]:
    return {family: [line.strip() for line in text.strip().splitlines()] for family, text in NOTICES.items()}


class NoticeClassifier:
    """Sparse multinomial logistic regression with a calibrated class for ordinary text."""

    def __init__(self, ordinary: list[str], seed: int = 7):
        notices = _notices()
        self.classes = [ORDINARY, *notices]
        self.wording = {family: [_pairs(grams(line)) for line in lines] for family, lines in notices.items()}
        self.known = {g: k for k, g in enumerate(sorted({g for lines in notices.values() for line in lines for g in grams(line)}))}
        rng = np.random.default_rng(seed)
        texts, kinds = [], []
        for kind, lines in enumerate(notices.values(), 1):
            for line in lines:
                texts.append(line)
                texts.extend(self._varied(line, rng) for _ in range(VARIANTS))
                kinds += [kind] * (VARIANTS + 1)
        # Notices that stand in the corpus sample must not teach that notices are ordinary.
        sentences = [_SENTENCE.split(t)[0] for t in ordinary]
        plain = [t for t in dict.fromkeys([*ordinary, *sentences]) if not _LICENSED.search(t) and self.confirmed(grams(t))[1] < CONFIRMED]
        texts, kinds = texts + plain, np.array(kinds + [0] * len(plain))
        rows = np.zeros((len(texts), len(self.known) + 1), np.float32)
        for row, text in zip(rows, texts):
            row[[self.known[g] for g in grams(text) if g in self.known]] = 1
            row[-1] = 1
        held = rng.random(len(texts)) < 0.2
        self.weights = self._fit(rows[~held], kinds[~held])
        self.temperature = self._calibrated(rows[held] @ self.weights, kinds[held])

    @staticmethod
    def _varied(line: str, rng: np.random.Generator) -> str:
        words = line.split()
        start = rng.integers(0, max(1, len(words) // 2))
        end = rng.integers(min(len(words), start + 3), len(words) + 1)
        return " ".join(w for w in words[start:end] if rng.random() > 0.05)

    def _fit(self, rows: np.ndarray, kinds: np.ndarray, rounds: int = 300, rate: float = 4.0, sparsity: float = 2e-5) -> np.ndarray:
        """Proximal gradient descent; the shrinking step sets weak weights to exactly 0."""
        weights, wanted = np.zeros((rows.shape[1], len(self.classes)), np.float32), np.eye(len(self.classes), dtype=np.float32)[kinds]
        for _ in range(rounds):
            weights -= rate * rows.T @ (self._softmax(rows @ weights) - wanted) / len(rows)
            weights[:-1] = np.sign(weights[:-1]) * np.maximum(0, np.abs(weights[:-1]) - rate * sparsity)
        return weights

    @staticmethod
    def _softmax(scores: np.ndarray) -> np.ndarray:
        e = np.exp(scores - scores.max(-1, keepdims=True))
        return e / e.sum(-1, keepdims=True)

    def _calibrated(self, scores: np.ndarray, kinds: np.ndarray) -> float:
        def loss(t: float) -> float:
            return -np.log(self._softmax(scores / t)[np.arange(len(kinds)), kinds] + 1e-12).mean()

        return min(np.geomspace(0.25, 4, 33), key=loss) if len(kinds) else 1.0

    def confirmed(self, found: set[tuple[str, ...]], family: str | None = None) -> tuple[str, float]:
        """Family whose wording agrees best with a paragraph's grams, and how much it does."""
        pairs = _pairs(found)
        best = (ORDINARY, 0.0)
        for name in [family] if family else self.wording:
            lines = self.wording[name]
            own = len(pairs & set().union(*lines)) / max(1, len(pairs))
            best = max(best, (name, max(own, *(len(pairs & line) / max(1, len(line)) for line in lines))), key=lambda x: x[1])
        return best

    def classify(self, paragraph: str) -> tuple[str, float, float]:
        """(family or ordinary, its probability, agreement with the family's wording)."""
        found = grams(paragraph)
        known = [self.known[g] for g in found & self.known.keys()]
        if not known:
            return ORDINARY, 1.0, 0.0
        chances = self._softmax((self.weights[known].sum(0) + self.weights[-1]) / self.temperature)
        best = int(chances.argmax())
        if best == 0 or chances[best] <= 0.5:
            return ORDINARY, float(chances[0]), 0.0
        agreement = self.confirmed(found, self.classes[best])[1]
        return (self.classes[best] if agreement >= CONFIRMED else ORDINARY), float(chances[best]), agreement

    def notices(self, paragraph: str) -> list[tuple[str, float, float]]:
        """(family or unknown, its probability, agreement) of each licence that a paragraph names."""
        whole = self.classify(paragraph)
        found = {} if whole[0] == ORDINARY else {whole[0]: whole}
        sentences = _SENTENCE.split(paragraph)
        for sentence in sentences:
            parts = windows(sentence)
            seen = [whole] if parts == [paragraph] else [self.classify(part) for part in parts]
            known = [notice for notice in seen if notice[0] != ORDINARY]
            for notice in known:
                found[notice[0]] = max(found.get(notice[0], notice), notice, key=lambda x: x[2])
            if not known and _HINT.search(sentence) and _LICENSED.search(sentence) and (len(sentences) > 1 or whole[0] == ORDINARY):
                found.setdefault(UNKNOWN, (UNKNOWN, *seen[0][1:]))
        return list(found.values())


def ordinary_paragraphs(docs: DataFrame, most: int = ORDINARY_PARAGRAPHS) -> list[str]:
    """At most ``most`` paragraphs of the corpus, one from each of as many documents chosen by hash."""
    share = 2 * most / max(2 * most, docs.count())
    some = docs.where("text IS NOT NULL").where(F.pmod(F.xxhash64("doc_id", F.lit("ordinary")), F.lit(1_000_000)) < share * 1_000_000)
    lines = F.split("text", "\n")
    line = F.get(lines, F.pmod(F.xxhash64("doc_id"), F.size(lines)).cast("int"))
    return [r[0] for r in some.select(F.substring(line, 1, 2000)).limit(most).collect()]


def license_notices(docs: DataFrame, classifier: NoticeClassifier | None = None) -> DataFrame:
    """(doc_id, paragraph, family, probability, agreement) of every notice; paragraphs count from 0.

    For an unknown licence, probability is that of ordinary text or of the family that its wording did not confirm.
    """
    shared = docs.sparkSession.sparkContext.broadcast(classifier or NoticeClassifier(ordinary_paragraphs(docs)))

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(k, number, *found) for k, text in enumerate(batch["text"])
                    for number, line in enumerate((text.as_py() or "").split("\n"))
                    for found in shared.value.notices(line)]
            if rows:
                at, *columns = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(at)), *map(pa.array, columns)],
                    ["doc_id", "paragraph", "family", "probability", "agreement"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scanned, f"doc_id {kind}, paragraph bigint, family string, probability double, agreement double")
