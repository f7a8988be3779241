"""Byte-level BPE over content-defined chunks that copies share.

A rolling hash over the bytes proposes cuts, so that equal passages fall into
equal chunks wherever they stand, and each task encodes and decodes a chunk it
has seen before only once.  A cut through a token would change the result.  The
text around it is therefore encoded again, between the nearest places where the
tokeniser always starts a new token (a space between two ASCII letters): there
the tokens of both chunks agree with those of the whole text, and the ids equal
an encoding in one piece.  Text without such places is encoded in one piece.

Null text is encoded as empty text: no tokens.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

RANKS_FILE = "byte_bpe_50k.tiktoken"
END_OF_TEXT = "<|endoftext|>"
# How the vocabulary's tokeniser splits text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"""
# White space that the pattern cannot match before a word, for want of memory.
_LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
WINDOW = 16  # bytes the rolling hash sees
CHUNK_BYTES = 512  # mean distance of cuts
CACHE_BYTES = 48 << 20
HASH_STEP = 1 << 22

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True


def load_encoding(ranks_file: str) -> tiktoken.Encoding:
    """The tokeniser of a rank file; the id after the last rank is the end-of-text token."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(
        os.path.basename(ranks_file), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def encode_text(encoding: tiktoken.Encoding, text: str, special: bool = True) -> list[int]:
    """Ids of a text in one piece; without ``special``, the end-of-text token's name is text like any other."""
    allowed = "all" if special else set()
    ids, done = [], 0
    for space in _LONG_SPACE.finditer(text) if len(text) >= 10_000 else ():
        # The last white space before a word is split off with that word.
        alone = space.end() == len(text) or (special and text.startswith(END_OF_TEXT, space.end()))
        end = space.end() - (not alone)
        for part in (text[done:space.start()], text[space.start():end]):
            ids += encoding.encode(part, allowed_special=allowed, disallowed_special=())
        done = end
    return ids + encoding.encode(text[done:], allowed_special=allowed, disallowed_special=())


def rolling_cuts(data: np.ndarray) -> np.ndarray:
    """Positions where the hash of the ``WINDOW`` bytes before them asks for a cut."""
    cuts = []
    for start in range(0, max(0, len(data) - WINDOW), HASH_STEP):
        part = data[start:start + HASH_STEP + WINDOW].astype(np.uint32)
        # Windows of 2, 4, 8 and 16 bytes, each from two halves of the one before.
        width = 1
        while width < WINDOW:
            part = part[:-width] * np.uint32(0x9E3779B1) + part[width:] * np.uint32(0x85EBCA6B)
            part ^= part >> np.uint32(15)
            width *= 2
        cuts.append(np.flatnonzero(part[:HASH_STEP] % CHUNK_BYTES == 0) + start + WINDOW)
    return np.unique(np.concatenate(cuts)) if cuts else np.zeros(0, np.int64)


def split_points(data: np.ndarray) -> np.ndarray:
    """Bounds of the pieces to encode: chunks, and the repaired text around cuts."""
    letter = _LETTER[data]
    safe = np.flatnonzero((data[1:-1] == 32) & letter[:-2] & letter[2:]) + 1
    cuts = rolling_cuts(data)
    ends = np.array([0, len(data)])
    if not len(safe) or not len(cuts):
        return ends
    bounds = np.concatenate([[0], safe, [len(data)]])
    after = np.searchsorted(bounds, cuts)
    before = np.where(bounds[after] == cuts, after, after - 1)
    return np.unique(np.concatenate([ends, bounds[before], bounds[after]]))


class ChunkCoder:
    """Encodes and decodes texts, reusing the chunks it has met."""

    def __init__(self, encoding: tiktoken.Encoding):
        self.encoding = encoding
        self.known: dict[bytes, tuple[bytes, bytes]] = {}
        self.held = 0

    def pieces(self, text: str) -> Iterator[tuple[bytes, bytes]]:
        """(ids as little-endian unsigned 32-bit integers, decoded bytes) of each piece in turn."""
        raw = text.encode("utf-8", "replace")
        points = split_points(np.frombuffer(raw, np.uint8)).tolist() if raw else []
        for start, end in zip(points, points[1:]):
            piece = raw[start:end]
            found = self.known.get(piece)
            if found is None:
                ids = encode_text(self.encoding, piece.decode("utf-8"))
                found = np.array(ids, "<u4").tobytes(), self.encoding.decode_bytes(ids)
                if self.held > CACHE_BYTES:
                    self.known.clear()
                    self.held = 0
                self.known[piece] = found
                self.held += 2 * len(piece) + len(found[0]) + 300
            yield found


def encode_documents(docs: DataFrame, ranks_file: str | None = None, with_ids: bool = True) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256[, ids BINARY]) of every document.

    ids holds little-endian unsigned 32-bit integers.  ``ranks_file`` must be
    readable on every executor; by default it is looked up in TOKENIZER_DIR.
    """
    path = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = ChunkCoder(load_encoding(path))
        for batch in batches:
            counts, id_sums, text_sums, all_ids = [], [], [], []
            for text in batch["text"]:
                ids_sum, text_sum, size, kept = hashlib.sha256(), hashlib.sha256(), 0, []
                for ids, decoded in coder.pieces(text.as_py() or ""):
                    ids_sum.update(ids)
                    text_sum.update(decoded)
                    size += len(ids) // 4
                    if with_ids:
                        kept.append(ids)
                counts.append(size)
                id_sums.append(ids_sum.hexdigest())
                text_sums.append(text_sum.hexdigest())
                all_ids.append(b"".join(kept))
            columns = {"doc_id": batch["doc_id"], "n_tokens": pa.array(counts, pa.int64()), "ids_sha256": pa.array(id_sums), "decoded_sha256": pa.array(text_sums)}
            yield pa.RecordBatch.from_pydict(columns | ({"ids": pa.array(all_ids, pa.binary())} if with_ids else {}))

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string" + ", ids binary" * with_ids
    return docs.select("doc_id", "text").mapInArrow(encoded, schema)
