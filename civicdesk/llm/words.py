"""Hashes of words and word n-grams for whole Arrow columns of text.

Tasks that compare texts by their words call these helpers once per Arrow
batch. A word's hash is a polynomial over its bytes modulo 2**64, read off
prefix sums, so a batch costs a few array passes and no per-word Python. Equal
words always hash alike; unlike words do so with a chance near 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WINDOW_BYTES = 1 << 20
CHUNK_BYTES = 4 << 20

SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
# Letters and digits of ASCII, and every byte of a character beyond ASCII.
_ALNUM = np.array([c >= 0x80 or chr(c).isalnum() for c in range(256)])
_LETTERS = np.array([c >= 0x80 or chr(c).isalpha() for c in range(256)])
WORD_BYTES = {"spaced": ~SPACES, "alnum": _ALNUM, "letters": _LETTERS}
LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], dtype=np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of an odd base modulo 2**64 and of its inverse, grown on demand."""

    def __init__(self, base: int) -> None:
        self.bases = (base, pow(base, -1, 1 << 64))
        self.tables = tuple(np.ones(1, dtype=np.uint64) for _ in self.bases)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.tables[0]) < n:
            size = 1 << (n - 1).bit_length()
            grown = []
            for base in self.bases:
                factors = np.full(size, base, dtype=np.uint64)
                factors[0] = 1
                grown.append(np.cumprod(factors))
            self.tables = tuple(grown)
        return self.tables[0][:n], self.tables[1][:n]


_BYTE_POWERS = _Powers(0x9E3779B97F4A7C15)
_WORD_POWERS = _Powers(0xD1342543DE82EF95)
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_LOWER_VALUES = _BYTE_VALUES[LOWER]


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column end to end, and each text's offsets in them; null reads as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    if not len(offsets):
        return raw[:0], np.zeros(1, dtype=np.int64)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_bounds(raw: np.ndarray, offsets: np.ndarray, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """Start and end positions of every word; no word crosses from one text to the next."""
    inside = np.zeros(len(raw) + 2, dtype=bool)
    inside[1:-1] = WORD_BYTES[kind][raw]
    cut = np.zeros(len(raw) + 1, dtype=bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    return starts, ends


def _hash_spans(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte spans, ASCII letters lower-cased, with memory bounded by the longest span."""
    out = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        base = starts[at]
        upto = max(at + 1, int(np.searchsorted(ends, base + WINDOW_BYTES, side="right")))
        size = int(ends[upto - 1] - base)
        powers, inverse = _BYTE_POWERS.upto(size + 1)
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(_LOWER_VALUES[raw[base : base + size]] * powers[:size], out=sums[1:])
        first, last = starts[at:upto] - base, ends[at:upto] - base
        out[at:upto] = (sums[last] - sums[first]) * inverse[first] + (last - first).astype(np.uint64)
        at = upto
    return mix(out)


def byte_hashes(raw: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the `length` bytes from each place on, as they are."""
    powers, inverse = _BYTE_POWERS.upto(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[raw] * powers[: len(raw)], out=sums[1:])
    return mix((sums[places + length] - sums[places]) * inverse[places])


def hashed_words(column: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of a text column, and each text's offsets in them.

    `kind` is "spaced" (runs without ASCII white space) or "alnum" (runs of
    ASCII letters, digits and characters beyond ASCII). A-Z count as a-z.
    """
    raw, offsets = text_buffer(column)
    starts, ends = word_bounds(raw, offsets, kind)
    return _hash_spans(raw, starts, ends), np.searchsorted(starts, offsets)


def distinct_words(column: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray, pa.StringArray]:
    """Every word of a text column as its place among the distinct ones, each text's offsets in them, and the distinct words.

    Words are compared whole, with A-Z as a-z; `kind` is as in `hashed_words`, or "letters".
    """
    raw, offsets = text_buffer(column)
    starts, ends = word_bounds(raw, offsets, kind)
    letters = LOWER[raw[WORD_BYTES[kind][raw]]]
    bounds = np.append(0, np.cumsum(ends - starts))
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(letters)).dictionary_encode()
    return np.asarray(words.indices), np.searchsorted(starts, offsets), words.dictionary.cast(pa.string())


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of every run of `n` consecutive word hashes; run i starts at word i."""
    count = len(words) - n + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    powers, inverse = _WORD_POWERS.upto(len(words) + 1)
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * powers[: len(words)], out=sums[1:])
    return mix((sums[n:] - sums[:count]) * inverse[:count] + np.uint64(n))


def chunks(batch: pa.RecordBatch, text: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about `limit` bytes of text each, one row at least."""
    column = batch.column(text).cast(pa.large_string()).fill_null("")
    ends = np.cumsum(np.asarray(pc.binary_length(column), dtype=np.int64))
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        upto = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(at, upto - at)
        at = upto
