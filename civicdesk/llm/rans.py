"""Entropy coding of token ids by an interleaved range asymmetric numeral system.

One frequency table serves many blocks. A block spreads its tokens over lanes,
each with a coder state of its own, and stores the states its decoder starts
from, so blocks decode independently and a block's lanes advance together.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

TABLE_BITS = 18
LANES = 4096
_LOW = np.uint64(1 << 31)
_HEADER = struct.Struct("<IIII")


class FrequencyTable:
    """Frequencies of the tokens in use, scaled to add up to 2**TABLE_BITS; each is 1 at least."""

    def __init__(self, symbols: np.ndarray, frequencies: np.ndarray) -> None:
        self.symbols = symbols.astype(np.uint32)
        self.frequencies = frequencies.astype(np.uint64)
        self.starts = np.cumsum(self.frequencies) - self.frequencies
        self.places = np.zeros(int(self.symbols.max(initial=0)) + 1, dtype=np.int64)
        self.places[self.symbols] = np.arange(len(self.symbols))

    @classmethod
    def of(cls, tokens: np.ndarray) -> FrequencyTable:
        """Scale the counts of `tokens`, of which at most 2**TABLE_BITS may differ."""
        counts = np.bincount(tokens)
        symbols = np.flatnonzero(counts)
        size = 1 << TABLE_BITS
        scaled = np.maximum(1, counts[symbols] * size // max(1, len(tokens)))
        while (excess := int(scaled.sum()) - size) > 0:
            largest = np.argsort(-scaled, kind="stable")[: min(excess, int((scaled > 1).sum()))]
            scaled[largest] -= 1
        if len(scaled):
            scaled[np.argmax(scaled)] -= excess
        return cls(symbols, scaled)

    def to_bytes(self) -> bytes:
        return np.stack([self.symbols, self.frequencies.astype(np.uint32)]).astype("<u4").tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> FrequencyTable:
        return cls(*np.frombuffer(data, dtype="<u4").reshape(2, -1))

    def encode(self, tokens: np.ndarray) -> bytes:
        """One block of tokens, with a checksum of the tokens."""
        lanes = max(1, min(LANES, len(tokens) // 64))
        rows = -(-len(tokens) // lanes)
        places = np.zeros(rows * lanes, dtype=np.int64)
        places[: len(tokens)] = self.places[tokens]
        frequencies, starts = (column[places].reshape(rows, lanes) for column in (self.frequencies, self.starts))
        states = np.full(lanes, _LOW)
        words: list[np.ndarray] = []
        for frequency, start in zip(frequencies[::-1], starts[::-1]):
            full = states >= frequency << np.uint64(63 - TABLE_BITS)
            words.append(states[full].astype(np.uint32))
            states[full] >>= np.uint64(32)
            share = states // frequency
            states = (share << np.uint64(TABLE_BITS)) + states - share * frequency + start
        body = np.concatenate(words[::-1]) if words else np.zeros(0, np.uint32)
        header = _HEADER.pack(len(tokens), lanes, len(body), zlib.crc32(tokens.astype("<u4")))
        return header + states.astype("<u8").tobytes() + body.astype("<u4").tobytes()

    def slots(self) -> np.ndarray:
        """The place in `symbols` of every slot of the scaled range, for decoding."""
        return np.repeat(np.arange(len(self.symbols)), self.frequencies.astype(np.int64))

    def decode(self, data: memoryview, slots: np.ndarray) -> tuple[np.ndarray, int]:
        """The tokens of the block that `data` begins with, and the block's length in bytes."""
        count, lanes, n_words, checksum = _HEADER.unpack_from(data)
        body = _HEADER.size + 8 * lanes
        states = np.frombuffer(data, "<u8", lanes, _HEADER.size).copy()
        words = np.frombuffer(data, "<u4", n_words, body).astype(np.uint64)
        rows = -(-count // lanes)
        places = np.empty((rows, lanes), dtype=np.int64)
        at = 0
        for row in range(rows):
            slot = states & np.uint64((1 << TABLE_BITS) - 1)
            place = slots[slot.view(np.int64)]
            places[row] = place
            states = self.frequencies[place] * (states >> np.uint64(TABLE_BITS)) + slot - self.starts[place]
            low = np.flatnonzero(states < _LOW)
            states[low] = (states[low] << np.uint64(32)) | words[at : at + len(low)]
            at += len(low)
        tokens = self.symbols[places.ravel()[:count]] if count else np.zeros(0, np.uint32)
        if zlib.crc32(tokens.astype("<u4")) != checksum:
            raise ValueError("a token block fails its checksum")
        return tokens, body + 4 * n_words
