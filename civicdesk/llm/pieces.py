"""Encode texts into sentence pieces, and tell which bytes of the text each piece stands for.

A text is first normalised: at each place the longest string that the model's
character map holds is replaced, spaces become visible marks, and for every byte
of the result the place it came from is kept. The normalised text is then cut
into the model's pieces, whose lengths lead back to places in the original.

Normalised texts are cut before each run of marks, as no piece goes on from a
word to the next mark; each distinct part is encoded once for a chunk of texts. A
model for which that does not hold gets whole texts.

A null text counts as empty. Texts of any length are encoded whole, repeated
rows each, and an empty table gives an empty result. Columns beside `doc_id` and
`text` are ignored.
"""

from __future__ import annotations

import functools
import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from civicdesk.llm.words import chunks, text_buffer

CHUNK_TEXT = 2 << 20
MARK = "▁".encode()
_KINDS = sentencepiece_model_pb2.ModelProto.SentencePiece


class CharacterMap:
    """Replacements of strings, as a model's compiled map holds them.

    The map is the length of a double-array trie in 4 bytes, the trie's 32-bit
    units, and the replacements, each ended by a zero byte. A unit holds a label
    in its low 8 bits, in bit 8 whether a string ends there, and from bit 10 on
    the distance to its followers, times 256 if bit 9 is set. A unit with a value
    holds where the replacement starts.
    """

    def __init__(self, compiled: bytes) -> None:
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if size else []
        self.replacements = compiled[4 + size :]

    def _followers(self, unit: int) -> int:
        return (unit >> 10) << (8 if unit & 0x200 else 0)

    def longest(self, text: bytes, at: int) -> tuple[int, bytes | None]:
        """Length and replacement of the longest string in the map that starts at a place of the text."""
        found, node = (0, None), self._followers(self.units[0])
        for end in range(at, len(text)):
            node ^= text[end]
            unit = self.units[node]
            if unit & 0x800000FF != text[end]:
                break
            node ^= self._followers(unit)
            if unit & 0x100:
                start = self.units[node] & 0x7FFFFFFF
                found = end + 1 - at, self.replacements[start : self.replacements.index(0, start)]
        return found

    def apply(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The text with all replacements made, and for each of its bytes the place it came from."""
        if not self.units:
            return text, np.arange(len(text), dtype=np.int32)
        parts, places, at = [], [], 0
        while at < len(text):
            length, new = self.longest(text, at)
            if new is None:
                length = next((n for n in range(1, 4) if text[at + n : at + n + 1] == b"" or text[at + n] & 0xC0 != 0x80), 4)
                new = text[at : at + length]
                places.extend(range(at, at + length))
            else:
                places.extend([at] * len(new))
            parts.append(new)
            at += length
        return b"".join(parts), np.array(places, dtype=np.int32)


class PieceEncoder:
    """A sentence piece model with its normalisation taken out into steps that keep places."""

    def __init__(self, model: bytes) -> None:
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules = proto.normalizer_spec
        self.map = CharacterMap(rules.precompiled_charsmap)
        self.prefix, self.trimmed, self.marks = rules.add_dummy_prefix, rules.remove_extra_whitespaces, rules.escape_whitespaces
        if proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("models that put the mark after a word are not supported")
        self.decoder = SentencePieceProcessor(model_proto=model)
        # The texts it gets are normalised already.
        rules.precompiled_charsmap = b""
        rules.add_dummy_prefix = rules.remove_extra_whitespaces = False
        self.encoder = SentencePieceProcessor(model_proto=proto.SerializeToString())
        texts = [piece.piece for piece in proto.pieces]
        single = np.array([piece.type == _KINDS.BYTE for piece in proto.pieces])
        self.sizes = np.where(single, 1, [len(text.encode()) for text in texts])
        inner = any("▁" in text.lstrip("▁") for text in texts)
        self.in_parts = proto.trainer_spec.model_type == 2 and proto.trainer_spec.byte_fallback and self.marks and not inner

    def normalise(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The normalised bytes, and for each the place in the text it came from."""
        mapped, places = self.map.apply(text)
        raw = np.frombuffer(mapped, np.uint8)
        if self.trimmed:
            # Of each run of spaces the first stays, but none at the start or end of a text, nor marks at its end.
            kept = raw != 0x20
            kept[1:] |= kept[:-1]
            kept[len(re.sub(rb"( |\xe2\x96\x81)+\Z" if self.marks else rb" +\Z", b"", mapped)) :] = False
            raw, places = raw[kept], places[kept]
        if self.prefix and len(raw):
            raw, places = np.append(np.uint8(0x20), raw), np.append(places[0], places)
        if not self.marks:
            return raw, places
        times = np.where(raw == 0x20, len(MARK), 1)
        marked, spaces = np.repeat(raw, times), np.repeat(raw == 0x20, times)
        marked[spaces] = np.tile(np.frombuffer(MARK, np.uint8), int((raw == 0x20).sum()))
        return marked, np.repeat(places, times)

    def _parts(self, normal: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where each part that is encoded by itself starts in the normalised texts."""
        is_start = np.zeros(len(normal) + 3, dtype=bool)
        if self.in_parts:
            # A mark starts a part unless another one ends right before it.
            first = np.flatnonzero(normal == MARK[0])
            first = first[(normal[first + 1] == MARK[1]) & (normal[first + 2] == MARK[2])]
            is_start[first] = True
            is_start[first[1:][np.diff(first) == len(MARK)]] = False
        is_start[offsets[:-1][np.diff(offsets) > 0]] = True
        return np.flatnonzero(is_start[: len(normal)])

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Piece ids of a column of texts, the place in its text where each starts, and each text's offsets in them."""
        raw, offsets = text_buffer(column)
        found = [self.normalise(raw[a:b].tobytes()) for a, b in zip(offsets[:-1], offsets[1:])]
        normal, places = (np.concatenate([np.zeros(0, kind), *part]) for kind, part in zip((np.uint8, np.int32), zip(*found)))
        ends = np.append(0, np.cumsum([len(own) for own, _ in found], dtype=np.int64))
        starts = self._parts(normal, ends)
        parts = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(normal))), pa.py_buffer(normal))
        parts = parts.dictionary_encode()
        coded = self.encoder.encode(parts.dictionary.to_pylist(), num_threads=1)
        flat = np.fromiter(itertools.chain.from_iterable(coded), np.int32)
        sizes = np.array([*map(len, coded)], dtype=np.int64)
        which = np.asarray(parts.indices)
        length, begin = sizes[which], (np.cumsum(sizes) - sizes)[which]
        ids = flat[np.repeat(begin - np.cumsum(length) + length, length) + np.arange(length.sum())]
        bounds = np.append(0, np.cumsum(self.sizes[ids]))
        return ids, places[bounds[:-1]], np.searchsorted(bounds[:-1], ends)


@functools.lru_cache(maxsize=1)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def encode_texts(documents: DataFrame, model: bytes) -> DataFrame:
    """`doc_id`, `ids`, `starts` and `decoded` for every document.

    `ids` holds the begin id, the pieces' ids and the end id as little-endian
    32-bit numbers. `starts` tells for each piece where in the text's UTF-8 bytes
    it starts; it ends where the next one starts. `decoded` is the text that the
    ids stand for.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        begin, end = encoder.decoder.bos_id(), encoder.decoder.eos_id()
        for part in (part for batch in batches for part in chunks(batch, "text", CHUNK_TEXT)):
            ids, starts, offsets = encoder.encode(part.column("text"))
            spans = list(zip(offsets[:-1], offsets[1:]))
            framed = [np.concatenate([[begin], ids[a:b], [end]]).astype("<u4") for a, b in spans]
            columns = [
                part.column("doc_id"),
                pa.array([own.tobytes() for own in framed], pa.binary()),
                pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(starts, pa.int32())),
                pa.array([encoder.decoder.decode(own.tolist()) for own in framed], pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "starts", "decoded"])

    return documents.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids binary, starts array<int>, decoded string")
