"""Write a corpus as compressed token ids, and read it back in parallel.

Documents go in order of `doc_id` into files of segments. A segment holds the
ids and lengths of its documents, one frequency table, and the blocks of
tokens coded with it (see `rans`). The table of segments says where each lies
and how many tokens come before it, so any segment can be read alone and any
block of it decoded alone.

A null text counts as empty; every document ends with the end id. Rows that
repeat a `doc_id` are written one after another; rows with a null `doc_id`
come first. An empty table gives no files.
"""

from __future__ import annotations

import itertools
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from civicdesk.llm.rans import FrequencyTable
from civicdesk.llm.storage import new_file, open_output, output_folder, read_range
from civicdesk.llm.words import chunks
from civicdesk.session import staged

SEGMENT_TOKENS = 2 << 20
BLOCK_TOKENS = 1 << 20
TEXT_BYTES = 6 << 20
_REMEMBERED_WORDS = 400_000
_WORD_END = "</w>"
# Letters that have one form in Unicode and one lower-case letter each.
_LETTER = "[A-Za-zÀ-ÖØ-öø-ÿЀ-џ]"
_PLAIN_WORD = f"^{_LETTER}+$"
# All of ASCII but letters, white space and the bar, which special tokens hold.
_AFTER_LETTER = rf"({_LETTER})([!-@\[-`{{}}~])"
_SEGMENT = struct.Struct("<4sIII")
_MAGIC = b"TKS1"

SEGMENT_SCHEMA = "part int, number int, path string, offset long, length long, documents long, tokens long"


class WordTokenizer:
    """Encodes whole columns of text, each different word once.

    For a tokenizer that never lets a token cross white space, marks the last
    token of each word, ignores case, and keeps letters apart from digits and
    marks. Its ids are those of encoding the text whole.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        # Plain words are one piece each, so the same model can take them without searching for pieces.
        self.by_word = Tokenizer(self.tokenizer.model)
        self.by_word.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        self.ends[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(_WORD_END)]] = True
        self._forget()

    def _forget(self) -> None:
        self.places: dict[str, int] = {}
        self.joined = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _encode_plain(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of plain words end to end, and how many each has."""
        texts = [" ".join(words[at : at + 500]) for at in range(0, len(words), 500)]
        found = [np.array(x.ids, np.uint32) for x in self.by_word.encode_batch_fast(texts, add_special_tokens=False)]
        ids = np.concatenate([np.zeros(0, np.uint32), *found])
        return ids, np.diff(np.flatnonzero(self.ends[ids]), prepend=-1)

    def _remember(self, words: list[str]) -> None:
        """Encode new words and keep their ids."""
        is_plain = np.asarray(pc.match_substring_regex(pa.array(words, pa.large_string()), _PLAIN_WORD))
        plain = list(itertools.compress(words, is_plain))
        others = list(itertools.compress(words, ~is_plain))
        ids, sizes = self._encode_plain(plain)
        pieces = [found.ids for found in self.tokenizer.encode_batch_fast(others, add_special_tokens=False)]
        self.places |= zip(plain + others, range(len(self.places), len(self.places) + len(words)))
        known, bounds = self.joined
        added = np.fromiter(itertools.chain.from_iterable(pieces), np.uint32)
        sizes = np.concatenate([sizes, np.fromiter(map(len, pieces), np.int64)])
        self.joined = np.concatenate([known, ids, added]), np.append(bounds, bounds[-1] + np.cumsum(sizes))

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and each text's offsets in them."""
        # What follows a letter and is none is a piece of its own; set apart, it leaves fewer different words.
        apart = pc.replace_substring_regex(column.cast(pa.large_string()).fill_null(""), _AFTER_LETTER, r"\1 \2")
        split = pc.ascii_split_whitespace(apart)
        words = split.flatten().dictionary_encode()
        is_plain = pc.match_substring_regex(words.dictionary, _PLAIN_WORD)
        distinct = pc.if_else(is_plain, pc.utf8_lower(words.dictionary), words.dictionary).to_numpy(zero_copy_only=False).tolist()
        needed = dict.fromkeys(filter(None, distinct))
        new = [word for word in needed if word not in self.places]
        if len(self.places) + len(new) > _REMEMBERED_WORDS:
            self._forget()
            new = list(needed)
        if new:
            self._remember(new)
        ids, bounds = self.joined
        places = np.array([self.places[word] if word else -1 for word in distinct], dtype=np.int64)
        places = places[np.asarray(words.indices)] if len(distinct) else places
        sizes = np.where(places >= 0, bounds[places + 1] - bounds[places], 0)
        ends = np.append(0, np.cumsum(sizes))
        tokens = ids[np.arange(ends[-1]) + np.repeat(bounds[places] - ends[:-1], sizes)]
        offsets = np.asarray(split.offsets, dtype=np.int64)
        return tokens, ends[offsets - offsets[0]]


def _segment(ids: pa.Array, lengths: np.ndarray, tokens: np.ndarray) -> bytes:
    """One segment: header, documents, frequency table, blocks."""
    sink = pa.BufferOutputStream()
    documents = pa.record_batch([ids, pa.array(lengths, pa.int64())], ["doc_id", "n_tokens"])
    with pa.ipc.new_stream(sink, documents.schema) as writer:
        writer.write_batch(documents)
    table = FrequencyTable.of(tokens)
    parts = [zlib.compress(sink.getvalue().to_pybytes()), zlib.compress(table.to_bytes())]
    blocks = [table.encode(tokens[at : at + BLOCK_TOKENS]) for at in range(0, len(tokens), BLOCK_TOKENS)]
    return b"".join([_SEGMENT.pack(_MAGIC, *map(len, parts), len(blocks)), *parts, *blocks])


def read_segment(path: str, offset: int, length: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The document ids, token counts and tokens of one segment."""
    data = memoryview(read_range(path, offset, length))
    magic, documents_size, table_size, n_blocks = _SEGMENT.unpack_from(data)
    if magic != _MAGIC:
        raise ValueError(f"no token segment at {offset} of {path}")
    at = _SEGMENT.size
    documents = pa.ipc.open_stream(zlib.decompress(data[at : at + documents_size])).read_next_batch()
    at += documents_size
    table = FrequencyTable.from_bytes(zlib.decompress(data[at : at + table_size]))
    at += table_size
    slots, blocks = table.slots(), []
    for _ in range(n_blocks):
        tokens, size = table.decode(data[at:], slots)
        blocks.append(tokens)
        at += size
    return documents["doc_id"], np.asarray(documents["n_tokens"]), np.concatenate(blocks)


_TOKENIZERS: dict[int, WordTokenizer] = {}


def _tokenizer(definition: str) -> WordTokenizer:
    """A worker's tokenizer, kept between its tasks."""
    key = zlib.crc32(definition.encode())
    if key not in _TOKENIZERS:
        _TOKENIZERS.clear()
        _TOKENIZERS[key] = WordTokenizer(definition)
    return _TOKENIZERS[key]


def write_tokens(documents: DataFrame, definition: str, end_id: int) -> DataFrame:
    """Encode every whole text and write the files; returns the table of segments, with `start` tokens before each.

    `definition` is the tokenizer's JSON.
    """
    spark = documents.sparkSession
    folder = output_folder(spark, "tokens")
    shared = spark.sparkContext.broadcast(definition)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part = _tokenizer(shared.value), TaskContext.get().partitionId()
        path, file, offset, number = "", None, 0, 0
        ids: list[pa.Array] = []
        lengths: list[np.ndarray] = []
        tokens: list[np.ndarray] = []
        waiting = 0

        def flush() -> pa.RecordBatch:
            nonlocal path, file, offset, number, waiting
            if file is None:
                path = new_file(folder, ".tokens")
                file = open_output(path)
            sizes = np.concatenate(lengths)
            data = _segment(pa.concat_arrays(ids), sizes, np.concatenate(tokens))
            file.write(data)
            row = [part, number, path, offset, len(data), len(sizes), int(sizes.sum())]
            offset, number, waiting = offset + len(data), number + 1, 0
            for held in (ids, lengths, tokens):
                held.clear()
            return pa.RecordBatch.from_pylist([dict(zip(names, row))], schema=schema)

        names = ["part", "number", "path", "offset", "length", "documents", "tokens"]
        kinds = [pa.int32(), pa.int32(), pa.string(), *[pa.int64()] * 4]
        schema = pa.schema([*zip(names, kinds)])
        rows = []
        for batch in batches:
            for chunk in chunks(batch, "text", TEXT_BYTES):
                encoded, offsets = tokenizer.encode(chunk.column("text"))
                tokens.append(np.insert(encoded, offsets[1:], end_id))
                lengths.append(np.diff(offsets) + 1)
                ids.append(chunk.column("doc_id"))
                waiting += len(tokens[-1])
                if waiting >= SEGMENT_TOKENS:
                    rows.append(flush())
        if ids:
            rows.append(flush())
        if file is not None:
            file.close()
        yield from rows

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    segments = staged(ordered.mapInArrow(write, SEGMENT_SCHEMA), "token-segments")
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return staged(segments.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0))), "token-segments")


def read_token_digests(segments: DataFrame, id_type: str = "long") -> DataFrame:
    """Decode every segment: `doc_id`, `start`, `n_tokens` and `ids_crc32` of each document."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, lengths, tokens = read_segment(row["path"], row["offset"], row["length"])
                ends = np.cumsum(lengths)
                tokens = tokens.astype("<u4")
                sums = [zlib.crc32(tokens[end - size : end]) for end, size in zip(ends, lengths)]
                columns = [ids, *(pa.array(column, pa.int64()) for column in (row["start"] + ends - lengths, lengths, sums))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    # The rows are few and small but stand for much work, so they are dealt out one by one.
    spread = segments.select("path", "offset", "length", "start").repartition(max(1, segments.count()), "path", "offset")
    return spread.mapInArrow(read, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long")
