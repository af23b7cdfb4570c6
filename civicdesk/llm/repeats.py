"""Remove long strings that an earlier document already holds, byte for byte.

Of each text only the suffixes at a difference cover are named at first: places
whose offset modulo `PERIOD` is in `COVER`. Any two places, however they are
aligned, have a common shift below `PERIOD` that puts both in the cover, so two
equal strings of `SPAN` bytes always share a named string of `NAME` bytes.
Names are sorted, and names next to each other compared, to find those that
more than one document holds. Short names will do there, as a chance match
only adds a place to look at. Only suffixes with such a name within reach can
start a repeated string. These are named over all `SPAN` bytes, merged in a
second sort, and compared again for the document with the smallest id.

A chunk of documents sends each different name once, with the smallest id that
holds it there, so a passage that very many documents share is no hot key. The
texts themselves are never shuffled: they are written once, compressed, and a
task that needs a chunk again reads its range of the file.

Texts that equal one of a smaller id are found first, by digest: they go whole
and take no part in the search, as that id holds all their strings.

A null text counts as empty. Rows that repeat a `doc_id` are one document as
far as matches go: they never remove each other's text. Rows with a null
`doc_id` are left out. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicdesk.llm.storage import new_file, open_output, output_folder, read_range
from civicdesk.llm.words import byte_hashes, chunks, text_buffer
from civicdesk.session import staged

SPAN = 50
PERIOD = 31
COVER = (1, 5, 11, 24, 25, 27)
NAME = SPAN - PERIOD + 1
BUCKET_TEXT = 16 << 20
PARTITION_TEXT = 512 << 20

_PACKED = "chunk long, ids array<long>, sizes array<long>, digests array<binary>, file string, offset long, length long"
_ASKED = "bucket int, chunk long, count int, names binary, ids binary"
_ANSWERED = "chunk long, step int, bucket int, flags binary"
_ASKED_ARROW = pa.schema({"bucket": pa.int32(), "chunk": pa.int64(), "count": pa.int32(), "names": pa.binary(), "ids": pa.binary()})
_PACKED_ARROW = pa.schema(
    {
        "chunk": pa.int64(),
        "ids": pa.list_(pa.int64()),
        "sizes": pa.list_(pa.int64()),
        "digests": pa.list_(pa.binary()),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)


def _digests(raw: np.ndarray, offsets: np.ndarray) -> list[bytes | None]:
    """A digest of each text that is long enough to lose anything."""
    view = memoryview(raw)
    bounds = zip(offsets[:-1].tolist(), offsets[1:].tolist())
    return [hashlib.blake2b(view[a:b], digest_size=16).digest() if b - a >= SPAN else None for a, b in bounds]


def _sorted_numbers(values: np.ndarray) -> bytes:
    """Sorted 32-bit numbers as compressed steps, their high bytes apart from their low ones."""
    steps = np.diff(values, prepend=np.uint32(0))
    return pa.compress(steps.view(np.uint8).reshape(-1, 4).T.tobytes(), codec="zstd", asbytes=True)


def _numbers(data: bytes, count: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 4 * count, codec="zstd"), np.uint8).reshape(4, count)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint32).ravel(), dtype=np.uint32)


def _pack(folder: str):
    """Write the texts in chunks, each in order of `doc_id`, and tell where each chunk is."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, offset, file = TaskContext.get().partitionId() << 32, 0, new_file(folder, ".zst")
        with open_output(file) as output:
            for batch in batches:
                for part in chunks(batch, "text"):
                    part = part.sort_by("doc_id")
                    raw, offsets = text_buffer(part.column("text"))
                    data = pa.compress(raw.tobytes(), codec="zstd", asbytes=True)
                    output.write(data)
                    ids, sizes = part.column("doc_id").to_pylist(), np.diff(offsets).tolist()
                    row = [number, ids, sizes, _digests(raw, offsets), file, offset, len(data)]
                    yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, _PACKED_ARROW)], schema=_PACKED_ARROW)
                    number, offset = number + 1, offset + len(data)

    return pack


class Names:
    """The distinct hashes of strings at some places of a chunk, in order, and which place has which."""

    def __init__(self, hashes: np.ndarray, owners: np.ndarray, bits: int) -> None:
        order = np.argsort(hashes)
        ordered = hashes[order]
        first = np.append(True, ordered[1:] != ordered[:-1])[: len(order)]
        starts = np.flatnonzero(first)
        self.values, self.which = ordered[starts], np.empty(len(order), dtype=np.int64)
        self.which[order] = np.cumsum(first) - 1
        held = owners[order]
        self.low = np.minimum.reduceat(held, starts) if len(starts) else held
        self.high = np.maximum.reduceat(held, starts) if len(starts) else held
        self.bits = bits

    def buckets(self) -> Iterator[tuple[int, slice]]:
        """Each bucket, told by the first bits of its names, and where its names are."""
        bucket = (self.values >> np.uint64(64 - self.bits)).astype(np.int64)
        cuts = [0, *(np.flatnonzero(np.diff(bucket)) + 1).tolist(), len(bucket)]
        for start, end in zip(cuts[:-1], cuts[1:]):
            if end > start:
                yield int(bucket[start]), slice(start, end)

    def by_owner(self, own: slice) -> np.ndarray:
        """A bucket's names in the order they are sent: by document, so that the ids compress to nothing."""
        return own.start + np.argsort(self.low[own], kind="stable")


class Chunk:
    """The texts of one chunk, and what is known of the strings that start at their bytes."""

    def __init__(self, row: dict, bits: int) -> None:
        self.chunk, self.bits = row["chunk"], bits
        self.ids, self.sizes = np.array(row["ids"], np.int64), np.array(row["sizes"], np.int64)
        self.ends = np.cumsum(self.sizes)
        data = read_range(row["file"], row["offset"], row["length"])
        self.raw = np.frombuffer(pa.decompress(data, int(self.sizes.sum()), codec="zstd"), np.uint8)
        self.owner = np.repeat(np.arange(len(self.ids), dtype=np.int32), self.sizes)
        copies = np.zeros(len(self.ids), dtype=bool)
        copies[row["copies"] or []] = True
        self.copied = copies[self.owner]

    def _fits(self, length: int) -> np.ndarray:
        """For each place, whether `length` bytes fit within its text, copies of whole texts left out."""
        fits = np.zeros(len(self.raw), dtype=bool)
        if len(fits) >= length:
            fits[: len(fits) - length + 1] = self.owner[: len(fits) - length + 1] == self.owner[length - 1 :]
        return fits & ~self.copied

    def _names(self, places: np.ndarray, length: int) -> Names:
        return Names(byte_hashes(self.raw, places, length), self.owner[places], self.bits)

    def cover_names(self) -> tuple[np.ndarray, Names]:
        """Places in the difference cover that have a name, and the names."""
        within = np.arange(len(self.raw), dtype=np.int32) - (self.ends - self.sizes).astype(np.int32)[self.owner]
        within %= PERIOD
        places = np.flatnonzero(self._fits(NAME) & np.isin(np.arange(PERIOD), COVER)[within])
        return places, self._names(places, NAME)

    def span_names(self, answers: list[dict]) -> tuple[np.ndarray, Names]:
        """Places whose next `SPAN` bytes hold a name that other documents hold too, and the names of those bytes."""
        places, names = self.cover_names()
        shared = names.low != names.high
        flags = {answer["bucket"]: answer["flags"] for answer in answers if answer["step"] == 1}
        for bucket, own in names.buckets():
            shared[own] |= _unpacked(flags[bucket], own.stop - own.start)
        before = np.zeros(len(self.raw) + 1, dtype=np.int32)
        before[places[shared[names.which]] + 1] = 1
        np.cumsum(before, out=before)
        near = self._fits(SPAN)
        near[: 1 - PERIOD] &= before[PERIOD:] > before[:-PERIOD]
        starts = np.flatnonzero(near)
        del places, names, shared, before, near
        return starts, self._names(starts, SPAN)

    def repeated(self, answers: list[dict]) -> np.ndarray:
        """Places where a string of `SPAN` bytes starts that a smaller id holds."""
        starts, names = self.span_names(answers)
        earlier = np.zeros(len(names.values), dtype=bool)
        flags = {answer["bucket"]: answer["flags"] for answer in answers if answer["step"] == 2}
        for bucket, own in names.buckets():
            earlier[names.by_owner(own)] = _unpacked(flags[bucket], own.stop - own.start)
        later = self.ids[self.owner[starts]] > self.ids[names.low[names.which]]
        return starts[earlier[names.which] | later]

    def ask_cover(self) -> Iterator[pa.RecordBatch]:
        """The 32 bits of each name that follow those of its bucket."""
        names = self.cover_names()[1]
        short = ((names.values << np.uint64(self.bits)) >> np.uint64(32)).astype(np.uint32)
        for bucket, own in names.buckets():
            yield self._asked(bucket, own, _sorted_numbers(short[own]), b"")

    def ask_spans(self, answers: list[dict]) -> Iterator[pa.RecordBatch]:
        """Each whole name with the smallest id that holds it."""
        names = self.span_names(answers)[1]
        for bucket, own in names.buckets():
            order = names.by_owner(own)
            yield self._asked(bucket, own, names.values[order].tobytes(), self.ids[names.low[order]].tobytes())

    def _asked(self, bucket: int, own: slice, names: bytes, ids: bytes) -> pa.RecordBatch:
        row = [bucket, self.chunk, own.stop - own.start, names, ids]
        return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, _ASKED_ARROW)], schema=_ASKED_ARROW)


def _unpacked(flags: bytes, count: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(flags, np.uint8), count=count).astype(bool)


def _answer(step: int):
    """Sort a bucket's names and compare neighbours.

    Step 1 tells whether another chunk holds the name, step 2 whether a smaller id does.
    """
    def answer(table: pa.Table) -> pa.Table:
        sent = zip(table["names"], table["count"].to_pylist())
        parts = [_numbers(value.as_buffer(), n) if step == 1 else np.frombuffer(value.as_buffer(), np.uint64) for value, n in sent]
        names = np.concatenate(parts)
        order = np.argsort(names)
        ordered = names[order]
        differs = ordered[1:] != ordered[:-1]
        flags = np.empty(len(names), dtype=bool)
        if step == 1:
            flags[order] = ~(np.append(True, differs) & np.append(differs, True))
        else:
            ids = np.concatenate([np.frombuffer(value.as_buffer(), np.int64) for value in table["ids"]])[order]
            first = np.append(True, differs)
            low = np.minimum.reduceat(ids, np.flatnonzero(first))
            flags[order] = ids > low[np.cumsum(first) - 1]
        packed = [np.packbits(part).tobytes() for part in np.split(flags, np.cumsum([*map(len, parts)])[:-1])]
        steps = pa.array([step] * len(parts), pa.int32())
        return pa.table({"chunk": table["chunk"], "step": steps, "bucket": table["bucket"], "flags": pa.array(packed, pa.binary())})

    return answer


def _cover_names(bits: int):
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from Chunk(row, bits).ask_cover()

    return ask


def _span_names(bits: int):
    """Ask again, over all SPAN bytes, where a name of the first step is shared."""

    def ask(packed: pa.Table, answers: pa.Table) -> pa.Table:
        return pa.Table.from_batches(Chunk(packed.to_pylist()[0], bits).ask_spans(answers.to_pylist()), _ASKED_ARROW)

    return ask


def _remove(bits: int):
    """Drop every byte that lies in a string an earlier document holds."""

    def remove(packed: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = Chunk(packed.to_pylist()[0], bits)
        starts = chunk.repeated(answers.to_pylist())
        change = np.zeros(len(chunk.raw) + 1, dtype=np.int32)
        np.add.at(change, starts, 1)
        np.add.at(change, starts + SPAN, -1)
        gone = (np.cumsum(change[:-1]) > 0) | chunk.copied
        rows = []
        for doc_id, size, end in zip(chunk.ids.tolist(), chunk.sizes.tolist(), chunk.ends.tolist()):
            own, text = gone[end - size : end], chunk.raw[end - size : end]
            spans = int(own[:1].sum() + (own[1:] & ~own[:-1]).sum())
            rows.append((doc_id, size, int(own.sum()), spans, text[~own].tobytes()))
        kinds = [pa.int64()] * 4 + [pa.binary()]
        return pa.table([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return remove


def _with_copies(packed: DataFrame) -> DataFrame:
    """The chunks with `copies`: which of their texts equal one of a smaller id."""
    texts = packed.select("chunk", F.posexplode(F.arrays_zip("ids", "digests")).alias("place", "text"))
    texts = texts.select("chunk", "place", "text.*").where("digests is not null")
    groups = texts.groupBy("digests").agg(F.min("ids").alias("low"), F.max("ids").alias("high")).where("low < high")
    # Written out, so that the join can split a text with very many copies.
    copies = texts.join(staged(groups.drop("high"), "copied-texts"), "digests").where("ids > low")
    listed = copies.groupBy("chunk").agg(F.collect_list("place").alias("copies"))
    return packed.drop("digests").join(listed, "chunk", "left")


def without_repeats(documents: DataFrame) -> DataFrame:
    """`doc_id`, `n_bytes`, `n_removed`, `n_spans` (runs removed) and the `kept` bytes of every document."""
    spark = documents.sparkSession
    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    packed = staged(texts.mapInArrow(_pack(output_folder(spark, "texts")), _PACKED), "chunks")
    packed = staged(_with_copies(packed), "chunks")
    total = packed.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    bits = max(1, (total // BUCKET_TEXT).bit_length())
    # A fixed number, as the rows are few bytes that stand for much text.
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // PARTITION_TEXT)

    def by_chunk(rows: DataFrame):
        return rows.repartition(tasks, "chunk").groupBy("chunk")

    named = packed.repartition(tasks, "chunk").mapInArrow(_cover_names(bits), _ASKED)
    shared = staged(named.groupBy("bucket").applyInArrow(_answer(1), _ANSWERED), "shared-names")
    again = by_chunk(packed).cogroup(by_chunk(shared)).applyInArrow(_span_names(bits), _ASKED)
    earlier = staged(again.groupBy("bucket").applyInArrow(_answer(2), _ANSWERED), "earlier-names")
    result = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return by_chunk(packed).cogroup(by_chunk(shared.union(earlier))).applyInArrow(_remove(bits), result)
