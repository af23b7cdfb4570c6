"""Group near-duplicate documents by SuperMinHash, banding and full comparison.

A document's set holds its distinct word shingles. Documents with equal sets
are one from the start. The others get a signature: every element ranks all
slots by a random permutation, a slot keeps the smallest rank plus fraction it
was given, and ranks are drawn only until all slots are taken. Documents that
agree on a band of slots are candidates. Candidates are gathered in groups,
and within each the full sets are compared, so every link that counts has been
confirmed. Linked documents form components.

Large candidate groups are cut into blocks of bounded size that are compared
pair by pair, so no task holds a whole group. Two documents at the threshold
share no band with a chance below 1 in 10,000.

A null text, or one without words, has an empty set and is linked with
nothing. A text shorter than a shingle is one shingle. Rows that repeat a
`doc_id` count as one document if their texts are equal; differing texts under
one id join what each is linked with. Rows with a null `doc_id` are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicdesk.llm.words import chunks, gram_hashes, hashed_words, mix
from civicdesk.operators.components import connected_components
from civicdesk.session import staged

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
BANDS, BAND_ROWS = 24, 5
SLOTS = BANDS * BAND_ROWS
BLOCK_SHINGLES = 400_000

_STEP = 0x9E3779B97F4A7C15


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every text end to end, and each text's offsets in them."""
    words, offsets = hashed_words(column, "spaced")
    sets = []
    full = gram_hashes(words, size)
    for first, last in zip(offsets[:-1], offsets[1:]):
        if last - first >= size:
            sets.append(np.unique(full[first : last - size + 1]))
        else:
            sets.append(gram_hashes(words[first:last], last - first) if last > first else words[:0])
    return np.concatenate(sets), np.cumsum([0, *map(len, sets)])


def signatures(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A SuperMinHash signature per set, as rows of SLOTS values; empty sets keep the largest value."""
    count = len(offsets) - 1
    slots = np.full(count * SLOTS, np.iinfo(np.uint64).max, dtype=np.uint64)
    owner = np.repeat(np.arange(count), np.diff(offsets))
    swaps: list[np.ndarray] = []
    for rank in range(SLOTS):
        draw = mix(elements + np.uint64((rank + 1) * _STEP % (1 << 64)))
        # One more step of a Fisher-Yates shuffle per element: what the earlier swaps left at the place drawn.
        place = (rank + (draw >> np.uint64(32)) % np.uint64(SLOTS - rank)).astype(np.int16)
        swaps.append(place)
        slot = place.copy()
        for earlier in range(rank - 1, -1, -1):
            slot[swaps[earlier] == slot] = earlier
        value = (np.uint64(rank) << np.uint64(32)) | (draw & np.uint64(0xFFFFFFFF))
        np.minimum.at(slots, owner * SLOTS + slot, value)
        open_sets = (slots.reshape(count, SLOTS) >= np.uint64((rank + 1) << 32)).any(axis=1)
        still = open_sets[owner]
        if not still.any():
            break
        if not still.all():
            elements, owner, swaps = elements[still], owner[still], [swap[still] for swap in swaps]
    return slots.reshape(count, SLOTS)


def _profiles(size: int):
    """Per document: the size and digest of its set, and a hash of each band of its signature."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = mix(np.arange(1, BAND_ROWS + 1, dtype=np.uint64) * np.uint64(_STEP)) | np.uint64(1)
        for batch in batches:
            for part in chunks(batch, "text"):
                elements, offsets = shingle_sets(part.column("text"), size)
                bands = mix((signatures(elements, offsets).reshape(-1, BANDS, BAND_ROWS) * factors).sum(axis=2))
                sums = [np.append(np.uint64(0), np.cumsum(mix(elements * factor))) for factor in factors[:2]]
                digests = [(s[offsets[1:]] - s[offsets[:-1]]).view(np.int64) for s in sums]
                flat = pa.ListArray.from_arrays(np.arange(len(bands) + 1, dtype=np.int32) * BANDS, bands.ravel().view(np.int64))
                columns = [part.column("doc_id"), pa.array(np.diff(offsets)), *map(pa.array, digests), flat]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "digest", "digest2", "bands"])

    return profile


def _candidate_edges(sets: DataFrame) -> DataFrame:
    """Every document that shares a band with others, tied to the smallest of them."""
    buckets = sets.select("doc_id", F.posexplode("bands").alias("band", "value"))
    shared = buckets.groupBy("band", "value").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    shared = staged(shared.drop("n"), "buckets")
    return buckets.join(shared, ["band", "value"]).select(F.col("doc_id").alias("a"), F.col("first").alias("b"))


def _sets_of_blocks(size: int):
    """Adds each document's shingle set to its row."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                elements, offsets = shingle_sets(part.column("text"), size)
                packed = [elements[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
                columns = [part.column(name) for name in ("doc_id", "component", "blocks")]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(packed, pa.binary())], ["doc_id", "component", "blocks", "shingles"])

    return build


def _link_block(percent: int):
    """Confirm the links among the documents of two blocks; each document is tied to the smallest it reaches."""

    def link(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("doc_id")
        ids = np.asarray(table["doc_id"])
        sets = [np.frombuffer(value, dtype=np.uint64) for value in table["shingles"].to_pylist()]
        sizes = np.array([*map(len, sets)])
        owner = np.repeat(np.arange(len(sets)), sizes)
        values = np.concatenate(sets)
        order = np.argsort(values, kind="stable")
        values, owner = values[order], owner[order]
        label = np.arange(len(sets))
        for row, own in enumerate(sets):
            first, last = np.searchsorted(values, own), np.searchsorted(values, own, side="right")
            repeats = last - first
            at = np.arange(repeats.sum()) + np.repeat(first - np.cumsum(repeats) + repeats, repeats)
            common = np.bincount(owner[at], minlength=len(sets))
            linked = label[100 * common >= percent * (sizes + len(own) - common)]
            if len(linked) and (linked != linked[0]).any():
                label[np.isin(label, linked)] = linked.min()
        return pa.table({"a": ids, "b": ids[label]})

    return link


def near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity_percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """`doc_id`, `n_shingles` and `component_id` (the smallest `doc_id` reachable over links) of every document."""
    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, n_shingles long, digest long, digest2 long, bands array<long>"
    profiles = staged(texts.mapInArrow(_profiles(shingle_words), schema), "profiles")
    content = ["n_shingles", "digest", "digest2"]
    same = profiles.where("n_shingles > 0").groupBy(*content)
    sets = staged(same.agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands")), "sets")
    grouped = connected_components(_candidate_edges(sets)).withColumnRenamed("node", "doc_id")
    members = staged(grouped.join(sets.groupBy("doc_id").agg(F.max("n_shingles").alias("n")), "doc_id"), "members")
    blocks = members.groupBy("component").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    sized = members.join(staged(blocks, "blocks"), "component").select("doc_id", "component", "blocks")
    packed = texts.join(sized, "doc_id").mapInArrow(_sets_of_blocks(shingle_words), "doc_id long, component long, blocks int, shingles binary")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    paired = packed.withColumn("own", own).withColumn("other", other)
    pairs = paired.select("doc_id", "shingles", "component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    links = pairs.groupBy("component", "low", "high").applyInArrow(_link_block(similarity_percent), "a long, b long")
    copies = profiles.where("n_shingles > 0").join(sets.withColumnRenamed("doc_id", "first").drop("bands"), content)
    found = connected_components(links.union(copies.select("doc_id", "first").where("doc_id != first")))
    counted = profiles.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
    return counted.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )
