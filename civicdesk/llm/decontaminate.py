"""Find passages of benchmark items in a corpus by winnowed word n-grams.

A window is `WINDOW` consecutive words of an item, or the whole item if it is
shorter. Of the `GRAM`-word hashes in each window only the smallest is kept, in
documents and items alike, so texts that share a window share a fingerprint.
Where a document's fingerprint is also an item's, the windows around it are
compared whole, and every word inside a window that occurs is a hit.

Items enter in blocks of at most `BLOCK_WORDS` words, one pass over the
documents for each, so what a task holds is bounded for any benchmark. A null
or empty text has no words and matches nothing. Repeated items count once by
`item_id`; an item without an id marks words as hit but is not listed.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicdesk.llm.words import chunks, gram_hashes, hashed_words

WINDOW = 13
GRAM = 7
BLOCK_WORDS = 2_000_000

_MATCHES = "doc_id {id}, n_words long, hit_words array<int>, items array<string>"


def _window_minima(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest value of each run of `size` values."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values = np.minimum(values[: len(values) - step], values[step:])
        width += step
    return values


class ItemWindows:
    """The windows of one block of items by length, and the fingerprints of the full ones."""

    def __init__(self, ids: list[str | None], texts: list[str | None]) -> None:
        words, offsets = hashed_words(pa.array(texts, pa.string()), "alnum")
        self.ids = ids
        found: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        fingerprints = []
        for item, (first, last) in enumerate(zip(offsets[:-1], offsets[1:])):
            length = min(WINDOW, last - first)
            if length:
                windows = gram_hashes(words[first:last], length)
                found.setdefault(int(length), []).append((windows, np.full(len(windows), item)))
            if length == WINDOW:
                fingerprints.append(_window_minima(gram_hashes(words[first:last], GRAM), WINDOW - GRAM + 1))
        self.fingerprints = np.unique(np.concatenate(fingerprints)) if fingerprints else np.zeros(0, np.uint64)
        self.windows = {}
        for length, parts in found.items():
            hashes, items = (np.concatenate(column) for column in zip(*parts))
            order = np.argsort(hashes, kind="stable")
            self.windows[length] = hashes[order], items[order]

    def occurrences(self, words: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Length, start and place in `windows` of each window that occurs within one text."""
        text_end = np.repeat(offsets[1:], np.diff(offsets))
        for length, (hashes, _) in self.windows.items():
            grams = gram_hashes(words, length)
            starts = self._near_fingerprints(words) if length == WINDOW else np.arange(len(grams))
            starts = starts[starts < len(grams)]
            starts = starts[starts + length <= text_end[starts]]
            place = np.searchsorted(hashes, grams[starts])
            same = hashes[np.minimum(place, len(hashes) - 1)] == grams[starts]
            yield length, starts[same], place[same]

    def _near_fingerprints(self, words: np.ndarray) -> np.ndarray:
        """Starts of the windows whose smallest n-gram hash is also an item's."""
        kept = _window_minima(gram_hashes(words, GRAM), WINDOW - GRAM + 1) if len(words) >= WINDOW else words[:0]
        if not len(kept):
            return np.zeros(0, np.int64)
        first = np.append(True, kept[1:] != kept[:-1])
        values = kept[first]
        place = np.minimum(np.searchsorted(self.fingerprints, values), len(self.fingerprints) - 1)
        return np.flatnonzero((self.fingerprints[place] == values)[np.cumsum(first) - 1])

    def matches(self, column: pa.Array) -> tuple[np.ndarray, list[np.ndarray], list[list[str]]]:
        """Per text: its number of words, the positions of hit words, and the items with occurring windows."""
        words, offsets = hashed_words(column, "alnum")
        change = np.zeros(len(words) + 1, dtype=np.int64)
        pairs = []
        for length, starts, place in self.occurrences(words, offsets):
            np.add.at(change, starts, 1)
            np.add.at(change, starts + length, -1)
            hashes, items = self.windows[length]
            last = np.searchsorted(hashes, hashes[place], side="right")
            repeats = last - place
            text = np.repeat(np.searchsorted(offsets, starts, side="right") - 1, repeats)
            within = np.arange(repeats.sum()) - np.repeat(np.cumsum(repeats) - repeats, repeats)
            pairs.append(np.stack([text, items[np.repeat(place, repeats) + within]], axis=1))
        hit = np.flatnonzero(np.cumsum(change[:-1]) > 0)
        by_text = np.searchsorted(hit, offsets)
        listed: list[list[str]] = [[] for _ in range(len(column))]
        for text, item in np.unique(np.concatenate(pairs), axis=0) if pairs else ():
            if self.ids[item] is not None:
                listed[text].append(self.ids[item])
        positions = [hit[a:b] - start for a, b, start in zip(by_text[:-1], by_text[1:], offsets[:-1])]
        return np.diff(offsets), positions, listed


def _item_blocks(benchmark: DataFrame) -> Iterator[ItemWindows]:
    """The benchmark in blocks of bounded size; one item at least is in each."""
    length = F.coalesce(F.length("text"), F.lit(0)) + 1
    order = Window.orderBy("item_id", "text").rowsBetween(Window.unboundedPreceding, 0)
    placed = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").withColumn(
        "block", F.floor(F.sum(length).over(order) / (2 * BLOCK_WORDS))
    ).persist()
    for (block,) in sorted(placed.select("block").distinct().collect()):
        rows = placed.where(F.col("block") == block).select("item_id", "text").collect()
        yield ItemWindows([row[0] for row in rows], [row[1] for row in rows])
    placed.unpersist()


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`doc_id`, `n_words`, `n_hit` and sorted `items` of every document.

    Rows that share a `doc_id` give one row, with the words of the longest and the hits of all.
    """
    spark = documents.sparkSession
    kind = documents.schema["doc_id"].dataType.simpleString()
    passes = []
    for block in _item_blocks(benchmark) if not benchmark.isEmpty() else [ItemWindows([], [])]:
        shared = spark.sparkContext.broadcast(block)

        def match(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in chunks(batch, "text"):
                    counts, hits, items = shared.value.matches(part.column("text"))
                    columns = [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(hits, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string()))]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "hit_words", "items"])

        passes.append(documents.select("doc_id", "text").mapInArrow(match, _MATCHES.format(id=kind)))
    found = functools.reduce(DataFrame.union, passes)
    together = found.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.size(F.array_distinct(F.flatten(F.collect_list("hit_words")))).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    return together


def contaminated(n_words: str = "n_words", n_hit: str = "n_hit"):
    """Whether hit words make up a twentieth of a document or more."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))
