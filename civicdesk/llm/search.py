"""Rank a whole corpus for each of a set of search texts.

Search is reversed: not the documents are indexed but the items, the texts that
are searched for. Tasks stream the documents, look the terms of each up in the
items' inverted index, and keep the best documents of every item so far. What
the tasks have kept is merged at the end. A document's score for an item sums
what each of the item's terms is worth in it: more for terms that few documents
hold, less the longer the document is. All scores are whole numbers.

The index is broadcast. Items are dealt in blocks of about `BLOCK_POSTINGS` terms,
each with two passes over the documents, so that it is bounded for any number of
items: one pass counts what the terms are worth, one finds the best documents.

Null and blank texts have no terms; as documents they don't count, and as items
they find nothing. Documents that repeat are ranked each, those without a
`doc_id` only count. Items that repeat exactly are one; differing texts with one
`item_id` are one item with the terms of all. Where either table is empty, so is
the result. Columns beside the ids and texts are ignored.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicdesk.llm.words import chunks, distinct_words

# How much of a document's length counts, in hundredths.
LENGTH_WEIGHT = 75
BLOCK_POSTINGS = 2_000_000
BLOCK_SCORES = 4_000_000


class ItemIndex:
    """The terms of one block of items, and which items hold each how often."""

    def __init__(self, postings: pa.Table) -> None:
        """`postings` has an `item`, a `term` and its number `n` there in each row."""
        postings = postings.combine_chunks()
        terms = postings["term"].combine_chunks().dictionary_encode()
        self.terms, codes = terms.dictionary, np.asarray(terms.indices)
        order = np.argsort(codes, kind="stable")
        self.starts = np.searchsorted(codes[order], np.arange(len(self.terms) + 1))
        self.ids, items = np.unique(np.asarray(postings["item"]), return_inverse=True)
        self.items, self.times = items[order], np.asarray(postings["n"])[order]

    def counts(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Each text's number of terms; the text, the indexed term and its number for each text that holds one, by term."""
        codes, offsets, words = distinct_words(column, "alnum")
        place = np.asarray(pc.fill_null(pc.index_in(words, self.terms), -1), dtype=np.int64)[codes]
        text = np.repeat(np.arange(len(column)), np.diff(offsets))[place >= 0]
        held, times = np.unique(place[place >= 0] * len(column) + text, return_counts=True)
        term, text = np.divmod(held, max(1, len(column)))
        return np.diff(offsets), text, term, times


def _count_documents(index):
    """Per chunk: the documents that hold each indexed term; term null stands for all documents and their terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                lengths, _, term, _ = index.value.counts(part.column("text"))
                found, documents = np.unique(term, return_counts=True)
                columns = [
                    pa.array([None, *found.tolist()], pa.int64()),
                    pa.array([int((lengths > 0).sum()), *documents.tolist()], pa.int64()),
                    pa.array([int(lengths.sum())] + [0] * len(found), pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["term", "documents", "length"])

    return count


class _Best:
    """The best documents of every item so far."""

    def __init__(self, items: int, depth: int) -> None:
        self.depth, self.least = depth, np.ones(items, dtype=np.int64)
        self.item, self.doc_id, self.score = (np.zeros(0, dtype=np.int64) for _ in range(3))

    def add(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        """Take in documents with their scores, one column for each item."""
        text, item = np.nonzero(scores >= self.least)
        item, doc_id = np.append(self.item, item), np.append(self.doc_id, doc_ids[text])
        score = np.append(self.score, scores[text, item[len(self.item) :]])
        order = np.lexsort((doc_id, -score, item))
        item = item[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        kept = order[rank < self.depth]
        self.least[item[rank == self.depth - 1]] = score[order[rank == self.depth - 1]]
        self.item, self.doc_id, self.score = item[rank < self.depth], doc_id[kept], score[kept]


def _find_best(index, worth: np.ndarray, documents: int, length: int, depth: int):
    """Stream documents through the index; a task returns its best documents for every item."""

    def penalties(lengths: np.ndarray) -> np.ndarray:
        share = LENGTH_WEIGHT * documents * lengths.astype(object) // length
        return 100 - LENGTH_WEIGHT + share.astype(np.int64)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, best = index.value, _Best(len(index.value.ids), depth)
        rows = max(1, BLOCK_SCORES // max(1, len(items.ids)))
        for part in (part for batch in batches for part in chunks(batch, "text")):
            for at in range(0, len(part), rows):
                own = part.slice(at, rows)
                lengths, text, term, times = items.counts(own.column("text"))
                values = worth[term] * (1_000_000_000 * times // (1000 * times + 8 * penalties(lengths)[text]))
                scores = np.zeros((len(own), len(items.ids)), dtype=np.int64)
                cuts = np.flatnonzero(np.diff(term, prepend=-1, append=-1)) if len(term) else []
                for first, last in zip(cuts[:-1], cuts[1:]):
                    held = slice(items.starts[term[first]], items.starts[term[first] + 1])
                    scores[text[first:last, None], items.items[None, held]] += values[first:last, None] * items.times[None, held]
                best.add(np.asarray(own.column("doc_id")), scores)
        columns = [pa.array(items.ids[best.item]), pa.array(best.doc_id), pa.array(best.score)]
        yield pa.RecordBatch.from_arrays(columns, ["item", "doc_id", "score"])

    return find


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (part for batch in batches for part in chunks(batch, "text")):
        codes, offsets, words = distinct_words(part.column("text"), "alnum")
        item = part.column("item").take(pa.array(np.repeat(np.arange(len(part)), np.diff(offsets))))
        yield pa.RecordBatch.from_arrays([item, words.take(pa.array(codes))], ["item", "term"])


def search_corpus(documents: DataFrame, items: DataFrame, depth: int = 10) -> DataFrame:
    """`item_id`, `rank` from 1, `doc_id` and `score` of the `depth` best documents of every item.

    Documents that share no term with an item are not ranked for it; equal scores
    rank by `doc_id`, a whole number.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    wanted = items.select("item_id", "text").distinct().withColumn("item", F.xxhash64(F.to_json(F.struct("item_id"))))
    postings = wanted.select("item", "text").mapInArrow(_item_terms, "item long, term string")
    postings = postings.groupBy("item", "term").agg(F.count(F.lit(1)).alias("n")).persist()
    blocks = 1 + postings.count() // BLOCK_POSTINGS
    found = []
    for block in range(blocks):
        own = ItemIndex(postings.where(F.pmod("item", F.lit(blocks)) == block).toArrow())
        index = spark.sparkContext.broadcast(own)
        counted = texts.mapInArrow(_count_documents(index), "term long, documents long, length long")
        counts = {row.term: row for row in counted.groupBy("term").agg(F.sum("documents").alias("documents"), F.sum("length").alias("length")).collect()}
        every = counts.pop(None, None)
        worth = np.zeros(len(own.terms), dtype=np.int64)
        for term, row in counts.items():
            worth[term] = math.floor(1000 * math.log((2 * every.documents + 2) / (2 * row.documents + 1)))
        if counts:
            ranked = texts.where("doc_id is not null").mapInArrow(
                _find_best(index, worth, every.documents, every.length, depth), "item long, doc_id long, score long"
            )
            found.append(ranked)
    postings.unpersist()
    merged = functools.reduce(DataFrame.union, found, spark.createDataFrame([], "item long, doc_id long, score long"))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    best = merged.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= depth)
    return best.join(wanted.select("item", "item_id").distinct(), "item").select("item_id", "rank", "doc_id", "score")
