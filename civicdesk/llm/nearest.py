"""Exact search for the vectors with the largest inner products.

Components are turned into whole numbers, floor(`SCALE` * x), so scores are
exact. Vectors are sorted by length and cut into buckets. The queries first
meet the bucket of longest vectors, which gives each a score that its results
must reach. For every other bucket that score, divided by the lengths of query
and bucket, is the cosine a vector there needs. Above 1 the bucket is skipped;
if high, the query's largest coordinate bounds the same coordinate of a
result; if low, vectors too short to reach the score are cut off. What remains
is multiplied out.

Vectors that are null or hold a null or non-finite component take no part, nor
do rows without a `vec_id`. Vectors of unequal dimension are compared as if padded
with zeros. Products of very long vectors are worked out without a limit to their
size; a score beyond 64 bits counts as the largest or smallest number that fits.
Ties go to the smaller `vec_id`. Rows that repeat are separate vectors, an empty
table gives an empty result, and columns beside `vec_id` and `embedding` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicdesk.session import staged

SCALE = 1024
BUCKET_ROWS = 8_192
QUERY_ROWS = 1_024
COORDINATE_COSINE = 0.6
_NO_SCORE = float("-inf")
_LONG = np.iinfo(np.int64)

_BLOCK = "ids binary, matrix binary, size int, floors binary, longest double, needed double"


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """`vec_id`, whole-number `parts` and their `length`, of the vectors that take part."""
    usable = F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < F.lit(float("inf")))
    )
    # As doubles, which hold such whole numbers exactly at any size; from 2**52 on a double is whole already.
    scaled = F.transform("embedding", lambda x: x.cast("double") * SCALE)
    parts = F.transform(scaled, lambda x: F.when(F.abs(x) < 2.0**52, F.floor(x).cast("double")).otherwise(x))
    squares = F.aggregate("parts", F.lit(0.0), lambda total, x: total + x * x)
    whole = vectors.where(usable & F.col("vec_id").isNotNull()).select("vec_id", parts.alias("parts"))
    return whole.withColumn("length", F.sqrt(squares))


def _pack(rows: int):
    """Join sorted vectors into blocks of `rows`, each one row with a matrix."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def block(table: pa.Table) -> pa.RecordBatch:
            lists = table["parts"].combine_chunks()
            lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
            offsets = np.asarray(lists.offsets, dtype=np.int64)
            sizes = np.diff(offsets)
            matrix = np.zeros((len(sizes), int(sizes.max(initial=1))), dtype=np.float64)
            matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = np.asarray(lists.values)[offsets[0] : offsets[-1]]
            lengths, floors = np.asarray(table["length"]), np.asarray(table["floor"])
            needed = float((floors / np.maximum(lengths, 1)).min())
            packed = [np.asarray(table["vec_id"]).tobytes(), matrix.tobytes(), len(sizes), floors.tobytes(), float(lengths.max()), needed]
            kinds = [pa.binary(), pa.binary(), pa.int32(), pa.binary(), pa.float64(), pa.float64()]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(packed, kinds)], ["ids", "matrix", "size", "floors", "longest", "needed"])

        for batch in batches:
            waiting.append(batch)
            while sum(part.num_rows for part in waiting) >= rows:
                table = pa.Table.from_batches(waiting)
                yield block(table.slice(0, rows))
                waiting = table.slice(rows).to_batches()
        if sum(part.num_rows for part in waiting):
            yield block(pa.Table.from_batches(waiting))

    return pack


def _blocks(vectors: DataFrame, rows: int, floor: Column) -> DataFrame:
    """Numbered blocks of vectors, longest first."""
    order = [F.desc("length"), F.asc("vec_id")]
    sorted_vectors = vectors.select("vec_id", "parts", "length", floor.alias("floor")).repartitionByRange(*order)
    packed = sorted_vectors.sortWithinPartitions(*order).mapInArrow(_pack(rows), _BLOCK)
    return staged(packed.withColumn("place", F.monotonically_increasing_id()), "vectors")


def _candidates(query: np.ndarray, length: float, unit: np.ndarray, cosine: float) -> np.ndarray:
    """Rows whose coordinate where the query is largest allows the cosine."""
    focus = int(np.argmax(np.abs(query)))
    share = query[focus] / length
    theirs = unit[:, focus]
    best = share * theirs + np.sqrt(max(0.0, 1 - share * share)) * np.sqrt(np.maximum(0.0, 1 - theirs * theirs))
    return np.flatnonzero(best >= cosine - 1e-9)


def best_in_bucket(
    query_ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> list[tuple[int, int, int]]:
    """(query_id, vec_id, score) of each query's `k` best in one bucket, longest vectors first; scores reach the query's floor."""
    width = min(queries.shape[1], vectors.shape[1])
    queries, vectors = queries[:, :width], vectors[:, :width]
    lengths = np.sqrt((vectors**2).sum(axis=1))
    order = np.argsort(-lengths, kind="stable")
    ids, vectors, lengths = ids[order], vectors[order], lengths[order]
    unit = vectors / np.maximum(lengths, 1)[:, None]
    own = np.sqrt((queries**2).sum(axis=1))
    # Sums of products below 2**53 are exact in floating point, which is much faster.
    largest = own.max(initial=0) * lengths.max(initial=0)
    if largest >= 1 << 62:
        queries, vectors = (np.frompyfunc(int, 1, 1)(part) for part in (queries, vectors))
    elif largest >= 1 << 52:
        queries, vectors = queries.astype(np.int64), vectors.astype(np.int64)
    found = []
    for query_id, query, floor, length in zip(query_ids, queries, floors, own):
        reach = length * lengths[0]
        if floor > 0 and floor > reach * (1 + 1e-9):
            continue
        if floor > COORDINATE_COSINE * reach:
            rows = _candidates(query.astype(np.float64), length, unit, floor / reach)
        elif floor > 0:
            rows = slice(0, int(np.searchsorted(-lengths, -floor / length * (1 - 1e-9), side="right")))
        else:
            rows = slice(None)
        scores, near = vectors[rows] @ query, ids[rows]
        if scores.dtype == object:
            scores = np.clip(scores, _LONG.min, _LONG.max).astype(np.int64)
        kept = (scores >= floor) & (near != query_id)
        scores, near = scores[kept], near[kept]
        if len(scores) > k:
            top = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
            scores, near = scores[top], near[top]
        best = np.lexsort((near, -scores))[:k]
        found += [(int(query_id), int(near[i]), int(scores[i])) for i in best]
    return found


def _search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, query_ids = (np.frombuffer(row[name], np.int64) for name in ("ids", "query_ids"))
                vectors = np.frombuffer(row["matrix"]).reshape(len(ids), -1)
                queries = np.frombuffer(row["query_matrix"]).reshape(len(query_ids), -1)
                found = best_in_bucket(query_ids, queries, np.frombuffer(row["query_floors"]), ids, vectors, k)
                columns = [*zip(*found)] or [(), (), ()]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    return search


def _best(queries: DataFrame, buckets: DataFrame, k: int) -> DataFrame:
    """Every block of queries against every bucket long enough for one of them, one row and one product at a time."""
    places = buckets.agg(F.collect_list(F.struct("place", F.col("longest").alias("reach"))).alias("places"))
    asked = queries.select("needed", *(F.col(name).alias(f"query_{name}") for name in ("ids", "matrix", "floors")))
    pairs = asked.join(F.broadcast(places)).select("*", F.inline("places")).drop("places")
    pairs = pairs.where(F.col("needed") <= F.col("reach") * (1 + 1e-9)).drop("needed", "reach")
    return pairs.join(buckets.select("place", "ids", "matrix"), "place").mapInArrow(_search(k), "query_id long, vec_id long, score long")


def largest_products(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """`query_id`, `rank`, `vec_id`, `score`: the `k` best other vectors for each row where `is_query` holds."""
    whole = staged(whole_vectors(vectors), "whole-vectors")
    buckets = _blocks(whole, BUCKET_ROWS, F.lit(_NO_SCORE))
    asked = whole.where(is_query)
    first = buckets.agg(F.min("place")).first()[0]
    longest = buckets.where(F.col("place") == F.lit(first))
    seeds = staged(_best(_blocks(asked, QUERY_ROWS, F.lit(_NO_SCORE)), longest, k), "seeds")
    floors = seeds.groupBy(F.col("query_id").alias("vec_id")).agg(F.min("score").alias("low"), F.count("*").alias("n"))
    floored = asked.join(floors.where(F.col("n") >= k), "vec_id", "left")
    # A little lower, as a double may round the score up.
    low = F.col("low").cast("double")
    floor = F.coalesce(low - F.abs(low) * 1e-12, F.lit(_NO_SCORE))
    rest = _best(_blocks(floored, QUERY_ROWS, floor), buckets.where(F.col("place") != F.lit(first)), k)
    ranked = seeds.union(rest).withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
