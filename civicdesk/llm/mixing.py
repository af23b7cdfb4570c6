"""Mix the sources of a corpus to target weights by systematic sampling.

A source's target is its weight's share of all words, at most `max_repeats`
times its own size; what such a source cannot take is shared out again by
weight. Each document then has the same expected number of copies, target /
size of its source. Their running sum over the source, shifted by one random
offset, emits a document once for every whole number it crosses. In a source
of few documents a single long one can take the mix far off its target, so
several document orders are tried, each with its own offset, and the one whose
words come nearest the target is taken. Documents are sorted once, by size; each
order tried steps through them by a prime, which costs no further sort.

Rows with a null source form a source of their own, last in order. Null and
empty texts have size 0 and can be emitted too, as they count no words. Texts
of any length are counted whole. Repeated rows are separate documents. Further
columns of the input may have any name. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicdesk.session import staged

WORD = r"[^\x20\x09-\x0D]+"
# Expected copies are whole multiples of 2**-20, so running sums are exact.
_UNIT_BITS = 20
# Document orders tried per source, and the primes they step by: the first above 1,000.
_TRIES = 128
_STEPS = [n for n in range(1_001, 2_000) if all(n % d for d in range(2, 45))][:_TRIES]


def word_count(text: str = "text") -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    """Target words per source, from one row per source with its `source_size`.

    Sources fill up in order of size / weight: a source is full if its share
    of what the fuller ones left exceeds its limit, and the first that is not
    full fixes the words per weight of all that follow.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights)
    limit = F.col("source_size") * F.lit(max_repeats)
    ranked = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place + 1)).withColumn("limit", limit)
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (
        F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    ) / F.sum("weight").over(after)
    levelled = ranked.withColumn("level", level).withColumn("full", F.col("limit") <= F.col("weight") * F.col("level"))
    open_level = F.min(F.when(~F.col("full"), F.struct(F.col("limit") / F.col("weight"), "level"))).over(everything)["level"]
    target = F.when(F.col("full"), F.col("limit")).otherwise(F.col("weight") * open_level)
    return levelled.select("source", "source_size", target.cast("double").alias("target"))


def mix_sources(
    documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3, seed: int = 17
) -> DataFrame:
    """`doc_id`, `source`, `size`, `source_size`, `target`, `copies` of every document.

    `weights` repeat over the sources in order of name. Equal input and seed
    give an equal sample.
    """
    order = ["source", "size", "shuffle", "doc_id"]
    sized = documents.select("doc_id", "source", word_count().alias("size"), F.xxhash64("doc_id", F.lit(seed)).alias("shuffle"))
    # A row's place is its partition's number and its position there, fixed once written.
    placed = staged(
        sized.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()),
        "mix-order",
    ).withColumn("run", F.shiftright("place", 33))
    runs = placed.groupBy("source", "run").agg(F.min("place").alias("first"), F.count("*").alias("rows"), F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.select(
        "source",
        "run",
        (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("skip"),
        F.sum("rows").over(Window.partitionBy("source")).alias("source_rows"),
    )
    sizes = runs.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(sizes, weights, max_repeats)
    rate = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)) * (1 << _UNIT_BITS))
    plan = _same_source(starts, targets.withColumn("rate", rate))
    joined = _same_source(placed, plan, "run")
    tried = joined.withColumn("attempt", F.explode(F.sequence(F.lit(0), F.lit(_TRIES - 1))))
    taken = tried.groupBy("source", "target", "attempt").agg(F.sum(F.col("size") * _copies(seed)).alias("taken"))
    miss = F.abs(F.col("taken") - F.col("target"))
    nearest = taken.groupBy("source").agg(F.min(F.struct(miss.alias("miss"), "attempt"))["attempt"].alias("attempt"))
    mixed = _same_source(joined, nearest)
    return mixed.select("doc_id", "source", "size", "source_size", "target", _copies(seed).alias("copies"))


def _copies(seed: int) -> Column:
    """Whole numbers that a document's stretch of the shifted running sum crosses in the order that `attempt` names."""
    step = F.element_at(F.array(*map(F.lit, _STEPS)), F.col("attempt") + 1)
    # A prime that divides the number of documents would not reach them all.
    step = F.when(F.col("source_rows") % step == 0, 1).otherwise(step)
    place = (F.col("place") + F.col("skip")) * step % F.col("source_rows")
    begin = place * F.col("rate") + F.pmod(F.xxhash64("source", F.lit(seed), "attempt"), F.lit(1 << _UNIT_BITS))
    return F.shiftright(begin + F.col("rate"), _UNIT_BITS) - F.shiftright(begin, _UNIT_BITS)


def _same_source(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Join on equal sources, null included, and on `keys`."""
    other = right.select([F.col(name).alias(f"__{name}" if name in ("source", *keys) else name) for name in right.columns])
    matches = F.col("source").eqNullSafe(F.col("__source"))
    for key in keys:
        matches = matches & (F.col(key) == F.col(f"__{key}"))
    return left.join(other, matches).drop("__source", *(f"__{key}" for key in keys))


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The documents of the mix with all their columns, repeated ones on as many rows.

    Rows that share a `doc_id` are each emitted as often as the mix says for one of them.
    """
    copies = mix_sources(documents, **options).groupBy("doc_id").agg(F.max("copies").cast("int").alias("copies"))
    rows = documents.select(F.struct(*(F.col(f"`{name}`") for name in documents.columns)).alias("document"))
    taken = rows.join(copies.where("copies > 0"), F.col("document.doc_id").eqNullSafe(F.col("doc_id")))
    return taken.select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")
