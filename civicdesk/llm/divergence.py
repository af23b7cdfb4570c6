"""Find how the word use of a source departs from that of its language.

Every language keeps the terms that at least `least_documents` of its documents
hold. A source's share of a term, and that of the whole language, is a whole
number of billionths, smoothed by `SMOOTHING` added occurrences of every kept
term. Two sources of a language differ by the sum of the differences of their
shares over all kept terms; a term stands out in a source by what its share
there exceeds that of the language.

A term's excess depends only on how often the source and the language hold it.
Terms with equal counts therefore form one cell, the excess is worked out once
for each cell, and cells with equal excess are ranked together by how many
terms they hold. Only terms of the cells that reach the wanted ranks are listed.

Tasks count words of whole texts and send each term once per chunk and source,
so a common term or a large source is no hot key. Sources are compared in blocks
of terms, and the sums of the blocks added up.

Null texts have no terms; a null language or source is the empty name. Repeated
rows count each. A language without kept terms has sources that differ by 0. An
empty table gives an empty result. Columns beside `text`, `lang` and `source`
are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicdesk.llm.words import chunks, distinct_words
from civicdesk.session import staged

SMOOTHING = 5
SCALE = 1_000_000_000
CHUNK_TEXT = 32 << 20
BLOCK_SHARES = 2_000_000

_COUNTS = "lang string, source string, term string, n long, documents long"
_SUMS = "lang string, source string, item string, value long"


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often the texts of each language and source hold each term, and how many of them do, chunk by chunk."""
    for batch in batches:
        for part in chunks(batch, "text", CHUNK_TEXT):
            codes, offsets, terms = distinct_words(part.column("text"), "letters")
            if not len(terms):
                continue
            lang, source = (part.column(name).dictionary_encode() for name in ("lang", "source"))
            group = np.asarray(lang.indices, dtype=np.int64) * len(source.dictionary) + np.asarray(source.indices)
            text = np.repeat(np.arange(len(part)), np.diff(offsets))
            held, times = np.unique(text * len(terms) + codes, return_counts=True)
            text, term = np.divmod(held, len(terms))
            keys, place = np.unique(group[text] * len(terms) + term, return_inverse=True)
            group, term = np.divmod(keys, len(terms))
            columns = [
                lang.dictionary.take(pa.array(group // len(source.dictionary))),
                source.dictionary.take(pa.array(group % len(source.dictionary))),
                terms.take(pa.array(term)),
                pa.array(np.bincount(place, times, len(keys)).astype(np.int64)),
                pa.array(np.bincount(place, minlength=len(keys)).astype(np.int64)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "documents"])


def _share(n: str, total: str, terms: str) -> Column:
    """A term's smoothed share in whole billionths; decimals keep it exact for any count."""
    scaled = f"cast({SCALE} as decimal(10, 0)) * cast({n} + {SMOOTHING} as decimal(19, 0))"
    return F.expr(f"1 + ({scaled}) div cast({total} + {SMOOTHING} * {terms} as decimal(19, 0))")


def _shares(n: np.ndarray, total: np.ndarray) -> np.ndarray:
    """The same for arrays, by long division in steps that fit 64 bits."""
    share, rest = np.zeros_like(n), n + SMOOTHING
    for _ in range(3):
        rest = rest * 1000
        share, rest = share * 1000 + rest // total, rest % total
    return 1 + share


def _compare(terms: pa.Table, sources: pa.Table) -> pa.Table:
    """For every two sources of a language, the sum of differences of their shares over one block of terms."""
    sources = sources.sort_by("source").combine_chunks()
    names, size = sources["source"].combine_chunks(), len(sources)
    totals = np.asarray(sources["total"]) + SMOOTHING * np.asarray(sources["terms"])
    counts = np.zeros((len(terms), size), dtype=np.int64)
    if len(terms):
        held = terms["held"].combine_chunks()
        row = np.repeat(np.arange(len(terms)), np.asarray(pc.list_value_length(held)))
        source, n = held.flatten().flatten()
        counts[row, np.asarray(pc.index_in(source, names))] = np.asarray(n)
        counts = _shares(counts, totals)
    sums = [np.abs(counts - counts[:, [own]]).sum(axis=0) for own in range(size)]
    own, other = np.divmod(np.arange(size * size), size)
    apart = own != other
    columns = {
        "lang": pa.repeat(sources["lang"][0], int(apart.sum())),
        "source": names.take(pa.array(own[apart])),
        "item": names.take(pa.array(other[apart])),
        "value": pa.array(np.concatenate(sums)[apart], pa.int64()),
    }
    return pa.table(columns)


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    """Ranks within each source by falling value, then by item in the order of its UTF-8 bytes."""
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def source_distances(kept: DataFrame, sources: DataFrame) -> DataFrame:
    """Every two sources of a language with the difference of their word use, ranked for each source."""
    blocks = F.ceil(F.col("terms") * F.col("sources") / BLOCK_SHARES)
    dealt = sources.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.lit(1), blocks) - 1)))
    counts = sources.groupBy("lang").agg(F.max(F.greatest(F.lit(1), blocks)).alias("blocks"))
    terms = kept.join(counts, "lang").select("lang", F.pmod(F.xxhash64("term"), "blocks").alias("block"), "held")
    compared = terms.groupBy("lang", "block").cogroup(dealt.groupBy("lang", "block")).applyInArrow(_compare, _SUMS)
    return _ranked(compared.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")), "pair")


def standout_terms(kept: DataFrame, sources: DataFrame, ranks: int) -> DataFrame:
    """The `ranks` terms of each source whose share exceeds that of the language most."""
    held = kept.select("lang", "term", F.col("n").alias("lang_n"), F.inline("held"))
    cell, group = ["lang", "source", "n", "lang_n"], ["lang", "source"]
    excess = _share("n", "total", "terms") - _share("lang_n", "lang_total", "terms")
    cells = held.groupBy(*cell).agg(F.count(F.lit(1)).alias("size")).join(sources, group)
    cells = staged(cells.select(*cell, "size", excess.alias("value")).where("value > 0"), "cells")
    values = cells.groupBy(*group, "value").agg(F.sum("size").alias("size"))
    falling = Window.partitionBy(*group).orderBy(F.desc("value"))
    # Each value has one term at least, so no more values than ranks are needed.
    first = values.withColumn("place", F.row_number().over(falling)).where(F.col("place") <= ranks)
    before = F.coalesce(F.sum("size").over(falling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    least = first.withColumn("before", before).where(F.col("before") < ranks).groupBy(*group).agg(F.min("value").alias("least"))
    reached = cells.join(least, group).where("value >= least").select(*cell, "value")
    return _ranked(held.join(reached, cell).withColumnRenamed("term", "item"), "term").where(F.col("rank") <= ranks)


def audit_sources(documents: DataFrame, least_documents: int = 30, ranks: int = 50) -> DataFrame:
    """`lang`, `source`, `part`, `item`, `value` and `rank`: distances to other sources and standout terms.

    Part `pair` ranks the other sources of the language, part `term` the terms.
    """
    named = [F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source")]
    counted = documents.select("text", *named).mapInArrow(_count_terms, _COUNTS)
    by_source = counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    by_term = by_source.groupBy("lang", "term").agg(
        F.sum("n").alias("n"), F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "n")).alias("held")
    )
    kept = staged(by_term.where(F.col("documents") >= least_documents).select("lang", "term", "n", "held"), "kept-terms")
    languages = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("n").alias("lang_total"))
    totals = kept.select("lang", F.inline("held")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    found = documents.select(*named).distinct()
    sizes = found.groupBy("lang").agg(F.count(F.lit(1)).alias("sources"))
    sources = found.join(sizes, "lang").join(languages, "lang", "left").join(totals, ["lang", "source"], "left")
    sources = staged(sources.na.fill(0, ["terms", "lang_total", "total"]), "sources")
    return source_distances(kept, sources).union(standout_terms(kept, sources, ranks))
