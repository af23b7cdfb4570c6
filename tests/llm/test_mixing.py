"""The mix of sources against plainly shared-out targets."""

from __future__ import annotations

import collections
import math

import pytest

from civicdesk.llm import jobs, mixing
from tests.conftest import folder
from tests.llm.rows import SPACED


def plain_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Fill sources up one round after another until none is above three times its size."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights, full = {name: at % 3 + 1 for at, name in enumerate(names)}, {}
    while True:
        rest = [name for name in names if name not in full]
        level = (sum(sizes.values()) - sum(full.values())) / max(1, sum(weights[name] for name in rest))
        above = {name: 3.0 * sizes[name] for name in rest if weights[name] * level > 3 * sizes[name]}
        if not above:
            return full | {name: weights[name] * level for name in rest}
        full |= above


@pytest.mark.parametrize("where", ["odd", "sf0.01"])
def test_small_sources_come_near_their_targets(spark, where):
    rows = jobs.source_mix(spark, folder(where)).collect()
    documents = spark.read.parquet(folder(where) + "/documents.parquet").select("doc_id", "source", "text").collect()
    counted = sorted((str(d.doc_id), str(d.source), len(SPACED.findall(d.text or ""))) for d in documents)
    assert sorted((str(r.doc_id), str(r.source), r["size"]) for r in rows) == counted
    sizes, taken = collections.Counter(), collections.Counter()
    for row in rows:
        sizes[row.source] += row["size"]
        taken[row.source] += row.taken
    targets = plain_targets(sizes)
    for row in rows:
        assert row.source_size == sizes[row.source]
        assert math.isclose(row.target, targets[row.source])
        each = row.target / row.source_size
        assert row.taken in (row["size"] * math.floor(each), row["size"] * math.ceil(each))
    assert all(abs(taken[source] - target) <= 0.03 * target for source, target in targets.items())


def test_mixed_documents_keep_columns_of_any_name(spark):
    rows = [(1, "a b", "x", 5, 6, "k"), (None, "c", "x", 7, 8, "k"), (3, None, None, 9, 1, "k")]
    schema = "doc_id long, text string, source string, __copies int, copies int, `document.doc_id` string"
    documents = spark.createDataFrame(rows, schema)
    mixed = mixing.mixed_documents(documents)
    copies = {row.doc_id: row.copies for row in mixing.mix_sources(documents).collect()}
    assert mixed.schema == documents.schema
    assert collections.Counter(map(tuple, mixed.collect())) == collections.Counter({row: copies[row[0]] for row in rows if copies[row[0]]})
