"""Requests per borough and status, kept current while fetched records stream in.

The stream remembers the newest version of every request in its state, by key. Where
a record brings a newer one, the request leaves its old group and joins its new one;
these changes are summed per group and added to the counts before. Late, repeated
and reordered records therefore change nothing in the end.

Requests are dealt to `BUCKETS` buckets by key, and the state has one compressed entry
per bucket. Handing a bucket to Python takes far longer than looking up a request in it.

State grows with the number of requests. For more than fit the executors' memory, set
`spark.sql.streaming.stateStore.providerClass` to Spark's RocksDB provider before the
first start, which keeps the state on disk.
"""

from __future__ import annotations

import json
import zlib
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from civicdesk.operators.normalize import normalize_records
from civicdesk.plans.refresh import FETCHED, UPDATED
from civicdesk.streaming.results import read_result, write_result

GROUP = ["borough", "status"]
COUNTS_SCHEMA = T.StructType([*(T.StructField(name, T.StringType()) for name in GROUP), T.StructField("requests", T.LongType())])
# A stream keeps this number for as long as its checkpoint.
BUCKETS = 1 << 14


def _version() -> Column:
    """Text that sorts as versions of a request do: by update, none first, then by when and where it was fetched."""
    times = [F.coalesce(F.date_format(name, "yyyy-MM-dd HH:mm:ss.SSSSSS"), F.lit("")) for name in (UPDATED, FETCHED[0])]
    # A space sorts before any digit, so a missing time comes first.
    return F.concat_ws(" ", *times, *[F.lpad(F.col(name).cast("string"), 20, "0") for name in FETCHED[1:]])


def _moves(bucket: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """How many requests of a bucket each group gains or loses, as their newest versions changed."""
    known = json.loads(zlib.decompress(state.get[0])) if state.exists else {}
    changed = {}
    for frame in frames:
        groups = (frame[name].astype(object).where(frame[name].notna(), None) for name in GROUP)
        for key, *version in zip(frame["unique_key"], frame["version"], *groups):
            newest = changed.get(key) or known.get(key)
            if newest is None or version[0] > newest[0]:
                changed[key] = version
    if changed:
        moves = Counter(tuple(version[1:]) for version in changed.values())
        moves.subtract(tuple(known[key][1:]) for key in changed if key in known)
        state.update((zlib.compress(json.dumps(known | changed).encode(), 1),))
        yield pd.DataFrame([(*group, requests) for group, requests in moves.items()], columns=[*GROUP, "requests"])


def _add_up(path: str):
    def handle(moves: DataFrame, batch_id: int) -> None:
        before = read_result(moves.sparkSession, COUNTS_SCHEMA, path, before=batch_id)
        moved = moves.groupBy(*GROUP).agg(F.sum("requests").alias("requests"))
        counts = before.unionByName(moved).groupBy(*GROUP).agg(F.sum("requests").alias("requests"))
        write_result(counts.where("requests > 0"), path, batch_id)

    return handle


def start_status_counts(source: DataFrame, checkpoint: str, path: str, every: str | None = None) -> StreamingQuery:
    """Start counting; looks for new records `every` so often, such as `1 minute`, or stops once none remain."""
    versions = normalize_records(source, keep=FETCHED).where("unique_key is not null").select("unique_key", _version().alias("version"), *GROUP)
    dealt = versions.withColumn("bucket", F.pmod(F.xxhash64("unique_key"), F.lit(BUCKETS)))
    moves = dealt.groupBy("bucket").applyInPandasWithState(_moves, COUNTS_SCHEMA, "requests binary", "update", GroupStateTimeout.NoTimeout)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = moves.writeStream.outputMode("update").foreachBatch(_add_up(path))
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def read_status_counts(spark: SparkSession, path: str) -> DataFrame:
    """The current counts, also while the stream runs."""
    return read_result(spark, COUNTS_SCHEMA, path)


def live_status_counts(spark: SparkSession, source: DataFrame, checkpoint: str, path: str) -> DataFrame:
    """Count all new records and return the counts."""
    start_status_counts(source, checkpoint, path).awaitTermination()
    return read_status_counts(spark, path)
