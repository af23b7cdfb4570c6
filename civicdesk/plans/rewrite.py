"""Rewrite the loaded table with one row per key, keeping its month layout.

The new table is written in full to a new version folder, partitioned by
each row's own year and month values, and only then published; readers that
resolve the table through the lake see the old version or the new one, never
a mix. Rows with a null key cannot be deduplicated by key and are dropped;
their number is recorded with the version.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Observation, SparkSession
from pyspark.sql import functions as F

from civicdesk.operators.dedupe import newest_per_key
from civicdesk.schema import PARTITION_COLUMNS, REQUEST_COLUMNS
from civicdesk.sources.lake import RequestLake


def dedupe_table_rewrite(spark: SparkSession, lake: RequestLake) -> RequestLake:
    """Replace the lake's table by its newest-per-key version; returns the lake."""
    current = lake.read()
    version = lake.next_version()
    target = f"{lake.root}/table-v{version}"

    # Observed on the scan, below the shuffle, so it is always reported.
    dropped = Observation(f"rewrite_dropped_v{version}_{uuid.uuid4().hex[:8]}")
    counted = current.observe(dropped, F.count_if(F.col("unique_key").isNull()).alias("null_keys"))
    deduped = newest_per_key(counted, columns=REQUEST_COLUMNS)
    (
        deduped.hint("rebalance", *PARTITION_COLUMNS)
        .write.mode("errorifexists")
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(target)
    )
    rows = spark.read.parquet(target).count()
    lake.publish(version, target, rows=rows, dropped_null_keys=dropped.get["null_keys"])
    return lake
