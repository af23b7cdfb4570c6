"""Small results that a stream replaces with every batch, readable while it runs.

Each batch writes its whole result to a folder under its batch id. A batch that is
replayed after a stop writes a later attempt, and readers take the latest.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicdesk.sources.lake import path_exists


def write_result(result: DataFrame, path: str, batch_id: int) -> None:
    """Write a batch's result as one file, so readers see all of it or none."""
    attempt = f"{time.time_ns():020d}"
    result.repartition(1).write.parquet(f"{path}/batch_id={batch_id}/attempt={attempt}")


def read_result(spark: SparkSession, schema: T.StructType, path: str, before: int | None = None) -> DataFrame:
    """The result of the latest batch, or of the latest one `before` a batch id; empty if there is none."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    with_batch = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType()), T.StructField("attempt", T.StringType())])
    batches = spark.read.schema(with_batch).parquet(path)
    if before is not None:
        batches = batches.where(F.col("batch_id") < before)
    latest = batches.agg(F.max(F.struct("batch_id", "attempt")).alias("latest"))
    return batches.join(F.broadcast(latest), F.struct("batch_id", "attempt") == F.col("latest")).select(*schema.fieldNames())
