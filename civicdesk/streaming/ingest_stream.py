"""Load whatever fetched records are new, then stop.

Fetched record files are read as a stream with `trigger(availableNow=True)`:
each start processes every file not yet seen, in micro-batches, and stops.
Progress lives in the checkpoint folder, so a stopped job resumes where it
left off. There is no time window, so late rows load too.

Each micro-batch is handled with `foreachBatch`: rejects are filed under the
stream and the batch (a replayed batch replaces its own), open requests are
reduced to one row per key and only keys the table does not yet hold are
appended. The table is insert-only; because the skip is checked against the
table itself, a batch replayed after a crash between the append and the
checkpoint commit appends nothing twice. No streaming state is kept, so
state does not grow with the number of keys.

Timestamps are `timestamp_ntz`, which `withWatermark` does not accept; the
key check replaces watermark-based deduplication.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from civicdesk.functions.filters import open_status
from civicdesk.operators.dedupe import newest_per_key
from civicdesk.operators.normalize import typed_records
from civicdesk.operators.windows import new_rows_only, within_key_range
from civicdesk.plans.ingest import reject_reason, reject_rows
from civicdesk.schema import RAW_RECORDS_SCHEMA, REQUEST_COLUMNS
from civicdesk.sources.lake import RequestLake, path_exists

# Files of one micro-batch; a long backlog is loaded in steps that each fit the cluster.
MAX_FILES = 1000


def raw_record_stream(
    spark: SparkSession, path: str, file_glob: str | None = None, max_files_per_trigger: int | None = MAX_FILES
) -> DataFrame:
    """Fetched record Parquet files under `path` as a stream (declared schema)."""
    reader = spark.readStream.schema(RAW_RECORDS_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def stream_identity(spark: SparkSession, checkpoint: str) -> str:
    """A name that a stream keeps as long as its checkpoint, so that another stream's batches are told apart from its own."""
    path = f"{checkpoint.rstrip('/')}/identity"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        spark.createDataFrame([(uuid.uuid4().hex[:12],)], "name string").coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).first()["name"]


def _load_batch(spark: SparkSession, lake: RequestLake, stream: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        typed = typed_records(batch, keep=["run_id", "record"]).withColumn("reason", reject_reason())
        typed.persist()
        try:
            # A replayed micro-batch reads the same files again and replaces its rejects.
            lake.file_rejects(reject_rows(typed), f"stream-{stream}-{batch_id}")
            loadable = typed.where(F.col("reason").isNull() & open_status()).select(*REQUEST_COLUMNS)
            newest = newest_per_key(loadable, columns=REQUEST_COLUMNS)
            fresh = new_rows_only(newest, within_key_range(lake.read(), loadable))
            lake.append(fresh)
        finally:
            typed.unpersist()

    return handle


def start_stream_ingest(
    spark: SparkSession,
    lake: RequestLake,
    source: DataFrame,
    checkpoint: str,
) -> StreamingQuery:
    """Start loading new records into the lake; stops once no new input remains."""
    return (
        source.writeStream.foreachBatch(_load_batch(spark, lake, stream_identity(spark, checkpoint)))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def stream_ingest(spark: SparkSession, lake: RequestLake, source: DataFrame, checkpoint: str) -> DataFrame:
    """Drain all new input into the lake and return the table."""
    start_stream_ingest(spark, lake, source, checkpoint).awaitTermination()
    return lake.read()
