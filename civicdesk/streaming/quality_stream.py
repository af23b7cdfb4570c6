"""Quality counters per run, kept while fetched records stream in.

A streaming aggregation by `run_id` keeps one small state row per run (the
state grows with the number of runs, not with records). The run's clock comes
from a stream-static join with the run table. Each trigger writes the
complete current counters under its batch id, and readers take the latest;
after the stream has drained they equal the batch counters of the same records, and a restart from the checkpoint resumes the
state without counting any arrival twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from civicdesk.operators.normalize import typed_records
from civicdesk.operators.quality import quality_aggregates
from civicdesk.plans.runs import run_clock
from civicdesk.streaming.results import read_result, write_result

RESULT_SCHEMA = T.StructType(
    [T.StructField("run_id", T.LongType(), True)]
    + [
        T.StructField(name, T.LongType(), True)
        for name in ("rows", "null_unique_key", "null_created_date", "invalid_lat_lng", "future_dates")
    ]
)


def quality_counters(source: DataFrame, runs: DataFrame) -> DataFrame:
    """Streaming aggregation of the quality counters per run."""
    typed = typed_records(source, keep=["run_id"]).join(run_clock(runs), "run_id", "left")
    return typed.groupBy("run_id").agg(
        *quality_aggregates(F.col("run_time")), F.max(F.col("run_time").isNotNull()).alias("timed")
    )


def _write_result(path: str):
    """Each trigger writes the complete counters to a folder of its own batch id."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        result = batch.select(
            "run_id",
            "rows",
            "null_unique_key",
            "null_created_date",
            "invalid_lat_lng",
            F.when(F.col("timed"), F.col("future_dates")).alias("future_dates"),
        )
        write_result(result, path, batch_id)

    return handle


def start_quality_stream(source: DataFrame, runs: DataFrame, checkpoint: str, result_path: str) -> StreamingQuery:
    """Start the counters stream; it stops once no new input remains."""
    return (
        quality_counters(source, runs)
        .writeStream.outputMode("complete")
        .foreachBatch(_write_result(result_path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_quality_result(spark: SparkSession, result_path: str) -> DataFrame:
    """The counters of the latest completed trigger."""
    return read_result(spark, RESULT_SCHEMA, result_path)


def stream_run_quality(spark: SparkSession, source: DataFrame, runs: DataFrame, checkpoint: str, result_path: str) -> DataFrame:
    """Drain all new input through the counters stream and return the latest counters."""
    start_quality_stream(source, runs, checkpoint, result_path).awaitTermination()
    return read_quality_result(spark, result_path)
