"""Session settings and the shared working folder.

Jobs that write files (ingest, archive, rewrites, streaming checkpoints) put
them under the folder the cluster names in `spark.checkpoint.dir`, which must
be shared storage so a lost executor or a restarted driver still sees them.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that suit these jobs at any scale: adaptive execution re-plans
# shuffles at run time, coalesces small partitions and splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "snappy",
    # The paged API source sends predicates with its requests and needs this.
    "spark.sql.python.filterPushdown.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "civicdesk", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings plus `conf`."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for job state, from `spark.checkpoint.dir`.

    Only a session whose master is `local` may leave it unset: driver and tasks
    then share one machine, and a new temporary folder serves.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder:
            spark.sparkContext.setCheckpointDir(folder)
            folder = spark.sparkContext.getCheckpointDir()
    if not folder and spark.sparkContext.master.split("[")[0] == "local":
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="civicdesk-"))
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running jobs that write files"
        )
    return folder.rstrip("/")


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one job run."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stored(frame: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """The same rows, written once to a new folder and read from there."""
    frame.write.partitionBy(*partition_by).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def staged(frame: DataFrame, label: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """The same rows, written once to a new shared folder and read from there."""
    return stored(frame, new_workspace(frame.sparkSession, label), partition_by)
