"""Read the input tables of a folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicdesk.schema import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    """Path of a table's Parquet file or folder inside `folder`."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of `folder` by name, read with its declared schema."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def service_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The loaded request table of `folder`."""
    return read_table(spark, folder, "service_requests")


def raw_records(spark: SparkSession, folder: str) -> DataFrame:
    """The fetched records of `folder`."""
    return read_table(spark, folder, "raw_records")


def run_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The run requests of `folder`."""
    return read_table(spark, folder, "run_requests")


def dashboard_filters(spark: SparkSession, folder: str) -> DataFrame:
    """The saved dashboard filters of `folder`."""
    return read_table(spark, folder, "dashboard_filters")
