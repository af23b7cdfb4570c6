"""The month-partitioned request table and its companions on shared storage.

A lake is one root folder holding:

* `table/`   the request table, Snappy Parquet under `year=YYYY/month=MM/`,
  partition values only in folder names;
* `rejects/` fetched records that could not be loaded, filed by the batch they came in;
* `archive/` the untouched fetched records, one JSON record per line, filed
  by run date and run (a record that holds a line break is one JSON string);
* `ledger/`  one row per ingest run, appended as the run's last step;
* `ledger-noted/` what is being appended, so that a stop can be made good.

Appends never replace a month: two batches of the same month are both kept.
Writes go through a `rebalance` on the partition columns, so adaptive
execution splits a large month over several tasks and files and packs small
months together, instead of sending each month to one task.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicdesk.operators.normalize import conform
from civicdesk.schema import DATA_FIELDS, PARTITION_COLUMNS, REQUEST_SCHEMA

ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("value", T.StringType(), True),
        T.StructField("run_date", T.DateType(), True),
        T.StructField("run_id", T.LongType(), True),
    ]
)

VERSION_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType(), True),
        T.StructField("path", T.StringType(), True),
        T.StructField("rows", T.LongType(), True),
        T.StructField("dropped_null_keys", T.LongType(), True),
        T.StructField("inserted", T.LongType(), True),
        T.StructField("updated", T.LongType(), True),
        # Months that lie in a folder of their own, as `year-month`, and that folder.
        T.StructField("months", T.MapType(T.StringType(), T.StringType()), True),
    ]
)

REJECT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType(), True),
        T.StructField("reason", T.StringType(), True),
        T.StructField("unique_key", T.StringType(), True),
        T.StructField("created_text", T.StringType(), True),
        T.StructField("record", T.StringType(), True),
        T.StructField("batch", T.StringType(), True),
    ]
)

# Rows per output file; keeps files of a very large month to a readable size.
MAX_RECORDS_PER_FILE = 5_000_000


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def read_or_empty(spark: SparkSession, schema: T.StructType, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a folder with a declared schema; a folder not yet written reads as empty."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).format(fmt).load(path)


def write_partitioned(df: DataFrame, path: str, mode: str = "append", loads: int = 1) -> None:
    """Write requests partitioned by year and month; empty input writes no data files.

    Rows of several `loads`, numbered from 0 in the column `load`, are written side by side, each load to files of its own.
    """
    rows = conform(df).hint("rebalance", *PARTITION_COLUMNS) if loads == 1 else conform(df.repartitionById(loads, F.col("load")))
    (
        rows.write.mode(mode)
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(path)
    )


def read_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """Read a partitioned request table with the declared schema (month stays text)."""
    return read_or_empty(spark, REQUEST_SCHEMA, path)


def _archive_line(record: Column) -> Column:
    """A record as one line: as it is, or as a JSON string if it has line breaks or could be taken for one."""
    text = F.to_json(F.array(record))
    return F.when(record.rlike(r'^"|[\r\n]'), F.substring(text, F.lit(2), F.length(text) - 2)).otherwise(record)


def _archived_record(line: Column) -> Column:
    """The record that a line of the archive holds."""
    text = F.from_json(F.concat(F.lit("["), line, F.lit("]")), "array<string>")
    return F.when(line.startswith('"'), text[0]).otherwise(line)


def write_archive(records: DataFrame, path: str) -> None:
    """File records untouched by run date and run, one record per line.

    Expects columns `record`, `run_date` and `run_id`. Only the runs present
    in `records` are replaced, so writing a run again swaps its files instead
    of adding copies, and other runs stay as they are. The rebalance groups
    each run's records into few files but splits a very large run over
    several tasks.
    """
    writer = records.select(_archive_line(F.col("record")).alias("value"), "run_date", "run_id").hint("rebalance", "run_date", "run_id").write
    if path_exists(records.sparkSession, path):
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("append")
    writer.partitionBy("run_date", "run_id").text(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive as (run_date, run_id, record).

    The run folders are discovered rather than declared: a text table may
    only declare its partition columns once they exist, and an archive with
    no run filed yet has none.
    """
    empty = spark.createDataFrame([], ARCHIVE_SCHEMA).select("run_date", "run_id", F.col("value").alias("record"))
    if not path_exists(spark, path):
        return empty
    archived = spark.read.format("text").load(path)
    if "run_id" not in archived.columns:
        return empty
    return archived.select(
        F.col("run_date").cast("date").alias("run_date"),
        F.col("run_id").cast("bigint").alias("run_id"),
        _archived_record(F.col("value")).alias("record"),
    )


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def table_ddl(database: str, table: str, location: str) -> str:
    """CREATE TABLE for the declared 24 data columns and two text partition columns."""
    columns = ",\n  ".join(f"{name} {dtype.simpleString().upper()}" for name, dtype in DATA_FIELDS)
    return (
        f"CREATE TABLE IF NOT EXISTS {_quoted(database)}.{_quoted(table)} (\n  {columns},\n"
        f"  year STRING,\n  month STRING\n) USING parquet\n"
        f"PARTITIONED BY (year, month)\nLOCATION '{location}'"
    )


def declare_external_table(spark: SparkSession, database: str, table: str, location: str) -> str:
    """Declare the database and a partitioned table over existing files, if absent.

    Returns the qualified name. The catalog tracks partitions, so folders are
    only visible once discovered or added.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quoted(database)}")
    spark.sql(table_ddl(database, table, location))
    return f"{_quoted(database)}.{_quoted(table)}"


def discover_partitions(spark: SparkSession, qualified_table: str) -> None:
    """Register every partition folder under the table's location."""
    spark.sql(f"MSCK REPAIR TABLE {qualified_table}")


def add_partition(spark: SparkSession, qualified_table: str, year: int | str, month: int | str) -> None:
    """Register one partition by hand; the month is always zero-padded."""
    year_text = f"{int(year):04d}"
    month_text = f"{int(month):02d}"
    spark.sql(
        f"ALTER TABLE {qualified_table} ADD IF NOT EXISTS PARTITION (year='{year_text}', month='{month_text}')"
    )


def show_partitions(spark: SparkSession, qualified_table: str) -> DataFrame:
    """The catalog's partitions of a table, as `year=YYYY/month=MM` strings."""
    return spark.sql(f"SHOW PARTITIONS {qualified_table}")


def _partition_spec(place: str) -> str:
    """`year=2025/month=02` as it is written in SQL."""
    return ", ".join(f"{name}='{value}'" for name, value in (part.split("=") for part in place.split("/")))


class RequestLake:
    """Folders of one request table and its rejects, archive and ledger."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.rejects_path = f"{self.root}/rejects"
        self.archive_path = f"{self.root}/archive"
        self.ledger_path = f"{self.root}/ledger"
        self.versions_path = f"{self.root}/versions"
        self.work_path = f"{self.root}/work"
        self.registered_table: str | None = None
        self.table_path, self.months = self.current_version()

    def current_version(self) -> tuple[str, dict[str, str]]:
        """Where the last published version of the table lies: its folder, and the months that have folders elsewhere."""
        latest = self.versions().agg(F.max_by(F.struct("path", "months"), "version").alias("last")).first().last
        return (latest.path, latest.months or {}) if latest else (f"{self.root}/table", {})

    def next_version(self) -> int:
        """The number of the version to publish next."""
        return (self.versions().agg(F.max("version")).first()[0] or 0) + 1

    def publish(self, version: int, path: str, months: dict[str, str] | None = None, **figures: int) -> None:
        """Switch readers to other table folders in one step.

        A version is one appended row; readers resolve the latest row, so they
        see the old folders or the new ones, never a mix. `figures` fill the
        row's other columns.
        """
        values = {"version": version, "path": path, "months": months or {}, **figures}
        row = self.spark.createDataFrame([tuple(values.get(name) for name in VERSION_SCHEMA.names)], VERSION_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(self.versions_path)
        self.table_path, self.months = path, months or {}
        if self.registered_table:
            self._point_partitions()

    def _point_partitions(self) -> None:
        """Make the catalog's partitions follow the published folders, one after another."""
        for row in show_partitions(self.spark, self.registered_table).collect():
            self.spark.sql(f"ALTER TABLE {self.registered_table} DROP PARTITION ({_partition_spec(row.partition)})")
        for folder in {self.table_path, *self.months.values()}:
            self.spark.sql(f"ALTER TABLE {self.registered_table} SET LOCATION '{folder}'")
            for row in self._read_folder(folder).select(*PARTITION_COLUMNS).distinct().collect():
                place = f"year={row.year}/month={row.month}"
                self.spark.sql(f"ALTER TABLE {self.registered_table} ADD PARTITION ({_partition_spec(place)}) LOCATION '{folder}/{place}'")
        self.spark.sql(f"ALTER TABLE {self.registered_table} SET LOCATION '{self.table_path}'")

    def _in_folder(self, folder: str) -> Column:
        """Whether a row's month lies in the folder; months without one of their own lie in the table's."""
        month = F.concat_ws("-", *PARTITION_COLUMNS)
        if folder == self.table_path:
            return ~month.isin([*self.months])
        return month.isin([name for name, own in self.months.items() if own == folder])

    def _read_folder(self, folder: str) -> DataFrame:
        return read_partitioned(self.spark, folder).where(self._in_folder(folder))

    def versions(self) -> DataFrame:
        return read_or_empty(self.spark, VERSION_SCHEMA, self.versions_path)

    def read(self) -> DataFrame:
        """The current table; through the catalog when registered, so partition
        listing comes from the catalog instead of the file system."""
        if self.registered_table and not self.months:
            return self.spark.table(self.registered_table)
        table = self._read_folder(self.table_path) if self.months else read_partitioned(self.spark, self.table_path)
        for folder in sorted(set(self.months.values())):
            table = table.union(self._read_folder(folder))
        return table

    def read_with_places(self) -> DataFrame:
        """The current table with the `file` that holds each row and the row's `place` in it."""
        folders = [path for path in sorted({self.table_path, *self.months.values()}) if path_exists(self.spark, path)]
        if not folders:
            return self.spark.createDataFrame([], REQUEST_SCHEMA).select("*", F.lit("").alias("file"), F.lit(0).cast("bigint").alias("place"))
        placed = [
            self._read_folder(folder).select("*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"))
            for folder in folders
        ]
        return functools.reduce(DataFrame.union, placed)

    def append(self, df: DataFrame, loads: int = 1) -> None:
        """Add rows, of one load or several, to the folders that their months lie in."""
        for folder in sorted({self.table_path, *self.months.values()}):
            write_partitioned(df.where(self._in_folder(folder)) if self.months else df, folder, "append", loads)
        self.refresh_partitions()

    def file_rejects(self, rejects: DataFrame, batch: str) -> None:
        """File fetched records that cannot be loaded under the batch they came in; filing a batch again replaces its records."""
        (
            rejects.withColumn("batch", F.lit(batch))
            .hint("rebalance")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch")
            .parquet(self.rejects_path)
        )

    def rejects(self) -> DataFrame:
        """Every filed reject of runs and streams."""
        return read_or_empty(self.spark, REJECT_SCHEMA, self.rejects_path)

    def register(self, database: str, table: str) -> str:
        """Declare the table in the catalog and keep its partitions discovered."""
        self.registered_table = declare_external_table(self.spark, database, table, self.table_path)
        discover_partitions(self.spark, self.registered_table)
        return self.registered_table

    def refresh_partitions(self) -> None:
        if self.registered_table:
            discover_partitions(self.spark, self.registered_table)
