"""Merge the request table's small files and put rows into the month they belong to.

Daily loads leave a file per month and load, and a month written as `2` lies beside
`02`. Compaction surveys the table by the files' names and the creation dates alone.
It then rewrites only months that lose or gain rows or have more files than they
need, and publishes them together, so readers see the table before or after it.
A compacted table is left as it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicdesk.operators.normalize import partition_values
from civicdesk.schema import DATA_COLUMNS, PARTITION_COLUMNS
from civicdesk.session import staged
from civicdesk.sources.lake import RequestLake

ROWS_PER_FILE = 1_000_000


def _month_name() -> Column:
    return F.concat_ws("-", *PARTITION_COLUMNS)


def _right_month() -> list[Column]:
    """`year` and `month` of the creation date; an undated row stays where it is."""
    return [F.coalesce(value, F.col(name)).alias(name) for name, value in zip(PARTITION_COLUMNS, partition_values(F.col("created_date")))]


def survey(lake: RequestLake) -> DataFrame:
    """Per month that rows belong to: `rows`, those `moved` from another, the `stored` months they lie in, and `files`."""
    placed = lake.read_with_places().select(*_right_month(), _month_name().alias("stored"), "file")
    by_file = placed.groupBy(*PARTITION_COLUMNS, "stored", "file").agg(F.count(F.lit(1)).alias("rows"))
    is_moved = F.col("stored") != _month_name()
    return by_file.groupBy(*PARTITION_COLUMNS).agg(
        F.sum("rows").alias("rows"),
        F.sum(F.when(is_moved, F.col("rows")).otherwise(0)).alias("moved"),
        F.collect_set("stored").alias("stored"),
        F.count_distinct("file").alias("files"),
    )


def compact_table(lake: RequestLake, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Compact the table; per month its `rows`, those `moved` there and its `files`, of at most one per started `rows_per_file`."""
    needed = F.ceil(F.col("rows") / rows_per_file)
    months = staged(survey(lake).withColumn("needed", needed), "months")
    due = months.where((F.col("moved") > 0) | (F.col("files") > F.col("needed")))
    touched = {name for row in due.select("stored", _month_name().alias("name")).collect() for name in (row.name, *row.stored)}
    if touched:
        _rewrite(lake, months, sorted(touched))
    found = lake.read_with_places().groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("file").alias("files"))
    moved = months.select(*PARTITION_COLUMNS, "moved")
    same = [found[name].eqNullSafe(moved[name]) for name in PARTITION_COLUMNS]
    return found.join(moved, same, "left").select(*[found[name] for name in PARTITION_COLUMNS], "rows", "moved", "files")


def _rewrite(lake: RequestLake, months: DataFrame, touched: list[str]) -> None:
    """Write the touched months anew and publish them.

    A month's rows are dealt to its files by where they lay, so a month of any size is
    written by as many tasks as it has files, and a task run again writes the same rows.
    """
    rows = lake.read_with_places().where(_month_name().isin(touched)).select(*DATA_COLUMNS, *_right_month(), "file", "place")
    sizes = months.select(*PARTITION_COLUMNS, "needed")
    same = [rows[name].eqNullSafe(sizes[name]) for name in PARTITION_COLUMNS]
    part = F.pmod(F.xxhash64("file", "place"), F.col("needed")).alias("part")
    dealt = rows.join(F.broadcast(sizes), same).select(*[rows[name] for name in DATA_COLUMNS + PARTITION_COLUMNS], part)
    version = lake.next_version()
    folder = f"{lake.root}/compact-v{version}"
    files = months.agg(F.sum("needed")).first()[0]
    dealt.repartition(int(files), *PARTITION_COLUMNS, "part").drop("part").write.partitionBy(*PARTITION_COLUMNS).parquet(folder)
    lake.publish(version, lake.table_path, lake.months | dict.fromkeys(touched, folder))
