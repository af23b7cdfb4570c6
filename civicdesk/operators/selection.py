"""The first n rows of a whole table, and numbers for all of its rows, without one task that sees them all.

`limit` after a sort sends up to n rows of every input split to one last task.
Here rows are first counted by ranges of the order. The counts, a few thousand
numbers, tell in which range the n-th row lies; only the rows of that range are
sorted, and all rows before it are taken as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicdesk.session import staged


def first_rows(df: DataFrame, n: int, order: list[Column], ranges: list[Column]) -> DataFrame:
    """The `n` first rows by `order`; all rows if there are no more.

    `ranges` are ever finer ranges of the order: each a value that never falls
    along it, with few different values within one range of the column before.
    The input is read once for each of them and once for the result, so it
    should be stored or cheap to make.
    """
    left, before, edge = n, F.lit(False), F.lit(True)
    for start in ranges:
        counts = df.where(edge).groupBy(start.alias("start")).agg(F.count(F.lit(1)).alias("rows")).orderBy("start").collect()
        reached = None
        for row in counts:
            if row["rows"] > left:
                reached = row["start"]
                break
            left -= row["rows"]
        if reached is None:
            return df
        before, edge = before | (edge & (start < F.lit(reached))), edge & (start == F.lit(reached))
    return df.where(before).union(df.where(edge).orderBy(*order).limit(left))


def numbered_rows(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """The rows, written down in order, with their number from 1 in the column `name`.

    Rows are sorted within ranges, and each range starts after the rows of those before it.
    """
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(name, F.monotonically_increasing_id())
    placed = staged(placed, "sorted")
    # The id holds the number of the task that wrote the row, and the row's place in it in the lower 33 bits.
    task, place = F.shiftright(name, 33), F.col(name).bitwiseAND((1 << 33) - 1)
    sizes = placed.groupBy(task.alias("_task")).agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_task", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    return placed.withColumn("_task", task).join(starts, "_task").withColumn(name, F.col("_start") + place + 1).drop("_task", "_start")
