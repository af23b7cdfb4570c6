"""Grouped counts, top-k and dominant values.

Counting is a partial-then-final hash aggregate, so a hot key is combined on
the map side before the shuffle. Top-k is an `orderBy(...).limit(k)`, which
Spark plans as a bounded `TakeOrderedAndProject` instead of a full sort.
Ties are always broken by the keys ascending with nulls last, so every
result has a total order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def key_order(keys: list[str]) -> list[Column]:
    """Ascending order of the keys with nulls last."""
    return [F.col(key).asc_nulls_last() for key in keys]


def grouped_counts(df: DataFrame, keys: list[str], count_col: str = "count") -> DataFrame:
    """Rows per group; a null key is its own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))


def ranked(df: DataFrame, count_col: str, keys: list[str]) -> DataFrame:
    """Sort by count descending, then keys ascending with nulls last."""
    return df.orderBy(F.col(count_col).desc(), *key_order(keys))


def top_counts(df: DataFrame, keys: list[str], k: int, count_col: str = "count") -> DataFrame:
    """The k largest groups by row count."""
    return ranked(grouped_counts(df, keys, count_col), count_col, keys).limit(k)


def top_counts_per_group(
    df: DataFrame, group: str, keys: list[str], k: int, count_col: str = "count", rank_col: str = "rank"
) -> DataFrame:
    """The k largest (group, keys) counts within each group, with their rank.

    The window runs over already aggregated counts, one row per distinct
    (group, key), so a hot group costs no more than its number of keys.
    """
    counts = grouped_counts(df, [group, *keys], count_col)
    window = Window.partitionBy(group).orderBy(F.col(count_col).desc(), *key_order(keys))
    return (
        counts.withColumn(rank_col, F.row_number().over(window))
        .where(F.col(rank_col) <= k)
        .select(group, rank_col, *keys, count_col)
    )


def dominant_value(
    counts: DataFrame, group: str, value: str, count_col: str = "count"
) -> DataFrame:
    """Per group: the value with the most rows (ties by value ascending) and totals.

    Input is one row per (group, value) with its count. The arg-max is the
    minimum of (-count, value), an ordinary aggregate with a partial step.
    Returns group, dominant value, its count, the group total and the number
    of distinct values.
    """
    best = F.min(F.struct((-F.col(count_col)).alias("neg"), F.col(value).alias("value")))
    return (
        counts.groupBy(group)
        .agg(
            best.alias("best"),
            F.sum(count_col).cast("bigint").alias("total"),
            F.count(F.lit(1)).alias("values"),
        )
        .select(
            group,
            F.col("best.value").alias("dominant"),
            (-F.col("best.neg")).cast("bigint").alias("dominant_count"),
            "total",
            "values",
        )
    )
