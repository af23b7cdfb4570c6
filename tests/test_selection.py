"""The first rows of an order and the numbers of all rows, with ties at the cut-off."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from civicdesk.operators.selection import numbered_rows


def rows(spark):
    start = dt.datetime(2025, 3, 1)
    # Made-up requests: one day holds most of them, and one second of it most of these.
    data = [(start + dt.timedelta(hours=i), f"a{i:03d}") for i in range(30)]
    data += [(start + dt.timedelta(days=3, seconds=i // 40), f"b{i * 7 % 100:03d}") for i in range(100)]
    return spark.createDataFrame(data, "created_date timestamp_ntz, unique_key string").repartition(7), sorted(data)


def test_rows_are_numbered_in_order(spark):
    frame, data = rows(spark)
    numbered = numbered_rows(frame, [F.col("created_date"), F.col("unique_key")], "number")
    assert sorted((row.number, row.created_date, row.unique_key) for row in numbered.collect()) == [(i, *each) for i, each in enumerate(data, 1)]
    assert numbered_rows(frame.where("false"), [F.col("created_date")], "number").count() == 0
