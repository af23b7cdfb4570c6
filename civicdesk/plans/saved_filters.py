"""Headline numbers for every saved dashboard filter in one pass.

Evaluating each filter with its own scan would read the request table once
per filter. Instead the table is first reduced to a compact cube of counts by
the only things a filter looks at: borough, status, creation day (plus
whether the row sits exactly at midnight, which matters for a range that ends
at 00:00:00 of its last day), complaint type and, for the zips the filters
name, the zip. The cube grows with the number of distinct days,
types and named zips, not with the rows; the table is scanned once.

Filters meet the cube by month: a filter stands under every month of its date
range, one without a range under `EVERY_MONTH`, and the rest of its conditions
are tested on the rows of that month. That is an ordinary equi-join, which
Spark broadcasts or shuffles by the size of its sides, for any number of filters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SETTINGS = ["filter_id", "boroughs", "statuses", "date_from", "date_to", "whole_end_day", "zip"]

# Stands for all months where a filter has no date range.
EVERY_MONTH = 0


def creation_day() -> list[Column]:
    """`day` of a request, and whether it was created `at_midnight`: all that a date range looks at."""
    day = F.to_date("created_date")
    return [day.alias("day"), (F.col("created_date") == day.cast("timestamp_ntz")).alias("at_midnight")]


def _day_cube(requests: DataFrame, named_zips: DataFrame) -> DataFrame:
    """Counts by borough, status, day, midnight flag, type and named zip.

    A row's zip is kept only when some filter names it (a join with the
    distinct named zips), so the zip adds at most one value per saved filter
    to the cube instead of every zip in the data.
    """
    tagged = requests.join(named_zips, requests["incident_zip"] == named_zips["named_zip"], "left")
    return tagged.groupBy(
        "borough",
        "status",
        *creation_day(),
        "complaint_type",
        "named_zip",
    ).agg(F.count(F.lit(1)).alias("cnt"))


def _matches(cube: DataFrame, filters: DataFrame) -> Column:
    """Filter semantics over cube rows: lists optional, range only with both ends."""
    borough_ok = (F.size(filters["boroughs"]) == 0) | F.coalesce(
        F.array_contains(filters["boroughs"], cube["borough"]), F.lit(False)
    )
    status_ok = (F.size(filters["statuses"]) == 0) | F.coalesce(
        F.array_contains(filters["statuses"], cube["status"]), F.lit(False)
    )
    whole_day = F.coalesce(filters["whole_end_day"], F.lit(False))
    ends_ok = F.when(
        whole_day, cube["day"] <= filters["date_to"]
    ).otherwise((cube["day"] < filters["date_to"]) | ((cube["day"] == filters["date_to"]) & cube["at_midnight"]))
    range_ok = filters["date_from"].isNull() | filters["date_to"].isNull() | (
        (cube["day"] >= filters["date_from"]) & ends_ok
    )
    return borough_ok & status_ok & range_ok


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def _by_month(settings: DataFrame) -> DataFrame:
    """Each filter once per `covered_month` of its date range; a reversed range covers none."""
    first, last = F.col("date_from"), F.col("date_to")
    no_range = first.isNull() | last.isNull()
    months = F.when(no_range, F.array(F.lit(EVERY_MONTH))).when(first <= last, F.sequence(_month_number(first), _month_number(last)))
    return settings.withColumn("covered_month", F.explode(months))


def matching_filters(cube: DataFrame, settings: DataFrame, same_zip: bool = False) -> DataFrame:
    """Cube rows joined to every filter they match; with `same_zip`, only to filters that name their zip."""
    months = F.array(_month_number(F.col("day")), F.lit(EVERY_MONTH))
    placed, filters = cube.withColumn("month_number", F.explode(months)), _by_month(settings)
    condition = (placed["month_number"] == filters["covered_month"]) & _matches(placed, filters)
    if same_zip:
        condition = condition & (placed["named_zip"] == filters["zip"])
    return placed.join(filters, condition).drop("month_number", "covered_month")


def _named_zips(settings: DataFrame) -> DataFrame:
    return settings.where(F.col("zip").isNotNull() & (F.col("zip") != "")).select(F.col("zip").alias("named_zip")).distinct()


def dashboard_filter_totals(requests: DataFrame, filters: DataFrame) -> DataFrame:
    """Per saved filter: total matches, top complaint type and count, zip total."""
    settings = filters.select(*SETTINGS)
    cube = _day_cube(requests.select("borough", "status", "created_date", "complaint_type", "incident_zip"), _named_zips(settings))
    by_type = (
        matching_filters(cube, settings)
        .groupBy("filter_id", "complaint_type")
        .agg(
            F.sum("cnt").alias("cnt"),
            F.sum(F.when(F.col("named_zip") == F.col("zip"), F.col("cnt")).otherwise(F.lit(0))).alias("zip_cnt"),
        )
    )
    headline = by_type.groupBy("filter_id").agg(
        F.sum("cnt").cast("bigint").alias("total"),
        F.sum("zip_cnt").cast("bigint").alias("zip_matches"),
        F.min(
            F.struct(
                (-F.col("cnt")).alias("neg"),
                F.col("complaint_type").isNull().alias("null_type"),
                F.col("complaint_type").alias("type"),
            )
        ).alias("top"),
    )
    result = settings.select("filter_id", "zip").join(headline, "filter_id", "left")
    return result.select(
        "filter_id",
        F.coalesce(F.col("total"), F.lit(0)).cast("bigint").alias("total"),
        F.col("top.type").alias("top_complaint_type"),
        (-F.col("top.neg")).cast("bigint").alias("top_count"),
        F.when(F.col("zip").isNull() | (F.col("zip") == ""), F.lit(None).cast("bigint"))
        .otherwise(F.coalesce(F.col("zip_matches"), F.lit(0)))
        .cast("bigint")
        .alias("zip_total"),
    )


def zip_detail_by_filter(requests: DataFrame, filters: DataFrame, k: int = 10) -> DataFrame:
    """Per saved filter naming a zip: that zip's k most common complaint types.

    Uses the same cube as the headline numbers, restricted to rows whose zip
    some filter names; the ranking window runs per filter over at most one
    row per complaint type.
    """
    settings = filters.select(*SETTINGS)
    named_zips = _named_zips(settings)
    located = requests.select("borough", "status", "created_date", "complaint_type", "incident_zip").join(
        named_zips.withColumnRenamed("named_zip", "incident_zip"), "incident_zip", "left_semi"
    )
    cube = _day_cube(located, named_zips)
    counts = (
        matching_filters(cube, settings, same_zip=True)
        .groupBy("filter_id", "complaint_type")
        .agg(F.sum("cnt").cast("bigint").alias("count"))
    )
    order = Window.partitionBy("filter_id").orderBy(F.col("count").desc(), F.col("complaint_type").asc_nulls_last())
    return (
        counts.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("filter_id", "rank", "complaint_type", "count")
    )
