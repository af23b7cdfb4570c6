"""The dashboard's queries over the filtered request table.

Every query starts from `filtered_requests`, one filtered DataFrame, and ends
in a small aggregate, so Catalyst plans each as scan -> filter -> partial
aggregate -> shuffle -> final aggregate -> top-k. Only the columns a query
uses are read from Parquet, and the filter is pushed into the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicdesk.functions.filters import DashboardFilter
from civicdesk.operators.selection import first_rows
from civicdesk.operators.topk import dominant_value, grouped_counts, key_order, top_counts, top_counts_per_group

# The dashboard's default state, as of its default day.
DEFAULT_AS_OF = dt.date(2025, 7, 1)
DEFAULT_FILTER = DashboardFilter.default(DEFAULT_AS_OF)
DEFAULT_ZIP = "10001"

# Heat-map cells per degree of latitude and longitude.
GRID_CELLS_PER_DEGREE = 100


def filtered_requests(
    requests: DataFrame, flt: DashboardFilter = DEFAULT_FILTER, prune_partitions: bool = False
) -> DataFrame:
    """Rows passing the shared filter, all columns.

    With `prune_partitions`, the date range is also applied to the year/month
    partition columns so a partitioned table skips whole months; use it only
    on tables laid out by the partitioned writer.
    """
    condition = flt.condition()
    if prune_partitions:
        condition = flt.partition_condition() & condition
    return requests.where(condition)


def total_complaints(filtered: DataFrame) -> DataFrame:
    """One row: the number of filtered rows."""
    return filtered.agg(F.count(F.lit(1)).alias("total"))


def top_complaint_types(filtered: DataFrame, k: int = 15) -> DataFrame:
    """The k most common complaint types; a null type is a group."""
    return top_counts(filtered, ["complaint_type"], k)


def top_complaint_type(filtered: DataFrame) -> DataFrame:
    """The most common complaint type; no row when nothing passes the filter."""
    return top_complaint_types(filtered, 1)


def top_agencies(filtered: DataFrame, k: int = 10) -> DataFrame:
    """The k agencies with the most rows; null agency names left out."""
    return top_counts(filtered.where(F.col("agency_name").isNotNull()), ["agency_name"], k)


def agency_share(filtered: DataFrame, k: int = 10) -> DataFrame:
    """Each top agency's share of the top-k total, as the pie chart shows it.

    The window has no partition key, but it runs after the limit, over at
    most k rows.
    """
    top = top_agencies(filtered, k)
    total = F.sum("count").over(Window.partitionBy())
    return top.select("agency_name", "count", (F.col("count") / total).cast("double").alias("share"))


def borough_counts(filtered: DataFrame) -> DataFrame:
    """Rows per borough, null left out, largest first."""
    counts = grouped_counts(filtered.where(F.col("borough").isNotNull()), ["borough"])
    return counts.orderBy(F.col("count").desc(), F.col("borough").asc())


def _zip_borough_counts(filtered: DataFrame) -> DataFrame:
    located = filtered.where(F.col("incident_zip").isNotNull() & F.col("borough").isNotNull())
    return grouped_counts(located, ["incident_zip", "borough"])


def zip_primary_borough(filtered: DataFrame) -> DataFrame:
    """Every zip with its most common borough (ties by borough), counts and spread."""
    dominant = dominant_value(_zip_borough_counts(filtered), "incident_zip", "borough")
    return dominant.select(
        "incident_zip",
        F.col("dominant").alias("primary_borough"),
        F.col("dominant_count").alias("primary_count"),
        F.col("total").alias("zip_total"),
        F.col("values").alias("boroughs"),
    )


def top_zips_labeled(filtered: DataFrame, k: int = 15) -> DataFrame:
    """The k busiest zips, each labeled with its most common borough.

    Counting by (zip, borough) and then by zip happens in one plan, so the
    labels need no join back to the counts.
    """
    dominant = dominant_value(_zip_borough_counts(filtered), "incident_zip", "borough")
    labeled = dominant.select(
        "incident_zip",
        F.col("total").alias("count"),
        F.col("dominant").alias("primary_borough"),
        F.concat(F.col("incident_zip"), F.lit(" ("), F.col("dominant"), F.lit(")")).alias("zip_borough"),
    )
    return labeled.orderBy(F.col("count").desc(), F.col("incident_zip").asc()).limit(k)


def zip_detail(filtered: DataFrame, zip_code: str | None = DEFAULT_ZIP, k: int = 10) -> DataFrame:
    """Top complaint types within one zip, matched exactly as a bound value."""
    if zip_code is None or zip_code == "":
        in_zip = filtered.where(F.lit(False))
    else:
        in_zip = filtered.where(F.col("incident_zip") == F.lit(zip_code))
    return top_counts(in_zip, ["complaint_type"], k)


def zip_top_types_all(filtered: DataFrame, k: int = 10) -> DataFrame:
    """The zip detail for every zip: each zip's k most common types with rank."""
    zipped = filtered.where(F.col("incident_zip").isNotNull())
    return top_counts_per_group(zipped, "incident_zip", ["complaint_type"], k)


def repeat_addresses(filtered: DataFrame, more_than: int = 3, k: int = 20, distinct_days: bool = True) -> DataFrame:
    """Address and type pairs with more than `more_than` rows, busiest first.

    `days_with_complaints` counts distinct calendar days, or distinct
    creation timestamps when `distinct_days` is false.
    """
    when = F.to_date("created_date") if distinct_days else F.col("created_date")
    groups = (
        filtered.where(F.col("incident_address").isNotNull())
        .groupBy("incident_address", "complaint_type")
        .agg(
            F.count(F.lit(1)).alias("complaint_count"),
            F.count_distinct(when).alias("days_with_complaints"),
        )
        .where(F.col("complaint_count") > more_than)
    )
    return groups.orderBy(
        F.col("complaint_count").desc(), F.col("incident_address").asc(), F.col("complaint_type").asc_nulls_last()
    ).limit(k)


def geo_points(filtered: DataFrame, n: int = 10_000) -> DataFrame:
    """Up to n located rows for the map, the same ones for the same input.

    The choice is the n smallest by a hash of the row, which spreads over the
    whole table like a sample but is repeatable. Rows are counted by the first
    bits of the hash, so only a few are sorted.
    """
    located = filtered.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    points = located.select("latitude", "longitude", "borough")
    place = F.xxhash64("latitude", "longitude", "borough")
    order = [place, F.col("latitude"), F.col("longitude"), F.col("borough").asc_nulls_last()]
    return first_rows(points, n, order, [F.shiftright(place, 48)])


def daily_status_counts(filtered: DataFrame) -> DataFrame:
    """Rows per creation day and status; empty days are absent."""
    counts = grouped_counts(filtered.withColumn("date", F.to_date("created_date")), ["date", "status"])
    return counts.orderBy(F.col("date").asc(), *key_order(["status"]))


def grid_cells(cells_per_degree: int = GRID_CELLS_PER_DEGREE) -> list[Column]:
    """`lat_cell` and `lon_cell` of a request, both null unless both coordinates are finite."""

    def finite(c):
        return F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))

    located = finite("latitude") & finite("longitude")
    return [
        F.when(located, F.floor(F.col(position) * cells_per_degree).cast("bigint")).alias(cell)
        for position, cell in (("latitude", "lat_cell"), ("longitude", "lon_cell"))
    ]


def geo_density_grid(filtered: DataFrame, cells_per_degree: int = GRID_CELLS_PER_DEGREE) -> DataFrame:
    """Rows per grid cell of 1/cells_per_degree degrees; non-finite positions left out."""
    cells = filtered.select(*grid_cells(cells_per_degree)).where(F.col("lat_cell").isNotNull())
    return grouped_counts(cells, ["lat_cell", "lon_cell"])


def monthly_complaint_trend(requests: DataFrame) -> DataFrame:
    """Rows per calendar month of creation and complaint type, whole table."""
    months = requests.select(
        F.year("created_date").alias("year"), F.month("created_date").alias("month"), "complaint_type"
    )
    return grouped_counts(months, ["year", "month", "complaint_type"])


# Columns the dashboard's queries read; a persisted filtered frame keeps only these.
DASHBOARD_COLUMNS = [
    "created_date",
    "agency_name",
    "complaint_type",
    "incident_zip",
    "incident_address",
    "status",
    "borough",
    "latitude",
    "longitude",
]


def render_dashboard(
    requests: DataFrame,
    flt: DashboardFilter = DEFAULT_FILTER,
    zip_code: str | None = DEFAULT_ZIP,
    persist: bool = False,
    prune_partitions: bool = False,
) -> dict[str, DataFrame]:
    """Every panel of one dashboard render, sharing one filtered frame.

    With `persist`, the filtered rows are narrowed to the columns the panels
    read and kept (memory, spilling to disk) so the panels scan the table
    once between them; call `unpersist()` on any panel's source when done.
    """
    filtered = filtered_requests(requests, flt, prune_partitions)
    if persist:
        filtered = filtered.select(*DASHBOARD_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    return {
        "total_complaints": total_complaints(filtered),
        "top_complaint_type": top_complaint_type(filtered),
        "top_complaint_types": top_complaint_types(filtered),
        "top_agencies": top_agencies(filtered),
        "agency_share": agency_share(filtered),
        "borough_counts": borough_counts(filtered),
        "top_zips_labeled": top_zips_labeled(filtered),
        "zip_detail": zip_detail(filtered, zip_code),
        "repeat_addresses": repeat_addresses(filtered),
        "geo_points": geo_points(filtered),
        "daily_status_counts": daily_status_counts(filtered),
        "geo_density_grid": geo_density_grid(filtered),
    }
