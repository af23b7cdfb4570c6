"""The setup script's SQL reports over the loaded table.

Year and month literals are arguments and compare as stored text, so they
are partition predicates: on the partitioned table the scan only lists and
reads the matching folders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicdesk.operators.topk import grouped_counts, key_order, top_counts
from civicdesk.plans.dashboard import repeat_addresses

RECENT_COLUMNS = [
    "unique_key",
    "created_date",
    "agency_name",
    "complaint_type",
    "descriptor",
    "incident_zip",
    "incident_address",
    "borough",
    "status",
    "resolution_description",
    "latitude",
    "longitude",
]

DEFAULT_YEAR = "2025"
DEFAULT_MONTH = "02"
DEFAULT_AS_OF = dt.date(2026, 1, 15)


def in_year(table: DataFrame, year: str) -> DataFrame:
    """Rows of one year's partitions (year compared as stored text)."""
    return table.where(F.col("year") == F.lit(year))


def in_month(table: DataFrame, year: str, month: str) -> DataFrame:
    """Rows of one month's partition (year and month compared as stored text)."""
    return table.where((F.col("year") == F.lit(year)) & (F.col("month") == F.lit(month)))


def total_records(table: DataFrame) -> DataFrame:
    """One row: every row of the table, repeats and null keys included."""
    return table.agg(F.count(F.lit(1)).alias("total_records"))


def partition_counts(table: DataFrame) -> DataFrame:
    """Rows per stored (year, month), in text order."""
    return grouped_counts(table, ["year", "month"]).orderBy("year", "month")


def month_sample(table: DataFrame, year: str = DEFAULT_YEAR, month: str = DEFAULT_MONTH, n: int = 10) -> DataFrame:
    """Any n rows of one month's partition."""
    return in_month(table, year, month).limit(n)


def month_count(table: DataFrame, year: str = DEFAULT_YEAR, month: str = DEFAULT_MONTH) -> DataFrame:
    """One row: the rows of one month's partition."""
    return in_month(table, year, month).agg(F.count(F.lit(1)).alias("count"))


def year_top_complaint_types(table: DataFrame, year: str = DEFAULT_YEAR, k: int = 10) -> DataFrame:
    """The k most common complaint types of one year; a null type is a group."""
    return top_counts(in_year(table, year), ["complaint_type"], k, count_col="total_complaints")


def year_borough_counts(table: DataFrame, year: str = DEFAULT_YEAR) -> DataFrame:
    """Rows per borough of one year, null left out, largest first."""
    rows = in_year(table, year).where(F.col("borough").isNotNull())
    counts = grouped_counts(rows, ["borough"], count_col="total_complaints")
    return counts.orderBy(F.col("total_complaints").desc(), F.col("borough").asc())


def year_top_zips(table: DataFrame, year: str = DEFAULT_YEAR, k: int = 15) -> DataFrame:
    """The k busiest zips of one year, null zips left out."""
    rows = in_year(table, year).where(F.col("incident_zip").isNotNull())
    return top_counts(rows, ["incident_zip"], k, count_col="total_complaints")


def year_status_counts(table: DataFrame, year: str = DEFAULT_YEAR) -> DataFrame:
    """Rows per status of one year, largest first; a null status is a group."""
    counts = grouped_counts(in_year(table, year), ["status"])
    return counts.orderBy(F.col("count").desc(), *key_order(["status"]))


def year_repeat_addresses(table: DataFrame, year: str = DEFAULT_YEAR, more_than: int = 5, k: int = 20) -> DataFrame:
    """As the dashboard's repeat addresses, counting distinct creation timestamps."""
    return repeat_addresses(in_year(table, year), more_than=more_than, k=k, distinct_days=False)


def agency_resolution_hours(table: DataFrame) -> DataFrame:
    """Mean and exact median hours from creation to closing, per agency and complaint type.

    Rows closed before they were created are left out, and rows that agree in
    key, agency, type and both times count as one request. Equal durations are
    counted first, so a group's state grows with its different durations only.
    """
    identity = ["unique_key", "agency", "complaint_type", "created_date", "closed_date"]
    closed = table.where(F.col("closed_date") >= F.col("created_date")).select(*identity).distinct()
    took = F.col("closed_date") - F.col("created_date")
    days, hours, minutes, seconds = (F.extract(F.lit(unit), took) for unit in ("DAY", "HOUR", "MINUTE", "SECOND"))
    total = (((days * 24 + hours) * 60 + minutes) * 60).cast("double") + seconds.cast("double")
    counted = closed.groupBy("agency", "complaint_type", total.alias("seconds")).agg(F.count("*").alias("n"))
    return counted.groupBy("agency", "complaint_type").agg(
        F.sum("n").alias("closed_requests"),
        (F.sum(F.col("seconds") * F.col("n")) / F.sum("n") / 3600).alias("mean_hours"),
        (F.percentile("seconds", F.lit(0.5), F.col("n")) / 3600).alias("median_hours"),
    )


def list_partitions(table: DataFrame) -> DataFrame:
    """Stored partitions with their folder path and row counts."""
    counts = table.groupBy("year", "month").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(
        "year",
        "month",
        F.concat(F.lit("year="), F.col("year"), F.lit("/month="), F.col("month")).alias("partition_path"),
        "rows",
    ).orderBy("year", "month")


def recent_requests(table: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Twelve columns of requests from last calendar year onward, newest first."""
    recent = table.where(F.col("year").try_cast("int") >= F.lit(as_of.year - 1))
    return recent.select(*RECENT_COLUMNS).orderBy(F.col("created_date").desc())


def register_recent_requests(spark: SparkSession, table: DataFrame, as_of: dt.date = DEFAULT_AS_OF, name: str = "recent_requests") -> DataFrame:
    """Register the recent-requests view under `name` and return it."""
    view = recent_requests(table, as_of)
    view.createOrReplaceTempView(name)
    return spark.table(name)
