"""Data-quality counters over a fetched batch. They warn and never remove rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicdesk.schema import CITY_LATITUDE_BAND

RULES = ("null_unique_key", "null_created_date", "invalid_lat_lng", "future_date")


def latitude_outside(latitude: Column, band: tuple[float, float] = CITY_LATITUDE_BAND) -> Column:
    """Latitude below or above the band; the bounds, null and junk pass."""
    low, high = band
    return latitude.isNotNull() & ((latitude < F.lit(low)) | (latitude > F.lit(high)))


def rule_flags(run_time: Column, band: tuple[float, float] = CITY_LATITUDE_BAND) -> dict[str, Column]:
    """Each rule as a boolean Column over typed rows; future dates need a run time."""
    return {
        "null_unique_key": F.col("unique_key").isNull(),
        "null_created_date": F.col("created_date").isNull(),
        "invalid_lat_lng": latitude_outside(F.col("latitude"), band),
        "future_date": F.coalesce(F.col("created_date") > run_time, F.lit(False)),
    }


def quality_aggregates(run_time: Column, band: tuple[float, float] = CITY_LATITUDE_BAND) -> list[Column]:
    """The counters as aggregate Columns; future dates are judged against `run_time`."""
    flags = rule_flags(run_time, band)
    return [
        F.count(F.lit(1)).alias("rows"),
        F.count_if(flags["null_unique_key"]).alias("null_unique_key"),
        F.count_if(flags["null_created_date"]).alias("null_created_date"),
        F.count_if(flags["invalid_lat_lng"]).alias("invalid_lat_lng"),
        F.count_if(flags["future_date"]).alias("future_dates"),
    ]


def quality_counts(typed: DataFrame, as_of: Column, band: tuple[float, float] = CITY_LATITUDE_BAND) -> DataFrame:
    """One row of counters, also for empty input (all zeros)."""
    return typed.agg(*quality_aggregates(as_of, band))


def quality_by_group(
    typed: DataFrame, group: str, run_time: str, band: tuple[float, float] = CITY_LATITUDE_BAND
) -> DataFrame:
    """Counters per group; future dates are null where the group has no run time."""
    counters = typed.groupBy(group).agg(
        *quality_aggregates(F.col(run_time), band), F.max(F.col(run_time).isNotNull()).alias("_timed")
    )
    return counters.select(
        group,
        "rows",
        "null_unique_key",
        "null_created_date",
        "invalid_lat_lng",
        F.when(F.col("_timed"), F.col("future_dates")).alias("future_dates"),
    )


def violations(typed: DataFrame, run_time: str, keep: list[str], band: tuple[float, float] = CITY_LATITUDE_BAND) -> DataFrame:
    """One row per (record, broken rule), exact repeats kept."""
    flags = rule_flags(F.col(run_time), band)
    broken = F.filter(
        F.array(*[F.when(flags[rule], F.lit(rule)) for rule in RULES]), lambda rule: rule.isNotNull()
    )
    return typed.select(*keep, F.explode(broken).alias("rule"))
