"""The reporting catalog: a table over the loaded files and a lasting view of recent requests.

Analysts query both by name, from any session that shares the catalog. Partitions
must be discovered after each load; the view then shows their rows too.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicdesk.plans.reports import DEFAULT_AS_OF, RECENT_COLUMNS
from civicdesk.sources.lake import declare_external_table, discover_partitions

OBJECTS = {"service_requests": "table", "recent_requests": "view"}


def declare_recent_view(spark: SparkSession, database: str, as_of: dt.date = DEFAULT_AS_OF) -> None:
    """Create or replace the view of requests from last calendar year onward, newest first."""
    spark.sql(
        f"CREATE OR REPLACE VIEW `{database}`.recent_requests AS SELECT {', '.join(RECENT_COLUMNS)} "
        f"FROM `{database}`.service_requests WHERE try_cast(year AS INT) >= {as_of.year - 1} ORDER BY created_date DESC"
    )


def set_up_catalog(spark: SparkSession, database: str, location: str, as_of: dt.date = DEFAULT_AS_OF) -> None:
    """Declare the database and table if absent, discover partitions, and replace the view."""
    discover_partitions(spark, declare_external_table(spark, database, "service_requests", location))
    declare_recent_view(spark, database, as_of)


def describe_catalog(spark: SparkSession, database: str) -> DataFrame:
    """One row per object, read by name: its kind, columns, rows, and first and last creation time."""
    found = []
    for name, kind in OBJECTS.items():
        table = spark.table(f"`{database}`.{name}")
        found.append(
            table.agg(
                F.count(F.lit(1)).alias("row_count"), F.min("created_date").alias("first_created"), F.max("created_date").alias("last_created")
            ).select(F.lit(name).alias("object"), F.lit(kind).alias("kind"), F.lit(len(table.columns)).alias("column_count"), "*")
        )
    return found[0].union(found[1])
