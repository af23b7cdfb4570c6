"""Ad-hoc SQL over the request tables, with bound parameters.

The input tables are registered as temporary views under their own names;
queries then run through `spark.sql` with named parameters, so a value typed
by a user (a zip, a borough) is bound as a literal and never spliced into the
query text. A frequently reused filtered frame can be persisted once and
shared by several queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicdesk.sources.tables import read_table

VIEW_NAMES = ("service_requests", "raw_records", "run_requests", "dashboard_filters")

# Requests per borough and status within one zip; the zip is a bound parameter.
ZIP_BREAKDOWN_SQL = """
SELECT borough, status, count(*) AS count
FROM service_requests
WHERE incident_zip = :zip
GROUP BY borough, status
"""


def register_views(spark: SparkSession, folder: str, names: tuple[str, ...] = VIEW_NAMES) -> None:
    """Register each input table of `folder` as a temporary view of its name."""
    for name in names:
        read_table(spark, folder, name).createOrReplaceTempView(name)


def adhoc_sql(spark: SparkSession, text: str, **params) -> DataFrame:
    """Run SQL over the registered views with named, bound parameters."""
    return spark.sql(text, args=params or None)


def zip_breakdown(spark: SparkSession, folder: str, zip_code: str = "11226") -> DataFrame:
    """Borough and status counts of one zip, through registered views and a bound zip."""
    register_views(spark, folder, ("service_requests",))
    return adhoc_sql(spark, ZIP_BREAKDOWN_SQL, zip=zip_code)
