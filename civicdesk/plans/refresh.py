"""Bring the loaded table up to date with newer fetched versions of its requests.

The loads only add requests. A request's status moves on after that, and later
fetches bring its newer versions. The refresh finds, for every fetched request,
its newest version; if that was updated after all rows the table has of it, it
replaces them, also where they lie in another month. Open requests that the table
lacks are added.

Only months that lose or gain rows are written anew, to folders of their own, and
all are published together: readers see the table before the refresh or after it.
A refresh that finds nothing newer writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicdesk.functions.filters import open_status
from civicdesk.operators.dedupe import newest_per_key
from civicdesk.operators.normalize import normalize_records
from civicdesk.operators.windows import within_key_range
from civicdesk.schema import PARTITION_COLUMNS, REQUEST_COLUMNS
from civicdesk.session import staged
from civicdesk.sources.lake import RequestLake, write_partitioned

FETCHED = ["fetched_at", "page_offset", "record_no"]
UPDATED = "resolution_action_updated_date"


def newest_fetched(raw: DataFrame) -> DataFrame:
    """The newest version of every fetched request: the last updated one, of several the last fetched."""
    typed = normalize_records(raw, keep=FETCHED).withColumn("_version", F.struct(UPDATED, *FETCHED))
    return newest_per_key(typed, version_col="_version", columns=["_version", *REQUEST_COLUMNS]).drop("_version")


def changed_requests(table: DataFrame, fetched: DataFrame) -> DataFrame:
    """Fetched versions to write, with their `action` and the `old_months` that hold the request now."""
    month = F.concat_ws("-", *PARTITION_COLUMNS)
    loaded = table.where("unique_key is not null").groupBy("unique_key").agg(
        F.max(UPDATED).alias("_loaded"), F.collect_set(month).alias("old_months")
    )
    is_newer = F.col(UPDATED).isNotNull() & (F.col("_loaded").isNull() | (F.col(UPDATED) > F.col("_loaded")))
    action = F.when(F.col("old_months").isNull(), F.when(open_status(), F.lit("insert"))).when(is_newer, F.lit("update"))
    found = fetched.join(loaded, "unique_key", "left").withColumn("action", action)
    return found.where("action is not null").select("action", *REQUEST_COLUMNS, "old_months")


def refresh_requests(lake: RequestLake, raw: DataFrame) -> DataFrame:
    """Replace and add requests from fetched records; returns the written rows with their `action`."""
    fetched = staged(newest_fetched(raw), "newest")
    changes = staged(changed_requests(within_key_range(lake.read(), fetched), fetched), "changes")
    counts = {row.action: row["count"] for row in changes.groupBy("action").count().collect()}
    if counts:
        month = F.concat_ws("-", *PARTITION_COLUMNS)
        names = changes.select(F.explode(F.array_append(F.coalesce("old_months", F.array()), month)).alias("name"))
        touched = [row.name for row in names.distinct().collect()]
        replaced = changes.where("action = 'update'").select("unique_key")
        kept = lake.read().where(month.isin(touched)).join(replaced, "unique_key", "left_anti")
        version = lake.next_version()
        folder = f"{lake.root}/refresh-v{version}"
        write_partitioned(kept.unionByName(changes.select(*REQUEST_COLUMNS)), folder, mode="errorifexists")
        months = lake.months | dict.fromkeys(touched, folder)
        lake.publish(version, lake.table_path, months, inserted=counts.get("insert", 0), updated=counts.get("update", 0))
    return changes.select("action", *REQUEST_COLUMNS)
