"""How requests moved on: the status history behind the loaded table, and the backlog month by month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicdesk.operators.normalize import normalize_records

SIGHTING = ["run_id", "fetched_at", "page_offset", "record_no"]


def request_status_history(raw: DataFrame) -> DataFrame:
    """Each request's periods of one status over successive fetches.

    The loaded table holds one version of a request; fetched records show what it
    was before. Every record is a sighting, and successive sightings with equal
    status (null equals null) form a period. A status that returns starts a new one.
    """
    seen = normalize_records(raw, keep=SIGHTING).where("unique_key is not null").select("unique_key", "status", *SIGHTING)
    order = ["fetched_at", "run_id", "page_offset", "record_no", F.col("status").asc_nulls_first()]
    in_order = Window.partitionBy("unique_key").orderBy(*order)
    first = F.row_number().over(in_order) == 1
    starts = first | ~F.lag("status").over(in_order).eqNullSafe(F.col("status"))
    period = F.sum(F.col("_starts").cast("long")).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    periods = (
        seen.withColumn("_starts", starts)
        .withColumn("period", period)
        .groupBy("unique_key", "period")
        .agg(
            F.first("status").alias("status"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            F.count(F.lit(1)).alias("sightings"),
        )
    )
    following = F.lead("first_seen").over(Window.partitionBy("unique_key").orderBy("period"))
    return periods.select("unique_key", "period", "status", "first_seen", "last_seen", following.alias("next_seen"), "sightings")


def _month(time: str) -> Column:
    return F.trunc(F.to_date(time), "month")


def open_backlog_trend(table: DataFrame) -> DataFrame:
    """Per agency and month: requests opened and closed, those open at its end, and the oldest of these.

    Repeated rows and versions of a request count once, with its first creation,
    last closing and smallest agency code. Requests are counted by the months in
    which they were opened and closed; only these counts are spread over the
    months in between.
    """
    requests = table.where("unique_key is not null").groupBy("unique_key").agg(
        F.min("created_date").alias("created"), F.max("closed_date").alias("closed"), F.min("agency").alias("agency")
    )
    kept = requests.where(F.col("closed").isNull() | (F.col("closed") >= F.col("created")))
    cells = kept.groupBy("agency", _month("created").alias("opened_in"), _month("closed").alias("closed_in")).agg(
        F.count(F.lit(1)).alias("n"), F.min("created").alias("oldest")
    )
    # The counts are few, so one task may see them all for the last month.
    cells = cells.withColumn("last", F.max("opened_in").over(Window.partitionBy()))
    # Each cell tells of the month it opens in, the month it closes in and all months at whose end it is open.
    step = F.expr("interval 1 month")
    open_until = F.least(F.coalesce(F.add_months("closed_in", -1), F.col("last")), F.col("last"))
    open_in = F.when(open_until >= F.col("opened_in"), F.sequence("opened_in", open_until, step))
    zero, never = F.lit(0).cast("long"), F.lit(None).cast("timestamp_ntz")
    changes = [
        cells.select("agency", F.col("opened_in").alias("month"), F.col("n").alias("opened"), zero.alias("closed"), zero.alias("open"), never.alias("oldest")),
        cells.where("closed_in <= last").select("agency", "closed_in", zero, "n", zero, never),
        cells.select("agency", F.explode(open_in), zero, zero, "n", "oldest"),
        cells.groupBy("agency").agg(F.min("opened_in").alias("first"), F.max("last").alias("last")).select(
            "agency", F.explode(F.sequence("first", "last", step)), zero, zero, zero, never
        ),
    ]
    months = changes[0].union(changes[1]).union(changes[2]).union(changes[3])
    return months.groupBy("agency", "month").agg(
        F.sum("opened").alias("opened"), F.sum("closed").alias("closed"), F.sum("open").alias("open_at_end"), F.min("oldest").alias("oldest_open")
    )
