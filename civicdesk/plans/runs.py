"""Run requests to effective run parameters, and per-run audits of fetched data.

Runs are a small control table (one row per requested run), but nothing here
collects it: parameters are computed as columns and joined to the fetched
records, whose size grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicdesk.functions.clock import whole_days_between
from civicdesk.functions.parsing import lenient_date, record_member_kind
from civicdesk.operators.normalize import normalize_records, typed_records
from civicdesk.operators.quality import quality_by_group, violations
from civicdesk.schema import DEFAULT_LOOKBACK_DAYS, DEFAULT_MAX_RECORDS
from civicdesk.sources.json_records import json_records

RUN_PARAMETER_COLUMNS = [
    "run_id",
    "valid",
    "run_time",
    "run_date",
    "force",
    "max_records",
    "lookback_days",
    "window_start",
]


def resolve_run_parameters(
    runs: DataFrame,
    default_max_records: int = DEFAULT_MAX_RECORDS,
    default_lookback_days: int = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Defaults, pinned clock, validity, run date and initial-window start per run.

    A pinned clock (`test_end_date`) must be exactly `yyyy-MM-dd` and a real
    date; the run then runs at 23:59:59 of that day. Any other non-empty text
    makes the run invalid: it fetched nothing and has no clock.
    """
    pinned_text = F.col("test_end_date")
    pinned = pinned_text.isNotNull() & (pinned_text != "")
    pinned_day = lenient_date(pinned_text)
    valid = ~pinned | pinned_day.isNotNull()
    run_time = F.when(~pinned, F.col("requested_at")).otherwise(
        pinned_day.cast("timestamp_ntz") + F.make_dt_interval(hours=F.lit(23), mins=F.lit(59), secs=F.lit(59))
    )
    lookback = F.coalesce(F.col("initial_lookback_days"), F.lit(default_lookback_days))
    resolved = runs.select(
        "run_id",
        valid.alias("valid"),
        F.when(valid, run_time).alias("run_time"),
        F.coalesce(F.col("force_initial_load"), F.lit(False)).alias("force"),
        F.coalesce(F.col("max_records"), F.lit(default_max_records)).cast("int").alias("max_records"),
        lookback.cast("int").alias("lookback_days"),
    )
    return resolved.select(
        "run_id",
        "valid",
        "run_time",
        F.to_date("run_time").alias("run_date"),
        "force",
        "max_records",
        "lookback_days",
        F.date_sub(F.to_date("run_time"), F.col("lookback_days")).cast("timestamp_ntz").alias("window_start"),
    )


def run_clock(runs: DataFrame) -> DataFrame:
    """run_id and the run's effective run time (null when invalid)."""
    return resolve_run_parameters(runs).select("run_id", "run_time")


def quality_by_run(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Quality counters per fetching run; future dates judged by that run's clock."""
    typed = typed_records(raw, keep=["run_id"]).join(run_clock(runs), "run_id", "left")
    return quality_by_group(typed, "run_id", "run_time")


def quality_violations(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per (fetched record, broken rule)."""
    keep = ["run_id", "page_offset", "record_no"]
    typed = typed_records(raw, keep=keep).join(run_clock(runs), "run_id", "left")
    return violations(typed, "run_time", keep=[*keep, "unique_key"])


def fetch_repeats_by_run(raw: DataFrame) -> DataFrame:
    """Per run: rows, exact repeats and repeated page positions, distinct keys.

    Three aggregates over the same scan: whole rows, page positions and keys
    are each counted at their own grain first, so exact copies collapse on
    the map side, then summed per run. Records are compared by SHA-256, so
    their text is not shuffled.
    """
    digest = F.sha2(F.col("record").cast("binary"), 256).alias("record")
    row_copies = raw.groupBy("run_id", "fetched_at", "page_offset", "record_no", digest).agg(
        F.count(F.lit(1)).alias("copies")
    )
    per_run_rows = row_copies.groupBy("run_id").agg(
        F.sum("copies").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    positions = (
        raw.groupBy("run_id", "page_offset", "record_no")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("run_id")
        .agg(F.count_if(F.col("n") > 1).alias("repeated_positions"))
    )
    keys = (
        json_records(raw, keep=["run_id"])
        .where(F.col("unique_key").isNotNull())
        .groupBy("run_id")
        .agg(F.count_distinct("unique_key").alias("distinct_keys"))
    )
    return (
        per_run_rows.join(positions, "run_id", "left")
        .join(keys, "run_id", "left")
        .select(
            "run_id",
            "rows",
            "distinct_rows",
            (F.col("rows") - F.col("distinct_rows")).alias("repeated"),
            F.coalesce("repeated_positions", F.lit(0)).cast("bigint").alias("repeated_positions"),
            F.coalesce("distinct_keys", F.lit(0)).cast("bigint").alias("distinct_keys"),
        )
    )


def location_shapes(raw: DataFrame) -> DataFrame:
    """Rows per run and JSON kind of the `location` member, before flattening."""
    shaped = raw.select("run_id", record_member_kind("record", "location").alias("shape"))
    return shaped.groupBy("run_id", "shape").agg(F.count(F.lit(1)).alias("rows"))


def late_rows_by_run(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Per valid run with fetched rows: dated rows, rows created at or before the previous run, max delay.

    The previous run comes from a window over the run table ordered by
    request time; that table has one row per requested run, so the
    unpartitioned window is bounded by the number of runs, not by the data.
    """
    order = Window.orderBy(F.col("requested_at").asc_nulls_last(), F.col("run_id").asc())
    params = resolve_run_parameters(runs).join(runs.select("run_id", "requested_at"), "run_id")
    valid_runs = params.where(F.col("valid")).select(
        "run_id", "run_time", F.lag("run_time").over(order).alias("prev_run_time")
    )
    typed = typed_records(raw, keep=["run_id", "fetched_at"]).select("run_id", "fetched_at", "created_date")
    joined = typed.join(valid_runs, "run_id", "inner")
    dated = F.col("created_date").isNotNull()
    is_late = dated & F.col("prev_run_time").isNotNull() & (F.col("created_date") <= F.col("prev_run_time"))
    delay = F.when(is_late, whole_days_between(F.col("created_date"), F.col("fetched_at")))
    return joined.groupBy("run_id", "prev_run_time").agg(
        F.count_if(dated).alias("rows"),
        F.count_if(is_late).alias("late"),
        F.max(delay).cast("bigint").alias("max_delay_days"),
    ).select("run_id", "rows", "prev_run_time", "late", "max_delay_days")


def unloaded_records_audit(raw: DataFrame, loaded: DataFrame, runs: DataFrame) -> DataFrame:
    """Open, dated, keyed fetched requests that the loaded table lacks, per key."""
    candidates = (
        normalize_records(raw, keep=["run_id"])
        .where(F.col("unique_key").isNotNull() & F.col("status").isin("Open", "In Progress"))
        .select("run_id", "unique_key", "created_date")
    )
    known = loaded.select("unique_key").where(F.col("unique_key").isNotNull()).distinct()
    missing = candidates.join(known, "unique_key", "left_anti").join(
        runs.select("run_id", "requested_at"), "run_id", "left"
    )
    first_run = F.min(
        F.struct(
            F.col("requested_at").isNull().alias("unknown"), F.col("requested_at").alias("at"), F.col("run_id").alias("id")
        )
    )
    return missing.groupBy("unique_key").agg(
        first_run.getField("id").alias("first_run_id"),
        F.count_distinct("run_id").alias("runs"),
        F.count(F.lit(1)).alias("rows"),
        F.min("created_date").alias("min_created"),
    )
