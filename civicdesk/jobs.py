"""Ready-to-run jobs: each reads the tables of one folder and returns a DataFrame.

Every job takes a SparkSession and the folder holding the input tables
(`service_requests`, `raw_records`, `run_requests`, `dashboard_filters` as
Parquet). Jobs that write files (ingest, archive, round trips, streams) use a
fresh folder under the session's `spark.checkpoint.dir` and return what they
wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicdesk.functions.clock import ntz
from civicdesk.operators import dedupe, quality
from civicdesk.operators.normalize import normalize_records as _normalize
from civicdesk.operators.normalize import rejected_rows as _rejected
from civicdesk.operators.normalize import conform, typed_records
from civicdesk.operators.normalize import union_batches as _union_batches
from civicdesk.operators.windows import capped_batch as _capped
from civicdesk.operators.windows import incremental_window as _incremental_window
from civicdesk.operators.windows import initial_window as _initial_window
from civicdesk.operators.windows import lookback_start
from civicdesk.operators.windows import new_rows_only as _new_rows_only
from civicdesk.plans import dashboard, history, reports, runs, saved_filters
from civicdesk.plans.adhoc import zip_breakdown as _zip_breakdown
from civicdesk.plans.cleaning import cleaned_requests as _cleaned
from civicdesk.plans.dashboard_table import dashboard_table
from civicdesk.plans.hotspots import complaint_hotspots as _hotspots
from civicdesk.plans.ingest import LEDGER_COLUMNS, Ingest, RunSpec
from civicdesk.plans.ingest import high_water_mark as _high_water_mark
from civicdesk.plans.replay import replay_runs
from civicdesk.schema import REQUEST_COLUMNS
from civicdesk.session import new_workspace
from civicdesk.sources import tables
from civicdesk.sources.json_records import json_records
from civicdesk.sources.lake import RequestLake, read_archive, read_partitioned, write_archive, write_partitioned
from civicdesk.streaming.ingest_stream import raw_record_stream
from civicdesk.streaming.ingest_stream import stream_ingest as streaming_ingest
from civicdesk.streaming.quality_stream import stream_run_quality as streaming_quality
from civicdesk.streaming.status_stream import live_status_counts as _live_status_counts

# Clocks of the scheduled jobs, fixed so results are repeatable.
LOAD_RUN_TIME = dt.datetime(2026, 1, 31, 23, 59, 59)
WINDOW_RUN_TIME = dt.datetime(2025, 7, 1, 6, 0, 0)
WINDOW_CURSOR = dt.datetime(2025, 6, 1, 0, 0, 0)
QUALITY_AS_OF = dt.datetime(2026, 1, 15, 0, 0, 0)
BACKFILL_LOOKBACK_DAYS = 730


def _filtered(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.filtered_requests(tables.service_requests(spark, folder), prune_partitions=True)


# dashboard -------------------------------------------------------------------


def filtered_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests passing the dashboard's default filter (five boroughs, open statuses, the year to 2025-07-01)."""
    return _filtered(spark, folder)


def total_complaints(spark: SparkSession, folder: str) -> DataFrame:
    """Headline count of filtered requests."""
    return dashboard.total_complaints(_filtered(spark, folder))


def top_complaint_type(spark: SparkSession, folder: str) -> DataFrame:
    """The most common complaint type among filtered requests."""
    return dashboard.top_complaint_type(_filtered(spark, folder))


def top_complaint_types(spark: SparkSession, folder: str) -> DataFrame:
    """The 15 most common complaint types among filtered requests."""
    return dashboard.top_complaint_types(_filtered(spark, folder))


def top_agencies(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 agencies with the most filtered requests."""
    return dashboard.top_agencies(_filtered(spark, folder))


def agency_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each top-10 agency's share of the top-10 total, as the pie chart shows it."""
    return dashboard.agency_share(_filtered(spark, folder))


def borough_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Filtered requests per borough, largest first."""
    return dashboard.borough_counts(_filtered(spark, folder))


def top_zips_labeled(spark: SparkSession, folder: str) -> DataFrame:
    """The 15 busiest zips, each labeled with its most common borough."""
    return dashboard.top_zips_labeled(_filtered(spark, folder))


def zip_primary_borough(spark: SparkSession, folder: str) -> DataFrame:
    """Every zip's most common borough, with its count, the zip total and the number of boroughs."""
    return dashboard.zip_primary_borough(_filtered(spark, folder))


def zip_detail(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 most common complaint types within zip 10001."""
    return dashboard.zip_detail(_filtered(spark, folder))


def zip_top_types_all(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 most common complaint types of every zip, ranked."""
    return dashboard.zip_top_types_all(_filtered(spark, folder))


def repeat_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Address and type pairs with more than 3 filtered complaints, with distinct days."""
    return dashboard.repeat_addresses(_filtered(spark, folder))


def geo_points(spark: SparkSession, folder: str) -> DataFrame:
    """Up to 10,000 located filtered requests for the map, the same ones on every run."""
    return dashboard.geo_points(_filtered(spark, folder))


def daily_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Filtered requests per creation day and status."""
    return dashboard.daily_status_counts(_filtered(spark, folder))


def geo_density_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Filtered requests per 1/100-degree cell, the data behind the heat map."""
    return dashboard.geo_density_grid(_filtered(spark, folder))


def complaint_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Areas of touching map cells with at least twice the mean number of filtered requests."""
    return _hotspots(geo_density_grid(spark, folder))


def monthly_complaint_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per calendar month of creation and complaint type, whole table."""
    return dashboard.monthly_complaint_trend(tables.service_requests(spark, folder))


def dashboard_filter_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total, top type and zip count for every saved dashboard filter."""
    return saved_filters.dashboard_filter_totals(
        tables.service_requests(spark, folder), tables.dashboard_filters(spark, folder)
    )


def zip_detail_by_filter(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 most common complaint types of each saved filter's zip, ranked."""
    return saved_filters.zip_detail_by_filter(
        tables.service_requests(spark, folder), tables.dashboard_filters(spark, folder)
    )


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of every dashboard panel for every saved filter, as one table."""
    return dashboard_table(tables.service_requests(spark, folder), tables.dashboard_filters(spark, folder))


# reports ---------------------------------------------------------------------


def total_records(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the loaded table."""
    return reports.total_records(tables.service_requests(spark, folder))


def partition_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per stored year and month."""
    return reports.partition_counts(tables.service_requests(spark, folder))


def month_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Any 10 rows of the 2025-02 partition."""
    return reports.month_sample(tables.service_requests(spark, folder))


def month_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the 2025-02 partition."""
    return reports.month_count(tables.service_requests(spark, folder))


def year_top_complaint_types(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 most common complaint types of 2025."""
    return reports.year_top_complaint_types(tables.service_requests(spark, folder))


def year_borough_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per borough in 2025."""
    return reports.year_borough_counts(tables.service_requests(spark, folder))


def year_top_zips(spark: SparkSession, folder: str) -> DataFrame:
    """The 15 busiest zips of 2025."""
    return reports.year_top_zips(tables.service_requests(spark, folder))


def year_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per status in 2025."""
    return reports.year_status_counts(tables.service_requests(spark, folder))


def year_repeat_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Address and type pairs with more than 5 complaints in 2025, with distinct timestamps."""
    return reports.year_repeat_addresses(tables.service_requests(spark, folder))


def recent_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The recent-requests view (last calendar year onward), registered under its name."""
    return reports.register_recent_requests(spark, tables.service_requests(spark, folder))


def agency_resolution_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and median hours to close a request, per agency and complaint type."""
    return reports.agency_resolution_hours(tables.service_requests(spark, folder))


def open_backlog_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Requests opened, closed and left open per agency and month, with the oldest open one."""
    return history.open_backlog_trend(tables.service_requests(spark, folder))


def request_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Periods of one status of every request, over successive fetches."""
    return history.request_status_history(tables.raw_records(spark, folder))


def list_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Stored partitions with their folder paths and row counts."""
    return reports.list_partitions(tables.service_requests(spark, folder))


# duplicates and quality ------------------------------------------------------


def high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    """Resume point of the loaded table: latest creation time and greatest key there."""
    return _high_water_mark(tables.service_requests(spark, folder))


def dedupe_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """One row per request key, the newest version."""
    return dedupe.newest_per_key(tables.service_requests(spark, folder), columns=REQUEST_COLUMNS)


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys on more than one row, with their row counts."""
    return dedupe.duplicate_keys(tables.service_requests(spark, folder))


def distinct_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The table without exactly repeated rows."""
    return dedupe.distinct_rows(tables.service_requests(spark, folder))


def conflicting_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Keys loaded in differing versions, with versions, copies, statuses and latest update."""
    return dedupe.conflicting_versions(tables.service_requests(spark, folder))


def json_records_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Fetched records as the 24 data fields in text."""
    return json_records(tables.raw_records(spark, folder))


def normalize_records(spark: SparkSession, folder: str) -> DataFrame:
    """Fetched records typed, undated ones left out."""
    return _normalize(tables.raw_records(spark, folder))


def rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Fetched records without a usable creation date, filed by run and read back."""
    path = f"{new_workspace(spark, 'rejected')}/rejects"
    rejected = _rejected(tables.raw_records(spark, folder))
    rejected.hint("rebalance", "run_id").write.partitionBy("run_id").parquet(path)
    return spark.read.schema(rejected.schema).parquet(path).select(*rejected.columns)


def quality_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The four quality counters over all fetched records, future dates judged at 2026-01-15."""
    typed = typed_records(tables.raw_records(spark, folder), keep=[])
    return quality.quality_counts(typed, ntz(QUALITY_AS_OF))


def quality_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """The four quality counters per fetching run."""
    return runs.quality_by_run(tables.raw_records(spark, folder), tables.run_requests(spark, folder))


def quality_violations(spark: SparkSession, folder: str) -> DataFrame:
    """One row per fetched record and quality rule it breaks."""
    return runs.quality_violations(tables.raw_records(spark, folder), tables.run_requests(spark, folder))


# runs and fetched records ----------------------------------------------------


def resolve_run_parameters(spark: SparkSession, folder: str) -> DataFrame:
    """Effective parameters of every run request."""
    return runs.resolve_run_parameters(tables.run_requests(spark, folder))


def fetch_repeats_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Exact repeats, repeated page positions and distinct keys per run."""
    return runs.fetch_repeats_by_run(tables.raw_records(spark, folder))


def location_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per run and JSON kind of the location field."""
    return runs.location_shapes(tables.raw_records(spark, folder))


def late_rows_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per run created at or before the previous run, with the largest delay."""
    return runs.late_rows_by_run(tables.raw_records(spark, folder), tables.run_requests(spark, folder))


def unloaded_records_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Open, dated fetched requests missing from the loaded table."""
    return runs.unloaded_records_audit(
        tables.raw_records(spark, folder), tables.service_requests(spark, folder), tables.run_requests(spark, folder)
    )


# ingest windows ----------------------------------------------------------------


def initial_window(spark: SparkSession, folder: str) -> DataFrame:
    """Open fetched requests created from 2024-07-01 on (first-load window, no upper bound)."""
    start = lookback_start(WINDOW_RUN_TIME, 365)
    return _initial_window(_normalize(tables.raw_records(spark, folder)), start)


def incremental_window(spark: SparkSession, folder: str) -> DataFrame:
    """Open fetched requests in the incremental window with the one-second skip."""
    return _incremental_window(_normalize(tables.raw_records(spark, folder)), WINDOW_CURSOR, WINDOW_RUN_TIME)


def capped_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The 10,000 oldest open requests after an exact cursor, one per key."""
    typed = _normalize(tables.raw_records(spark, folder))
    columns = typed.columns
    return _capped(typed, WINDOW_CURSOR, "0", WINDOW_RUN_TIME, 10_000).select(*columns)


def new_rows_only(spark: SparkSession, folder: str) -> DataFrame:
    """Fetched requests whose key the loaded table lacks."""
    typed = _normalize(tables.raw_records(spark, folder)).where(F.col("unique_key").isNotNull())
    return _new_rows_only(typed, tables.service_requests(spark, folder)).select(*typed.columns)


def zip_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Borough and status counts of the busiest repeat zip, through ad-hoc SQL with a bound zip."""
    return _zip_breakdown(spark, folder)


def union_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Fetched records of early and late runs typed separately, the late ones
    without `bbl`, concatenated by column name and conformed to the table's
    columns."""
    typed = _normalize(tables.raw_records(spark, folder))
    early = typed.where(F.col("run_id") < F.lit(20250701000000))
    late = typed.where(F.col("run_id") >= F.lit(20250701000000)).drop("bbl")
    return conform(_union_batches(early, late), keep=["run_id"])


# jobs that write ---------------------------------------------------------------


def _fresh_lake(spark: SparkSession, label: str) -> RequestLake:
    return RequestLake(spark, new_workspace(spark, label))


def initial_load(spark: SparkSession, folder: str) -> DataFrame:
    """All fetched records as one initial run at the fixed load time; the written table, read through the catalog."""
    lake = _fresh_lake(spark, "initial-load")
    spec = RunSpec(run_id=int(LOAD_RUN_TIME.strftime("%Y%m%d%H%M%S")), run_time=LOAD_RUN_TIME, force=True)
    Ingest(spark, lake).run(tables.raw_records(spark, folder), spec, cursor=None)
    lake.register("service_desk", f"loaded_{lake.root.rsplit('-', 1)[-1]}")
    return lake.read()


def drain_capped_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Capped runs at one run time until one loads nothing; one row per iteration."""
    lake = _fresh_lake(spark, "drain")
    spec = RunSpec(run_id=int(LOAD_RUN_TIME.strftime("%Y%m%d%H%M%S")), run_time=LOAD_RUN_TIME)
    outcomes = Ingest(spark, lake).drain(tables.raw_records(spark, folder), spec)
    rows = [
        (o.extra["iteration"], o.written, o.cursor.ts if o.cursor else None, o.cursor.key if o.cursor else None)
        for o in outcomes
    ]
    return spark.createDataFrame(
        rows, "iteration int, written bigint, cursor_ts timestamp_ntz, cursor_key string"
    )


def ingest_run_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Every requested run replayed in order; the ledger, one row per run."""
    lake = _fresh_lake(spark, "replay")
    ledger = replay_runs(spark, lake, tables.raw_records(spark, folder), tables.run_requests(spark, folder))
    return ledger.select(*LEDGER_COLUMNS)


def raw_archive_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every fetched record by run date and run, and read the archive back."""
    path = f"{new_workspace(spark, 'archive')}/archive"
    raw = tables.raw_records(spark, folder)
    clock = runs.resolve_run_parameters(tables.run_requests(spark, folder)).select("run_id", "run_date")
    filed = raw.join(clock, "run_id", "left").select(
        "record", F.coalesce("run_date", F.to_date("fetched_at")).alias("run_date"), "run_id"
    )
    write_archive(filed, path)
    return read_archive(spark, path)


def partitioned_write_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Typed records written as the month-partitioned table and read back."""
    path = f"{new_workspace(spark, 'roundtrip')}/table"
    typed = _normalize(tables.raw_records(spark, folder)).select(*REQUEST_COLUMNS)
    write_partitioned(typed, path)
    return read_partitioned(spark, path)


def cleaned_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The request table with standardized spellings, zips, boroughs and coordinates, written by month and read back."""
    path = f"{new_workspace(spark, 'cleaned')}/table"
    write_partitioned(_cleaned(tables.service_requests(spark, folder)), path)
    return read_partitioned(spark, path)


# streams -------------------------------------------------------------------------


def _file_or_folder(folder: str) -> str:
    """The fetched records as a pattern, which a stream reads both as one file and as a folder of parts."""
    return tables.table_path(folder, "raw_records")[:-1] + "[t]"


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the fetched records into a fresh lake until none are new; the table."""
    workspace = new_workspace(spark, "stream-ingest")
    lake = RequestLake(spark, f"{workspace}/lake")
    source = raw_record_stream(spark, _file_or_folder(folder))
    return streaming_ingest(spark, lake, source, f"{workspace}/checkpoint")


def stream_run_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counters per run, kept over a stream of the fetched records."""
    workspace = new_workspace(spark, "stream-quality")
    source = raw_record_stream(spark, _file_or_folder(folder))
    return streaming_quality(
        spark, source, tables.run_requests(spark, folder), f"{workspace}/checkpoint", f"{workspace}/result"
    )


def live_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per borough and status, each in its newest version, kept over a stream of the fetched records."""
    workspace = new_workspace(spark, "live-status")
    source = raw_record_stream(spark, _file_or_folder(folder))
    return _live_status_counts(spark, source, f"{workspace}/checkpoint", f"{workspace}/counts")
