"""Physical plans: pushdown, pruning, bounded top-k and no Python in the hot path."""

from __future__ import annotations

import datetime as dt

import pytest

from civicdesk import jobs
from civicdesk.functions.filters import DashboardFilter
from civicdesk.operators.normalize import rejected_rows
from civicdesk.plans import dashboard
from civicdesk.session import new_workspace
from civicdesk.sources import tables
from civicdesk.sources.lake import read_partitioned, write_partitioned
from tests.builders import requests
from tests.conftest import folder

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

READ_ONLY_JOBS = [
    "filtered_requests", "total_complaints", "top_complaint_types", "top_agencies", "agency_share",
    "borough_counts", "top_zips_labeled", "zip_primary_borough", "zip_detail", "zip_top_types_all",
    "repeat_addresses", "geo_points", "daily_status_counts", "geo_density_grid", "monthly_complaint_trend",
    "dashboard_filter_totals", "json_records_scan", "normalize_records", "rejected_rows", "quality_counts",
    "quality_by_run", "quality_violations", "location_shapes", "late_rows_by_run", "unloaded_records_audit",
    "fetch_repeats_by_run", "dedupe_by_key", "conflicting_versions", "capped_batch", "new_rows_only",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_operators(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, folder("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_dashboard_filter_reaches_the_scan_and_columns_are_pruned(spark):
    text = formatted(jobs.total_complaints(spark, folder("sf0.001")))
    assert "PushedFilters" in text and "In(borough" in text and "In(status" in text
    read_schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "complaint_type" not in read_schema and "created_date" in read_schema


def test_top_k_is_bounded(spark):
    text = formatted(jobs.top_complaint_types(spark, folder("sf0.001")))
    assert "TakeOrderedAndProject" in text and "Sort " not in text.split("TakeOrderedAndProject")[0]


def test_date_range_prunes_month_partitions(spark):
    path = f"{new_workspace(spark, 'prune')}/table"
    rows = [{"unique_key": str(m), "created_date": dt.datetime(2025, m, 3), "borough": "BRONX", "status": "Open"} for m in range(1, 13)]
    write_partitioned(requests(spark, rows), path)
    flt = DashboardFilter(date_from=dt.date(2025, 3, 1), date_to=dt.date(2025, 4, 30))
    filtered = dashboard.filtered_requests(read_partitioned(spark, path), flt, prune_partitions=True)
    partition_filters = [line for line in formatted(filtered).splitlines() if "PartitionFilters" in line][0]
    assert "month" in partition_filters and "year" in partition_filters
    assert sorted(r.unique_key for r in filtered.collect()) == ["3", "4"]


def test_partition_predicate_handles_unpadded_months(spark):
    rows = requests(
        spark,
        [
            {"unique_key": "a", "created_date": dt.datetime(2025, 2, 3), "month": "2", "borough": "BRONX", "status": "Open"},
            {"unique_key": "b", "created_date": dt.datetime(2025, 2, 4), "borough": "BRONX", "status": "Open"},
        ],
    )
    flt = DashboardFilter(date_from=dt.date(2025, 1, 1), date_to=dt.date(2025, 6, 30))
    assert dashboard.filtered_requests(rows, flt, prune_partitions=True).count() == 2


def test_saved_filters_join_on_a_compact_cube(spark):
    text = formatted(jobs.dashboard_filter_totals(spark, folder("sf0.001")))
    assert "BroadcastNestedLoopJoin" in text or "BroadcastHashJoin" in text
    assert "CartesianProduct" not in text


@pytest.mark.parametrize("name", ["normalize_records", "json_records_scan", "initial_window"])
def test_each_record_is_parsed_once(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, folder("sf0.001")))
    assert plan.count("from_json(") == 1


def test_rejected_rows_are_parsed_once_before_they_are_stored(spark):
    plan = plan_of(rejected_rows(tables.raw_records(spark, folder("sf0.001"))))
    assert plan.count("from_json(") == 1
    assert not any(node in plan for node in PYTHON_NODES)
