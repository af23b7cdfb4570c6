"""Dashboard and report semantics on hand-built rows."""

from __future__ import annotations

import datetime as dt

from civicdesk.functions.clock import ntz
from civicdesk.functions.filters import DashboardFilter
from civicdesk.operators.normalize import typed_records
from civicdesk.operators.quality import quality_counts
from civicdesk.plans import dashboard, reports
from tests.builders import raw, requests

DAY = dt.datetime(2025, 3, 10)


def test_range_ends_at_midnight_unless_whole_end_day(spark):
    rows = requests(
        spark,
        [
            {"unique_key": "a", "created_date": dt.datetime(2025, 3, 10, 0, 0, 0), "borough": "BRONX", "status": "Open"},
            {"unique_key": "b", "created_date": dt.datetime(2025, 3, 10, 0, 0, 1), "borough": "BRONX", "status": "Open"},
        ],
    )
    midnight = DashboardFilter(date_from=dt.date(2025, 3, 1), date_to=dt.date(2025, 3, 10))
    whole = DashboardFilter(date_from=dt.date(2025, 3, 1), date_to=dt.date(2025, 3, 10), whole_end_day=True)
    assert [r.unique_key for r in dashboard.filtered_requests(rows, midnight).collect()] == ["a"]
    assert sorted(r.unique_key for r in dashboard.filtered_requests(rows, whole).collect()) == ["a", "b"]


def test_empty_filter_keeps_every_row(spark):
    rows = requests(
        spark,
        [
            {"unique_key": "a", "created_date": DAY, "borough": None, "status": None},
            {"unique_key": "b", "created_date": DAY, "borough": "Unspecified", "status": "Closed"},
        ],
    )
    empty = DashboardFilter(boroughs=(), statuses=())
    assert dashboard.filtered_requests(rows, empty).count() == 2
    half_range = DashboardFilter(boroughs=(), statuses=(), date_from=dt.date(2030, 1, 1))
    assert dashboard.filtered_requests(rows, half_range).count() == 2
    assert dashboard.filtered_requests(rows, DashboardFilter()).count() == 0


def test_zip_is_a_value_not_query_text(spark):
    rows = requests(spark, [{"unique_key": "a", "created_date": DAY, "incident_zip": "10001", "complaint_type": "Noise"}])
    assert dashboard.zip_detail(rows, "' OR '1'='1").count() == 0
    assert dashboard.zip_detail(rows, "").count() == 0
    assert dashboard.zip_detail(rows, None).count() == 0
    assert [tuple(r) for r in dashboard.zip_detail(rows, "10001").collect()] == [("Noise", 1)]


def test_ties_pick_the_first_borough_and_reports_count_null_boroughs(spark):
    rows = []
    for borough, n in (("BRONX", 2), ("QUEENS", 2), (None, 3)):
        rows += [{"unique_key": f"{borough}{i}", "created_date": DAY, "incident_zip": "10451", "borough": borough} for i in range(n)]
    table = requests(spark, rows)
    labeled = dashboard.top_zips_labeled(table).collect()
    assert [tuple(r) for r in labeled] == [("10451", 4, "BRONX", "10451 (BRONX)")]
    assert [tuple(r) for r in reports.year_top_zips(table).collect()] == [("10451", 7)]


def test_repeat_addresses_count_days_and_timestamps(spark):
    rows = []
    for size in (3, 4, 5, 6):
        rows += [
            {
                "unique_key": f"{size}-{i}",
                "created_date": DAY + dt.timedelta(hours=i),
                "incident_address": f"{size} MAIN STREET",
                "complaint_type": "Noise",
            }
            for i in range(size)
        ]
    table = requests(spark, rows)
    daily = {r.incident_address: (r.complaint_count, r.days_with_complaints) for r in dashboard.repeat_addresses(table).collect()}
    assert daily == {"4 MAIN STREET": (4, 1), "5 MAIN STREET": (5, 1), "6 MAIN STREET": (6, 1)}
    yearly = [tuple(r) for r in reports.year_repeat_addresses(table).collect()]
    assert yearly == [("6 MAIN STREET", "Noise", 6, 6)]


def test_latitude_band_flags_only_outside_values(spark):
    # Made-up records for the test; latitudes straddle the band edges.
    records = [{"unique_key": str(i), "created_date": "2025-01-01", "latitude": lat} for i, lat in enumerate(["39.9", "40", "41", "41.1", None, "NaN"])]
    typed = typed_records(raw(spark, records), keep=[])
    counts = quality_counts(typed, ntz(dt.datetime(2026, 1, 15))).first()
    assert counts.invalid_lat_lng == 2 and counts.rows == 6 and counts.future_dates == 0


def test_no_rows(spark):
    table = requests(spark, [])
    assert [tuple(r) for r in dashboard.total_complaints(table).collect()] == [(0,)]
    assert dashboard.top_complaint_type(table).count() == 0
    assert dashboard.borough_counts(table).count() == 0
    typed = typed_records(raw(spark, []), keep=[])
    assert tuple(quality_counts(typed, ntz(dt.datetime(2026, 1, 15))).first()) == (0, 0, 0, 0, 0)
    assert [tuple(r) for r in reports.month_count(table).collect()] == [(0,)]


def test_geo_points_are_repeatable_and_bounded(spark):
    rows = [
        {"unique_key": str(i), "created_date": DAY, "latitude": 40.5 + i / 1000, "longitude": -74.0, "borough": "BRONX"}
        for i in range(50)
    ]
    table = requests(spark, rows)
    first = [tuple(r) for r in dashboard.geo_points(table, n=10).collect()]
    second = [tuple(r) for r in dashboard.geo_points(table, n=10).collect()]
    assert first == second and len(first) == 10


def test_render_with_a_persisted_frame_equals_separate_queries(spark):
    from tests.conftest import folder
    from civicdesk.sources.tables import service_requests

    table = service_requests(spark, folder("sf0.001"))
    shared = dashboard.render_dashboard(table, persist=True)
    separate = dashboard.render_dashboard(table, persist=False)
    for name in shared:
        assert sorted(map(tuple, shared[name].collect())) == sorted(map(tuple, separate[name].collect())), name


def test_saved_filters_give_the_same_rows_shuffled_as_broadcast(spark):
    from civicdesk.plans import saved_filters
    from civicdesk.sources.tables import dashboard_filters, service_requests
    from tests.conftest import folder

    def results():
        table, filters = service_requests(spark, folder("sf0.001")), dashboard_filters(spark, folder("sf0.001"))
        jobs = (saved_filters.dashboard_filter_totals, saved_filters.zip_detail_by_filter)
        return [sorted(map(tuple, job(table, filters).collect())) for job in jobs]

    broadcast = results()
    names = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    try:
        for name in names:
            spark.conf.set(name, -1)
        assert results() == broadcast
    finally:
        for name in names:
            spark.conf.unset(name)


def test_saved_filters_with_odd_ranges(spark):
    from civicdesk.plans.saved_filters import dashboard_filter_totals

    days = [dt.datetime(2025, 1, 31, 23), dt.datetime(2025, 2, 28), dt.datetime(2025, 2, 28, 1)]
    table = requests(spark, [{"unique_key": str(i), "created_date": day} for i, day in enumerate(days)])
    first, last = dt.date(2025, 1, 31), dt.date(2025, 2, 28)
    ranges = [(first, last, None), (first, last, True), (last, first, True), (first, None, True), (dt.date(1, 1, 1), dt.date(9999, 12, 31), False)]
    rows = [(i, [], [], *ends, None) for i, ends in enumerate(ranges)]
    filters = spark.createDataFrame(rows, "filter_id long, boroughs array<string>, statuses array<string>, date_from date, date_to date, whole_end_day boolean, zip string")
    assert [row.total for row in dashboard_filter_totals(table, filters).orderBy("filter_id").collect()] == [2, 3, 0, 3, 3]
