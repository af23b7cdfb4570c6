"""Lenient typing of fetched text and the JSON record scan."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from civicdesk.functions import parsing
from civicdesk.functions.parsing import lenient_date, lenient_double, lenient_timestamp, record_member_kind
from civicdesk.operators.normalize import normalize_records, rejected_rows, typed_records
from civicdesk.sources.json_records import json_records
from tests.builders import raw


def _one_column(spark, values, expression):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [row[0] for row in df.select(expression(F.col("t"))).collect()]


def test_timestamps_accept_only_real_dates_of_the_source_shapes(spark):
    values = [
        "2025-02-21T10:30:45.000",
        "2025-02-21 10:30:45",
        "2025-02-21",
        "2025-02-21T10:30:45.1234",
        "2025-02-30",
        "2025-02-21T24:00:00",
        "2025-2-21",
        "2025-02-21T10:30",
        " 2025-02-21",
        "2025-02-21Z",
        "not-a-date",
        "N/A",
        "",
        "0000-00-00T00:00:00",
        None,
    ]
    got = _one_column(spark, values, lenient_timestamp)
    assert got[:4] == [
        dt.datetime(2025, 2, 21, 10, 30, 45),
        dt.datetime(2025, 2, 21, 10, 30, 45),
        dt.datetime(2025, 2, 21),
        dt.datetime(2025, 2, 21, 10, 30, 45, 123400),
    ]
    assert got[4:] == [None] * (len(values) - 4)


def test_coordinates_are_finite_decimals_only(spark):
    values = ["40.75", "-73.99", "+41", ".5", "1e2", "NaN", "N/A", "", "1d", "1e999", "40.7 ", None]
    got = _one_column(spark, values, lenient_double)
    assert got == [40.75, -73.99, 41.0, 0.5, 100.0, None, None, None, None, None, None, None]


def test_pinned_dates_are_exactly_ten_characters(spark):
    values = ["2025-01-31", "2025-13-01", " 2025-01-31", "2025-1-31", "2025-02-29", "2024-02-29", None]
    got = _one_column(spark, values, lenient_date)
    assert got == [dt.date(2025, 1, 31), None, None, None, None, dt.date(2024, 2, 29), None]


def test_json_scan_matches_exact_names_and_keeps_text(spark):
    # Made-up records for the test, including malformed ones.
    records = [
        {"unique_key": 7, "Status": "x", "status": "Open", "location": {"type": "Point", "coordinates": [-73.9, 40.7]}},
        {"unique_key": "8", "incident_address": "1  MAIN ST ", "latitude": "NaN", "extra_field": "y" * 5000},
        '[{"unique_key": "9"}]',
        "junk",
        {"location": None, "unique_key": None, "city": "Düsseldorf Nord"},
    ]
    rows = json_records(raw(spark, records)).collect()
    assert rows[0].unique_key == "7" and rows[0].status == "Open"
    assert json.loads(rows[0].location) == {"type": "Point", "coordinates": [-73.9, 40.7]}
    assert rows[1].incident_address == "1  MAIN ST " and rows[1].latitude == "NaN"
    assert all(getattr(rows[2], name) is None for name in ("unique_key", "status", "location"))
    assert all(getattr(rows[3], name) is None for name in ("unique_key", "status", "location"))
    assert rows[4].location is None and rows[4].unique_key is None and rows[4].city == "Düsseldorf Nord"


def test_location_kinds(spark):
    records = [
        {"location": {"a": 1}},
        {"location": [1, 2]},
        {"location": "40.7,-73.9"},
        {"location": 4.5},
        {"location": True},
        {"location": None},
        {"unique_key": "1"},
        "[1, 2]",
    ]
    kinds = [row[0] for row in raw(spark, records).select(record_member_kind("record", "location")).collect()]
    assert kinds == ["object", "array", "string", "number", "boolean", "null", "absent", "absent"]


def test_normalize_and_reject_partition_every_record_once(spark):
    # Made-up records for the test; some carry unusable creation dates on purpose.
    records = [
        {"unique_key": "1", "created_date": "2025-02-03T04:05:06.000", "latitude": "40.7"},
        {"unique_key": "2", "created_date": "not-a-date"},
        {"unique_key": "3"},
        {"unique_key": "4", "created_date": ""},
        {"created_date": "2025-12-01 00:00:00"},
    ]
    batch = raw(spark, records)
    kept = normalize_records(batch).collect()
    rejected = rejected_rows(batch).collect()
    assert sorted(r.unique_key or "-" for r in kept) == ["-", "1"]
    assert sorted(r.unique_key for r in rejected) == ["2", "3", "4"]
    assert {r.unique_key: r.created_text for r in rejected} == {"2": "not-a-date", "3": None, "4": ""}
    first = [r for r in kept if r.unique_key == "1"][0]
    assert (first.year, first.month, first.latitude) == ("2025", "02", 40.7)
    assert typed_records(batch).count() == 5


def test_a_trailing_line_break_is_not_accepted(spark):
    row = spark.createDataFrame([("2025-02-21\n", "40.7\n")], "t string, d string").select(
        parsing.lenient_timestamp("t"), parsing.lenient_double("d"), parsing.lenient_date("t")
    )
    assert tuple(row.first()) == (None, None, None)
