"""Cleaning for reports, and compaction of the table's files."""

from __future__ import annotations

import datetime as dt

from civicdesk.plans.cleaning import cleaned_requests
from civicdesk.plans.compaction import compact_table
from civicdesk.session import new_workspace
from civicdesk.sources.lake import RequestLake
from tests.builders import requests

DAY = dt.datetime(2025, 2, 3)


def test_values_are_standardized_once_and_for_all(spark):
    # Made-up rows: padded, misspelled and missing values.
    rows = [
        {"unique_key": " 1 ", "complaint_type": "Noise", "incident_zip": "11201-1234", "borough": "BROOKLYN", "latitude": 40.0, "longitude": -73.9},
        {"unique_key": "2", "complaint_type": " NOISE ", "incident_zip": " 11201", "borough": "Unspecified", "latitude": 41.1, "longitude": -73.9},
        {"unique_key": "3", "complaint_type": "Street\t \nLight", "incident_zip": "00000-1234", "borough": None, "latitude": 40.5, "longitude": float("nan")},
        {"unique_key": "4", "complaint_type": " N/A ", "incident_zip": "1120١", "borough": "Unspecified", "latitude": 40.5, "longitude": None},
        {"unique_key": "4", "complaint_type": "street light", "incident_zip": "11201", "borough": "　", "month": "2"},
        {"unique_key": None, "complaint_type": "street light", "incident_zip": "11201\n", "borough": "QUEENS"},
        {"unique_key": None, "complaint_type": "street light", "incident_zip": "11201", "borough": "BROOKLYN"},
    ]
    table = requests(spark, [{"created_date": DAY, **row} for row in rows])
    cleaned = cleaned_requests(table)
    shown = ["unique_key", "complaint_type", "incident_zip", "borough", "latitude", "longitude", "month"]
    found = sorted(map(tuple, cleaned.select(*shown).collect()), key=str)
    expected = [
        (" 1 ", "NOISE", "11201", "BROOKLYN", 40.0, -73.9, "02"),
        ("2", "NOISE", "11201", "BROOKLYN", None, None, "02"),
        ("3", "street light", None, None, None, None, "02"),
        ("4", None, None, None, None, None, "02"),
        ("4", "street light", "11201", "BROOKLYN", None, None, "02"),
        (None, "street light", "11201", "QUEENS", None, None, "02"),
        (None, "street light", "11201", "BROOKLYN", None, None, "02"),
    ]
    assert found == sorted(expected, key=str)
    again = cleaned_requests(cleaned)
    assert sorted(map(str, again.collect())) == sorted(map(str, cleaned.collect()))
    assert cleaned_requests(table.where("false")).count() == 0


def test_compaction_moves_rows_merges_files_and_then_rests(spark):
    lake = RequestLake(spark, new_workspace(spark, "compaction"))
    january = dt.datetime(2025, 1, 5)
    # Made-up loads: repeats, null keys, and months written without their zero.
    for month in ("2", "02", "03"):
        lake.append(requests(spark, [{"unique_key": key, "created_date": DAY, "month": month} for key in ("a", "a", None)]))
    lake.append(requests(spark, [{"unique_key": str(i), "created_date": january} for i in range(5)]))
    name = lake.register("compaction_test", f"t{lake.root.rsplit('-', 1)[-1]}")
    before = sorted((str(row.unique_key), row.created_date) for row in lake.read().collect())
    old = lake.read()

    def compacted():
        return sorted(map(tuple, compact_table(RequestLake(spark, lake.root), rows_per_file=4).collect()))

    found = sorted(map(tuple, compact_table(lake, rows_per_file=4).collect()))
    assert [row[:4] for row in found] == [("2025", "01", 5, 0), ("2025", "02", 9, 6)]
    assert found[0][4] <= 2 and found[1][4] <= 3
    assert [(*row[:3], 0, row[4]) for row in found] == compacted() and lake.versions().count() == 1
    for table in (lake.read(), spark.table(name), old):
        assert sorted((str(row.unique_key), row.created_date) for row in table.collect()) == before
    assert {row.month for row in RequestLake(spark, lake.root).read().collect()} == {"01", "02"}
    lake.append(requests(spark, [{"unique_key": "late", "created_date": january}] * 4))
    assert compacted()[0][:4] == ("2025", "01", 9, 0)
    empty = RequestLake(spark, new_workspace(spark, "no-table"))
    assert compact_table(empty).count() == 0
