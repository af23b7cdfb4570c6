"""Status periods on hand-built sightings, and over the whole test tables."""

from __future__ import annotations

import collections
import datetime as dt

import pytest

from civicdesk import jobs
from civicdesk.operators.normalize import normalize_records
from civicdesk.plans.history import request_status_history
from civicdesk.sources import tables
from tests.builders import open_request, raw
from tests.conftest import folder


def test_a_returning_status_starts_a_new_period(spark):
    days = [dt.datetime(2025, 3, day) for day in range(1, 7)]
    # A made-up request, fetched once a day.
    statuses = ["Open", "Open", None, None, "Open", "Closed"]
    fetched = raw(spark, [])
    for day, status in zip(days, statuses):
        fetched = fetched.union(raw(spark, [open_request("a", "2025-02-01", status=status)], fetched_at=day))
    found = [tuple(row) for row in request_status_history(fetched).orderBy("period").collect()]
    assert found == [
        ("a", 1, "Open", days[0], days[1], days[2], 2),
        ("a", 2, None, days[2], days[3], days[4], 2),
        ("a", 3, "Open", days[4], days[4], days[5], 1),
        ("a", 4, "Closed", days[5], days[5], None, 1),
    ]


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_periods_match_a_plain_walk_through_the_sightings(spark, where):
    keep = ["fetched_at", "run_id", "page_offset", "record_no"]
    typed = normalize_records(tables.raw_records(spark, folder(where)), keep=keep).where("unique_key is not null")
    seen = collections.defaultdict(list)
    for row in typed.select("unique_key", *keep, "status").collect():
        seen[row.unique_key].append((*row[1:5], row.status is not None, row.status or ""))
    expected = []
    for key, sightings in seen.items():
        periods = []
        for at, *_, known, status in sorted(sightings):
            if not periods or periods[-1][0] != (known, status):
                periods.append([(known, status), at, at, 0])
            periods[-1][2], periods[-1][3] = at, periods[-1][3] + 1
        for number, ((known, status), first, last, count) in enumerate(periods, 1):
            following = periods[number][1] if number < len(periods) else None
            expected.append((key, number, status if known else None, first, last, following, count))
    found = [tuple(row) for row in jobs.request_status_history(spark, folder(where)).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
