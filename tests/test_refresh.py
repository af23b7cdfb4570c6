"""The refresh of loaded requests, and the reporting catalog over the result."""

from __future__ import annotations

import datetime as dt

from civicdesk.plans.catalog import describe_catalog, set_up_catalog
from civicdesk.plans.refresh import refresh_requests
from civicdesk.session import new_workspace
from civicdesk.sources.lake import RequestLake, add_partition
from tests.builders import open_request, raw, requests

MARCH, UPDATE = dt.datetime(2025, 3, 5), "2025-04-0{}T00:00:00.000"


def row(key, created=MARCH, updated=None, **extra):
    return {"unique_key": key, "created_date": created, "resolution_action_updated_date": updated, "status": "Open", **extra}


def test_newer_versions_replace_loaded_rows(spark):
    lake = RequestLake(spark, new_workspace(spark, "refresh"))
    old = dt.datetime(2025, 3, 20)
    # Made-up rows: repeats, versions, null keys, and a request whose month changes.
    loaded = [row("moved"), row("moved"), row("same", updated=old), row("newer", updated=old), row(None), row(None), row("february", dt.datetime(2025, 2, 1)), row("misnamed", month="3")]
    lake.append(requests(spark, loaded))
    fetched = [
        open_request("moved", "2025-01-05T00:00:00.000", status="Closed", resolution_action_updated_date=UPDATE.format(1)),
        open_request("same", "2025-03-05T00:00:00.000", status="Closed", resolution_action_updated_date="2025-03-20T00:00:00.000"),
        open_request("newer", "2025-03-05T00:00:00.000", status="first", resolution_action_updated_date=UPDATE.format(2)),
        open_request("newer", "2025-03-05T00:00:00.000", status="last", resolution_action_updated_date=UPDATE.format(2)),
        open_request("misnamed", "2025-03-05T00:00:00.000", resolution_action_updated_date=UPDATE.format(1)),
        open_request("new", "2025-04-05T00:00:00.000"),
        open_request("closed", "2025-04-05T00:00:00.000", status="Closed"),
    ]
    changes = sorted((r.action, r.unique_key, r.status, r.month) for r in refresh_requests(lake, raw(spark, fetched)).collect())
    written = [("insert", "new", "Open", "04"), ("update", "misnamed", "Open", "03"), ("update", "moved", "Closed", "01"), ("update", "newer", "last", "03")]
    assert changes == written
    expected = sorted([(key, status, month) for _, key, status, month in written] + [("same", "Open", "03"), ("february", "Open", "02")] + [(None, "Open", "03")] * 2, key=str)

    def rows(own):
        return sorted(((r.unique_key, r.status, r.month) for r in own.read().collect()), key=str)

    assert rows(lake) == rows(RequestLake(spark, lake.root)) == expected
    assert refresh_requests(lake, raw(spark, fetched)).count() == 0 and lake.versions().count() == 1
    # Later loads reach months that were written anew and months that were not.
    RequestLake(spark, lake.root).append(requests(spark, [row("a"), row("b", dt.datetime(2025, 2, 2)), row("c", dt.datetime(2025, 7, 2))]))
    assert rows(lake) == sorted([*expected, ("a", "Open", "03"), ("b", "Open", "02"), ("c", "Open", "07")], key=str)


def test_a_registered_table_follows_a_refresh(spark):
    lake = RequestLake(spark, new_workspace(spark, "registered"))
    lake.append(requests(spark, [row("a"), row("b", dt.datetime(2025, 2, 1))]))
    name = lake.register("refresh_test", f"t{lake.root.rsplit('-', 1)[-1]}")
    refresh_requests(lake, raw(spark, [open_request("a", "2025-05-05T00:00:00.000", resolution_action_updated_date=UPDATE.format(1))]))
    found = sorted((r.unique_key, r.month) for r in spark.table(name).collect())
    assert found == [("a", "05"), ("b", "02")]


def test_the_view_lasts_and_shows_later_partitions(spark):
    lake = RequestLake(spark, new_workspace(spark, "catalog"))
    database = f"catalog_{lake.root.rsplit('-', 1)[-1]}"
    lake.append(requests(spark, [row("a"), row("a"), row("old", dt.datetime(2023, 2, 1))]))
    for _ in range(2):
        set_up_catalog(spark, database, lake.table_path)
        found = [tuple(r) for r in describe_catalog(spark.newSession(), database).collect()]
        assert found == [("service_requests", "table", 26, 3, dt.datetime(2023, 2, 1), MARCH), ("recent_requests", "view", 12, 2, MARCH, MARCH)]
    lake.append(requests(spark, [row("later", dt.datetime(2025, 6, 1))]))
    view = spark.newSession().table(f"{database}.recent_requests")
    assert view.count() == 2
    add_partition(spark, f"{database}.service_requests", 2025, 6)
    assert [r.unique_key for r in spark.newSession().table(f"{database}.recent_requests").collect()] == ["later", "a", "a"]
