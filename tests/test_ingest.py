"""Ingest invariants on hand-built fetched records."""

from __future__ import annotations

import datetime as dt
import random

import pytest


from civicdesk.operators.normalize import normalize_records
from civicdesk.plans.replay import replay_runs
from civicdesk.schema import RUN_REQUESTS_SCHEMA
from civicdesk.session import new_workspace
from civicdesk.sources.lake import RequestLake
from tests.builders import open_request, raw

RUN_TIME = dt.datetime(2025, 3, 31, 23, 59, 59)


def lake_for(spark, label="ingest"):
    return RequestLake(spark, new_workspace(spark, label))


def keys(df):
    return sorted(r.unique_key for r in df.select("unique_key").collect())


def day_records(n, start=dt.datetime(2025, 3, 1, 8, 0, 0), prefix="k"):
    return [
        open_request(f"{prefix}{i:03d}", (start + dt.timedelta(hours=i)).strftime("%Y-%m-%dT%H:%M:%S.000"))
        for i in range(n)
    ]


def _schedule(spark):
    runs = [
        (1, dt.datetime(2025, 3, 1, 6), True, 3, 30, None),
        (2, dt.datetime(2025, 3, 2, 6), None, None, None, None),
        (3, dt.datetime(2025, 3, 3, 6), None, None, None, None),
        (4, dt.datetime(2025, 3, 4, 6), None, 2, None, None),
        (5, dt.datetime(2025, 3, 5, 6), None, None, None, "2025-13-01"),
        (6, dt.datetime(2025, 3, 6, 6), True, None, 730, None),
        (7, dt.datetime(2025, 3, 7, 6), None, None, None, None),
        (8, dt.datetime(2025, 3, 7, 18), None, None, None, ""),
        (9, dt.datetime(2025, 3, 9, 6), None, None, None, "2025-03-08"),
    ]
    table = spark.createDataFrame(runs, RUN_REQUESTS_SCHEMA)
    frames = []

    def fetched(run_id, at, records):
        frames.append(raw(spark, records, run_id=run_id, fetched_at=at))

    base = dt.datetime(2025, 2, 20, 9, 0, 0)
    older = day_records(4, start=dt.datetime(2024, 5, 1, 9), prefix="old")
    fetched(1, dt.datetime(2025, 3, 1, 6, 1), day_records(6, start=base, prefix="a") + older[:1])
    fetched(2, dt.datetime(2025, 3, 2, 6, 1), day_records(3, start=dt.datetime(2025, 3, 1, 7), prefix="b"))
    fetched(3, dt.datetime(2025, 3, 3, 6, 1), day_records(4, start=dt.datetime(2025, 3, 2, 7), prefix="c") + day_records(2, start=base, prefix="a"))
    fetched(4, dt.datetime(2025, 3, 4, 6, 1), day_records(5, start=dt.datetime(2025, 3, 3, 7), prefix="d"))
    fetched(5, dt.datetime(2025, 3, 5, 6, 1), day_records(2, start=dt.datetime(2025, 3, 4, 7), prefix="e"))
    fetched(6, dt.datetime(2025, 3, 6, 6, 1), older + day_records(6, start=base, prefix="a"))
    # Run 7 brings a new version of an already loaded key with another status.
    fetched(7, dt.datetime(2025, 3, 7, 6, 1), day_records(2, start=dt.datetime(2025, 3, 6, 7), prefix="f") + [open_request("d004", "2025-03-03T11:00:00.000", status="In Progress")])
    fetched(8, dt.datetime(2025, 3, 7, 18, 1), day_records(1, start=dt.datetime(2025, 3, 7, 9), prefix="g"))
    fetched(9, dt.datetime(2025, 3, 9, 6, 1), day_records(2, start=dt.datetime(2025, 3, 8, 7), prefix="h"))
    records = frames[0]
    for frame in frames[1:]:
        records = records.unionByName(frame)
    return table, records


@pytest.fixture(scope="module")
def undisturbed(spark):
    runs, records = _schedule(spark)
    lake = lake_for(spark, "replay-unstopped")
    return sorted(map(tuple, replay_runs(spark, lake, records, runs).collect())), sorted(map(tuple, lake.read().collect()))


@pytest.mark.parametrize(("call", "appended"), [(1, 1), (2, None), (2, 1), (3, None)])
def test_replay_stopped_while_appending_ends_alike(spark, monkeypatch, undisturbed, call, appended):
    """The first append is that of a single run, the second that of a group, the third that of a capped run."""
    runs, records = _schedule(spark)
    lake = lake_for(spark, "replay-stopped")
    append, calls = lake.append, []

    def stop(rows):
        calls.append(rows)
        if len(calls) == call:
            append(rows if appended is None else rows.limit(appended))
            raise KeyboardInterrupt
        append(rows)

    monkeypatch.setattr(lake, "append", stop)
    with pytest.raises(KeyboardInterrupt):
        replay_runs(spark, lake, records, runs)
    resumed = replay_runs(spark, RequestLake(spark, lake.root), records, runs)
    assert (sorted(map(tuple, resumed.collect())), sorted(map(tuple, lake.read().collect()))) == undisturbed


def test_replay_over_odd_rows_keeps_one_row_per_key(spark):
    from civicdesk.sources import tables
    from tests.conftest import folder

    path = folder("odd")
    runs = tables.run_requests(spark, path)
    lake = lake_for(spark, "replay-odd")
    ledger = replay_runs(spark, lake, tables.raw_records(spark, path), runs).collect()
    table = lake.read()
    assert len(ledger) == runs.count() == len({row.run_id for row in ledger})
    assert {row.mode for row in ledger} <= {"initial", "incremental", "failed"}
    assert sum(row.written for row in ledger) == table.count() == table.select("unique_key").distinct().count()
    assert table.where("unique_key IS NULL OR created_date IS NULL").count() == 0
    assert table.where("status NOT IN ('Open', 'In Progress')").count() == 0
    failed = [row for row in ledger if row.mode == "failed"]
    assert failed and all(row.written == 0 and row.fetched == 0 for row in failed)
