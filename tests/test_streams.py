"""Streaming loads: stop, restart and drain equal the batch results."""

from __future__ import annotations

import datetime as dt

from civicdesk import jobs
from civicdesk.plans.runs import quality_by_run
from civicdesk.schema import RUN_REQUESTS_SCHEMA
from civicdesk.session import new_workspace
from civicdesk.sources.lake import RequestLake
from civicdesk.streaming.ingest_stream import raw_record_stream, stream_ingest
from civicdesk.streaming.quality_stream import stream_run_quality
from tests.builders import open_request, raw


def _parts(spark):
    # Made-up fetched records for the test: repeats, late rows, a new version, rejects.
    first = [open_request(str(i), f"2025-03-0{1 + i % 5}T08:00:00.000") for i in range(6)] + [{"unique_key": "x", "created_date": "junk"}]
    second = [open_request("2", "2025-03-03T08:00:00.000", status="In Progress"), open_request("7", "2024-12-01T08:00:00.000")]
    third = [open_request("8", "2025-03-09T08:00:00.000"), {"unique_key": "9", "created_date": "2025-03-09", "status": "Closed"}]
    return [raw(spark, first, run_id=1), raw(spark, second, run_id=2), raw(spark, third, run_id=3)]


def _write_part(frame, source, index):
    frame.coalesce(1).write.mode("overwrite").parquet(f"{source}/part-{index}")


def test_stream_ingest_resumes_without_duplicates_or_losses(spark):
    root = new_workspace(spark, "stream")
    source, checkpoint = f"{root}/source", f"{root}/checkpoint"
    parts = _parts(spark)
    lake = RequestLake(spark, f"{root}/lake")
    _write_part(parts[0], source, 0)
    stream = raw_record_stream(spark, f"{source}/*", max_files_per_trigger=1)
    stream_ingest(spark, lake, stream, checkpoint)
    assert lake.read().count() == 6
    for index in (1, 2):
        _write_part(parts[index], source, index)
    stream_ingest(spark, lake, raw_record_stream(spark, f"{source}/*", max_files_per_trigger=1), checkpoint)
    stream_ingest(spark, lake, raw_record_stream(spark, f"{source}/*"), checkpoint)
    table = lake.read()
    assert sorted(r.unique_key for r in table.collect()) == ["0", "1", "2", "3", "4", "5", "7", "8"]
    rejects = lake.rejects()
    assert [r.unique_key for r in rejects.collect()] == ["x"]


def test_stream_quality_equals_batch_counts_after_restart(spark):
    root = new_workspace(spark, "quality")
    source = f"{root}/source"
    parts = _parts(spark)
    runs = spark.createDataFrame(
        [(1, dt.datetime(2025, 3, 2, 6), None, None, None, None), (2, dt.datetime(2025, 3, 3, 6), None, None, None, "bad")],
        RUN_REQUESTS_SCHEMA,
    )
    _write_part(parts[0], source, 0)
    args = (f"{root}/checkpoint", f"{root}/result")
    stream_run_quality(spark, raw_record_stream(spark, f"{source}/*"), runs, *args)
    for index in (1, 2):
        _write_part(parts[index], source, index)
    result = stream_run_quality(spark, raw_record_stream(spark, f"{source}/*"), runs, *args)
    everything = parts[0].unionByName(parts[1]).unionByName(parts[2])
    expected = sorted(map(tuple, quality_by_run(everything, runs).collect()))
    assert sorted(map(tuple, result.collect())) == expected
    assert [r for r in expected if r[0] == 1][0][5] == 4
    assert [r for r in expected if r[0] == 2][0][5] is None


def test_a_replayed_micro_batch_adds_nothing(spark):
    from civicdesk.streaming.ingest_stream import _load_batch

    lake = RequestLake(spark, f"{new_workspace(spark, 'replayed-batch')}/lake")
    batch = _parts(spark)[0]
    handle = _load_batch(spark, lake, "one")
    handle(batch, 0)
    first = sorted(map(tuple, lake.read().collect()))
    handle(batch, 0)
    assert sorted(map(tuple, lake.read().collect())) == first and len(first) == 6
    assert lake.rejects().count() == 1


def test_streams_read_a_file_and_a_folder_of_parts_alike(spark, tmp_path):
    import pyarrow.parquet as pq

    parts = _parts(spark)
    whole = parts[0].unionByName(parts[1]).unionByName(parts[2])
    for name in ("one", "many"):
        (tmp_path / name).mkdir()
    whole.repartition(3).write.parquet(str(tmp_path / "many/raw_records.parquet"))
    pq.write_table(whole.toArrow(), tmp_path / "one/raw_records.parquet")
    loaded = [sorted(row.unique_key for row in jobs.stream_ingest(spark, str(tmp_path / name)).collect()) for name in ("one", "many")]
    assert loaded[0] == loaded[1] == ["0", "1", "2", "3", "4", "5", "7", "8"]


def test_a_replayed_quality_batch_leaves_one_row_per_run(spark):
    from civicdesk.streaming.quality_stream import _write_result, read_quality_result

    path = f"{new_workspace(spark, 'replayed-quality')}/result"
    counters = spark.createDataFrame([(1, 5, 0, 0, 0, 0, True)], "run_id long, rows long, null_unique_key long, null_created_date long, invalid_lat_lng long, future_dates long, timed boolean")
    for _ in range(2):
        _write_result(path)(counters, 0)
    assert read_quality_result(spark, path).count() == 1


def test_status_counts_follow_the_newest_versions_in_any_order(spark):
    from civicdesk.streaming.status_stream import live_status_counts, read_status_counts

    def version(key, status, updated=None, **extra):
        return open_request(key, "2025-03-05T00:00:00.000", status=status, resolution_action_updated_date=updated, **extra)

    early, late = "2025-03-06T00:00:00.000", "2025-03-07T00:00:00.000"
    # Made-up fetches: status changes, repeats, missing boroughs and updates, an undated record.
    fetches = [
        [version("a", "Open"), version("b", "Open", early), version(None, "Open"), {"unique_key": "x", "created_date": "junk"}],
        [version("a", "Closed", early), version("a", "Closed", early), version("b", "Open", None), version("c", None, late, borough=None)],
        [version("a", "In Progress"), version("b", "Closed", late), version("c", "Open", early)],
    ]
    parts = [raw(spark, records, i, dt.datetime(2025, 3, 8, i)) for i, records in enumerate(fetches)]
    for order in ([0, 1, 2], [2, 1, 0]):
        root = new_workspace(spark, "status")
        counts = f"{root}/counts"
        assert read_status_counts(spark, counts).count() == 0
        for index in order:
            _write_part(parts[index], f"{root}/source", index)
            source = raw_record_stream(spark, f"{root}/source/*")
            found = live_status_counts(spark, source, f"{root}/checkpoint", counts)
            assert all(row.requests > 0 for row in found.collect())
        assert sorted(map(tuple, found.collect()), key=str) == [("BROOKLYN", "Closed", 2), (None, None, 1)]


def test_a_replayed_batch_of_status_changes_counts_once(spark):
    from civicdesk.streaming.status_stream import COUNTS_SCHEMA, _add_up, read_status_counts

    path = f"{new_workspace(spark, 'replayed-status')}/counts"
    handle = _add_up(path)
    handle(spark.createDataFrame([("BRONX", "Open", 1)] * 3, COUNTS_SCHEMA), 0)
    for _ in range(2):
        handle(spark.createDataFrame([("BRONX", "Open", -1), ("BRONX", None, 1)], COUNTS_SCHEMA), 1)
    assert sorted(map(tuple, read_status_counts(spark, path).collect()), key=str) == [("BRONX", "Open", 2), ("BRONX", None, 1)]


def test_status_counts_keep_many_requests_in_one_state_entry(spark, monkeypatch):
    from civicdesk.streaming import status_stream

    monkeypatch.setattr(status_stream, "BUCKETS", 3)
    root = new_workspace(spark, "status-buckets")
    for index, status in enumerate(["Open", "Closed"]):
        records = [open_request(str(key), "2025-03-05T00:00:00.000", status=status) for key in range(60 - 20 * index)]
        _write_part(raw(spark, records, index, dt.datetime(2025, 3, 8, index)), f"{root}/source", index)
        query = status_stream.start_status_counts(raw_record_stream(spark, f"{root}/source/*"), f"{root}/checkpoint", f"{root}/counts")
        query.awaitTermination()
        assert query.lastProgress.stateOperators[0].numRowsTotal == 3
    assert sorted(map(tuple, status_stream.read_status_counts(spark, f"{root}/counts").collect())) == [("BROOKLYN", "Closed", 40), ("BROOKLYN", "Open", 20)]
