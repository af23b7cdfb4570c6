"""Round trips of the archive and the partitioned table, catalog and rewrite."""

from __future__ import annotations

import datetime as dt
import os


from civicdesk.operators.normalize import normalize_records
from civicdesk.plans.rewrite import dedupe_table_rewrite
from civicdesk.schema import REQUEST_COLUMNS
from civicdesk.session import new_workspace
from civicdesk.sources.lake import (
    RequestLake,
    add_partition,
    declare_external_table,
    discover_partitions,
    read_archive,
    read_partitioned,
    show_partitions,
    write_archive,
    write_partitioned,
)
from tests.builders import open_request, raw, requests


def local(path: str) -> str:
    return path[len("file:") :] if path.startswith("file:") else path


def test_archive_keeps_text_and_rewriting_a_run_replaces_it(spark):
    path = f"{new_workspace(spark, 'archive')}/archive"
    # Made-up records for the test, with non-ASCII text and a non-breaking space.
    texts = ['{"unique_key": "1", "city": "Bronx Park", "note": "café ☃"}', '{"unique_key": "2"}', '{"unique_key": "2"}']
    rows = spark.createDataFrame(
        [(t, dt.date(2025, 3, 1), 7) for t in texts] + [("other", dt.date(2025, 3, 2), 8)], "record string, run_date date, run_id bigint"
    )
    write_archive(rows, path)
    write_archive(rows.where("run_id = 7"), path)
    back = read_archive(spark, path)
    assert sorted(r.record for r in back.where("run_id = 7").collect()) == sorted(texts)
    assert back.count() == 4
    assert os.path.isdir(local(f"{path}/run_date=2025-03-01/run_id=7"))


def test_archive_keeps_records_with_line_breaks_and_quotes(spark):
    path = f"{new_workspace(spark, 'archive')}/archive"
    # Made-up records for the test.
    texts = ['{"unique_key":\n "1"}', '{"a": 1}\r\n', '"quoted"', '"', "\\n", "", '{"note": "a \\"b\\" ☃"}']
    rows = spark.createDataFrame([(t, dt.date(2025, 3, 1), 7) for t in texts], "record string, run_date date, run_id bigint")
    write_archive(rows, path)
    assert sorted(r.record for r in read_archive(spark, path).collect()) == sorted(texts)


def test_registered_lake_reads_its_partitions_through_the_catalog(spark):
    lake = RequestLake(spark, new_workspace(spark, "registered"))
    lake.append(requests(spark, [{"unique_key": "1", "created_date": dt.datetime(2025, 2, 3)}]))
    name = lake.register("service_desk_tests", f"loaded_{lake.root.rsplit('-', 1)[-1]}")
    assert [r.partition for r in show_partitions(spark, name).collect()] == ["year=2025/month=02"]
    assert [r.unique_key for r in lake.read().collect()] == ["1"]


def test_partitioned_write_keeps_month_text_and_appends(spark):
    path = f"{new_workspace(spark, 'table')}/table"
    rows = requests(spark, [{"unique_key": "1", "created_date": dt.datetime(2025, 2, 3)}])
    write_partitioned(rows, path)
    write_partitioned(rows, path)
    back = read_partitioned(spark, path)
    assert [tuple(r) for r in back.select("year", "month").collect()] == [("2025", "02"), ("2025", "02")]
    assert back.columns == REQUEST_COLUMNS
    assert os.path.isdir(local(f"{path}/year=2025/month=02"))


def test_empty_write_creates_no_data_files(spark):
    path = f"{new_workspace(spark, 'empty')}/table"
    write_partitioned(requests(spark, []), path)
    files = [name for _, _, names in os.walk(local(path)) for name in names if name.endswith(".parquet")]
    assert files == []


def test_normalized_records_round_trip_exactly(spark):
    path = f"{new_workspace(spark, 'roundtrip')}/table"
    records = [open_request(str(i), f"2025-0{1 + i % 3}-0{1 + i}T10:00:00.000", latitude="40.5") for i in range(6)]
    typed = normalize_records(raw(spark, records + records[:2])).select(*REQUEST_COLUMNS)
    write_partitioned(typed, path)
    back = read_partitioned(spark, path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, typed.collect()))


def test_external_table_sees_new_folders_only_after_discovery(spark):
    root = new_workspace(spark, "external")
    path = f"{root}/table"
    write_partitioned(requests(spark, [{"unique_key": "1", "created_date": dt.datetime(2025, 1, 5)}]), path)
    name = f"t_{root.rsplit('-', 1)[-1]}"
    qualified = declare_external_table(spark, "service_desk_tests", name, path)
    declare_external_table(spark, "service_desk_tests", name, path)
    assert spark.table(qualified).count() == 0
    discover_partitions(spark, qualified)
    assert spark.table(qualified).count() == 1
    write_partitioned(requests(spark, [{"unique_key": "2", "created_date": dt.datetime(2025, 2, 5)}]), path)
    assert spark.table(qualified).count() == 1
    add_partition(spark, qualified, 2025, 2)
    assert spark.table(qualified).count() == 2
    assert sorted(r[0] for r in show_partitions(spark, qualified).collect()) == ["year=2025/month=01", "year=2025/month=02"]


def test_rewrite_keeps_one_row_per_key_and_switches_at_once(spark):
    lake = RequestLake(spark, new_workspace(spark, "rewrite"))
    old, new = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    rows = [
        {"unique_key": "1", "created_date": old, "status": "Open", "resolution_action_updated_date": old},
        {"unique_key": "1", "created_date": old, "status": "In Progress", "resolution_action_updated_date": new},
        {"unique_key": "1", "created_date": old, "status": "In Progress", "resolution_action_updated_date": new},
        {"unique_key": "2", "created_date": old, "status": "Open", "resolution_action_updated_date": None},
        {"unique_key": None, "created_date": old, "status": "Open"},
    ]
    lake.append(requests(spark, rows))
    before = lake.table_path
    dedupe_table_rewrite(spark, lake)
    assert lake.table_path != before
    table = lake.read()
    assert sorted((r.unique_key, r.status) for r in table.collect()) == [("1", "In Progress"), ("2", "Open")]
    version = lake.versions().first()
    assert (version.rows, version.dropped_null_keys) == (2, 1)
    assert RequestLake(spark, lake.root).table_path == lake.table_path
    again = dedupe_table_rewrite(spark, lake).read()
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, table.collect()))
