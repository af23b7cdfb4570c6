"""Small hand-built inputs for tests; every record built here is made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from civicdesk.schema import RAW_RECORDS_SCHEMA, REQUEST_COLUMNS, REQUEST_SCHEMA


def requests(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Typed request rows; absent columns are null, year/month derived when absent."""
    full = []
    for row in rows:
        values = dict(row)
        created = values.get("created_date")
        if created is not None:
            values.setdefault("year", f"{created.year:04d}")
            values.setdefault("month", f"{created.month:02d}")
        full.append(tuple(values.get(name) for name in REQUEST_COLUMNS))
    return spark.createDataFrame(full, REQUEST_SCHEMA)


def raw(spark: SparkSession, records: list, run_id: int = 1, fetched_at: dt.datetime | None = None) -> DataFrame:
    """Raw record rows of one run; dicts are serialized as JSON, strings kept as text."""
    fetched_at = fetched_at or dt.datetime(2026, 1, 31, 6, 0, 0)
    rows = []
    for position, record in enumerate(records):
        text = record if isinstance(record, str) else json.dumps(record)
        rows.append((run_id, fetched_at, (position // 2000) * 2000, position % 2000, text))
    return spark.createDataFrame(rows, RAW_RECORDS_SCHEMA)


def open_request(key: str, created: str, **extra) -> dict:
    """A fetched record of an open request, as the API sends it (all text)."""
    record = {"unique_key": key, "created_date": created, "status": "Open", "borough": "BROOKLYN"}
    record.update(extra)
    return record
