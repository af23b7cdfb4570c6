"""Typing of fetched records and the quarantine of undated ones.

The whole step is one projection of built-in expressions: lenient timestamps
and coordinates, location kept as JSON text, zero-padded year and month
derived from `created_date`. Rows without a usable `created_date` cannot be
placed in a month partition; they are split off as rejects instead of being
dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicdesk.functions.parsing import lenient_double, lenient_timestamp
from civicdesk.schema import COORDINATE_COLUMNS, DATA_FIELDS, REQUEST_COLUMNS, TIMESTAMP_COLUMNS
from civicdesk.sources.json_records import json_records


def partition_values(created: Column) -> list[Column]:
    """Zero-padded `year` and `month` of a creation timestamp."""
    return [F.date_format(created, "yyyy").alias("year"), F.date_format(created, "MM").alias("month")]


def conform(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The declared 26 columns in order, absent ones as typed nulls."""
    present = set(df.columns)
    columns = []
    for name, dtype in DATA_FIELDS:
        columns.append(F.col(name).cast(dtype) if name in present else F.lit(None).cast(dtype).alias(name))
    for name in ("year", "month"):
        columns.append(F.col(name) if name in present else F.lit(None).cast("string").alias(name))
    return df.select(*(keep or []), *columns)


def typed_fields(text: DataFrame, keep: list[str]) -> DataFrame:
    """Type all-text fields; keeps every row, including undated ones."""
    columns = []
    for name, _ in DATA_FIELDS:
        if name in TIMESTAMP_COLUMNS:
            columns.append(lenient_timestamp(F.col(name)).alias(name))
        elif name in COORDINATE_COLUMNS:
            columns.append(lenient_double(F.col(name)).alias(name))
        else:
            columns.append(F.col(name))
    typed = text.select(*keep, *columns)
    return typed.select("*", *partition_values(F.col("created_date")))


def typed_records(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every raw record typed, before undated rows are removed."""
    keep = ["run_id"] if keep is None else keep
    return typed_fields(json_records(raw, keep=keep), keep).select(*keep, *REQUEST_COLUMNS)


def normalize_records(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed records with a usable `created_date`, repeats kept."""
    return typed_records(raw, keep).where(F.col("created_date").isNotNull())


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Raw records whose `created_date` is absent or unusable, unchanged."""
    fields = F.from_json(F.col("record"), "unique_key string, created_date string")
    # The generator keeps one parse per record (see `json_records`).
    parsed = raw.select("run_id", "page_offset", "record_no", "record", F.inline(F.array(fields)))
    return parsed.where(lenient_timestamp(F.col("created_date")).isNull()).select(
        "run_id", "page_offset", "record_no", "unique_key", F.col("created_date").alias("created_text"), "record"
    )


def union_batches(*batches: DataFrame) -> DataFrame:
    """Concatenate batches whose columns may differ, keeping duplicates.

    Columns are matched by name; a column missing from a batch is null in its
    rows. Conform the result to fix the column set and order.
    """
    result = batches[0]
    for batch in batches[1:]:
        result = result.unionByName(batch, allowMissingColumns=True)
    return result
