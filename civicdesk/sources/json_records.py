"""Fetched JSON records to rows with a fixed all-text schema.

The schema is declared up front, never inferred: members are matched by exact
name, absent members and JSON null become null, strings keep their text,
numbers and booleans keep their JSON text and objects or arrays become
compact JSON text. Members outside the 24 data fields are ignored, and a
record that is not a JSON object yields nulls. Parsing is Spark's built-in
`from_json`, so it runs vectorized inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicdesk.schema import DATA_COLUMNS, RAW_FIELD_SCHEMA

RECORD_COLUMNS = ["run_id", "page_offset", "record_no"]


def parsed_fields(record_col: str = "record"):
    """The 24 data fields of a JSON record column as one struct Column."""
    return F.from_json(F.col(record_col), RAW_FIELD_SCHEMA, {"mode": "PERMISSIVE"})


def json_records(raw: DataFrame, keep: list[str] | None = None, record_col: str = "record") -> DataFrame:
    """One row per raw record: the `keep` columns, then the 24 fields as text."""
    keep = RECORD_COLUMNS if keep is None else keep
    # Parse once into a struct and expand it with a generator. Extracting
    # each field from the parse expression, or filtering on a field, would
    # otherwise let the optimizer copy the parse into every field and into
    # pushed-down filters, parsing each record several times.
    parsed = raw.select(*keep, parsed_fields(record_col).alias("_fields"))
    return parsed.select(*keep, F.inline(F.array(F.col("_fields"))))


def read_json_files(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON-lines files of records (such as the raw archive) as all-text rows."""
    return spark.read.schema(RAW_FIELD_SCHEMA).option("mode", "PERMISSIVE").json(path)
