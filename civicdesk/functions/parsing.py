"""Lenient typing of fetched text, kept inside Spark's built-in expressions.

`try_cast` alone is too lenient for the source's text: it accepts `2025-2-21`,
`' 2025-02-21'`, `'1d'` and `'NaN'`. Each cast is therefore guarded by a
pattern of the accepted shape, and the cast then checks that the value is real
(no February 30, no hour 24, no infinite coordinate).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted timestamp text: a date, optionally 'T' or one space and a time of
# day with an optional fraction of a second. No zone.
TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?\z"

# Accepted coordinate text: a plain decimal number, optionally signed, with an
# optional exponent.
DECIMAL_SHAPE = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

# A run's pinned clock: exactly ten characters, yyyy-MM-dd.
DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_timestamp(text: Column | str) -> Column:
    """Timestamp without zone from text of the accepted shape; null otherwise."""
    text = _col(text)
    return F.when(text.rlike(TIMESTAMP_SHAPE), text.try_cast("timestamp_ntz"))


def lenient_double(text: Column | str) -> Column:
    """Finite double from plain decimal text; null for NaN, N/A, empty or junk."""
    text = _col(text)
    value = F.when(text.rlike(DECIMAL_SHAPE), text.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def lenient_date(text: Column | str) -> Column:
    """Calendar date from exactly `yyyy-MM-dd`; null for any other text."""
    text = _col(text)
    return F.when(text.rlike(DATE_SHAPE), F.try_to_date(text, "yyyy-MM-dd"))


def json_kind(value: Column) -> Column:
    """JSON kind of a VARIANT member: object, array, string, number, boolean, null.

    A SQL null (member absent) gives 'absent'.
    """
    type_name = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), F.lit("absent"))
        .when(F.is_variant_null(value), F.lit("null"))
        .when(type_name.startswith("OBJECT"), F.lit("object"))
        .when(type_name.startswith("ARRAY"), F.lit("array"))
        .when(type_name == "STRING", F.lit("string"))
        .when(type_name == "BOOLEAN", F.lit("boolean"))
        .otherwise(F.lit("number"))
    )


def record_member_kind(record: Column | str, member: str) -> Column:
    """JSON kind of one top-level member of a JSON record held as text.

    Only that member is materialized (as a VARIANT) while the record is
    parsed, which is much cheaper than building a VARIANT of the whole
    record. A record that is not a JSON object has no members, so every
    member of it is 'absent'; a repeated member counts with its last value,
    as in the record scan.
    """
    schema = f"`{member}` variant"
    return json_kind(F.from_json(_col(record), schema).getField(member))
