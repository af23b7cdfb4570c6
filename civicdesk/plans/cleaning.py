"""Standardize the request table for reports.

Spellings, padded zips and missing boroughs split or hide counts. The cleaned copy
has one spelling per complaint type and agency, five-digit zips, the borough that a
request's zip points to where none was given, and only coordinates near the city.
Cleaning a cleaned table changes nothing.

The most frequent spellings and boroughs are counted over all rows and written down
as small tables. Spark thus knows their size when it plans the joins, and sends the
requests themselves through a shuffle only if a table is too large to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicdesk.operators.normalize import partition_values
from civicdesk.operators.topk import dominant_value, grouped_counts
from civicdesk.schema import DATA_FIELDS, REQUEST_COLUMNS
from civicdesk.session import staged

# Text that is kept as it came: the key, free text and JSON.
VERBATIM = {"unique_key", "resolution_description", "location"}
SPELLED = ["complaint_type", "agency_name"]
NO_BOROUGH = "Unspecified"
LATITUDES = (40, 41)


def tidy_text(text: Column) -> Column:
    """White space as single spaces within the text; empty text and `N/A` as null."""
    spaced = F.trim(F.regexp_replace(text, r"\p{IsWhite_Space}+", " "))
    return F.when(~spaced.isin("", "N/A"), spaced)


def five_digit_zip(text: Column) -> Column:
    """The five digits of a zip with or without its four-digit extension; null for anything else and for `00000`."""
    digits = F.regexp_extract(text, r"\A([0-9]{5})(-[0-9]{4})?\z", 1)
    return F.when(~digits.isin("", "00000"), digits)


def _near_city(latitude: Column, longitude: Column) -> Column:
    finite = ~F.isnan(longitude) & (F.abs(longitude) != F.lit(float("inf")))
    return finite & latitude.between(*LATITUDES)


def tidy_fields(requests: DataFrame) -> DataFrame:
    """What can be cleaned within a row: text, zip, coordinates, year and month."""
    columns = []
    for name, kind in DATA_FIELDS:
        column = F.col(name)
        if name == "incident_zip":
            column = five_digit_zip(tidy_text(column))
        elif name in ("latitude", "longitude"):
            column = F.when(_near_city(F.col("latitude"), F.col("longitude")), column)
        elif kind == T.StringType() and name not in VERBATIM:
            column = tidy_text(column)
        columns.append(column.alias(name))
    return requests.select(*columns, *partition_values(F.col("created_date")))


def other_spellings(tidy: DataFrame, name: str) -> DataFrame:
    """Values of a column that are not the most frequent spelling among those equal in lower case, and that spelling."""
    counts = grouped_counts(tidy.where(F.col(name).isNotNull()), [name]).withColumn("folded", F.lower(name))
    usual = dominant_value(counts, "folded", name).select("folded", F.col("dominant").alias("usual"))
    return counts.join(usual, "folded").where(F.col(name) != F.col("usual")).select(name, "usual")


def zip_boroughs(tidy: DataFrame) -> DataFrame:
    """The most frequent borough of every zip."""
    named = tidy.where(F.col("incident_zip").isNotNull() & (F.col("borough") != NO_BOROUGH))
    counts = grouped_counts(named, ["incident_zip", "borough"])
    return dominant_value(counts, "incident_zip", "borough").select("incident_zip", F.col("dominant").alias("usual"))


def cleaned_requests(requests: DataFrame) -> DataFrame:
    """Every request, repeats kept, with standardized values; the given table stays as it is."""
    tidy = tidy_fields(requests)
    cleaned = tidy
    for name in SPELLED:
        usual = staged(other_spellings(tidy, name), "spellings")
        cleaned = cleaned.join(usual, name, "left").withColumn(name, F.coalesce("usual", name)).drop("usual")
    cleaned = cleaned.join(staged(zip_boroughs(tidy), "zip-boroughs"), "incident_zip", "left")
    borough = F.when(F.col("borough") != NO_BOROUGH, F.col("borough")).otherwise(F.col("usual"))
    return cleaned.withColumn("borough", borough).select(*REQUEST_COLUMNS)
