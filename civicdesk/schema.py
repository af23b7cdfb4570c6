"""Declared schemas and fixed vocabularies of the service-request data.

Schemas are always passed explicitly: inferring them would read `month=02`
back as the integer 2 and would make absent JSON keys disappear.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 24 data columns of the loaded table, in declared order, with their types.
DATA_FIELDS: list[tuple[str, T.DataType]] = [
    ("unique_key", T.StringType()),
    ("created_date", T.TimestampNTZType()),
    ("closed_date", T.TimestampNTZType()),
    ("agency", T.StringType()),
    ("agency_name", T.StringType()),
    ("complaint_type", T.StringType()),
    ("descriptor", T.StringType()),
    ("incident_zip", T.StringType()),
    ("incident_address", T.StringType()),
    ("street_name", T.StringType()),
    ("address_type", T.StringType()),
    ("city", T.StringType()),
    ("facility_type", T.StringType()),
    ("status", T.StringType()),
    ("resolution_description", T.StringType()),
    ("resolution_action_updated_date", T.TimestampNTZType()),
    ("community_board", T.StringType()),
    ("council_district", T.StringType()),
    ("bbl", T.StringType()),
    ("police_precinct", T.StringType()),
    ("borough", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("location", T.StringType()),
]

PARTITION_COLUMNS = ["year", "month"]

DATA_COLUMNS = [name for name, _ in DATA_FIELDS]
REQUEST_COLUMNS = DATA_COLUMNS + PARTITION_COLUMNS

TIMESTAMP_COLUMNS = ["created_date", "closed_date", "resolution_action_updated_date"]
COORDINATE_COLUMNS = ["latitude", "longitude"]

REQUEST_SCHEMA = T.StructType(
    [T.StructField(name, dtype, True) for name, dtype in DATA_FIELDS]
    + [T.StructField(name, T.StringType(), True) for name in PARTITION_COLUMNS]
)

# Fetched records carry every data field as JSON text.
RAW_FIELD_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in DATA_COLUMNS])

RAW_RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType(), True),
        T.StructField("fetched_at", T.TimestampNTZType(), True),
        T.StructField("page_offset", T.LongType(), True),
        T.StructField("record_no", T.IntegerType(), True),
        T.StructField("record", T.StringType(), True),
    ]
)

RUN_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType(), True),
        T.StructField("requested_at", T.TimestampNTZType(), True),
        T.StructField("force_initial_load", T.BooleanType(), True),
        T.StructField("max_records", T.IntegerType(), True),
        T.StructField("initial_lookback_days", T.IntegerType(), True),
        T.StructField("test_end_date", T.StringType(), True),
    ]
)

DASHBOARD_FILTERS_SCHEMA = T.StructType(
    [
        T.StructField("filter_id", T.LongType(), True),
        T.StructField("boroughs", T.ArrayType(T.StringType(), True), True),
        T.StructField("statuses", T.ArrayType(T.StringType(), True), True),
        T.StructField("date_from", T.DateType(), True),
        T.StructField("date_to", T.DateType(), True),
        T.StructField("zip", T.StringType(), True),
        T.StructField("whole_end_day", T.BooleanType(), True),
    ]
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "service_requests": REQUEST_SCHEMA,
    "raw_records": RAW_RECORDS_SCHEMA,
    "run_requests": RUN_REQUESTS_SCHEMA,
    "dashboard_filters": DASHBOARD_FILTERS_SCHEMA,
}

# Boroughs offered by the dashboard, and its default selection.
DASHBOARD_BOROUGHS = ("BRONX", "BROOKLYN", "MANHATTAN", "QUEENS", "STATEN ISLAND")

# Statuses fetched by the ingest job and selected by default on the dashboard.
OPEN_STATUSES = ("Open", "In Progress")

# Ingest defaults: records per run, initial lookback in days, page size.
DEFAULT_MAX_RECORDS = 10_000
DEFAULT_LOOKBACK_DAYS = 365
DEFAULT_PAGE_SIZE = 2_000
MAX_PAGE_SIZE = 50_000

# Latitude band outside which a position is flagged by the quality check.
CITY_LATITUDE_BAND = (40.0, 41.0)
