WITH json_scan AS (
  SELECT run_id, fetched_at, page_offset, record_no, record,
    CASE WHEN json_valid(record) THEN json_extract_string(record, '$.unique_key') END AS unique_key,
    CASE WHEN json_valid(record) THEN json_extract_string(record, '$.created_date') END AS created_date,
    CASE WHEN json_valid(record) THEN json_extract_string(record, '$.closed_date') END AS closed_date,
    CASE WHEN json_valid(record) THEN json_extract_string(record, '$.agency') END AS agency,
    CASE WHEN json_valid(record) THEN json_extract_string(record, '$.agency_name') END AS agency_name,
    CASE WHEN json_valid(record) THEN json_extract_string(record, '$.complaint_type') END AS complaint_type,
    CASE WHEN json_valid(record) THEN json_extract_string(record, '$.descriptor') END AS descriptor,
    CASE WHEN json_valid(record) THEN json_extract_string(record, '$.incident_zip') END AS incident_zip,
    CASE WHEN json_valid(record) THEN json_extract_string(record, '$.incident_address') END AS incident_address,
    CASE WHEN json_valid(record) THEN json_extract_string(record, '$.street_name') END AS street_name,
    CASE WHEN json_valid(record) THEN json_extract_string(record, '$.address_type') END AS address_type,
    CASE WHEN json_valid(record) THEN json_extract_string(record, '$.city') END AS city,
    CASE WHEN json_valid(record) THEN json_extract_string(record, '$.facility_type') END AS facility_type,
    CASE WHEN json_valid(record) THEN json_extract_string(record, '$.status') END AS status,
    CASE WHEN json_valid(record) THEN json_extract_string(record, '$.resolution_description') END AS resolution_description,
    CASE WHEN json_valid(record) THEN json_extract_string(record, '$.resolution_action_updated_date') END AS resolution_action_updated_date,
    CASE WHEN json_valid(record) THEN json_extract_string(record, '$.community_board') END AS community_board,
    CASE WHEN json_valid(record) THEN json_extract_string(record, '$.council_district') END AS council_district,
    CASE WHEN json_valid(record) THEN json_extract_string(record, '$.bbl') END AS bbl,
    CASE WHEN json_valid(record) THEN json_extract_string(record, '$.police_precinct') END AS police_precinct,
    CASE WHEN json_valid(record) THEN json_extract_string(record, '$.borough') END AS borough,
    CASE WHEN json_valid(record) THEN json_extract_string(record, '$.latitude') END AS latitude,
    CASE WHEN json_valid(record) THEN json_extract_string(record, '$.longitude') END AS longitude,
    CASE WHEN json_valid(record) THEN json_extract_string(record, '$.location') END AS location
  FROM raw_records
),
typed_fields AS (
  SELECT run_id, fetched_at, page_offset, record_no, record,
    unique_key,
    CASE WHEN regexp_full_match(created_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?') THEN TRY_CAST(replace(created_date, 'T', ' ') AS TIMESTAMP) END AS created_date,
    CASE WHEN regexp_full_match(closed_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?') THEN TRY_CAST(replace(closed_date, 'T', ' ') AS TIMESTAMP) END AS closed_date,
    agency,
    agency_name,
    complaint_type,
    descriptor,
    incident_zip,
    incident_address,
    street_name,
    address_type,
    city,
    facility_type,
    status,
    resolution_description,
    CASE WHEN regexp_full_match(resolution_action_updated_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?') THEN TRY_CAST(replace(resolution_action_updated_date, 'T', ' ') AS TIMESTAMP) END AS resolution_action_updated_date,
    community_board,
    council_district,
    bbl,
    police_precinct,
    borough,
    CASE WHEN regexp_full_match(latitude, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(latitude AS DOUBLE)) THEN TRY_CAST(latitude AS DOUBLE) END AS latitude,
    CASE WHEN regexp_full_match(longitude, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(longitude AS DOUBLE)) THEN TRY_CAST(longitude AS DOUBLE) END AS longitude,
    location
  FROM json_scan
),
typed AS (
  SELECT *, strftime(created_date, '%Y') AS year, strftime(created_date, '%m') AS month FROM typed_fields
),
resolved AS (
  SELECT run_id, requested_at,
    (test_end_date IS NULL OR test_end_date = '') AS unpinned,
    CASE WHEN regexp_full_match(test_end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(test_end_date AS DATE) END AS pinned_day,
    coalesce(force_initial_load, false) AS force,
    CAST(coalesce(max_records, 10000) AS INTEGER) AS max_records,
    CAST(coalesce(initial_lookback_days, 365) AS INTEGER) AS lookback_days
  FROM run_requests
),
run_params AS (
  SELECT run_id, requested_at, force, max_records, lookback_days,
    (unpinned OR pinned_day IS NOT NULL) AS valid,
    CASE WHEN unpinned THEN requested_at
         WHEN pinned_day IS NOT NULL THEN CAST(pinned_day AS TIMESTAMP) + INTERVAL 23 HOUR + INTERVAL 59 MINUTE + INTERVAL 59 SECOND END AS run_time
  FROM resolved
),
ordered AS (
  SELECT run_id, run_time, lag(run_time) OVER (ORDER BY requested_at ASC NULLS LAST, run_id ASC) AS prev_run_time
  FROM run_params WHERE valid
)
SELECT o.run_id, count(*) FILTER (WHERE t.created_date IS NOT NULL) AS rows, o.prev_run_time,
  count(*) FILTER (WHERE o.prev_run_time IS NOT NULL AND t.created_date <= o.prev_run_time) AS late,
  max(CAST(floor(epoch_us(t.fetched_at - t.created_date) / 86400000000.0) AS BIGINT))
    FILTER (WHERE o.prev_run_time IS NOT NULL AND t.created_date <= o.prev_run_time) AS max_delay_days
FROM typed t JOIN ordered o ON o.run_id = t.run_id
GROUP BY o.run_id, o.prev_run_time
