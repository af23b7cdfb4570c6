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
rows AS (SELECT run_id, count(*) AS rows FROM raw_records GROUP BY run_id),
distinct_rows AS (SELECT run_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM raw_records) GROUP BY run_id),
positions AS (
  SELECT run_id, count(*) AS repeated_positions FROM (
    SELECT run_id, page_offset, record_no FROM raw_records GROUP BY ALL HAVING count(*) > 1
  ) GROUP BY run_id
),
keys AS (SELECT run_id, count(DISTINCT unique_key) AS distinct_keys FROM json_scan GROUP BY run_id)
SELECT r.run_id, r.rows, d.distinct_rows, r.rows - d.distinct_rows AS repeated,
  coalesce(p.repeated_positions, 0) AS repeated_positions, coalesce(k.distinct_keys, 0) AS distinct_keys
FROM rows r JOIN distinct_rows d USING (run_id) LEFT JOIN positions p USING (run_id) LEFT JOIN keys k USING (run_id)
