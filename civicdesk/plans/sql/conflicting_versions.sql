WITH per_row AS (
  SELECT unique_key, created_date, closed_date, agency, agency_name, complaint_type, descriptor, incident_zip, incident_address, street_name, address_type, city, facility_type, status, resolution_description, resolution_action_updated_date, community_board, council_district, bbl, police_precinct, borough, latitude, longitude, location, year, month, count(*) AS copies FROM service_requests WHERE unique_key IS NOT NULL GROUP BY ALL
)
SELECT unique_key, count(*) AS versions, CAST(sum(copies) AS BIGINT) AS copies,
  count(DISTINCT status) AS statuses, max(resolution_action_updated_date) AS latest_update
FROM per_row GROUP BY unique_key HAVING count(*) >= 2
