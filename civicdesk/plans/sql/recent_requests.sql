SELECT unique_key, created_date, agency_name, complaint_type, descriptor, incident_zip, incident_address,
  borough, status, resolution_description, latitude, longitude
FROM service_requests WHERE TRY_CAST(year AS INTEGER) >= 2025 ORDER BY created_date DESC
