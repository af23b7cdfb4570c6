SELECT max(created_date) AS cursor_ts,
  max(unique_key) FILTER (WHERE created_date = (SELECT max(created_date) FROM service_requests WHERE unique_key IS NOT NULL)) AS cursor_key,
  count(*) AS rows
FROM service_requests WHERE unique_key IS NOT NULL
