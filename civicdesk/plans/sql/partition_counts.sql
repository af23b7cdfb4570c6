SELECT year, month, count(*) AS count FROM service_requests GROUP BY year, month ORDER BY year, month
