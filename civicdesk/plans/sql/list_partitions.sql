SELECT year, month, 'year=' || year || '/month=' || month AS partition_path, count(*) AS rows
FROM service_requests GROUP BY year, month ORDER BY year, month
