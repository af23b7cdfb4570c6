SELECT status, count(*) AS count FROM service_requests WHERE year = '2025'
GROUP BY status ORDER BY count DESC, status ASC NULLS LAST
