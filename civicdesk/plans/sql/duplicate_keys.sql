SELECT unique_key, count(*) AS count FROM service_requests GROUP BY unique_key HAVING count(*) > 1
