SELECT count(*) AS count FROM service_requests WHERE year = '2025' AND month = '02'
