SELECT count(*) AS total_records FROM service_requests
