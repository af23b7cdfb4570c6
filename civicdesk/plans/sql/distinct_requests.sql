SELECT DISTINCT * FROM service_requests
