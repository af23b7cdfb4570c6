SELECT complaint_type, count(*) AS total_complaints FROM service_requests WHERE year = '2025'
GROUP BY complaint_type ORDER BY total_complaints DESC, complaint_type ASC NULLS LAST LIMIT 10
