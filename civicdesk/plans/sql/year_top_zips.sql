SELECT incident_zip, count(*) AS total_complaints FROM service_requests WHERE year = '2025' AND incident_zip IS NOT NULL
GROUP BY incident_zip ORDER BY total_complaints DESC, incident_zip ASC LIMIT 15
