SELECT borough, count(*) AS total_complaints FROM service_requests WHERE year = '2025' AND borough IS NOT NULL
GROUP BY borough ORDER BY total_complaints DESC, borough ASC
