SELECT incident_address, complaint_type, count(*) AS complaint_count,
  count(DISTINCT created_date) AS days_with_complaints
FROM service_requests WHERE year = '2025' AND incident_address IS NOT NULL
GROUP BY incident_address, complaint_type HAVING count(*) > 5
ORDER BY complaint_count DESC, incident_address ASC, complaint_type ASC NULLS LAST LIMIT 20
