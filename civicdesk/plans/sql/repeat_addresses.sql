WITH filtered AS (
  SELECT * FROM service_requests
  WHERE borough IN ('BRONX', 'BROOKLYN', 'MANHATTAN', 'QUEENS', 'STATEN ISLAND')
    AND status IN ('Open', 'In Progress')
    AND created_date >= TIMESTAMP '2024-07-01 00:00:00'
    AND created_date <= TIMESTAMP '2025-07-01 00:00:00'
)
SELECT incident_address, complaint_type, count(*) AS complaint_count,
  count(DISTINCT CAST(created_date AS DATE)) AS days_with_complaints
FROM filtered WHERE incident_address IS NOT NULL
GROUP BY incident_address, complaint_type HAVING count(*) > 3
ORDER BY complaint_count DESC, incident_address ASC, complaint_type ASC NULLS LAST LIMIT 20
