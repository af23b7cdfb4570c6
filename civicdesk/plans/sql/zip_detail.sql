WITH filtered AS (
  SELECT * FROM service_requests
  WHERE borough IN ('BRONX', 'BROOKLYN', 'MANHATTAN', 'QUEENS', 'STATEN ISLAND')
    AND status IN ('Open', 'In Progress')
    AND created_date >= TIMESTAMP '2024-07-01 00:00:00'
    AND created_date <= TIMESTAMP '2025-07-01 00:00:00'
)
SELECT complaint_type, count(*) AS count FROM filtered WHERE incident_zip = '10001'
GROUP BY complaint_type ORDER BY count DESC, complaint_type ASC NULLS LAST LIMIT 10
