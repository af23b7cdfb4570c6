WITH filtered AS (
  SELECT * FROM service_requests
  WHERE borough IN ('BRONX', 'BROOKLYN', 'MANHATTAN', 'QUEENS', 'STATEN ISLAND')
    AND status IN ('Open', 'In Progress')
    AND created_date >= TIMESTAMP '2024-07-01 00:00:00'
    AND created_date <= TIMESTAMP '2025-07-01 00:00:00'
)
SELECT borough, count(*) AS count FROM filtered WHERE borough IS NOT NULL
GROUP BY borough ORDER BY count DESC, borough ASC
