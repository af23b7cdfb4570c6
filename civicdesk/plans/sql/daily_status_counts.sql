WITH filtered AS (
  SELECT * FROM service_requests
  WHERE borough IN ('BRONX', 'BROOKLYN', 'MANHATTAN', 'QUEENS', 'STATEN ISLAND')
    AND status IN ('Open', 'In Progress')
    AND created_date >= TIMESTAMP '2024-07-01 00:00:00'
    AND created_date <= TIMESTAMP '2025-07-01 00:00:00'
)
SELECT CAST(created_date AS DATE) AS date, status, count(*) AS count FROM filtered
GROUP BY 1, 2 ORDER BY date ASC, status ASC NULLS LAST
